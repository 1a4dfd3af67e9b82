"""Directory layout of the datasets in a data lake."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from cardlake.storage import work_folder

# The source system of each entity, used in the entity's raw zone path.
SOURCE_SYSTEMS = {
    "transactions": "bq",
    "cards": "winscp",
    "card_updates": "winscp",
    "users": "lake",
}

Day = date | str


def iso_day(day: Day) -> str:
    """Format ``day`` as YYYY-MM-DD. Invalid dates raise an error because the result is used in paths."""
    return date.fromisoformat(str(day)).isoformat()


def date_partition_path(folder: str, column: str, day: Day | None) -> str:
    """Return the ``column=day`` partition path under ``folder``, or ``folder`` itself if ``day`` is ``None``."""
    return folder if day is None else f"{folder}/{column}={iso_day(day)}"


@dataclass(frozen=True)
class Lake:
    """Builds paths to the zones of a data lake. Without a date, each method returns the dataset's base path."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake in the session's shared work folder."""
        return cls(work_folder(spark, label))

    def _folder(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    @property
    def staging(self) -> str:
        return self._folder("staging")

    def raw(self, entity: str, ingest_date: Day | None = None) -> str:
        return date_partition_path(
            self._folder(f"raw/{SOURCE_SYSTEMS[entity]}/{entity}"),
            "ingest_date",
            ingest_date,
        )

    def manifest(self, entity: str) -> str:
        """Return the path to the manifest of files landed in :meth:`raw`."""
        return self._folder(f"raw/manifests/{entity}")

    def pulls(self, pull_date: Day | None = None) -> str:
        """Return the path to the pull log, which records the outcome for each file found in the drop folder."""
        return date_partition_path(self._folder("raw/pulls"), "pull_date", pull_date)

    def schema_changes(self, entity: str) -> str:
        """Return the path to the schema change history of the extracts in :meth:`raw`."""
        return self._folder(f"raw/schema_changes/{entity}")

    def keyed_users(self, ingest_date: Day | None = None) -> str:
        return date_partition_path(
            self._folder(f"raw/{SOURCE_SYSTEMS['users']}/users_keyed"),
            "ingest_date",
            ingest_date,
        )

    def accepted(self, entity: str, etl_date: Day | None = None) -> str:
        return date_partition_path(
            self._folder(f"standardized/sor/{entity}"), "etl_date", etl_date
        )

    def quarantine(self, entity: str, etl_date: Day | None = None) -> str:
        return date_partition_path(
            self._folder(f"standardized/quarantine/{entity}"), "etl_date", etl_date
        )

    def summary(self, entity: str, etl_date: Day | None = None) -> str:
        return date_partition_path(
            self._folder(f"standardized/_dq/{entity}"), "etl_date", etl_date
        )

    def restated(self, entity: str, version: str) -> str:
        """Return the path to the rows changed by a version of the entity's rules, partitioned by ``etl_date``."""
        return self._folder(f"standardized/restated/{entity}/{version}")

    def published(self, table: str) -> str:
        return self._folder(f"published/{table}")

    def state(self, job: str) -> str:
        """Return the path to a job's persistent state: watermarks, checkpoints, sketches and models."""
        return self._folder(f"state/{job}")
