"""Streams over Parquet files whose schema evolves while the job is running.

A Spark stream has a fixed schema: a renamed column reads as null, and a type change fails the query. These jobs
therefore stream only file paths, so Spark still tracks which files were processed. Each micro-batch groups its files by
footer schema and cleans every group with its own types, exactly as if that group had been delivered alone.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.inputs import LINEAGE_COLUMNS
from cardlake.lake import Lake
from cardlake.operators.shape import cast_columns, conform_schema, named
from cardlake.plans import TRANSACTIONS, Entity
from cardlake.session import create_empty_df, create_local_df
from cardlake.sources.evolving import (
    DatePartitionedTable,
    cast_to_string,
    scan_mixed_schema_files,
)
from cardlake.sources.footers import FileGroup, group_by_schema
from cardlake.standardize.outputs import delete_summary, write_generations
from cardlake.streaming.base import (
    StreamJob,
    extract_ingest_date,
    read_file_paths_stream,
    read_micro_batches,
    write_micro_batch,
)

log = logging.getLogger(__name__)

# Holds a rejected record's columns that are not in the entity's schema, as a map of name to string value.
OTHER_COLUMNS = "other_columns"
_FILES_SCHEMA = "path string, columns string, refusal string"


def _add_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any missing lineage columns. ``ingest_date`` defaults to the partition value in the file path."""
    defaults = {
        "src_row": "long",
        "ingest_date": extract_ingest_date(F.col("_metadata.file_path")),
    }
    return cast_columns(
        conform_schema(df, [], defaults), {"src_row": "long", "ingest_date": "date"}
    )


def normalize_rejects(entity: Entity, raw_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the rejected records of all inputs, casting raw values to strings so the schema is stable under drift."""
    known_columns = {
        name.lower() for field in entity.fields for name in (field.name, field.header)
    } | set(LINEAGE_COLUMNS)
    raw_names = {field.raw_name for field in entity.fields}

    def get_rejected_records(raw_df: DataFrame) -> DataFrame:
        extra_fields = [
            field for field in raw_df.schema if field.name.lower() not in known_columns
        ]
        map_entries = (
            item
            for f in extra_fields
            for item in (F.lit(f.name), cast_to_string(named(f.name), f.dataType))
        )
        entity_columns = (
            named(name) for name in raw_df.columns if name.lower() in known_columns
        )
        packed_df = raw_df.select(
            *entity_columns,
            F.create_map(*map_entries).cast("map<string,string>").alias(OTHER_COLUMNS),
        )
        rejected_df = entity.bad(entity.clean(packed_df))
        string_columns = {
            f.name: cast_to_string(named(f.name), f.dataType)
            for f in rejected_df.schema
            if f.name in raw_names
        }
        return rejected_df.withColumns(
            string_columns | {name: F.col(name) for name in LINEAGE_COLUMNS}
        )

    return reduce(DataFrame.unionByName, map(get_rejected_records, raw_dfs))


class RecordStream(StreamJob):
    """A streaming job over the raw records of an ``entity``. Use :meth:`follow` for files with varying schemas."""

    entity: Entity

    def store_parts(self, raw_dfs: Sequence[DataFrame], batch_id: int) -> None:
        """Like :meth:`store`, but takes raw rows as one DataFrame per schema."""
        self.store(reduce(DataFrame.union, map(self.transform, raw_dfs)), batch_id)

    def follow(
        self,
        directory: str,
        files_per_increment: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Recursively process the Parquet files under ``directory``, regardless of their schemas.

        The checkpoint is shared with :meth:`start`, so a job that failed on a schema change can resume here. A file
        that is corrupt or missing a required column does not block the others and is reported by :meth:`files`.
        """
        return self._run(
            read_file_paths_stream(self.spark, directory, files_per_increment),
            self._store_files,
            trigger_interval,
        )

    def files(self) -> DataFrame:
        """Return the ``path``, ``columns``, ``increment`` and any ``refusal`` reason of each file :meth:`follow` saw."""
        return read_micro_batches(
            self.spark, self._files_folder, f"{_FILES_SCHEMA}, increment long"
        )

    def rejects(self) -> DataFrame:
        """Read the quarantine of a job that has one, whether written through :meth:`start` or :meth:`follow`."""
        quarantine_df = scan_mixed_schema_files(
            self.spark, self.lake.quarantine(self.name), ["increment"]
        )
        return cast_columns(quarantine_df, {"increment": "long"})

    @property
    def _files_folder(self) -> str:
        return self.lake.state(f"{self.name}_files")

    def _refusal(self, group: FileGroup) -> str | None:
        if group.schema is None:
            return "not a whole Parquet file"
        missing_columns = self.entity.lacking(group.schema.names)
        return f"lacks {', '.join(missing_columns)}" if missing_columns else None

    def _store_files(self, paths_df: DataFrame, batch_id: int) -> None:
        raw_dfs, audit_rows = [], []
        for group in group_by_schema(
            self.spark, sorted(path for (path,) in paths_df.collect())
        ):
            if rejection_reason := self._refusal(group):
                log.warning(
                    "Refused %d files, such as %s: %s.",
                    len(group.files),
                    group.files[0],
                    rejection_reason,
                )
            else:
                raw_dfs.append(_add_lineage_columns(group.scan(self.spark)))
            schema_string = (
                None if group.schema is None else group.schema.simpleString()
            )
            audit_rows += [
                (path, schema_string, rejection_reason) for path in group.files
            ]
        self.store_parts(
            raw_dfs or [create_empty_df(self.spark, self.source_schema)], batch_id
        )
        write_micro_batch(
            create_local_df(self.spark, audit_rows, _FILES_SCHEMA).coalesce(1),
            self._files_folder,
            batch_id,
        )


class RawZoneStream(StreamJob):
    """Syncs the date-partitioned outputs with the raw zone, standardizing a date when its extract lands or is replaced.

    The whole partition is rebuilt each time, so a replayed micro-batch, a late file and a corrected extract all produce
    the same output as the daily run. A date missing a required column is marked incomplete until it is landed again.
    """

    name = "raw_zone"

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        entity: Entity = TRANSACTIONS,
        keep: Sequence[str] = (),
    ):
        super().__init__(spark, lake)
        self.entity, self.keep = entity, keep

    def follow(self, trigger_interval: str | None = None) -> StreamingQuery:
        return self.start(
            read_file_paths_stream(
                self.spark, self.lake.raw(self.entity.name), replaceable=True
            ),
            trigger_interval,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            extract_ingest_date(F.col("path")).cast("string").alias("day")
        ).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        entity_name = self.entity.name
        valid_generations = []
        affected_dates = {day for (day,) in batch_df.distinct().collect()}
        for generation in DatePartitionedTable(
            self.spark, self.lake.raw(entity_name), only=affected_dates
        ).generations():
            if missing_columns := self.entity.lacking(generation.rows.columns):
                log.warning(
                    "The extracts of %s lack %s.",
                    ", ".join(generation.dates),
                    ", ".join(missing_columns),
                )
                for day in generation.dates:
                    delete_summary(self.spark, self.lake, entity_name, day)
            else:
                valid_generations.append(generation)
        write_generations(
            self.spark, valid_generations, self.entity, self.lake, self.keep
        )

    def result(self) -> DataFrame:
        return DatePartitionedTable(
            self.spark, self.lake.accepted(self.entity.name), "etl_date"
        ).read()
