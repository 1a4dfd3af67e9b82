"""Backfill of the full transaction history after a change to the cleaning or validation rules.

The raw zone is the source of truth, so changed rows can be found without a join: a single scan cleans each raw row with
both the rules that its date was built with and the new rules.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.lake import Day, Lake
from cardlake.operators.rules import ERRORS_COLUMN
from cardlake.operators.shape import conform_schema
from cardlake.plans import TRANSACTIONS, Entity
from cardlake.session import create_empty_df
from cardlake.sinks.dated import read_partitioned, overwrite_dates
from cardlake.sources.evolving import DatePartitionedTable
from cardlake.standardize import outputs


class Restatement:
    """Reprocesses a lake with the ``rules`` of a revised entity.

    ``previous_rules`` must include every earlier version that the lake's dates were built with. A row counts as changed
    if it moves between accepted and quarantined, or stays accepted with different values. The old and new values of
    ``report_columns`` are reported for each changed row.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        rules: Entity,
        report_columns: Sequence[str] = TRANSACTIONS.columns,
        previous_rules: Sequence[Entity] = (TRANSACTIONS,),
    ):
        self.spark = spark
        self.lake = lake
        self.rules = rules
        self.shown = [*report_columns, ERRORS_COLUMN]
        self._earlier = {entity.version: entity for entity in previous_rules}
        self._extracts = DatePartitionedTable(spark, lake.raw(rules.name))
        self._folder = lake.restated(rules.name, rules.version)

    def _outdated(self, end_date: Day | None) -> dict[str, Entity]:
        """Map each outdated date, up to and including ``end_date``, to the rules that it was built with."""
        dates = (
            day
            for day in self._extracts.schemas
            if end_date is None or day <= str(end_date)
        )
        versions = {
            day: outputs.read_rules_version(self.spark, self.lake, self.rules.name, day)
            for day in dates
        }
        if unknown_versions := set(versions.values()) - {
            self.rules.version,
            *self._earlier,
        }:
            raise ValueError(
                f"Some dates were built with rules that were not given: {', '.join(sorted(unknown_versions))}."
            )
        return {
            day: self._earlier[version]
            for day, version in versions.items()
            if version != self.rules.version
        }

    def _compare(self, raw_df: DataFrame, old_rules: Entity) -> DataFrame:
        df = conform_schema(raw_df, [], {"src_row": "long"}).select(
            F.struct("*").alias("_raw")
        )
        for side, entity in (("_old", old_rules), ("_new", self.rules)):
            errors = (
                F.when(entity.rejected, entity.violations)
                .otherwise(F.array())
                .alias(ERRORS_COLUMN)
            )
            cleaned_df = entity.clean(df.select("*", "_raw.*"))
            df = cleaned_df.select(
                *df.columns, F.struct(*entity.columns, errors).alias(side)
            )
        was_accepted, is_accepted = (
            F.size(F.col(side)[ERRORS_COLUMN]) == 0 for side in ("_old", "_new")
        )
        return df.where(
            (was_accepted | is_accepted) & (F.col("_old") != F.col("_new"))
        ).select(
            F.col("_raw.ingest_date").cast("string").alias("etl_date"),
            "_raw.src_row",
            F.coalesce("_new.user_id", "_old.user_id").alias("user_id"),
            *(
                F.col(f"_{side}")[name].alias(f"{side}_{name}")
                for name in self.shown
                for side in ("old", "new")
            ),
        )

    def _changes(self, rules_by_date: dict[str, Entity]) -> DataFrame:
        dates_by_rules = defaultdict(list)
        for day, old_rules in rules_by_date.items():
            dates_by_rules[old_rules].append(day)
        batches = [
            (raw_df, old_rules)
            for old_rules, dates in dates_by_rules.items()
            for _, raw_df in self._extracts.generations(dates)
        ]
        empty_batch = (
            create_empty_df(self.spark, f"{self.rules.raw_schema}, ingest_date date"),
            self.rules,
        )
        return reduce(
            DataFrame.union,
            (self._compare(*batch) for batch in batches or [empty_batch]),
        )

    def preview(self, end_date: Day | None = None) -> DataFrame:
        """Return the rows that :meth:`run` would change, without writing anything."""
        return self._changes(self._outdated(end_date))

    def run(self, end_date: Day | None = None) -> DataFrame:
        """Rebuild the outdated dates and return the rows changed by this and all earlier runs for this rules version.

        Each date's changes are written first and its version last, so repeating the call resumes an interrupted run.
        """
        outdated = list(self._outdated(end_date).items())
        for start in range(0, len(outdated), outputs.DATES_PER_JOB):
            job_dates = dict(outdated[start : start + outputs.DATES_PER_JOB])
            overwrite_dates(
                self._changes(job_dates), self._folder, "etl_date", list(job_dates)
            )
            accepted_table = DatePartitionedTable(
                self.spark, self.lake.accepted(self.rules.name), "etl_date", job_dates
            )
            passthrough_columns = outputs.get_passthrough_columns(
                accepted_table, self.rules
            )
            outputs.write_generations(
                self.spark,
                self._extracts.generations(job_dates),
                self.rules,
                self.lake,
                passthrough_columns,
            )
        return read_partitioned(self.spark, self._folder, self._changes({}).schema)
