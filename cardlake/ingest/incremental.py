"""Watermark-based incremental extraction of batches added since the last run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from cardlake.lake import Lake
from cardlake.sinks.dated import land_extract
from cardlake.sources.warehouse import Warehouse
from cardlake.storage import Journal


@dataclass(frozen=True)
class Watermark:
    """A completed run's number and the maximum ``ingest_date`` landed so far."""

    run_no: int = 0
    landed_through: str | None = None


class IncrementalExtract:
    """Lands the rows of a growing warehouse table whose ``ingest_date`` is after the stored watermark.

    The watermark advances only after the write succeeds. If a run fails in between, the retry overwrites the same
    date partitions, so no rows are lost or duplicated. Each row is tagged with the ``run_no`` that extracted it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Warehouse,
        table: str,
        lake: Lake,
        entity: str = "transactions",
    ):
        self.source = source
        self.table = table
        self.folder = lake.raw(entity)
        self._journal = Journal(spark, lake.state(f"extract_{entity}"))

    def progress(self) -> Watermark:
        return Watermark(**(self._journal.latest() or {}))

    def land(self, run_no: int) -> Watermark | None:
        """Write new rows to the raw zone and return the watermark to commit, or ``None`` if there were none."""
        watermark = self.progress().landed_through
        df = self.source.table(self.table)
        if watermark is not None:
            df = df.where(F.col("ingest_date") > F.lit(watermark).cast("date"))
        observation = Observation()
        df = df.withColumn("run_no", F.lit(run_no)).observe(
            observation, F.max("ingest_date").cast("string").alias("date")
        )
        return (
            Watermark(run_no, observation.get["date"])
            if land_extract(df, self.folder).row_count
            else None
        )

    def run(self, run_no: int | None = None) -> Watermark:
        """Land new rows and commit the watermark. ``run_no`` defaults to the last committed run number plus one."""
        new_watermark = self.land(
            self.progress().run_no + 1 if run_no is None else run_no
        )
        if new_watermark is not None:
            self._journal.append(vars(new_watermark))
        return self.progress()
