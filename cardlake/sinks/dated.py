"""Parquet and JSON datasets that are overwritten by date partition."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.lake import Day, date_partition_path, iso_day
from cardlake.session import run_concurrently, create_empty_df
from cardlake.storage import exists, open_files

log = logging.getLogger(__name__)


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows")), observation


def replace_folder(rows: DataFrame, folder: str) -> int:
    """Overwrite ``folder`` with ``rows`` as Parquet, even if empty. Return the row count observed during the write."""
    observed_df, observation = _observe_row_count(rows)
    observed_df.write.mode("overwrite").parquet(folder)
    return observation.get["rows"]


def write_json(rows: DataFrame, folder: str, single_file: bool = False) -> int:
    """Overwrite ``folder`` with ``rows`` as JSON Lines and return the row count. ``single_file`` suits small reports."""
    observed_df, observation = _observe_row_count(
        rows.repartition(1) if single_file else rows
    )
    observed_df.write.mode("overwrite").json(folder)
    return observation.get["rows"]


def overwrite_partitions(
    rows: DataFrame,
    folder: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
) -> int:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the row count.

    Existing files are kept until the whole job has succeeded.
    """
    observed_df, observation = _observe_row_count(rows)
    writer = (
        observed_df.write.format(file_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    with open_files(rows.sparkSession):
        writer.partitionBy(*partition_columns).save(folder)
    return observation.get["rows"]


def overwrite_dates(
    rows: DataFrame, folder: str, column: str, dates: Sequence[str]
) -> dict[str, int]:
    """Overwrite the ``column=D`` partition of each given date with that date's rows, and return row counts by date.

    Dynamic partition overwrite skips dates that have no rows, so those partitions are truncated explicitly.
    """
    rows = rows.where(F.col(column).isin(*dates))
    if len(dates) == 1:
        return {
            dates[0]: replace_folder(
                rows.drop(column), date_partition_path(folder, column, dates[0])
            )
        }
    observation = Observation()
    count_exprs = [F.count_if(F.col(column) == day).alias(day) for day in dates]
    overwrite_partitions(rows.observe(observation, *count_exprs), folder, [column])
    counts = observation.get
    truncate_dates(
        rows.sparkSession,
        folder,
        column,
        [d for d in dates if not counts[d]],
        rows.drop(column).schema,
    )
    return counts


def truncate_dates(
    spark: SparkSession,
    folder: str,
    column: str,
    dates: Sequence[str],
    schema: StructType,
) -> None:
    """Overwrite each date's partition with an empty dataset that has the given schema."""
    empty_df = create_empty_df(spark, schema)
    run_concurrently(
        spark,
        *[
            lambda day=day: replace_folder(
                empty_df, date_partition_path(folder, column, day)
            )
            for day in dates
        ],
    )


def read_partitioned(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read partitioned Parquet with the given schema and column order; empty if ``folder`` does not exist."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .select(*[f"`{name}`" for name in schema.names])
    )


@dataclass(frozen=True)
class Landed:
    row_count: int
    columns: list[str]


def land_extract(
    rows: DataFrame, folder: str, ingest_date: Day | None = None
) -> Landed:
    """Write an extract to ``<folder>/ingest_date=D``, replacing those dates. The source is read once.

    D is the given date, or else each row's own ``ingest_date``. An empty extract writes nothing, so an earlier
    snapshot of the same date survives. A source column that the given date displaces becomes ``source_ingest_date``.
    """
    columns = rows.columns
    if ingest_date is not None:
        rows = rows.withColumnRenamed("ingest_date", "source_ingest_date")
        rows = rows.withColumn("ingest_date", F.lit(iso_day(ingest_date)).cast("date"))
    result = Landed(overwrite_partitions(rows, folder, ["ingest_date"]), columns)
    if result.row_count:
        log.info(
            "Landed %d rows in %s with columns %s", result.row_count, folder, columns
        )
    else:
        log.warning("The extract for %s is empty; nothing was written.", folder)
    return result
