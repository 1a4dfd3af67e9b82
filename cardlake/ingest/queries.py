"""Ingestion jobs bound to a folder of raw tables. Each writes to a scratch lake and reads the result back."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.ingest import inspection, loads
from cardlake.inputs import DEFAULT_ETL_DATE, RAW_TABLES
from cardlake.lake import Lake
from cardlake.operators.shape import table_shape
from cardlake.plans import cards
from cardlake.session import run_concurrently
from cardlake.sinks.dated import land_extract, read_partitioned
from cardlake.sources.scans import scan_snapshot_as_of, scan_table
from cardlake.storage import work_folder

FILE_TABLES = {"cards": "card_files", "users": "user_files"}
WAREHOUSE_TABLE = RAW_TABLES["transactions"]

MONTHLY_CATEGORY_COUNTS_SQL = f"""
    SELECT txn_year, txn_month, mcc, count(*) AS row_count, count(DISTINCT user_no) AS user_count
    FROM {WAREHOUSE_TABLE}
    GROUP BY txn_year, txn_month, mcc;
"""
EMPTY_RESULT_SQL = (
    f"SELECT txn_year, txn_month, mcc FROM {WAREHOUSE_TABLE} WHERE false;"
)


def _write_and_read_back(df: DataFrame) -> DataFrame:
    folder = Lake.scratch(df.sparkSession, "extract").raw("transactions")
    land_extract(df, folder)
    return read_partitioned(df.sparkSession, folder, df.schema)


def read_dated_snapshot(
    spark: SparkSession, data_dir: str, day: str = "2025-07-04"
) -> DataFrame:
    """Land all extracts, then read the latest snapshot as of ``day``."""
    df = scan_table(spark, data_dir, WAREHOUSE_TABLE)
    folder = Lake.scratch(spark, "extract").raw("transactions")
    land_extract(df, folder)
    return scan_snapshot_as_of(spark, folder, day, df.schema).select(*df.columns)


def check_card_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each cards file against the expected columns."""
    return inspection.validate_headers(
        scan_table(spark, data_dir, "card_files"), cards.FIELDS
    )


def infer_card_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each cards file from all of its values."""
    return inspection.infer_column_types(scan_table(spark, data_dir, "card_files"))


def user_file_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each users file's layout and quarantine its corrupt records."""
    lake = Lake.scratch(spark, "read-report")
    return inspection.read_report(
        scan_table(spark, data_dir, "user_files"), lake.quarantine("user_records")
    )


def user_feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the users feed."""
    return inspection.field_census(scan_table(spark, data_dir, "user_files"))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of each raw table, as a check that it is readable."""
    shape_dfs = [
        table_shape(scan_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLES.values()
    ]
    return reduce(DataFrame.unionByName, shape_dfs)
