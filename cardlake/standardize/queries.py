"""Standardization jobs over a directory of raw tables. Each writes to a new scratch lake and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import inputs
from cardlake.inputs import DEFAULT_ETL_DATE
from cardlake.lake import Lake
from cardlake.operators.rules import ERRORS_COLUMN
from cardlake.plans import CARDS, ENTITIES, TRANSACTIONS, USERS
from cardlake.session import run_concurrently
from cardlake.sinks.dated import read_partitioned
from cardlake.sources.csv_files import parse_csv_records
from cardlake.sources.scans import scan_table
from cardlake.standardize import outputs, replay, routes
from cardlake.storage import materialize


def _standardize(
    spark: SparkSession, data_dir: str, entity: str, etl_date: str
) -> Lake:
    lake = Lake.scratch(spark, entity)
    outputs.write_date(
        inputs.read_raw_table(spark, data_dir, entity), ENTITIES[entity], lake, etl_date
    )
    return lake


def _standardize_and_read_accepted(
    spark: SparkSession, data_dir: str, entity: str, etl_date: str
) -> DataFrame:
    return spark.read.parquet(
        _standardize(spark, data_dir, entity, etl_date).accepted(entity, etl_date)
    )


def _standardize_and_read_quarantine(
    spark: SparkSession, data_dir: str, entity: str, etl_date: str, *columns: str
) -> DataFrame:
    lake = Lake.scratch(spark, entity)
    plan = ENTITIES[entity]
    outputs.write_quarantine(
        plan.bad(plan.prepare(inputs.read_raw_table(spark, data_dir, entity))),
        lake,
        entity,
        etl_date,
    )
    return spark.read.parquet(lake.quarantine(entity, etl_date)).select(
        "src_row", *columns, ERRORS_COLUMN
    )


def standardize_transactions(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Validate transactions, write the accepted, quarantine and summary outputs, and return the accepted rows."""
    return _standardize_and_read_accepted(spark, data_dir, TRANSACTIONS.name, etl_date)


def standardize_cards(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Validate the latest record for each card, write all three outputs, and return the accepted rows."""
    return _standardize_and_read_accepted(spark, data_dir, CARDS.name, etl_date)


def standardize_users(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Deduplicate and validate users, write all three outputs, and return the accepted rows."""
    return _standardize_and_read_accepted(spark, data_dir, USERS.name, etl_date)


def quarantine_transactions(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Quarantine the rejected transactions and return them with all of their error codes."""
    columns = (
        "user_id",
        "card_id",
        "amount",
        "transaction_datetime",
        "txn_time",
        "merchant_city",
    )
    return _standardize_and_read_quarantine(
        spark, data_dir, TRANSACTIONS.name, etl_date, *columns
    )


def quarantine_cards(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Quarantine the rejected cards and return them with their blocking and advisory error codes."""
    return _standardize_and_read_quarantine(
        spark,
        data_dir,
        CARDS.name,
        etl_date,
        "user_id",
        "card_id",
        "card_number",
        "created_at",
    )


def quarantine_users(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Quarantine the rejected users and return them with their blocking and advisory error codes."""
    return _standardize_and_read_quarantine(
        spark,
        data_dir,
        USERS.name,
        etl_date,
        "user_id",
        "person_name",
        "age_current",
        "fico_score",
        "zipcode",
    )


def card_files_to_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the card files into the raw zone, build one snapshot per ingest date, and return all snapshots."""
    lake = Lake.scratch(spark, "card-route")
    files = scan_table(spark, data_dir, "card_files")
    routes.ingest_card_files(files, lake)
    records = parse_csv_records(files, CARDS.fields).withColumn(
        "etl_date", F.col("ingest_date").cast("string")
    )
    return read_partitioned(
        spark,
        lake.accepted(CARDS.name),
        CARDS.project(CARDS.clean(records), ["etl_date"]).schema,
    )


def user_files_to_standardized(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Ingest the user files into the raw zone, assign user IDs, and return the standardized snapshot."""
    lake = Lake.scratch(spark, "user-route")
    routes.ingest_user_files(scan_table(spark, data_dir, "user_files"), lake, etl_date)
    return spark.read.parquet(lake.accepted(USERS.name, etl_date))


def archives_to_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives, standardize their cards and users, and return the row counts per date."""
    return routes.archive_route(
        scan_table(spark, data_dir, "source_archives"),
        Lake.scratch(spark, "archive-route"),
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Standardize transactions, replay the quarantine until no more rows are released, and return the released rows."""
    lake, cards = run_concurrently(
        spark,
        lambda: _standardize(spark, data_dir, TRANSACTIONS.name, etl_date),
        lambda: materialize(
            inputs.accepted_cards(spark, data_dir).select("user_id", "card_id"), "cards"
        ),
    )
    while replay.replay_quarantine(spark, lake, etl_date, cards):
        pass
    released = replay.read_released_rows(spark, lake, etl_date)
    return released.select(
        F.col(replay.RELEASED_FROM).alias("src_row"), *TRANSACTIONS.columns
    )
