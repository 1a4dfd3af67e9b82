"""Entry points that run the curation jobs on a directory of raw tables.

Output tables are written to a new scratch lake in the work directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.curation import cards, dimensions
from cardlake.inputs import (
    accepted_card_updates,
    accepted_cards,
    accepted_transactions,
    accepted_users,
    read_transaction_keys,
)
from cardlake.lake import Lake
from cardlake.plans import USERS
from cardlake.sinks.dated import read_partitioned, replace_folder
from cardlake.sources.scans import scan_table

# Incremental jobs load batches up to and including this date in the first run, and later batches in the second.
FIRST_RUN_END_DATE = "2025-08-31"


def _split_batches_by_date(
    batches_df: DataFrame, through: str
) -> tuple[DataFrame, DataFrame]:
    in_first_run = F.col("ingest_date") <= F.lit(through).cast("date")
    return batches_df.where(in_first_run), batches_df.where(~in_first_run)


def _write_and_read_back(df: DataFrame, table: str) -> DataFrame:
    path = Lake.scratch(df.sparkSession, table).published(table)
    replace_folder(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_card_updates(
    spark: SparkSession, data_dir: str, through: str = FIRST_RUN_END_DATE
) -> DataFrame:
    """Upsert all update batches into the initial snapshot and return the current cards table."""
    lake = Lake.scratch(spark, "current-cards")
    table = cards.current_cards(spark, lake.published("current_cards"))
    cards.initialize_current_cards(table, accepted_cards(spark, data_dir))
    for updates_df in _split_batches_by_date(
        scan_table(spark, data_dir, "card_updates"), through
    ):
        cards.apply_card_drops(table, updates_df, lake.quarantine("card_updates"))
    return table.read()


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each card's limit, number, expiry and dark-web flag."""
    return _write_and_read_back(
        cards.card_history(
            accepted_cards(spark, data_dir), accepted_card_updates(spark, data_dir)
        ),
        "card_history",
    )


def credit_limit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the credit limit in effect on its date."""
    return cards.credit_limit_as_of(
        accepted_transactions(spark, data_dir),
        accepted_cards(spark, data_dir),
        accepted_card_updates(spark, data_dir),
        read_transaction_keys(spark, data_dir),
    )


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added, removed or changed between two full snapshots."""
    next_snapshot_df = USERS.accepted(scan_table(spark, data_dir, "raw_users_next"))
    return dimensions.snapshot_diff(
        accepted_users(spark, data_dir), next_snapshot_df, "user_id"
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized table of transactions with card and user attributes."""
    enriched_df = dimensions.enrich_with_dimensions(
        accepted_transactions(spark, data_dir),
        accepted_cards(spark, data_dir),
        accepted_users(spark, data_dir),
        read_transaction_keys(spark, data_dir),
    )
    return _write_and_read_back(enriched_df, "wide_transactions")


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a merchant dimension from the merchant columns of the transactions."""
    return dimensions.merchant_directory(accepted_transactions(spark, data_dir))
