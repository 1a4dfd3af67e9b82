"""Standardized datasets, derived on the fly from a folder of raw tables.

The ``queries`` module of each package binds its jobs to such a folder. The jobs themselves take DataFrames, so they
can also run against a lake's standardized zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import CARDS, TRANSACTIONS, USERS
from cardlake.sources.scans import scan_table

# Default business date used when standardizing an entire folder of raw tables.
DEFAULT_ETL_DATE = "2025-10-15"

RAW_TABLES = {
    "transactions": "raw_transactions",
    "cards": "raw_cards",
    "users": "raw_users",
}
LINEAGE_COLUMNS = ("src_row", "ingest_date")


def read_raw_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    return scan_table(spark, data_dir, RAW_TABLES[entity])


def read_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card key of every raw transaction. Only two columns are read, making hot key detection cheap."""
    return TRANSACTIONS.clean(read_raw_table(spark, data_dir, "transactions")).select(
        *CARDS.key
    )


def accepted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted transactions with ``src_row`` and ``ingest_date``. Duplicates are kept."""
    return TRANSACTIONS.accepted(
        read_raw_table(spark, data_dir, "transactions"), keep=LINEAGE_COLUMNS
    )


def accepted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return CARDS.accepted(read_raw_table(spark, data_dir, "cards"))


def accepted_card_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted card updates with ``ingest_date``, deduplicated within each ingest date."""
    return CARDS.accepted(
        scan_table(spark, data_dir, "card_updates"), per=["ingest_date"]
    )


def accepted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return USERS.accepted(read_raw_table(spark, data_dir, "users"))
