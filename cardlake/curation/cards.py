"""Current-state and history tables for cards, built from an initial snapshot and incremental update batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.operators.dedup import latest_per_key
from cardlake.operators.joins import lookup
from cardlake.plans.cards import CARD_KEY, CARDS
from cardlake.session import cached
from cardlake.sinks.dated import overwrite_partitions
from cardlake.sinks.table import MergeOnReadTable

TRACKED_COLUMNS = (
    "credit_limit_amount",
    "card_last4",
    "expires_year",
    "expires_month",
    "card_on_dark_web_bool",
)


def current_cards(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the merge-on-read table that holds the latest record for each card."""
    return MergeOnReadTable(
        spark,
        path,
        lambda df: latest_per_key(df, CARD_KEY, ["updated_on"], tiebreak=()),
    )


def initialize_current_cards(table: MergeOnReadTable, cards: DataFrame) -> None:
    """Overwrite the current cards table with a full snapshot of accepted cards."""
    table.reset(
        cards.select(*CARDS.columns, F.lit(None).cast("date").alias("updated_on"))
    )


def apply_card_drops(
    table: MergeOnReadTable, raw_updates: DataFrame, quarantine_path: str
) -> None:
    """Standardize each ``ingest_date`` batch of ``raw_updates`` independently and upsert the accepted records.

    The record from the latest batch replaces a card's entire row, so batches can be applied together or replayed.
    Rejected records are quarantined first, then the table is updated in a single commit.
    """
    with cached(CARDS.prepare(raw_updates, per=["ingest_date"])) as prepared_df:
        overwrite_partitions(CARDS.bad(prepared_df), quarantine_path, ["ingest_date"])
        upserts_df = CARDS.good(prepared_df, ["ingest_date"]).select(
            *CARDS.columns, F.col("ingest_date").alias("updated_on")
        )
        table.add(upserts_df)


def _build_card_versions(
    cards: DataFrame, updates: DataFrame, columns: tuple[str, ...]
) -> tuple[DataFrame, Window]:
    """Union the snapshot and updates, and return them with a per-card window ordered by ``valid_from``.

    ``valid_from`` is null for snapshot rows. Each card has at most one row per batch.
    """
    updates_df = updates.select(
        *CARD_KEY, *columns, F.col("ingest_date").alias("valid_from")
    )
    versions_df = updates_df.unionByName(
        cards.select(*CARD_KEY, *columns), allowMissingColumns=True
    )
    return versions_df, Window.partitionBy(*CARD_KEY).orderBy(
        F.asc_nulls_first("valid_from")
    )


def card_history(
    cards: DataFrame,
    updates: DataFrame,
    tracked_cols: tuple[str, ...] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history with a new version for each change to a card's ``tracked_cols``.

    Each version is valid from its ingest date until that of the next version.
    """
    versions_df, window = _build_card_versions(cards, updates, tracked_cols)
    values = F.struct(*tracked_cols)
    changes_df = versions_df.withColumn(
        "changed", ~values.eqNullSafe(F.lag(values).over(window))
    ).where("changed")
    valid_to = F.lead("valid_from").over(window)
    return changes_df.select(
        *CARD_KEY,
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *tracked_cols,
    )


def credit_limit_as_of(
    transactions: DataFrame,
    cards: DataFrame,
    updates: DataFrame,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join each transaction to the credit limit in effect on its date and flag amounts over the limit.

    ``keys_df`` is a cheaper-to-scan source of the transactions' card keys, used to detect skewed keys.
    """
    versions_df, window = _build_card_versions(cards, updates, ("credit_limit_amount",))
    limit_source = F.when(F.isnull("valid_from"), "snapshot").otherwise("update")
    periods_df = versions_df.withColumns(
        {"valid_to": F.lead("valid_from").over(window), "limit_source": limit_source}
    )

    txn_date = F.col("transaction_datetime").cast("date")
    in_period = F.coalesce(F.col("valid_from") <= txn_date, F.lit(True)) & F.coalesce(
        txn_date < F.col("valid_to"), F.lit(True)
    )
    columns = ["src_row", *CARD_KEY, "transaction_datetime", "amount"]
    return lookup(
        transactions.select(*columns),
        periods_df,
        CARD_KEY,
        "left",
        in_period,
        sized_by=keys_df,
    ).select(
        *columns,
        F.coalesce("limit_source", F.lit("none")).alias("limit_source"),
        F.col("valid_from").alias("limit_date"),
        "credit_limit_amount",
        (F.col("amount") > F.col("credit_limit_amount")).alias("over_limit"),
    )
