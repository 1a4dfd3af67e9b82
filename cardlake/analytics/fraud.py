"""Fraud rate and terminal error reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.numbers import sum_money
from cardlake.functions.text import NO_ERROR
from cardlake.plans.cards import CARD_KEY
from cardlake.storage import materialize

CUBE_COLUMNS = ("use_chip", "mcc", "weekday", "hour")


def fraud_rate_cube(
    transactions: DataFrame, columns: Sequence[str] = CUBE_COLUMNS
) -> DataFrame:
    """Compute volume and fraud metrics for every combination of ``columns``. In subtotal rows, null means "all".

    Pre-aggregates at the finest grain, so the cube expands aggregated rows rather than individual transactions.
    """
    pre_aggregated_df = transactions.groupBy(*columns).agg(
        F.count("*").alias("rows"),
        F.count_if("is_fraud").alias("fraud_rows"),
        F.sum("amount").alias("net"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud"),
    )
    return pre_aggregated_df.cube(*columns).agg(
        F.sum("rows").alias("transaction_count"),
        F.sum("fraud_rows").alias("fraud_count"),
        (F.sum("fraud_rows") / F.sum("rows")).alias("fraud_rate"),
        sum_money(F.col("net")).alias("net_amount"),
        sum_money(F.col("fraud")).alias("fraud_amount"),
    )


def error_breakdown(transactions: DataFrame) -> DataFrame:
    """Count transactions, frauds and cards per terminal error and channel, with the share of the channel's rows."""
    has_errors = F.col("errors") != NO_ERROR
    # Error-free rows only feed the channel totals, so null their card key to aggregate them to one row per channel.
    card_key_cols = [F.when(has_errors, F.col(name)).alias(name) for name in CARD_KEY]
    counts_df = transactions.groupBy("use_chip", "errors", *card_key_cols).agg(
        F.count("*").alias("rows"), F.count_if("is_fraud").alias("fraud_rows")
    )
    counts_df = materialize(counts_df, "error-lists")
    error_tokens = F.transform(
        F.split("errors", ","), lambda token: F.upper(F.trim(token))
    )
    error_names = F.array_except(error_tokens, F.lit(["", NO_ERROR]))
    errors_df = (
        counts_df.withColumn("error_name", F.explode(error_names))
        .groupBy("error_name", "use_chip")
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.sum("fraud_rows").alias("fraud_count"),
            F.count_distinct(*CARD_KEY).alias("card_count"),
        )
    )
    # Safe to broadcast: one row for each of the four channels.
    channel_totals_df = F.broadcast(
        counts_df.groupBy("use_chip").agg(F.sum("rows").alias("channel_rows"))
    )
    channel_share = (F.col("transaction_count") / F.col("channel_rows")).alias(
        "channel_share"
    )
    return errors_df.join(channel_totals_df, "use_chip").select(
        *errors_df.columns, channel_share
    )
