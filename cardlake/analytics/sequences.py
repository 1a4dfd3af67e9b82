"""Per-card transaction sequence analysis. Duplicates of a raw row are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import epoch_minute
from cardlake.functions.labels import UNKNOWN
from cardlake.functions.numbers import MONEY_TOTAL_TYPE
from cardlake.functions.times import MINUTES_PER_DAY, MINUTES_PER_HOUR
from cardlake.operators.timeline import (
    find_successors_within,
    asof_join,
    add_trailing_sums,
)
from cardlake.plans.cards import CARD_KEY
from cardlake.storage import materialize


def _with_epoch_minute(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn(
        "minute", epoch_minute(F.col("transaction_datetime"))
    )


def _filter_purchases(transactions: DataFrame) -> DataFrame:
    return _with_epoch_minute(
        transactions.where((F.col("amount") > 0) & (F.col("merchant_name") != UNKNOWN))
    )


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Return each transaction with its card's trailing 1-hour and 24-hour activity and the minutes since last use."""
    columns = ["src_row", *CARD_KEY, "transaction_datetime"]
    deduped_df = materialize(
        _with_epoch_minute(transactions.select(*columns, "amount").distinct()),
        "velocity",
    )
    trailing_sums = {
        "count_1h": (F.lit(1), MINUTES_PER_HOUR),
        "count_24h": (F.lit(1), MINUTES_PER_DAY),
        "amount_24h": (F.col("amount"), MINUTES_PER_DAY),
    }
    return add_trailing_sums(deduped_df, CARD_KEY, trailing_sums).select(
        *columns,
        "count_1h",
        "count_24h",
        F.col("amount_24h").cast(MONEY_TOTAL_TYPE),
        (F.col("minute") - F.col("previous_minute")).alias("minutes_since_previous"),
    )


def repeat_charges(transactions: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Find purchases within ``within_minutes`` of the previous one with the same batch, card, merchant and amount."""
    charge_key = [*CARD_KEY, "merchant_name", "amount"]
    repeats_df = find_successors_within(
        _filter_purchases(transactions),
        ["ingest_date", *charge_key],
        "src_row",
        within_minutes,
        ["transaction_datetime"],
    )
    prev_id = F.col("previous_id").alias("previous_src_row")
    return repeats_df.select(
        "src_row",
        prev_id,
        *charge_key,
        "transaction_datetime",
        F.col("minutes_apart").cast("int"),
    )


def match_refunds(transactions: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each refund to the latest prior purchase with the same card, merchant and amount, or nulls if none."""
    columns = ["src_row", *CARD_KEY, "merchant_name", "amount", "transaction_datetime"]
    refunds = _with_epoch_minute(
        transactions.where(F.col("amount") < 0).select(*columns).distinct()
    )
    refunds = materialize(refunds.withColumn("price", -F.col("amount")), "refunds")
    join_keys = [*CARD_KEY, "merchant_name", "price"]
    purchases = (
        _filter_purchases(transactions)
        .withColumnRenamed("amount", "price")
        .select(*join_keys, "minute", "src_row")
    )
    return asof_join(
        refunds, purchases, join_keys, "src_row", within_days * MINUTES_PER_DAY
    ).select(
        *columns,
        F.col("matched_id").alias("purchase_src_row"),
        (F.col("minute") - F.col("matched_minute")).cast("int").alias("minutes_after"),
    )
