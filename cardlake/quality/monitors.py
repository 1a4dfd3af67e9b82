"""Monitors for source drift, late-arriving data and outliers in accepted transactions."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.numbers import sum_money
from cardlake.operators.joins import lookup
from cardlake.operators.quantiles import exact_quantiles
from cardlake.operators.shape import melt
from cardlake.storage import materialize

DRIFT_COLUMNS = ("use_chip", "mcc", "merchant_state", "hour", "is_fraud")


def find_amount_outliers(transactions: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return purchases more than ``iqr_multiplier`` interquartile ranges above their merchant category's Q3."""
    purchases = transactions.where(F.col("amount") > 0).select(
        "src_row", "mcc", "amount"
    )
    quartiles = exact_quantiles(
        purchases, ["mcc"], "amount", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    upper_fence = (F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))).cast(
        "decimal(20,2)"
    )
    fences = materialize(quartiles.withColumn("upper_fence", upper_fence), "fences")
    return lookup(
        purchases, fences, ["mcc"], "inner", F.col("amount") > F.col("upper_fence")
    )


def compute_arrival_lags(transactions: DataFrame, on_time_days: int = 7) -> DataFrame:
    """Count the future-dated, on-time and late rows in each batch, and report its maximum arrival lag."""
    lag_days = F.datediff("ingest_date", F.col("transaction_datetime").cast("date"))
    totals_by_lag = transactions.groupBy("ingest_date", lag_days.alias("lag")).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    lag = F.col("lag")
    is_late = lag > on_time_days
    conditions = {
        "future_rows": lag < 0,
        "on_time_rows": lag.between(0, on_time_days),
        "late_rows": is_late,
    }
    return totals_by_lag.groupBy("ingest_date").agg(
        *[
            F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
        sum_money(F.when(is_late, F.col("amount"))).alias("late_amount"),
        F.count_if(is_late).alias("late_days"),
        F.max(lag).alias("max_lag_days"),
    )


def compute_batch_drift(
    transactions: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the total variation distance from the previous batch and the new value count, per batch and column.

    The distance is one minus the overlap of the two distributions. The overlap is summed with integer arithmetic,
    so identical distributions give exactly 0. Each window partition holds one row per batch, and the broadcast
    table holds one row per batch and column.
    """
    counts = (
        melt(transactions, columns, keep=["ingest_date"])
        .groupBy("ingest_date", "column_name", "value")
        .count()
    )
    counts = materialize(counts, "drift")

    batch_window = Window.partitionBy("column_name").orderBy("ingest_date")
    batch_totals = (
        counts.groupBy("ingest_date", "column_name")
        .agg(F.sum("count").cast("decimal(18,0)").alias("rows"))
        .withColumns(
            {
                "previous_date": F.lag("ingest_date").over(batch_window),
                "previous_rows": F.lag("rows").over(batch_window),
            }
        )
        .where(F.isnotnull("previous_date"))
    )
    last_seen = F.lag(F.struct("ingest_date", "count")).over(
        Window.partitionBy("column_name", "value").orderBy("ingest_date")
    )
    joined = counts.withColumn("last_seen", last_seen).join(
        F.broadcast(batch_totals), ["ingest_date", "column_name"]
    )

    prev_count = F.when(
        F.col("last_seen.ingest_date") == F.col("previous_date"),
        F.col("last_seen.count"),
    ).otherwise(0)
    overlap = F.least(
        F.col("count") * F.col("previous_rows"), prev_count * F.col("rows")
    )
    denominator = F.first(F.col("rows") * F.col("previous_rows"))
    return joined.groupBy("ingest_date", "column_name", "previous_date").agg(
        (
            (denominator - F.sum(overlap)).cast("double") / denominator.cast("double")
        ).alias("distance"),
        F.count_if(prev_count == 0).alias("new_values"),
    )
