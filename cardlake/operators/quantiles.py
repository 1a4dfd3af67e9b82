"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each bucket spans 0.4% of its magnitude, so a full-range decimal(18) column needs fewer than 22,000 buckets.
BUCKETS_PER_LOG_UNIT = 256


def _bucket(value: Column) -> Column:
    number = value.cast("double")
    return (
        F.signum(number) * F.floor(F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)
    ).cast("int")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group with non-null values, with the value at rank ``ceil(q * n)`` for each named quantile.

    Groups are never fully sorted. Rows are aggregated into counts per distinct value, a per-group histogram locates
    the bucket containing each target rank, and only that bucket is sorted. Null is treated as a regular key value.
    """
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg((F.sum(weight_col) if weight_col else F.count("*")).alias("_rows"))
        .select(
            F.struct(*keys, _bucket(F.col(value_col)).alias("_bucket")).alias("_place"),
            value_col,
            "_rows",
        )
    )

    window = Window.partitionBy(*keys)
    histogram = (
        counts.groupBy("_place")
        .agg(F.sum("_rows").alias("_rows"))
        .select("_place", "_place.*", "_rows")
    )
    offset = F.sum("_rows").over(window.orderBy("_bucket")) - F.col("_rows")
    total = F.sum("_rows").over(window)
    target_ranks = [
        F.struct(
            F.lit(name).alias("_name"),
            F.expr(
                f"(_total * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
            ).alias("_at"),
        )
        for name, q in quantiles.items()
    ]
    targets = (
        histogram.withColumns({"_before": offset, "_total": total})
        .select("_place", "_rows", "_before", F.inline(F.array(*target_ranks)))
        .withColumn("_at", F.col("_at") - F.col("_before"))
        .where(F.col("_at").between(1, F.col("_rows")))
        .select(F.col("_place").alias("_target"), "_name", "_at")
    )

    rank_reached = F.sum("_rows").over(
        Window.partitionBy("_place", "_name").orderBy(value_col)
    ) >= F.col("_at")
    candidates = counts.join(
        targets, F.col("_place").eqNullSafe(F.col("_target"))
    ).withColumn("_reached", rank_reached)
    quantile_aggs = [
        F.min(
            F.when(F.col("_reached") & (F.col("_name") == name), F.col(value_col))
        ).alias(name)
        for name in quantiles
    ]
    return candidates.groupBy(*[F.col("_place")[key].alias(key) for key in keys]).agg(
        *quantile_aggs
    )
