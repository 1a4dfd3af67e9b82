"""Approximate monitoring metrics from mergeable sketches, for volumes where exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.operators.shape import melt
from cardlake.sinks.dated import read_partitioned, overwrite_partitions

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# At most 100 KB per sketch and a rank error of 0.07%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
# Keeps the count error below 0.03% of the total rows.
MAX_TRACKED_KEYS = 10_000

_SKETCH_SCHEMA = "measure string, row_count long, sketch binary, ingest_date date"
_MEASURES = ("users", "cards", "merchants")


def _task_group() -> Column:
    """Return a key that pre-merges sketches in groups of 256 tasks, so no single task reads every task's sketch."""
    return F.shiftright(F.spark_partition_id(), 8).alias("task_group")


def store_distinct_sketches(raw: DataFrame, folder: str) -> None:
    """Write HyperLogLog sketches of users, cards and merchants per batch in ``raw``, overwriting those batches."""
    card_hash = F.when(
        F.isnotnull("user_no") & F.isnotnull("card_index"),
        F.xxhash64("user_no", "card_index"),
    )
    measures = zip(_MEASURES, (F.col("user_no"), card_hash, F.col("merchant_name")))
    partial_sketches = raw.groupBy("ingest_date", _task_group()).agg(
        F.count("*").alias("rows"),
        *[
            F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
            for name, value in measures
        ],
    )
    merged = partial_sketches.groupBy("ingest_date").agg(
        F.sum("rows").alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in _MEASURES],
    )
    sketches = merged.unpivot(
        ["ingest_date", "row_count"], list(_MEASURES), "measure", "sketch"
    )
    overwrite_partitions(sketches, folder, ["ingest_date"])


def estimate_cumulative_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct users, cards and merchants using only the stored sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("measure").orderBy("ingest_date")
    )
    estimates = read_partitioned(
        spark, folder, StructType.fromDDL(_SKETCH_SCHEMA)
    ).withColumns(
        {
            "in_batch": F.hll_sketch_estimate("sketch"),
            "to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    )
    pivot_columns = [
        F.max(F.when(F.col("measure") == measure, F.col(column))).alias(
            template.format(measure)
        )
        for column, template in (("in_batch", "batch_{}"), ("to_date", "{}_to_date"))
        for measure in _MEASURES
    ]
    return estimates.groupBy("ingest_date", "row_count").agg(*pivot_columns)


def estimate_amount_quantiles(
    transactions: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact count, min and max amount, and approximate quantiles (always observed amounts)."""
    partial_sketches = transactions.groupBy(*keys, _task_group()).agg(
        F.count("*").alias("rows"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        F.kll_sketch_agg_bigint(
            (F.col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
        ).alias("sketch"),
    )
    merged = partial_sketches.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        F.min("lowest").alias("min_amount"),
        F.max("highest").alias("max_amount"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(quantiles.values()))
    )
    estimates = [
        (F.col("cents")[i].cast("decimal(19,0)") / 100)
        .cast("decimal(18,2)")
        .alias(name)
        for i, name in enumerate(quantiles)
    ]
    return merged.withColumn("cents", quantile_cents).select(
        *keys, "row_count", "min_amount", "max_amount", *estimates
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Return values that make up roughly ``min_share`` or more of an integer column, with estimated row counts.

    Each task builds one frequent-items sketch per column, so only sketches are shuffled, not individual keys.
    """
    values = melt(df, columns, value_type="long").where(F.isnotnull("value"))
    partial_sketches = values.groupBy("column_name", _task_group()).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_KEYS})").alias("sketch"),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("non_null_rows"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})").alias("sketch"),
    )
    # At most 1 / min_share values can qualify.
    top_k = F.inline(
        F.expr(
            f"approx_top_k_estimate(sketch, {min(int(2 / min_share), MAX_TRACKED_KEYS)})"
        )
    )
    candidates = merged.select(
        "column_name", top_k.alias("key_value", "estimated_rows"), "non_null_rows"
    )
    return candidates.where(
        F.col("estimated_rows") >= min_share * F.col("non_null_rows")
    )
