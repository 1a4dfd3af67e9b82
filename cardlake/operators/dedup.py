"""Deterministic deduplication that keeps one complete row per key.

Spark plans a rank filter as a window group limit on both sides of the shuffle, so each task shuffles at most ``n``
rows per key, regardless of skew. Null is treated as a regular key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.shape import named
from cardlake.session import get_source_bytes, estimate_task_count

# Approximate ratio of a row's size in a hash table to its size in Parquet.
MAX_IN_MEMORY_EXPANSION = 16


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ``df`` for an aggregation on high-cardinality ``keys``, scaling the partition count with input size.

    Otherwise Spark runs a map-side partial aggregation, which fills task memory and barely reduces the shuffle.
    """
    if (size_bytes := get_source_bytes(df)) is None:
        return df.repartition(*keys)
    return df.repartition(
        estimate_task_count(df.sparkSession, size_bytes * MAX_IN_MEMORY_EXPANSION),
        *keys,
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key, nulls last, breaking ties by the lowest ``tiebreak``.

    ``tiebreak`` defaults to all remaining columns.
    """
    if tiebreak is None:
        tiebreak = [name for name in df.columns if name not in {*keys, *order}]
    sort_cols = [named(name).desc_nulls_last() for name in order] + [
        named(name).asc_nulls_first() for name in tiebreak
    ]
    if not sort_cols:
        return df.distinct()
    return top_n_per_key(df, keys, sort_cols, 1, "_rank").drop("_rank")


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``tiebreak`` (by default, all remaining columns)."""
    return latest_per_key(df, keys, (), tiebreak)
