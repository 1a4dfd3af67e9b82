"""Gap-free row numbers without a single-partition sort.

Rows are numbered within each partition; only per-partition counts are collected to the driver to compute offsets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import create_local_df
from cardlake.storage import materialize


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df`` so that it is globally ordered by ``order``.

    Ties are split by source partition ID, so a large group of duplicates is spread across many tasks.
    """
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return (
        tagged.repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )


def add_sequential_id(
    df: DataFrame,
    id_col: str,
    order: Sequence[Column | str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a long column of consecutive IDs starting at 0, following ``order`` or else the current row order.

    With ``within``, numbering restarts at 0 for each group. The groups must be low-cardinality, such as batches, and
    without ``order`` each group's rows must already be contiguous.

    Partition-local IDs are materialized before counting. Range boundaries are randomly sampled, so recomputation
    could otherwise assign rows to different partitions than those they were counted in.
    """
    if order:
        df = range_partition_and_sort(df, [*within, *order])
    indexed = materialize(
        df.withColumns(
            {"_task": F.spark_partition_id(), "_local": F.monotonically_increasing_id()}
        ),
        id_col,
    )

    stats = indexed.groupBy("_task", *within).agg(
        F.min("_local").alias("_shift"), F.count("*").alias("_rows")
    )
    running_totals: Counter = Counter()
    offset_rows = []
    for partition_id, *group, first_id, row_count in sorted(
        stats.collect(), key=lambda row: row["_shift"]
    ):
        offset_rows.append(
            (partition_id, *group, running_totals[tuple(group)] - first_id)
        )
        running_totals[tuple(group)] += row_count

    offsets = F.broadcast(
        create_local_df(df.sparkSession, offset_rows, stats.drop("_rows").schema)
    )
    joined = indexed.join(
        offsets, [indexed[key].eqNullSafe(offsets[key]) for key in ("_task", *within)]
    )
    other_cols = [indexed[f"`{column}`"] for column in df.columns if column != id_col]
    return joined.select(
        (indexed["_local"] + offsets["_shift"]).alias(id_col), *other_cols
    )
