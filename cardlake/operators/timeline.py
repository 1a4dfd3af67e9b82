"""Time-based lookback operators that avoid sending a key's full history to a single task.

Times are whole minutes in a long column called ``minute``. Rows are first aggregated to one per key and minute, then
split into time buckets. Each window partition holds one bucket of one key, so its size is bounded regardless of
data skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup

# 64 days. Long enough that few rows are replicated into the next bucket, short enough to fit in one task.
LONG_BUCKET_MINUTES = 64 * 24 * 60
# Bucket width as a multiple of the lookback, used where a single minute may have many rows.
SHORT_BUCKET_LOOKBACKS = 12
# Rows within a minute are grouped into blocks of 2^16 consecutive ids, which bounds the size of collected arrays.
ID_BLOCK_BITS = 16
MAX_DAY_RANGES = 32


def assign_time_buckets(df: DataFrame, width: int, lookback: int) -> DataFrame:
    """Add the time bucket ``_span``.

    Rows within ``lookback`` minutes of their bucket's end are replicated into the next bucket with ``_own`` false.
    """
    if lookback > width:
        raise ValueError("A span must be at least as wide as the look-back.")
    bucket = F.floor(F.col("minute") / width)
    last_bucket = F.floor((F.col("minute") + lookback) / width)
    return df.withColumn(
        "_span", F.explode(F.sequence(bucket, last_bucket))
    ).withColumn("_own", F.col("_span") == bucket)


def add_trailing_sums(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add per-key trailing sums over strictly earlier minutes. ``df`` is scanned several times.

    ``sums`` maps each output column to the value to sum and an inclusive lookback in minutes. Also adds
    ``previous_minute``, the key's most recent earlier minute, which is not limited by the lookback.
    """
    per_minute = df.groupBy(*keys, "minute").agg(
        *[F.sum(value).alias(name) for name, (value, _) in sums.items()]
    )
    bucketed = assign_time_buckets(
        per_minute, LONG_BUCKET_MINUTES, max(lookback for _, lookback in sums.values())
    )

    # Carry the last minute of each bucket forward to the key's next non-empty bucket.
    bucket = F.floor(F.col("minute") / LONG_BUCKET_MINUTES).alias("_span")
    bucket_ends = per_minute.groupBy(*keys, bucket).agg(F.max("minute").alias("minute"))
    carryover = bucket_ends.withColumn(
        "_span", F.lead("_span").over(Window.partitionBy(*keys).orderBy("_span"))
    )
    combined = bucketed.unionByName(
        carryover.where(F.isnotnull("_span")), allowMissingColumns=True
    )

    window = Window.partitionBy(*keys, "_span").orderBy("minute")

    def cumulative_agg(aggregate: Column, offset: int) -> Column:
        return aggregate.over(window.rangeBetween(Window.unboundedPreceding, -offset))

    def running_sum(name: str, offset: int) -> Column:
        return F.coalesce(cumulative_agg(F.sum(name), offset), F.lit(0))

    # Subtracting two running totals is O(1) per row; a sliding frame would be re-aggregated for every row.
    trailing = [
        (running_sum(name, 1) - running_sum(name, lookback + 1)).alias(name)
        for name, (_, lookback) in sums.items()
    ]
    activity = combined.select(
        *keys,
        "minute",
        "_own",
        *trailing,
        cumulative_agg(F.max("minute"), 1).alias("previous_minute"),
    )
    return lookup(df, activity.where("_own").drop("_own"), [*keys, "minute"], "inner")


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_id: str,
    lookback: int,
) -> DataFrame:
    """Join each probe row to its key's latest event in the same minute or up to ``lookback`` minutes earlier.

    Adds ``matched_minute`` and ``matched_id``, the lowest ``event_id`` in that minute; both are null when there is
    no match. ``probes`` is scanned several times and should be the smaller side.
    """
    candidate_events = lookup(
        events, probes.select(*keys).distinct(), keys, "left_semi"
    )
    per_minute = (
        candidate_events.select(*keys, "minute", F.col(event_id).alias("_id"))
        .unionByName(
            probes.select(*keys, "minute", F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "minute")
        .agg(F.min("_id").alias("_id"), F.any_value("_asked", True).alias("_asked"))
    )
    event = F.when(
        F.isnotnull("_id"),
        F.struct(
            F.col("minute").alias("matched_minute"), F.col("_id").alias("matched_id")
        ),
    )
    latest_event = F.last(event, ignorenulls=True).over(
        Window.partitionBy(*keys, "_span").orderBy("minute")
    )
    matches = (
        assign_time_buckets(per_minute, max(LONG_BUCKET_MINUTES, lookback), lookback)
        .withColumn("_latest", latest_event)
        .where(
            F.col("_own")
            & F.col("_asked")
            & (F.col("minute") - F.col("_latest.matched_minute") <= lookback)
        )
        .select(*keys, "minute", "_latest.*")
    )
    return lookup(probes, matches, [*keys, "minute"])


def find_successors_within(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    lookback: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return rows at most ``lookback`` minutes after the previous row of their key, ordered by minute and id.

    Duplicate ids count once. The result has ``keys``, ``extra_cols`` (which must be determined by the minute),
    ``row_id``, ``previous_id`` and ``minutes_apart``. Adjacent ids within a block are paired locally, and only each
    block's first and last id go through a window, so even a single minute of a hot key is spread over many tasks.
    """
    blocks = df.groupBy(
        *keys,
        *extra_cols,
        "minute",
        F.shiftright(row_id, ID_BLOCK_BITS).alias("_block"),
    ).agg(F.sort_array(F.collect_set(row_id)).alias("_ids"))
    id_pairs = F.arrays_zip(
        F.slice("_ids", 2, F.size("_ids")).alias(row_id),
        F.slice("_ids", 1, F.size("_ids") - 1).alias("previous_id"),
    )
    intra_block = blocks.where(F.size("_ids") > 1).select(
        *keys, *extra_cols, F.inline(id_pairs), F.lit(0).alias("minutes_apart")
    )

    block_bounds = blocks.select(
        *keys,
        *extra_cols,
        "minute",
        "_block",
        F.array_min("_ids").alias(row_id),
        F.array_max("_ids").alias("_last"),
    )
    window = Window.partitionBy(*keys, "_span").orderBy("minute", "_block")
    cross_block = (
        assign_time_buckets(
            block_bounds, SHORT_BUCKET_LOOKBACKS * max(lookback, 1), lookback
        )
        .withColumns(
            {
                "previous_id": F.lag("_last").over(window),
                "minutes_apart": F.col("minute") - F.lag("minute").over(window),
            }
        )
        .where(F.col("_own") & (F.col("minutes_apart") <= lookback))
    )
    return intra_block.unionByName(cross_block.select(*intra_block.columns))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's ``first_minute`` to ``last_minute`` intervals that are at most ``max_gap`` minutes apart.

    All intervals of a key go to one task, so ``keys`` must include a column that bounds their number, such as the day.
    """
    window = Window.partitionBy(*keys).orderBy("first_minute", "last_minute")
    previous_max_end = F.max("last_minute").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(
        F.col("first_minute") - previous_max_end > max_gap, F.lit(True)
    )
    return (
        intervals.withColumn("_start", F.when(is_new_interval, F.col("first_minute")))
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, F.col("_start").alias("first_minute"))
        .agg(F.max("last_minute").alias("last_minute"), *aggregates)
    )


def on_days(
    column: Column, days: Iterable[int], unit: Callable[[int], Column] = F.lit
) -> Column:
    """Build a range predicate covering ``days`` that can be pushed down to the file scan.

    ``unit`` maps a day to its first value in ``column``. Only the widest gaps between the days are excluded, which
    keeps the predicate small but means that it may match other days too.
    """
    days = sorted(days)
    gap_indices = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[
        :MAX_DAY_RANGES
    ]
    bounds = sorted(
        {0, len(days), *(i for i in gap_indices if days[i] - days[i - 1] > 1)}
    )
    ranges = (
        (column >= unit(days[start])) & (column < unit(days[end - 1] + 1))
        for start, end in pairwise(bounds)
    )
    return reduce(lambda acc, predicate: acc | predicate, ranges, F.lit(False))
