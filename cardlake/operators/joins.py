"""Joins that handle key skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    create_local_df,
)
from cardlake.storage import materialize

ROWS_PER_SALT_BUCKET = 100_000
# Any key outside the 10,000 most frequent holds less than 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000
SKEW_SAMPLE_FRACTION = 0.01
HOT_KEY_ROW_THRESHOLD = 200


def _hot_keys(rows: DataFrame, keys: Sequence[str], rows_per_piece: int) -> list:
    """Return the hash and salt bucket count of each key that is too large for one task.

    Sizes are estimated from a sample. They affect only partitioning; the join still processes every row.
    """
    sample_df = rows.select(F.xxhash64(*keys).alias("_hash")).sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    num_buckets = F.ceil(F.count("*") / (SKEW_SAMPLE_FRACTION * rows_per_piece)).cast(
        "int"
    )
    hot_keys_df = (
        sample_df.groupBy("_hash")
        .agg(num_buckets.alias("_pieces"))
        .where(F.col("_pieces") > 1)
    )
    return hot_keys_df.orderBy(F.desc("_pieces")).limit(MAX_HOT_KEYS).collect()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key.

    ``how`` is inner, left, left_semi or left_anti. A table within the session's broadcast threshold needs no shuffle.
    Otherwise each hot key is salted: its rows are split into buckets, and its table rows are replicated per bucket.
    ``condition`` is an additional join condition on columns whose names occur on one side only. If given, ``sized_by``
    is sampled for hot keys instead of ``rows``. It should have the same keys but be cheaper to read, such as ``rows``
    before an earlier lookup.
    """
    spark = rows.sparkSession
    can_broadcast = estimate_size_bytes(table) <= get_broadcast_threshold(spark)
    hot_keys = (
        []
        if can_broadcast
        else _hot_keys(rows if sized_by is None else sized_by, keys, rows_per_piece)
    )
    join_keys = list(keys)
    if hot_keys:
        hot_keys_df = F.broadcast(
            create_local_df(spark, hot_keys, "_hash long, _pieces int")
        )
        num_buckets = F.coalesce("_pieces", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.withColumn("_hash", F.xxhash64(*keys)).join(
                hot_keys_df, "_hash", "left"
            )
            return joined.withColumn("_piece", salt).drop("_hash", "_pieces")

        # Salt by source partition ID: it is stable across task retries and spreads out exact duplicates.
        rows = add_salt(rows, F.pmod(F.spark_partition_id(), num_buckets))
        table = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        join_keys.append("_piece")

    key_aliases = {key: f"_table_{key}" for key in join_keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return rows.join(table.withColumnsRenamed(key_aliases), predicates, how).drop(
        "_piece", *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    rows_per_piece: int = HOT_KEY_ROW_THRESHOLD,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, spreading the output of hot keys across tasks.

    Each hot key in ``right`` is split into salt buckets by ``right_id``, and the matching ``left`` rows are replicated
    to every bucket. ``tasks`` overrides the session's number of shuffle partitions.
    """
    bucket_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_piece).alias("_pieces")
    )
    hot_keys_df = materialize(bucket_counts.where(F.col("_pieces") > 1), "large-groups")
    if hot_keys_df.isEmpty():
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, list(keys))
    tasks = tasks or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        repartitioned = lookup(df, hot_keys_df, keys).repartition(tasks, *df.columns)
        return (
            repartitioned.withColumn("_piece", salt)
            .drop("_pieces")
            .repartition(tasks, *keys, "_piece")
        )

    salted_left = add_salt(left, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_left.join(
        add_salt(right, F.pmod(F.xxhash64(right_id), num_buckets)), [*keys, "_piece"]
    ).drop("_piece")
