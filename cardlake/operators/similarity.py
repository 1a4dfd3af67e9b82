"""Similarity join that finds all string pairs within edit distance 2 without an all-pairs comparison.

The shorter string is split into six segments. Two edits affect at most two segments, so the other four appear
unchanged in the longer string at a known offset. Strings are joined on these four-segment signatures, which cover two
thirds of a string of any length, and only the resulting candidates are compared. There are no false negatives. Based
on Li et al., "Pass-Join" (2011), with more segments for a more selective filter.

Each string has 150 signatures, so direct pairwise comparison is cheaper for small blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup, salted_join
from cardlake.storage import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6
MAX_SMALL_BLOCK_SIZE = 64
SIGNED_TEXTS_PER_TASK = 10_000


def _signatures(
    texts: DataFrame, text: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate one ``_signature`` for each pair of skipped segments and each possible change in their lengths."""
    variants = [
        [*skipped, *deltas]
        for skipped, deltas in product(
            combinations(range(NUM_SEGMENTS), 2), length_deltas
        )
    ]
    exploded = texts.withColumn(
        "_cut", F.explode(F.from_json(F.lit(str(variants)), "array<array<int>>"))
    )
    skip_a, skip_b, delta_a, delta_b = (F.col("_cut")[i] for i in range(4))
    length = F.length(text) - delta_a - delta_b

    def slice_segments(
        from_segment: Column, to_segment: Column, offset: Column
    ) -> Column:
        start, end = (
            F.floor(length * segment / NUM_SEGMENTS).cast("int")
            for segment in (from_segment, to_segment)
        )
        return F.substr(F.col(text), start + offset + 1, end - start)

    slices = (
        slice_segments(F.lit(0), skip_a, F.lit(0)),
        slice_segments(skip_a + 1, skip_b, delta_a),
        slice_segments(skip_b + 1, F.lit(NUM_SEGMENTS), delta_a + delta_b),
    )
    return (
        exploded.where(length >= 0)
        .withColumn("_signature", F.xxhash64(length, skip_a, skip_b, *slices))
        .drop("_cut")
    )


def _join_on_signature(texts: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    # Partitioning by input size would give far too few partitions for the exploded signatures.
    min_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min_partitions, math.ceil(texts.count() / SIGNED_TEXTS_PER_TASK)
    )
    texts = texts.repartition(num_partitions)
    deltas = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        (a, b)
        for a, b in product(deltas, deltas)
        if abs(a) + abs(b) <= MAX_EDIT_DISTANCE and a + b >= 0
    ]
    shorter = _signatures(texts, text, [(0, 0)]).withColumnRenamed(text, "text_a")
    longer = _signatures(texts, text, length_deltas).withColumnRenamed(text, "text_b")
    return salted_join(
        longer, shorter, [*block, "_signature"], "text_a", tasks=num_partitions
    )


def find_similar_text_pairs(
    df: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    """Return each unique pair of strings in the same ``block`` with a Levenshtein distance of 1 or 2.

    The result has the ``block`` columns, ``text_a``, ``text_b`` and ``distance``. An edit inserts, deletes or
    substitutes one code point.
    """
    texts = df.select(*block, text).distinct()
    block_flags = texts.groupBy(*block).agg(
        (F.count("*") > MAX_SMALL_BLOCK_SIZE).alias("_large")
    )
    texts = materialize(lookup(texts, block_flags, block, "inner"), "texts")
    small_df, large_df = (
        texts.where(F.col("_large") == is_large).drop("_large")
        for is_large in (False, True)
    )

    length_diff = F.length("text_b") - F.length("text_a")
    is_ordered = length_diff.between(1, MAX_EDIT_DISTANCE) | (
        (length_diff == 0) & (F.col("text_a") < F.col("text_b"))
    )
    candidates = (
        small_df.toDF(*block, "text_a")
        .join(small_df.toDF(*block, "text_b"), list(block))
        .where(is_ordered)
    )
    if not large_df.isEmpty():
        signature_matches = _join_on_signature(large_df, block, text).where(is_ordered)
        candidates = candidates.union(
            signature_matches.select(*block, "text_a", "text_b").distinct()
        )
    return candidates.withColumn(
        "distance", F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE)
    ).where(F.col("distance") > 0)
