"""Test skew-handling operators against brute-force results, using inputs where a hot key holds a third of the rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cardlake.analytics import queries as analytics
from cardlake.analytics.risk_network import merchant_risk
from cardlake.inputs import accepted_transactions
from cardlake.operators import timeline
from cardlake.operators.graph import connected_components, build_star_edges
from cardlake.operators.joins import lookup
from cardlake.operators.numbering import add_sequential_id, range_partition_and_sort
from cardlake.operators.quantiles import exact_quantiles
from cardlake.operators.similarity import find_similar_text_pairs
from cardlake.session import create_local_df
from cardlake.sqltext import build_expected_sql
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb

ROW_COUNT = 90_000


@pytest.fixture
def many_tasks(configured):
    """Disable AQE partition coalescing so that small shuffles still run across multiple tasks."""
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 10 != 1, F.col("id") % 1000
    )
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def get_largest_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted_df = lookup(skewed, lookup_df, ["key"], how, rows_per_piece=1000)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        salted_df.collect(), unsalted_df.select(*salted_df.columns).collect()
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, many_tasks
):
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), F.lit(1).alias("value")
    )
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        get_largest_partition_fraction(
            lookup(skewed, lookup_df, ["key"], "inner", rows_per_piece=1000)
        )
        < 1 / 4
    )


def test_sequential_ids_are_contiguous_and_follow_sort_order(skewed, many_tasks):
    numbered_rows = (
        add_sequential_id(skewed, "number", order=["key"]).orderBy("number").collect()
    )
    keys = [-1 if row.key is None else row.key for row in numbered_rows]
    assert [row.number for row in numbered_rows] == list(range(ROW_COUNT))
    assert keys == sorted(keys) and len({row.id for row in numbered_rows}) == ROW_COUNT


def test_range_partitioning_distributes_duplicate_keys(skewed, many_tasks):
    assert (
        get_largest_partition_fraction(range_partition_and_sort(skewed, ["key"]))
        < 1 / 4
    )


def test_sequential_ids_preserve_input_order_and_restart_per_group(spark, many_tasks):
    df = spark.range(100, numPartitions=7).withColumn(
        "batch", F.nullif(F.floor(F.col("id") / 30), F.lit(0))
    )
    assert all(
        row.number == row.id for row in add_sequential_id(df, "number").collect()
    )
    assert all(
        row.number == row.id % 30
        for row in add_sequential_id(df, "number", ["id"], within=["batch"]).collect()
    )


def test_quantiles_are_exact(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, "b"]),
            rng.choice([0.0, 5.0, rng.gauss(0, 1e4), 1e15 + rng.random(), None]),
        )
        for _ in range(5000)
    ]
    rows += [("one", 3.0), ("none", None)]
    probabilities = {
        "low": Fraction(1, 500),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = {
        key: [
            sorted(values)[math.ceil(q * len(values)) - 1]
            for q in probabilities.values()
        ]
        for key, values in values_by_key.items()
    }
    actual = exact_quantiles(
        create_local_df(spark, rows, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    ).collect()
    assert {row.key: list(row[1:]) for row in actual} == expected


@pytest.fixture
def events():
    """Return (key, minute, id) rows clustered around time bucket boundaries, including some duplicates."""
    rng = random.Random(2)
    boundaries = [
        0,
        60,
        timeline.LONG_BUCKET_MINUTES,
        -timeline.LONG_BUCKET_MINUTES,
        5 * timeline.LONG_BUCKET_MINUTES,
    ]
    ids = rng.sample(range(-200_000, 200_000), 900)
    rows = [
        (
            rng.choice([1, 1, rng.randrange(40)]),
            rng.choice(boundaries)
            + rng.choice([0, rng.randrange(-9, 9), rng.randrange(-99, 99)]),
            i,
        )
        for i in ids
    ]
    return rows + rows[:50]


def test_trailing_sums_match_brute_force(spark, events, no_broadcast):
    expected = []
    for key, minute, row_id in events:
        prior_minutes = [m for k, m, _ in events if k == key and m < minute]
        expected.append(
            (
                key,
                minute,
                row_id,
                sum(minute - m <= 60 for m in prior_minutes),
                max(prior_minutes, default=None),
            )
        )
    df = create_local_df(spark, events, "key int, minute long, id long")
    assert_same_rows(
        timeline.add_trailing_sums(df, ["key"], {"recent": (F.lit(1), 60)}).collect(),
        expected,
    )


def test_asof_join_matches_brute_force(spark, events, no_broadcast):
    left_rows, right_rows = events[:300], events[300:]
    expected = []
    for key, minute, row_id in left_rows:
        latest_match = max(
            ((m, -i) for k, m, i in right_rows if k == key and 0 <= minute - m <= 7),
            default=None,
        )
        expected.append(
            (
                key,
                minute,
                row_id,
                *(
                    (latest_match[0], -latest_match[1])
                    if latest_match
                    else (None, None)
                ),
            )
        )
    input_dfs = (
        create_local_df(spark, rows, "key int, minute long, id long")
        for rows in (left_rows, right_rows)
    )
    assert_same_rows(
        timeline.asof_join(*input_dfs, ["key"], "id", 7).collect(), expected
    )


def test_find_successors_within_matches_brute_force(spark, events):
    sorted_events = sorted(set(events))
    expected = [
        (b[0], b[2], a[2], b[1] - a[1])
        for a, b in zip(sorted_events, sorted_events[1:])
        if a[0] == b[0] and b[1] - a[1] <= 5
    ]
    df = create_local_df(spark, events, "key int, minute long, id long")
    assert_same_rows(
        timeline.find_successors_within(df, ["key"], "id", 5).collect(), expected
    )


def test_connected_components_handles_long_chains_and_large_groups(spark, many_tasks):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    chains = [list(range(100)), shuffled_nodes]
    members = [
        (node, f"{c}-{i}")
        for c, chain in enumerate(chains)
        for i in range(len(chain) - 1)
        for node in chain[i : i + 2]
    ]
    members += [(node, "mail drop") for node in range(5000, 8000)] + [(9999, "alone")]
    components_df = connected_components(
        build_star_edges(
            create_local_df(spark, members, "node long, `group` string"),
            "node",
            "group",
        )
    )
    expected = [
        (node, min(group))
        for group in [*chains, range(5000, 8000)]
        for node in group
        if node != min(group)
    ]
    assert_same_rows(components_df.collect(), expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def test_finds_all_text_pairs_within_edit_distance(spark):
    rng = random.Random(4)

    def add_typo(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(["", "a", "𝒜"])
            + text[offset + rng.choice([0, 1]) :]
        )

    texts = {
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab", repeat=length)
    }
    for original in ("maria lind", "abcdefg", "jo", "anne-marie öst de la fontaine"):
        texts |= {
            original,
            *(add_typo(original) for _ in range(25)),
            *(add_typo(add_typo(original)) for _ in range(50)),
        }
    texts.discard("")
    pairs = (
        (a, b, edit_distance(a, b))
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    )
    df = create_local_df(
        spark,
        [(1, text) for text in texts] + [(2, "maria lina")],
        "block int, text string",
    )
    actual = [
        (*sorted((row.text_a, row.text_b)), row.distance)
        for row in find_similar_text_pairs(df, ["block"], "text").collect()
    ]
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= 2])


def test_merchant_risk_is_unchanged_when_nodes_are_split(
    spark, awkward_dir, no_broadcast
):
    risk_df = merchant_risk(
        accepted_transactions(spark, awkward_dir), edges_per_piece=5
    )
    assert_matches_sql(
        risk_df,
        connect_duckdb(awkward_dir),
        build_expected_sql(analytics, "propagate_fraud_risk"),
    )
