"""Anomaly scoring of records based on rare values and rare combinations of values.

Every value is discretized into a coarse bin. A pair of bins is anomalous when it co-occurs far less often than its
marginal frequencies predict, such as an age of 25 with a birth year of 1950. A single bin is anomalous when it is far
rarer than its column's average bin. A record's score is the sum of these log-ratio contributions, in nats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup
from cardlake.storage import materialize

# Contributions are summed as fixed-point integers, so that scores and ties do not depend on row order.
_UNITS_PER_NAT = 1_000_000
# Sampling noise can make a count about this many times smaller than expected, so only the excess is scored.
TOLERANCE = 2.0
# A rare value is often already caught by a rule, so it is weighted lower than a rare combination.
SINGLE_VALUE_WEIGHT = 0.5


def _fixed_width_bin(name: str, width: int) -> Column:
    return F.floor(F.col(name) / width)


def _log2_bin(name: str) -> Column:
    """Bin a column on a signed log2 scale, so that bins double in width."""
    value = F.col(name).cast("double")
    return (F.signum(value) * F.floor(F.log2(1 + F.abs(value)))).cast("int")


def user_bins() -> dict[str, Column]:
    return {
        "age_current": _fixed_width_bin("age_current", 10),
        "birth_year": _fixed_width_bin("birth_year", 10),
        "age_retirement": _fixed_width_bin("age_retirement", 10),
        "fico_score": _fixed_width_bin("fico_score", 100),
        "income_yearly_person": _log2_bin("income_yearly_person"),
        "per_capita_income_zip": _log2_bin("per_capita_income_zip"),
        "total_debt": _log2_bin("total_debt"),
        "state": F.upper("state"),
        "latitude": _fixed_width_bin("latitude", 10),
        "longitude": _fixed_width_bin("longitude", 20),
    }


def card_bins() -> dict[str, Column]:
    return {
        "card_provider": F.col("card_provider"),
        "card_type": F.col("card_type"),
        "card_bin6": F.substring("card_bin6", 1, 4),
        "number_length": F.length("card_number"),
        "cvv_len": F.col("cvv_len"),
        "credit_limit_amount": _log2_bin("credit_limit_amount"),
        "created_at_year": _fixed_width_bin("created_at_year", 4),
        "expires_year": _fixed_width_bin("expires_year", 4),
        "year_pin_last_changed_int": _fixed_width_bin("year_pin_last_changed_int", 4),
    }


def compute_anomaly_scores(
    records: DataFrame, key: Sequence[str], bins: Mapping[str, Column]
) -> DataFrame:
    """Return each record's ``score`` and ``reason``, the top contributing column or column pair. Nulls are ignored."""
    names = list(bins)
    binned_df = materialize(
        records.select(
            *key,
            F.array(*[value.cast("string") for value in bins.values()]).alias("bins"),
        ),
        "bins",
    )

    # Pairing a column with itself gives its marginal counts.
    pairs = [list(pair) for pair in combinations_with_replacement(range(len(names)), 2)]
    pair = F.explode(F.from_json(F.lit(str(pairs)), "array<array<int>>"))
    cells_df = binned_df.withColumn("pair", pair).select(
        *key,
        *[F.col("pair")[side].alias(name) for side, name in enumerate(("a", "b"))],
        *[
            F.col("bins")[F.col("pair")[side]].alias(name)
            for side, name in enumerate(("bin_a", "bin_b"))
        ],
    )
    cell_key = ["a", "b", "bin_a", "bin_b"]
    cell_counts = materialize(
        cells_df.dropna(subset=cell_key).groupBy(*cell_key).count(), "cells"
    )

    marginal_counts = cell_counts.where(F.col("a") == F.col("b"))
    column_stats = marginal_counts.groupBy("a").agg(
        F.sum("count").alias("rows"), F.count("*").alias("bins")
    )
    # Safe to broadcast: column_stats has one row per column.
    marginal_freqs = marginal_counts.join(F.broadcast(column_stats), "a").select(
        "a", "bin_a", F.col("count") / F.col("rows"), "rows", "bins"
    )
    cell_stats = lookup(
        cell_counts,
        marginal_freqs.toDF("a", "bin_a", "share_a", "rows", "bins"),
        ["a", "bin_a"],
        "inner",
    )
    cell_stats = lookup(
        cell_stats,
        marginal_freqs.drop("rows", "bins").toDF("b", "bin_b", "share_b"),
        ["b", "bin_b"],
        "inner",
    )
    is_marginal = F.col("a") == F.col("b")
    expected = F.col("rows") * F.when(is_marginal, 1 / F.col("bins")).otherwise(
        F.col("share_a") * F.col("share_b")
    )
    nats = F.log(expected / (TOLERANCE * F.col("count"))) * F.when(
        is_marginal, SINGLE_VALUE_WEIGHT
    ).otherwise(1)
    contribution = F.round(nats * _UNITS_PER_NAT).cast("long")
    contributions_df = materialize(
        cell_stats.select(*cell_key, contribution.alias("surprise")).where(
            F.col("surprise") > 0
        ),
        "surprises",
    )

    column_names = F.lit(names)
    reason = F.array_join(
        F.array_distinct(
            F.array(column_names[F.col("worst.a")], column_names[F.col("worst.b")])
        ),
        " and ",
    )
    totals_df = (
        lookup(cells_df, contributions_df, cell_key, "inner")
        .groupBy(*key)
        .agg(
            F.sum("surprise").alias("total"),
            F.max(F.struct("surprise", "a", "b")).alias("worst"),
        )
    )
    scores_df = totals_df.select(
        *key, (F.col("total") / _UNITS_PER_NAT).alias("score"), reason.alias("reason")
    )
    return materialize(
        binned_df.select(*key).join(scores_df, list(key), "left").fillna(0.0, "score"),
        "scores",
    )
