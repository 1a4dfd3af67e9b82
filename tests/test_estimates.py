"""Validate sketches against exact results and models against held-out data."""

from __future__ import annotations

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlake.inputs import (
    accepted_cards,
    accepted_transactions,
    accepted_users,
    read_raw_table,
)
from cardlake.models import anomalies, fraud, rule_mining
from cardlake.models import queries as models
from cardlake.models.users import segment_users
from cardlake.plans import USERS
from cardlake.quality import queries as quality
from cardlake.quality import sketches
from cardlake.session import create_local_df
from cardlake.storage import materialize
from tests import plain_python as plain
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    batches = defaultdict(list)
    for row in plain.table(any_dir, "raw_transactions"):
        batches[row["ingest_date"]].append(
            (
                (row["user_no"],),
                (row["user_no"], row["card_index"]),
                (row["merchant_name"],),
            )
        )
    estimates = sorted(quality.approx_batch_distincts(spark, any_dir).collect())
    assert [(row.ingest_date, row.row_count) for row in estimates] == sorted(
        (day, len(rows)) for day, rows in batches.items()
    )
    cumulative_keys = [set(), set(), set()]
    for row in estimates:
        batch_keys = [
            {value for value in values if None not in value}
            for values in zip(*batches[row.ingest_date])
        ]
        cumulative_keys = [
            previous | current for previous, current in zip(cumulative_keys, batch_keys)
        ]
        for estimate, exact in zip(
            row[2:], map(len, batch_keys + cumulative_keys), strict=True
        ):
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def assert_quantiles_within_rank_error(estimates, amounts: list[Decimal]) -> None:
    assert (estimates.row_count, estimates.min_amount, estimates.max_amount) == (
        len(amounts),
        amounts[0],
        amounts[-1],
    )
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        min_rank = bisect_left(amounts, estimates[name]) + 1
        max_rank = bisect_right(amounts, estimates[name])
        tolerance = 0.002 * len(amounts) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= q * len(amounts) <= max_rank + tolerance
        )


def test_quantiles_are_observed_amounts_within_rank_error(spark, any_dir):
    groups = defaultdict(list)
    for mcc, channel, amount in (
        accepted_transactions(spark, any_dir)
        .select("mcc", "use_chip", "amount")
        .collect()
    ):
        groups[mcc, channel].append(amount)
    estimates = quality.approx_amount_quantiles(spark, any_dir).collect()
    assert {row[:2] for row in estimates} == set(groups)
    for row in estimates:
        assert_quantiles_within_rank_error(row, sorted(groups[row[:2]]))


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    df = spark.range(500_000, numPartitions=20).select(
        F.lit(1).alias("g"), (F.col("id") / 100).cast("decimal(18,2)").alias("amount")
    )
    estimates = sketches.estimate_amount_quantiles(
        df, ["g"], {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    ).first()
    assert_quantiles_within_rank_error(
        estimates, [Decimal(cents) / 100 for cents in range(500_000)]
    )


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, any_dir):
    heavy_keys = quality.approx_heavy_keys(spark, any_dir).collect()
    for column in ("user_no", "merchant_name", "mcc"):
        exact_counts = Counter(
            value
            for (value,) in read_raw_table(spark, any_dir, "transactions")
            .select(column)
            .dropna()
            .collect()
        )
        reported = {
            row.key_value: row for row in heavy_keys if row.column_name == column
        }
        total = exact_counts.total()
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.non_null_rows == total and exact_counts[value] >= 0.005 * total
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.0025 * total


def test_fraud_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    scored = models.score_fraud(spark, large_dir).toPandas()
    n_fraud = scored.is_fraud.sum()
    auc = (scored.score.rank()[scored.is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (len(scored) - n_fraud)
    )
    assert auc >= 0.8
    assert scored.score.mean() == pytest.approx(scored.is_fraud.mean(), rel=0.25)


@pytest.mark.parametrize("history", ["true", "NOT is_fraud", "false"])
def test_scores_all_rows_without_label_leakage_for_any_training_set(
    spark, awkward_dir, tmp_path, history
):
    features_df = fraud.fraud_traits(
        *(
            read(spark, awkward_dir)
            for read in (accepted_transactions, accepted_cards, accepted_users)
        )
    )
    fraud.train(features_df.where(history), f"{tmp_path}/model")
    flipped_df = features_df.withColumn("is_fraud", ~F.col("is_fraud"))
    scores = pd.concat(
        [
            fraud.score(df, f"{tmp_path}/model").select("src_row", "score").toPandas()
            for df in (features_df, flipped_df)
        ]
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.groupby("src_row").score.nunique() == 1).all()
    )
    assert (
        scores.src_row.nunique()
        == accepted_transactions(spark, awkward_dir)
        .select("src_row")
        .distinct()
        .count()
    )


def test_income_imputation_beats_median_baseline(spark, supplied_dir):
    users = models.impute_income(spark, supplied_dir).collect()
    median = statistics.median(
        float(user.known_income) for user in users if user.data_split == "train"
    )
    held_out = [
        (float(user.known_income), user.estimated_income)
        for user in users
        if user.data_split == "test"
    ]
    assert sum(abs(actual - estimate) for actual, estimate in held_out) <= 0.7 * sum(
        abs(actual - median) for actual, _ in held_out
    )


def test_income_is_filled_for_every_user(spark, data_dir):
    users = models.impute_income(spark, data_dir).collect()
    assert len(users) == accepted_users(spark, data_dir).count()
    for user in users:
        assert 0 < user.estimated_income < float("inf")
        assert user.filled_income == (
            user.known_income
            or Decimal(repr(user.estimated_income)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    input_dir = str(data_root / scale)
    users = (
        models.segment_users(spark, input_dir)
        .join(accepted_users(spark, input_dir), "user_id")
        .toPandas()
    )
    assert (users.segment.notna() == users.usable).all()
    users = users[users.usable]
    points = users[
        ["age_current", "income_yearly_person", "debt_to_income", "fico_score"]
    ].to_numpy(float)
    points[:, 1] = np.log(points[:, 1])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = users.segment.to_numpy(int)
    distances = np.stack(
        [
            ((points - points[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ],
        axis=1,
    )
    assert distances[np.arange(len(points)), labels].sum() <= 0.5 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_edge_case_users_are_segmented_only_if_usable(spark, request, folder):
    folder = request.getfixturevalue(folder)
    users = models.segment_users(spark, folder).collect()
    assert len(users) == accepted_users(spark, folder).count()
    assert all(
        user.segment in range(5) if user.usable else user.segment is None
        for user in users
    )


def test_implausible_combination_of_valid_values_ranks_as_anomalous(spark, large_dir):
    users_df = accepted_users(spark, large_dir)
    # Inject a synthetic user whose record is normal except that the age is inconsistent with the birth year.
    anomaly_df = (
        users_df.where("age_current = 35 AND birth_year = 1990")
        .orderBy("user_id")
        .limit(1)
    )
    anomaly_df = anomaly_df.withColumns(
        {"user_id": F.lit(-1).cast("long"), "age_current": F.lit(55)}
    )
    scores = (
        anomalies.compute_anomaly_scores(
            users_df.unionByName(anomaly_df), ["user_id"], anomalies.user_bins()
        )
        .orderBy(F.desc("score"))
        .collect()
    )
    rank = [row.user_id for row in scores].index(-1)
    assert (
        rank < 0.05 * len(scores)
        and scores[rank].reason == "age_current and birth_year"
    )


def test_anomaly_ranks_are_unique_and_ordered_by_score(spark, data_dir):
    ranked = (
        models.rank_anomalous_records(spark, data_dir).orderBy("anomaly_rank").collect()
    )
    for entity, read_accepted in (("users", accepted_users), ("cards", accepted_cards)):
        rows = [row for row in ranked if row.entity == entity]
        assert [row.anomaly_rank for row in rows] == list(
            range(1, read_accepted(spark, data_dir).count() + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_suggested_rule_violations_match_reported_pass_rates(spark, data_dir):
    facts_df = models.rule_facts(spark, data_dir)
    rules = rule_mining.suggest_rules(facts_df).collect()
    dominant_df = materialize(rule_mining.get_dominant_values(facts_df), "usual")
    for entity, read_accepted in (
        ("transactions", accepted_transactions),
        ("cards", accepted_cards),
        ("users", accepted_users),
    ):
        if entity_rules := [rule for rule in rules if rule.entity == entity]:
            tagged_df = rule_mining.apply_rules(
                read_accepted(spark, data_dir), entity_rules, dominant_df
            )
            violation_counts = Counter(
                code
                for (codes,) in tagged_df.select("dq_errors").collect()
                for code in codes
            )
            for rule in entity_rules:
                expected = rule.past_rows * (
                    1 - rule.past_pass_rate
                ) + rule.new_rows * (1 - (rule.new_pass_rate or 0))
                assert violation_counts[rule_mining.format_rule_code(rule)] == round(
                    expected
                )


def test_mines_known_rules_and_flags_violations(spark):
    schema = "shop string, town string, till int"
    past_df = create_local_df(
        spark, [(f"s{n % 200}", f"t{n % 100}", n % 7) for n in range(2000)], schema
    )
    facts_df = rule_mining.compute_value_counts(
        past_df, "sales", F.lit(False), rule_mining.generate_rule_candidates(past_df)
    )
    rules = rule_mining.suggest_rules(facts_df).collect()
    new_df = create_local_df(
        spark,
        [("s1", "t1", 1), ("s1", "t2", 1), ("s1", "t100", 1), ("s200", "t5", 1)],
        schema,
    )
    tagged_df = rule_mining.apply_rules(
        new_df, rules, rule_mining.get_dominant_values(facts_df)
    )
    assert {row[:2]: set(row.dq_errors) for row in tagged_df.collect()} == {
        ("s1", "t1"): set(),
        ("s1", "t2"): {"town_dependency_shop"},
        ("s1", "t100"): {"town_dependency_shop", "town_values"},
        ("s200", "t5"): {"shop_values"},
    }


def test_suggested_rules_find_real_dependencies_and_exclude_noise(spark, large_dir):
    rules = models.suggest_quality_rules(spark, large_dir).collect()
    rule_keys = {(rule.entity, rule.depends_on, rule.column_name) for rule in rules}
    assert {
        ("transactions", "merchant_name", "mcc"),
        ("users", "zipcode", "state"),
    } <= rule_keys
    assert (
        not {("transactions", "mcc", "use_chip"), ("cards", "card_bin6", "card_type")}
        & rule_keys
    )

    range_rules = [
        rule
        for rule in rules
        if rule.kind == "range" and rule.column_name in ("fico_score", "longitude")
    ]
    df = create_local_df(
        spark,
        [(700, -100.0), (999, -100.0), (0, -999.0)],
        "fico_score int, longitude double",
    )
    tagged_df = rule_mining.apply_rules(df, range_rules)
    assert [len(row.dq_errors) for row in tagged_df.collect()] == [0, 1, 2]


def test_segments_are_independent_of_partitioning(spark, supplied_dir):
    users_df = accepted_users(spark, supplied_dir)
    assert_same_rows(
        segment_users(users_df.repartition(7)).collect(),
        segment_users(users_df).collect(),
    )


@pytest.mark.parametrize(
    ("ages", "segments"), [([30], [0]), ([30, 30, 30], [0, 0, 0]), ([40, 30], [1, 0])]
)
def test_fewer_distinct_users_than_segments(spark, ages, segments):
    schema = "user_id long, person string, current_age int, fico_score int, yearly_income_person int, total_debt int"
    df = USERS.accepted(
        create_local_df(
            spark, [(i, "Ada", age, 700, 100, 5) for i, age in enumerate(ages)], schema
        )
    )
    assert [
        row.segment for row in segment_users(df).orderBy("user_id").collect()
    ] == segments
