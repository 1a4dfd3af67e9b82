"""Test the prefilter that avoids reparsing clearly valid transactions when finding rejects. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.rules import Rule
from cardlake.plans import TRANSACTIONS
from cardlake.session import create_local_df

MINIMAL_TRANSACTION_SCHEMA = "user_no long, card_index long, txn_year long, txn_month long, txn_day long, txn_time string, amount string"


def test_prefilter_skips_parsing_clearly_valid_records(spark):
    raw_df = create_local_df(
        spark,
        [(1, 0, 2025, 2, 28, "23:59", "$1.50"), (1, 0, 2025, 2, 29, "23:59", "$1.50")],
        MINIMAL_TRANSACTION_SCHEMA,
    )
    amount_or_error = F.when(
        F.col("txn_day") == 28, F.raise_error(F.lit("parsed"))
    ).otherwise(F.col("amount"))
    cleaned_df = TRANSACTIONS.clean(raw_df.repartition(1)).withColumn(
        "amount", amount_or_error
    )
    assert [row.dq_errors for row in TRANSACTIONS.bad(cleaned_df).collect()] == [
        ["missing_timestamp"]
    ]


def test_prefilter_does_not_skip_invalid_records(spark):
    values = {
        "user_no": [1, None],
        "card_index": ["0", "x"],
        "txn_year": [999, 2024, 2025, 10000],
        "txn_month": [0, 2, 4, 12, 13],
        "txn_day": [0, 1, 28, 29, 30, 31, 2**32 + 1],
        "txn_time": ["00:00", "23:59:61", "24:00", "12:60", None],
        "amount": [
            "$1.00",
            "$-9.99",
            "$0.00",
            "0.004",
            "--1.00",
            "9" * 15 + ".99",
            "9" * 17 + ".00",
            None,
        ],
    }
    raw_df = reduce(
        DataFrame.crossJoin,
        (
            spark.range(1).select(F.explode(F.lit(v)).alias(k))
            for k, v in values.items()
        ),
    )
    plan_without_prefilter = replace(TRANSACTIONS, plainly_good=None)
    actual_df, expected_df = (
        plan.bad(plan.clean(raw_df)) for plan in (TRANSACTIONS, plan_without_prefilter)
    )
    assert 0 < actual_df.count() == expected_df.count() < raw_df.count()


def test_revised_rules_validate_every_record(spark):
    strict_plan = TRANSACTIONS.revised(
        "2", rules=lambda: [Rule("too_large", F.col("amount") > 1)]
    )
    raw_df = create_local_df(
        spark, [(1, 0, 2025, 2, 28, "23:59", "$1.50")], MINIMAL_TRANSACTION_SCHEMA
    )
    assert [
        row.dq_errors for row in strict_plan.bad(strict_plan.clean(raw_df)).collect()
    ] == [["too_large"]]
