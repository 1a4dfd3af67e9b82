"""Tests for standardizing inputs whose schemas differ from the raw tables, and for the resulting physical plans."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.inputs import accepted_transactions, read_raw_table
from cardlake.operators.shape import SchemaError
from cardlake.plans import (
    CARDS,
    ENTITIES,
    TRANSACTIONS,
    USERS,
    check_cards,
    check_transactions,
    check_users,
)
from cardlake.session import create_local_df
from tests.comparison import assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_headers_match_case_insensitively(spark):
    schema = (
        "USER string, card long, Year int, month int, DAY string, time string, "
        "Amount double, ZIP double, Merchant_Name double"
    )
    raw_df = create_local_df(
        spark, [(" 7", 0, 2021, 2, "3", "6:21", 1.2e7, 12345.0, 9000000001.0)], schema
    )
    row = TRANSACTIONS.accepted(raw_df).first()
    assert (row.user_id, row.transaction_datetime, row.amount) == (
        7,
        datetime(2021, 2, 3, 6, 21),
        Decimal("12000000.00"),
    )
    assert (row.zipcode, row.merchant_name, row.mcc, row.use_chip, row.errors) == (
        "12345",
        "9000000001",
        "UNKNOWN",
        "UNKNOWN",
        "NONE",
    )


def test_doubles_are_parsed_without_extra_digits(spark):
    schema = (
        "user_id double, Person string, `Current Age` double, Zipcode decimal(7,2), "
        "Latitude double, `Total Debt` double"
    )
    row = USERS.accepted(
        create_local_df(
            spark, [(1.0, "Ada", 53.0, Decimal("12345.00"), 0.00001, 100.0)], schema
        )
    ).first()
    assert (
        row.user_id,
        row.age_current,
        row.zipcode,
        row.latitude,
        row.total_debt,
    ) == (
        1,
        53,
        "12345",
        0.00001,
        Decimal("100.00"),
    )
    assert (row.gender, row.fico_score) == ("UNKNOWN", None)


@pytest.mark.parametrize(
    ("entity", "schema"),
    [(CARDS, "User long"), (USERS, "Person string"), (TRANSACTIONS, "User long")],
)
def test_missing_key_column_raises_schema_error(spark, entity, schema):
    with pytest.raises(SchemaError):
        entity.clean(create_local_df(spark, [], schema))


def test_all_null_row_fails_every_transaction_rule_in_order(spark):
    raw_df = create_local_df(
        spark, [(None,) * len(TRANSACTIONS.fields)], TRANSACTIONS.raw_schema
    )
    assert check_transactions(raw_df).first().dq_errors == [
        "missing_user_id",
        "missing_card_id",
        "invalid_amount",
        "missing_timestamp",
    ]


def test_advisory_rules_are_skipped_for_missing_columns(spark):
    raw_df = create_local_df(
        spark,
        [(1, 0, None, "12"), (1, 1, "12", "123")],
        "User long, `CARD INDEX` long, `Card Number` string, CVV string",
    )
    card_errors = check_cards(raw_df).select("card_id", "dq_errors").collect()
    assert_same_rows(
        card_errors,
        [(0, ["missing_card_number", "invalid_cvv_len"]), (1, ["card_number_short"])],
    )


def test_deduplication_keeps_latest_card_even_if_invalid(spark):
    schema = (
        "User long, `CARD INDEX` long, `Card Number` string, `Acct Open Date` string"
    )
    accepted_df, rejected_df, summary_df = CARDS.standardize(
        create_local_df(
            spark, [(1, 0, "1234", "01/2019"), (1, 0, "12", "01/2020")], schema
        ),
        "2025-01-01",
    )
    assert accepted_df.isEmpty() and rejected_df.first().raw_card_number == "12"
    assert tuple(summary_df.first()) == ("2025-01-01", 1, 0, 1)


def test_advisory_rules_do_not_reject_a_user(spark):
    raw_df = create_local_df(
        spark,
        [(1, "", 851), (2, None, 851)],
        "user_id long, Person string, `FICO Score` long",
    )
    assert [row.user_id for row in USERS.accepted(raw_df).collect()] == [1]
    expected = [
        (1, ["fico_out_of_range"]),
        (2, ["missing_person_name", "fico_out_of_range"]),
    ]
    assert_same_rows(
        check_users(raw_df).select("user_id", "dq_errors").collect(), expected
    )


def test_sensitive_columns_can_be_excluded(spark, awkward_dir):
    redacted_entity = replace(
        CARDS,
        columns=[
            name for name in CARDS.columns if name not in ("card_number", "cvv_digits")
        ],
    )
    assert (
        redacted_entity.accepted(read_raw_table(spark, awkward_dir, "cards")).columns
        == redacted_entity.columns
    )


@pytest.mark.parametrize("name", ENTITIES)
def test_results_are_independent_of_session_config_and_partitioning(
    spark, awkward_dir, configured, name
):
    raw_df = read_raw_table(spark, awkward_dir, name)
    entity = ENTITIES[name]
    expected = entity.accepted(raw_df).collect()
    with configured(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    ):
        accepted_df, rejected_df, summary_df = entity.standardize(
            raw_df.repartition(5), "2025-01-01"
        )
        assert_same_rows(accepted_df.collect(), expected)
        assert tuple(summary_df.first())[1:] == (
            len(expected) + rejected_df.count(),
            len(expected),
            rejected_df.count(),
        )


def test_transactions_are_cleaned_without_shuffle_or_python_udfs(spark, awkward_dir):
    plan = get_physical_plan(accepted_transactions(spark, awkward_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_selective_queries_push_down_filters_prune_columns_and_parse_once(
    spark, awkward_dir, configured
):
    filtered_df = accepted_transactions(spark, awkward_dir).where(
        (F.col("amount") > 0) & (F.col("ingest_date") == "2025-04-09")
    )
    with configured({"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(filtered_df.select("user_id", "amount"))
    assert "EqualTo(ingest_date,2025-04-09)" in plan and "merchant_city" not in plan
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize("entity", [CARDS, USERS], ids=lambda entity: entity.name)
def test_partial_deduplication_runs_before_single_shuffle(spark, awkward_dir, entity):
    plan = get_physical_plan(
        entity.accepted(read_raw_table(spark, awkward_dir, entity.name))
    )
    assert (
        plan.count("Exchange") == 1
        and "Partial" in plan.split("Exchange")[1]
        and "Python" not in plan
    )


def test_raw_rows_can_be_restored_from_quarantined_rows(spark, awkward_dir):
    raw_df = read_raw_table(spark, awkward_dir, "cards")
    rejected_df = CARDS.standardize(raw_df, "2025-01-01").bad
    assert_same_rows(
        CARDS.as_delivered(rejected_df, ["src_row"]).collect(),
        raw_df.join(rejected_df, "src_row", "semi").collect(),
    )
