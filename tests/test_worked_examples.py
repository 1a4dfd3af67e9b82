"""Test reports against hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardlake.analytics import queries as analytics
from cardlake.curation import queries as curation
from cardlake.quality import queries as quality
from tests.comparison import assert_same_rows
from tests.made_up_tables import write_tables

MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
JULY = date(2025, 7, 1)


def transaction(
    user_id: int,
    card_index: int,
    txn_date: date,
    merchant_id: int,
    city: str,
    mcc: int,
    is_fraud: str,
    ingest_date: date,
) -> dict:
    time_fields = {
        "txn_year": txn_date.year,
        "txn_month": txn_date.month,
        "txn_day": txn_date.day,
        "txn_time": "12:00",
        "ingest_date": ingest_date,
    }
    merchant_fields = {"merchant_name": merchant_id, "merchant_city": city, "mcc": mcc}
    return {
        "user_no": user_id,
        "card_index": card_index,
        "amount": "$150",
        "is_fraud_": is_fraud,
        **time_fields,
        **merchant_fields,
    }


def card(
    user_id: int,
    credit_limit: str | None,
    ingest_date: date | None = None,
    number: str = "4000000000001234",
) -> dict:
    return {
        "user_no": user_id,
        "card_index": 0,
        "card_number": number,
        "credit_limit": credit_limit,
        "ingest_date": ingest_date,
    }


def user(
    user_id: int, fico_score: int, total_debt: str, person: str | None = "Ada"
) -> dict:
    return {
        "user_id": user_id,
        "person": person,
        "fico_score": fico_score,
        "total_debt": total_debt,
        "yearly_income_person": "$100",
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "raw_transactions": [
            transaction(1, 0, date(2025, 4, 30), 10, "Rome", 1, "Yes", MAY),
            transaction(1, 0, MAY, 10, "rome", 2, "No", MAY),
            transaction(1, 0, JULY, 10, "Oslo", 2, "No", JULY),
            transaction(2, 0, JULY, 20, "Oslo", 3, "No", JULY),
            transaction(9, 4, JULY, 20, "Bern", 4, "No", JULY),
        ],
        "raw_cards": [
            card(1, "$100"),
            card(2, "$50", number="1"),
            card(3, "$30"),
            card(4, "$7"),
        ],
        "card_updates": [
            card(1, "$200", MAY),
            card(1, "200.00", JUNE),
            card(1, None, JULY),
        ],
        "raw_users": [
            user(1, 700, "$10"),
            user(2, 749, "$30"),
            user(3, 851, "$5"),
            user(4, 700, "$1", person=None),
        ],
    }
    tables_with_src_row = {
        name: [row | {"src_row": n} for n, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables_with_src_row)


def test_card_history_creates_version_only_on_change(spark, folder):
    history_df = curation.card_history(spark, folder).where("user_id = 1")
    assert_same_rows(
        [row[2:7] for row in history_df.collect()],
        [
            (1, None, MAY, False, Decimal(100)),
            (2, MAY, JULY, False, Decimal(200)),
            (3, JULY, None, True, None),
        ],
    )


def test_credit_limit_is_effective_from_ingest_date_even_if_null(spark, folder):
    assert [
        row[5:]
        for row in curation.credit_limit_as_of(spark, folder)
        .orderBy("src_row")
        .collect()
    ] == [
        ("snapshot", None, 100, True),
        ("update", MAY, 200, False),
        ("update", JULY, None, None),
        ("none", None, None, None),
        ("none", None, None, None),
    ]


def test_batch_drift_is_total_variation_distance(spark, folder):
    # Shares of MCCs 1-4 change from (1/2, 1/2, 0, 0) to (0, 1/3, 1/3, 1/3), so drift is (1/2 + 1/6 + 1/3 + 1/3) / 2.
    expected = {"mcc": (2 / 3, 2), "is_fraud": (0.5, 0)} | dict.fromkeys(
        ["use_chip", "merchant_state", "hour"], (0.0, 0)
    )
    assert_same_rows(
        quality.batch_drift(spark, folder).collect(),
        [(JULY, name, MAY, *metrics) for name, metrics in expected.items()],
    )


def test_credit_risk_bands_use_lower_median_and_only_accepted_cards(spark, folder):
    assert_same_rows(
        analytics.credit_risk_bands(spark, folder).collect(),
        [
            (700, 2, Decimal(40), Decimal(100), Decimal("0.1")),
            (None, 1, Decimal(5), Decimal(30), Decimal("0.05")),
        ],
    )


def test_merchant_directory_uses_mode_and_breaks_ties_by_smallest_value(spark, folder):
    july_timestamp = datetime(2025, 7, 1, 12)
    assert_same_rows(
        curation.merchant_directory(spark, folder).collect(),
        [
            ("10", "2", "ROME", 2, 2, 3, 1, datetime(2025, 4, 30, 12), july_timestamp),
            ("20", "3", "BERN", 2, 2, 2, 2, july_timestamp, july_timestamp),
        ],
    )


def test_orphan_references_distinguish_quarantined_from_missing_parents(spark, folder):
    assert_same_rows(
        quality.orphan_references(spark, folder).collect(),
        [
            ("transaction_user", 9, None, 1, False),
            ("transaction_card", 9, 4, 1, False),
            ("transaction_card", 2, 0, 1, True),
            ("card_user", 4, None, 1, True),
        ],
    )


def test_risk_propagates_only_to_merchants_connected_to_fraud(spark, folder):
    assert_same_rows(
        analytics.propagate_fraud_risk(spark, folder).collect(),
        [("10", 1 / 3, 1, 3), ("20", 0.0, 2, 2)],
    )
