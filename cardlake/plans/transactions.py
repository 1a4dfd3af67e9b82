"""Standardization plan for card transactions. They have no primary key, so duplicates are kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import functions as clean
from cardlake.functions.labels import UNKNOWN
from cardlake.functions.times import FIRST_YEAR, LAST_YEAR
from cardlake.operators.rules import Rule
from cardlake.plans.entity import Entity, Field, RawValues

# Input schema of a warehouse extract.
FIELDS = (
    Field("user_no", "User", "long", required=True),
    Field("card_index", "Card", "long", required=True),
    Field("txn_year", "Year", "long", required=True),
    Field("txn_month", "Month", "long", required=True),
    Field("txn_day", "Day", "long", required=True),
    Field("txn_time", "Time", required=True),
    Field("amount", "Amount", required=True),
    Field("use_chip", "Use_Chip"),
    Field("merchant_name", "Merchant_Name", "long"),
    Field("merchant_city", "Merchant_City"),
    Field("merchant_state", "Merchant_State"),
    Field("zip", "Zip", "double"),
    Field("mcc", "MCC", "long"),
    Field("errors_", "Errors_"),
    Field("is_fraud_", "Is_Fraud_"),
)

# Columns of the standardized table, in output order, and the default values for nulls.
COLUMNS = (
    "user_id",
    "card_id",
    "transaction_datetime",
    "txn_year",
    "txn_month",
    "txn_day",
    "hour",
    "weekday",
    "amount",
    "use_chip",
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "zipcode",
    "mcc",
    "is_fraud",
    "errors",
)
DEFAULTS = {
    "merchant_name": UNKNOWN,
    "merchant_city": UNKNOWN,
    "merchant_state": UNKNOWN,
    "zipcode": "",
    "mcc": UNKNOWN,
}

# Columns that identify a redelivered transaction as a duplicate of the original.
DEDUP_KEY = ("user_id", "card_id", "transaction_datetime", "merchant_name", "amount")

# Fast-path patterns: an amount of at least one dollar that fits the money type, and a time that is valid on any date.
_CANONICAL_AMOUNT_PATTERN = r"\A\$?+-?+[1-9][0-9]{0,14}+\.[0-9][0-9]\z"
_CANONICAL_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def _derive_columns(raw: RawValues) -> list[dict[str, Column]]:
    date_parts = ("txn_year", "txn_month", "txn_day")
    cleaned_cols = {
        "user_id": raw.integer("user_no"),
        "card_id": raw.integer("card_index"),
        **{name: raw.integer(name, "int") for name in date_parts},
        **{
            name: raw.text(name)
            for name in (
                "txn_time",
                "merchant_name",
                "merchant_city",
                "merchant_state",
                "mcc",
            )
        },
        "amount": clean.clean_money(raw.text("amount")),
        "use_chip": clean.classify_channel(raw.text("use_chip")),
        "zipcode": raw.postal_code("zip"),
        "is_fraud": clean.clean_flag(raw.text("is_fraud_")),
        "errors": clean.default_blank(raw.text("errors_")),
    }
    timestamp_cols = {
        "transaction_datetime": clean.assemble_timestamp(
            *map(F.col, (*date_parts, "txn_time"))
        )
    }
    time_feature_cols = dict(
        zip(("hour", "weekday"), clean.time_features(F.col("transaction_datetime")))
    )
    return [cleaned_cols, timestamp_cols, time_feature_cols]


def _build_rules() -> list[Rule]:
    return [
        Rule("missing_user_id", F.isnull("user_id")),
        Rule("missing_card_id", F.isnull("card_id")),
        Rule("invalid_amount", F.coalesce(F.col("amount") == 0, F.lit(True))),
        Rule("missing_timestamp", F.isnull("transaction_datetime")),
    ]


def _passes_fast_validation(raw: RawValues) -> Column:
    year, month, day = (
        raw.integer(name, "int") for name in ("txn_year", "txn_month", "txn_day")
    )
    return (
        raw.integer("user_no").isNotNull()
        & raw.integer("card_index").isNotNull()
        & year.between(FIRST_YEAR, LAST_YEAR)
        & month.between(1, 12)
        & day.between(1, F.when(month == 2, 28).otherwise(30))
        & raw.text("amount").rlike(_CANONICAL_AMOUNT_PATTERN)
        & raw.text("txn_time").rlike(_CANONICAL_TIME_PATTERN)
    )


TRANSACTIONS = Entity(
    "transactions",
    FIELDS,
    _derive_columns,
    _build_rules,
    COLUMNS,
    DEFAULTS,
    costly=("amount", "transaction_datetime"),
    plainly_good=_passes_fast_validation,
)


def check_transactions(raw: DataFrame) -> DataFrame:
    """Return every transaction, cleaned and tagged with its rule violations. All four rules are blocking."""
    return TRANSACTIONS.check(raw)
