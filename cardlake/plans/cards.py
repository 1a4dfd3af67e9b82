"""Standardization plan for cards, keyed by user and card index. Deduplication keeps the most recently opened record.

The output contains the full card number and the security code. Use :mod:`cardlake.curation.masking` for analyst
access, or drop both columns with ``dataclasses.replace(CARDS, columns=...)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import functions as clean
from cardlake.functions.labels import UNKNOWN
from cardlake.operators.rules import Rule
from cardlake.plans.entity import Entity, Field, RawValues, delivered

# Input schema of a cards file.
FIELDS = (
    Field("user_no", "User", "long", required=True),
    Field("card_index", "CARD INDEX", "long", required=True),
    Field("card_brand", "Card Brand"),
    Field("card_type", "Card Type"),
    Field("card_number", "Card Number"),
    Field("expires", "Expires"),
    Field("cvv", "CVV"),
    Field("has_chip", "Has Chip"),
    Field("cards_issued", "Cards Issued"),
    Field("credit_limit", "Credit Limit"),
    Field("acct_open_date", "Acct Open Date"),
    Field("year_pin_last_changed", "Year PIN last Changed"),
    Field("card_on_dark_web", "Card on Dark Web"),
)

# Columns of the standardized table, in output order, and the default values for nulls.
COLUMNS = (
    "user_id",
    "card_id",
    "card_provider",
    "card_type",
    "card_number",
    "card_last4",
    "card_bin6",
    "created_at",
    "created_at_year",
    "created_at_month",
    "credit_limit_amount",
    "cards_issued_int",
    "has_chip_bool",
    "card_on_dark_web_bool",
    "cvv_digits",
    "cvv_len",
    "expires_month",
    "expires_year",
    "year_pin_last_changed_int",
)
DEFAULTS = {"card_provider": UNKNOWN, "card_type": UNKNOWN}

CARD_KEY = ("user_id", "card_id")

# Thresholds for the data quality rules.
MIN_CARD_NUMBER_DIGITS = 4
MIN_EXPIRY_YEAR = 2000
SECURITY_CODE_LENGTHS = (3, 4)


def _derive_columns(raw: RawValues) -> list[dict[str, Column]]:
    parsed_parts = {
        ("card_number", "card_last4", "card_bin6"): clean.card_number_parts(
            raw.whole_text("card_number")
        ),
        ("created_at", "created_at_year", "created_at_month"): clean.open_month_parts(
            raw.text("acct_open_date")
        ),
        ("cvv_digits", "cvv_len"): clean.security_code_parts(raw.whole_text("cvv")),
        ("expires_month", "expires_year"): clean.expiry_parts(raw.text("expires")),
    }
    cleaned_cols = {
        "user_id": raw.integer("user_no"),
        "card_id": raw.integer("card_index"),
        "card_provider": clean.normalize_brand(raw.text("card_brand")),
        "card_type": clean.classify_card_type(raw.text("card_type")),
        **{
            name: value
            for names, columns in parsed_parts.items()
            for name, value in zip(names, columns)
        },
        "credit_limit_amount": clean.clean_money(raw.text("credit_limit")),
        "cards_issued_int": clean.clean_unsigned(raw.whole_text("cards_issued")),
        "has_chip_bool": clean.clean_boolean(raw.text("has_chip")),
        "card_on_dark_web_bool": clean.clean_boolean(raw.text("card_on_dark_web")),
        "year_pin_last_changed_int": clean.clean_unsigned(
            raw.whole_text("year_pin_last_changed")
        ),
    }
    return [cleaned_cols]


def _build_rules() -> list[Rule]:
    def build_advisory_rule(code: str, header: str, is_valid: Column) -> Rule:
        return Rule(
            code,
            delivered(header) & ~F.coalesce(is_valid, F.lit(False)),
            blocking=False,
        )

    is_valid_expiry = F.col("expires_month").between(1, 12) & (
        F.col("expires_year") >= MIN_EXPIRY_YEAR
    )
    return [
        Rule("missing_card_id", F.isnull("card_id")),
        Rule("missing_user_id", F.isnull("user_id")),
        Rule("missing_card_number", F.isnull("card_number")),
        Rule("card_number_short", F.length("card_number") < MIN_CARD_NUMBER_DIGITS),
        build_advisory_rule("invalid_expiry", "Expires", is_valid_expiry),
        build_advisory_rule(
            "invalid_cvv_len", "CVV", F.col("cvv_len").isin(*SECURITY_CODE_LENGTHS)
        ),
        build_advisory_rule(
            "credit_limit_not_numeric",
            "Credit Limit",
            F.isnotnull("credit_limit_amount"),
        ),
    ]


CARDS = Entity(
    "cards",
    FIELDS,
    _derive_columns,
    _build_rules,
    COLUMNS,
    DEFAULTS,
    key=CARD_KEY,
    newest_by=("created_at",),
)


def check_cards(raw: DataFrame) -> DataFrame:
    """Return the latest record for each card, cleaned and tagged with its blocking and advisory rule violations."""
    return CARDS.check(raw)
