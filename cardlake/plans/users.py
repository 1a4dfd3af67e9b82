"""Standardization plan for cardholders, keyed by ``user_id``. Deduplication keeps the first record in source order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import functions as clean
from cardlake.operators.rules import Rule
from cardlake.plans.entity import Entity, Field, RawValues

# Input schema of the users feed, which does not include ids.
FEED_FIELDS = (
    Field("person", "Person"),
    Field("current_age", "Current Age", "long"),
    Field("retirement_age", "Retirement Age"),
    Field("birth_year", "Birth Year", "long"),
    Field("birth_month", "Birth Month", "long"),
    Field("gender", "Gender"),
    Field("address", "Address"),
    Field("city", "City"),
    Field("state", "State"),
    Field("zipcode", "Zipcode"),
    Field("latitude", "Latitude"),
    Field("longitude", "Longitude"),
    Field("per_capita_income_zipcode", "Per Capita Income - Zipcode"),
    Field("yearly_income_person", "Yearly Income - Person"),
    Field("total_debt", "Total Debt"),
    Field("fico_score", "FICO Score", "long"),
    Field("num_credit_cards", "Num Credit Cards", "long"),
)
FIELDS = (Field("user_id", "user_id", "long", required=True), *FEED_FIELDS)
# Fields parsed by extracting digits, so a numeric value's fractional part must be dropped before cleaning.
INTEGER_FIELDS = (
    *(field.name for field in FIELDS if field.type == "long"),
    "retirement_age",
    "zipcode",
)

# Columns of the standardized table, in output order.
COLUMNS = (
    "user_id",
    "person_name",
    "first_name",
    "last_name",
    "gender",
    "age_current",
    "age_retirement",
    "years_to_retirement",
    "birth_year",
    "birth_month",
    "address_line1",
    "city",
    "state",
    "zipcode",
    "latitude",
    "longitude",
    "per_capita_income_zip",
    "income_yearly_person",
    "total_debt",
    "debt_to_income",
    "fico_score",
    "num_credit_cards",
)

# Thresholds for the advisory rules; bounds are inclusive.
AGE_RANGE = (0, 120)
FICO_RANGE = (300, 850)
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)
ZIPCODE_DIGITS = 5


def _derive_columns(raw: RawValues) -> list[dict[str, Column]]:
    text_sources = {
        "person_name": "person",
        "address_line1": "address",
        "city": "city",
        "state": "state",
    }
    integer_sources = {
        "age_current": "current_age",
        "age_retirement": "retirement_age",
        **{
            name: name
            for name in ("birth_year", "birth_month", "fico_score", "num_credit_cards")
        },
    }
    money_sources = {
        "per_capita_income_zip": "per_capita_income_zipcode",
        "income_yearly_person": "yearly_income_person",
        "total_debt": "total_debt",
    }
    cleaned_cols = {
        "user_id": raw.integer("user_id"),
        **{name: raw.text(source) for name, source in text_sources.items()},
        **{
            name: clean.clean_int(raw.whole_text(source))
            for name, source in integer_sources.items()
        },
        **{
            name: clean.clean_money(raw.text(source))
            for name, source in money_sources.items()
        },
        **{
            name: clean.clean_double(raw.text(name))
            for name in ("latitude", "longitude")
        },
        "gender": clean.normalize_gender(raw.text("gender")),
        "zipcode": raw.postal_code("zipcode"),
    }
    derived_cols = {
        **dict(
            zip(("first_name", "last_name"), clean.split_name(F.col("person_name")))
        ),
        "years_to_retirement": clean.years_to_retirement(
            F.col("age_retirement"), F.col("age_current")
        ),
        "debt_to_income": clean.debt_to_income(
            F.col("total_debt"), F.col("income_yearly_person")
        ),
    }
    return [cleaned_cols, derived_cols]


def _build_rules() -> list[Rule]:
    def build_range_rule(code: str, column: str, bounds: tuple[int, int]) -> Rule:
        return Rule(code, ~F.col(column).between(*bounds), blocking=False)

    return [
        Rule("missing_user_id", F.isnull("user_id")),
        Rule("missing_person_name", F.isnull("person_name")),
        build_range_rule("age_current_out_of_range", "age_current", AGE_RANGE),
        build_range_rule("fico_out_of_range", "fico_score", FICO_RANGE),
        build_range_rule("lat_out_of_range", "latitude", LATITUDE_RANGE),
        build_range_rule("lon_out_of_range", "longitude", LONGITUDE_RANGE),
        Rule("zipcode_short", F.length("zipcode") < ZIPCODE_DIGITS, blocking=False),
    ]


USERS = Entity(
    "users", FIELDS, _derive_columns, _build_rules, COLUMNS, key=("user_id",)
)


def check_users(raw: DataFrame) -> DataFrame:
    """Return one record per user, cleaned and tagged with its blocking and advisory rule violations."""
    return USERS.check(raw)
