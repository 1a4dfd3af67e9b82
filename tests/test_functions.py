"""Unit tests for the cleaning functions, with ANSI mode on and off. All card numbers and secrets are synthetic."""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake import functions as clean
from cardlake.session import create_local_df

D = Decimal

CASES = {
    clean.clean_money: {
        "$1,234.50": D("1234.50"),
        "$-7": D("-7.00"),
        "(5.00)": D("5.00"),
        "1.005": D("1.01"),
        "-1.005": D("-1.01"),
        "n/a": None,
        "1-2": None,
        "9" * 17: None,
        None: None,
    },
    clean.clean_int: {
        "67 yrs": 67,
        "-3": -3,
        "53.0": 530,
        "n/a": None,
        "65-67": None,
        "2147483648": None,
    },
    clean.clean_unsigned: {"3 cards": 3, "-1": 1, "none": None},
    clean.clean_double: {
        "-117.5 deg": -117.5,
        "34.1 S": 34.1,
        "1.2.3": None,
        "9" * 400: None,
        "NaN": None,
    },
    clean.parse_key: {
        " +7 ": 7,
        "-0": 0,
        "007": 7,
        "7.0": None,
        "\t7": None,
        "9" * 19: None,
        "٧": None,
    },
    clean.clean_postal_code: {
        "12345-6789": "123456789",
        "01234": "01234",
        "n/a": "",
        None: None,
    },
    clean.clean_boolean: {
        "YES": True,
        "y": True,
        "0": False,
        "False": False,
        "t": None,
        "": None,
        None: None,
    },
    clean.clean_flag: {"Yes": True, "t": True, "maybe": False, None: False},
    clean.normalize_gender: {
        "w": "FEMALE",
        "Man": "MALE",
        "x": "UNKNOWN",
        "male\n": "UNKNOWN",
        None: "UNKNOWN",
    },
    clean.classify_channel: {
        "Chip Transaction": "CHIP",
        "chip or swipe": "SWIPE",
        "no chip": "CHIP",
        "not_chip": "ONLINE",
        "Card Not Present": "ONLINE",
        "ecommerce": "UNKNOWN",
        None: "UNKNOWN",
    },
    clean.classify_card_type: {
        "Debit (Prepaid)": "DEBIT",
        "premium": "PREPAID",
        "charge": "CHARGE",
        None: None,
    },
    clean.normalize_brand: {
        "gamma PAY": "Gamma Pay",
        "aB-cD": "Ab-cd",
        "éCLAVO": "Éclavo",
        None: None,
    },
    clean.default_blank: {
        None: "NONE",
        "": "NONE",
        " ": "NONE",
        " Bad PIN ": "Bad PIN",
    },
    clean.match_form: {" Åda \t LIN\n": "åda lin"},
    clean.value_pattern: {"$1,204.50": "$9,9.9", "1:30 PM": "9:9 A", "": ""},
    clean.split_name: {
        "Lin Q. Park": ("Lin", "Park"),
        "Ada": ("Ada", "Ada"),
        "": ("", ""),
        "\tAda": ("", "Ada"),
        None: (None, None),
    },
    clean.card_number_parts: {
        "0999-000123": ("0999000123", "0123", "099900"),
        "1-2345": ("12345", "2345", None),
        "12": ("12", None, None),
    },
    clean.security_code_parts: {"007": ("007", 3), "x": ("", 0), None: (None, None)},
    clean.expiry_parts: {
        "3/27": (3, 2027),
        "13/2025": (13, 2025),
        "1/202": (1, 202),
        "12-2025": (12, None),
        "never": (None, None),
    },
    clean.open_month_parts: {
        "03-2019": ("2019-03", 2019, 3),
        "11/99": ("2099-11", 2099, 11),
        "2019-03": ("2003-20", 2003, 20),
        "7": (None, None, 7),
        None: (None, None, None),
    },
}


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(request, configured):
    with configured({"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate(spark, function, schema: str, inputs: list[tuple]) -> list:
    df = create_local_df(spark, inputs, schema)
    result = function(*map(F.col, df.columns))
    return (
        [tuple(row) for row in df.select(*result).collect()]
        if isinstance(result, tuple)
        else [row[0] for row in df.select(result).collect()]
    )


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_cleaners(spark, function):
    cases = CASES[function]
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, function, "text string", [(text,) for text in cases]),
            )
        )
        == cases
    )


def test_channel_keywords_can_be_overridden(spark):
    def classify(text):
        return clean.classify_channel(
            text, {"ONLINE": ["no chip"], "TAP": ["contactless", "chip"]}
        )

    assert evaluate(
        spark, classify, "text string", [("No chip",), ("Chip Transaction",)]
    ) == ["ONLINE", "TAP"]


def test_assemble_timestamp(spark):
    cases = {
        (2021, 2, 3, "6:21"): datetime(2021, 2, 3, 6, 21),
        (2021, 2, 3, "06:21:59"): datetime(2021, 2, 3, 6, 21),
        (2021, 2, 3, "7:5"): datetime(2021, 2, 3, 7),
        (2021, 2, 3, "1:30 PM"): datetime(2021, 2, 3, 1, 30),
        (2021, 2, 3, "noon"): datetime(2021, 2, 3),
        (2025, 3, 9, "02:30"): datetime(2025, 3, 9, 2, 30),
        (2021, 2, 3, "24:00"): None,
        (2021, 2, 3, None): None,
        (2021, 2, 30, "6:21"): None,
        (2021, 2, 123, "6:21"): None,
        (21, 2, 3, "6:21"): None,
    }
    assert evaluate(
        spark, clean.assemble_timestamp, "y int, m int, d int, t string", list(cases)
    ) == list(cases.values())


def test_calendar_features_ignore_daylight_saving(spark):
    timestamps = [
        (datetime(2025, 3, 9, 1, 59),),
        (datetime(2025, 3, 9, 2, 30),),
        (datetime(1969, 12, 31, 23, 59),),
    ]
    assert evaluate(spark, clean.time_features, "t timestamp_ntz", timestamps) == [
        (1, "Sun"),
        (2, "Sun"),
        (23, "Wed"),
    ]
    before, after, before_epoch = evaluate(
        spark, clean.epoch_minute, "t timestamp_ntz", timestamps
    )
    assert (after - before, before_epoch) == (31, -1)


def test_derived_numeric_columns(spark):
    ages = [(65, 70), (None, 70), (2**31 - 1, -1)]
    assert evaluate(spark, clean.years_to_retirement, "a int, b int", ages) == [
        -5,
        None,
        None,
    ]
    amounts = [
        (D(1), D(32)),
        (D(-1), D(32)),
        (D(5), D(0)),
        (None, D(9)),
        (D(10**15), D("0.01")),
    ]
    ratios = evaluate(
        spark, clean.debt_to_income, "a decimal(18,2), b decimal(18,2)", amounts
    )
    assert ratios == [D("0.0313"), D("-0.0313"), None, None, None]


@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_card_token_is_a_standard_hmac(spark, secret):
    token = evaluate(
        spark,
        lambda number: clean.card_token(number, secret),
        "n string",
        [("0091000000000000",)],
    )
    assert token == [
        hmac.new(secret.encode(), b"0091000000000000", hashlib.sha256).hexdigest()
    ]


def test_card_token_requires_a_secret():
    with pytest.raises(ValueError):
        clean.card_token(F.col("n"), "")
