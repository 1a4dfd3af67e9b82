"""Column functions for parsing, formatting and calculating numeric and monetary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import extract_digits, keep_characters

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def _to_number(text: Column, number_type: str) -> Column:
    # A failed cast throws internally in Spark, so convert empty strings (the most common bad input) to null first.
    return F.nullif(text, F.lit("")).try_cast(number_type)


def clean_money(text: Column, scale: int = 2) -> Column:
    """Parse digits, ``.`` and ``-`` as a decimal, rounding half away from zero. Parentheses do not negate."""
    return _to_number(keep_characters(text, "0-9.-"), f"decimal(18,{scale})")


def clean_int(text: Column) -> Column:
    """Parse digits and ``-`` as an int: ``67 yrs`` is 67. A decimal point is stripped like any other character."""
    return _to_number(keep_characters(text, "0-9-"), "int")


def clean_unsigned(text: Column) -> Column:
    """Parse only the digits as an int, discarding any sign."""
    return _to_number(extract_digits(text), "int")


def clean_double(text: Column) -> Column:
    """Parse digits, ``.`` and ``-`` as a finite double."""
    number = _to_number(keep_characters(text, "0-9.-"), "double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_key(text: Column) -> Column:
    """Parse an optionally signed integer as a long. Keys are parsed strictly, so anything else becomes null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def format_plain_decimal(number: Column) -> Column:
    """Format a number without an exponent or trailing zeros: 1.2E7 is ``12000000``. Non-finite values become null."""
    formatted = F.regexp_replace(
        number.try_cast("decimal(38,18)").try_cast("string"), r"\.?0*\z", ""
    )
    return F.coalesce(formatted, format_integer_part(number.try_cast("double")))


def format_integer_part(number: Column) -> Column:
    """Format the integer part of a floating-point number as a string. Non-finite values become null."""
    return F.when(F.abs(number) < 1e18, number.cast("long").cast("string")).when(
        F.abs(number) < float("inf"), F.format_string("%.0f", number)
    )


def years_to_retirement(retirement_age: Column, age: Column) -> Column:
    """Return the years until retirement; negative if past retirement age."""
    return F.try_subtract(retirement_age, age)


def debt_to_income(debt: Column, income: Column) -> Column:
    """Return the debt-to-income ratio to four decimal places, or null if income is zero."""
    return F.try_divide(debt, income).try_cast("decimal(18,4)")


def sum_money(amount: Column) -> Column:
    """Aggregate function that sums the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
