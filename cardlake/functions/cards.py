"""Column functions for card numbers, security codes and month-first card dates."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import extract_digits, keep_characters

# Dates are month first: a leading month of 1-2 digits, and a final year of 2-4 digits after a slash.
MONTH_PATTERN = r"\A([0-9]{1,2})"
YEAR_PATTERN = r"/([0-9]{2,4})\z"
SHORT_YEAR_CENTURY = 2000

_SHA256_BLOCK_BYTES = 64


def card_number_parts(text: Column) -> tuple[Column, Column, Column]:
    """Return the digits, last four and BIN (first six). A part is null if the number is too short for it."""
    number = extract_digits(text)
    length = F.length(number)
    return (
        number,
        F.when(length >= 4, F.right(number, F.lit(4))),
        F.when(length >= 6, F.left(number, F.lit(6))),
    )


def security_code_parts(text: Column) -> tuple[Column, Column]:
    """Return the security code's digits, preserving leading zeros, and its length."""
    code = extract_digits(text)
    return code, F.length(code)


def _parse_month_and_year(text: Column) -> tuple[Column, Column]:
    month, year = (
        F.regexp_extract(text, pattern, 1) for pattern in (MONTH_PATTERN, YEAR_PATTERN)
    )
    century = F.when(F.length(year) == 2, SHORT_YEAR_CENTURY).otherwise(0)
    return (
        F.when(month != "", month.cast("int")),
        F.when(year != "", year.cast("int")) + century,
    )


def expiry_parts(text: Column) -> tuple[Column, Column]:
    """Parse ``3/27`` or ``03 / 2027`` into month and year. Range checks are left to the data quality rules."""
    return _parse_month_and_year(keep_characters(text, "0-9/"))


def open_month_parts(text: Column) -> tuple[Column, Column, Column]:
    """Parse ``03/2019`` or ``03-19`` into a ``YYYY-MM`` label, year and month.

    The label is null unless both parts parse.
    """
    month, year = _parse_month_and_year(F.replace(text, F.lit("-"), F.lit("/")))
    return (
        F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")),
        year,
        month,
    )


def card_token(card_number: Column, secret: str | bytes) -> Column:
    """Tokenize a card number as a hex HMAC-SHA-256 (RFC 2104): deterministic, but not reproducible without the secret.

    Keys derived from the secret appear as literals in the query plan, so treat plans and event logs as secrets too.
    """
    if not secret:
        raise ValueError("A card token needs a secret.")
    key = secret.encode() if isinstance(secret, str) else secret
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, card_number.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)
