"""Column functions for cleaning names, postal codes and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a transaction with no terminal errors.
NO_ERROR = "NONE"


def keep_characters(text: Column, characters: str) -> Column:
    """Remove all characters not in ``characters``, the body of a regex character class such as ``0-9.``."""
    return F.regexp_replace(text, f"[^{characters}]+", "")


def extract_digits(text: Column) -> Column:
    return keep_characters(text, "0-9")


def clean_postal_code(text: Column) -> Column:
    """Return the digits of a postal code without padding or truncation, or ``''`` if it has none."""
    return extract_digits(text)


def default_blank(text: Column, default: str = NO_ERROR) -> Column:
    """Return the trimmed text, or ``default`` if it is null or blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(default)


def split_name(full_name: Column) -> tuple[Column, Column]:
    """Return the first and last words of a name. A single-word name is returned as both."""
    words = F.split(full_name, r"\s+")
    return F.try_element_at(words, F.lit(1)), F.try_element_at(words, F.lit(-1))


def match_form(text: Column) -> Column:
    """Normalize a name or address for matching: lowercase, trim and collapse whitespace. Accents are preserved."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def value_pattern(text: Column) -> Column:
    """Replace each run of letters with ``A`` and each run of digits with ``9``: ``$1,204.50`` becomes ``$9,9.9``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]+", "9")
