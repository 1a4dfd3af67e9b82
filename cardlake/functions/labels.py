"""Case-insensitive mapping of free-text labels to fixed categories."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# Label variants used by the source systems. Within each mapping, the first matching category takes precedence.
YES_NO_WORDS = {True: ("y", "yes", "true", "1"), False: ("n", "no", "false", "0")}
FLAG_TRUE_WORDS = ("1", "true", "y", "yes", "t")
FLAG_FALSE_WORDS = ("0", "false", "n", "no", "f")
GENDER_WORDS = {"FEMALE": ("f", "female", "w", "woman"), "MALE": ("m", "male", "man")}
CARD_TYPE_PREFIXES = {"CREDIT": ("cred",), "DEBIT": ("deb",), "PREPAID": ("pre",)}
CHANNEL_WORDS = {
    "SWIPE": ("swipe", "swiped", "magstripe", "mag", "msr"),
    "CHIP": ("chip", "emv", "insert"),
    "ONLINE": ("online", "ecom", "keyed", "notchip", "not_chip", "card not present"),
}
# Fast path: about 90% of transactions have one of these exact labels and can skip regex matching.
COMMON_CHANNEL_LABELS = {
    "Chip Transaction": "CHIP",
    "Swipe Transaction": "SWIPE",
    "Online Transaction": "ONLINE",
}

Vocabulary = Mapping[object, Sequence[str]]


def categorize(
    text: Column,
    vocabulary: Vocabulary,
    matches: Callable[[Column, Sequence[str]], Column],
) -> Column:
    """Return the first category in ``vocabulary`` whose words match the lowercased text, or null if none matches."""
    lowered = F.lower(text)
    category = F
    for name, words in vocabulary.items():
        category = category.when(matches(lowered, words), F.lit(name))
    return category


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def is_one_of(text: Column, words: Sequence[str]) -> Column:
    return text.isin(*words)


def starts_with_one_of(text: Column, words: Sequence[str]) -> Column:
    return text.rlike(rf"\A{_regex_alternation(words)}")


def has_word(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text contains any of ``words`` as a whole word; ``_`` counts as a word character."""
    return text.rlike(
        rf"(?<![\p{{L}}\p{{Nd}}_]){_regex_alternation(words)}(?![\p{{L}}\p{{Nd}}_])"
    )


def clean_boolean(text: Column) -> Column:
    """Parse a yes/no label as a boolean. Unrecognized values become null."""
    return categorize(text, YES_NO_WORDS, is_one_of)


def clean_flag(text: Column) -> Column:
    """Parse a flag as a non-null boolean. Null and unrecognized values become false."""
    return F.coalesce(is_one_of(F.lower(text), FLAG_TRUE_WORDS), F.lit(False))


def normalize_gender(text: Column) -> Column:
    """Map a gender label to FEMALE, MALE or UNKNOWN; never null."""
    return categorize(text, GENDER_WORDS, is_one_of).otherwise(UNKNOWN)


def classify_channel(text: Column, channels: Vocabulary = CHANNEL_WORDS) -> Column:
    """Map a channel label to SWIPE, CHIP, ONLINE or UNKNOWN; never null.

    The first keyword match in ``channels`` order is used, so ``no chip`` maps to CHIP.
    """
    channel = categorize(text, channels, has_word).otherwise(UNKNOWN)
    if channels is CHANNEL_WORDS:
        for label, category in COMMON_CHANNEL_LABELS.items():
            channel = F.when(text == label, category).otherwise(channel)
    return channel


def classify_card_type(text: Column) -> Column:
    """Map a card type to CREDIT, DEBIT or PREPAID by prefix. Other values are returned in uppercase."""
    return categorize(text, CARD_TYPE_PREFIXES, starts_with_one_of).otherwise(
        F.upper(text)
    )


def normalize_brand(text: Column) -> Column:
    """Convert each space-separated word of a brand name to title case."""
    return F.initcap(F.lower(text))
