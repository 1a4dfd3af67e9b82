"""Column-level cleaning functions, implemented as native Spark expressions.

Inputs are trimmed strings. Nulls propagate unless documented otherwise, and unparseable values return null instead
of failing the job, regardless of the session's ANSI mode and time zone.
"""

from cardlake.functions.cards import (
    card_number_parts,
    card_token,
    expiry_parts,
    open_month_parts,
    security_code_parts,
)
from cardlake.functions.labels import (
    classify_card_type,
    classify_channel,
    clean_boolean,
    clean_flag,
    normalize_brand,
    normalize_gender,
)
from cardlake.functions.numbers import (
    clean_double,
    clean_int,
    clean_money,
    clean_unsigned,
    debt_to_income,
    parse_key,
    years_to_retirement,
)
from cardlake.functions.text import (
    clean_postal_code,
    default_blank,
    match_form,
    split_name,
    value_pattern,
)
from cardlake.functions.times import (
    assemble_timestamp,
    epoch_minute,
    month_number,
    time_features,
)

__all__ = [
    "assemble_timestamp",
    "card_number_parts",
    "card_token",
    "classify_card_type",
    "classify_channel",
    "clean_boolean",
    "clean_double",
    "clean_flag",
    "clean_int",
    "clean_money",
    "clean_postal_code",
    "clean_unsigned",
    "debt_to_income",
    "default_blank",
    "epoch_minute",
    "expiry_parts",
    "match_form",
    "month_number",
    "normalize_brand",
    "normalize_gender",
    "open_month_parts",
    "parse_key",
    "security_code_parts",
    "split_name",
    "time_features",
    "value_pattern",
    "years_to_retirement",
]
