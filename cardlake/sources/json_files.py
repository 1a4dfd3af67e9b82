"""Split source JSON files into records. Supports an array of objects, a single object, and JSON Lines.

Spark's JSON reader requires the same layout for all files, loses record positions, ignores trailing text after a value
and reformats numbers, so files are split with native expressions instead. Numbers are quoted and prefixed with a type
marker before parsing to preserve their original representation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.sources.files import (
    PIECE_OF,
    RECORDS_BEFORE,
    decode_content,
    records_before,
)
from cardlake.sources.pieces import DAMAGED, FileFormat
from cardlake.sources.syntaxes import (
    ARRAY,
    EMPTY,
    JSON_WHITESPACE,
    LINES,
    OBJECT,
    JsonArraySyntax,
    JsonLinesSyntax,
    sniff_json,
)

# A Unicode noncharacter, reserved by the standard for internal use.
TYPE_MARKER = "\uffff"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Captures the text up to the next number or string array element, then either the string body or the number.
_NEXT_MARKABLE_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"\s*+:(?:\s*+"{_STRING_BODY_PATTERN}")?+|[^"0-9-]++)*+)(?:"({_STRING_BODY_PATTERN})"|([0-9.eE+-]++))'
# Captures the text up to the next lone surrogate escape, which UTF-8 cannot encode, then matches that escape.
_NEXT_LONE_SURROGATE_PATTERN = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\u...."
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def is_single_json_value(text: Column) -> Column:
    """Return whether the text is exactly one JSON value. The result is never null.

    Each parser stops at the end of its wrapper, so the text is wrapped in both an array and an object. Only a value
    with no trailing content passes both checks.
    """
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    parsed_object = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')),
        "end int",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        F.when(array_length == 1, parsed_object["end"] == 1), F.lit(False)
    )


def add_type_markers(text: Column) -> Column:
    """Quote each number in valid JSON with a leading type marker, and append the marker to each string in an array."""
    return F.regexp_replace(text, _NEXT_MARKABLE_PATTERN, f'$1"$2{TYPE_MARKER}$3"')


def strip_type_markers(text: Column) -> Column:
    return F.replace(
        F.regexp_replace(text, f'"{TYPE_MARKER}([0-9.eE+-]++)"', "$1"),
        F.lit(f'{TYPE_MARKER}"'),
        F.lit('"'),
    )


def _element_to_json(element: Column) -> Column:
    """Convert an element of a type-marked array back to JSON. The parser strips quotes from non-nested elements."""
    unmarked = F.btrim(element, F.lit(TYPE_MARKER))
    quoted = F.regexp_extract(F.to_json(F.array(unmarked)), r"(?s)\[(.*)\]", 1)
    scalar = (
        F.when(element.isNull(), "null")
        .when(element.endswith(TYPE_MARKER), quoted)
        .when(element.startswith(TYPE_MARKER), unmarked)
    )
    return scalar.otherwise(strip_type_markers(element))


def _is_corrupt(content: Column, records: Column) -> Column:
    text = decode_content(content)
    return ~(is_single_json_value(text) & F.json_array_length(text).eqNullSafe(records))


JSON = FileFormat(
    sniff_json, {ARRAY: JsonArraySyntax(), LINES: JsonLinesSyntax()}, _is_corrupt
)


def _split_records(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``layout``, the record ``texts``, and an ``elements`` flag for valid arrays."""
    split_layout = F.col(PIECE_OF) if PIECE_OF in files_df.columns else F.lit(None)
    text, layout = F.col("content"), F.col("layout")
    first_char = F.ltrim(text, F.lit(JSON_WHITESPACE)).substr(1, 1)
    detected_layout = (
        F.when(split_layout == DAMAGED, ARRAY)
        .when(split_layout.isNotNull(), split_layout)
        .when(first_char == "", EMPTY)
        .when(first_char == "[", ARRAY)
        .when((first_char == "{") & is_single_json_value(text), OBJECT)
        .otherwise(LINES)
    )
    # Array splits were already validated during split planning.
    is_valid_array = F.coalesce(
        split_layout == ARRAY, (layout == ARRAY) & is_single_json_value(text)
    )
    texts = (
        F.when(
            F.col("elements"),
            F.from_json(add_type_markers(text), "array<string>", _STRICT_JSON_OPTIONS),
        )
        .when(layout.isin(ARRAY, OBJECT), F.array(text))
        .otherwise(
            F.filter(
                F.split(text, "\n"),
                lambda line: F.ltrim(line, F.lit(JSON_WHITESPACE)) != "",
            )
        )
    )
    decoded_df = files_df.withColumn(
        "content", decode_content(F.col("content"))
    ).withColumn("layout", detected_layout)
    return (
        decoded_df.withColumn("elements", is_valid_array)
        .withColumn("texts", texts)
        .drop("content", PIECE_OF)
    )


def json_records(files_df: DataFrame, every_file: bool = False) -> DataFrame:
    """Return one row per record in file order: the file columns, ``layout``, ``record_no``, ``corrupt`` and ``text``.

    Any record that is not a JSON object is corrupt, and an unparseable array counts as one corrupt record. Valid
    records are collapsed to a single line. With ``every_file``, a file with no records yields one row with a null record.
    """
    passthrough_cols = [
        *(
            name
            for name in files_df.columns
            if name not in ("content", RECORDS_BEFORE, PIECE_OF)
        ),
        "layout",
    ]
    record_offset = F.coalesce(records_before(files_df), F.lit(0)).alias(RECORDS_BEFORE)
    # Use an outer generator so the optimizer does not copy the whole split expression into a filter.
    exploded_df = _split_records(files_df).select(
        *passthrough_cols,
        record_offset,
        "elements",
        F.posexplode_outer("texts").alias("position", "written"),
    )

    raw_text = F.col("written")
    is_corrupt = F.col("corrupt")
    # Safe to remove: in valid JSON, tabs and line breaks occur only between tokens.
    single_line = F.trim(reduce(F.replace, map(F.lit, "\t\r\n"), raw_text))
    is_object = (
        F.when(
            F.col("elements"),
            F.coalesce(
                raw_text.startswith("{") & ~raw_text.endswith(TYPE_MARKER), F.lit(False)
            ),
        )
        .when(
            F.col("layout") == LINES,
            F.ltrim(raw_text, F.lit(JSON_WHITESPACE)).startswith("{")
            & is_single_json_value(raw_text),
        )
        .otherwise(F.col("layout") == OBJECT)
    )
    corrupt_flag = F.when(F.col("position").isNotNull(), F.array(~is_object))
    flagged_df = exploded_df.select(
        "*",
        (F.explode_outer if every_file else F.explode)(corrupt_flag).alias("corrupt"),
    )
    text = (
        F.when(F.col("elements") & is_corrupt.isNotNull(), _element_to_json(raw_text))
        .when(~is_corrupt, single_line)
        .when(F.col("layout") == LINES, F.regexp_replace(raw_text, r"\r\z", ""))
        .otherwise(raw_text)
    )
    record_no = F.col("position") + F.col(RECORDS_BEFORE)
    records = flagged_df.select(
        *passthrough_cols, record_no.alias("record_no"), "corrupt", text.alias("text")
    )
    may_have_surrogates = ~is_corrupt & (
        F.col("text").contains("\\ud") | F.col("text").contains("\\uD")
    )
    sanitized_text = F.regexp_replace("text", _NEXT_LONE_SURROGATE_PATTERN, "$1\ufffd")
    return records.withColumn(
        "text", F.when(may_have_surrogates, sanitized_text).otherwise(F.col("text"))
    )
