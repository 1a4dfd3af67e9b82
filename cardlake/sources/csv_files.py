"""Parse delivered CSV files with per-file headers using native Spark expressions.

Spark's CSV reader applies one header to all files. Here each file's header is matched separately, so files can differ
in column order and case, and can omit columns. Fields are comma-separated and lines end in LF or CRLF; a double-quoted
field may contain commas, doubled quotes and line breaks. Empty lines are skipped.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.numbers import parse_key
from cardlake.plans.entity import MISSING_COLUMNS, Field
from cardlake.sources.files import (
    PIECE_OF,
    RECORDS_BEFORE,
    decode_content,
    records_before,
)
from cardlake.sources.pieces import FileFormat
from cardlake.sources.syntaxes import QuotedCsvSyntax

CSV = FileFormat(lambda _: "csv", {"csv": QuotedCsvSyntax()})
RECORDS_PER_CHUNK = 2000

# Possessive quantifiers prevent backtracking, keeping match time linear and stack depth constant for any field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (the original column names) and ``records`` (each data record's text)."""
    lines = F.regexp_extract_all(
        decode_content(F.col("content")), F.lit(_RECORD_PATTERN), 0
    )
    header = F.coalesce(
        split_fields(F.get("lines", 0)), F.array().cast("array<string>")
    )
    records = F.slice("lines", 2, F.size("lines"))
    split_df = files.withColumn("lines", lines).withColumns(
        {"header": header, "records": records}
    )
    return split_df.drop("content", "lines", PIECE_OF)


def explode_raw_records(files: DataFrame) -> DataFrame:
    """Return one row per record with the file's columns, ``record_no`` and the raw bytes in ``written``.

    Line endings are preserved. The header is record -1 and includes the byte-order mark, if any.
    """
    # Latin-1 maps each byte to one character, so decoding and re-encoding is lossless.
    text = F.decode("content", "ISO-8859-1")
    bom = codecs.BOM_UTF8.decode("latin-1")
    lines = F.regexp_extract_all(
        text, F.lit(rf"(?:\A{bom})?+(?:\r?\n)*+{_RECORD_PATTERN}(?:\r?\n)*+"), 0
    )
    file_cols = files.drop("content", RECORDS_BEFORE, PIECE_OF).columns
    record_offset = F.coalesce(records_before(files), F.lit(0)).alias(RECORDS_BEFORE)
    lines_df = files.select(
        *file_cols, record_offset, F.posexplode_outer(lines).alias("position", "line")
    )
    record_no = F.when(F.col("position") == 0, -1).otherwise(
        F.col(RECORDS_BEFORE) + F.col("position") - 1
    )
    records_df = lines_df.select(
        *file_cols,
        record_no.alias("record_no"),
        F.encode("line", "ISO-8859-1").alias("written"),
    )
    # Deduplicate the header, which is repeated in every split of a file.
    headers_df = (
        records_df.where(F.col("record_no") < 0)
        .groupBy(*file_cols, "record_no")
        .agg(F.max("written"))
    )
    return records_df.where(F.col("record_no") >= 0).union(headers_df)


def match_headers(split_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Match each header to ``fields`` case-insensitively. Flag files missing a required column as ``refused``."""
    expected = F.lit([field.header for field in fields])
    required = F.lit([field.header for field in fields if field.required]).cast(
        "array<string>"
    )
    return (
        split_df.withColumn("header", F.transform("header", lambda name: F.lower(name)))
        .withColumn(
            MISSING_COLUMNS,
            F.filter(expected, lambda name: ~F.array_contains("header", F.lower(name))),
        )
        .withColumn("refused", F.arrays_overlap(MISSING_COLUMNS, required))
    )


def chunk_records(split_df: DataFrame) -> DataFrame:
    """Split each file's ``records`` into chunks starting at ``first_record_no`` and rebalance them across partitions.

    For a very large file, only record boundary detection then runs in a single task. A file with no records produces
    one empty chunk.
    """
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("records") - 1, F.lit(0)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = F.transform(
        starts,
        lambda start: F.struct(
            start.alias("first_record_no"),
            F.slice("records", start + 1, RECORDS_PER_CHUNK).alias("records"),
        ),
    )
    file_cols = [name for name in split_df.columns if name != "records"]
    offset_cols = [name for name in file_cols if name == RECORDS_BEFORE]
    return split_df.select(*file_cols, F.inline(chunks)).hint(
        "rebalance", "file_id", "first_record_no", *offset_cols
    )


def explode_records(matched_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per data record with the file's columns, a zero-based ``record_no`` and one column per field.

    Missing and empty fields become null, extra fields are ignored, and duplicate headers resolve to the first
    occurrence. Strings are left unchanged; a ``long`` field is null unless its value is an integer.
    """
    expected = F.lit([field.header.lower() for field in fields])
    positions = F.transform(
        expected, lambda name: F.array_position("header", name).cast("int") - 1
    )
    file_cols = [
        name
        for name in matched_df.columns
        if name not in ("header", "records", RECORDS_BEFORE)
    ]
    record_offset = F.coalesce(records_before(matched_df), F.lit(0)).alias(
        RECORDS_BEFORE
    )
    chunks_df = chunk_records(
        matched_df.select(
            *file_cols, positions.alias("places"), record_offset, "records"
        )
    )
    record_no = F.col(RECORDS_BEFORE) + F.col("first_record_no") + F.col("position")
    records_df = chunks_df.select(
        "*", F.posexplode("records").alias("position", "record")
    ).withColumns({"record_no": record_no, "values": split_fields(F.col("record"))})

    def parse_field(index: int, field: Field) -> Column:
        text = F.nullif(F.get("values", F.get("places", index)), F.lit(""))
        return (parse_key(text) if field.type == "long" else text).alias(field.name)

    return records_df.select(
        *file_cols,
        "record_no",
        *[parse_field(index, field) for index, field in enumerate(fields)],
    )


def parse_csv_records(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``files`` into records, each with its file's ``missing_columns`` and ``refused`` values."""
    return explode_records(match_headers(split_files(files), fields), fields)
