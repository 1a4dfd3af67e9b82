"""Validation and profiling reports for deciding whether and how to load source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.plans.entity import MISSING_COLUMNS, Field
from cardlake.sinks.dated import replace_folder
from cardlake.sources.csv_files import (
    chunk_records,
    match_headers,
    split_fields,
    split_files,
)
from cardlake.sources.files import select_parse_columns
from cardlake.sources.json_fields import parse_json_records, summarize_fields
from cardlake.sources.json_files import json_records
from cardlake.storage import materialize, releasing_work_tables

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_LEADING_ZERO_PATTERN = r"\A0[0-9]+\z"


def validate_headers(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate each CSV file against the expected ``fields`` and return one row per file.

    The ``verdict`` is ``refused`` if a required column is missing, ``conformed`` if the file is loadable but has
    missing or unknown columns or records whose field count differs from the header's, and ``ok`` otherwise.
    """
    matched_df = match_headers(split_files(files.select("file_id", "content")), fields)
    ragged_records = F.filter(
        "records", lambda record: F.size(split_fields(record)) != F.size("header")
    )
    report_df = matched_df.select(
        "file_id",
        "refused",
        F.array_sort(MISSING_COLUMNS).alias("missing_columns"),
        F.array_sort(
            F.array_except("header", F.lit([f.header.lower() for f in fields]))
        ).alias("unknown_columns"),
        F.size("records").cast("long").alias("record_count"),
        F.size(ragged_records).cast("long").alias("ragged_records"),
    )
    issue_count = (
        F.size("missing_columns") + F.size("unknown_columns") + F.col("ragged_records")
    )
    verdict = (
        F.when(F.col("refused"), "refused")
        .when(issue_count > 0, "conformed")
        .otherwise("ok")
    )
    return report_df.select("file_id", verdict.alias("verdict"), *report_df.columns[2:])


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each CSV file's column types from all values, and count values that a cast would strip of leading zeros."""
    chunks_df = chunk_records(split_files(files.select("file_id", "content")))
    # explode_outer keeps one null record for a file with no records, so its columns are still reported.
    records_df = chunks_df.select(
        "file_id", "header", F.explode_outer("records").alias("record")
    )
    values = F.coalesce(
        F.slice(split_fields(F.col("record")), 1, F.size("header")),
        F.array().cast("array<string>"),
    )
    cells_df = records_df.select("file_id", "header", values.alias("values")).select(
        "file_id",
        F.posexplode(F.arrays_zip("header", "values")).alias("column_no", "cell"),
    )
    value = F.nullif(F.trim("cell.values"), F.lit(""))
    values_df = cells_df.select(
        "file_id",
        "column_no",
        F.col("cell.header").alias("column_name"),
        value.alias("value"),
    )
    inferred_type = (
        F.when(F.every(F.col("value").rlike(_INTEGER_PATTERN)), "bigint")
        .when(F.every(F.col("value").rlike(_DECIMAL_PATTERN)), "double")
        .otherwise("string")
    )
    return values_df.groupBy("file_id", "column_no", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.count("value").alias("value_count"),
        F.count_if(F.col("value").rlike(_LEADING_ZERO_PATTERN)).alias(
            "leading_zero_values"
        ),
    )


def read_report(files: DataFrame, corrupt_folder: str) -> DataFrame:
    """Report each JSON file's layout and valid and corrupt record counts.

    Corrupt records are quarantined in ``corrupt_folder``.
    """
    records_df = json_records(select_parse_columns(files), every_file=True)
    is_corrupt = F.col("corrupt")
    records_df = materialize(
        records_df.withColumn("text", F.when(is_corrupt, F.col("text"))), "read-report"
    )
    replace_folder(
        records_df.where(is_corrupt).select("file_id", "record_no", "text"),
        corrupt_folder,
    )
    return records_df.groupBy("file_id", "layout").agg(
        F.count_if(~is_corrupt).alias("good_records"),
        F.count_if(is_corrupt).alias("corrupt_records"),
        F.min(F.when(is_corrupt, F.col("record_no"))).alias("first_corrupt_no"),
    )


@releasing_work_tables()
def field_census(files: DataFrame) -> DataFrame:
    """Return the record count, file count and first-seen date for each flattened field path and JSON type."""
    field_cols = ["field_path", "json_type"]
    block_cols = ["file_id", "ingest_date", "block"]

    def build_record_bitmaps(fields_df: DataFrame) -> DataFrame:
        """Set one bit per record, in blocks of 64, so a record with two variants of the same key is counted once."""
        derived_cols = {
            "field_path": F.lower(F.array_join("keys", ".")),
            "block": F.shiftright("record_no", 6),
        }
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("record_no") % 64).cast("int")
        )
        return (
            fields_df.withColumns(derived_cols)
            .groupBy(*field_cols, *block_cols)
            .agg(F.bit_or(bit).alias("records"))
        )

    bitmaps_df = summarize_fields(
        parse_json_records(files.drop("path", "name")), build_record_bitmaps
    )
    stats_df = (
        bitmaps_df.groupBy(*field_cols, *block_cols)
        .agg(F.bit_or("records").alias("records"))
        .groupBy(*field_cols)
        .agg(
            F.sum(F.bit_count("records")).alias("record_count"),
            F.count_distinct("file_id", "ingest_date").alias("file_count"),
            F.min("ingest_date").alias("first_seen"),
        )
    )
    return materialize(stats_df, "census", keep=True)
