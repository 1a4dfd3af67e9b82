"""Tests comparing the CSV, JSON and ZIP ingestion jobs with single-machine reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from cardlake.ingest import queries as ingest
from cardlake.plans import users
from cardlake.standardize import queries as standardize
from tests import plain_python as plain
from tests.comparison import assert_same_rows


def test_validates_card_file_headers(spark, data_dir):
    expected = []
    for file in plain.table(data_dir, "card_files"):
        header, rows = plain.parse_csv(file["content"])
        column_names = {name.lower() for name in header}
        missing = sorted(
            name for name in plain.CARD_HEADERS if name.lower() not in column_names
        )
        unknown = sorted(column_names - {name.lower() for name in plain.CARD_HEADERS})
        ragged_count = sum(len(row) != len(header) for row in rows)
        status = (
            "refused"
            if plain.is_missing_key_columns(file["content"])
            else "conformed" if missing or unknown or ragged_count else "ok"
        )
        expected.append(
            (file["file_id"], status, missing, unknown, len(rows), ragged_count)
        )
    assert_same_rows(
        ingest.check_card_file_headers(spark, data_dir).collect(), expected
    )


def test_infers_column_types_from_all_values(spark, data_dir):
    expected = []
    for file in plain.table(data_dir, "card_files"):
        header, rows = plain.parse_csv(file["content"])
        for i, name in enumerate(header):
            values = [
                row[i].strip(" ") for row in rows if i < len(row) and row[i].strip(" ")
            ]
            patterns = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]+(\.[0-9]+)?"}
            matching_types = [
                dtype
                for dtype, p in patterns.items()
                if values and all(re.fullmatch(p, v) for v in values)
            ]
            leading_zero_count = sum(
                bool(re.fullmatch("0[0-9]+", value)) for value in values
            )
            expected.append(
                (
                    file["file_id"],
                    i,
                    name,
                    [*matching_types, "string"][0],
                    len(values),
                    leading_zero_count,
                )
            )
    assert_same_rows(ingest.infer_card_file_types(spark, data_dir).collect(), expected)


def test_reports_json_layouts_and_corrupt_records(spark, data_dir):
    expected = []
    for file in plain.table(data_dir, "user_files"):
        layout, records = plain.parse_json_file(file["content"])
        corrupt_count = records.count(None)
        expected.append(
            (
                file["file_id"],
                layout,
                len(records) - corrupt_count,
                corrupt_count,
                records.index(None) if corrupt_count else None,
            )
        )
    assert_same_rows(ingest.user_file_read_report(spark, data_dir).collect(), expected)


def test_profiles_every_json_field_and_type(spark, data_dir):
    def get_json_type(value) -> str:
        if isinstance(value, plain.JsonNumber):
            return "integer" if value.is_integer else "float"
        return {str: "string", bool: "boolean", list: "array", type(None): "null"}[
            type(value)
        ]

    occurrences_by_field = defaultdict(list)
    for file in plain.table(data_dir, "user_files"):
        for record in plain.parse_json_file(file["content"])[1]:
            for path, value in plain.flat(record).items():
                occurrences_by_field[path, get_json_type(value)].append(
                    (file["ingest_date"], file["file_id"])
                )
    expected = [
        (*field, len(occurrences), len(set(occurrences)), min(occurrences)[0])
        for field, occurrences in occurrences_by_field.items()
    ]
    assert_same_rows(ingest.user_feed_field_census(spark, data_dir).collect(), expected)
