"""Single-machine reference implementations of the file readers, using Python's csv, json and zipfile modules."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardlake.plans import cards, users
from cardlake.sqltext import build_expected_sql
from cardlake.standardize import queries
from tests.made_up_tables import SCHEMAS

CARD_HEADERS = [field.header for field in cards.FIELDS]
CORRUPT = object()


class JsonNumber:
    def __init__(self, text: str):
        self.text = text

    @property
    def is_integer(self) -> bool:
        return not set(self.text) & set(".eE")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def is_missing_key_columns(content: str) -> bool:
    return not {"user", "card index"} <= {
        name.lower() for name in parse_csv(content)[0]
    }


def _key(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def parse_card_records(content: str) -> list[dict]:
    header, rows = parse_csv(content)
    header = [name.lower() for name in header]
    records = []
    for row in rows:
        record = {}
        for field in cards.FIELDS:
            column_index = (
                header.index(field.header.lower())
                if field.header.lower() in header
                else len(row)
            )
            text = row[column_index] or None if column_index < len(row) else None
            record[field.name] = _key(text) if field.type == "long" else text
        records.append(record)
    return records


def is_valid_card_record(record: dict) -> bool:
    has_keys = record["user_no"] is not None and record["card_index"] is not None
    return has_keys and len(re.findall("[0-9]", record["card_number"] or "")) >= 4


def _try_parse_json(text: str):
    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=lambda name: int(name),
        )
    except ValueError:
        return CORRUPT


def parse_json_file(content: str) -> tuple[str, list[dict | None]]:
    """Return the JSON layout and the parsed records, with ``None`` for each corrupt record."""
    content = content.removeprefix("﻿")
    document = _try_parse_json(content)
    if not content.strip():
        layout, values = "empty", []
    elif content.strip().startswith("["):
        layout, values = "array", [CORRUPT] if document is CORRUPT else document
    elif isinstance(document, dict):
        layout, values = "object", [document]
    else:
        layout, values = "lines", [
            _try_parse_json(line) for line in content.split("\n") if line.strip()
        ]
    return layout, [value if isinstance(value, dict) else None for value in values]


def flat(record: dict | None, prefix: str = "") -> dict:
    fields = {}
    for key, value in (record or {}).items():
        fields |= (
            flat(value, f"{prefix}{key.lower()}.")
            if isinstance(value, dict)
            else {prefix + key.lower(): value}
        )
    return fields


def to_raw_text(value) -> str | None:
    return value.text if isinstance(value, JsonNumber) else value


def user_records(files: list[dict]) -> list[tuple[int, int, dict | None]]:
    """Return (file ID, position, record) tuples in the order that user IDs are assigned."""
    sorted_files = sorted(
        files, key=lambda file: (file["ingest_date"], file["file_id"])
    )
    return [
        (file["file_id"], i, record)
        for file in sorted_files
        for i, record in enumerate(parse_json_file(file["content"])[1])
    ]


def unpack_archive(content: bytes) -> tuple[str, dict[str, tuple]]:
    """Return the archive status and, per entity, the match count and the last matching member's name and bytes."""
    members = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entity, pattern in (
            ("cards", r"(.*/)?cards\.csv"),
            ("users", r"(.*/)?users\.json"),
        ):
            matches = [
                entry
                for entry in archive.infolist()
                if re.fullmatch(pattern, entry.filename, re.I | re.A)
            ]
            members[entity] = (
                (len(matches), matches[-1].filename, archive.read(matches[-1]))
                if matches
                else (0, None, None)
            )
    except Exception:
        return "unreadable", {"cards": (0, None, None), "users": (0, None, None)}
    return (
        "staged" if members["cards"][0] and members["users"][0] else "incomplete"
    ), members


def _run_reference_query(
    query_name: str, input_table: str, rows: list[dict]
) -> list[tuple]:
    connection = duckdb.connect()
    for table_name, schema in SCHEMAS.items():
        connection.register(
            table_name,
            pa.Table.from_pylist(rows if table_name == input_table else [], schema),
        )
    return connection.sql(build_expected_sql(queries, query_name)).fetchall()


def compute_expected_cards(files: list[dict]) -> tuple[int, list[tuple]]:
    """Return the distinct key count and the accepted cards for one batch of files."""
    valid_files = [
        file
        for file in sorted(files, key=lambda file: file["file_id"])
        if not is_missing_key_columns(file["content"])
    ]
    records = [
        record for file in valid_files for record in parse_card_records(file["content"])
    ]
    rows = [{"src_row": i, **record} for i, record in enumerate(records)]
    return (
        len({(r["user_no"], r["card_index"]) for r in records}),
        _run_reference_query("standardize_cards", "raw_cards", rows),
    )


def compute_expected_users(files: list[dict]) -> tuple[int, list[tuple]]:
    """Return the record count and the accepted users for one batch of files."""
    rows = []
    for user_id, (_, _, record) in enumerate(user_records(files)):
        row = {"src_row": user_id, "user_id": user_id}
        fields = flat(record)
        for field in users.FEED_FIELDS:
            value = fields.get(field.header.lower())
            text = (
                format(Decimal(value.text), "f")
                if isinstance(value, JsonNumber)
                else value
            )
            row[field.name] = _key(text) if field.type == "long" else text
        rows.append(row)
    return len(rows), _run_reference_query("standardize_users", "raw_users", rows)
