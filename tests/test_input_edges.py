"""Tests for large, mixed-format, corrected and malformed input files. All file contents are synthetic."""

from __future__ import annotations

import io
import json
import random
import tracemalloc
import zipfile

import pytest

from cardlake.__main__ import main
from cardlake.ingest import loads
from cardlake.operators.shape import SchemaError
from cardlake.plans import cards
from cardlake.sources import archives, files, scans
from cardlake.sources.stores import FileSystems
from cardlake.streaming.cards import CardFilesStream
from tests.test_sources_and_sinks import DAY, delivered, stored


def test_json_layout_is_detected_per_file(spark, tmp_path):
    lines = "\n".join(json.dumps({"n": n}) for n in range(100))
    contents = {
        "broken start.json": "{\n" + lines,
        "nested.json": '{\n"n": 100, "Contact":\n{"Email": "x"}\n}',
        "array 1%.json": json.dumps([{"n": n} for n in range(101, 151)], indent=1),
        "text.json": '{"n": "151"}\n{"n": "152"}',
        "mostly broken.json": 'oops\n{"n": 153}\n{oops',
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    rows = scans.scan_json_auto(spark, str(tmp_path)).collect()
    assert (
        sorted(int(row.n) for row in rows if row.n) == list(range(154))
        and len(rows) == 157
    )


def test_flatten_keeps_all_fields_or_raises_above_column_limit(spark):
    feed = delivered(spark, json.dumps({f"f{n}": n for n in range(1200)}))
    assert (
        len(loads.flatten_records(feed, {"known": ("known", "string")}).columns) == 1203
    )
    with pytest.raises(SchemaError, match="more than 1000"):
        loads.flatten_records(feed, {"known": ("known", "string")}, most_columns=1000)


def test_archive_member_is_extracted_with_bounded_memory(tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("deep/cards.csv", b"0" * 2**26)
    filesystems = FileSystems({})
    tracemalloc.start()
    with filesystems.open(f"file:{tmp_path}/a.zip") as stream:
        (member_info,) = archives.list_archive_members(stream, {"cards": "cards.csv"})
        report = archives.extract_member(
            stream,
            member_info["entry"],
            lambda member: filesystems.put(f"file:{tmp_path}/out", member),
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        report["size_bytes"] == (tmp_path / "out").stat().st_size == 2**26
        and peak_bytes < 2**23
    )


def test_storage_failure_is_not_reported_as_archive_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("made-up outage")

    with pytest.raises(archives.StoreReadError):
        archives.list_archive_members(FailingStream(b"x" * 100), {"cards": "cards.csv"})
    with pytest.raises(archives.StoreReadError):
        archives.extract_member(FailingStream(b"x" * 100), 0, print)


def test_s3_options_are_read_from_session_config(spark):
    # The endpoint and credentials are dummy values.
    settings = {
        "endpoint": "store.example:9000",
        "path.style.access": "true",
        "access.key": "id",
        "secret.key": "key",
    }
    settings |= {
        "connection.ssl.enabled": "false",
        "bucket.other.access.key": "other id",
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    filesystems = FileSystems.of(session)
    assert filesystems.s3_options("lake") == {
        "endpoint_override": "store.example:9000",
        "access_key": "id",
        "secret_key": "key",
        "scheme": "http",
        "force_virtual_addressing": False,
    }
    assert filesystems.s3_options("other")[
        "access_key"
    ] == "other id" and "key" not in repr(filesystems)


def test_empty_input_files_are_counted_once(spark, tmp_path, lake):
    partition_dir = tmp_path / "drop" / f"ingest_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "empty.csv").touch()
    (partition_dir / "full.csv").write_text(
        "User,CARD INDEX,Card Number\n1,0,12345678\n"
    )
    for _ in range(2):
        main(["stream", "card-files", str(partition_dir.parent), "--lake", lake.root])
    assert CardFilesStream(spark, lake).result().collect() == [(DAY, 2, 1, 1, 1, 0)]
