"""Tests for drop folders and lakes on a session-scoped ViewFS mount of a local directory. All data is synthetic."""

from __future__ import annotations

import hashlib
import io
import random
import uuid
import zipfile
from pathlib import Path

import pytest
from cardlake.lake import Lake
from cardlake.sources import files
from cardlake.sources.mounts import BlockStream
from cardlake.standardize import routes
from tests.test_sources_and_sinks import DAY, make_zip_archive

UTF8_BOM = b"\xef\xbb\xbf"
FILE_CONTENTS = {
    "B.CSV": b"a,b\r\n1,2",
    "_c.csv": UTF8_BOM + b"line\r\n" * 900,
    "deep/d [1] 5%.csv": UTF8_BOM + b'{"a":1},' * 900 + b"]",
    "e*.csv": random.Random(0).randbytes(9000),
    "empty.csv": b"",
    "mark.csv": UTF8_BOM,
    "same.csv": b"\xff" * 3000,
}


def write_files(folder: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def copies(folder: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("[!.]*"))]


@pytest.fixture
def mount(configured, tmp_path) -> str:
    """Yield a ViewFS URI for ``tmp_path``. Files over 2,000 bytes count as large and are read in multiple splits."""
    mount_table = uuid.uuid4().hex
    split_conf = {
        files.SPLIT_BYTES_CONF: "2000",
        "spark.sql.files.maxPartitionBytes": "1500",
    }
    with configured(
        {
            f"fs.viewfs.mounttable.{mount_table}.link./mounted": tmp_path.as_uri(),
            **split_conf,
        }
    ):
        yield f"viewfs://{mount_table}/mounted"


@pytest.mark.parametrize("blocks", [[b"ab"], [b"ab", b"cde"], [b"abc", b"", b"de"]])
def test_block_stream_raises_if_file_size_changes_during_read(blocks):
    with pytest.raises(OSError, match="changed its size"):
        io.BufferedReader(BlockStream(iter(blocks), 3, "drop")).read()


def test_archive_route_reads_and_writes_mounted_paths(spark, tmp_path, mount):
    cards_csv = "User,CARD INDEX,Card Number\n" + "".join(
        f'{n},0,"1234\n5678"\n' for n in range(300)
    )
    write_files(
        tmp_path / "drop",
        {
            "A.ZIP": make_zip_archive(
                cards_csv=cards_csv, users_json="[" + '{"Person": "a"},' * 299 + "{}]"
            )
        },
    )
    archives_df = files.list_drop_folder(
        spark, f"{mount}/drop", DAY, "*.zip"
    ).withColumnRenamed("file_id", "archive_id")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    summaries_df = routes.archive_route(archives_df, Lake(f"{mount}/lake")).select(
        "entity", "good", "bad"
    )
    assert summaries_df.collect() == [("cards", 300, 0), ("users", 299, 1)]


def test_listing_and_reading_avoid_per_file_jvm_calls(
    spark, tmp_path, mount, monkeypatch
):
    contents = {f"{i}/_d [{i}].csv": b"%d" % i for i in range(1500)}
    write_files(tmp_path / "drop", contents)
    client = spark.sparkContext._gateway._gateway_client
    jvm_calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: jvm_calls.append(1) or original_send(*args, **kwargs),
    )
    listing = files.list_files(spark, f"{mount}/drop")
    blocks_df = files.read_blocks(
        spark, [(uri, size) for uri, _, size in listing], 2000
    )
    assert len(jvm_calls) < len(contents)
    assert {path: size for _, path, size in listing} == {
        name: len(content) for name, content in contents.items()
    }
    actual_contents = {
        listing[row.number][1]: bytes(row.content)
        for row in blocks_df.collect()
        if row.content
    }
    assert actual_contents == contents


def test_files_across_multiple_mounts_are_processed_once(
    spark, tmp_path, mount, monkeypatch
):
    monkeypatch.setattr(files, "FILES_PER_MOUNT", 2)
    contents = {f"{i}.csv": b"x" * i for i in range(3)}
    write_files(tmp_path / "drop", contents)
    listing_df = files.list_drop_folder(spark, f"{mount}/drop", DAY)
    digests = (
        files.checksum_files(listing_df.withColumn("name", listing_df.path))
        .orderBy("file_id")
        .collect()
    )
    assert [row.sha256 for row in digests] == [
        hashlib.sha256(content).hexdigest() for content in contents.values()
    ]
