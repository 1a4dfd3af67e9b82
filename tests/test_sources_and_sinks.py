"""Test readers, writers and warehouses. All test data is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardlake.ingest import inspection, loads
from cardlake.lake import Lake
from cardlake.operators.shape import SchemaError
from cardlake.plans import cards
from cardlake.session import create_local_df
from cardlake.sinks.dated import land_extract, write_json
from cardlake.sinks.table import JournaledTable
from cardlake.sources import scans
from cardlake.sources.csv_files import parse_csv_records
from cardlake.sources.files import list_drop_folder
from cardlake.storage import Journal, work_folder
from tests.comparison import assert_same_rows

DAY, NEXT_DAY = date(2025, 1, 1), date(2025, 1, 2)


def delivered(spark, *contents, ingest_date=DAY):
    rows = [
        (i, "same/name", ingest_date, c.encode() if isinstance(c, str) else c)
        for i, c in enumerate(contents)
    ]
    return create_local_df(
        spark, rows, "file_id long, path string, ingest_date date, content binary"
    )


def make_zip_archive(**members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("_", "."), text)
    return buffer.getvalue()


def stored(tmp_path: Path, text: str) -> str:
    (tmp_path / "input").write_text(text, encoding="utf-8")
    return str(tmp_path / "input")


def test_csv_keeps_leading_zeros_unless_types_are_inferred(spark, tmp_path):
    path = stored(tmp_path, '﻿CVV,Note\n007,"a ""b"", c"\n')
    assert scans.scan_csv(spark, path).first().asDict() == {
        "CVV": "007",
        "Note": 'a "b", c',
    }
    assert scans.scan_csv(spark, path, infer=True).first().CVV == 7


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ('[\n  {"Person": "a"},\n  {"Person": "b"}\n]', ["a", "b"]),
        ('[\n{"Person": "a"},\n{"Person": "b"}]', ["a", "b"]),
        ('{\n  "Person": "a"\n}', ["a"]),
        ('{"Person": "a",\n "Age": 1}', ["a"]),
        ('{"Person": "a"}\n{"Person": "b"}\n', ["a", "b"]),
        ('{"Person": \n{"Person": "b"}\n', [None, "b"]),
    ],
)
def test_json_layout_is_detected(spark, tmp_path, text, names):
    assert [
        row.Person
        for row in scans.scan_json_auto(spark, stored(tmp_path, text)).collect()
    ] == names


def test_json_fields_are_case_insensitive_and_numbers_use_decimal_notation(
    spark, tmp_path
):
    lines = [
        '{"Total Debt": 12000000.50}',
        '{"TOTAL DEBT": 1.2E7}',
        '{"debt": "1.2E7", "x": "\\" 5"}',
        "{broken",
        "",
        "{}",
    ]
    fields_df = scans.scan_json_fields(
        spark, stored(tmp_path, "\n".join(lines)), {"debt": ["Total Debt", "debt"]}
    )
    assert [row.debt for row in fields_df.orderBy("source_position").collect()] == [
        "12000000.50",
        "12000000",
        "1.2E7",
        None,
        None,
    ]


def test_json_round_trip(spark, tmp_path):
    assert write_json(spark.range(50), f"{tmp_path}/out", single_file=True) == 50
    assert len(list(tmp_path.glob("out/*.json"))) == 1
    assert_same_rows(
        scans.scan_json_lines(spark, f"{tmp_path}/out", "id long").collect(),
        spark.range(50).collect(),
    )


def test_csv_parser_tolerates_long_fields_and_malformed_quotes(spark):
    long_field = '"' + 'x""\n' * 200_000 + '"'
    files_df = delivered(
        spark,
        f"User,CARD INDEX,Card Brand\n1,0,{long_field}\n2,0,b",
        'User,Card Brand\n3,5" disk\n4,"open',
        b"User\n\xff\n5",
    )
    records = (
        parse_csv_records(files_df, cards.FIELDS)
        .select("user_no", F.length("card_brand"))
        .collect()
    )
    assert_same_rows(
        records, [(1, 600_000), (2, 1), (3, 7), (4, 5), (None, None), (5, None)]
    )


def test_corrupt_records_are_quarantined(spark, tmp_path):
    inspection.read_report(
        delivered(spark, "{}\r\n{oops\r\n7", "[" * 100_000), f"{tmp_path}/corrupt"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/corrupt").collect(),
        [(0, 1, "{oops"), (0, 2, "7"), (1, 0, "[" * 100_000)],
    )


def test_unknown_fields_become_columns_with_inferred_types(spark):
    files_df = delivered(
        spark,
        '{"A": {"N": 1}, "x": 1, "on": true, "a n": "flat"}\n{"a": {"n": 2}, "x": 1.5, "list": [1], "on": null}',
    )
    flattened_df = loads.flatten_records(files_df, {"known": ("known", "string")})
    assert flattened_df.dtypes[2:] == [
        ("known", "string"),
        ("a_n", "string"),
        ("a_n_", "bigint"),
        ("list", "array<string>"),
        ("on", "boolean"),
        ("x", "double"),
    ]
    assert_same_rows(
        flattened_df.collect(),
        [
            (0, 0, None, "flat", 1, None, True, 1.0),
            (0, 1, None, None, 2, ["1"], None, 1.5),
        ],
    )


def test_empty_extract_preserves_previous_snapshot(spark, lake, caplog):
    raw_dir = lake.raw("transactions")
    row_counts = [
        land_extract(spark.range(n), raw_dir, day).row_count
        for n, day in ((5, DAY), (3, DAY), (0, DAY), (9, NEXT_DAY))
    ]
    assert row_counts == [5, 3, 0, 9] and "empty" in caplog.text
    assert [
        scans.scan_snapshot_as_of(spark, raw_dir, day).count()
        for day in ("2024-12-31", DAY, "2030-01-01")
    ] == [
        0,
        3,
        9,
    ]
    assert all(
        "2025-01-01" in path
        for path in scans.scan_snapshot_as_of(spark, raw_dir, DAY).inputFiles()
    )


def test_partially_written_journal_entry_is_ignored(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.append({"n": 1})
    (tmp_path / "0000000001.json").write_text('{"n": ')
    assert journal.latest() == {"n": 1}
    journal.append({"n": 2})
    assert journal.latest() == {"n": 2}


def test_merge_rewrites_only_affected_partitions_and_is_atomic(spark, tmp_path):
    table = JournaledTable(spark, str(tmp_path))
    partition_expr = F.floor(F.col("id") / 10)
    table.merge(spark.range(25), partition_expr, lambda df: df.distinct(), mark=1)
    unaffected_files = set(table.read(["0", "1"]).inputFiles())
    table.merge(spark.range(23, 33), partition_expr, lambda df: df.distinct(), mark=2)
    assert unaffected_files < set(table.read().inputFiles())
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(
            spark.range(40),
            partition_expr,
            lambda df: df.where(
                F.assert_true(F.col("id") < 39, "made-up failure").isNull()
            ),
            mark=3,
        )
    assert table.mark == 2
    assert not any(
        folder in path
        for folder in table.superseded_folders()
        for path in table.read().inputFiles()
    )
    assert_same_rows(table.read().collect(), spark.range(33).collect())


def test_work_folder_is_under_checkpoint_dir(spark):
    assert work_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_partition_date_rejects_path_traversal():
    with pytest.raises(ValueError):
        Lake("root").accepted("cards", "../../users")


def test_large_csv_file_is_parsed_across_partitions(spark, configured):
    files_df = delivered(
        spark, "User,CARD INDEX\n" + "".join(f"{i},0\n" for i in range(50_000))
    )
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records = (
            parse_csv_records(files_df, cards.FIELDS)
            .select("record_no", "user_no", F.spark_partition_id())
            .collect()
        )
    assert sorted(record[:2] for record in records) == [(i, i) for i in range(50_000)]
    assert len({record[2] for record in records}) > 4
