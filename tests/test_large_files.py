"""Compare parsing file splits with parsing whole files. Byte ranges are tiny, and all contents are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F
from cardlake.sources import pieces, scans
from cardlake.sources.csv_files import CSV
from cardlake.sources.files import SPLIT_BYTES_CONF
from cardlake.sources.json_files import JSON
from cardlake.sources.syntaxes import sniff_json
from tests import plain_python as plain
from tests.comparison import assert_same_rows
from tests.test_sources_and_sinks import stored

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
RANGE_BYTES = some.integers(1, 40)
MARKS = some.sampled_from(["", "\ufeff", "\ufeff\n"])
SPECIAL_CHAR_TEXT = some.text('"\\[]{},: \né', max_size=6)
JSON_VALUES = some.recursive(
    some.none() | some.integers() | SPECIAL_CHAR_TEXT,
    lambda children: some.lists(children, max_size=3)
    | some.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=6,
)


class ReadTrackingStream(io.BytesIO):
    longest_read = 0

    def read(self, size=-1):
        block = super().read(size)
        self.longest_read = max(self.longest_read, len(block))
        return block


def split_and_decode(
    stream: io.BytesIO, file_format: pieces.FileFormat, range_bytes: int
) -> list[tuple[pieces.FileSplit, str]]:
    data = stream.getvalue()
    layout = file_format.sniff(io.BytesIO(stream.getvalue()))
    syntax = file_format.syntaxes[layout]
    size = len(data)
    ranges = [
        pieces.scan_range(stream, syntax, start, start + range_bytes, size)
        for start in range(0, size, range_bytes)
    ]
    return [
        (
            split,
            (
                split.opening + data[split.start :][: split.size_bytes] + split.closing
            ).decode("utf-8-sig"),
        )
        for split in pieces.build_splits(stream, syntax, layout, size, ranges)
    ]


@HYPOTHESIS_SETTINGS
@given(
    some.lists(JSON_VALUES, max_size=12),
    some.sampled_from([None, 1]),
    MARKS,
    RANGE_BYTES,
)
def test_json_array_splits_preserve_elements_in_order(
    elements, indent, bom, range_bytes
):
    data = (bom + json.dumps(elements, indent=indent, ensure_ascii=False)).encode()
    parsed = []
    for split, split_text in split_and_decode(io.BytesIO(data), JSON, range_bytes):
        assert (split.records_before or 0) == len(parsed) and split.records in (
            None,
            len(json.loads(split_text)),
        )
        parsed += json.loads(split_text)
    assert parsed == elements


@HYPOTHESIS_SETTINGS
@given(
    some.lists(
        some.sampled_from(['"', '""', ",", "\n", "\r\n", "é", ',"', '"\n']), max_size=40
    ),
    MARKS,
    RANGE_BYTES,
)
def test_csv_splits_preserve_records_with_arbitrary_quoting(tokens, bom, range_bytes):
    text, parsed = bom + "".join(tokens), []
    header, records = plain.parse_csv(text)
    for split, split_text in split_and_decode(
        io.BytesIO(text.encode()), CSV, range_bytes
    ):
        assert (split.records_before or 0) == len(parsed) and plain.parse_csv(
            split_text
        )[0] == header
        parsed += plain.parse_csv(split_text)[1]
    assert parsed == records


def test_read_and_split_sizes_stay_close_to_range_size():
    json_array = json.dumps([{"Note": '"}],{"\\', "Links": [{}, {}]}] * 2000)
    for text, file_format in (
        (json_array, JSON),
        ("a,b\n" + '1,"x\n""y"",\n"\n' * 5000, CSV),
    ):
        splits = split_and_decode(
            stream := ReadTrackingStream(text.encode()), file_format, 1000
        )
        assert (
            stream.longest_read < 1020
            and max(len(split_text) for _, split_text in splits) < 1100
        )


@pytest.mark.parametrize(
    ("text", "layout"),
    [
        ("\ufeff" + " " * 70_000 + "[1", "array"),
        ('{"a": 1}\n\n{"a": 2}', "lines"),
        ('{"a": "' + "x" * 70_000 + '"}\n\n{}', "lines"),
        ('{"a": 1},\n' * 20_000, "lines"),
        ("{\n" + '{"a": 1}\n' * 20_000, "lines"),
        ("oops", "lines"),
        (json.dumps({str(n): [{"a": 1}] for n in range(9000)}, indent=1), "object"),
        ('{"a": "' + "x" * 70_000 + '"}\n\n', "object"),
    ],
    ids=range(8),
)
def test_json_layout_is_detected_from_start_of_file(text, layout):
    assert (
        sniff_json(io.BytesIO(text.encode()))
        == layout
        == plain.parse_json_file(text)[0]
    )


def test_json_array_is_parsed_by_multiple_tasks(spark, tmp_path, configured):
    path = stored(
        tmp_path, json.dumps([{"n": n, "pad": "],{" * 40} for n in range(20_000)])
    )
    with configured({SPLIT_BYTES_CONF: "100000"}):
        rows = (
            scans.scan_json_auto(spark, path)
            .select("n", F.spark_partition_id())
            .collect()
        )
    assert [n for n, _ in rows] == list(range(20_000)) and len(
        {partition_id for _, partition_id in rows}
    ) > 1


def test_scans_handle_compression_partition_columns_types_and_header_mismatch(
    spark, tmp_path
):
    for name, content in {
        "csv/day=1/a.csv.gz": gzip.compress(b'N,Note\n007,"a\nb"\n'),
        "csv/day=2/b [1].csv": b"n,NOTE\n8,\n",
        "json/day=1/a.json.gz": gzip.compress(b'[{"n": 1},\n{"n": 2}]'),
        "json/day=2/b{1}.json": b'{\n"n": 3.5}',
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert scans.scan_json_auto(spark, f"{tmp_path}/json").collect() == [
        (1.0, 1),
        (2.0, 1),
        (3.5, 2),
    ]
    for options, first_value in (
        ({}, "007"),
        ({"infer": True}, 7),
        ({"schema": "a double, b string"}, 7.0),
    ):
        rows = scans.scan_csv(
            spark, f"{tmp_path}/csv", multi_line=True, **options
        ).collect()
        assert_same_rows(
            rows, [(first_value, "a\nb", 1), (type(first_value)(8), None, 2)]
        )
    (tmp_path / "csv/day=2/c.csv").write_text("Note,N\nx,9\n")
    with pytest.raises(Exception, match=re.escape("c.csv has another header")):
        scans.scan_csv(spark, f"{tmp_path}/csv", multi_line=True).collect()
