"""Test native JSON record and field parsing against Python's parser. All test data is synthetic."""

from __future__ import annotations

import json
import random
import re

from cardlake.ingest import inspection, loads
from cardlake.sources.json_files import json_records
from tests import plain_python as plain
from tests.test_sources_and_sinks import delivered

NUMBER_LITERALS = [
    "1.50",
    "-0",
    "1E+2",
    "0.1e-7",
    "12345678901234567890123456789012345678901",
    "1e999",
]


def to_comparable_json(value) -> str:
    return json.dumps(value, default=lambda number: f"number {number.text}")


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    rng = random.Random(0)
    record = '{"a": [1.50, "x\\"]", {"b": null}, ""], "1": -2e3, "c": "{\\\\"}'
    seed_texts = [
        record,
        f"[{record}, {json.dumps(record)}, 1.0, null,\n{record}]",
        f"{record}\r\n\n[1]\n{record}\n",
    ]
    fuzz_tokens = [
        *"\"\\,:[]{}\n\t 0-.e'",
        "NaN",
        "/**/",
        ',"end":1}',
        "]]",
        "\x0c",
        "",
    ]
    contents = [
        "",
        " \n",
        "[]",
        "{ }",
        "{'a': 1}",
        '{"a": 01}',
        "{1: 2}",
        '{"a":1},"b":2',
        '{"a":1}]',
        *seed_texts,
    ]
    for text in seed_texts * 500:
        offset = rng.randrange(len(text) + 1)
        contents.append(
            text[:offset] + rng.choice(fuzz_tokens) + text[offset + rng.randrange(2) :]
        )
    actual: dict = {}
    for row in (
        json_records(delivered(spark, *contents), every_file=True)
        .orderBy("file_id", "record_no")
        .collect()
    ):
        records = actual.setdefault(row.file_id, (row.layout, []))[1]
        if row.record_no is not None:
            assert row.corrupt or not re.search("[\r\n]", row.text)
            records += [None] if row.corrupt else plain.parse_json_file(row.text)[1]
    for file_id, content in enumerate(contents):
        assert to_comparable_json(actual[file_id]) == to_comparable_json(
            plain.parse_json_file(content)
        ), content


def test_corrupt_elements_preserve_raw_text(spark):
    elements = ["1.50", '"{}"', '"a\\"b"', '""', "null", "true", '[1.0,"s"]']
    assert [
        row.text
        for row in json_records(delivered(spark, f"[{', '.join(elements)}]")).collect()
    ] == elements


def test_number_literals_are_preserved_in_every_layout(spark):
    records = [
        f'{{"Zipcode": {number}, "Tags": [{number}, "t"], "Birth Year": {number}}}'
        for number in NUMBER_LITERALS
    ]
    files_df = delivered(spark, "\n".join(records), f"[{','.join(records)}]")
    flattened_df = loads.flatten_records(files_df, loads.USER_COLUMNS).orderBy(
        "file_id", "record_no"
    )
    expected = [
        (number, [number, "t"], 0 if number == "-0" else None)
        for number in NUMBER_LITERALS
    ]
    assert (
        flattened_df.select("zipcode", "tags", "birth_year").collect() == expected * 2
    )


def test_handles_deep_nesting_duplicate_keys_and_special_characters(spark):
    nested_json = '{"a":' * 8 + '"far"' + "}" * 8
    edge_case_json = '{"it\'s \\"so\\"?": 1, "": {"k": 2, "k": 3, "e": {}}, "A": "{text}", "X": 1, "x": 2, '
    edge_case_json += '"l": [{"n": 1.0}, null]}'
    files_df = delivered(
        spark, f"{nested_json}\n{edge_case_json}\n" + '{"l": "[no array]"}'
    )
    flattened_df = (
        loads.flatten_records(files_df, {"l": ("l", "array<string>")})
        .orderBy("record_no")
        .drop("file_id", "record_no")
    )
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in flattened_df.collect()
    ] == [
        {"a_a_a_a_a_a_a_a": "far"},
        {"it_s_so": 1, "k": 3, "a": "{text}", "x": 1, "l": ['{"n":1.0}', None]},
        {},
    ]
    field_counts = {
        row[:2]: row.record_count for row in inspection.field_census(files_df).collect()
    }
    assert (
        field_counts[".".join("a" * 8), "string"]
        == field_counts["x", "integer"]
        == field_counts["l", "string"]
        == 1
    )
    assert len(field_counts) == 7
