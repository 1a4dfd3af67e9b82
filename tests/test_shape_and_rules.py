from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake.operators import shape
from cardlake.operators.dedup import dedup_by_key, latest_per_key
from cardlake.operators.rules import (
    Rule,
    failure_counts,
    quality_summary,
    split_valid,
    tag_violations,
)
from cardlake.session import create_local_df
from tests.comparison import assert_same_rows


@pytest.fixture
def delivered(spark):
    return create_local_df(
        spark,
        [(" 7 ", " a\t", None), ("x", " ", 2)],
        "`User` string, `Card.Type` string, `n` int",
    )


def test_copy_and_rename_columns_are_case_insensitive(delivered):
    mapping = {"USER": "user_id", "card.type": "kind", "absent": "other"}
    assert shape.copy_columns(delivered, mapping).columns == [
        "User",
        "Card.Type",
        "n",
        "user_id",
        "kind",
    ]
    assert shape.rename_columns(delivered, mapping).columns == ["user_id", "kind", "n"]


def test_columns_differing_only_by_case_raise_schema_error(delivered):
    with pytest.raises(shape.SchemaError):
        shape.rename_columns(delivered.toDF("a", "A", "n"), {"a": "b"})


def test_failed_casts_are_null(delivered):
    assert_same_rows(
        shape.cast_columns(delivered, {"user": "long"}).select("User").collect(),
        [(7,), (None,)],
    )


def test_only_spaces_are_trimmed(delivered):
    assert_same_rows(
        shape.trim_strings(delivered).collect(), [("7", "a\t", None), ("x", "", 2)]
    )


def test_conform_schema_adds_optional_and_enforces_required_columns(delivered):
    conformed_df = shape.conform_schema(
        delivered, ["user"], {"N": "string", "limit": "int", "gender": F.lit("UNKNOWN")}
    )
    assert conformed_df.dtypes[2:] == [
        ("n", "int"),
        ("limit", "int"),
        ("gender", "string"),
    ]
    with pytest.raises(shape.SchemaError, match="CARD INDEX"):
        shape.conform_schema(delivered, ["User", "CARD INDEX"], {})


def test_projection_skips_missing_columns(delivered):
    assert shape.select_existing(delivered, ["n", "absent", "Card.Type"]).columns == [
        "n",
        "Card.Type",
    ]


def test_defaults_replace_nulls_but_not_empty_strings(spark):
    df = create_local_df(spark, [("",), (None,)], "city string")
    assert_same_rows(
        shape.fill_defaults(df, {"city": "UNKNOWN", "absent": 1}).collect(),
        [("",), ("UNKNOWN",)],
    )


def test_flattens_structs_and_preserves_arrays(spark):
    schema = "id int, contact struct<`e.mail`:string, phone:struct<home:string>>, tags array<string>"
    flattened_df = shape.flatten_structs(
        create_local_df(spark, [(1, ("a", ("b",)), ["x"]), (2, None, [])], schema)
    )
    assert flattened_df.columns == [
        "id",
        "contact.e.mail",
        "contact.phone.home",
        "tags",
    ]
    assert_same_rows(
        flattened_df.collect(), [(1, "a", "b", ["x"]), (2, None, None, [])]
    )


@pytest.mark.parametrize(
    ("cap", "expected"), [(2, [4, 3]), (0, [0, 1, 2, 3, 4]), (-1, [0, 1, 2, 3, 4])]
)
def test_limit_rows(spark, cap, expected):
    assert [
        row.id
        for row in shape.limit_rows(spark.range(5), cap, [F.desc("id")]).collect()
    ] == expected


def test_table_shape(delivered):
    assert tuple(shape.table_shape(delivered).first()) == (
        2,
        3,
        ["User", "Card.Type", "n"],
    )


def test_deduplication_keeps_latest_row_and_applies_tiebreaker(spark):
    rows = [
        (1, "2020-01", 9),
        (1, "2020-01", 8),
        (1, "2019-12", 1),
        (1, None, 0),
        (None, None, 5),
        (None, None, 4),
    ]
    df = create_local_df(
        spark, rows, "key int, opened string, position int"
    ).repartition(3)
    assert_same_rows(
        latest_per_key(df, ["key"], ["opened"], ["position"]).collect(),
        [(1, "2020-01", 8), (None, None, 4)],
    )
    assert_same_rows(
        dedup_by_key(df, ["key"]).collect(), [(1, None, 0), (None, None, 4)]
    )


def test_every_row_is_accepted_or_rejected_when_rule_evaluates_to_null(spark):
    df = create_local_df(
        spark, [(None, 1), (-1, 200), (5, 200), (-1, None)], "a int, b int"
    )
    rules = [
        Rule("negative", F.col("a") < 0),
        Rule("large", F.col("b") > 100, blocking=False),
        Rule("no_b", F.isnull("b")),
    ]
    valid_df, invalid_df = split_valid(df, rules)
    assert_same_rows(valid_df.collect(), [(None, 1), (5, 200)])
    assert_same_rows(
        invalid_df.collect(),
        [(-1, 200, ["negative", "large"]), (-1, None, ["negative", "no_b"])],
    )
    assert [row.dq_errors for row in tag_violations(valid_df, rules).collect()] == [
        [],
        ["large"],
    ]
    assert tuple(quality_summary(df, rules, "2025-01-01").first()) == (
        "2025-01-01",
        4,
        2,
        2,
    )
    expected = [
        ("negative", True, 4, 2, 1),
        ("large", False, 4, 2, 0),
        ("no_b", True, 4, 1, 0),
    ]
    assert_same_rows(failure_counts(df, rules).collect(), expected)
