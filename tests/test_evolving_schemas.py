"""Tests for schema evolution across date partitions. All transactions are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardlake.lake import Lake
from cardlake.operators.shape import SchemaError
from cardlake.session import create_local_df
from cardlake.sinks.dated import land_extract
from cardlake.sources.evolving import DatePartitionedTable, common_type
from cardlake.sources.scans import scan_parquet
from cardlake.standardize import outputs
from cardlake.standardize.audit import audit_transactions

NAME = "transactions"
DAYS = [f"2025-01-0{day}" for day in range(1, 5)]
LARGE_MERCHANT_ID = 2**62 + 1


def make_evolving_extracts(spark) -> list:
    """Build four extracts: the first and last omit the fraud label, and the third changes column names and types."""
    base_df = spark.range(40).selectExpr(
        "id % 7 AS User",
        "id % 2 AS Card",
        "2025L AS Year",
        "1L AS Month",
        "id AS Day",
        "'12:00' AS Time",
        "concat('$', id % 5) AS Amount",
        f"{LARGE_MERCHANT_ID} AS Merchant_Name",
        "5400 + id AS MCC",
        "if(id % 3 = 0, 'Yes', 'No') AS Is_Fraud_",
    )
    retyped_df = base_df.withColumns(
        {
            "MCC": F.col("MCC") / 1,
            "Card": F.col("Card") + 0.5,
            "User": F.col("User").cast("string"),
            "Till": F.lit("T"),
        }
    )
    reordered_df = retyped_df.select(
        *(F.col(name).alias(name.upper()) for name in reversed(retyped_df.columns))
    )
    return [base_df.drop("Is_Fraud_"), base_df, reordered_df, base_df.drop("Is_Fraud_")]


@pytest.fixture
def evolving(spark, lake) -> Lake:
    for day, df in zip(DAYS, make_evolving_extracts(spark), strict=True):
        land_extract(df, lake.raw(NAME), day)
    return lake


def test_schema_merge_preserves_values_pushdown_and_column_pruning(spark, evolving):
    merged_df = scan_parquet(spark, evolving.raw(NAME))
    assert [
        len(generation.dates)
        for generation in DatePartitionedTable(spark, evolving.raw(NAME)).generations()
    ] == [2, 1, 1]
    filtered_df = merged_df.where("Day = 3").orderBy("ingest_date")
    assert (
        filtered_df.select("User", "MCC", "Merchant_Name").collect()
        == [("3", "5403", LARGE_MERCHANT_ID)] * 4
    )
    evolved_values = filtered_df.select("Card", "Is_Fraud_", "TILL").collect()
    assert evolved_values == [
        ("1", None, None),
        ("1", "Yes", None),
        ("1.5", "Yes", "T"),
        ("1", None, None),
    ]
    plan = (
        merged_df.where("Day = 3")
        .select("Time")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .lower()
    )
    assert (
        plan.count("equalto(day,3)") == 3
        and "merchant" not in plan
        and "exchange" not in plan
    )


@pytest.mark.parametrize(
    ("one", "other", "common"),
    [
        ("int", "bigint", "bigint"),
        ("int", "float", "double"),
        ("bigint", "double", "string"),
        ("bigint", "decimal(5,2)", "decimal(21,2)"),
        ("decimal(38,0)", "decimal(5,2)", "string"),
        ("void", "date", "date"),
        ("boolean", "int", "string"),
        ("array<struct<a:int>>", "array<struct<a:bigint>>", "array<struct<a:bigint>>"),
    ],
)
def test_common_type_widens_losslessly(spark, one, other, common):
    one = DataType.fromDDL(one)
    other = DataType.fromDDL(other)
    assert (
        common_type(one, other).simpleString()
        == common_type(other, one).simpleString()
        == common
    )


def test_nested_and_incompatible_types_are_conformed(spark, tmp_path):
    first = ({"a": 1}, [1], Decimal("7.00"), date(2025, 1, 1), [2], 1e20)
    second = ({"B": "x", "A": 2.5}, [2**40], "seven", datetime(2025, 1, 2, 3), True, 3)
    for day, row, schema in (
        (
            DAYS[0],
            first,
            "s struct<a: int>, l array<int>, n decimal(5,2), t date, `.` array<int>, d double",
        ),
        (
            DAYS[1],
            second,
            "S struct<B:string,A:double>, l array<long>, n string, t timestamp_ntz, `.` boolean, d long",
        ),
    ):
        land_extract(
            create_local_df(spark, [row, [None] * 6], schema), str(tmp_path), day
        )
    assert [
        row[:6] for row in scan_parquet(spark, str(tmp_path)).orderBy("t").collect()
    ] == [
        *[(None,) * 6] * 2,
        ((1.0, None), [1], "7", datetime(2025, 1, 1), "[2]", str(10**20)),
        ((2.5, "x"), [2**40], "seven", datetime(2025, 1, 2, 3), "true", "3"),
    ]
