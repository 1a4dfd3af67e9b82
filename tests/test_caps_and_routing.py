"""Tests comparing row limits with a full sort, and single-pass routing with two-pass routing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlake.inputs import read_raw_table
from cardlake.operators.shape import limit_rows
from cardlake.plans import TRANSACTIONS
from cardlake.standardize import outputs
from tests.comparison import assert_same_rows

ROW_COUNT = 60_000
SORT_ORDERS = {
    "a key that a third of the rows share": lambda: [F.desc("hot")],
    "nulls and not-a-number": lambda: [
        F.desc_nulls_first("odd"),
        F.col("label").asc_nulls_last(),
    ],
    "a moment and an expression": lambda: ["moment", -F.col("id")],
    "a nested key": lambda: [F.array("hot", "id")],
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, ROW_COUNT, 1, 6).selectExpr(
        "id",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS hot",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id % 11 / 7 END AS odd",
        "nullif(string(pmod(hash(id, 1), 40)), '7') AS label",
        "timestamp_seconds(1762056000 + id % 9000 * 2) AS moment",
    )


@pytest.mark.parametrize("order", [None, ["one"]])
def test_large_limit_is_exact_and_stays_distributed_when_all_rows_tie(
    table, configured, order
):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        limited_df = limit_rows(
            table.withColumn("one", F.lit(1)), 45_001, order, sort=False
        )
    partition_sizes = [
        count
        for _, count in limited_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == limited_df.select("id").distinct().count() == 45_001
        and max(partition_sizes) < 25_000
    )
    plan = limited_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("SinglePartition", "TakeOrdered", "Limit"))


def test_one_pass_reads_source_once_and_matches_two_pass_output(spark, data_dir, lake):
    raw_df = read_raw_table(spark, data_dir, "transactions")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    one_pass = outputs.write_date(
        instrumented_df, TRANSACTIONS, lake, "2025-01-01", ["src_row"], one_pass=True
    )
    two_pass = outputs.write_date(
        raw_df, TRANSACTIONS, lake, "2025-01-02", ["src_row"], one_pass=False
    )
    assert (
        rows_read.value == one_pass.total == two_pass.total
        and one_pass.good == two_pass.good
    )
    for zone in (lake.accepted, lake.quarantine):
        one_pass_df, two_pass_df = (
            spark.read.parquet(zone("transactions", summary.etl_date))
            for summary in (one_pass, two_pass)
        )
        assert sorted(one_pass_df.dtypes) == sorted(two_pass_df.dtypes)
        assert_same_rows(
            one_pass_df.select(two_pass_df.columns).collect(), two_pass_df.collect()
        )
