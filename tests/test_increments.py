"""Tests for incremental processing cost, table compaction and cleanup, and data skew handling."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardlake.curation import dimensions
from cardlake.inputs import (
    accepted_cards,
    accepted_transactions,
    accepted_users,
    read_transaction_keys,
)
from cardlake.operators import joins
from cardlake.plans import USERS
from cardlake.quality.identities import find_similar_users
from cardlake.session import create_local_df, setting
from cardlake.sinks.table import MergeOnReadTable, JournaledTable
from cardlake.sources.scans import scan_table
from cardlake.streaming import bursts
from cardlake.streaming.bursts import BurstsStream
from cardlake.streaming.cards import CardUpsertsStream
from cardlake.streaming.transactions import DedupeStream


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def count_added_rows(spark, mtimes_before: dict, mtimes_after: dict) -> int:
    assert mtimes_before.items() <= mtimes_after.items()
    return sum(
        spark.read.parquet(str(path)).count()
        for path in mtimes_after.keys() - mtimes_before.keys()
    )


@pytest.mark.parametrize("job_type", [BurstsStream, CardUpsertsStream, DedupeStream])
def test_single_row_batch_does_not_rewrite_existing_data(
    spark, supplied_dir, lake, job_type
):
    job = job_type(spark, lake)
    df = scan_table(
        spark,
        supplied_dir,
        "card_updates" if job_type is CardUpsertsStream else "raw_transactions",
    )
    job.store(job.transform(df), 0)
    mtimes_before = get_parquet_mtimes(lake.root)
    job.store(job.transform(df.orderBy("src_row").offset(100).limit(1)), 1)
    assert count_added_rows(spark, mtimes_before, get_parquet_mtimes(lake.root)) <= 3


def test_layer_count_is_bounded_and_expiry_is_limited_to_current_run(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), lambda df: df.distinct())
    (tmp_path / "data" / "of-an-earlier-run").mkdir(parents=True)
    for batch_id in range(9):
        table.add(spark.range(batch_id, batch_id + 2), mark=batch_id)
    assert (
        len(table.stored.partitions) <= 4
        and table.mark == 8
        and len(table.stored.superseded_folders()) > 1
    )
    table.stored.expire(grace_seconds=0)
    assert table.stored.superseded_folders() == [f"{tmp_path}/data/of-an-earlier-run"]
    assert sorted(row.id for row in table.read().collect()) == list(range(10))


def test_compaction_preserves_rows_and_skips_already_compact_groups(spark, tmp_path):
    table = JournaledTable(spark, str(tmp_path))
    group_key = F.least(F.floor(F.col("id") / 2500), F.lit(1))
    for batch_id in range(6):
        table.replace(
            spark.range(batch_id, 2500, 6), F.lit(f"0_{batch_id}"), (), batch_id
        )
    table.replace(spark.range(2500, 2510), F.lit("1_6"), (), 6)
    compact_files = table.read(["1_6"]).inputFiles()
    assert table.compact(group_key, 1000) == (7, 5) and table.compact(
        group_key, 1000
    ) == (5, 5)
    rows_per_file = table.read().groupBy("_metadata.file_path").count().collect()
    assert max(count for _, count in rows_per_file) <= 1000 and set(
        compact_files
    ) < set(table.read().inputFiles())
    assert (
        sorted(row.id for row in table.read().collect()) == list(range(2510))
        and table.mark == 6
    )


def test_expiry_removes_superseded_partition_and_keeps_active_sibling(spark, tmp_path):
    table = JournaledTable(spark, str(tmp_path))
    table.replace(spark.range(2), F.col("id"))
    table.replace(spark.range(1), F.col("id"), ["0"])
    table.expire(grace_seconds=0)
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == table.read().count() == 2
        and not table.superseded_folders()
    )


def test_burst_batch_reads_only_adjacent_days_unless_session_extends_further(
    spark, lake, monkeypatch
):
    def make_transactions(minutes_df):
        timestamp = F.timestamp_add(
            "MINUTE", F.col("id"), F.lit("1970-01-01").cast("timestamp_ntz")
        )
        constant_columns = map(
            F.expr,
            ("1L AS user_id", "0L AS card_id", "1.00 AS amount", "false AS is_fraud"),
        )
        return minutes_df.select(
            *constant_columns, timestamp.alias("transaction_datetime")
        )

    stream = BurstsStream(spark, lake)
    scanned_days = set()
    on_days = bursts.on_days
    monkeypatch.setattr(
        bursts,
        "on_days",
        lambda column, days: scanned_days.update(days) or on_days(column, days),
    )
    stream.store(make_transactions(spark.range(0, 4 * 1440, 10)), 0)
    scanned_days.clear()
    stream.store(make_transactions(spark.range(50 * 1440, 50 * 1440 + 1)), 1)
    assert scanned_days == {49, 50, 51}
    stream.store(make_transactions(spark.range(4 * 1440, 4 * 1440 + 1)), 2)
    assert [row.transaction_count for row in stream.result().collect()] == [4 * 144 + 1]


def test_detects_hot_keys_without_parsing_transactions(
    spark, awkward_dir, no_broadcast, monkeypatch
):
    probed_dfs, hot_keys = [], joins._hot_keys
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda df, *args: probed_dfs.append(df) or hot_keys(df, *args),
    )
    inputs = [
        read(spark, awkward_dir)
        for read in (accepted_transactions, accepted_cards, accepted_users)
    ]
    assert (
        dimensions.enrich_with_dimensions(
            *inputs, read_transaction_keys(spark, awkward_dir)
        ).count()
        == inputs[0].count()
    )
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in probed_dfs]
    assert len(plans) == 2 and not any(
        "amount" in plan or "txn_time" in plan for plan in plans
    )


def test_skewed_name_matching_is_distributed_across_tasks(spark, no_broadcast):
    users = [
        (n, "Ada King" if n < 2000 else "Ada Kinn", 1990, 1, "12345")
        for n in range(2010)
    ]
    schema = (
        "user_id long, person string, birth_year int, birth_month int, zipcode string"
    )
    pairs_df = find_similar_users(USERS.accepted(create_local_df(spark, users, schema)))
    task_stats = (
        pairs_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("distance"))
        .collect()
    )
    assert (sum(row[1] for row in task_stats), sum(row[2] for row in task_stats)) == (
        2010 * 2009 // 2,
        2000 * 10,
    )
    assert max(row[1] for row in task_stats) < 2010 * 2009 // 4


def test_overlapping_config_overrides_restore_original_value(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    original = spark.conf.get(key)
    first = setting(spark, key, "1")
    second = setting(spark, key, "2")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key) == original
