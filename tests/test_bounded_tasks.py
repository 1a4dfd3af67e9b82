"""Tests that per-task work stays bounded as tables grow. All data is synthetic."""

from __future__ import annotations

import re
import threading
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cardlake import storage
from cardlake.ingest import queries as ingest
from cardlake.inputs import read_raw_table
from cardlake.models import rule_mining
from cardlake.operators import similarity
from cardlake.plans import TRANSACTIONS
from cardlake.quality import queries as quality
from cardlake.session import MAX_BYTES_PER_TASK, create_local_df
from cardlake.sinks.dated import land_extract
from cardlake.sinks.table import JournaledTable
from cardlake.standardize import audit, outputs
from cardlake.standardize.restatement import Restatement


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def aggregates_before_shuffle(df: DataFrame) -> bool:
    plan_nodes = re.findall(r"HashAggregate|Exchange|FileScan", get_physical_plan(df))
    return ("HashAggregate", "FileScan") in pairwise(plan_nodes)


@pytest.fixture
def sorting_writes(spark, monkeypatch) -> list[bool]:
    """Record, for each partitioned write, whether its tasks sort their rows by the partition columns."""
    sort_flags = []
    original_partition_by = DataFrameWriter.partitionBy
    original_save = DataFrameWriter.save

    def spy_partition_by(writer, *columns):
        writer.is_partitioned = True
        return original_partition_by(writer, *columns)

    def spy_save(writer, *args, **options):
        if getattr(writer, "is_partitioned", False):
            sort_flags.append(
                spark.conf.get(storage.MAX_FILE_WRITERS_CONFIG_KEY) == "0"
            )
        return original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return sort_flags


@pytest.fixture
def landed_lake(spark, awkward_dir, lake):
    land_extract(
        read_raw_table(spark, awkward_dir, "transactions"), lake.raw("transactions")
    )
    return lake


def test_similarity_join_skips_signatures_for_small_blocks(spark):
    rows = [
        (1, "maria"),
        (1, "marie"),
        (1, "maria"),
        (1, "amarias"),
        (1, "jo"),
        (2, "mario"),
        (None, "maria"),
    ]
    pairs_df = similarity.find_similar_text_pairs(
        create_local_df(spark, rows, "block int, text string"), ["block"], "text"
    )
    assert "_signature" not in get_physical_plan(pairs_df)
    assert sorted(map(tuple, pairs_df.collect())) == [
        (1, "maria", "amarias", 2),
        (1, "maria", "marie", 1),
    ]


def test_similarity_join_scales_partition_count_for_large_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SIGNED_TEXTS_PER_TASK", 5)
    texts_df = spark.range(10, 80).select(
        F.lit(1).alias("block"), F.col("id").cast("string").alias("text")
    )
    pairs_df = similarity.find_similar_text_pairs(texts_df, ["block"], "text")
    assert (
        ", 14), REPARTITION_BY_NUM" in get_physical_plan(pairs_df)
        and pairs_df.count() == 70 * 69 // 2
    )


def test_sorted_write_waits_for_unsorted_writes(spark):
    writer_limits = []

    def simulate_sorted_write() -> None:
        with storage.open_files(spark, 0):
            writer_limits.append(spark.conf.get(storage.MAX_FILE_WRITERS_CONFIG_KEY))

    with storage.open_files(spark, 3):
        (thread := threading.Thread(target=simulate_sorted_write)).start()
        thread.join(0.3)
        writer_limits.append(spark.conf.get(storage.MAX_FILE_WRITERS_CONFIG_KEY))
    thread.join()
    assert writer_limits == ["3", "0"]


def test_review_sample_does_not_aggregate_before_shuffle(spark, awkward_dir):
    assert not aggregates_before_shuffle(quality.review_sample(spark, awkward_dir))


def test_audit_rebuilds_partitions_without_sorting_by_date(
    spark, landed_lake, sorting_writes
):
    assert audit.audit_transactions(spark, landed_lake).count() and set(
        sorting_writes
    ) == {False}


def test_audit_repartitions_fingerprints_before_grouping(
    spark, landed_lake, monkeypatch
):
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    monkeypatch.setattr(
        audit, "BYTES_PER_FINGERPRINT", MAX_BYTES_PER_TASK // 4, raising=False
    )
    row_count = spark.read.parquet(landed_lake.raw("transactions")).count()
    assert (
        audit.audit_transactions(spark, landed_lake, repair=False)
        .groupBy()
        .sum("missing_rows")
        .first()[0]
        == row_count
    )
    assert re.search(
        rf", {-(-row_count // 4)}\), REPARTITION_BY_NUM.*\n.*Union", plans[0]
    )


def test_restatement_rebuilds_partitions_without_sorting_by_date(
    spark, landed_lake, sorting_writes
):
    Restatement(spark, landed_lake, TRANSACTIONS.revised("2"), ["amount"]).run()
    assert set(sorting_writes) == {False}


def test_compaction_does_not_shuffle(spark, tmp_path, monkeypatch):
    table = JournaledTable(spark, str(tmp_path))
    plans = []
    original_parquet = DataFrameWriter.parquet
    for step in range(3):
        table.replace(
            spark.range(step, 60, 3),
            F.concat(F.col("id") % 2, F.lit(f"_{step}")),
            (),
            step,
        )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_parquet(writer, path),
    )
    assert table.compact(F.col("id") % 2, 25) == (6, 6)
    assert table.compact(F.col("id") % 2, 30) == (6, 2)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert sorted(row.id for row in table.read().collect()) == list(range(60))


def test_value_counts_do_not_explode_records_per_rule(spark):
    rows = [("a", 1, False), ("a", 1, True), ("a", None, False), (None, 1, None)]
    records_df = create_local_df(spark, rows, "shop string, till int, late boolean")
    candidates = rule_mining.RuleCandidates(
        values=["till"], dependencies=[("shop", "till")]
    )
    counts_df = rule_mining.compute_value_counts(
        records_df, "sales", F.col("late"), candidates
    )
    assert "Generate" not in get_physical_plan(counts_df)
    assert set(
        map(tuple, counts_df.select("kind", "given", "value", "past", "new").collect())
    ) == {
        ("values", "", "1", 1, 1),
        ("values", "", None, 1, 0),
        ("dependency", "a", "1", 1, 1),
        ("dependency", "a", None, 1, 0),
        ("dependency", None, "1", 0, 0),
    }


def test_quality_gate_publishes_passing_batches_without_sorting_by_date(
    spark, awkward_dir, sorting_writes
):
    assert quality.batch_quality_gate(spark, awkward_dir, 1).count() and set(
        sorting_writes
    ) == {False}


def test_write_dates_overwrites_partitions_without_sorting_by_date(
    spark, awkward_dir, lake, sorting_writes
):
    raw_df = read_raw_table(spark, awkward_dir, "transactions").withColumn(
        "etl_date", F.lit("2025-01-01")
    )
    outputs.write_dates(raw_df, TRANSACTIONS, lake, ["2025-01-01", "2025-01-02"])
    assert set(sorting_writes) == {False}


def test_snapshots_are_written_without_sorting_by_date(
    spark, awkward_dir, sorting_writes
):
    assert ingest.read_dated_snapshot(spark, awkward_dir, "2999-01-01").count() and set(
        sorting_writes
    ) == {False}
