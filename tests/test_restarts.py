"""Test rerun, crash and restart behavior of the jobs that write to the data lake."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardlake.curation import cards as card_tables
from cardlake.curation import queries as curation
from cardlake.inputs import accepted_cards, read_raw_table
from cardlake.plans import CARDS, TRANSACTIONS
from cardlake.quality.gate import publish_passing_batches
from cardlake.sources.scans import scan_table
from cardlake.sqltext import build_expected_sql
from cardlake.standardize import outputs, replay, routes
from cardlake.standardize import queries as standardize
from tests.comparison import assert_matches_sql, connect_duckdb

ETL_DATE = "2025-10-15"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw_table(spark, awkward_dir, "transactions")


def test_rerun_overwrites_only_its_date_partition(spark, raw, lake):
    first_summary = outputs.write_date(raw, TRANSACTIONS, lake, "2025-10-14")
    outputs.write_date(raw, TRANSACTIONS, lake, ETL_DATE)
    other_date_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if "2025-10-14" in str(path)
    }

    outputs.write_date(
        raw.where(F.col("ingest_date") == "2025-05-07"), TRANSACTIONS, lake, ETL_DATE
    )
    summary = json.loads(
        Path(lake.summary("transactions", ETL_DATE), "summary.json").read_text()
    )
    assert summary == {
        "etl_date": ETL_DATE,
        "total": summary["good"],
        "good": spark.read.parquet(lake.accepted("transactions", ETL_DATE)).count(),
        "bad": 0,
    }
    quarantine_df = spark.read.parquet(lake.quarantine("transactions", ETL_DATE))
    assert quarantine_df.isEmpty() and {
        "dq_errors",
        "raw_amount",
        "amount",
        "src_row",
    } <= set(quarantine_df.columns)
    assert other_date_mtimes.items() <= get_file_mtimes(lake.root).items()
    assert first_summary.good + first_summary.bad == first_summary.total == raw.count()


def test_small_batch_is_written_to_single_file(spark, awkward_dir, lake, configured):
    with configured({"spark.sql.shuffle.partitions": "200"}):
        outputs.write_date(
            read_raw_table(spark, awkward_dir, "cards"), CARDS, lake, ETL_DATE
        )
    assert len(list(Path(lake.accepted("cards", ETL_DATE)).glob("part-*"))) == 1


def test_interrupted_rerun_leaves_no_summary(spark, raw, lake, monkeypatch):
    outputs.write_date(raw, TRANSACTIONS, lake, ETL_DATE)
    monkeypatch.setattr(outputs, "write_quarantine", stop)
    with pytest.raises(SimulatedCrash):
        outputs.write_date(raw, TRANSACTIONS, lake, ETL_DATE)
    assert not outputs.is_date_complete(spark, lake, "transactions", ETL_DATE)


def test_card_ingestion_records_rejected_files_and_preserves_other_dates(
    spark, awkward_dir, lake
):
    files_df = scan_table(spark, awkward_dir, "card_files")
    routes.ingest_card_files(files_df, lake)
    rejected_files = spark.read.parquet(
        lake.quarantine(routes.REJECTED_CARD_FILES)
    ).collect()
    assert 900 in {row.file_id for row in rejected_files} and all(
        {"User", "CARD INDEX"} & set(row.missing_columns) for row in rejected_files
    )
    other_date_mtimes = get_file_mtimes(lake.accepted("cards", "2025-04-09"))
    routes.ingest_card_files(files_df.where(F.col("ingest_date") == "2025-06-30"), lake)
    assert get_file_mtimes(lake.accepted("cards", "2025-04-09")) == other_date_mtimes


def test_replay_preserves_schema_and_does_not_require_src_row(
    spark, awkward_dir, raw, lake
):
    cards_df = accepted_cards(spark, awkward_dir)
    for _ in range(2):
        outputs.write_date(raw.drop("src_row"), TRANSACTIONS, lake, ETL_DATE)
        released_count = replay.replay_quarantine(spark, lake, ETL_DATE, cards_df)
        assert (
            replay.read_released_rows(spark, lake, ETL_DATE).count()
            == released_count
            > 0
        )
    accepted_df = spark.read.option("mergeSchema", True).parquet(
        lake.accepted("transactions", ETL_DATE)
    )
    assert accepted_df.columns == list(TRANSACTIONS.columns)


def test_replay_analysis_error_preserves_summary(spark, awkward_dir, raw, lake):
    summary = outputs.write_date(raw, TRANSACTIONS, lake, ETL_DATE)
    with pytest.raises(AnalysisException):
        replay.replay_quarantine(
            spark, lake, ETL_DATE, accepted_cards(spark, awkward_dir).drop("card_id")
        )
    assert outputs.read_summary(spark, lake, "transactions", ETL_DATE) == summary


def test_stricter_quality_gate_unpublishes_batches(spark, raw, lake):
    lenient_results = publish_passing_batches(raw, lake.published("t"), 0.9).collect()
    strict_results = publish_passing_batches(raw, lake.published("t"), 0).collect()
    assert (
        sum(row.published for row in lenient_results)
        > sum(row.published for row in strict_results)
        > 0
    )
    assert all(
        row.published_rows == (row.total if row.published else 0)
        for row in strict_results
    )


def test_card_upserts_are_idempotent(spark, awkward_dir, lake):
    table = card_tables.current_cards(spark, lake.published("t"))
    updates_df = scan_table(spark, awkward_dir, "card_updates")
    card_tables.initialize_current_cards(table, accepted_cards(spark, awkward_dir))
    for batch_df in (
        updates_df,
        updates_df.where(F.col("ingest_date") == "2025-04-09"),
    ):
        card_tables.apply_card_drops(table, batch_df, lake.quarantine("drops"))
    assert_matches_sql(
        table.read(),
        connect_duckdb(awkward_dir),
        build_expected_sql(curation, "upsert_card_updates"),
    )
    assert (
        spark.read.parquet(lake.quarantine("drops")).count()
        == CARDS.bad(CARDS.prepare(updates_df, ["ingest_date"])).count()
        > 0
    )
