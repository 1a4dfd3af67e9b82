"""Tests for schema drift between files in the same date partition or stream. All records are synthetic."""

from __future__ import annotations

import uuid
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.__main__ import main
from cardlake.inputs import LINEAGE_COLUMNS
from cardlake.lake import Lake
from cardlake.plans import CARDS, TRANSACTIONS
from cardlake.sinks.dated import land_extract
from cardlake.sources import footers
from cardlake.sources.scans import scan_table
from cardlake.standardize import outputs
from cardlake.standardize.audit import audit_transactions
from cardlake.streaming.bursts import BurstsStream
from cardlake.streaming.cards import CardUpsertsStream
from cardlake.streaming.evolving import RawZoneStream
from cardlake.streaming.transactions import (
    AcceptedTableStream,
    DedupeStream,
    HourlyTotalsStream,
    StandardizeStream,
)
from tests.comparison import assert_same_rows
from tests.test_evolving_schemas import DAYS, NAME, make_evolving_extracts


def add_lineage_columns(df: DataFrame, day: str) -> DataFrame:
    return df.withColumns(
        {"src_row": F.lit(None).cast("long"), "ingest_date": F.lit(day).cast("date")}
    )


def make_crashing_job_class(job_type, crash_batch_id: int):
    class CrashingJob(job_type):
        def store_parts(self, parts, batch_id):
            super().store_parts(parts, batch_id)
            if batch_id == crash_batch_id:
                raise RuntimeError("made-up failure")

    return CrashingJob


@pytest.mark.parametrize("route", ["driver", "tasks", "mount"])
def test_groups_files_by_footer_schema(spark, configured, tmp_path, monkeypatch, route):
    tables = {
        "a": {"n": [1]},
        "b [1] *": {"n": [2.5]},
        "c": {"n": [3]},
        "d": {"N": ["4"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    (tmp_path / "cut").write_bytes((tmp_path / "a").read_bytes()[:-9])
    monkeypatch.setattr(footers, "FOOTERS_PER_TASK", 2 if route == "tasks" else 100)
    mount = uuid.uuid4().hex
    root, corrupt_files = (
        (f"viewfs://{mount}/in", [])
        if route == "mount"
        else (f"file:{tmp_path}", ["cut"])
    )
    with configured({f"fs.viewfs.mounttable.{mount}.link./in": tmp_path.as_uri()}):
        groups = footers.group_by_schema(
            spark, [f"{root}/{name}" for name in (*tables, *corrupt_files)]
        )
        assert [
            sorted(row[0] for row in group.scan(spark).collect())
            for group in groups[:3]
        ] == [[1, 3], [2.5], ["4"]]
    assert groups[3:] == [(None, [f"{root}/{name}"]) for name in corrupt_files]


def test_stream_standardizes_each_file_independently_and_exactly_once(
    spark, lake, tmp_path
):
    input_dir = f"{tmp_path}/in box"
    extracts = dict(zip(DAYS, make_evolving_extracts(spark), strict=True))
    for day in DAYS[:3]:
        land_extract(extracts[day].coalesce(1), input_dir, day)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        make_crashing_job_class(StandardizeStream, 1)(spark, lake).follow(
            input_dir, files_per_increment=2
        ).awaitTermination()
    land_extract(extracts[DAYS[3]].coalesce(1), input_dir, DAYS[3])
    main(["stream", "standardize", input_dir, "--evolving", "--lake", lake.root])
    extracts[DAYS[1]].drop("User", "Time").coalesce(1).write.parquet(
        f"{input_dir}/keyless"
    )
    Path(input_dir, "notes.txt").write_text("no table at all")
    job = StandardizeStream(spark, lake)
    job.follow(input_dir).awaitTermination()

    expected_dfs = (
        TRANSACTIONS.accepted(add_lineage_columns(df, day), LINEAGE_COLUMNS)
        for day, df in extracts.items()
    )
    assert_same_rows(
        job.result().collect(), reduce(DataFrame.union, expected_dfs).collect()
    )
    assert {row[1:] for row in job.counts().collect()} == {(40, 25, 15)}
    rejects_df = job.rejects().where("raw_txn_day = '0'").orderBy("ingest_date")
    assert rejects_df.select(
        "raw_card_index", "raw_mcc", "raw_is_fraud_", "other_columns"
    ).collect() == [
        ("0", "5400", None, {}),
        ("0", "5400", "Yes", {}),
        ("0.5", "5400", "Yes", {"TILL": "T"}),
        ("0", "5400", None, {}),
    ]
    rejection_reasons = [(None,)] * 4 + [
        ("lacks User, Time",),
        ("not a whole Parquet file",),
    ]
    assert_same_rows(job.files().select("refusal").collect(), rejection_reasons)


@pytest.mark.parametrize(
    "job_type",
    [
        AcceptedTableStream,
        DedupeStream,
        HourlyTotalsStream,
        BurstsStream,
        CardUpsertsStream,
    ],
)
def test_renamed_and_retyped_columns_do_not_change_job_results(
    spark, lake, awkward_dir, tmp_path, job_type
):
    entity = job_type.entity
    input_dir = f"{tmp_path}/inbox"
    source_df = scan_table(
        spark, awkward_dir, "card_updates" if entity is CARDS else "raw_transactions"
    )
    source_df.write.parquet(f"{tmp_path}/unchanged")
    baseline_job = job_type(spark, Lake(f"{tmp_path}/usual"))
    baseline_job.catch_up(f"{tmp_path}/unchanged")

    renamed_df = source_df.withColumnsRenamed(
        {field.name: field.header for field in entity.fields}
    )
    retyped_df = renamed_df.withColumn("User", F.col("User").cast("string")).toDF(
        *map(str.upper, renamed_df.columns)
    )
    for bucket, variant_df in enumerate((source_df, renamed_df, retyped_df)):
        variant_df.where(F.pmod("src_row", 3) == bucket).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        make_crashing_job_class(job_type, 0)(spark, lake).follow(
            input_dir, files_per_increment=2
        ).awaitTermination()
    job = job_type(spark, lake)
    job.follow(input_dir).awaitTermination()
    assert (
        job.result().dtypes == baseline_job.result().dtypes
        and not baseline_job.result().isEmpty()
    )
    assert_same_rows(job.result().collect(), baseline_job.result().collect())


def test_running_totals_reject_switching_schema_mode(spark, tmp_path):
    df = add_lineage_columns(make_evolving_extracts(spark)[1], DAYS[0])
    evolving_job, fixed_job = (
        HourlyTotalsStream(spark, Lake(f"{tmp_path}/{name}"))
        for name in ("followed", "fixed")
    )
    df.write.parquet(f"{tmp_path}/inbox")
    evolving_job.store_parts([df], 0)
    fixed_job.store(fixed_job.transform(df), 0)
    for run_in_other_mode in (evolving_job.catch_up, fixed_job.follow):
        with pytest.raises(ValueError, match="must go on that way"):
            run_in_other_mode(f"{tmp_path}/inbox")


def test_output_partitions_update_for_new_and_corrected_extracts(spark, lake):
    def read_totals() -> list:
        summaries = (outputs.read_summary(spark, lake, NAME, day) for day in DAYS)
        return [summary and summary.total for summary in summaries]

    def list_files(day: str) -> list:
        return sorted(Path(lake.accepted(NAME, day)).iterdir())

    extracts = make_evolving_extracts(spark)
    for day, df in zip(
        DAYS, (extracts[0], extracts[1], extracts[1].drop("User")), strict=False
    ):
        land_extract(df, lake.raw(NAME), day)
    main(["follow", "--lake", lake.root])
    files_before = list_files(DAYS[0])
    assert read_totals() == [40, 40, None, None]
    for day, df in zip(
        DAYS[1:], (extracts[2].limit(9), extracts[1], extracts[3]), strict=True
    ):
        land_extract(df, lake.raw(NAME), day)
    job = RawZoneStream(spark, lake)
    job.follow().awaitTermination()
    assert (
        read_totals() == [40, 9, 40, 40]
        and list_files(DAYS[0]) == files_before
        and job.result().count() == 3 * 25 + 7
    )
    assert not any(row.repaired for row in audit_transactions(spark, lake).collect())
