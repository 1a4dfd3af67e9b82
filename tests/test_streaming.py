"""Test that each streaming job matches its batch equivalent with out-of-order rows and a replayed micro-batch."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardlake.inputs import accepted_transactions, read_raw_table
from cardlake.plans import CARDS, TRANSACTIONS
from cardlake.plans.transactions import DEDUP_KEY
from cardlake.sources.scans import scan_table
from cardlake.streaming.bursts import BurstsStream
from cardlake.streaming.cards import CardFilesStream, CardUpsertsStream
from cardlake.streaming.transactions import (
    DedupeStream,
    HourlyTotalsStream,
    StandardizeStream,
)
from tests import plain_python as plain
from tests.comparison import assert_same_rows
from tests.made_up_tables import SCHEMAS


@pytest.fixture
def stream(spark, lake, awkward_dir, tmp_path):
    """Return a runner that streams a table as three files, crashing and restarting after writing the second batch."""

    def run_with_restart(job_class, table_name: str):
        rows = plain.table(awkward_dir, table_name)
        input_dir = tmp_path / "inbox"
        random.Random(5).shuffle(rows)
        input_dir.mkdir()

        def write_input_file(part: int) -> None:
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], SCHEMAS[table_name]),
                Path(input_dir, f"{part}.parquet"),
            )

        class FailingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                if batch_id == 1:
                    raise RuntimeError("made-up failure")

        assert job_class(spark, lake).result().isEmpty()
        write_input_file(0)
        write_input_file(1)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            FailingJob(spark, lake).catch_up(str(input_dir), files_per_increment=1)
        write_input_file(2)
        job = job_class(spark, lake)
        job.catch_up(str(input_dir), files_per_increment=1)
        return job

    return run_with_restart


@pytest.fixture
def accepted(spark, awkward_dir):
    return accepted_transactions(spark, awkward_dir).collect()


def test_standardize_stream_matches_batch(spark, stream, accepted, awkward_dir, lake):
    job = stream(StandardizeStream, "raw_transactions")
    assert_same_rows(job.result().collect(), accepted)
    rejected = (
        TRANSACTIONS.bad(
            TRANSACTIONS.clean(read_raw_table(spark, awkward_dir, "transactions"))
        )
        .select("src_row", "ingest_date", "dq_errors")
        .collect()
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine(job.name))
        .select("src_row", "ingest_date", "dq_errors")
        .collect(),
        rejected,
    )
    good_counts, bad_counts = (
        Counter(row.ingest_date for row in rows) for rows in (accepted, rejected)
    )
    assert_same_rows(
        job.counts().collect(),
        [
            (day, good_counts[day] + bad_counts[day], good_counts[day], bad_counts[day])
            for day in good_counts + bad_counts
        ],
    )


def test_dedupe_stream_matches_batch(stream, accepted):
    assert_same_rows(
        stream(DedupeStream, "raw_transactions").result().collect(),
        {tuple(row[name] for name in DEDUP_KEY) for row in accepted},
    )


def test_hourly_totals_stream_matches_batch(stream, accepted):
    hourly_groups = defaultdict(list)
    for row in accepted:
        hourly_groups[row.transaction_datetime.replace(minute=0), row.use_chip].append(
            row
        )
    expected = [
        (
            *group_key,
            len(rows),
            sum(r.amount for r in rows),
            sum(r.is_fraud for r in rows),
            sum(r.errors != "NONE" for r in rows),
        )
        for group_key, rows in hourly_groups.items()
    ]
    assert_same_rows(
        stream(HourlyTotalsStream, "raw_transactions").result().collect(), expected
    )


def test_bursts_stream_matches_batch(stream, accepted):
    sessions = []
    sorted_rows = sorted(
        accepted, key=lambda row: (row.user_id, row.card_id, row.transaction_datetime)
    )
    for _, rows in groupby(sorted_rows, key=lambda row: (row.user_id, row.card_id)):
        sessions.append([])
        for row in rows:
            if sessions[-1] and row.transaction_datetime - sessions[-1][
                -1
            ].transaction_datetime > timedelta(minutes=10):
                sessions.append([])
            sessions[-1].append(row)
    expected = [
        (
            s[0].user_id,
            s[0].card_id,
            s[0].transaction_datetime,
            s[-1].transaction_datetime,
            len(s),
            sum(r.amount for r in s),
            sum(r.is_fraud for r in s),
        )
        for s in sessions
        if len(s) >= 4
    ]
    assert any(
        start_time.year != end_time.year for _, _, start_time, end_time, *_ in expected
    )
    assert_same_rows(
        stream(BurstsStream, "raw_transactions").result().collect(), expected
    )


def test_card_files_stream_matches_batch(spark, stream, awkward_dir, lake):
    counts_by_date = defaultdict(Counter)
    for file in plain.table(awkward_dir, "card_files"):
        is_rejected = plain.is_missing_key_columns(file["content"])
        counts_by_date[file["ingest_date"]].update(files=1, refused=int(is_rejected))
        for record in [] if is_rejected else plain.parse_card_records(file["content"]):
            counts_by_date[file["ingest_date"]][
                "good" if plain.is_valid_card_record(record) else "bad"
            ] += 1
    job = stream(CardFilesStream, "card_files")
    assert_same_rows(
        job.result().collect(),
        [
            (day, n["files"], n["refused"], n["good"] + n["bad"], n["good"], n["bad"])
            for day, n in counts_by_date.items()
        ],
    )
    written_counts = [
        spark.read.parquet(zone(job.name)).count()
        for zone in (lake.accepted, lake.quarantine)
    ]
    assert written_counts == [
        sum(n[outcome] for n in counts_by_date.values()) for outcome in ("good", "bad")
    ]


def test_card_upserts_stream_matches_batch(spark, stream, awkward_dir, lake):
    cleaned_df = CARDS.clean(scan_table(spark, awkward_dir, "card_updates"))
    valid_df = CARDS.good(cleaned_df, ["ingest_date", "src_row"]).select(
        *CARDS.columns, "ingest_date", "src_row"
    )
    rows_by_precedence = valid_df.orderBy(
        "ingest_date", F.asc_nulls_first("created_at"), F.desc("src_row")
    ).collect()
    job = stream(CardUpsertsStream, "card_updates")
    assert_same_rows(
        job.result().collect(),
        {(row.user_id, row.card_id): row for row in rows_by_precedence}.values(),
    )
    assert (
        spark.read.parquet(lake.quarantine(job.name)).count()
        == CARDS.bad(cleaned_df).count()
    )
