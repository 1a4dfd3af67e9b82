"""Restart-safe writes of the three outputs of a standardized date: accepted rows, quarantine and summary.

The summary is written last and acts as the date's completion marker. A rerun clears it first, so a summary never
describes partitions that are being overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardlake.lake import Day, Lake, date_partition_path, iso_day
from cardlake.operators.rules import split_valid_single_pass
from cardlake.operators.shape import index_by_lowercase_name
from cardlake.plans import Entity
from cardlake.plans.entity import DEFAULT_VERSION
from cardlake.session import cached, run_concurrently, create_local_df
from cardlake.sinks.dated import overwrite_dates, replace_folder
from cardlake.sources.evolving import DatePartitionedTable, SchemaGeneration
from cardlake.storage import (
    exists,
    read_json_document,
    releasing_work_tables,
    write_json_document,
)

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"
SUMMARY_SCHEMA = "etl_date string, total long, good long, bad long"
# Maximum number of dates written by one job, which bounds the work lost if the job is interrupted.
DATES_PER_JOB = 32


@dataclass(frozen=True)
class Summary:
    """Row counts for one date, after deduplication."""

    etl_date: str
    total: int
    good: int
    bad: int


def write_snapshot(good: DataFrame, lake: Lake, entity: str, etl_date: Day) -> int:
    """Overwrite one date's accepted partition and return the row count. Other partitions are unaffected."""
    return replace_folder(good, lake.accepted(entity, etl_date))


def write_quarantine(bad: DataFrame, lake: Lake, entity: str, etl_date: Day) -> int:
    """Overwrite one date's quarantine partition, even if ``bad`` is empty, and return the row count."""
    return replace_folder(bad, lake.quarantine(entity, etl_date))


def write_summary(
    spark: SparkSession, lake: Lake, entity: str, etl_date: Day, good: int, bad: int
) -> Summary:
    summary = Summary(iso_day(etl_date), good + bad, good, bad)
    write_json_document(
        spark, f"{lake.summary(entity, etl_date)}/{SUMMARY_FILE}", asdict(summary)
    )
    log.info("Standardized %s: %s", entity, summary)
    return summary


def delete_summary(spark: SparkSession, lake: Lake, entity: str, etl_date: Day) -> None:
    path = f"{lake.summary(entity, etl_date)}/{SUMMARY_FILE}"
    if exists(spark, path):
        write_json_document(spark, path, None)


def read_summary(
    spark: SparkSession, lake: Lake, entity: str, etl_date: Day
) -> Summary | None:
    """Return the date's summary, or ``None`` if the date is incomplete."""
    document = read_json_document(
        spark, f"{lake.summary(entity, etl_date)}/{SUMMARY_FILE}"
    )
    return document and Summary(**document)


def read_summaries(
    spark: SparkSession, lake: Lake, entity: str, dates: Sequence[Day]
) -> DataFrame:
    """Return one summary row for each completed date in ``dates``."""
    summaries = (read_summary(spark, lake, entity, day) for day in dates)
    return create_local_df(
        spark,
        [tuple(asdict(summary).values()) for summary in summaries if summary],
        SUMMARY_SCHEMA,
    )


def is_date_complete(
    spark: SparkSession, lake: Lake, entity: str, etl_date: Day
) -> bool:
    folders = (lake.accepted(entity, etl_date), lake.quarantine(entity, etl_date))
    return read_summary(spark, lake, entity, etl_date) is not None and all(
        exists(spark, folder) for folder in folders
    )


def _version_file_path(lake: Lake, entity: str, etl_date: Day) -> str:
    return f"{date_partition_path(lake.state(f'rules/{entity}'), 'etl_date', etl_date)}/version.json"


def read_rules_version(
    spark: SparkSession, lake: Lake, entity: str, etl_date: Day
) -> str:
    """Return the rules version that the date was last built with."""
    return (
        read_json_document(spark, _version_file_path(lake, entity, etl_date)) or {}
    ).get("version", DEFAULT_VERSION)


def _finalize_date(
    spark: SparkSession, lake: Lake, entity: Entity, etl_date: Day, good: int, bad: int
) -> Summary:
    summary = write_summary(spark, lake, entity.name, etl_date, good, bad)
    if read_rules_version(spark, lake, entity.name, etl_date) != entity.version:
        write_json_document(
            spark,
            _version_file_path(lake, entity.name, etl_date),
            {"version": entity.version},
        )
    return summary


@contextmanager
def split_records(
    raw: DataFrame,
    entity: Entity,
    keep: Sequence[str] = (),
    per: Sequence[str] = (),
    one_pass: bool = False,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted and rejected records, minimizing recomputation when both are written inside the block.

    Entities with a key are cached after deduplication to avoid a second shuffle. For other entities, ``one_pass``
    splits the records in a single write, which suits sources that are expensive or unsafe to re-read, such as text
    files or a database. For Parquet, a second scan for rejected rows is cheaper than writing the accepted rows twice.
    """
    records = entity.prepare(raw, per)
    keep = [*per, *keep]
    if entity.key:
        with cached(records):
            yield entity.good(records, keep), entity.bad(records)
    elif one_pass:
        with releasing_work_tables():
            good, bad = split_valid_single_pass(
                records, entity.rules, [*keep, *entity.columns]
            )
            yield entity.project(good, keep), bad
    else:
        yield entity.good(records, keep), entity.bad(records)


def write_date(
    raw: DataFrame,
    entity: Entity,
    lake: Lake,
    etl_date: Day,
    keep: Sequence[str] = (),
    one_pass: bool = False,
) -> Summary:
    """Standardize ``raw`` as one batch and overwrite the date's three outputs.

    ``keep`` lists extra columns to pass through to the accepted rows.
    """
    spark = raw.sparkSession
    with split_records(raw, entity, keep, one_pass=one_pass) as (good, bad):
        delete_summary(spark, lake, entity.name, etl_date)
        counts = run_concurrently(
            spark,
            lambda: write_snapshot(good, lake, entity.name, etl_date),
            lambda: write_quarantine(bad, lake, entity.name, etl_date),
        )
    return _finalize_date(spark, lake, entity, etl_date, *counts)


def write_dates(
    raw: DataFrame,
    entity: Entity,
    lake: Lake,
    dates: Sequence[str],
    keep: Sequence[str] = (),
) -> list[Summary]:
    """Standardize each date independently and overwrite its outputs, writing up to ``DATES_PER_JOB`` dates per job.

    Rows are assigned to dates by their ``etl_date`` column. A date with no rows gets empty outputs.
    """
    spark, summaries = raw.sparkSession, []
    for start in range(0, len(dates), DATES_PER_JOB):
        job_dates = list(dates[start : start + DATES_PER_JOB])
        with split_records(
            raw.where(raw["etl_date"].isin(*job_dates)), entity, keep, ["etl_date"]
        ) as (good, bad):
            for day in job_dates:
                delete_summary(spark, lake, entity.name, day)
            good_counts, bad_counts = run_concurrently(
                spark,
                lambda: overwrite_dates(
                    good, lake.accepted(entity.name), "etl_date", job_dates
                ),
                lambda: overwrite_dates(
                    bad, lake.quarantine(entity.name), "etl_date", job_dates
                ),
            )
        summaries += [
            _finalize_date(spark, lake, entity, day, good_counts[day], bad_counts[day])
            for day in job_dates
        ]
    return summaries


def get_passthrough_columns(
    accepted_table: DatePartitionedTable, entity: Entity
) -> list[str]:
    """Return the raw columns stored alongside the standardized ones, which must be preserved when rebuilding a date."""
    names = {
        name.lower(): name
        for schema in accepted_table.schemas.values()
        for name in schema.names
    }
    return [
        name
        for lowercase_name, name in names.items()
        if lowercase_name not in entity.columns
    ]


def write_generations(
    spark: SparkSession,
    generations: Sequence[SchemaGeneration],
    entity: Entity,
    lake: Lake,
    keep: Sequence[str] = (),
) -> list[Summary]:
    """Standardize each landed extract under its ingest date, with the same result as processing it on its own.

    Schema generations are written concurrently. If one lacks a required column, the call raises but the others are
    still written. Columns in ``keep`` are passed through only for the dates that have them.
    """

    def write_generation(dates: list[str], raw: DataFrame) -> list[Summary]:
        passthrough_columns = [
            name
            for name in keep
            if name.lower() in index_by_lowercase_name(raw.columns)
        ]
        return write_dates(
            raw.withColumn("etl_date", raw["ingest_date"]),
            entity,
            lake,
            dates,
            passthrough_columns,
        )

    results = run_concurrently(
        spark, *(partial(write_generation, *generation) for generation in generations)
    )
    return sorted(
        (summary for summaries in results for summary in summaries),
        key=lambda summary: summary.etl_date,
    )
