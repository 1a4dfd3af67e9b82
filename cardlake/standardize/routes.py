"""End-to-end pipelines from delivered files, through the raw zone, to standardized snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.ingest import landing, user_ids
from cardlake.lake import Day, Lake, iso_day
from cardlake.plans import CARDS, TRANSACTIONS, USERS
from cardlake.plans.entity import MISSING_COLUMNS
from cardlake.session import cached, run_concurrently, create_local_df
from cardlake.sinks.dated import overwrite_dates, replace_folder
from cardlake.sources.archives import STAGED
from cardlake.sources.csv_files import explode_records, match_headers, split_files
from cardlake.sources.warehouse import Warehouse, extract
from cardlake.standardize.jobs import run_daily
from cardlake.standardize.outputs import (
    Summary,
    is_date_complete,
    delete_summary,
    write_date,
    write_dates,
)

REJECTED_CARD_FILES = "card_files"


def get_ingest_dates(files_df: DataFrame) -> list[str]:
    """Return the distinct ingest dates, oldest first. The result has at most one entry per calendar day."""
    return sorted(
        str(day) for (day,) in files_df.select("ingest_date").distinct().collect()
    )


def standardize_landed_cards(
    spark: SparkSession, lake: Lake, dates: Sequence[str]
) -> list[Summary]:
    """Write one cards snapshot per date from the landed CSV files.

    A file missing either key column is rejected entirely and recorded in the ``card_files`` quarantine. The remaining
    files are still processed.
    """
    if not dates:
        return []
    files_df = landing.read_landed(spark, lake, CARDS.name, dates, divided=True)
    files_df = files_df.withColumnRenamed("ingest_date", "etl_date")
    with cached(match_headers(split_files(files_df), CARDS.fields)) as matched_df:
        rejected_df = (
            matched_df.where("refused")
            .select("etl_date", "file_id", "path", "name", MISSING_COLUMNS)
            .distinct()
        )
        valid_df = matched_df.where(~F.col("refused")).drop(
            "path", "name", "size_bytes", "refused"
        )
        overwrite_dates(
            rejected_df, lake.quarantine(REJECTED_CARD_FILES), "etl_date", dates
        )
        return write_dates(explode_records(valid_df, CARDS.fields), CARDS, lake, dates)


def standardize_landed_users(
    spark: SparkSession, lake: Lake, dates: Sequence[str]
) -> list[Summary]:
    """Write one users snapshot per date from the landed JSON files. User IDs restart at 0 for each date."""
    if not dates:
        return []
    user_ids.key_each_landed_date(spark, lake, dates)
    users_df = user_ids.read_keyed_feed(spark, lake)
    return write_dates(
        users_df.withColumnRenamed("ingest_date", "etl_date"), USERS, lake, dates
    )


def ingest_card_files(files_df: DataFrame, lake: Lake) -> list[Summary]:
    """Land card files and overwrite the snapshot of every date they cover."""
    spark = files_df.sparkSession
    dates, _ = run_concurrently(
        spark,
        lambda: get_ingest_dates(files_df),
        lambda: landing.land_raw(files_df, lake, CARDS.name),
    )
    return standardize_landed_cards(spark, lake, dates)


def ingest_user_files(files_df: DataFrame, lake: Lake, etl_date: Day) -> Summary:
    """Land user files, assign IDs to all their records as one batch, and overwrite the ``etl_date`` snapshot."""
    spark = files_df.sparkSession
    dates, _ = run_concurrently(
        spark,
        lambda: get_ingest_dates(files_df),
        lambda: landing.land_raw(files_df, lake, USERS.name),
    )
    user_ids.key_landed_files(spark, lake, dates, etl_date)
    return write_date(
        user_ids.read_keyed_feed(spark, lake, etl_date), USERS, lake, etl_date
    )


def archive_route(
    archives_df: DataFrame,
    lake: Lake,
    members: Mapping[str, str] = landing.ARCHIVE_MEMBERS,
) -> DataFrame:
    """Stage, land and standardize both files of every complete archive, one batch per ingest date.

    Returns the summaries for each date, with the counts of staged and skipped archives.
    """
    spark = archives_df.sparkSession
    report_df = landing.stage_archives(archives_df, lake, members)
    is_staged = F.col("status") == STAGED
    daily_counts_df = (
        report_df.where(F.col("entity") == CARDS.name)
        .groupBy("ingest_date")
        .agg(F.count_if(is_staged), F.count_if(~is_staged))
    )
    archive_counts = {str(day): counts for day, *counts in daily_counts_df.collect()}
    dates = sorted(archive_counts)

    def process_entity(entity: str, standardize_fn) -> list[tuple]:
        landing.land_raw(landing.staged_files(report_df, lake, entity), lake, entity)
        landing.record_empty_deliveries(
            spark, lake, entity, [day for day in dates if not archive_counts[day][0]]
        )
        return [
            (s.etl_date, entity, *archive_counts[s.etl_date], s.total, s.good, s.bad)
            for s in standardize_fn(spark, lake, dates)
        ]

    card_summaries, user_summaries = run_concurrently(
        spark,
        lambda: process_entity(CARDS.name, standardize_landed_cards),
        lambda: process_entity(USERS.name, standardize_landed_users),
    )
    schema = "etl_date string, entity string, archives_staged long, archives_skipped long, total long, good long, bad long"
    return create_local_df(spark, card_summaries + user_summaries, schema)


def run_daily_batch(
    warehouse: Warehouse,
    table: str,
    drop_folders: Mapping[str, str],
    lake: Lake,
    etl_date: Day,
    reprocess: bool = False,
) -> DataFrame:
    """Land the warehouse's transactions and each entity's drop folder under ``etl_date``, and standardize them.

    Completed entities are skipped unless ``reprocess`` is set. An entity is marked incomplete before its raw data is
    overwritten, so rerunning the date completes an interrupted reprocessing run. Returns the summaries.
    """
    spark, day = warehouse.spark, iso_day(etl_date)

    def land_entity(entity: str) -> None:
        delete_summary(spark, lake, entity, day)
        if entity == TRANSACTIONS.name:
            transactions_df = extract(warehouse, table).withColumnRenamed(
                "ingest_date", "source_ingest_date"
            )
            replace_folder(transactions_df, lake.raw(entity, day))
        elif not landing.land_raw(
            landing.dropped_files(spark, drop_folders[entity], entity, day),
            lake,
            entity,
        ):
            landing.record_empty_deliveries(spark, lake, entity, [day])

    entities = [TRANSACTIONS.name, *drop_folders]
    run_concurrently(
        spark,
        *[
            partial(land_entity, name)
            for name in entities
            if reprocess or not is_date_complete(spark, lake, name, day)
        ],
    )
    return run_daily(spark, entities, day, lake)
