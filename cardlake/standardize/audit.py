"""Reconciliation of the standardized zone against the raw zone, the source of truth it can always be rebuilt from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.ingest import landing, user_ids
from cardlake.lake import Day, Lake
from cardlake.operators.shape import named
from cardlake.plans import CARDS, TRANSACTIONS, USERS, Entity
from cardlake.plans.entity import Field
from cardlake.session import (
    run_concurrently,
    create_empty_df,
    create_local_df,
    estimate_task_count,
)
from cardlake.sources.csv_files import parse_csv_records
from cardlake.sources.evolving import DatePartitionedTable
from cardlake.sources.files import select_parse_columns
from cardlake.standardize import outputs

_REPORT_SCHEMA = (
    "etl_date string, missing_rows long, extra_rows long, summary_ok boolean, repaired boolean, "
    "good_rows long, quarantined_rows long"
)
# Memory used by one fingerprint and its two counts in a task's hash table.
BYTES_PER_FINGERPRINT = 128


def _hash_rows(df: DataFrame, is_accepted: bool, is_stored: bool) -> DataFrame:
    """Reduce each row to a hash to keep the shuffle small. ``xxhash64`` skips nulls, so null flags are hashed too."""
    columns = [named(name) for name in df.columns if name != "etl_date"]
    fingerprint = F.xxhash64(*columns, *(column.isNull() for column in columns))
    return df.select(
        "etl_date", F.lit(is_accepted), F.lit(is_stored), fingerprint
    ).toDF("etl_date", "accepted", "stored", "row")


def audit_transactions(
    spark: SparkSession, lake: Lake, repair: bool = True, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Compare each landed date's outputs with those recomputed from raw data, and rebuild mismatches if ``repair``.

    Returns one row per date with the missing and extra row counts, whether the summary matched the stored rows, and
    the row counts after any repair. Each date is read with its own schema, and dates that pass the audit are not
    rewritten. ``entity`` must have the rules that the lake was built with.
    """
    name = entity.name
    raw_table = DatePartitionedTable(spark, lake.raw(entity.name))
    hashed_dfs = []
    input_dfs = []
    if not (dates := list(raw_table.schemas)):
        return create_empty_df(spark, _REPORT_SCHEMA)
    if other_versions := {
        outputs.read_rules_version(spark, lake, name, day) for day in dates
    } - {entity.version}:
        raise ValueError(
            f"Some dates were built with other rules, which a repair would undo: {sorted(other_versions)}."
        )
    zones = [
        DatePartitionedTable(spark, zone(name), "etl_date", dates)
        for zone in (lake.quarantine, lake.accepted)
    ]
    for generation_dates, raw_df in raw_table.generations():
        input_dfs.append(raw_df)
        records = entity.prepare(
            raw_df.withColumn("etl_date", F.col("ingest_date").cast("string"))
        )
        for is_accepted, expected_df in (
            (True, entity.good(records, ["etl_date"])),
            (False, entity.bad(records)),
        ):
            stored_df = zones[is_accepted].read(expected_df.schema, generation_dates)
            hashed_dfs += [
                _hash_rows(expected_df, is_accepted, False),
                _hash_rows(stored_df, is_accepted, True),
            ]
            input_dfs.append(stored_df)

    # Repartition first: nearly all fingerprints are distinct, so map-side aggregation would only waste task memory.
    num_partitions = estimate_task_count(
        spark,
        sum(run_concurrently(spark, *(df.count for df in input_dfs)))
        * BYTES_PER_FINGERPRINT,
    )
    group_keys = ["etl_date", "accepted", "row"]
    hash_counts = (
        reduce(DataFrame.union, hashed_dfs)
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count_if("stored").alias("stored"),
            F.count_if(~F.col("stored")).alias("expected"),
        )
    )
    count_diff = F.col("stored") - F.col("expected")
    date_totals = hash_counts.groupBy("etl_date").agg(
        F.sum(F.greatest(-count_diff, F.lit(0))),
        F.sum(F.greatest(count_diff, F.lit(0))),
        *(
            F.sum(F.when(F.col("accepted") == flag, F.col("stored")).otherwise(0))
            for flag in (True, False)
        ),
    )
    counts_by_date = {day: counts for day, *counts in date_totals.collect()}
    report = {}
    for day in dates:
        missing, extra, good, bad = counts_by_date.get(day, (0, 0, 0, 0))
        summary_ok = outputs.read_summary(spark, lake, name, day) == outputs.Summary(
            day, good + bad, good, bad
        )
        report[day] = [
            day,
            missing,
            extra,
            summary_ok,
            repair and bool(missing or extra or not summary_ok),
            good,
            bad,
        ]
    generations_to_repair = raw_table.generations(
        [day for day in dates if report[day][4]]
    )
    for summary in outputs.write_generations(
        spark,
        generations_to_repair,
        entity,
        lake,
        outputs.get_passthrough_columns(zones[True], entity),
    ):
        report[summary.etl_date][5:] = summary.good, summary.bad
    return create_local_df(spark, list(report.values()), _REPORT_SCHEMA)


def _join_outcomes(
    records: DataFrame, accepted: DataFrame, quarantined: DataFrame, keys: Sequence[str]
) -> DataFrame:
    outcomes = accepted.select(*keys, F.lit("accepted").alias("outcome")).union(
        quarantined.select(*keys, F.lit("quarantined"))
    )
    return records.join(outcomes, list(keys), "left")


def reconcile_users(
    spark: SparkSession, lake: Lake, day: Day, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return every record in a day's keyed user feed with its ``outcome``: accepted, quarantined or lost."""
    feed = user_ids.read_keyed_feed(spark, lake, day, extra_keys).withColumn(
        "user_id", F.col("user_id").cast("long")
    )
    accepted, quarantined = (
        spark.read.parquet(zone(USERS.name, day))
        for zone in (lake.accepted, lake.quarantine)
    )
    return _join_outcomes(feed, accepted, quarantined, ["user_id"]).fillna(
        "lost", "outcome"
    )


def reconcile_records(
    spark: SparkSession, lake: Lake, day: Day, label: str
) -> DataFrame:
    """Return the outcome of every record in a day's card and user files: accepted, quarantined, duplicate or lost.

    ``label`` is the name of an additional integer field that the source system uses to identify its records.
    """
    record_key = ["file_id", "record_no"]
    output_columns = ["label", "file_id", "record_no", *CARDS.key]
    files = select_parse_columns(
        landing.read_landed(spark, lake, CARDS.name, [day], divided=True)
    )
    cards = CARDS.clean(
        parse_csv_records(files, [*CARDS.fields, Field("label", label, "long")])
    )
    accepted, quarantined = (
        spark.read.parquet(zone(CARDS.name, day))
        for zone in (lake.accepted, lake.quarantine)
    )
    deduplicated = CARDS.deduplicate(cards).select(*record_key, *CARDS.key)
    accepted = deduplicated.join(accepted, list(CARDS.key), "left_semi").join(
        quarantined, record_key, "left_anti"
    )
    outcomes = _join_outcomes(
        deduplicated.select(*record_key), accepted, quarantined, record_key
    ).fillna("lost", "outcome")
    cards = (
        cards.select(*output_columns)
        .join(outcomes, record_key, "left")
        .fillna("duplicate", "outcome")
    )

    users = reconcile_users(spark, lake, day, [label])
    users = users.select(
        named(label).try_cast("long").alias("label"), *record_key, "user_id", "outcome"
    )
    combined = cards.withColumn("entity", F.lit(CARDS.name)).unionByName(
        users.withColumn("entity", F.lit(USERS.name)), True
    )
    return combined.select("entity", *output_columns, "outcome")
