"""Entry points that run the data quality audits on a directory of raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.inputs import (
    RAW_TABLES,
    accepted_cards,
    accepted_transactions,
    accepted_users,
    read_raw_table,
    read_transaction_keys,
)
from cardlake.lake import Lake
from cardlake.operators.rules import failure_counts
from cardlake.plans import CARDS, ENTITIES, USERS, Entity
from cardlake.quality import (
    gate,
    identities,
    integrity,
    monitors,
    profiles,
    rule_reports,
    sketches,
)

FORMATTED_COLUMNS = {
    "transactions": ("txn_time", "amount"),
    "cards": ("expires", "acct_open_date", "credit_limit"),
}


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _report_per_entity(
    spark: SparkSession,
    data_dir: str,
    entities: Iterable[Entity],
    report_fn: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    reports = (
        (entity.name, report_fn(read_raw_table(spark, data_dir, entity.name), entity))
        for entity in entities
    )
    return _union(df.select(F.lit(name).alias("entity"), "*") for name, df in reports)


def _load_key_outcomes(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return integrity.get_key_outcomes(
        read_raw_table(spark, data_dir, entity.name), entity
    )


def flag_accepted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted cards that violate an advisory rule."""
    columns = (
        *CARDS.key,
        "expires_month",
        "expires_year",
        "cvv_len",
        "credit_limit_amount",
    )
    return rule_reports.find_advisory_warnings(
        read_raw_table(spark, data_dir, "cards"), CARDS, columns
    )


def flag_accepted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted users that violate an advisory rule."""
    columns = (
        "user_id",
        "age_current",
        "fico_score",
        "latitude",
        "longitude",
        "zipcode",
    )
    return rule_reports.find_advisory_warnings(
        read_raw_table(spark, data_dir, "users"), USERS, columns
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each rule across both accepted and quarantined rows."""
    return _report_per_entity(
        spark,
        data_dir,
        ENTITIES.values(),
        lambda raw, entity: failure_counts(entity.prepare(raw), entity.rules),
    )


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and user records dropped by deduplication."""
    return _report_per_entity(
        spark, data_dir, (CARDS, USERS), rule_reports.dropped_duplicates
    )


def review_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return a deterministic sample of accepted and rejected transactions from each batch."""
    return rule_reports.sample_for_review(
        read_raw_table(spark, data_dir, "transactions"), size
    )


def batch_quality_gate(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Publish the transaction batches whose reject rate is at most ``threshold``."""
    folder = Lake.scratch(spark, "gate").published("transactions")
    return gate.publish_passing_batches(
        read_raw_table(spark, data_dir, "transactions"), folder, threshold
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the three raw tables."""
    return _union(
        profiles.profile_columns(read_raw_table(spark, data_dir, entity)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for entity, table in RAW_TABLES.items()
    )


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of the raw time, date and currency columns."""
    return _union(
        profiles.profile_formats(read_raw_table(spark, data_dir, entity), columns)
        for entity, columns in FORMATTED_COLUMNS.items()
    )


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrecognized raw labels that the category rules map to a default."""
    return _union(
        profiles.find_unmapped_labels(read_raw_table(spark, data_dir, entity))
        for entity in RAW_TABLES
    )


def lossy_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted transactions whose amount or time may have been misparsed."""
    return profiles.find_lossy_parses(read_raw_table(spark, data_dir, "transactions"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and cards that are referenced by accepted rows but are quarantined or missing."""
    return integrity.find_orphan_references(
        accepted_transactions(spark, data_dir),
        _load_key_outcomes(spark, data_dir, CARDS),
        _load_key_outcomes(spark, data_dir, USERS),
    )


def card_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose declared card count differs from their accepted card count."""
    return integrity.find_card_count_mismatches(
        accepted_users(spark, data_dir), _load_key_outcomes(spark, data_dir, CARDS)
    )


def transactions_outside_card_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dated before their card was opened or after it expired."""
    return integrity.find_outside_card_validity(
        accepted_transactions(spark, data_dir),
        accepted_cards(spark, data_dir),
        read_transaction_keys(spark, data_dir),
    )


def card_number_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted cards with an invalid or shared card number."""
    return integrity.find_suspect_card_numbers(accepted_cards(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount is a high outlier for their merchant category."""
    return monitors.find_amount_outliers(accepted_transactions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival lag of each batch's transactions."""
    return monitors.compute_arrival_lags(accepted_transactions(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each batch's value distributions relative to the previous batch."""
    return monitors.compute_batch_drift(accepted_transactions(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users that are likely duplicate records of the same person."""
    return identities.find_similar_users(accepted_users(spark, data_dir))


def link_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users linked by identity, address or card number."""
    return identities.link_users(
        accepted_users(spark, data_dir), accepted_cards(spark, data_dir)
    )


def approx_batch_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of users, cards and merchants using stored sketches."""
    folder = Lake.scratch(spark, "sketches").state("distinct_sketches")
    sketches.store_distinct_sketches(
        read_raw_table(spark, data_dir, "transactions"), folder
    )
    return sketches.estimate_cumulative_distincts(spark, folder)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 amounts per merchant category and channel."""
    return sketches.estimate_amount_quantiles(
        accepted_transactions(spark, data_dir),
        ["mcc", "use_chip"],
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users, merchants and categories that account for roughly 1% or more of the raw transactions."""
    return sketches.find_heavy_hitters(
        read_raw_table(spark, data_dir, "transactions"),
        ["user_no", "merchant_name", "mcc"],
    )
