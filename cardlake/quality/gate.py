"""Quality gate that blocks publishing of transaction batches whose reject rate is too high."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.rules import outcome_counts
from cardlake.plans import TRANSACTIONS
from cardlake.session import create_local_df
from cardlake.sinks.dated import truncate_dates, read_partitioned, overwrite_partitions
from cardlake.storage import list_partition_values

_GATE_RESULT_SCHEMA = "ingest_date date, total long, bad long, reject_rate double, top_code string, published boolean"


class GateResult(NamedTuple):
    """Gate result for one batch. ``top_code`` is the most frequently violated rule, with ties broken alphabetically."""

    ingest_date: date
    total: int
    bad: int
    reject_rate: float
    top_code: str | None
    published: bool


def evaluate_batches(raw: DataFrame, threshold: float | Fraction) -> list[GateResult]:
    """Return one result per batch. Rates are compared as exact fractions, so a rate of exactly 5% passes 0.05."""
    max_rate = Fraction(str(threshold))
    failure_aggs = {
        rule.code: F.count_if(rule.fails).alias(rule.code)
        for rule in TRANSACTIONS.rules
    }
    counts = (
        TRANSACTIONS.clean(raw)
        .groupBy("ingest_date")
        .agg(*outcome_counts(TRANSACTIONS.rules), *failure_aggs.values())
    )
    results = []
    for batch in counts.collect():
        rate = Fraction(batch.bad, batch.total)
        top_code = (
            max(sorted(failure_aggs), key=batch.asDict().get) if batch.bad else None
        )
        results.append(
            GateResult(
                batch.ingest_date,
                batch.total,
                batch.bad,
                float(rate),
                top_code,
                rate <= max_rate,
            )
        )
    return results


def publish_passing_batches(
    raw: DataFrame, output_dir: str, threshold: float | Fraction = 0.05
) -> DataFrame:
    """Publish the accepted rows of each batch whose reject rate is at most ``threshold``, and report on every batch.

    If a previously published batch now fails, its partition is truncated. ``published_rows`` is counted by reading
    ``output_dir`` back after the write.
    """
    spark = raw.sparkSession
    results = evaluate_batches(raw, threshold)
    passing_dates = [result.ingest_date for result in results if result.published]
    accepted = TRANSACTIONS.accepted(
        raw.where(F.col("ingest_date").isin(passing_dates)), keep=["ingest_date"]
    )

    empty_dates = {
        str(r.ingest_date) for r in results if not r.published or r.bad == r.total
    }
    stale_dates = [
        day
        for day in list_partition_values(spark, output_dir, "ingest_date")
        if day in empty_dates
    ]
    truncate_dates(
        spark,
        output_dir,
        "ingest_date",
        stale_dates,
        accepted.drop("ingest_date").schema,
    )
    overwrite_partitions(accepted, output_dir, ["ingest_date"])

    stored = read_partitioned(spark, output_dir, accepted.schema)
    published_counts = stored.groupBy("ingest_date").agg(
        F.count("*").alias("published_rows")
    )
    report = create_local_df(spark, results, _GATE_RESULT_SCHEMA)
    return report.join(published_counts, "ingest_date", "left").fillna(
        0, "published_rows"
    )
