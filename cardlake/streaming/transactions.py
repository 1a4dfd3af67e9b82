"""Streaming jobs that standardize, deduplicate and aggregate transactions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions.numbers import sum_money
from cardlake.functions.text import NO_ERROR
from cardlake.functions.times import format_year_month
from cardlake.inputs import LINEAGE_COLUMNS
from cardlake.operators.dedup import latest_per_key
from cardlake.operators.timeline import on_days
from cardlake.plans import TRANSACTIONS
from cardlake.plans.transactions import DEDUP_KEY
from cardlake.session import cached, run_concurrently, create_empty_df, setting
from cardlake.sinks.dated import overwrite_partitions
from cardlake.sinks.table import GRACE_PERIOD_SECONDS, JournaledTable
from cardlake.standardize.outputs import split_records
from cardlake.storage import list_partition_values
from cardlake.streaming.base import (
    RAW_TRANSACTIONS_SCHEMA,
    read_micro_batches,
    write_micro_batch,
)
from cardlake.streaming.evolving import RecordStream, normalize_rejects

# Maximum number of incoming key hashes to broadcast when pre-filtering existing rows for possible duplicates.
MAX_BROADCAST_KEYS = 2_000_000


def _epoch_day_to_timestamp(day: int) -> Column:
    return F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")


class TransactionsJob(RecordStream):
    entity = TRANSACTIONS
    source_schema = RAW_TRANSACTIONS_SCHEMA

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self.source_schema)


class StandardizeStream(TransactionsJob):
    """Writes accepted rows, rejected rows and counts per ``ingest_date`` as raw files arrive."""

    name = "transactions_stream"

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with split_records(batch_df, TRANSACTIONS, LINEAGE_COLUMNS) as (
            accepted_df,
            rejected_df,
        ):
            self._write(accepted_df, rejected_df, batch_id)

    def store_parts(self, parts: Sequence[DataFrame], batch_id: int) -> None:
        accepted_df = reduce(
            DataFrame.union,
            (TRANSACTIONS.accepted(part, LINEAGE_COLUMNS) for part in parts),
        )
        self._write(accepted_df, normalize_rejects(TRANSACTIONS, parts), batch_id)

    def _write(
        self, accepted_df: DataFrame, rejected_df: DataFrame, batch_id: int
    ) -> None:
        written_accepted_df, written_rejected_df = run_concurrently(
            self.spark,
            lambda: write_micro_batch(
                accepted_df, self.lake.accepted(self.name), batch_id
            ),
            lambda: write_micro_batch(
                rejected_df, self.lake.quarantine(self.name), batch_id
            ),
        )
        outcomes_df = written_accepted_df.select(
            "ingest_date", F.lit(True).alias("accepted")
        ).union(written_rejected_df.select("ingest_date", F.lit(False)))
        counts_df = outcomes_df.groupBy("ingest_date").agg(
            F.count("*").alias("total"), F.count_if("accepted").alias("good")
        )
        write_micro_batch(
            counts_df.withColumn("bad", F.col("total") - F.col("good")),
            self.lake.summary(self.name),
            batch_id,
        )

    def result(self) -> DataFrame:
        return read_micro_batches(
            self.spark,
            self.lake.accepted(self.name),
            TRANSACTIONS.accepted(self._no_rows(), LINEAGE_COLUMNS).schema,
        )

    def counts(self) -> DataFrame:
        """Return the cumulative ``total``, ``good`` and ``bad`` row counts per ``ingest_date``."""
        summary_df = read_micro_batches(
            self.spark,
            self.lake.summary(self.name),
            "ingest_date date, total long, good long, bad long",
        )
        return summary_df.groupBy("ingest_date").agg(
            *[F.sum(name).alias(name) for name in ("total", "good", "bad")]
        )


class AcceptedTableStream(TransactionsJob):
    """Appends accepted rows to a table whose small files can be compacted without interrupting readers."""

    name = "accepted_transactions"

    @cached_property
    def table(self) -> JournaledTable:
        return JournaledTable(self.spark, self.lake.published(self.name))

    def transform(self, source_df: DataFrame) -> DataFrame:
        return TRANSACTIONS.accepted(source_df, LINEAGE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.mark != batch_id:
            partition = F.concat_ws(
                "_", F.col("ingest_date").cast("string"), F.lit(batch_id)
            )
            self.table.replace(batch_df, partition, only=(), mark=batch_id)

    def compact(
        self, target_rows: int = 1_000_000, grace_seconds: float = GRACE_PERIOD_SECONDS
    ) -> tuple[int, int]:
        """Compact each date's files, expire the superseded ones, and return the file counts before and after."""
        file_counts = self.table.compact(F.col("ingest_date"), target_rows)
        self.table.expire(grace_seconds)
        return file_counts

    def result(self) -> DataFrame:
        return self.table.read(default_schema=self.transform(self._no_rows()).schema)


class DedupeStream(TransactionsJob):
    """Appends each transaction exactly once, no matter how late a duplicate arrives.

    The output table serves as the deduplication state. Duplicates share a transaction time, so a micro-batch is
    compared only with the days it covers; files are sorted by time, so those of other days are skipped. A state store
    would have to retain every transaction indefinitely, and would shuffle all copies of a transaction to one task
    without partial aggregation.
    """

    name = "distinct_transactions"

    def transform(self, source_df: DataFrame) -> DataFrame:
        return TRANSACTIONS.accepted(source_df).select(*DEDUP_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        month = format_year_month(F.col("transaction_datetime"))
        with cached(batch_df.distinct().withColumn("month", month)) as incoming_df:
            new_df = self._not_seen_before(incoming_df, batch_id).withColumn(
                "increment", F.lit(batch_id)
            )
            sorted_df = new_df.hint("rebalance", "month").sortWithinPartitions(
                "month", "increment", "transaction_datetime"
            )
            overwrite_partitions(
                sorted_df, self.lake.published(self.name), ["month", "increment"]
            )

    def _not_seen_before(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the incoming rows that no earlier micro-batch has written.

        Output from an interrupted attempt at this batch is ignored, because it is about to be overwritten.
        """
        output_path = self.lake.published(self.name)
        event_time, months = F.col("transaction_datetime"), set(
            list_partition_values(self.spark, output_path, "month")
        )
        daily_counts_df = incoming_df.groupBy(
            "month", F.unix_date(event_time.cast("date")).alias("day")
        ).count()
        candidate_days = (
            [row for row in daily_counts_df.collect() if row.month in months]
            if months
            else []
        )
        if not candidate_days:
            return incoming_df
        months = {row.month for row in candidate_days}
        reader = self.spark.read.schema(incoming_df.drop("month").schema).option(
            "basePath", output_path
        )
        existing_df = reader.parquet(
            *[f"{output_path}/month={month}" for month in months]
        )
        day_filter = on_days(
            event_time, (row.day for row in candidate_days), _epoch_day_to_timestamp
        )
        existing_df = existing_df.where(
            day_filter & (F.col("increment") < batch_id)
        ).select(*DEDUP_KEY)
        if sum(row["count"] for row in candidate_days) <= MAX_BROADCAST_KEYS:
            keys_df = incoming_df.where(F.col("month").isin(*months)).select(
                F.xxhash64(*DEDUP_KEY).alias("key")
            )
            existing_df = existing_df.join(
                F.broadcast(keys_df),
                F.xxhash64(*DEDUP_KEY) == F.col("key"),
                "left_semi",
            )
        return incoming_df.join(existing_df, list(DEDUP_KEY), "left_anti")

    def result(self) -> DataFrame:
        return read_micro_batches(
            self.spark,
            self.lake.published(self.name),
            self.transform(self._no_rows()).schema,
        )


class HourlyTotalsStream(TransactionsJob):
    """Maintains volume, fraud and error totals per hour and channel; late rows update their event-time hour.

    Running totals are held in Spark's state store, at most four rows per hour, and each micro-batch upserts those that
    changed. The schema-evolution mode (``follow``) has no such state, so a job cannot switch between the two modes.
    """

    name = "hourly_totals"
    output_mode = "update"
    key = ("hour_start", "use_chip")
    state_partitions = 4

    @cached_property
    def table(self) -> JournaledTable:
        return JournaledTable(self.spark, self.lake.published(self.name))

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with few state partitions: the state stays small, and each one writes a file per batch."""
        if self.table.mark is not None:
            raise ValueError(
                "These totals were begun by following files of any schema, and must go on that way."
            )
        with setting(
            source_df.sparkSession,
            "spark.sql.shuffle.partitions",
            str(self.state_partitions),
        ):
            return super().start(source_df, trigger_interval)

    def follow(
        self,
        source_dir: str,
        files_per_increment: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        if self.table.partitions and self.table.mark is None:
            raise ValueError(
                "These totals were begun on files of a fixed schema, and must go on that way."
            )
        return super().follow(source_dir, files_per_increment, trigger_interval)

    def transform(self, source_df: DataFrame) -> DataFrame:
        hour_start = F.make_timestamp_ntz(
            "txn_year", "txn_month", "txn_day", "hour", F.lit(0), F.lit(0)
        )
        return (
            TRANSACTIONS.accepted(source_df)
            .groupBy(hour_start.alias("hour_start"), "use_chip")
            .agg(
                F.count("*").alias("transaction_count"),
                sum_money(F.col("amount")).alias("net_amount"),
                F.count_if("is_fraud").alias("fraud_count"),
                F.count_if(F.col("errors") != NO_ERROR).alias("error_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Transaction counts only increase, so the row with the highest count is the latest version.
        self.table.merge(
            batch_df,
            format_year_month(F.col("hour_start")),
            lambda totals_df: latest_per_key(
                totals_df, self.key, ["transaction_count"], ()
            ),
        )
        self.table.expire()

    def store_parts(self, parts: Sequence[DataFrame], batch_id: int) -> None:
        """Add each part's totals to the stored totals, recording the batch ID in the same commit."""

        def sum_by_key(totals_df: DataFrame) -> DataFrame:
            measures = (
                field for field in totals_df.schema if field.name not in self.key
            )
            return totals_df.groupBy(*self.key).agg(
                *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures)
            )

        if self.table.mark != batch_id:
            totals_df = reduce(DataFrame.union, map(self.transform, parts))
            self.table.merge(
                totals_df,
                format_year_month(F.col("hour_start")),
                sum_by_key,
                mark=batch_id,
            )
            self.table.expire()

    def result(self) -> DataFrame:
        return self.table.read(default_schema=self.transform(self._no_rows()).schema)
