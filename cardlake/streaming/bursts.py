"""Detect bursts of rapid transactions on a single card."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import epoch_minute
from cardlake.functions.numbers import sum_money
from cardlake.functions.times import MINUTES_PER_DAY
from cardlake.lake import Lake
from cardlake.operators.timeline import merge_intervals, on_days
from cardlake.plans import TRANSACTIONS
from cardlake.plans.cards import CARD_KEY
from cardlake.session import cached
from cardlake.sinks.table import MergeOnReadTable
from cardlake.streaming.transactions import TransactionsJob

BURSTS_SCHEMA = (
    "user_id long, card_id long, first_at timestamp_ntz, last_at timestamp_ntz, "
    "transaction_count long, net_amount decimal(28,2), fraud_count long"
)
_CARD_DAY_KEY = [*CARD_KEY, "day"]
_WINDOW_GROWTH_FACTOR = 8


def _build_session_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("transaction_count").alias("transaction_count"),
        sum_money(F.col("net_amount")).alias("net_amount"),
        F.sum("fraud_count").alias("fraud_count"),
    ]


def _drop_contained_sessions(sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop sessions contained in a larger one. Sessions only grow, so these are superseded versions."""
    window = Window.partitionBy(*keys).orderBy("first_at", F.desc("transaction_count"))
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = F.coalesce(F.col("first_at") > max_previous_end, F.lit(True))
    return sessions_df.withColumn("is_new", is_new).where("is_new").drop("is_new")


class BurstsStream(TransactionsJob):
    """Maintains a table of card sessions with at least ``fewest_rows`` transactions, at most ``gap_minutes`` apart.

    An arbitrarily late row can extend or merge sessions, so all sessions are stored, split at midnight. The split
    limits each window partition to one card and day. A micro-batch appends its session fragments, reads back the
    affected card-days, and appends the bursts it created or extended; nothing else is rewritten. The few fragments
    near midnight are stored separately, and overnight sessions are merged from those alone.
    """

    name = "card_bursts"

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        gap_minutes: int = 10,
        fewest_rows: int = 4,
    ):
        super().__init__(spark, lake)
        self.gap_minutes = gap_minutes
        self.fewest_rows = fewest_rows
        self.sessions = MergeOnReadTable(
            spark,
            lake.state("sessions"),
            lambda df: self._merged(df, _CARD_DAY_KEY),
            "day",
        )
        self.overnight = MergeOnReadTable(
            spark,
            lake.state("overnight_sessions"),
            lambda df: _drop_contained_sessions(df, _CARD_DAY_KEY),
            "day",
        )
        self.bursts = MergeOnReadTable(
            spark,
            lake.published(self.name),
            lambda df: _drop_contained_sessions(df, CARD_KEY),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return TRANSACTIONS.accepted(source).select(
            *CARD_KEY, "transaction_datetime", "amount", "is_fraud"
        )

    def store(self, increment: DataFrame, number: int) -> None:
        with cached(self._minutes(increment)) as per_minute_df:
            # Commit the batch ID together with the rows so that a replay does not double-count them.
            if self.sessions.mark != number:
                self.sessions.add(per_minute_df, mark=number)
            affected_keys_df = per_minute_df.select(*_CARD_DAY_KEY).distinct()
            affected_days = [
                day for (day,) in per_minute_df.select("day").distinct().collect()
            ]
            day_filter = on_days(F.col("day"), affected_days)
            sessions_df = self.sessions.read(
                lambda df: df.where(day_filter).join(
                    affected_keys_df, _CARD_DAY_KEY, "left_semi"
                )
            )
            with cached(
                sessions_df.where(self._is_burst() | self._near_midnight())
            ) as changed_df:
                self.overnight.add(changed_df.where(self._near_midnight()))
                self._add_bursts(changed_df, affected_days)

    def result(self) -> DataFrame:
        return self.bursts.read(default_schema=BURSTS_SCHEMA)

    def _is_burst(self) -> Column:
        return F.col("transaction_count") >= self.fewest_rows

    def _near_midnight(self) -> Column:
        day_start = F.col("day") * MINUTES_PER_DAY
        starts_near_midnight = F.col("first_minute") - day_start < self.gap_minutes
        return starts_near_midnight | (
            F.col("last_minute") + self.gap_minutes >= day_start + MINUTES_PER_DAY
        )

    def _merged(self, pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
        return merge_intervals(
            pieces, keys, self.gap_minutes, _build_session_aggregates()
        )

    @staticmethod
    def _minutes(transactions_df: DataFrame) -> DataFrame:
        per_minute_df = transactions_df.groupBy(
            *CARD_KEY, F.col("transaction_datetime").alias("first_at")
        ).agg(
            F.count("*").alias("transaction_count"),
            sum_money(F.col("amount")).alias("net_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        minute = epoch_minute(F.col("first_at"))
        interval_columns = {
            "last_at": F.col("first_at"),
            "first_minute": minute,
            "last_minute": minute,
        }
        return per_minute_df.withColumns(
            interval_columns | {"day": F.floor(minute / MINUTES_PER_DAY)}
        )

    def _add_bursts(
        self, changed_df: DataFrame, affected_days: Sequence[int], radius_days: int = 1
    ) -> None:
        """Merge overnight sessions and append the new or extended bursts.

        Only fragments within ``radius_days`` of the affected days are read; the radius grows if a session is that long.
        A card has at most two fragments near midnight per day, so the merge needs no further partitioning. A session
        truncated at the edge of the range is contained in its complete version, so it is dropped on read.
        """
        card_key = list(CARD_KEY)
        nearby_days = {
            day + offset
            for day in affected_days
            for offset in range(-radius_days, radius_days + 1)
        }
        earliest_change_df = (
            changed_df.where(self._near_midnight())
            .groupBy(*card_key)
            .agg(F.min("first_minute").alias("since"))
        )
        day_filter = on_days(F.col("day"), nearby_days)
        fragments_df = self.overnight.read(
            lambda df: df.where(day_filter).join(
                earliest_change_df, card_key, "left_semi"
            )
        )
        merged_df = (
            self._merged(fragments_df, card_key)
            .join(earliest_change_df, card_key)
            .where(F.col("last_minute") >= F.col("since"))
        )
        with cached(merged_df.drop("since")) as overnight_df:
            span_minutes = (
                F.col("last_minute") - F.col("first_minute") + self.gap_minutes
            )
            if not overnight_df.where(
                span_minutes >= radius_days * MINUTES_PER_DAY
            ).isEmpty():
                self._add_bursts(
                    changed_df, affected_days, _WINDOW_GROWTH_FACTOR * radius_days
                )
                return
            sessions_df = overnight_df.unionByName(
                changed_df.where(~self._near_midnight()).drop("day")
            )
            self.bursts.add(
                sessions_df.where(self._is_burst()).drop("first_minute", "last_minute")
            )
