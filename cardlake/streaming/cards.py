"""Validate incoming card files and upsert the latest record for each card."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.dedup import latest_per_key
from cardlake.plans import CARDS
from cardlake.session import cached, run_concurrently, create_empty_df, create_local_df
from cardlake.sinks.table import MergeOnReadTable
from cardlake.sources.csv_files import explode_records, match_headers, split_files
from cardlake.sources.files import list_files
from cardlake.streaming.base import (
    CARD_UPDATES_SCHEMA,
    DELIVERED_FILES_SCHEMA,
    INGEST_DATE_PATTERN,
    StreamJob,
    read_micro_batches,
    write_micro_batch,
)
from cardlake.streaming.evolving import RecordStream, normalize_rejects

# Maps each count column to the kinds of files or records it includes.
_KINDS_BY_COUNT_COLUMN = {
    "file_count": ("refused", "read"),
    "refused_files": ("refused",),
    "total": ("good", "bad"),
    "good": ("good",),
    "bad": ("bad",),
}
_COUNTS_SCHEMA = ", ".join(
    ["ingest_date date", *[f"{name} long" for name in _KINDS_BY_COUNT_COLUMN]]
)


def _count_by_ingest_date(**dfs_by_kind: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select("ingest_date", F.lit(kind).alias("kind"))
        for kind, df in dfs_by_kind.items()
    )
    count_exprs = [
        F.count_if(F.col("kind").isin(*kinds)).alias(name)
        for name, kinds in _KINDS_BY_COUNT_COLUMN.items()
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy("ingest_date").agg(*count_exprs)


class CardFilesStream(StreamJob):
    """Splits the records of each incoming CSV file into valid and invalid, and counts them per ingest date.

    A file missing either key column is rejected and only counted. Records are not deduplicated.
    """

    name = "card_files_stream"
    source_schema = DELIVERED_FILES_SCHEMA

    def transform(self, source_df: DataFrame) -> DataFrame:
        return match_headers(
            split_files(source_df.select("file_id", "ingest_date", "content")),
            CARDS.fields,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files_df:
            rejected_files_df = files_df.where("refused")
            valid_files_df = files_df.where(~F.col("refused")).drop("refused")
            records_df = CARDS.clean(explode_records(valid_files_df, CARDS.fields))
            accepted_df = CARDS.good(
                records_df, ["file_id", "record_no", "ingest_date"]
            )
            valid_df, invalid_df = run_concurrently(
                self.spark,
                lambda: write_micro_batch(
                    accepted_df, self.lake.accepted(self.name), batch_id
                ),
                lambda: write_micro_batch(
                    CARDS.bad(records_df), self.lake.quarantine(self.name), batch_id
                ),
            )
            counts_df = _count_by_ingest_date(
                refused=rejected_files_df,
                read=valid_files_df,
                good=valid_df,
                bad=invalid_df,
            )
            write_micro_batch(counts_df, self.lake.summary(self.name), batch_id)

    def count_empty_files(self, directory: str) -> None:
        """Count the zero-byte files in a drop folder by listing it, since Spark's file source skips them.

        Each counts as rejected. The result overwrites the previous count, so this is safe to call at any time.
        """
        empty_uris = (
            uri
            for uri, path, size in list_files(self.spark, directory)
            if not size and not re.search("/[._]", path)
        )
        counts_by_date = Counter(
            match[1]
            for uri in empty_uris
            if (match := re.search(INGEST_DATE_PATTERN, uri))
        )
        count_rows = [
            (date.fromisoformat(day), num_files, num_files, 0, 0, 0)
            for day, num_files in counts_by_date.items()
        ]
        write_micro_batch(
            create_local_df(self.spark, count_rows, _COUNTS_SCHEMA),
            self.lake.summary(self.name),
            -1,
        )

    def result(self) -> DataFrame:
        counts_df = read_micro_batches(
            self.spark, self.lake.summary(self.name), _COUNTS_SCHEMA
        )
        return counts_df.groupBy("ingest_date").agg(
            *[F.sum(name).alias(name) for name in _KINDS_BY_COUNT_COLUMN]
        )


class CardUpsertsStream(RecordStream):
    """Maintains a table of the latest valid record for each card, regardless of arrival order.

    Records are ranked by latest ingest date, then latest opening month, then lowest ``src_row``. Stored and new records
    are ranked together, so neither a late record nor a replay can overwrite a higher-ranked one. Each micro-batch
    writes only its own deduplicated records.
    """

    name = "latest_cards"
    entity = CARDS
    source_schema = CARD_UPDATES_SCHEMA

    @cached_property
    def table(self) -> MergeOnReadTable:
        def deduplicate(df: DataFrame) -> DataFrame:
            return latest_per_key(
                df, CARDS.key, ["ingest_date", "created_at"], ["src_row"]
            )

        return MergeOnReadTable(self.spark, self.lake.published(self.name), deduplicate)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df

    @staticmethod
    def _valid(updates_df: DataFrame) -> DataFrame:
        return CARDS.good(CARDS.clean(updates_df), ["ingest_date", "src_row"]).select(
            *CARDS.columns, "ingest_date", "src_row"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._write(self._valid(batch_df), CARDS.bad(CARDS.clean(batch_df)), batch_id)

    def store_parts(self, raw_dfs: Sequence[DataFrame], batch_id: int) -> None:
        self._write(
            reduce(DataFrame.union, map(self._valid, raw_dfs)),
            normalize_rejects(CARDS, raw_dfs),
            batch_id,
        )

    def _write(
        self, valid_df: DataFrame, rejected_df: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: write_micro_batch(
                rejected_df, self.lake.quarantine(self.name), batch_id
            ),
            lambda: self.table.add(valid_df),
        )

    def result(self) -> DataFrame:
        return self.table.read(
            default_schema=self._valid(
                create_empty_df(self.spark, self.source_schema)
            ).schema
        )
