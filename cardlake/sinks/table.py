"""Mutable Parquet tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import math
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.session import (
    cached,
    run_concurrently,
    create_empty_df,
    estimate_size_bytes,
)
from cardlake.storage import (
    Journal,
    discard,
    list_names,
    open_files,
    list_partition_values,
)

# How long a superseded table version is retained for in-flight readers.
GRACE_PERIOD_SECONDS = 6 * 3600
MIN_LAYERS_TO_COMPACT = 4
# Data folders written by this process, and when each folder or partition was first seen to be unreferenced.
_WRITTEN_PATHS: set[str] = set()
_UNREFERENCED_SINCE: dict[str, float] = {}


def _needs_compaction(row_counts: Collection[int], target_rows: int) -> bool:
    return max(row_counts) > target_rows or len(row_counts) > math.ceil(
        2 * sum(row_counts) / target_rows
    )


class JournaledTable:
    """A partitioned table with a journal (commit log) that records which folders make up the current version.

    An update writes the changed partitions to new folders and then appends one journal entry. Until that entry
    exists, readers and restarted jobs see the previous version. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/journal")

    def _state(self) -> dict[str, Any]:
        return self._journal.latest() or {
            "partitions": {},
            "schema": None,
            "mark": None,
        }

    @property
    def mark(self) -> Any:
        """The progress marker committed atomically with the latest update."""
        return self._state()["mark"]

    @property
    def partitions(self) -> list[str]:
        return sorted(self._state()["partitions"])

    def read(
        self,
        partitions: Collection[str] | None = None,
        default_schema: str | StructType | None = None,
    ) -> DataFrame:
        """Read the table, or only the given partitions. ``default_schema`` is required before the first commit."""
        state = self._state()
        if state["schema"] is None and default_schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}.")
        schema = (
            StructType.fromJson(state["schema"]) if state["schema"] else default_schema
        )
        paths = [
            f"{self.folder}/data/{write_id}/part={name}"
            for name, write_id in state["partitions"].items()
            if partitions is None or name in partitions
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def replace(
        self,
        df: DataFrame,
        partition_expr: Column,
        only: Collection[str] | None = None,
        mark: Any = None,
        layout_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite the partitions listed in ``only``, or the whole table, with ``df``.

        ``partition_expr`` must give each row a short, path-safe partition name. The rebalance hint evens out file
        sizes by coalescing small partitions and splitting large ones across tasks. If given, ``layout_fn`` is
        applied instead of the rebalance.
        """
        partitioned_df = df.withColumn("part", partition_expr.cast("string"))
        new_partitions = self._write(
            layout_fn(partitioned_df)
            if layout_fn
            else partitioned_df.hint("rebalance", "part")
        )
        self._commit(new_partitions, only, df.schema, mark)

    def _write(self, partitioned_df: DataFrame, **options: int) -> dict[str, str]:
        """Write the rows to a new data folder and return a mapping from each ``part`` value to the write ID."""
        write_id = uuid.uuid4().hex
        data_path = f"{self.folder}/data/{write_id}"
        _WRITTEN_PATHS.add(data_path)
        with open_files(partitioned_df.sparkSession):
            partitioned_df.write.options(**options).partitionBy("part").parquet(
                data_path
            )
        return dict.fromkeys(
            list_partition_values(self.spark, data_path, "part"), write_id
        )

    def _commit(
        self,
        new_partitions: dict[str, str],
        only: Collection[str] | None,
        schema: StructType,
        mark: Any,
    ) -> None:
        current = {} if only is None else self._state()["partitions"]
        partitions = {
            name: write_id for name, write_id in current.items() if name not in only
        } | new_partitions
        self._journal.append(
            {"partitions": partitions, "schema": schema.jsonValue(), "mark": mark}
        )

    def merge(
        self,
        changes: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        mark: Any = None,
    ) -> None:
        """Apply ``merge_fn`` to the union of the stored rows and ``changes``, and commit the result.

        Only affected partitions are read and rewritten, so ``merge_fn`` must not move a row out of them.
        """
        if not self._state()["partitions"]:
            self.replace(merge_fn(changes), partition_expr, mark=mark)
            return
        with cached(changes):
            affected = {
                name
                for (name,) in changes.select(partition_expr.cast("string"))
                .distinct()
                .collect()
            }
            self.replace(
                merge_fn(self.read(affected).unionByName(changes)),
                partition_expr,
                affected,
                mark,
            )

    def compact(
        self, group_expr: Column, target_rows: int = 1_000_000
    ) -> tuple[int, int]:
        """Compact small files within each ``group_expr`` group, and return the table's file count before and after.

        A partition must not span multiple groups. A group is skipped if no file exceeds ``target_rows`` and its files
        are at least half full on average. The rows and progress marker are unchanged, and the rewrite needs no shuffle.
        """
        if not self.partitions:
            return 0, 0
        partition_name = F.regexp_extract(
            F.col("_metadata.file_path"), r"/part=([^/]+)/[^/]+\z", 1
        )
        file_stats = (
            self.read()
            .groupBy(
                group_expr.cast("string"), partition_name, F.col("_metadata.file_path")
            )
            .count()
            .collect()
        )
        row_counts = defaultdict(list)
        group_partitions = defaultdict(set)
        for key, partition, _, row_count in file_stats:
            row_counts[key].append(row_count)
            group_partitions[key].add(partition)
        to_compact = {
            key: self.read(group_partitions[key])
            for key, counts in row_counts.items()
            if _needs_compaction(counts, target_rows)
        }

        def rewrite_group(key: str) -> dict[str, str]:
            # Each task writes at most one underfilled file, so this task count keeps files half full on average.
            df = to_compact[key].coalesce(max(sum(row_counts[key]) // target_rows, 1))
            return self._write(
                df.withColumn("part", F.lit(f"{key}-0")), maxRecordsPerFile=target_rows
            )

        if to_compact:
            results = run_concurrently(
                self.spark, *(partial(rewrite_group, key) for key in to_compact)
            )
            new_partitions = {
                partition: write_id
                for result in results
                for partition, write_id in result.items()
            }
            self._commit(
                new_partitions,
                set().union(*(group_partitions[key] for key in to_compact)),
                self.read().schema,
                self.mark,
            )
        return len(file_stats), len(self.read().inputFiles())

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. A retention job may delete them once no reader uses an older version."""
        active_partitions = defaultdict(set)
        superseded = []
        for name, write_id in self._state()["partitions"].items():
            active_partitions[write_id].add(name)
        for write_id in list_names(self.spark, f"{self.folder}/data"):
            folder = f"{self.folder}/data/{write_id}"
            if write_id in active_partitions:
                names = list_partition_values(self.spark, folder, "part")
                superseded += [
                    f"{folder}/part={name}"
                    for name in names
                    if name not in active_partitions[write_id]
                ]
            else:
                superseded.append(folder)
        return superseded

    def expire(self, grace_seconds: float = GRACE_PERIOD_SECONDS) -> None:
        """Delete superseded and orphaned folders written by this process, once unreferenced for ``grace_seconds``."""
        for folder in self.superseded_folders():
            is_owned = (
                folder in _WRITTEN_PATHS or folder.rpartition("/")[0] in _WRITTEN_PATHS
            )
            if (
                is_owned
                and _UNREFERENCED_SINCE.setdefault(folder, time.time()) + grace_seconds
                <= time.time()
            ):
                discard(self.spark, folder)
                del _UNREFERENCED_SINCE[folder]
                _WRITTEN_PATHS.discard(folder)


class MergeOnReadTable:
    """A table that stores each update as a delta layer, merged on read, so write cost scales with the update size.

    ``merge_fn`` must reduce any union of layers to its net rows, regardless of layer order. Newer layers are compacted
    once they reach half the size of the next older one, which keeps the layer count and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        order: str | None = None,
    ):
        self.stored = JournaledTable(spark, folder)
        self._resolve, self._order = merge_fn, order

    @property
    def mark(self) -> Any:
        return self.stored.mark

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        default_schema: str | StructType | None = None,
    ) -> DataFrame:
        """Return the merged rows.

        ``key_filter`` runs before the merge and must keep or drop all rows of a key together. Filtering on the
        ``order`` column enables data skipping.
        """
        df = self.stored.read(default_schema=default_schema)
        df = key_filter(df) if key_filter else df
        return self._resolve(df) if len(self.stored.partitions) > 1 else df

    def _commit(
        self, df: DataFrame, replaced_layers: Collection[str], mark: Any
    ) -> None:
        def sort_layer(partitioned_df: DataFrame) -> DataFrame:
            return (
                partitioned_df.sortWithinPartitions("part", self._order)
                if self._order
                else partitioned_df
            )

        layer_name = f"{int(max(self.stored.partitions, default=0)) + 1:010d}"
        self.stored.replace(
            self._resolve(df), F.lit(layer_name), replaced_layers, mark, sort_layer
        )

    def reset(self, df: DataFrame) -> None:
        self._commit(df, self.stored.partitions, None)

    def add(self, changes: DataFrame, mark: Any = None) -> None:
        self._commit(changes, (), mark)
        layers_to_compact, newer_bytes = [], 0
        for layer_name in reversed(self.stored.partitions):
            layer_bytes = estimate_size_bytes(self.stored.read([layer_name]))
            if layers_to_compact and layer_bytes > 2 * newer_bytes:
                break
            layers_to_compact = [*layers_to_compact, layer_name]
            newer_bytes = newer_bytes + layer_bytes
        if len(layers_to_compact) >= MIN_LAYERS_TO_COMPACT:
            self._commit(self.stored.read(layers_to_compact), layers_to_compact, mark)
        self.stored.expire()
