"""Spark session utilities."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# Bounds on the input size per task. The minimum avoids creating tiny tasks just to use every core.
MAX_BYTES_PER_TASK = 128 * 2**20
MIN_BYTES_PER_TASK = 2**19

_UNKNOWN_BYTES = 2**63 - 1
_CACHED_PARTITIONING_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# For each currently overridden config key: its original value, followed by the active overrides.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[tuple[str | None, object]]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    return create_local_df(spark, [], schema)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Overrides may be nested and may overlap across threads."""
    override = (value, object())
    with _CONF_OVERRIDES_LOCK:
        overrides = _CONF_OVERRIDES.setdefault(
            (spark, key), [(spark.conf.get(key, None), None)]
        )
        overrides.append(override)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            overrides.remove(override)
            if overrides[-1][0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, overrides[-1][0])
            if len(overrides) == 1:
                del _CONF_OVERRIDES[spark, key]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Partitions lost with an executor are recomputed.

    Lets AQE coalesce the cached plan's partitions. By default a cached shuffle keeps all its partitions,
    however small, and each becomes an output file.
    """
    with setting(df.sparkSession, _CACHED_PARTITIONING_CONF, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the sources of ``df``, or ``None`` if any is unknown. Triggers no job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_BYTES else None


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a suitable task count for ``size_bytes`` of data, for cases where Spark cannot infer the size."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    return max(math.ceil(size_bytes / MAX_BYTES_PER_TASK), usable_cores, 1)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
