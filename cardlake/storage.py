"""Directory listings, small JSON documents and work tables on any file system that Spark can access."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardlake.session import MAX_CONCURRENT_ACTIONS, setting

WORK_DIR_CONFIG_KEY = "spark.checkpoint.dir"
LISTING_BATCH_SIZE = 2000
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_FILE_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Enough for more than a month of daily partitions.
MAX_FILE_WRITERS = 40
# Number of partitioned writes in progress, keyed by whether they are sort-based.
_ACTIVE_WRITES: Counter[bool] = Counter()
_ACTIVE_WRITES_CONDITION = threading.Condition()
_TABLES_TO_RELEASE: ContextVar[list | None] = ContextVar(
    "work tables to release", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which refers to the same location on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def to_java_string_array(spark: SparkSession, paths: Sequence[str]):
    """Convert paths to a Java array, sending them in one Py4J call. Passing a Python list costs a call per element."""
    return spark._jvm.java.util.regex.Pattern.compile("\0").split("\0".join(paths))


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the URI and size of every file at or under ``path``.

    A JVM round trip costs more than listing a directory, so listings and file status lookups are batched.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist.")
    hadoop = spark._jvm.org.apache.hadoop
    commons = spark._jvm.org.apache.commons
    iterator_utils = commons.collections4.IteratorUtils
    status_class = hadoop.fs.FileStatus().getClass()
    invokers = commons.lang3.function.MethodInvokers
    getters = [
        invokers.asFunction(status_class.getMethod(name, None))
        for name in ("getPath", "isDirectory", "getLen")
    ]

    def list_entries(directories: Sequence[str]) -> list[tuple[str, ...]]:
        status_array = fs.listStatus(
            hadoop.util.StringUtils.stringToPath(
                to_java_string_array(spark, directories)
            )
        )
        statuses = iterator_utils.toList(iterator_utils.getIterator(status_array))
        values = (statuses.stream().map(getter).toList() for getter in getters)
        columns = (
            hadoop.util.StringUtils.join("\0", column).split("\0") for column in values
        )
        return list(zip(*columns, strict=True)) if len(status_array) else []

    pending_dirs = [hadoop_path.toString()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        while pending_dirs:
            batches = [
                pending_dirs[start : start + LISTING_BATCH_SIZE]
                for start in range(0, len(pending_dirs), LISTING_BATCH_SIZE)
            ]
            entries = [
                entry for batch in pool.map(list_entries, batches) for entry in batch
            ]
            pending_dirs = [uri for uri, is_dir, _ in entries if is_dir == "true"]
            yield from (
                (uri, int(size)) for uri, is_dir, size in entries if is_dir == "false"
            )


def create_and_resolve_dir(spark: SparkSession, directory: str) -> str:
    """Create the directory and return its URI with any mount points resolved."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def publish_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file to its final path, overwriting any existing version."""
    (fs, source), (_, target) = _get_fs_and_path(spark, temp_path), _get_fs_and_path(
        spark, path
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    fs.mkdirs(target.getParent())
    hadoop.FileUtil.rename(fs, source, target, options)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions under ``directory``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, directory)
        if name.startswith(prefix)
    ]


def write_bytes(
    spark: SparkSession, path: str, content: bytes, replace: bool = True
) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_document(
    spark: SparkSession,
    path: str,
    document: dict[str, Any] | None,
    replace: bool = True,
) -> None:
    """Write a JSON object on a single line. ``None`` writes an empty file, which is read back as missing."""
    write_bytes(
        spark,
        path,
        b"" if document is None else json.dumps(document).encode() + b"\n",
        replace,
    )


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read an object written by :func:`write_json_document`.

    Returns ``None`` if the file is missing, empty or truncated by an interrupted write.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()


class Journal:
    """An append-only log of numbered JSON files. The latest complete entry is the current state.

    Entries are immutable, so a failure during :meth:`append` leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory
        self._length: int | None = None

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _next_number(self) -> int:
        """Return the next unused version. The directory is listed once; later calls only probe for newer entries."""
        if self._length is None:
            stems = [
                name.removesuffix(".json")
                for name in list_names(self.spark, self.folder)
            ]
            self._length = max(
                (int(stem) + 1 for stem in stems if stem.isdigit()), default=0
            )
        while exists(self.spark, self._path(self._length)):
            self._length += 1
        return self._length

    def latest(self) -> dict[str, Any] | None:
        entries = (
            read_json_document(self.spark, self._path(version))
            for version in reversed(range(self._next_number()))
        )
        return next((entry for entry in entries if entry is not None), None)

    def append(self, entry: dict[str, Any]) -> None:
        write_json_document(
            self.spark, self._path(self._next_number()), entry, replace=False
        )


def make_unique_path(directory: str, label: str) -> str:
    """Return a unique path under ``directory``."""
    return f"{directory}/{label}-{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(WORK_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {WORK_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardlake-"))
        shared_dir = sc.getCheckpointDir()
    return make_unique_path(f"{shared_dir.rstrip('/')}/cardlake", label)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a :func:`work_folder` that is deleted when the enclosing :func:`releasing_work_tables`, if any, exits."""
    directory = work_folder(spark, label)
    if (tables_to_release := _TABLES_TO_RELEASE.get()) is not None:
        tables_to_release.append((spark, directory))
    return directory


def discard(spark: SparkSession, directory: str) -> None:
    """Recursively delete a uniquely named directory that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


@contextmanager
def open_files(spark: SparkSession, most: int = MAX_FILE_WRITERS) -> Iterator[None]:
    """Allow each task of a partitioned write in this block up to ``most`` concurrent file writers, to avoid a sort.

    A task that sees more partitions falls back to sorting its remaining rows; with 0, every task sorts. The setting is
    session-wide and must not be toggled during a write, so sort-based and concurrent writes are mutually exclusive.
    """
    is_sort_based = not most
    with _ACTIVE_WRITES_CONDITION:
        _ACTIVE_WRITES_CONDITION.wait_for(lambda: not _ACTIVE_WRITES[not is_sort_based])
        _ACTIVE_WRITES[is_sort_based] += 1
    try:
        with setting(spark, MAX_FILE_WRITERS_CONFIG_KEY, str(most)):
            yield
    finally:
        with _ACTIVE_WRITES_CONDITION:
            _ACTIVE_WRITES[is_sort_based] -= 1
            _ACTIVE_WRITES_CONDITION.notify_all()


def materialize(
    df: DataFrame, label: str, keep: bool = False, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a work table and read it back.

    This truncates the lineage, survives executor loss, and gives later steps column pruning and accurate size
    statistics. Inside :func:`releasing_work_tables`, the table is deleted on exit unless ``keep`` is set.
    ``partition_by`` must be the last column and have very low cardinality; each task writes its partitions
    concurrently, without sorting.
    """
    directory = (work_folder if keep else scratch_folder)(df.sparkSession, label)
    with open_files(df.sparkSession) if partition_by else nullcontext():
        df.write.parquet(directory, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(directory)


@contextmanager
def releasing_work_tables() -> Iterator[None]:
    """On exit, delete the tables materialized in the block or decorated function."""
    tables_to_release: list[tuple[SparkSession, str]] = []
    token = _TABLES_TO_RELEASE.set(tables_to_release)
    try:
        yield
    finally:
        _TABLES_TO_RELEASE.reset(token)
        for spark, directory in tables_to_release:
            discard(spark, directory)


class WorkTables:
    """Manages a job's intermediate tables in a unique directory that is deleted on exit.

    Each table survives executor loss, so its upstream shuffle files are cleaned up as soon as it is written.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._label = label
        self._folder = work_folder(spark, label)
        self._tables = 0

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_) -> None:
        discard(self.spark, self._folder)

    def _write(self, df: DataFrame, directory: str) -> DataFrame:
        with setting(self.spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
            df.write.parquet(directory, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(directory)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is readable until the block exits."""
        self._tables += 1
        return self._write(df, f"{self._folder}/{self._tables}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as the job's result. Only an enclosing :func:`releasing_work_tables` deletes it."""
        return self._write(df, scratch_folder(self.spark, self._label))
