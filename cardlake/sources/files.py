"""Represent delivered files as DataFrame rows, listed through the session and copied on the executors.

A set of delivered files is a DataFrame of ``file_id``, ``path``, ``ingest_date`` and either ``content``, or ``source``
and ``size_bytes``. A source is a URI with any scheme that the session can access. Copies are streamed, so no file has
to fit in memory.
"""

from __future__ import annotations

import hashlib
import io
import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake import storage
from cardlake.lake import Day, iso_day
from cardlake.operators.shape import filter_without_pushdown
from cardlake.session import (
    run_concurrently,
    create_local_df,
    setting,
    estimate_task_count,
)
from cardlake.sources.mounts import (
    FILES_PER_MOUNT,
    BlockStream,
    iter_line_blocks,
    read_blocks,
    write_lines,
)
from cardlake.sources.stores import COPY_BUFFER_BYTES, FileSystems

log = logging.getLogger(__name__)

FILE_ORDER = ("ingest_date", "file_id")
# Columns holding a file split's record offset and the layout of its parent file. Null for unsplit files.
RECORDS_BEFORE = "records_before"
PIECE_OF = "piece_of"

# Object stores have high latency but serve requests in parallel, so each task keeps several in flight.
REQUESTS_PER_TASK = 8
# Bytes of file content that a task holds in memory at once, and the split size for larger files.
DEFAULT_SPLIT_BYTES = 8 * 2**20
SPLIT_BYTES_CONF = "spark.cardlake.pieceBytes"
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 2**18
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_MAX_FILE_WEIGHT = 64
_MAX_SKIPPED_NAMES_SHOWN = 20

# Callback that takes a file's name and byte stream and returns its output column values.
FileHandler = Callable[[str, BinaryIO], tuple]


def get_split_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_BYTES_CONF, str(DEFAULT_SPLIT_BYTES)))


def records_before(files: DataFrame) -> Column:
    return (
        F.col(RECORDS_BEFORE)
        if RECORDS_BEFORE in files.columns
        else F.lit(None).cast("int")
    )


def select_parse_columns(files: DataFrame) -> DataFrame:
    """Select only the columns needed to parse files or file splits and number their records."""
    return files.select(
        *(
            name
            for name in files.columns
            if name in ("file_id", "content", RECORDS_BEFORE, PIECE_OF)
        )
    )


def decode_content(content: Column) -> Column:
    """Decode file content as UTF-8, stripping a leading byte-order mark. Invalid bytes become U+FFFD."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def repartition_by_size(
    files: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Range-partition and sort files by ``order``, sizing partitions by ``size_bytes`` rather than file count.

    Spark balances ranges by row count, so each file is exploded into more rows the larger it is. The extra rows are
    dropped after the shuffle.
    """
    num_partitions = estimate_task_count(
        files.sparkSession, files.agg(F.sum("size_bytes")).first()[0] or 0
    )
    weight = F.least(
        F.ceil(F.col("size_bytes") / _OPEN_COST_BYTES), F.lit(_MAX_FILE_WEIGHT)
    )
    weighted_df = files.withColumn(
        "_weight", F.explode(F.sequence(F.lit(0), weight))
    ).repartitionByRange(num_partitions, *order)
    return (
        filter_without_pushdown(weighted_df, F.col("_weight") == 0, ["_weight"])
        .drop("_weight")
        .sortWithinPartitions(*order)
    )


def list_files(spark: SparkSession, address: str) -> list[tuple[str, str, int]]:
    """Recursively list (URI, relative path, size) for all files under ``address``, including hidden and empty ones."""
    root = storage.qualify_path(spark, address)
    stores = FileSystems.of(spark)
    listing = (
        stores.list(root)
        if stores.reaches(root)
        else sorted(storage.walk_files(spark, root))
    )
    return [
        (uri, uri.removeprefix(root).lstrip("/") or uri.rpartition("/")[2], size)
        for uri, size in listing
    ]


def list_drop_folder(
    spark: SparkSession, folder: str, ingest_date: Day, pattern: str = "*"
) -> DataFrame:
    """List the files at or under ``folder`` as one day's delivery, numbered in path order, without reading them.

    Names match ``pattern`` case-insensitively, and empty files are included. In-progress files are skipped: those with
    a leading dot, and those in a folder with a leading dot or underscore. Skipped files are reported in the log.
    """
    rows, skipped = [], []
    for uri, rel_path, size in list_files(spark, folder):
        *parents, name = rel_path.split("/")
        in_progress = name.startswith(".") or any(
            parent.startswith((".", "_")) for parent in parents
        )
        if in_progress or not fnmatchcase(name.lower(), pattern.lower()):
            skipped.append(rel_path)
        else:
            rows.append((len(rows), uri, size))
    if skipped:
        log.warning(
            "Skipped %d files in %s, such as %s",
            len(skipped),
            folder,
            skipped[:_MAX_SKIPPED_NAMES_SHOWN],
        )
    files = create_local_df(spark, rows, "file_id long, path string, size_bytes long")
    return repartition_by_size(
        files.withColumns(
            {
                "source": F.col("path"),
                "ingest_date": F.lit(iso_day(ingest_date)).cast("date"),
            }
        )
    )


def _stream_single_mount(
    spark: SparkSession, files: pa.Table, handle: FileHandler, added: StructType
) -> DataFrame:
    listing = list(
        zip(files["source"].to_pylist(), files["size_bytes"].to_pylist(), strict=True)
    )
    indexed_df = spark.createDataFrame(
        files.append_column("number", pa.array(range(len(files)), pa.int64()))
    )
    schema = StructType([indexed_df.schema["number"], *added])
    arrow_schema = to_arrow_schema(schema)
    meta_cols = ("number", "name", "size_bytes", "source")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch.select(meta_cols).to_pylist(), batch["content"], strict=True
            )
        )
        for file, blocks in groupby(rows, key=lambda row: row[0]):
            stream = BlockStream(
                (block.as_py() for _, block in blocks),
                file["size_bytes"],
                file["source"],
            )
            values = file["number"], *handle(
                file["name"], io.BufferedReader(stream, COPY_BUFFER_BYTES)
            )
            yield pa.record_batch([[value] for value in values], arrow_schema)

    blocks_df = read_blocks(spark, listing, get_split_bytes(spark)).repartition(
        "number"
    )
    joined_df = blocks_df.join(
        indexed_df.select(*meta_cols).hint("shuffle_hash"), "number"
    )
    result_df = joined_df.sortWithinPartitions("number", "split", "ordinal").mapInArrow(
        process_batches, schema
    )
    return storage.materialize(
        indexed_df.drop("source", *added.names)
        .join(result_df, "number")
        .drop("number"),
        "handled",
    )


def _stream_mounted_files(
    spark: SparkSession, files: pa.Table, handle: FileHandler, added: StructType
) -> DataFrame:
    """Implement :func:`stream_files` for sources that only Spark's readers can open, which require a file list.

    Every task receives its job's full file list, so each mount runs as a separate job whose result is materialized.
    """
    chunks = (
        files.slice(start, FILES_PER_MOUNT)
        for start in range(0, len(files), FILES_PER_MOUNT)
    )
    with setting(spark, _OPEN_COST_CONF, str(_OPEN_COST_BYTES)):
        dfs = run_concurrently(
            spark,
            *(
                partial(_stream_single_mount, spark, chunk, handle, added)
                for chunk in chunks
            ),
        )
    return reduce(DataFrame.union, dfs)


def stream_files(files: DataFrame, handle: FileHandler, columns: str) -> DataFrame:
    """Call ``handle`` on the executors with each file's ``name`` and stream, replacing the payload with ``columns``."""
    stores = FileSystems.of(files.sparkSession)
    added = StructType.fromDDL(columns)
    payload_col = "content" if "content" in files.columns else "source"
    arrow_schema = to_arrow_schema(added)
    passthrough_schema = files.drop(payload_col, *added.names).schema

    def process_file(name: str, value: pa.Scalar) -> tuple:
        with (
            io.BytesIO(value.as_py())
            if payload_col == "content"
            else stores.open(value.as_py())
        ) as stream:
            return handle(name, stream)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                results = pool.map(
                    process_file, batch["name"].to_pylist(), batch[payload_col]
                )
                output_batch = batch.select(passthrough_schema.names)
                for field, values in zip(
                    arrow_schema, zip(*results, strict=True), strict=True
                ):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    schema = StructType([*passthrough_schema, *added])
    if payload_col == "content":
        return files.withColumn("content", F.col("content").cast("binary")).mapInArrow(
            process_batches, schema
        )
    result_df = files.where(stores.reached(F.col("source"))).mapInArrow(
        process_batches, schema
    )
    if len(mounted_files := files.where(~stores.reached(F.col("source"))).toArrow()):
        return result_df.unionByName(
            _stream_mounted_files(files.sparkSession, mounted_files, handle, added)
        )
    return result_df


def checksum_files(files: DataFrame) -> DataFrame:
    """Read each file in full and replace its payload column with ``size_bytes`` and ``sha256``."""

    def compute_checksum(_: str, stream: BinaryIO) -> tuple:
        digest, size = hashlib.sha256(), 0
        while block := stream.read(COPY_BUFFER_BYTES):
            digest.update(block)
            size += len(block)
        return size, digest.hexdigest()

    return stream_files(files, compute_checksum, "size_bytes long, sha256 string")


def create_staging_folder(spark: SparkSession, label: str) -> str:
    """Create a staging folder that tasks can access directly. A mounted work folder resolves to its underlying path."""
    folder = storage.create_and_resolve_dir(spark, storage.scratch_folder(spark, label))
    if not FileSystems.of(spark).reaches(folder):
        raise ValueError(
            f"To copy files, {storage.WORK_DIR_CONFIG_KEY} must be on a file system that PyArrow opens."
        )
    return folder


def _write_with_spark(files: DataFrame, root: str) -> DataFrame:
    """Implement :func:`write_files` for a root that only Spark's writers can access.

    The text writer appends a separator byte to every line, so files are grouped by last byte, with one write per group.
    """
    spark = files.sparkSession
    stores = FileSystems.of(files.sparkSession)
    staging_dir = create_staging_folder(spark, "outgoing")
    parts_dir = storage.make_unique_path(root, ".incoming")

    def stage_file(name: str, stream: BinaryIO) -> tuple:
        size = stores.put(f"{staging_dir}/{name}", stream)
        with stores.open(f"{staging_dir}/{name}") as staged_file:
            staged_file.seek(max(size - 1, 0))
            return size, staged_file.read()

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with stores.open(f"{staging_dir}/{file['name']}") as stream:
                for ordinal, line in enumerate(
                    iter_line_blocks(stream, file["last_byte"])
                ):
                    yield pa.record_batch(
                        {
                            "number": [file["number"]],
                            "ordinal": [ordinal],
                            "content": [line],
                        }
                    )

    def write_group(last_byte: bytes) -> None:
        folder = f"{parts_dir}/{last_byte.hex()}"
        group_df = staged_df.where(F.col("last_byte") == F.lit(last_byte))
        if last_byte:
            balanced_df = repartition_by_size(
                group_df.select("number", "name", "size_bytes", "last_byte"), ["number"]
            )
            write_lines(
                balanced_df.mapInArrow(
                    read_lines, "number long, ordinal long, content binary"
                ),
                last_byte,
                folder,
            )
        for number, name in group_df.select("number", "name").toLocalIterator():
            partition_dir = f"{folder}/number={number}"
            if not last_byte:
                storage.write_bytes(spark, f"{partition_dir}/empty", b"")
            storage.publish_file(
                spark,
                f"{partition_dir}/{storage.list_names(spark, partition_dir)[-1]}",
                f"{root}/{name}",
            )

    try:
        metadata_df = stream_files(
            files, stage_file, "size_bytes long, last_byte binary"
        )
        staged_df = storage.materialize(
            metadata_df.withColumn("number", F.monotonically_increasing_id()), "drafts"
        )
        last_bytes = staged_df.select("last_byte").distinct().collect()
        run_concurrently(
            spark,
            *(partial(write_group, bytes(last_byte)) for (last_byte,) in last_bytes),
        )
        return staged_df.drop("number", "last_byte")
    finally:
        storage.discard(spark, staging_dir)
        storage.discard(spark, parts_dir)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Copy each row's ``content`` or ``source`` to ``<root>/<name>`` and replace that column with ``size_bytes``.

    Each copy is atomic. The files are only guaranteed to exist after an action has run on the result, typically
    writing it out as their manifest.
    """
    stores, root = FileSystems.of(files.sparkSession), storage.qualify_path(
        files.sparkSession, root
    )
    if not stores.reaches(root):
        return _write_with_spark(files, root)
    return stream_files(
        files,
        lambda name, stream: (stores.put(f"{root}/{name}", stream),),
        "size_bytes long",
    )


def stage_records(records: DataFrame) -> DataFrame:
    """Stream each ``name``'s ``written`` bytes to a staging file by ``record_no``; return its ``source`` and size."""
    stores = FileSystems.of(records.sparkSession)
    folder = create_staging_folder(records.sparkSession, "rewritten")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (name, size), group in groupby(
            rows, key=lambda row: (row["name"], row["size_bytes"])
        ):
            stream = io.BufferedReader(
                BlockStream((row["written"] for row in group), size, name),
                COPY_BUFFER_BYTES,
            )
            stores.put(f"{folder}/{name}", stream)
            yield pa.record_batch(
                {"name": [name], "source": [f"{folder}/{name}"], "size_bytes": [size]}
            )

    size = (
        F.sum(F.octet_length("written"))
        .over(Window.partitionBy("name"))
        .alias("size_bytes")
    )
    sized_df = records.select(
        "name", "record_no", F.col("written").cast("binary"), size
    )
    sorted_df = sized_df.sortWithinPartitions("name", "record_no")
    return storage.materialize(
        sorted_df.mapInArrow(
            write_batches, "name string, source string, size_bytes long"
        ),
        "drafts",
    )


def commit_staged_files(staged_df: DataFrame, root: str) -> None:
    """Commit each ``source`` to ``<root>/<name>``. Sources must be in a :func:`create_staging_folder` from this run."""
    stores, root = FileSystems.of(staged_df.sparkSession), storage.qualify_path(
        staged_df.sparkSession, root
    )

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for batch in batches:
                list(
                    pool.map(
                        lambda file: stores.move(
                            file["source"], f"{root}/{file['name']}"
                        ),
                        batch.to_pylist(),
                    )
                )
                yield batch

    files = staged_df.select("source", "size_bytes", "name")
    moved_df = (
        files.mapInArrow(move_files, files.schema)
        if stores.reaches(root)
        else write_files(files, root)
    )
    moved_df.write.format("noop").mode("overwrite").save()
