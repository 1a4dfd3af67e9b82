"""Read and write raw bytes on any file system available to the session, using Spark's own readers and writers.

Python tasks can only open file systems that PyArrow supports. Other schemes, such as ``sftp``, ``abfs`` or ``viewfs``,
are accessible only from the executor JVMs, so their bytes are transferred as rows. Spark's readers skip names starting
with ``_`` or ``.``, treat brackets as globs and decompress by extension, so files are mounted under numeric names.
"""

from __future__ import annotations

import codecs
import io
import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import create_local_df, setting
from cardlake.storage import to_java_string_array, open_files, read_head

BLOCK_BYTES = 2**20
FILES_PER_MOUNT = 2000
# Candidate separators for splitting a large file into rows: bytes that are frequent in text source files.
_SEPARATORS = (b"\n", b"}", b",")
_MIN_SEPARATOR_OCCURRENCES = 16
_HEAD_BYTES = 2**16
_BLOCK_SCHEMA = "number long, split long, ordinal long, content binary"
_IGNORE_LOCALITY_CONF = "spark.sql.sources.ignoreDataLocality"
_LISTING_THRESHOLD_CONF = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _byte_separator_options(separator: bytes) -> dict[str, str]:
    return {"lineSep": separator.decode("latin-1"), "encoding": "ISO-8859-1"}


def _load(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Load files like ``spark.read.load``, but without a JVM round trip for each path and option."""
    jvm = spark._jvm
    mapper = jvm.com.fasterxml.jackson.databind.ObjectMapper()
    map_class = jvm.java.util.HashMap().getClass()
    reader = spark.read.format(file_format)._jreader.options(
        mapper.readValue(json.dumps(options), map_class)
    )
    return DataFrame(reader.load(to_java_string_array(spark, paths)), spark)


def _scan(
    spark: SparkSession, uris: Mapping[int, str], file_format: str, **options: str
) -> Iterator[DataFrame]:
    """Mount the files in batches and yield a DataFrame of ``number``, ``split`` and ``content`` for each batch."""
    file_ids = list(uris)
    content = F.col("value" if file_format == "text" else "content").cast("binary")
    for start in range(0, len(file_ids), FILES_PER_MOUNT):
        mount, batch_ids = (
            f"files-{uuid.uuid4().hex}",
            file_ids[start : start + FILES_PER_MOUNT],
        )
        links = {
            f"fs.viewfs.mounttable.{mount}.link./{file_id}": quote(
                uris[file_id], safe="/:@"
            )
            for file_id in batch_ids
        }
        # Skip parallel listing: the files are known to exist, so a job with one task per file would be redundant.
        # Skip data locality: looking up block locations costs a request per file, or a new process on a local disk.
        with setting(spark, _LISTING_THRESHOLD_CONF, str(FILES_PER_MOUNT)), setting(
            spark, _IGNORE_LOCALITY_CONF, "true"
        ):
            df = _load(
                spark,
                [f"viewfs://{mount}/{file_id}" for file_id in batch_ids],
                file_format,
                links | options,
            )
        position_cols = (
            F.col("_metadata.file_name").cast("long"),
            "_metadata.file_block_start",
        )
        yield df.select(*position_cols, content).toDF("number", "split", "content")


def _choose_separator(head: bytes) -> bytes:
    candidates = (
        separator
        for separator in _SEPARATORS
        if head.count(separator) >= _MIN_SEPARATOR_OCCURRENCES
    )
    most_common_byte = Counter(
        head.translate(None, codecs.BOM_UTF8) or b"\n"
    ).most_common(1)[0][0]
    return next(candidates, bytes([most_common_byte]))


def _join_lines_into_blocks(lines_df: DataFrame, separator: bytes) -> DataFrame:
    """Concatenate each partition's lines into blocks, appending the separator to every line."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ordinal, batch in enumerate(batches):
            splits = (
                pa.table(batch)
                .group_by(["number", "split"], use_threads=False)
                .aggregate([("content", "list")])
            )
            blocks = [
                block + separator
                for block in pc.binary_join(
                    splits["content_list"], separator
                ).to_pylist()
            ]
            block_keys = splits.select(["number", "split"]).append_column(
                "ordinal", pa.array([ordinal] * len(blocks))
            )
            yield from block_keys.append_column(
                "content", pa.array(blocks, pa.binary())
            ).to_batches()

    return lines_df.mapInArrow(join_lines, _BLOCK_SCHEMA)


def read_blocks(
    spark: SparkSession, files: Sequence[tuple[str, int]], max_unsplit_bytes: int
) -> DataFrame:
    """Read files, given as (URI, size) pairs, into ``content`` blocks sortable by ``number``, ``split`` and ``ordinal``.

    A file of up to ``max_unsplit_bytes`` is read as one block. Larger files are read in parallel as lines delimited by
    a frequent byte. This may add a trailing separator, which :class:`BlockStream` removes.
    """
    small_files = {}
    large_files_by_separator = defaultdict(dict)
    prefix_rows = []
    for file_id, (uri, size) in enumerate(files):
        head = read_head(spark, uri, _HEAD_BYTES) if size > max_unsplit_bytes else b""
        # Add a leading block per file: Spark returns no rows for empty files, and its line reader strips the BOM.
        prefix_rows.append(
            (
                file_id,
                -1,
                0,
                codecs.BOM_UTF8 if head.startswith(codecs.BOM_UTF8) else b"",
            )
        )
        (large_files_by_separator[_choose_separator(head)] if head else small_files)[
            file_id
        ] = uri
    block_dfs = [create_local_df(spark, prefix_rows, _BLOCK_SCHEMA)]
    block_dfs += [
        df.withColumn("ordinal", F.lit(0))
        for df in _scan(spark, small_files, "binaryFile")
    ]
    for separator, uris in large_files_by_separator.items():
        block_dfs += [
            _join_lines_into_blocks(lines_df, separator)
            for lines_df in _scan(
                spark, uris, "text", **_byte_separator_options(separator)
            )
        ]
    return reduce(DataFrame.unionByName, block_dfs)


class BlockStream(io.RawIOBase):
    """A readable stream over one file's blocks. Raises ``OSError`` instead of ending if they do not match ``size``."""

    def __init__(self, blocks: Iterator[bytes], size: int, uri: str):
        self._blocks = blocks
        self._left = size
        self._uri = uri
        self._held = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self._held = self._held or memoryview(next(filter(None, self._blocks), b""))
        count = min(len(buffer), len(self._held), self._left)
        if not count and (self._left or len(self._held) > 1 or any(self._blocks)):
            raise OSError(f"{self._uri} changed its size while it was being read.")
        buffer[:count], self._held, self._left = (
            self._held[:count],
            self._held[count:],
            self._left - count,
        )
        return count


def iter_line_blocks(stream: BinaryIO, last_byte: bytes) -> Iterator[bytes]:
    """Split the stream into blocks on its final byte. Appending ``last_byte`` to each block reproduces the stream."""
    pending = []
    while block := stream.read(BLOCK_BYTES):
        before, separator, after = block.rpartition(last_byte)
        if separator:
            yield b"".join([*pending, before])
            pending = []
        pending.append(after)


def write_lines(lines_df: DataFrame, last_byte: bytes, folder: str) -> None:
    """Write blocks from :func:`iter_line_blocks` as one file per ``<folder>/number=N``.

    All blocks of a file must be in the same partition.
    """
    sorted_df = lines_df.sortWithinPartitions("number", "ordinal").select(
        "number", F.col("content").cast("string")
    )
    writer = sorted_df.write.options(
        **_byte_separator_options(last_byte), maxRecordsPerFile=0
    )
    # Disable concurrent file writers, which may re-sort the rows by ``number`` alone.
    with open_files(lines_df.sparkSession, 0):
        writer.partitionBy("number").text(folder, compression="none")
