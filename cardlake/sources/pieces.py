"""Read files of any size as record-aligned splits, with each task seeing only a byte range.

Whether a newline or comma ends a record depends on all preceding bytes, since it may be inside quotes or brackets.

1. Each task scans one byte range from every possible parser state and reports a transition: the end state, the change
   in nesting depth, and the offsets of the outermost boundaries.
2. These small summaries are composed in file order to resolve each range's actual state and record boundaries.
3. Tasks read the bytes between two boundaries and wrap them to form a small, standalone file of the same format.

Each split stores the number of preceding records, so record numbers are independent of the range size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.session import estimate_task_count
from cardlake.sources import files as delivered
from cardlake.sources.files import (
    FILE_ORDER,
    PIECE_OF,
    RECORDS_BEFORE,
    REQUESTS_PER_TASK,
)
from cardlake.sources.stores import FileSystems
from cardlake.storage import materialize

# Unsplittable content is read as a single value, which Spark limits to 2 GB.
MAX_VALUE_BYTES = 2**31 - 2**20
# Layout of a file that is corrupt as a whole. It is read as one split, truncated to DAMAGED_EXCERPT_BYTES.
DAMAGED = "damaged"
DAMAGED_EXCERPT_BYTES = 8 * 2**20
# Maps file extensions to Arrow compression codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_TRANSITION_TYPE = "struct<state: int, records: long, first: long, last: long, depth: long, level: long>"
_SUMMARY_SCHEMA = f"source string, size_bytes long, layout string, number long, start long, effects array<{_TRANSITION_TYPE}>"
_SPLIT_SCHEMA = (
    f"source string, start long, size_bytes long, {PIECE_OF} string, {RECORDS_BEFORE} long, records long, "
    "opening binary, closing binary"
)
_ROWS_PER_BATCH = 4096


class RangeTransition(NamedTuple):
    """The result of scanning a byte range from a given parser state.

    ``state`` is the end state and ``depth`` is the net change in nesting. The outermost boundaries are at nesting
    ``level`` relative to the start of the range. ``records`` counts the records they terminate, and ``first`` and
    ``last`` are the offsets just past the first and last of them.
    """

    state: int
    records: int = 0
    first: int = 0
    last: int = 0
    depth: int = 0
    level: int = 0


class FileSplit(NamedTuple):
    """A byte range that forms a standalone file of ``records`` records when wrapped in ``opening`` and ``closing``."""

    start: int
    size_bytes: int
    piece_of: str | None = None
    records_before: int | None = None
    records: int | None = None
    opening: bytes = b""
    closing: bytes = b""


class RecordSyntax(ABC):
    """Record boundary detection for one file layout. Parsing starts in state 0."""

    # The nesting level at which a boundary ends a record, and the number of header records.
    record_level, header_records = 0, 0
    # Delimiters that enclose the records. ``closing`` replaces the separator after a split's last record.
    opening, closing = b"", b""

    def align(self, stream: BinaryIO, offset: int) -> int:
        """Return the first valid range start at or after ``offset``. Defaults to the start of a line."""
        stream.seek(offset - 1)
        return offset - 1 + len(stream.readline())

    @abstractmethod
    def effects(self, data: bytes, at_start: bool) -> list[RangeTransition]:
        """Return the range's transition for each possible start state."""


class FileFormat(NamedTuple):
    """The layout detection and splitting rules for a file format.

    ``sniff`` detects the layout from the start of a file. A layout with no syntax is a single record and is not split.
    ``is_damaged`` takes a split's ``content`` and expected ``records`` count, and returns true if the split invalidates
    the whole file. It applies only to layouts with enclosing delimiters.
    """

    sniff: Callable[[BinaryIO], str]
    syntaxes: Mapping[str, RecordSyntax]
    is_damaged: Callable[[Column, Column], Column] | None = None


def scan_range(
    stream: BinaryIO, syntax: RecordSyntax, start: int, end: int, size: int
) -> tuple[int, list[RangeTransition]]:
    """Return the range's aligned start offset and transitions. Adjacent ranges align their shared edge identically."""
    start, end = (
        syntax.align(stream, offset) if 0 < offset < size else min(offset, size)
        for offset in (start, end)
    )
    stream.seek(start)
    return start, syntax.effects(stream.read(end - start), start == 0)


def build_splits(
    stream: BinaryIO,
    syntax: RecordSyntax,
    layout: str,
    size: int,
    ranges: Iterable[tuple[int, Sequence[RangeTransition]]],
) -> Iterator[FileSplit]:
    """Track the parser state across a file's ranges and end a split at the last record boundary of each range."""
    state = depth = split_start = record_offset = 0
    opening = b""
    for start, transitions in ranges:
        transition = transitions[state]
        if transition.records and depth + transition.level == syntax.record_level:
            end = start + transition.last
            record_count = transition.records - (
                0 if split_start else syntax.header_records
            )
            yield FileSplit(
                split_start,
                end - split_start - len(syntax.closing),
                layout,
                record_offset,
                record_count,
                opening,
                syntax.closing,
            )
            if not split_start:
                stream.seek(0)
                opening = (
                    stream.read(start + transition.first)
                    if syntax.header_records
                    else syntax.opening
                )
            split_start = end
            record_offset = record_offset + record_count
        state = transition.state
        depth = depth + transition.depth
    if syntax.closing and (state or depth):
        yield FileSplit(split_start, 0, DAMAGED)
    elif not split_start:
        yield FileSplit(0, size)
    elif split_start < size:
        yield FileSplit(
            split_start, size - split_start, layout, record_offset, 1, opening
        )


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Intended for small amounts of file or range metadata."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def detect_layouts(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Detect the ``layout`` of each ``source``, reading only the start of the file."""
    file_systems = FileSystems.of(files_df.sparkSession)

    def sniff_layouts(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with file_systems.open(row["source"]) as stream:
                yield row["source"], file_format.sniff(stream)

    return _map_partition_rows(
        files_df.select("source"), sniff_layouts, "source string, layout string"
    )


def _plan_splits(
    large_files_df: DataFrame, total_bytes: int, file_format: FileFormat
) -> DataFrame:
    """Compute record-aligned splits for each ``source`` file."""
    spark, (sniff, syntaxes, is_damaged) = large_files_df.sparkSession, file_format
    file_systems = FileSystems.of(spark)
    range_bytes = delivered.get_split_bytes(spark)

    def group_by_file(rows: Iterator[dict], *extra_keys: str):
        return groupby(
            rows,
            key=lambda row: tuple(
                row[name] for name in ("source", "size_bytes", *extra_keys)
            ),
        )

    def summarize_ranges(rows: Iterator[dict]) -> Iterator[tuple]:
        for (source, size), ranges in group_by_file(rows):
            with file_systems.open(source) as stream:
                layout = sniff(stream)
                for range_index in (row["number"] for row in ranges):
                    bounds = (
                        range_index * range_bytes,
                        (range_index + 1) * range_bytes,
                        size,
                    )
                    summary = (
                        scan_range(stream, syntaxes[layout], *bounds)
                        if layout in syntaxes
                        else (0, [])
                    )
                    yield source, size, layout, range_index, *summary

    def resolve_splits(rows: Iterator[dict]) -> Iterator[tuple]:
        for (source, size, layout), summaries in group_by_file(rows, "layout"):
            ranges = (
                (
                    row["start"],
                    [RangeTransition(**transition) for transition in row["effects"]],
                )
                for row in summaries
            )
            syntax = syntaxes.get(layout)
            with file_systems.open(source) as stream:
                splits = (
                    build_splits(stream, syntax, layout, size, ranges)
                    if syntax
                    else [FileSplit(0, size)]
                )
                yield from ((source, *split) for split in splits)

    range_indices = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("size_bytes") / range_bytes) - 1)
    ).alias("number")
    ranges_df = (
        large_files_df.select("source", "size_bytes")
        .distinct()
        .select("*", range_indices)
    )
    partitioned_df = ranges_df.repartition(
        estimate_task_count(spark, total_bytes), "source", "number"
    ).sortWithinPartitions("source")
    summaries_df = (
        _map_partition_rows(partitioned_df, summarize_ranges, _SUMMARY_SCHEMA)
        .repartition("source")
        .sortWithinPartitions("source", "number")
    )
    splits_df = materialize(
        _map_partition_rows(summaries_df, resolve_splits, _SPLIT_SCHEMA), "pieces"
    )

    enclosed_df = splits_df.where(
        F.col(PIECE_OF).isin(
            DAMAGED, *(name for name in syntaxes if syntaxes[name].closing)
        )
    )
    if is_damaged is None or enclosed_df.isEmpty():
        return splits_df
    corrupt_splits_df = _read_splits(enclosed_df, ["source"]).where(
        is_damaged(F.col("content"), F.col("records"))
    )
    corrupt_files_df = materialize(
        corrupt_splits_df.select("source").distinct(), "damaged"
    )
    excerpt_size = F.least("size_bytes", F.lit(DAMAGED_EXCERPT_BYTES)).alias(
        "size_bytes"
    )
    excerpts_df = _as_single_splits(
        large_files_df.join(corrupt_files_df, "source")
        .select("source", excerpt_size)
        .distinct(),
        DAMAGED,
    )
    return splits_df.join(corrupt_files_df, "source", "left_anti").unionByName(
        excerpts_df
    )


def _as_single_splits(files_df: DataFrame, layout: str | None = None) -> DataFrame:
    schema = StructType.fromDDL(_SPLIT_SCHEMA)
    defaults = FileSplit(0, 0, layout)._asdict()
    return files_df.withColumns(
        {
            n: F.lit(v).cast(schema[n].dataType)
            for n, v in defaults.items()
            if n != "size_bytes"
        }
    )


def _slice_batch_by_size(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    start = slice_bytes = 0
    for index, size in enumerate(batch["size_bytes"].to_pylist()):
        if slice_bytes and slice_bytes + size > max_bytes:
            yield batch.slice(start, index - start)
            start, slice_bytes = index, 0
        slice_bytes += size
    yield batch.slice(start)


def _read_splits(splits_df: DataFrame, order: Sequence[str]) -> DataFrame:
    file_systems = FileSystems.of(splits_df.sparkSession)
    max_bytes = delivered.DEFAULT_SPLIT_BYTES
    split_cols = ["start", "opening", "closing"]

    def read_split(
        source: str, size: int, start: int, opening: bytes, closing: bytes
    ) -> bytes:
        if size > MAX_VALUE_BYTES:
            raise ValueError(
                f"{source} has {size} bytes that would have to be read as one record; the most is 2 GB."
            )
        with file_systems.open(source) as stream:
            stream.seek(start)
            return b"".join([opening, stream.read(size), closing])

    def load_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for chunk in (
                chunk
                for batch in batches
                for chunk in _slice_batch_by_size(batch, max_bytes)
            ):
                read_args = (
                    chunk[column].to_pylist()
                    for column in ("source", "size_bytes", *split_cols)
                )
                yield chunk.drop_columns(split_cols).append_column(
                    "content", pa.array(pool.map(read_split, *read_args), pa.binary())
                )

    schema = StructType(list(splits_df.drop(*split_cols).schema)).add(
        "content", "binary"
    )
    return delivered.repartition_by_size(splits_df, [*order, "start"]).mapInArrow(
        load_content, schema
    )


def ensure_seekable(files_df: DataFrame) -> DataFrame:
    """Return the files with a ``source`` that tasks can read from any offset.

    Compressed files, and files that only Spark's readers can open, are staged as uncompressed copies in the work folder.
    """
    file_systems = FileSystems.of(files_df.sparkSession)
    extension = F.substring_index("source", ".", -1)
    is_seekable = file_systems.reached(F.col("source")) & ~extension.isin(*CODECS)
    if files_df.where(~is_seekable).isEmpty():
        return files_df
    staging_folder = delivered.create_staging_folder(
        files_df.sparkSession, "plain-copies"
    )

    def stage_file(name: str, stream: BinaryIO) -> tuple:
        stem, _, suffix = name.partition(".")
        decompressed = (
            pa.CompressedInputStream(stream, CODECS[suffix])
            if suffix in CODECS
            else stream
        )
        return f"{staging_folder}/{stem}", file_systems.put(
            f"{staging_folder}/{stem}", decompressed
        )

    name = F.concat_ws(".", F.sha2("source", 256), extension).alias("name")
    unseekable_df = files_df.where(~is_seekable).select(
        "source", "size_bytes", name, F.col("source").alias("original")
    )
    copies_df = delivered.stream_files(
        delivered.repartition_by_size(unseekable_df, ["source"]),
        stage_file,
        "copy string, size_bytes long",
    )
    copies_df = materialize(
        copies_df.drop("name").withColumnRenamed("original", "source"), "plain-copies"
    )
    staged_df = (
        files_df.drop("size_bytes")
        .join(copies_df, "source")
        .drop("source")
        .withColumnRenamed("copy", "source")
    )
    return files_df.where(is_seekable).unionByName(staged_df)


def read_files(
    files_df: DataFrame,
    file_format: FileFormat | None = None,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Read each ``source`` (see :func:`ensure_seekable`) into ``content``, sorted by ``order``. Empty files are kept.

    With a ``file_format``, large files are returned as ordered splits. Each split has its file's layout in ``piece_of``
    and the number of preceding records in ``records_before``.
    """
    splits_df = _as_single_splits(files_df)
    is_large = F.col("size_bytes") > delivered.get_split_bytes(files_df.sparkSession)
    if file_format and (
        total_bytes := files_df.where(is_large).agg(F.sum("size_bytes")).first()[0]
    ):
        large_splits_df = files_df.drop("size_bytes").join(
            _plan_splits(files_df.where(is_large), total_bytes, file_format), "source"
        )
        splits_df = materialize(
            splits_df.where(~is_large).unionByName(large_splits_df), "pieces"
        )
    return _read_splits(splits_df, order).drop(
        "source", "records", *(() if file_format else (PIECE_OF, RECORDS_BEFORE))
    )
