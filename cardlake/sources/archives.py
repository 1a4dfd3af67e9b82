"""Extract ZIP deliveries. Central directories are read first, then each requested member is processed independently.

Each member is decompressed once and streamed to a staging file in the work folder, computing its size and checksum in
the same pass. Staging files are exposed only after all requested members of the archive have been validated.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.sources.files import create_staging_folder, repartition_by_size
from cardlake.sources.pieces import ensure_seekable
from cardlake.sources.stores import COPY_BUFFER_BYTES, FileSystems
from cardlake.storage import materialize

STAGED = "staged"
INCOMPLETE = "incomplete"
UNREADABLE = "unreadable"

_LISTING_SCHEMA = "entity string, readable boolean, complete boolean, matches int, entry int, member_path string, size_bytes long"
_EXTRACTED_SCHEMA = "readable boolean, size_bytes long, sha256 string, draft string"


class StoreReadError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so the task fails and is retried."""


class CorruptArchiveError(Exception):
    """The archive cannot be extracted."""


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except (MemoryError, StoreReadError):
        raise
    except Exception as error:
        # Catch broadly: corruption can raise errors from zipfile, any codec, struct or filename decoding.
        raise CorruptArchiveError from error


class _StoreErrorStream:
    """Stream wrapper that distinguishes storage read errors from decoder errors caused by corrupt data."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def __getattr__(self, name: str):
        return getattr(self._stream, name)

    def read(self, size: int = -1) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise StoreReadError(str(error)) from error


class _MemberStream:
    """Decompressed stream of one archive entry that tracks its size and SHA-256 digest as it is read."""

    def __init__(self, archive: BinaryIO, entry: int):
        self.size, self.digest = 0, hashlib.sha256()
        with _wrap_archive_errors():
            zip_file = zipfile.ZipFile(_StoreErrorStream(archive))
            self._stream = zip_file.open(zip_file.infolist()[entry])

    def read(self, size: int) -> bytes:
        with _wrap_archive_errors():
            block = self._stream.read(size)
        self.size += len(block)
        self.digest.update(block)
        return block


def list_archive_members(archive: BinaryIO, members: Mapping[str, str]) -> list[dict]:
    """Return the number of base name matches and the last matching entry for each entity, without decompressing."""
    try:
        with _wrap_archive_errors():
            entries = zipfile.ZipFile(_StoreErrorStream(archive)).infolist()
    except CorruptArchiveError:
        return [
            {"entity": entity, "readable": False, "matches": 0, "size_bytes": 0}
            for entity in members
        ]
    names = [entry.filename.rpartition("/")[2] for entry in entries]
    listing = []
    for entity, base_name in members.items():
        matches = [
            index
            for index, name in enumerate(names)
            if name.isascii() and name.lower() == base_name.lower()
        ]
        listing.append(
            {
                "entity": entity,
                "readable": True,
                "matches": len(matches),
                "size_bytes": 0,
            }
        )
        if matches:
            last_match = entries[matches[-1]]
            # Cap the size: it is only used to balance partitions, and a corrupt directory can report any value.
            size = min(last_match.file_size, 1024 * archive.seek(0, io.SEEK_END))
            listing[-1] |= {
                "entry": matches[-1],
                "member_path": last_match.filename,
                "size_bytes": size,
            }
    return listing


def extract_member(
    archive: BinaryIO, entry: int, sink: Callable[[BinaryIO], object]
) -> dict:
    """Stream one entry to ``sink`` and return its metadata. It is ``readable`` only if its checksum is valid."""
    try:
        member = _MemberStream(archive, entry)
        sink(member)
        while member.read(COPY_BUFFER_BYTES):
            pass
    except CorruptArchiveError:
        return {"readable": False}
    return {
        "readable": True,
        "size_bytes": member.size,
        "sha256": member.digest.hexdigest(),
    }


def _map_archives(
    df: DataFrame,
    handler: Callable[[dict, BinaryIO], list[dict]],
    columns: str,
    keep: bool,
) -> DataFrame:
    """Flat-map ``handler`` over each row's archive, appending ``columns``. ``keep`` retains the archive column."""
    stores = FileSystems.of(df.sparkSession)
    added_schema = StructType.fromDDL(columns)
    payload_col = "content" if "content" in df.columns else "source"
    arrow_schema = to_arrow_schema(added_schema)
    passthrough_schema = df.drop(
        *added_schema.names, *([] if keep else [payload_col])
    ).schema

    def process_archive(row: dict, value: pa.Scalar) -> list[dict]:
        with (
            io.BytesIO(value.as_py() or b"")
            if payload_col == "content"
            else stores.open(value.as_py())
        ) as stream:
            return handler(row, stream)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(
                    process_archive,
                    batch.drop_columns(payload_col).to_pylist(),
                    batch[payload_col],
                )
            )
            base = batch.select(passthrough_schema.names).take(
                [i for i, rows in enumerate(results) for _ in rows]
            )
            added = pa.RecordBatch.from_pylist(
                [row for rows in results for row in rows], arrow_schema
            )
            yield pa.record_batch(
                base.columns + added.columns, base.schema.names + added.schema.names
            )

    return df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *added_schema])
    )


def scan_archives(archives: DataFrame, members: Mapping[str, str]) -> DataFrame:
    """Return one row per archive and requested member. ``members`` maps each entity to its file's base name.

    Names match at any depth, ignoring ASCII case. ``matches`` counts the matching entries, and the last one is used.
    ``status`` applies to the whole archive: unreadable if it or a selected member cannot be extracted, incomplete if a
    member is missing, otherwise staged. Only staged members have a ``source``, the extracted copy in the work folder.

    ``archives`` must have ``archive_id`` and either ``content`` or ``source``; other columns pass through. Members of
    file-backed archives are repartitioned by size. Archives passed inline as ``content`` are small and not shuffled.
    """
    members, stores = dict(members), FileSystems.of(archives.sparkSession)
    staging_dir = create_staging_folder(archives.sparkSession, "members")
    file_backed = "content" not in archives.columns

    def list_members(_: dict, archive: BinaryIO) -> list[dict]:
        listing = list_archive_members(archive, members)
        return [
            member | {"complete": all(other["matches"] for other in listing)}
            for member in listing
        ]

    def stage_member(member: dict, archive: BinaryIO) -> list[dict]:
        if not member["matches"]:
            return [{"readable": member["readable"]}]
        uri = f"{staging_dir}/{member['archive_id']}-{member['entity']}"
        result = extract_member(
            archive,
            member["entry"],
            lambda stream: member["complete"] and stores.put(uri, stream),
        )
        return [result | {"draft": uri}]

    listing_df = _map_archives(
        ensure_seekable(archives) if file_backed else archives,
        list_members,
        _LISTING_SCHEMA,
        keep=True,
    )
    if file_backed:
        listing_df = repartition_by_size(
            materialize(listing_df, "directories"), ["archive_id", "entity"]
        )
    extracted_df = materialize(
        _map_archives(listing_df, stage_member, _EXTRACTED_SCHEMA, keep=False),
        "members",
    )

    readable = F.col("readable")
    status = (
        F.when(~readable, UNREADABLE)
        .when(F.col("complete"), STAGED)
        .otherwise(INCOMPLETE)
    )
    return extracted_df.withColumn(
        "readable", F.every("readable").over(Window.partitionBy("archive_id"))
    ).select(
        *archives.drop("content", "source", "size_bytes").columns,
        "entity",
        status.alias("status"),
        F.when(readable, F.col("matches")).otherwise(0).alias("matches"),
        *(
            F.when(readable, F.col(name)).alias(name)
            for name in ("member_path", "size_bytes", "sha256")
        ),
        F.when(status == STAGED, F.col("draft")).alias("source"),
    )
