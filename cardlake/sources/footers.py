"""Group Parquet files by the schema in their footers, without reading any rows.

Tasks hash each footer's schema into a digest. Spark then infers the schema from one file per digest, so the types
match Spark's own reader and the number of jobs scales with distinct schemas rather than files.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardlake.session import run_concurrently, create_local_df
from cardlake.sources.files import REQUESTS_PER_TASK
from cardlake.sources.stores import FileSystems

# Footers that would fit in a single task are read on the driver without starting a job.
FOOTERS_PER_TASK = 128
# Footer metadata key under which Spark stores its own schema.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def _escape_glob(uri: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)


class FileGroup(NamedTuple):
    """Files that share a ``schema``, which is ``None`` for files without a valid Parquet footer."""

    schema: StructType | None
    files: list[str]

    def scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*map(_escape_glob, self.files))


def merge_file_groups(groups: Iterable[FileGroup]) -> list[FileGroup]:
    """Merge groups that share a schema, in order of first appearance."""
    files_by_schema = defaultdict(list)
    for schema, files in groups:
        files_by_schema[schema] += files
    return [FileGroup(*group) for group in files_by_schema.items()]


def _read_schema_digests(stores: FileSystems, uris: Sequence[str]) -> list[str | None]:
    def read_digest(uri: str) -> str | None:
        file_system, path = stores.locate(uri)
        with file_system.open_input_file(path) as file:
            try:
                footer = pq.read_metadata(file)
            except pa.ArrowInvalid:
                return None
        schema_bytes = str(footer.schema).partition("\n")[2].encode()
        return hashlib.sha256(
            schema_bytes + (footer.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
        ).hexdigest()

    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        return list(pool.map(read_digest, uris))


def _collect_schema_digests(
    spark: SparkSession, stores: FileSystems, uris: Sequence[str]
) -> dict[str, str | None]:
    if len(uris) <= FOOTERS_PER_TASK:
        return dict(zip(uris, _read_schema_digests(stores, uris), strict=True))

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array(
                    _read_schema_digests(stores, batch["uri"].to_pylist()), pa.string()
                ),
            )

    uris_df = create_local_df(spark, [(uri,) for uri in uris], "uri string")
    repartitioned_df = uris_df.repartition(math.ceil(len(uris) / FOOTERS_PER_TASK))
    return dict(
        repartitioned_df.mapInArrow(add_digests, "uri string, digest string").collect()
    )


def group_by_schema(spark: SparkSession, uris: Sequence[str]) -> list[FileGroup]:
    """Group the files at the fully qualified ``uris`` by schema, in order of first appearance.

    Files that only Spark's readers can open are inspected by Spark directly, which raises an error if one is corrupt.
    """
    stores = FileSystems.of(spark)
    uris_by_digest = defaultdict(list)
    digests = _collect_schema_digests(spark, stores, list(filter(stores.reaches, uris)))
    for uri in uris:
        uris_by_digest[digests.get(uri, uri)].append(uri)

    def infer_schema(digest: str | None) -> StructType | None:
        return (
            spark.read.parquet(_escape_glob(uris_by_digest[digest][0])).schema
            if digest
            else None
        )

    schemas = run_concurrently(
        spark, *(partial(infer_schema, digest) for digest in uris_by_digest)
    )
    return merge_file_groups(map(FileGroup, schemas, uris_by_digest.values()))
