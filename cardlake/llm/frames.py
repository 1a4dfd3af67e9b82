"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardlake.llm.arrays import bytes_of, run_starts, struct_array

CHUNK_BYTES = 2**19


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``value`` for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if the key is already unique.
    """
    valid_df = df.where(F.col(key).isNotNull())
    if (
        valid_df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .isEmpty()
    ):
        return valid_df
    rank_col = unique_column_name(df, "_rank")
    window = Window.partitionBy(key).orderBy(
        F.desc_nulls_last(value), F.struct("*").cast("string")
    )
    return (
        valid_df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    packed = df.withColumn(temp_col, struct)
    return packed.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def hint_hash_join(annotations_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per document, so that the join never sorts the texts."""
    return annotations_df.hint("shuffle_hash")


def attach(docs: DataFrame, annotations_df: DataFrame) -> tuple[DataFrame, Column]:
    """Left-join a table with one row per ``doc_id``, packing its other columns into a uniquely named struct."""
    struct_col = unique_column_name(docs, "_notes")
    packed = annotations_df.select(
        "doc_id",
        F.struct(
            *(column for column in annotations_df.columns if column != "doc_id")
        ).alias(struct_col),
    )
    return docs.join(hint_hash_join(packed), "doc_id", "left"), F.col(struct_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda element: func(element))[0]


def _chunk_ranges(values: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``chunk_bytes`` bytes each. Oversized rows are never split."""
    offsets = (
        8 * values.offsets.to_numpy().astype(np.int64)
        if pa.types.is_list(values.type)
        else bytes_of(values)[1]
    )
    starts = run_starts(
        (offsets[:-1] + np.arange(len(offsets) - 1)) // chunk_bytes
    ).tolist()
    return zip(starts, [*starts[1:], len(offsets) - 1], strict=False)


def map_chunks(
    kernel_factory: Callable[[], Callable[..., dict]],
    schema: str,
    *columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct from ``columns`` with an Arrow UDF. The first column must be string, binary or a numeric array.

    Each task calls ``kernel_factory`` once. The kernel receives Arrow arrays sliced to about ``chunk_bytes`` of the
    first column, which bounds its memory regardless of Spark's batch size, and returns one array per struct field.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _chunk_ranges(arrays[0], chunk_bytes):
                yield struct_array(
                    **kernel(*(array[start:end] for array in arrays))
                ).cast(arrow_type)

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute, struct_type).asNondeterministic()(*columns)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = run_starts(*columns).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    order_by: Sequence[Column | str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Stream each partition's groups to ``kernel`` one at a time. Keys must be integers and groups of bounded size.

    ``tasks`` sets the partition count, for kernels that are far more expensive than their input size suggests to Spark.
    """
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def compute(batches):
        for columns in kernel(_iter_groups(batches, keys)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    partitioned = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        compute, schema
    )
