"""Projections that conform a source table to the expected schema. Source column names match case-insensitively."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardlake.operators.selection import first_rows

# Unordered limits up to this size use Spark's native limit, which stops scanning early and pushes down to databases.
LIMIT_PROBE_ROWS = 10_000


class SchemaError(ValueError):
    """Raised when a table is missing a required column or has ambiguous column names."""


def named(name: str) -> Column:
    """Return the column with the literal ``name``, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def index_by_lowercase_name(columns: Iterable[str]) -> dict[str, str]:
    name_index: dict[str, str] = {}
    for name in columns:
        if name.lower() in name_index:
            raise SchemaError(
                f"Columns {name_index[name.lower()]!r} and {name!r} differ only by case."
            )
        name_index[name.lower()] = name
    return name_index


def _resolve_existing_columns(df: DataFrame, mapping: Mapping[str, object]) -> dict:
    """Resolve the keys of ``mapping`` to their exact column names in ``df``, dropping keys that match no column."""
    name_index = index_by_lowercase_name(df.columns)
    return {
        name_index[name.lower()]: value
        for name, value in mapping.items()
        if name.lower() in name_index
    }


def copy_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Copy each source column that exists to its new name, keeping the original."""
    return df.withColumns(
        {
            target: named(source)
            for source, target in _resolve_existing_columns(df, mapping).items()
        }
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename each source column that exists; other columns pass through."""
    renames = _resolve_existing_columns(df, mapping)
    return df.toDF(*[renames.get(name, name) for name in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column that exists. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: named(name).try_cast(dtype)
            for name, dtype in _resolve_existing_columns(df, types).items()
        }
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs, from every top-level string column. Empty strings are kept."""
    return df.withColumns(
        {
            f.name: F.trim(named(f.name))
            for f in df.schema
            if isinstance(f.dataType, StringType)
        }
    )


def conform_schema(
    df: DataFrame, required: Sequence[str], optional: Mapping[str, str | Column]
) -> DataFrame:
    """Raise if a required column is missing, and add each missing optional column as a typed null or given default."""
    name_index = index_by_lowercase_name(df.columns)
    missing = [name for name in required if name.lower() not in name_index]
    if missing:
        raise SchemaError(f"Required columns are missing: {', '.join(missing)}.")
    new_cols = {
        name: (
            default_or_type
            if isinstance(default_or_type, Column)
            else F.lit(None).cast(default_or_type)
        )
        for name, default_or_type in optional.items()
        if name.lower() not in name_index
    }
    return df.withColumns(new_cols) if new_cols else df


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing."""
    return df.select(
        *[named(name) for name in _resolve_existing_columns(df, dict.fromkeys(columns))]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls, but not empty strings, with per-column defaults."""
    filled = {
        name: F.coalesce(named(name), F.lit(value))
        for name, value in _resolve_existing_columns(df, defaults).items()
    }
    return df.withColumns(filled) if filled else df


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Recursively flatten nested structs into ``parent.child`` columns. Arrays are not exploded."""

    def iter_leaves(column: Column, path: str, data_type) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from iter_leaves(
                    column[child.name], f"{path}{sep}{child.name}", child.dataType
                )
        else:
            yield column.alias(path)

    return df.select(
        *[
            leaf
            for f in df.schema
            for leaf in iter_leaves(named(f.name), f.name, f.dataType)
        ]
    )


def limit_rows(
    df: DataFrame,
    n: int,
    order: Sequence[Column | str] | None = None,
    sort: bool = True,
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, or any ``n`` rows if it is omitted. ``n <= 0`` means no limit.

    The result stays distributed, so ``n`` can be arbitrarily large. If ``sort`` is false, output order is unspecified.
    """
    if n <= 0:
        return df
    if not order:
        return df.limit(n) if n <= LIMIT_PROBE_ROWS else first_rows(df, n)
    limited = first_rows(df, n, order)
    return limited.orderBy(*order) if sort else limited


def filter_without_pushdown(
    df: DataFrame, condition: Column, expensive_cols: Sequence[str]
) -> DataFrame:
    """Apply ``df.where(condition)``, evaluating ``expensive_cols`` only once per row.

    Spark pushes a filter below a projection by inlining the projected expressions into the predicate. For parsed
    text this doubles the work and prunes nothing. Passing those columns through a generator blocks pushdown of this
    filter and any later filter on them, while filters on other columns are still pushed down to the scan.
    """
    if not expensive_cols:
        return df.where(condition)
    other_cols = [named(name) for name in df.columns if name not in expensive_cols]
    return df.select(
        *other_cols, F.inline(F.when(condition, F.array(F.struct(*expensive_cols))))
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into rows of the ``keep`` columns, ``column_name`` and ``value``. Nulls are preserved."""
    values = [named(name).cast(value_type).alias(name) for name in columns]
    return df.select(*keep, *values).unpivot(
        list(keep), [named(name) for name in columns], "column_name", "value"
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and ``column_names``."""
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(df.columns).cast("array<string>").alias("column_names"),
    )
