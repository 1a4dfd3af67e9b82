"""Read date-partitioned Parquet folders whose schema evolves between partitions.

Spark infers a partitioned folder's schema from one file, so a column missing from that file is dropped for all dates,
and a type change fails the scan. Here each partition's schema is inferred from its own footers. Partitions with the
same schema form a generation, which is read in one regular scan; generations are conformed to a common schema only
when read as one table. If files within a partition have conflicting types, they are grouped by footer schema and only
that partition is conformed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardlake.functions.numbers import format_integer_part
from cardlake.operators.shape import named
from cardlake.session import run_concurrently, create_empty_df, create_local_df
from cardlake.sources.files import list_files
from cardlake.sources.footers import FileGroup, merge_file_groups, group_by_schema
from cardlake.storage import list_partition_values

_SCHEMA_CHANGE_SCHEMA = (
    "column_name string, change string, old_type string, new_type string"
)
# Decimal precision needed to represent each integral type.
_INTEGRAL_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_EXACT_AS_DOUBLE = {ByteType(), ShortType(), IntegerType(), FloatType(), DoubleType()}
_MAX_DECIMAL_PRECISION = 38


def _fields_by_name(struct: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in struct}


def _get_digit_counts(kind: DataType) -> tuple[int, int] | None:
    """Return the digit counts before and after the decimal point, or ``None`` if not an exact numeric type."""
    if isinstance(kind, DecimalType):
        return kind.precision - kind.scale, kind.scale
    return (_INTEGRAL_PRECISION[kind], 0) if kind in _INTEGRAL_PRECISION else None


def common_type(one: DataType, other: DataType) -> DataType:
    """Return the narrowest type that holds both types losslessly. Fields match by name, ignoring case and order.

    Long and double widen to string, because a double cannot represent 19-digit merchant IDs exactly.
    """
    types = {one, other} - {NullType()}
    if len(types) < 2:
        return next(iter(types), one)
    if isinstance(one, StructType) and isinstance(other, StructType):
        left = _fields_by_name(one)
        right = _fields_by_name(other)
        field_pairs = (
            (left.get(key) or right[key], right.get(key) or left[key])
            for key in left | right
        )
        return StructType(
            [
                StructField(a.name, common_type(a.dataType, b.dataType))
                for a, b in field_pairs
            ]
        )
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(common_type(one.elementType, other.elementType))
    if types <= _INTEGRAL_PRECISION.keys():
        return max(types, key=_INTEGRAL_PRECISION.get)
    if types <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if types == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if all(map(_get_digit_counts, types)):
        integer_digits, scale = map(
            max, zip(*map(_get_digit_counts, types), strict=True)
        )
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(integer_digits + scale, scale)
    return StringType()


def _cast_value(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to ``target``. Whole numbers give the same string whether stored as integer, decimal or double."""
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_conform_fields(value.getField, source, target)),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda item: _cast_value(item, source.elementType, target.elementType),
        )
    if isinstance(target, StringType):
        if isinstance(source, StructType | ArrayType | MapType):
            return F.to_json(value)
        if isinstance(source, DecimalType):
            return F.regexp_replace(value.try_cast(target), r"\.0+\z", "")
        if isinstance(source, FractionalType):
            return F.when(value % 1 == 0, format_integer_part(value)).otherwise(
                value.cast(target)
            )
    return value.try_cast(target)


def cast_to_string(value: Column, source: DataType) -> Column:
    """Cast a value of any type to string, serializing nested types as JSON."""
    return _cast_value(value, source, StringType())


def _conform_fields(
    get_field, source: StructType, target: StructType
) -> Iterator[Column]:
    source_fields = _fields_by_name(source)
    for field in target:
        if source_field := source_fields.get(field.name.lower()):
            yield _cast_value(
                get_field(source_field.name), source_field.dataType, field.dataType
            ).alias(field.name)
        else:
            yield F.lit(None).cast(field.dataType).alias(field.name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names case-insensitively. Missing columns are null."""
    return df.select(*_conform_fields(named, df.schema, schema))


def infer_merged_schema(spark: SparkSession, folder: str) -> StructType | None:
    """Return the merged schema of all files under ``folder``, or ``None`` if their types conflict."""
    try:
        return spark.read.parquet(folder, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def _list_file_groups(spark: SparkSession, folder: str) -> list[FileGroup]:
    """Group the files that Spark would read by schema. Group order is independent of file names."""
    uris = [
        uri
        for uri, rel_path, size in list_files(spark, folder)
        if size and not re.search(r"(^|/)[._]", rel_path)
    ]
    groups = group_by_schema(spark, uris)
    if corrupt_files := [group.files[0] for group in groups if group.schema is None]:
        raise ValueError(f"{corrupt_files[0]} is not a whole Parquet file.")
    return sorted(groups, key=lambda group: group.schema.json())


def _scan_groups(
    spark: SparkSession, groups: Iterable[FileGroup], partitions: Sequence[str]
) -> DataFrame:
    partition_values = {
        name: F.regexp_extract("_metadata.file_path", f".*/{name}=([^/]*)/", 1)
        for name in partitions
    }
    dfs = [
        group.scan(spark).withColumns(partition_values)
        for group in merge_file_groups(groups)
    ]
    schema = reduce(common_type, (df.schema for df in dfs))
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in dfs))


def scan_mixed_schema_files(
    spark: SparkSession, folder: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read files with conflicting types as one DataFrame. The ``partitions`` columns are read as strings."""
    return _scan_groups(spark, _list_file_groups(spark, folder), partitions)


class SchemaGeneration(NamedTuple):
    """The partition dates that share a schema, and their rows in that schema plus the date column."""

    dates: list[str]
    rows: DataFrame


class DatePartitionedTable:
    """The ``<date_column>=D`` partitions in ``folder``. If ``only`` is given, other dates' files are not listed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        date_column: str = "ingest_date",
        only: Collection[str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.date_column = date_column
        self.dates = [
            day
            for day in list_partition_values(spark, folder, date_column)
            if only is None or day in only
        ]
        self._mixed: dict[str, list[FileGroup]] = {}

    def _folder_of(self, day: str) -> str:
        return f"{self.folder}/{self.date_column}={day}"

    def _stored_schema(self, day: str) -> StructType | None:
        try:
            schema = infer_merged_schema(self.spark, self._folder_of(day))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None
        if schema is None:
            self._mixed[day] = _list_file_groups(self.spark, self._folder_of(day))
            return reduce(common_type, (group.schema for group in self._mixed[day]))
        return schema

    @cached_property
    def schemas(self) -> dict[str, StructType]:
        """The schema of each partition, oldest first. Executors read only the footers, not the rows.

        A partition with no files inherits the previous partition's schema, or else the first available one.
        """
        stored_schemas = run_concurrently(
            self.spark, *(partial(self._stored_schema, day) for day in self.dates)
        )
        current = next(filter(None, stored_schemas), None)
        schemas = {}
        for day, schema in zip(self.dates, stored_schemas, strict=True):
            if current := schema or current:
                schemas[day] = current
        return schemas

    def generations(
        self, only: Collection[str] | None = None
    ) -> list[SchemaGeneration]:
        """Return one generation per distinct schema, in order of first appearance. Dates need not be contiguous."""
        dates_by_schema = defaultdict(list)
        for day, schema in self.schemas.items():
            if only is None or day in only:
                dates_by_schema[schema].append(day)

        def scan(schema: StructType, dates: list[str]) -> DataFrame:
            data_fields = [
                field for field in schema if field.name.lower() != self.date_column
            ]
            read_schema = StructType(data_fields).add(self.date_column, "date")
            paths = [self._folder_of(day) for day in dates if day not in self._mixed]
            dfs = (
                [
                    self.spark.read.schema(read_schema)
                    .option("basePath", self.folder)
                    .parquet(*paths)
                ]
                if paths
                else []
            )
            if mixed_groups := [
                group for day in dates for group in self._mixed.get(day, ())
            ]:
                dfs.append(
                    conform_to_schema(
                        _scan_groups(self.spark, mixed_groups, [self.date_column]),
                        read_schema,
                    )
                )
            return reduce(DataFrame.union, dfs)

        return [
            SchemaGeneration(dates, scan(schema, dates))
            for schema, dates in dates_by_schema.items()
        ]

    def read(
        self, schema: StructType | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the partitions as one DataFrame in ``schema``, by default all columns with losslessly widened types.

        A column is null in partitions that lack it. Filters and projections still push down to each generation's scan.
        """
        dfs = [generation.rows for generation in self.generations(only)]
        if schema is None:
            merged_schema = reduce(
                common_type,
                (df.drop(self.date_column).schema for df in dfs),
                StructType(),
            )
            schema = StructType(list(merged_schema)).add(self.date_column, "date")
        conformed_dfs = [conform_to_schema(df, schema) for df in dfs]
        return (
            reduce(DataFrame.union, conformed_dfs)
            if conformed_dfs
            else create_empty_df(self.spark, schema)
        )

    def changes(self) -> DataFrame:
        """Return one row per column added, dropped or retyped since the previous partition. Names are lowercased."""
        rows = []
        for (_, before), (day, after) in pairwise(self.schemas.items()):
            old, new = (
                {f.name.lower(): f.dataType.simpleString() for f in schema}
                for schema in (before, after)
            )
            for name in old | new:
                if old.get(name) != new.get(name):
                    change = (
                        "added"
                        if name not in old
                        else "dropped" if name not in new else "retyped"
                    )
                    rows.append(
                        (
                            date.fromisoformat(day),
                            name,
                            change,
                            old.get(name),
                            new.get(name),
                        )
                    )
        return create_local_df(
            self.spark, rows, f"{self.date_column} date, {_SCHEMA_CHANGE_SCHEMA}"
        )
