"""Discover and extract nested fields from JSON records using Spark variants, without a predefined schema.

A field is a key with a non-object value; arrays are not flattened. Numbers are stored as strings with a type marker, so
that values such as ``1.50`` or a 40-digit number keep their original representation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import setting
from cardlake.sources.json_files import (
    TYPE_MARKER,
    json_records,
    add_type_markers,
    strip_type_markers,
)
from cardlake.storage import materialize

# Nesting levels flattened per pass. Only more deeply nested objects need another pass.
LEVELS_PER_PASS = 3
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_SHREDDING_CONF = "spark.sql.variant.writeShredding.enabled"


class FieldColumn(NamedTuple):
    """The output column for a JSON field, with every spelling of the field's key path."""

    name: str
    type: str
    spellings: Sequence[tuple[str, ...]]


def parse_json_records(files_df: DataFrame) -> DataFrame:
    """Parse and materialize the valid records, with the file columns, ``record_no`` and the variant ``record``.

    For duplicate keys, the last value wins. Variant shredding is disabled because a feed may have any number of keys.
    """
    spark = files_df.sparkSession
    valid_df = json_records(files_df).where(~F.col("corrupt"))
    with setting(spark, _ALLOW_DUPLICATE_KEYS_CONF, "true"), setting(
        spark, _SHREDDING_CONF, "false"
    ):
        parsed_df = valid_df.withColumn(
            "record", F.parse_json(add_type_markers(F.col("text")))
        )
        return materialize(parsed_df.drop("layout", "corrupt", "text"), "json-records")


def _json_type(value: Column) -> Column:
    """Classify a value as string, integer (no fraction or exponent), float, boolean, array, object or null."""
    text = value.try_cast("string")
    return (
        F.when(text.isNull(), "null")
        .when(
            text.startswith(TYPE_MARKER),
            F.when(text.rlike("[.eE]"), "float").otherwise("integer"),
        )
        .when(~text.substr(1, 1).isin(*"{[tf"), "string")
        .otherwise(F.lower(F.substring_index(F.schema_of_variant(value), "<", 1)))
    )


def _explode_members(objects_df: DataFrame) -> DataFrame:
    """Explode objects up to ``LEVELS_PER_PASS`` levels deep. Other values are kept and empty objects are dropped."""
    explode = objects_df.sparkSession.tvf.variant_explode_outer
    is_object = F.col("json_type") == "object"
    passthrough_cols = objects_df.drop("keys", "value", "json_type").columns
    for _ in range(LEVELS_PER_PASS):
        parents_df = objects_df.withColumnRenamed("value", "parent").withColumn(
            "object", F.when(is_object, F.col("parent"))
        )
        members_df = parents_df.lateralJoin(explode(F.col("object").outer())).where(
            ~is_object | F.col("key").isNotNull()
        )
        key_path = (
            F.when(is_object, F.array_append("keys", F.col("key")))
            .otherwise(F.col("keys"))
            .alias("keys")
        )
        json_type = (
            F.when(is_object, _json_type(F.col("value")))
            .otherwise(F.col("json_type"))
            .alias("json_type")
        )
        objects_df = members_df.select(
            *passthrough_cols,
            key_path,
            F.coalesce("value", "parent").alias("value"),
            json_type,
        )
    return objects_df


def summarize_fields(
    records_df: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` to the records' fields, a few nesting levels per pass, and union the results.

    ``summarize`` receives one row per field, with the record's columns, the key path in its original spelling
    (``keys``), the ``value`` and the ``json_type``. It aggregates these rows and must group by ``json_type``.
    """
    root_cols = {"keys": F.array().cast("array<string>"), "json_type": F.lit("object")}
    objects_df = records_df.withColumnRenamed("record", "value").withColumns(root_cols)
    summaries = []
    is_object = F.col("json_type") == "object"
    while True:
        members_df = _explode_members(objects_df)
        summaries.append(materialize(summarize(members_df), "json-fields"))
        if summaries[-1].where(is_object).isEmpty():
            return reduce(DataFrame.union, summaries).where(~is_object)
        with setting(records_df.sparkSession, _SHREDDING_CONF, "false"):
            objects_df = materialize(members_df.where(is_object), "json-objects")


def _get_nested_field(record: Column, key_path: Sequence[str]) -> Column:
    """Return the variant at ``key_path``, matching keys exactly, or null if it is missing."""
    for key in key_path:
        if re.fullmatch(r"[\w .-]+", key):
            record = F.try_variant_get(record, f'$["{key}"]', "variant")
        else:
            # Variant paths cannot express every key, so fall back to a map lookup.
            record = F.try_element_at(
                F.try_variant_get(record, "$", "map<string,variant>"), F.lit(key)
            )
    return record


def _restore_original_text(text: Column) -> Column:
    unmarked = F.when(
        text.startswith(TYPE_MARKER) | text.endswith(TYPE_MARKER),
        F.btrim(text, F.lit(TYPE_MARKER)),
    ).otherwise(strip_type_markers(text))
    return F.when(text.contains(TYPE_MARKER), unmarked).otherwise(text)


def cast_to_number(text: Column, number_type: str) -> Column:
    """Cast a field's text to ``number_type``; null unless it is a number in range. A long needs an integer literal."""
    return F.when(
        text.startswith(TYPE_MARKER), F.substr(text, F.lit(2)).try_cast(number_type)
    )


def _cast_values(values: Column, column_type: str) -> Column:
    """Cast all fields of one column type in a single expression, keeping the plan small for any number of fields."""

    def to_text(value: Column, text: Column) -> Column:
        return F.when(
            ~text.startswith("{") | (F.schema_of_variant(value) == "STRING"),
            _restore_original_text(text),
        )

    if column_type == "string":
        return F.transform(
            values, lambda value: to_text(value, value.try_cast("string"))
        )
    if column_type == "array<string>":
        return F.transform(
            values,
            lambda value: F.transform(
                value.try_cast(column_type), _restore_original_text
            ),
        )
    if column_type == "boolean":
        return F.transform(values, lambda value: value.try_cast(column_type))
    return F.transform(
        values, lambda value: cast_to_number(value.try_cast("string"), column_type)
    )


def select_fields(records_df: DataFrame, columns: Sequence[FieldColumn]) -> DataFrame:
    """Replace ``record`` with columns of type string, long, double, boolean or array of strings.

    A type mismatch yields null, except that any non-object value can be read as a string. If a record has several
    spellings of a key path, the first takes precedence.
    """
    fields_by_type = defaultdict(list)
    output_cols = []
    record = F.col("record")
    for name, dtype, spellings in columns:
        candidates = (
            F.col(f"_{dtype}")[len(fields_by_type[dtype]) + i]
            for i in range(len(spellings))
        )
        output_cols.append(
            (F.coalesce(*candidates) if spellings else F.lit(None).cast(dtype)).alias(
                name
            )
        )
        fields_by_type[dtype] += [
            _get_nested_field(record, key_path) for key_path in spellings
        ]
    typed_arrays = {
        f"_{dtype}": _cast_values(F.array(*values), dtype)
        for dtype, values in fields_by_type.items()
        if values
    }
    return records_df.withColumns(typed_arrays).select(
        *records_df.drop("record").columns, *output_cols
    )
