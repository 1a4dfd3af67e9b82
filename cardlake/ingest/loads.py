"""Load source files into warehouse tables as is, without cleaning."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.shape import SchemaError
from cardlake.plans import cards, users
from cardlake.sources.csv_files import parse_csv_records
from cardlake.sources.files import select_parse_columns
from cardlake.sources.json_fields import (
    FieldColumn,
    cast_to_number,
    parse_json_records,
    select_fields,
    summarize_fields,
)
from cardlake.sources.warehouse import Warehouse, load_table
from cardlake.storage import releasing_work_tables

log = logging.getLogger(__name__)

NAMESPACE = "banking_data"
CARDS_TABLE = "credit_cards"
USERS_TABLE = "users"

# A feed that uses values as keys can produce more fields than a table supports. Loading fails above this limit.
MAX_COLUMNS = 10_000

# Fixed columns of the users table, keyed by field path. Any other field becomes a column with an inferred type.
USER_COLUMNS = {f.header.lower(): (f.name, f.type) for f in users.FEED_FIELDS} | {
    "contact.email": ("contact_email", "string"),
    "contact.phone.home": ("contact_phone_home", "string"),
    "contact.phone.mobile": ("contact_phone_mobile", "string"),
    "tags": ("tags", "array<string>"),
}

# The narrowest column type for each set of observed JSON types. Any other combination falls back to string.
_DETECTED_TYPES = {
    frozenset({"integer"}): "long",
    frozenset({"float"}): "double",
    frozenset({"integer", "float"}): "double",
    frozenset({"boolean"}): "boolean",
    frozenset({"array"}): "array<string>",
}


def _load_table(df: DataFrame, target: Warehouse, namespace: str, table: str) -> int:
    row_count = load_table(df, target, namespace, table)
    log.info(
        "%s.%s now has %d rows in columns %s", namespace, table, row_count, df.columns
    )
    return row_count


def load_cards(
    files: DataFrame,
    target: Warehouse,
    namespace: str = NAMESPACE,
    table: str = CARDS_TABLE,
) -> int:
    """Overwrite the cards table with all records from the CSV ``files`` and return its row count."""
    df = parse_csv_records(select_parse_columns(files), cards.FIELDS)
    return _load_table(
        df.select("file_id", "record_no", *[f.name for f in cards.FIELDS]),
        target,
        namespace,
        table,
    )


def detect_columns(
    records_df: DataFrame,
    declared: Mapping[str, tuple[str, str]],
    most_columns: int = MAX_COLUMNS,
) -> list[FieldColumn]:
    """Infer a column for each field in the parsed records. ``declared`` columns, keyed by lowercase path, go first."""

    def get_distinct_types(fields_df: DataFrame) -> DataFrame:
        overflows = (F.col("json_type") == "integer") & cast_to_number(
            F.col("value").cast("string"), "long"
        ).isNull()
        json_type = F.when(overflows, "string").otherwise(F.col("json_type"))
        return fields_df.select("keys", json_type.alias("json_type")).distinct()

    types_df = (
        summarize_fields(records_df, get_distinct_types)
        .groupBy("keys")
        .agg(F.collect_set("json_type"))
    )
    key_variants = defaultdict(list)
    json_types = defaultdict(frozenset)
    field_rows = types_df.take(most_columns + 1)
    for keys, observed_types in sorted(field_rows):
        path = ".".join(keys).lower()
        key_variants[path].append(tuple(keys))
        json_types[path] |= set(observed_types) - {"null"}
    if max(len(field_rows), len(key_variants.keys() | declared.keys())) > most_columns:
        raise SchemaError(
            f"The feed has more than {most_columns} different fields; it may be using values as keys."
        )

    columns = [
        FieldColumn(name, data_type, key_variants[path])
        for path, (name, data_type) in declared.items()
    ]
    used_names = {"file_id", "record_no", *(column.name for column in columns)}
    for path in sorted(key_variants.keys() - declared.keys()):
        name = re.sub(r"[^a-z0-9]+", "_", path).strip("_") or "field"
        while name in used_names:
            name += "_"
        used_names.add(name)
        columns.append(
            FieldColumn(
                name,
                _DETECTED_TYPES.get(json_types[path], "string"),
                key_variants[path],
            )
        )
    return columns


def flatten_records(
    files: DataFrame,
    declared: Mapping[str, tuple[str, str]],
    most_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Flatten the JSON ``files`` to one row per valid record and one column per field. Arrays are not exploded."""
    records_df = parse_json_records(select_parse_columns(files))
    return select_fields(records_df, detect_columns(records_df, declared, most_columns))


@releasing_work_tables()
def load_users(
    files: DataFrame,
    target: Warehouse,
    namespace: str = NAMESPACE,
    table: str = USERS_TABLE,
) -> int:
    """Overwrite the users table with the flattened records from the JSON ``files`` and return its row count."""
    return _load_table(flatten_records(files, USER_COLUMNS), target, namespace, table)
