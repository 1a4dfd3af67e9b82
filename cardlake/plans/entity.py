"""Standardization steps shared by all entities: conform, clean, deduplicate, validate, project."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    NumericType,
)

from cardlake.functions.numbers import (
    parse_key,
    format_plain_decimal,
    format_integer_part,
)
from cardlake.functions.text import clean_postal_code
from cardlake.operators.dedup import latest_per_key
from cardlake.operators.rules import (
    ERRORS_COLUMN,
    Rule,
    is_rejected,
    quality_summary,
    tag_violations,
    violations,
)
from cardlake.operators.shape import (
    cast_columns,
    conform_schema,
    fill_defaults,
    filter_without_pushdown,
    index_by_lowercase_name,
    rename_columns,
)

RAW_PREFIX = "raw_"
DEFAULT_VERSION = "default"
# Column listing the headers that were missing from a record's source file or table.
MISSING_COLUMNS = "missing_columns"
# Columns that give a record's position in its source. Deduplication breaks ties by keeping the earliest record.
POSITION_COLUMNS = ("src_row", "file_id", "record_no", "source_position")


@dataclass(frozen=True)
class Field:
    """An input column, matched case-insensitively by its lake ``name`` or its source ``header``.

    ``type`` is its data type in the raw tables; other input types are accepted too.
    """

    name: str
    header: str
    type: str = "string"
    required: bool = False

    @property
    def raw_name(self) -> str:
        return RAW_PREFIX + self.name


class RawValues:
    """Accessors that convert an entity's raw columns from any stored type to the form that the cleaners expect."""

    def __init__(self, types: Mapping[str, DataType]):
        self._types = types

    def _get(self, name: str) -> tuple[Column, DataType]:
        return F.col(RAW_PREFIX + name), self._types[RAW_PREFIX + name]

    def text(self, name: str) -> Column:
        """Return the value as a trimmed string. Numbers use plain notation, since 1.2E7 would be parsed incorrectly."""
        value, data_type = self._get(name)
        if isinstance(data_type, FractionalType):
            return format_plain_decimal(value)
        return (
            value.cast("string")
            if isinstance(data_type, NumericType)
            else F.trim(value.cast("string"))
        )

    def whole_text(self, name: str) -> Column:
        """Like :meth:`text`, but truncate numeric types to their integer part so 12345.0 does not gain a digit."""
        value, data_type = self._get(name)
        if isinstance(data_type, DecimalType):
            return F.substring_index(value.try_cast("string"), ".", 1)
        return (
            format_integer_part(value)
            if isinstance(data_type, FractionalType)
            else self.text(name)
        )

    def postal_code(self, name: str) -> Column:
        """Extract the digits of a postal code. A double only needs its sign and fractional part removed."""
        value, data_type = self._get(name)
        if isinstance(data_type, DoubleType):
            return format_integer_part(F.abs(value))
        return clean_postal_code(self.whole_text(name))

    def integer(self, name: str, target_type: str = "long") -> Column:
        """Parse a key or date part as ``target_type``. Return null if it is non-numeric or overflows."""
        value, data_type = self._get(name)
        return (
            value
            if isinstance(data_type, NumericType)
            else parse_key(value.cast("string"))
        ).try_cast(target_type)


class Standardized(NamedTuple):
    good: DataFrame
    bad: DataFrame
    summary: DataFrame


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type and its standardization plan.

    ``derive`` returns the derived columns in steps; a step may reference columns from earlier steps. Records are
    deduplicated on ``key``, keeping the one with the greatest ``newest_by``. ``costly`` lists the expensive parsed
    columns that the blocking rules read. ``plainly_good`` is a cheap fast-path check that must never pass a record
    rejected under this ``derive`` and these rules; only records that fail it are parsed when selecting rejects.
    """

    name: str
    fields: Sequence[Field]
    derive: Callable[[RawValues], Sequence[Mapping[str, Column]]]
    make_rules: Callable[[], Sequence[Rule]]
    columns: Sequence[str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    costly: Sequence[str] = ()
    version: str = DEFAULT_VERSION
    plainly_good: Callable[[RawValues], Column] | None = None

    def revised(
        self,
        version: str,
        cleaners: Callable[[RawValues], Mapping[str, Column]] = lambda raw: {},
        rules: Callable[[], Sequence[Rule]] = tuple,
    ) -> Entity:
        """Return a copy of this entity under a new ``version``, leaving the original unchanged.

        ``cleaners`` overrides derived column definitions, and the changes propagate to dependent columns. Each rule
        in ``rules`` replaces the existing rule with the same code, or is appended if there is none.
        """
        if version == self.version or not re.fullmatch(r"[A-Za-z0-9][\w.-]*", version):
            raise ValueError(
                f"{version!r} is not a new, plain name for a version of the rules."
            )

        def derive(raw: RawValues) -> list[dict[str, Column]]:
            overrides = dict(cleaners(raw))
            steps = [
                {name: overrides.pop(name, value) for name, value in step.items()}
                for step in self.derive(raw)
            ]
            return [*steps, overrides] if overrides else steps

        def make_rules() -> list[Rule]:
            return list({rule.code: rule for rule in (*self.rules, *rules())}.values())

        return replace(
            self,
            version=version,
            derive=derive,
            make_rules=make_rules,
            plainly_good=None,
        )

    @cached_property
    def rules(self) -> Sequence[Rule]:
        return self.make_rules()

    @cached_property
    def rejected(self) -> Column:
        """Whether a cleaned record violates a blocking rule; never null."""
        return is_rejected(self.rules)

    @cached_property
    def violations(self) -> Column:
        return violations(self.rules)

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    def lacking(self, columns: Sequence[str]) -> list[str]:
        """Return the headers of the required fields missing from ``columns``."""
        present = {name.lower() for name in columns}
        return [
            f.header
            for f in self.fields
            if f.required and not present & {f.name.lower(), f.header.lower()}
        ]

    def conform(self, raw: DataFrame) -> DataFrame:
        """Rename every field to its ``raw_`` name without changing its values. Other columns pass through."""
        name_index = index_by_lowercase_name(raw.columns)
        sources = {
            f: name_index.get(f.name.lower()) or name_index.get(f.header.lower())
            for f in self.fields
        }
        missing_fields = [f for f, source in sources.items() if source is None]
        optional: dict[str, str | Column] = {f.header: f.type for f in missing_fields}
        optional[MISSING_COLUMNS] = F.lit([f.header for f in missing_fields]).cast(
            "array<string>"
        )
        conformed = conform_schema(
            raw, [f.header for f in missing_fields if f.required], optional
        )
        position_casts = {
            name: "long"
            for name, dtype in raw.dtypes
            if name in POSITION_COLUMNS and dtype == "string"
        }
        if position_casts:
            conformed = cast_columns(conformed, position_casts)
        return rename_columns(
            conformed, {source or f.header: f.raw_name for f, source in sources.items()}
        )

    def as_delivered(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Recover the raw rows from cleaned or quarantined records, for reprocessing after a rule change."""
        return records.select(
            *keep, *[F.col(f.raw_name).alias(f.name) for f in self.fields]
        )

    def clean(self, raw: DataFrame) -> DataFrame:
        """Add the derived columns to every record, preserving the source values in ``raw_`` columns."""
        return self._with_working_columns(self.conform(raw))

    def _raw_types(self, df: DataFrame) -> tuple[tuple[str, DataType], ...]:
        raw_names = {f.raw_name for f in self.fields}
        return tuple((f.name, f.dataType) for f in df.schema if f.name in raw_names)

    def _with_working_columns(self, df: DataFrame) -> DataFrame:
        for step in _get_derived_columns(self, self._raw_types(df)):
            df = df.withColumns(dict(step))
        return df

    def deduplicate(self, cleaned: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Keep one record per key within each ``per`` group, regardless of validity. Null keys compare as equal."""
        if not self.key:
            return cleaned
        tiebreak = [name for name in POSITION_COLUMNS if name in cleaned.columns] or [
            f.raw_name for f in self.fields
        ]
        return latest_per_key(cleaned, [*per, *self.key], self.newest_by, tiebreak)

    def prepare(self, raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Clean and deduplicate raw records ahead of validation."""
        return self.deduplicate(self.clean(raw), per)

    def project(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select ``keep`` and the output columns, filling nulls with the defaults."""
        return fill_defaults(records.select(*keep, *self.columns), self.defaults)

    def good(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the prepared records that pass every blocking rule, projected to the output schema."""
        return self.project(
            filter_without_pushdown(records, ~self.rejected, self.costly), keep
        )

    def bad(self, records: DataFrame) -> DataFrame:
        """Return the prepared records that violate a blocking rule, with all columns plus ``dq_errors``."""
        if self.plainly_good:
            records = records.where(
                _needs_full_validation(self, self._raw_types(records))
            )
        rejects = filter_without_pushdown(records, self.rejected, self.costly)
        if self.costly:
            # Re-derive after filtering, so columns that the rules do not read are computed only for the few rejects.
            rejects = self._with_working_columns(rejects)
        return rejects.withColumn(ERRORS_COLUMN, self.violations)

    def accepted(
        self, raw: DataFrame, keep: Sequence[str] = (), per: Sequence[str] = ()
    ) -> DataFrame:
        """Clean, deduplicate and validate raw records, returning the accepted rows."""
        return self.good(self.prepare(raw, per), [*per, *keep])

    def check(self, raw: DataFrame) -> DataFrame:
        """Return every prepared record, accepted or not, with its violated rule codes in ``dq_errors``."""
        return tag_violations(self.prepare(raw), self.rules)

    def standardize(self, raw: DataFrame, etl_date: str) -> Standardized:
        """Return the accepted rows, rejected rows and count summary as lazy DataFrames."""
        records = self.prepare(raw)
        return Standardized(
            self.good(records),
            self.bad(records),
            quality_summary(records, self.rules, etl_date),
        )


@lru_cache(maxsize=64)
def _get_derived_columns(
    entity: Entity, types: tuple[tuple[str, DataType], ...]
) -> Sequence[Mapping[str, Column]]:
    """Build the derived column expressions, cached to avoid repeating hundreds of JVM calls per micro-batch."""
    return entity.derive(RawValues(dict(types)))


@lru_cache(maxsize=64)
def _needs_full_validation(
    entity: Entity, types: tuple[tuple[str, DataType], ...]
) -> Column:
    return ~F.coalesce(entity.plainly_good(RawValues(dict(types))), F.lit(False))


def delivered(header: str) -> Column:
    """Check whether the record's source had this column. Used to skip rules on columns the source did not provide."""
    return ~F.array_contains(MISSING_COLUMNS, header)
