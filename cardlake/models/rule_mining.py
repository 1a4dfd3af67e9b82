"""Mine advisory data quality rules from historical records and evaluate them on new records.

Five rule types are supported: not null, numeric range, allowed values, allowed formats and functional dependency.
Records are first aggregated into value counts, and all rules are mined from those counts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, NumericType, StringType

from cardlake.functions import value_pattern
from cardlake.functions.labels import UNKNOWN
from cardlake.operators.joins import lookup
from cardlake.operators.quantiles import exact_quantiles
from cardlake.operators.rules import Rule, tag_violations

# Minimum historical pass rate and record count required to suggest a rule.
MIN_CONFIDENCE = 0.97
MIN_RECORDS = 50
# A range starts from these quantiles, which exclude outliers, and is then extended to the most extreme historical
# values within a margin, given as a fraction of its width.
CORE_QUANTILES = {"core_low": Fraction(1, 100), "core_high": Fraction(99, 100)}
RANGE_MARGIN = 0.25
# An allowed value or format must reach this fraction of the column's average frequency and this share of all rows.
MIN_RELATIVE_FREQUENCY = 0.05
MIN_SHARE = 0.0005
# Distinct counts are approximate, and dirty data inflates them slightly.
COUNT_TOLERANCE = 1.5
# Number of records a task buffers and aggregates at a time.
RECORDS_PER_BATCH = 500_000

_RULE_KEY = ["entity", "kind", "column_name", "depends_on"]
_COUNTS_SCHEMA = "subject int, given string, value string, past long, new long"
_PATTERN_SQL = "regexp_replace(regexp_replace(%s, '[A-Za-z]+', 'A'), '[0-9]+', '9')"


@dataclass(frozen=True)
class RuleCandidates:
    """Candidate columns for each rule type. A dependency is a (determinant, dependent) column pair."""

    ranges: Sequence[str] = ()
    values: Sequence[str] = ()
    formats: Sequence[str] = ()
    dependencies: Sequence[tuple[str, str]] = ()


def generate_rule_candidates(
    df: DataFrame, exclude: Collection[str] = ()
) -> RuleCandidates:
    """Return all candidate rules applicable to the column types.

    A determinant must be a string column whose cardinality is at least that of its dependent, within a tolerance.
    """
    types = {f.name: f.dataType for f in df.schema if f.name not in exclude}
    strings = [name for name, dtype in types.items() if isinstance(dtype, StringType)]
    discrete = [
        name
        for name, dtype in types.items()
        if isinstance(dtype, StringType | IntegerType | BooleanType)
    ]
    distinct = df.agg(
        *(F.approx_count_distinct(name).alias(name) for name in discrete)
    ).first()
    pairs = [
        (a, b)
        for a in strings
        for b in discrete
        if a != b and 1 < distinct[b] <= COUNT_TOLERANCE * distinct[a]
    ]
    return RuleCandidates(
        [name for name, dtype in types.items() if isinstance(dtype, NumericType)],
        discrete,
        strings,
        pairs,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= RECORDS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _partial_counts(
    pairs: Sequence[tuple[str, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the values of each column pair. Each column is dictionary-encoded once and reused across pairs."""
    for table in _coalesce_batches(batches):
        encoded = {
            name: table[name].combine_chunks().dictionary_encode()
            for name in set().union(*pairs)
        }
        for pair_index, (given_col, value_col) in enumerate(pairs):
            indices = {
                "given": encoded[given_col].indices,
                "value": encoded[value_col].indices,
            }
            groups = pa.table(
                indices | {"past": table["past"], "new": table["new"]}
            ).group_by(list(indices), False)
            sums = groups.aggregate([("past", "sum"), ("new", "sum")])
            key_columns = {
                "subject": pa.repeat(pa.scalar(pair_index, pa.int32()), len(sums)),
                "given": encoded[given_col].dictionary.take(sums["given"]),
                "value": encoded[value_col].dictionary.take(sums["value"]),
            }
            yield from pa.table(
                key_columns | {"past": sums["past_sum"], "new": sums["new_sum"]}
            ).to_batches()


def compute_value_counts(
    df: DataFrame, entity: str, is_new: Column, candidates: RuleCandidates
) -> DataFrame:
    """Count the ``past`` and ``new`` records per value for every candidate rule of one entity.

    There are dozens of candidates, so tasks aggregate by column instead of exploding each record per candidate.
    """
    rule_specs = [
        *[("range", name, "") for name in candidates.ranges],
        *[("values", name, "") for name in candidates.values],
        *[("format", name, "") for name in candidates.formats],
        *[
            ("dependency", dependent, determinant)
            for determinant, dependent in candidates.dependencies
        ],
    ]
    input_names = dict.fromkeys(name for _, *names in rule_specs for name in names)
    aliases = {name: f"_{index}" for index, name in enumerate(input_names)}
    strings = (
        (F.col(name) if name else F.lit("")).cast("string").alias(alias)
        for name, alias in aliases.items()
    )
    flags = (
        F.when(cond, 1).otherwise(0).alias(name)
        for name, cond in (("past", ~is_new), ("new", is_new))
    )
    count_fn = partial(
        _partial_counts,
        [(aliases[determinant], aliases[name]) for _, name, determinant in rule_specs],
    )
    counts = (
        df.select(*strings, *flags)
        .mapInArrow(count_fn, _COUNTS_SCHEMA)
        .groupBy("subject", "given", "value")
        .agg(F.sum("past").alias("past"), F.sum("new").alias("new"))
    )
    key_cols = [
        F.lit(list(values))[F.col("subject")].alias(name)
        for name, values in zip(_RULE_KEY[1:], zip(*rule_specs))
    ]
    return counts.select(
        F.lit(entity).alias("entity"), *key_cols, "given", "value", "past", "new"
    )


def _aggregate_rule_counts(
    facts: DataFrame, passes: Column, *extra_aggs: Column
) -> DataFrame:
    pass_counts = [
        F.sum(F.when(passes, F.col(name)).otherwise(0)).alias(f"{name}_kept")
        for name in ("past", "new")
    ]
    return facts.groupBy(*_RULE_KEY).agg(
        F.sum("past").alias("past"),
        F.sum("new").alias("new"),
        *pass_counts,
        *extra_aggs,
    )


def _join_rule_parameters(facts: DataFrame, params_df: DataFrame) -> DataFrame:
    """Broadcast-join ``params_df``, which has one row per candidate rule regardless of the record count."""
    return facts.join(F.broadcast(params_df), _RULE_KEY)


def _not_null_rules(facts: DataFrame) -> DataFrame:
    column_counts = facts.where(F.col("kind").isin("range", "values"))
    stats = (
        _aggregate_rule_counts(column_counts, F.isnotnull("value"))
        .withColumn("kind", F.lit("not_null"))
        .distinct()
    )
    return stats.withColumn(
        "condition", F.format_string("%s IS NOT NULL", "column_name")
    )


def _range_rules(facts: DataFrame) -> DataFrame:
    number = F.col("number")
    numeric_df = facts.where(F.col("kind") == "range").withColumn(
        "number", F.col("value").try_cast("double")
    )
    numeric_df = numeric_df.where(number.isNotNull())
    quantiles_df = exact_quantiles(
        numeric_df.where(F.col("past") > 0), _RULE_KEY, "number", CORE_QUANTILES, "past"
    )
    margin = RANGE_MARGIN * (F.col("core_high") - F.col("core_low"))
    inlier = F.when(
        (F.col("past") > 0)
        & number.between(F.col("core_low") - margin, F.col("core_high") + margin),
        number,
    )
    bounds = (
        _join_rule_parameters(numeric_df, quantiles_df)
        .groupBy(*_RULE_KEY)
        .agg(F.min(inlier).alias("low"), F.max(inlier).alias("high"))
    )
    condition = F.first(
        F.format_string("%s BETWEEN %s AND %s", "column_name", "low", "high")
    ).alias("condition")
    return _aggregate_rule_counts(
        _join_rule_parameters(numeric_df, bounds),
        number.between(F.col("low"), F.col("high")),
        condition,
    )


def _membership_rules(facts: DataFrame) -> DataFrame:
    is_format = F.col("kind") == "format"
    normalized = (
        F.when(is_format, value_pattern(F.col("value")))
        .otherwise(F.col("value"))
        .alias("value")
    )
    counts = facts.where(
        F.col("kind").isin("values", "format") & F.isnotnull("value")
    ).groupBy(*_RULE_KEY, normalized)
    counts = counts.agg(F.sum("past").alias("past"), F.sum("new").alias("new"))
    avg_count = F.avg(F.nullif(F.col("past"), F.lit(0)))
    min_count = F.greatest(
        MIN_RELATIVE_FREQUENCY * avg_count, MIN_SHARE * F.sum("past"), F.lit(1)
    )
    thresholds = counts.groupBy(*_RULE_KEY).agg(min_count.alias("needed"))

    # At most 1 / MIN_SHARE values can be frequent, which bounds the size of the collected list.
    is_frequent = F.col("past") >= F.col("needed")
    literal = F.format_string("'%s'", F.regexp_replace("value", r"(['\\])", r"\\$1"))
    allowed = F.sort_array(F.collect_list(F.when(is_frequent, literal))).alias(
        "allowed"
    )
    stats = _aggregate_rule_counts(
        _join_rule_parameters(counts, thresholds), is_frequent, allowed
    )

    operand_sql = F.when(is_format, F.format_string(_PATTERN_SQL, "column_name"))
    operand_sql = operand_sql.otherwise(
        F.format_string("CAST(%s AS STRING)", "column_name")
    )
    condition = F.format_string(
        "%s IN (%s)", operand_sql, F.array_join("allowed", ", ")
    )
    return stats.withColumn("condition", condition).drop("allowed")


def get_dominant_values(facts: DataFrame) -> DataFrame:
    """Return the most frequent past dependent value (``usual``) per dependency and determinant value (``given``)."""
    pairs = facts.where(
        (F.col("kind") == "dependency")
        & ~F.col("given").isin("", UNKNOWN)
        & ~F.col("value").isin("", UNKNOWN)
    )
    dominant = F.max(F.struct("past", "value", "new")).alias("usual")
    stats = pairs.groupBy(*_RULE_KEY, "given").agg(
        dominant, F.sum("past").alias("past"), F.sum("new").alias("new")
    )
    return stats.where(F.col("past") > 0)


def _dependency_rules(facts: DataFrame) -> DataFrame:
    """Mine functional dependencies. A record passes if it has the dominant value for its determinant value.

    The first record with each determinant value passes trivially and is not counted, nor are new records with an
    unseen determinant value. Near-constant columns are excluded as dependents.
    """
    counts = facts.where(
        (F.col("kind") == "values") & ~F.col("value").isin("", UNKNOWN)
    )
    top_shares = counts.groupBy("entity", "column_name").agg(
        F.try_divide(F.max("past"), F.sum("past")).alias("share")
    )
    stats = (
        get_dominant_values(facts)
        .groupBy(*_RULE_KEY)
        .agg(
            F.sum(F.col("past") - 1).alias("past"),
            F.sum("new").alias("new"),
            F.sum(F.col("usual.past") - 1).alias("past_kept"),
            F.sum("usual.new").alias("new_kept"),
        )
    )
    template = f"CAST(%1$s AS STRING) IN ('', '{UNKNOWN}', usual_%1$s_for_%2$s)"
    non_constant = stats.join(
        top_shares.where(F.col("share") < MIN_CONFIDENCE),
        ["entity", "column_name"],
        "left_semi",
    )
    return non_constant.withColumn(
        "condition", F.format_string(template, "column_name", "depends_on")
    )


def suggest_rules(facts: DataFrame) -> DataFrame:
    """Return the rules supported by historical records, given the materialized output of :func:`compute_value_counts`.

    ``condition`` is the Spark SQL predicate a record should satisfy. For a dependency it references the dominant
    value, which :func:`apply_rules` looks up. Pass rates are reported for both historical and new records to expose
    drift.
    """
    evaluated = reduce(
        DataFrame.unionByName,
        (
            miner(facts)
            for miner in (
                _not_null_rules,
                _range_rules,
                _membership_rules,
                _dependency_rules,
            )
        ),
    )
    is_supported = (F.col("past") >= MIN_RECORDS) & (
        F.col("past_kept") >= MIN_CONFIDENCE * F.col("past")
    )
    return evaluated.where(is_supported).select(
        "entity",
        "kind",
        "column_name",
        F.nullif(F.col("depends_on"), F.lit("")).alias("depends_on"),
        "condition",
        F.col("past").alias("past_rows"),
        F.try_divide("past_kept", "past").alias("past_pass_rate"),
        F.col("new").alias("new_rows"),
        F.try_divide("new_kept", "new").alias("new_pass_rate"),
    )


def format_rule_code(suggestion: Row) -> str:
    return "_".join(
        filter(None, (suggestion.column_name, suggestion.kind, suggestion.depends_on))
    )


def apply_rules(
    df: DataFrame, suggestions: Iterable[Row], dominant_df: DataFrame | None = None
) -> DataFrame:
    """Add ``dq_errors``, listing the approved ``suggestions`` that each record violates.

    Dependency rules require ``dominant_df``, the output of :func:`get_dominant_values`.
    """
    suggestions, joined = list(suggestions), df
    for rule in (suggestion for suggestion in suggestions if suggestion.depends_on):
        lookup_df = dominant_df.where(
            reduce(
                lambda a, b: a & b, (F.col(name) == rule[name] for name in _RULE_KEY)
            )
        )
        names = (rule.depends_on, f"usual_{rule.column_name}_for_{rule.depends_on}")
        joined = lookup(
            joined,
            lookup_df.select("given", "usual.value").toDF(*names),
            [rule.depends_on],
            sized_by=df,
        )
    rules = [
        Rule(format_rule_code(rule), ~F.expr(rule.condition), blocking=False)
        for rule in suggestions
    ]
    return tag_violations(joined, rules).drop(*(set(joined.columns) - set(df.columns)))
