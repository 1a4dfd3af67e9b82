"""Data quality rules: tag violations, split valid from rejected rows, and compute metrics."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.shape import named
from cardlake.storage import materialize

ERRORS_COLUMN = "dq_errors"


@dataclass(frozen=True, eq=False)
class Rule:
    """A check that fails where ``condition`` is true. Blocking rules reject the row; advisory rules only tag it."""

    code: str
    condition: Column
    blocking: bool = True

    @cached_property
    def fails(self) -> Column:
        """The failure condition with null treated as false, so that every row is either accepted or rejected."""
        return F.coalesce(self.condition, F.lit(False))


def is_rejected(rules: Sequence[Rule]) -> Column:
    return reduce(
        operator.or_, (rule.fails for rule in rules if rule.blocking), F.lit(False)
    )


def violations(rules: Sequence[Rule]) -> Column:
    """Return an array of the codes of all rules that a row violates, in rule order."""
    return F.array_compact(
        F.array(*[F.when(rule.fails, rule.code) for rule in rules])
    ).cast("array<string>")


def tag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.withColumn(ERRORS_COLUMN, violations(rules))


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass every blocking rule and rejected rows tagged with ``dq_errors``."""
    rejected = is_rejected(rules)
    return df.where(~rejected), tag_violations(df.where(rejected), rules)


def split_valid_single_pass(
    df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`split_valid`, but evaluate ``df`` only once by materializing it partitioned by outcome.

    Valid rows keep only ``columns``. The two outputs reconcile even if the source changes or is non-deterministic.
    """
    rejected = F.col("_rejected")
    payload = F.when(
        rejected,
        F.struct(
            *map(named, df.drop(ERRORS_COLUMN).columns),
            violations(rules).alias(ERRORS_COLUMN),
        ),
    )
    flagged = df.withColumn("_rejected", is_rejected(rules)).select(
        *columns, payload.alias("_reject"), rejected
    )
    partitioned = materialize(flagged, "outcomes", partition_by="_rejected")
    return partitioned.where(~rejected).select(*columns), partitioned.where(
        rejected
    ).select("_reject.*")


def outcome_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return aggregate expressions for the ``total``, ``good`` and ``bad`` row counts."""
    total = F.count("*")
    rejected = F.count_if(is_rejected(rules))
    return [
        total.alias("total"),
        (total - rejected).alias("good"),
        rejected.alias("bad"),
    ]


def quality_summary(df: DataFrame, rules: Sequence[Rule], etl_date: str) -> DataFrame:
    """Return one row with ``etl_date``, ``total``, ``good`` and ``bad``, computed in a single pass."""
    return df.agg(*outcome_counts(rules)).select(
        F.lit(str(etl_date)).alias("etl_date"), "*"
    )


def failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with the number of rows checked, failed, and rejected by that rule alone."""
    flags = [F.col(f"fails_{i}") for i in range(len(rules))]
    flagged = df.select(
        *[rule.fails.alias(f"fails_{i}") for i, rule in enumerate(rules)]
    )
    blocking_failures = sum(
        (flag.cast("int") for flag, rule in zip(flags, rules) if rule.blocking),
        F.lit(0),
    )
    rule_metrics = [
        F.struct(
            F.lit(rule.code).alias("code"),
            F.lit(rule.blocking).alias("blocking"),
            F.count("*").alias("checked_rows"),
            F.count_if(flag).alias("failed_rows"),
            F.count_if(flag & (blocking_failures == 1) & F.lit(rule.blocking)).alias(
                "sole_cause_rows"
            ),
        )
        for flag, rule in zip(flags, rules)
    ]
    return flagged.agg(F.array(*rule_metrics).alias("rules")).select(F.inline("rules"))
