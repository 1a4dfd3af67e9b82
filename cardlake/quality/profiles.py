"""Data profiling of raw string columns, run before cleaning masks issues in the source data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import labels, value_pattern
from cardlake.operators.shape import filter_without_pushdown, melt
from cardlake.plans import TRANSACTIONS
from cardlake.session import create_local_df

# Maps each raw categorical column to a predicate: do the cleaning rules recognize this trimmed, lowercased label?
KNOWN_LABELS: Mapping[str, Callable[[Column], Column]] = {
    "use_chip": lambda label: labels.classify_channel(label) != labels.UNKNOWN,
    "is_fraud_": lambda label: label.isin(
        *labels.FLAG_TRUE_WORDS, *labels.FLAG_FALSE_WORDS
    ),
    "has_chip": lambda label: labels.clean_boolean(label).isNotNull(),
    "card_on_dark_web": lambda label: labels.clean_boolean(label).isNotNull(),
    "card_type": lambda label: labels.starts_with_one_of(
        label, sum(labels.CARD_TYPE_PREFIXES.values(), ())
    ),
    "gender": lambda label: labels.normalize_gender(label) != labels.UNKNOWN,
}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` by ``column_name`` and ``value`` for several columns in one scan and one pre-aggregated shuffle."""
    return (
        melt(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column without exposing its values.

    Reports null, blank and padded counts, exact cardinality, maximum length and the most frequent value's count.
    """
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value, row_count = F.col("value"), F.col("rows")
    # Add a zero count for every column so that an empty table still gets one profile row per column.
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, value string, rows long",
    )

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0)).alias(name)

    return (
        value_counts(df, columns)
        .unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull(), "null_count"),
            count_rows_where(F.trim(value) == "", "blank_count"),
            count_rows_where(
                (F.trim(value) != "") & (F.trim(value) != value), "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
        )
    )


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format patterns, with their share of non-null rows and minimum value as an example."""
    trimmed_value = F.trim("value")
    patterns = (
        value_counts(df, columns)
        .where(F.isnotnull("value"))
        .groupBy("column_name", value_pattern(trimmed_value).alias("pattern"))
        .agg(F.sum("rows").alias("row_count"), F.min(trimmed_value).alias("example"))
    )
    # One row per column, computed by a count-only scan.
    totals = melt(
        df.agg(*[F.count(name).alias(name) for name in columns]),
        columns,
        value_type="long",
    )
    share = (F.col("row_count") / F.col("value")).alias("share")
    joined = patterns.join(F.broadcast(totals), "column_name")
    return joined.select("column_name", "pattern", "row_count", share, "example")


def find_unmapped_labels(df: DataFrame) -> DataFrame:
    """Return the labels in ``df`` that the category rules do not recognize and silently map to a default."""
    columns = [name for name in df.columns if name in KNOWN_LABELS]
    label = F.col("raw_label")
    is_known = F.coalesce(
        *[
            F.when(F.col("column_name") == name, KNOWN_LABELS[name](label))
            for name in columns
        ]
    )
    grouped = value_counts(df, columns).groupBy(
        "column_name", F.lower(F.trim("value")).alias("raw_label")
    )
    label_counts = grouped.agg(F.sum("rows").alias("row_count"))
    # Filter after aggregating so the predicate is evaluated once per label rather than once per row.
    return filter_without_pushdown(
        label_counts, (label != "") & ~is_known, ["row_count"]
    )


def find_lossy_parses(raw: DataFrame) -> DataFrame:
    """Return accepted transactions whose amount or time lenient cleaning may have misparsed, one row per issue."""
    accepted = TRANSACTIONS.accepted(
        raw, keep=["src_row", "raw_amount", "raw_txn_time"]
    )
    amount = F.trim("raw_amount")
    time = F.trim("raw_txn_time")
    checks = {
        "parentheses": (amount, amount.contains("(")),
        "decimal_comma": (
            amount,
            amount.contains(",") & amount.rlike(",[0-9]{1,2}(?![0-9])"),
        ),
        "rounded": (amount, amount.rlike(r"\.[0-9]{3}")),
        "pm_ignored": (
            time,
            F.lower(time).contains("pm") & (F.hour("transaction_datetime") < 12),
        ),
        "time_defaulted": (time, ~time.rlike(r"\A\s*[0-9]{1,2}:[0-9]{2}")),
    }
    issues = [
        F.when(
            condition,
            F.struct(F.lit(issue).alias("issue"), raw_value.alias("raw_value")),
        )
        for issue, (raw_value, condition) in checks.items()
    ]
    flagged = accepted.select(
        "src_row",
        F.explode(F.array(*issues)).alias("found"),
        "amount",
        "transaction_datetime",
    )
    return (
        flagged.where(F.isnotnull("found"))
        .select("src_row", "found.*", "amount", "transaction_datetime")
        .distinct()
    )
