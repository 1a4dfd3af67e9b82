"""User and merchant dimensions, and the denormalized transactions table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.labels import UNKNOWN
from cardlake.operators.joins import lookup
from cardlake.plans.cards import CARD_KEY

WIDE_TRANSACTION_COLUMNS = (
    "src_row",
    *CARD_KEY,
    "transaction_datetime",
    "amount",
    "use_chip",
    "merchant_name",
    "merchant_state",
    "mcc",
    "is_fraud",
)


def snapshot_diff(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed between two snapshots, with the names of the changed columns."""
    value_cols = sorted(set(old_df.columns) - {key})
    joined_df = old_df.select(key, F.struct(*value_cols).alias("old")).join(
        new_df.select(key, F.struct(*value_cols).alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_cols = [
        F.when(
            (change_type == "changed")
            & ~F.col("old")[name].eqNullSafe(F.col("new")[name]),
            name,
        )
        for name in value_cols
    ]
    return joined_df.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key,
        change_type.alias("change_type"),
        F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
    )


def enrich_with_dimensions(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join non-sensitive card and cardholder attributes to each transaction, with nulls where unmatched.

    ``keys_df`` is a cheaper-to-scan source of the transactions' card keys, used to detect skewed keys.
    """
    keys_df = transactions if keys_df is None else keys_df
    card_dim = cards.select(
        *CARD_KEY,
        F.lit(True).alias("card_found"),
        "card_provider",
        "card_type",
        "credit_limit_amount",
    )
    user_dim = users.select(
        "user_id",
        F.lit(True).alias("user_found"),
        "gender",
        "fico_score",
        F.col("state").alias("home_state"),
    )
    with_cards_df = lookup(
        transactions.select(*WIDE_TRANSACTION_COLUMNS),
        card_dim,
        CARD_KEY,
        sized_by=keys_df,
    )
    enriched_df = lookup(with_cards_df, user_dim, ["user_id"], sized_by=keys_df)
    states_known = ~F.col("merchant_state").isin("", UNKNOWN) & (
        F.col("home_state") != ""
    )
    out_of_state = F.when(
        states_known, F.upper("merchant_state") != F.upper("home_state")
    )
    return enriched_df.fillna(False, ["card_found", "user_found"]).withColumn(
        "out_of_state", out_of_state
    )


def merchant_directory(transactions: DataFrame) -> DataFrame:
    """Return one row per merchant, with the most frequent category and city in its transactions.

    A grouping-sets aggregation counts rows per merchant by category, city and user, and a second aggregation reduces
    those counts. Both use partial aggregation, so the cost of a skewed merchant is bounded by its distinct values.
    """
    city = F.upper("merchant_city")
    cleaned_df = transactions.where(F.col("merchant_name") != UNKNOWN).select(
        "merchant_name",
        F.nullif(F.col("mcc"), F.lit(UNKNOWN)).alias("mcc"),
        F.when(~city.isin("", UNKNOWN), city).alias("city"),
        "user_id",
        "transaction_datetime",
    )
    cols = ("mcc", "city", "user_id")
    counts_df = cleaned_df.groupingSets(
        [["merchant_name", name] for name in cols], "merchant_name", *cols
    ).agg(
        F.count("*").alias("rows"),
        F.min("transaction_datetime").alias("first"),
        F.max("transaction_datetime").alias("last"),
    )

    def most_frequent(col_name: str) -> Column:
        return F.min(
            F.when(
                F.isnotnull(col_name),
                F.struct((-F.col("rows")).alias("rank"), col_name),
            )
        )[col_name]

    return counts_df.groupBy("merchant_name").agg(
        most_frequent("mcc").alias("mcc"),
        most_frequent("city").alias("main_city"),
        F.count("mcc").alias("mcc_count"),
        F.count("city").alias("city_count"),
        F.sum(F.when(F.isnotnull("user_id"), F.col("rows"))).alias("transaction_count"),
        F.count("user_id").alias("user_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
