"""Cross-table integrity checks on transactions, cards and users that single-table rules cannot express."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import month_number
from cardlake.operators.joins import lookup
from cardlake.plans import Entity
from cardlake.plans.cards import CARD_KEY

# Payment card numbers have 13 to 19 digits.
CARD_NUMBER_LENGTHS = (13, 19)


def get_key_outcomes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return every key in the raw table with an ``accepted`` flag for its deduplicated record."""
    return entity.prepare(raw).select(*entity.key, (~entity.rejected).alias("accepted"))


def find_orphan_references(
    transactions: DataFrame, card_outcomes: DataFrame, user_outcomes: DataFrame
) -> DataFrame:
    """Return the users and cards that are referenced by accepted rows but are quarantined or missing.

    Transactions are pre-aggregated by card, so no join processes more than one row per card.
    """

    def find_orphans(
        children: DataFrame, parents: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        counts = children.groupBy("check_name", *join_keys).agg(
            F.sum("rows").alias("orphan_rows")
        )
        unmatched = counts.join(parents, list(join_keys), "left").where(
            ~F.col("accepted").eqNullSafe(True)
        )
        return unmatched.withColumn("parent_quarantined", F.isnotnull("accepted")).drop(
            "accepted"
        )

    def add_check_name(name: str, children: DataFrame) -> DataFrame:
        return children.withColumn("check_name", F.lit(name))

    txn_counts = transactions.groupBy(*CARD_KEY).agg(F.count("*").alias("rows"))
    cards = card_outcomes.where("accepted").select(*CARD_KEY, F.lit(1).alias("rows"))
    user_orphans = find_orphans(
        add_check_name("transaction_user", txn_counts).unionByName(
            add_check_name("card_user", cards)
        ),
        user_outcomes,
        ["user_id"],
    )
    card_orphans = find_orphans(
        add_check_name("transaction_card", txn_counts), card_outcomes, CARD_KEY
    )
    return card_orphans.unionByName(user_orphans, allowMissingColumns=True).select(
        "check_name", *CARD_KEY, "orphan_rows", "parent_quarantined"
    )


def find_card_count_mismatches(users: DataFrame, card_outcomes: DataFrame) -> DataFrame:
    """Return users whose declared and accepted card counts differ, and whether quarantined cards explain the gap."""
    card_counts = card_outcomes.groupBy("user_id").agg(
        F.count_if("accepted").alias("accepted_cards"),
        F.count_if(~F.col("accepted")).alias("quarantined_cards"),
    )
    declared_counts = users.select(
        "user_id", F.col("num_credit_cards").alias("declared_cards")
    )
    joined = declared_counts.join(card_counts, "user_id", "left").fillna(
        0, ["accepted_cards", "quarantined_cards"]
    )
    is_explained = F.col("accepted_cards") + F.col("quarantined_cards") == F.col(
        "declared_cards"
    )
    return joined.where(F.col("accepted_cards") != F.col("declared_cards")).withColumn(
        "explained", is_explained
    )


def find_outside_card_validity(
    transactions: DataFrame, cards: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return transactions dated before their card's opening month or after its expiry month."""
    validity_periods = cards.select(
        *CARD_KEY,
        month_number(F.col("created_at_year"), F.col("created_at_month")).alias(
            "opened"
        ),
        month_number(F.col("expires_year"), F.col("expires_month")).alias("expires"),
    )
    txn_month = month_number(F.col("txn_year"), F.col("txn_month"))
    months_early = F.col("opened") - txn_month
    months_late = txn_month - F.col("expires")
    columns = ["src_row", *CARD_KEY, "transaction_datetime", "amount"]
    txns = transactions.select(*columns, "txn_year", "txn_month")
    violations = lookup(
        txns,
        validity_periods,
        CARD_KEY,
        "inner",
        (months_early > 0) | (months_late > 0),
        sized_by=keys,
    )
    return violations.select(
        *columns,
        F.when(months_early > 0, "before_opening")
        .otherwise("after_expiry")
        .alias("reason"),
        F.when(months_early > 0, months_early)
        .otherwise(months_late)
        .alias("months_outside"),
    )


def find_suspect_card_numbers(cards: DataFrame) -> DataFrame:
    """Return cards whose number has an invalid length, fails the Luhn check or is shared. Omits the full number."""
    card_numbers = cards.select(*CARD_KEY, "card_last4", "card_number")
    holder_counts = card_numbers.groupBy("card_number").agg(
        F.count_distinct("user_id").alias("holder_count")
    )
    checks = lookup(
        card_numbers, holder_counts.where(F.col("holder_count") > 1), ["card_number"]
    ).select(
        *CARD_KEY,
        "card_last4",
        F.length("card_number").alias("digit_count"),
        F.call_function("luhn_check", F.col("card_number")).alias("checksum_ok"),
        F.coalesce("holder_count", F.lit(1)).alias("holder_count"),
    )
    return checks.where(
        ~F.col("digit_count").between(*CARD_NUMBER_LENGTHS)
        | ~F.col("checksum_ok")
        | (F.col("holder_count") > 1)
    )
