"""Entity resolution: find accounts that belong to the same person or fraud ring."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import card_token, match_form
from cardlake.operators.graph import connected_components, build_star_edges
from cardlake.operators.joins import lookup, salted_join
from cardlake.operators.similarity import find_similar_text_pairs
from cardlake.plans.users import ZIPCODE_DIGITS
from cardlake.quality.integrity import CARD_NUMBER_LENGTHS
from cardlake.storage import materialize, releasing_work_tables


def find_similar_users(users: DataFrame) -> DataFrame:
    """Return user pairs with the same birth year, birth month and ZIP code whose names are within edit distance 2."""
    blocking_key = F.struct(
        "birth_year",
        "birth_month",
        F.substring("zipcode", 1, ZIPCODE_DIGITS).alias("area"),
    )
    has_blocking_key = (
        F.isnotnull("birth_year")
        & F.isnotnull("birth_month")
        & (F.length("zipcode") >= ZIPCODE_DIGITS)
    )
    name = match_form(F.col("person_name"))
    candidates = users.where(has_blocking_key & (name != "")).select(
        "user_id", blocking_key.alias("block"), name.alias("name")
    )

    # Most users are in singleton blocks, so filter those out before computing signatures.
    shared_blocks = (
        candidates.groupBy("block").count().where(F.col("count") > 1).select("block")
    )
    candidates = materialize(
        lookup(candidates, shared_blocks, ["block"], "left_semi"), "people"
    )

    duplicate_names = (
        candidates.groupBy("block", "name").count().where(F.col("count") > 1)
    )
    exact_matches = duplicate_names.select("block", "name", "name", F.lit(0)).toDF(
        "block", "text_a", "text_b", "distance"
    )
    pairs = find_similar_text_pairs(candidates, ["block"], "name").unionByName(
        exact_matches
    )
    for side in "ab":
        pairs = salted_join(
            pairs,
            candidates.toDF(side, "block", f"text_{side}"),
            ["block", f"text_{side}"],
            side,
        )
    pairs = pairs.where((F.col("distance") > 0) | (F.col("a") < F.col("b")))
    return pairs.select(
        F.least("a", "b").alias("user_id_a"),
        F.greatest("a", "b").alias("user_id_b"),
        "distance",
    )


def _link_key(kind: str, text: Column, detail: Column) -> Column:
    """Build a key that links all users who share it. Return null if ``text`` or ``detail`` is null or empty."""
    is_complete = (text != "") & (detail != "")
    return F.when(
        is_complete,
        F.struct(F.lit(kind).alias("kind"), text.alias("text"), detail.alias("detail")),
    )


@releasing_work_tables()
def link_users(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Group users transitively linked by a shared name and birth month, address and postal code, or card number.

    ``group_id`` is the smallest ``user_id`` in the connected component.
    """
    birth_year_month = F.concat(
        F.col("birth_year").cast("string"),
        F.lit("/"),
        F.col("birth_month").cast("string"),
    )
    user_keys = F.array(
        _link_key("identity", match_form(F.col("person_name")), birth_year_month),
        _link_key("address", match_form(F.col("address_line1")), F.col("zipcode")),
    )
    users = materialize(users.select("user_id", user_keys.alias("traits")), "users")
    # Link keys are written to the work directory, so tokenize card numbers with an ephemeral secret.
    token = card_token(F.col("card_number"), secrets.token_bytes())
    linkable_cards = cards.where(F.length("card_number") >= CARD_NUMBER_LENGTHS[0])
    card_keys = linkable_cards.select(
        "user_id", _link_key("card", token, F.lit("token")).alias("trait")
    )
    link_keys = users.select("user_id", F.explode("traits").alias("trait")).where(
        F.isnotnull("trait")
    )
    link_keys = link_keys.unionByName(
        lookup(card_keys, users.select("user_id"), ["user_id"], "left_semi")
    )

    edges = build_star_edges(materialize(link_keys, "traits"), "user_id", "trait")
    members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    user_groups = users.select("user_id").join(members, "user_id", "left")
    user_groups = user_groups.withColumn("group_id", F.coalesce("group_id", "user_id"))
    return materialize(
        lookup(user_groups, group_sizes, ["group_id"]).fillna(1, "group_size"),
        "user-groups",
        keep=True,
    )
