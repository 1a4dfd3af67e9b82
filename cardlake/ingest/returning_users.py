"""Entity resolution for user deliveries that have no key, so returning users keep their existing IDs.

A known user and an incoming record form a candidate pair if they share a blocking key that is unique on both sides.
This needs one aggregation and avoids many-to-many joins on common keys. A pair is accepted if most attributes present
in both records match and each is the other's best match. Missing attributes are excluded from blocking and scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import match_form
from cardlake.lake import Day, Lake, date_partition_path, iso_day
from cardlake.operators.dedup import top_n_per_key
from cardlake.operators.numbering import add_sequential_id
from cardlake.sinks.dated import replace_folder
from cardlake.storage import Journal, materialize, releasing_work_tables

BLOCKING_KEYS = (
    ("name", "birth"),
    ("name", "home"),
    ("name", "income"),
    ("name", "debt"),
    ("birth", "home"),
    ("birth", "income", "debt"),
    ("home", "income", "debt"),
    ("name", "birth", "home", "income", "debt", "score", "plans"),
)
MIN_MATCHING_ATTRIBUTES = 3


def _hash_attributes(users_df: DataFrame, id_col: str) -> DataFrame:
    """Hash each matching attribute. The hash is null if the attribute's first component is null or empty."""

    def hash_values(*values: Column | str) -> Column:
        string_cols = [
            F.col(value).cast("string") if isinstance(value, str) else value
            for value in values
        ]
        return F.when(
            string_cols[0] != "", F.xxhash64(F.to_json(F.array(*string_cols)))
        )

    hashes = {
        "name": hash_values(match_form(F.col("person_name"))),
        "birth": hash_values("birth_year", "birth_month", "gender"),
        "home": hash_values(match_form(F.col("address_line1")), "zipcode"),
        "income": hash_values("income_yearly_person"),
        "debt": hash_values("total_debt"),
        "score": hash_values("fico_score"),
        "plans": hash_values("age_retirement", "num_credit_cards"),
    }
    return users_df.select(
        F.col(id_col).alias("row"),
        F.struct(*(c.alias(n) for n, c in hashes.items())).alias("traits"),
    )


def _filter_unique_keys(hashed_df: DataFrame, id_col: str) -> DataFrame:
    def build_key(index: int, names: tuple[str, ...]) -> Column:
        attributes = F.array(*(f"traits.{name}" for name in names))
        return F.when(
            F.forall(attributes, F.isnotnull), F.xxhash64(F.lit(index), attributes)
        )

    keys = F.explode(
        F.array_compact(
            F.array(*(build_key(*key_spec) for key_spec in enumerate(BLOCKING_KEYS)))
        )
    )
    counts_df = (
        hashed_df.select(keys.alias("key"), "row")
        .groupBy("key")
        .agg(F.min("row"), F.count("*").alias("n"))
    )
    return counts_df.where(F.col("n") == 1).drop("n").toDF("key", id_col)


def match_users(known: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Match known users to incoming records one-to-one and return the ``user_id`` and ``src_row`` of each match."""
    known = materialize(_hash_attributes(known, "user_id"), "known")
    arrivals = materialize(_hash_attributes(arrivals, "src_row"), "arrivals")
    pairs_df = _filter_unique_keys(known, "user_id").join(
        _filter_unique_keys(arrivals, "src_row"), "key"
    )
    pairs_df = (
        pairs_df.drop("key").distinct().join(known.toDF("user_id", "was"), "user_id")
    )
    pairs_df = pairs_df.join(arrivals.toDF("src_row", "is"), "src_row")
    comparisons = [
        F.col("was")[name] == F.col("is")[name]
        for name in known.schema["traits"].dataType.names
    ]
    matches, mismatches = (
        sum(c.eqNullSafe(expected).cast("int") for c in comparisons)
        for expected in (True, False)
    )
    best_df = pairs_df.withColumn("agreeing", matches).where(
        (matches >= MIN_MATCHING_ATTRIBUTES) & (matches > mismatches)
    )
    for id_col in ("src_row", "user_id"):
        best_df = top_n_per_key(
            best_df, [id_col], [F.desc("agreeing"), "was", "is"], 1, "rank"
        )
    return best_df.select("user_id", "src_row")


@releasing_work_tables()
def carry_over_ids(
    known: DataFrame, arrivals: DataFrame, highest_id: int | None, lake: Lake, day: Day
) -> DataFrame:
    """Add ``user_id`` and ``is_new`` to the standardized ``arrivals``, overwrite the day's partition and return it.

    New IDs are assigned in ``src_row`` order. They start above ``highest_id`` and above every ID seen or assigned on
    other days, so the ID of a former user is never reused.
    """
    spark, day = arrivals.sparkSession, iso_day(day)
    journal = Journal(spark, lake.state("highest_user_ids"))
    max_ids = journal.latest() or {}
    first_new_id = 1 + max(
        [
            -1 if highest_id is None else highest_id,
            *(n for d, n in max_ids.items() if d != day),
        ]
    )

    joined_df = materialize(
        arrivals.join(match_users(known, arrivals), "src_row", "left"), "placed"
    )
    new_df = add_sequential_id(
        joined_df.where(F.isnull("user_id")), "user_id", order=["src_row"]
    )
    journal.append(
        max_ids | {day: max(first_new_id + new_df.count() - 1, max_ids.get(day, -1))}
    )
    new_df = new_df.withColumns(
        {"user_id": F.col("user_id") + first_new_id, "is_new": F.lit(True)}
    )
    keyed_df = (
        joined_df.where(F.isnotnull("user_id"))
        .withColumn("is_new", F.lit(False))
        .unionByName(new_df)
    )
    folder = date_partition_path(lake.published("identified_users"), "etl_date", day)
    replace_folder(keyed_df, folder)
    return spark.read.schema(keyed_df.schema).parquet(folder)
