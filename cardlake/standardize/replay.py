"""Replay of quarantined transactions whose missing card ID can be inferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardlake.lake import Day, Lake, date_partition_path
from cardlake.operators.joins import lookup
from cardlake.operators.rules import ERRORS_COLUMN
from cardlake.plans import TRANSACTIONS
from cardlake.session import create_empty_df
from cardlake.sinks.dated import replace_folder
from cardlake.standardize import outputs
from cardlake.storage import Journal, list_names

RELEASED_FROM = "released_from"

_ENTITY_NAME = TRANSACTIONS.name


def deduce_card_ids(quarantine: DataFrame, cards: DataFrame) -> DataFrame:
    """Add ``deduced_card_id`` where the only error is a missing card ID and the user has exactly one accepted card."""
    cards_per_user = cards.groupBy("user_id").agg(
        F.count("*").alias("cards"), F.min("card_id").alias("deduced_card_id")
    )
    single_card_users = cards_per_user.where(F.col("cards") == 1).drop("cards")
    return lookup(
        quarantine,
        single_card_users,
        ["user_id"],
        condition=F.col(ERRORS_COLUMN) == F.array(F.lit("missing_card_id")),
    )


def _folder(lake: Lake, etl_date: Day) -> str:
    return date_partition_path(lake.state("replay"), "etl_date", etl_date)


def _list_accepted_files(spark: SparkSession, lake: Lake, etl_date: Day) -> set[str]:
    return {
        name
        for name in list_names(spark, lake.accepted(_ENTITY_NAME, etl_date))
        if name.endswith(".parquet")
    }


def _build_released_rows(
    decisions: DataFrame, accepted_columns: Sequence[str]
) -> DataFrame:
    """Project the repaired rows to the accepted schema, plus ``released_from`` (null if there is no ``src_row``)."""
    repaired = decisions.where(F.isnotnull("deduced_card_id")).withColumn(
        "card_id", F.col("deduced_card_id")
    )
    source_row = (
        F.col("src_row") if "src_row" in decisions.columns else F.lit(None).cast("long")
    )
    extra_columns = [
        name for name in accepted_columns if name not in TRANSACTIONS.columns
    ]
    projected = TRANSACTIONS.project(
        repaired.withColumn(RELEASED_FROM, source_row), [RELEASED_FROM, *extra_columns]
    )
    return projected.select(RELEASED_FROM, *accepted_columns)


def read_released_rows(spark: SparkSession, lake: Lake, etl_date: Day) -> DataFrame:
    """Return the accepted rows that replays released for a date, with their original ``src_row`` as ``released_from``.

    Each replay's release log is named after a data file that it appended, so standardizing the date again invalidates
    the log.
    """
    schema = StructType(
        [
            StructField(RELEASED_FROM, LongType()),
            *spark.read.parquet(lake.accepted(_ENTITY_NAME, etl_date)).schema,
        ]
    )
    logs_path = f"{_folder(lake, etl_date)}/released"
    valid_logs = sorted(
        set(list_names(spark, logs_path)) & _list_accepted_files(spark, lake, etl_date)
    )
    if not valid_logs:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        *[f"{logs_path}/{name}" for name in valid_logs]
    )


def replay_quarantine(
    spark: SparkSession, lake: Lake, etl_date: Day, cards: DataFrame
) -> int:
    """Move a date's repairable rows from quarantine to accepted, update its summary, and return the number moved.

    Repair decisions are persisted before any output changes, and applying them is idempotent, so the next run
    completes an interrupted replay. A replay with nothing to release leaves the outputs unchanged.
    """
    state_path = _folder(lake, etl_date)
    accepted_path = lake.accepted(_ENTITY_NAME, etl_date)
    journal = Journal(spark, f"{state_path}/journal")
    decisions_path = f"{state_path}/decisions"

    summary, plan = (
        outputs.read_summary(spark, lake, _ENTITY_NAME, etl_date),
        journal.latest(),
    )
    if summary is None and not plan:
        raise FileNotFoundError(
            f"The transactions of {etl_date} have not been standardized."
        )
    columns = spark.read.parquet(accepted_path).columns
    if summary is not None:
        new_decisions = deduce_card_ids(
            spark.read.parquet(lake.quarantine(_ENTITY_NAME, etl_date)), cards
        )
        moved_count = _build_released_rows(new_decisions, columns).count()
        if not moved_count:
            return 0
        replace_folder(new_decisions, decisions_path)
        plan = {
            "moved": moved_count,
            "good": summary.good + moved_count,
            "files": sorted(_list_accepted_files(spark, lake, etl_date)),
        }
        journal.append(plan)
        outputs.delete_summary(spark, lake, _ENTITY_NAME, etl_date)

    def list_appended_files() -> list[str]:
        return sorted(_list_accepted_files(spark, lake, etl_date) - set(plan["files"]))

    decisions = spark.read.parquet(decisions_path)
    released = _build_released_rows(decisions, columns)
    rows_to_append = released.drop(RELEASED_FROM)
    if prior_attempt_files := list_appended_files():
        rows_to_append = rows_to_append.exceptAll(
            spark.read.parquet(
                *[f"{accepted_path}/{name}" for name in prior_attempt_files]
            )
        )
    if not rows_to_append.isEmpty():
        rows_to_append.write.mode("append").parquet(accepted_path)
    replace_folder(released, f"{state_path}/released/{list_appended_files()[0]}")

    remaining = decisions.where(F.isnull("deduced_card_id")).drop("deduced_card_id")
    bad_count = outputs.write_quarantine(remaining, lake, _ENTITY_NAME, etl_date)
    outputs.write_summary(spark, lake, _ENTITY_NAME, etl_date, plan["good"], bad_count)
    journal.append({})
    return plan["moved"]
