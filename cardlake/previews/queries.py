"""Read-only preview queries over a directory of raw tables.

Each cleaner preview lists the distinct raw values, their standardized values and their row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import plans
from cardlake.inputs import DEFAULT_ETL_DATE, read_raw_table
from cardlake.operators.rules import ERRORS_COLUMN
from cardlake.plans import CARDS, ENTITIES, TRANSACTIONS, USERS, Entity
from cardlake.plans.entity import RAW_PREFIX


def count_value_mappings(
    raw: DataFrame, entity: Entity, sources: list[str], results: list[str]
) -> DataFrame:
    """Return the ``row_count`` for each combination of raw fields ``sources`` and derived columns ``results``."""
    return (
        entity.clean(raw)
        .groupBy(*[RAW_PREFIX + name for name in sources], *results)
        .agg(F.count("*").alias("row_count"))
    )


def _preview(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    sources: list[str],
    results: list[str],
) -> DataFrame:
    return count_value_mappings(
        read_raw_table(spark, data_dir, entity.name), entity, sources, results
    )


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each raw amount is parsed."""
    return _preview(spark, data_dir, TRANSACTIONS, ["amount"], ["amount"])


def clean_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each retirement age is parsed as an integer."""
    return _preview(spark, data_dir, USERS, ["retirement_age"], ["age_retirement"])


def clean_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each count of issued cards is parsed."""
    return _preview(spark, data_dir, CARDS, ["cards_issued"], ["cards_issued_int"])


def clean_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each latitude is parsed."""
    return _preview(spark, data_dir, USERS, ["latitude"], ["latitude"])


def clean_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the digits extracted from each postal code."""
    return _preview(spark, data_dir, USERS, ["zipcode"], ["zipcode"])


def clean_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which raw chip flags map to true, false or null."""
    return _preview(spark, data_dir, CARDS, ["has_chip"], ["has_chip_bool"])


def clean_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which raw labels are flagged as fraud."""
    return _preview(spark, data_dir, TRANSACTIONS, ["is_fraud_"], ["is_fraud"])


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each gender label is normalized."""
    return _preview(spark, data_dir, USERS, ["gender"], ["gender"])


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the channel assigned to each free-text label."""
    return _preview(spark, data_dir, TRANSACTIONS, ["use_chip"], ["use_chip"])


def classify_card_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the category assigned to each card type."""
    return _preview(spark, data_dir, CARDS, ["card_type"], ["card_type"])


def normalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each card brand is normalized."""
    return _preview(spark, data_dir, CARDS, ["card_brand"], ["card_provider"])


def default_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which raw error values are treated as no error."""
    return _preview(spark, data_dir, TRANSACTIONS, ["errors_"], ["errors"])


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each full name is split into first and last name."""
    return _preview(spark, data_dir, USERS, ["person"], ["first_name", "last_name"])


def card_number_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the digits, last four and BIN of each card number. The result is as sensitive as the raw table."""
    return _preview(
        spark,
        data_dir,
        CARDS,
        ["card_number"],
        ["card_number", "card_last4", "card_bin6"],
    )


def security_code_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the digits and length of each security code."""
    return _preview(spark, data_dir, CARDS, ["cvv"], ["cvv_digits", "cvv_len"])


def expiry_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the month and year parsed from each expiry date."""
    return _preview(
        spark, data_dir, CARDS, ["expires"], ["expires_month", "expires_year"]
    )


def open_month_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the label, year and month parsed from each account opening date."""
    return _preview(
        spark,
        data_dir,
        CARDS,
        ["acct_open_date"],
        ["created_at", "created_at_year", "created_at_month"],
    )


def assemble_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the timestamp built from each raw date and time."""
    return _preview(
        spark,
        data_dir,
        TRANSACTIONS,
        ["txn_year", "txn_month", "txn_day", "txn_time"],
        ["transaction_datetime"],
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the hours and weekday derived for each raw date."""
    return _preview(
        spark,
        data_dir,
        TRANSACTIONS,
        ["txn_year", "txn_month", "txn_day"],
        ["hour", "weekday"],
    )


def years_to_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the years to retirement for each pair of retirement age and current age."""
    return _preview(
        spark,
        data_dir,
        USERS,
        ["retirement_age", "current_age"],
        ["years_to_retirement"],
    )


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the debt-to-income ratio for each pair of debt and income."""
    return _preview(
        spark,
        data_dir,
        USERS,
        ["total_debt", "yearly_income_person"],
        ["debt_to_income"],
    )


def check_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction, accepted or not, with its violated rule codes."""
    return plans.check_transactions(
        read_raw_table(spark, data_dir, "transactions")
    ).select("src_row", "user_id", "card_id", ERRORS_COLUMN)


def check_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each card, accepted or not, with its violated rule codes."""
    return plans.check_cards(read_raw_table(spark, data_dir, "cards")).select(
        "src_row", "user_id", "card_id", ERRORS_COLUMN
    )


def check_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per user, accepted or not, with its violated rule codes."""
    return plans.check_users(read_raw_table(spark, data_dir, "users")).select(
        "src_row", "user_id", ERRORS_COLUMN
    )


def quality_summary(
    spark: SparkSession, data_dir: str, etl_date: str = DEFAULT_ETL_DATE
) -> DataFrame:
    """Preview the total, good and bad row counts that standardization would produce for each entity."""
    summaries = (
        entity.standardize(
            read_raw_table(spark, data_dir, name), etl_date
        ).summary.select(F.lit(name).alias("entity"), "*")
        for name, entity in ENTITIES.items()
    )
    return reduce(DataFrame.unionByName, summaries)
