"""Entry points that run the analytics reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.analytics import fraud, risk_network, sequences, spending
from cardlake.inputs import accepted_cards, accepted_transactions, accepted_users


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of card and spending metrics per user."""
    return spending.user_summary(
        accepted_transactions(spark, data_dir),
        accepted_cards(spark, data_dir),
        accepted_users(spark, data_dir),
    )


def monthly_card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's monthly net spend with its credit limit and the previous month."""
    return spending.monthly_card_utilization(
        accepted_transactions(spark, data_dir), accepted_cards(spark, data_dir)
    )


def top_merchants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spend in each state."""
    return spending.top_merchants_by_state(accepted_transactions(spark, data_dir))


def credit_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user counts, debt burden and credit limits by credit score band."""
    return spending.credit_risk_bands(
        accepted_users(spark, data_dir), accepted_cards(spark, data_dir)
    )


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rates by channel, category, weekday and hour, with all subtotals."""
    return fraud.fraud_rate_cube(accepted_transactions(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each terminal error by channel."""
    return fraud.error_breakdown(accepted_transactions(spark, data_dir))


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by propagating fraud risk through shared cards."""
    return risk_network.merchant_risk(accepted_transactions(spark, data_dir))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with trailing-window activity metrics for its card."""
    return sequences.card_velocity(accepted_transactions(spark, data_dir))


def repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges."""
    return sequences.repeat_charges(accepted_transactions(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses."""
    return sequences.match_refunds(accepted_transactions(spark, data_dir))
