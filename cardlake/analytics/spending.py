"""Spending reports by user, card and merchant. Transactions are always aggregated before any join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import month_number
from cardlake.functions.labels import UNKNOWN
from cardlake.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from cardlake.operators.dedup import top_n_per_key
from cardlake.operators.quantiles import exact_quantiles
from cardlake.plans.cards import CARD_KEY
from cardlake.plans.users import FICO_RANGE
from cardlake.storage import materialize


def user_summary(
    transactions: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row of card and spending metrics per user, including users with no cards or transactions."""
    amount = F.col("amount")
    card_stats_df = cards.groupBy("user_id").agg(
        F.count("*").alias("card_count"),
        sum_money(F.col("credit_limit_amount")).alias("total_credit_limit"),
        F.count_if("card_on_dark_web_bool").alias("dark_web_cards"),
    )
    txn_stats_df = transactions.groupBy("user_id").agg(
        F.count("*").alias("transaction_count"),
        sum_money(F.when(amount > 0, amount)).alias("spend"),
        sum_money(F.when(amount < 0, -amount)).alias("refunds"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.count_distinct(F.nullif(F.col("merchant_name"), F.lit(UNKNOWN))).alias(
            "merchant_count"
        ),
        F.max("transaction_datetime").alias("last_transaction"),
    )
    summary_df = (
        users.select("user_id")
        .join(card_stats_df, "user_id", "left")
        .join(txn_stats_df, "user_id", "left")
    )
    metric_fields = summary_df.schema[1:-1]
    return summary_df.withColumns(
        {f.name: F.coalesce(f.name, F.lit(0).cast(f.dataType)) for f in metric_fields}
    )


def monthly_card_utilization(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compare each known card's monthly net spend with its credit limit and the previous calendar month."""
    monthly_df = transactions.groupBy(*CARD_KEY, "txn_year", "txn_month").agg(
        F.count("*").alias("transaction_count"),
        sum_money(F.col("amount")).alias("net_amount"),
    )
    limit = F.col("credit_limit_amount")
    prev_month_window = (
        Window.partitionBy(*CARD_KEY)
        .orderBy(month_number(F.col("txn_year"), F.col("txn_month")))
        .rangeBetween(-1, -1)
    )
    return monthly_df.join(cards.select(*CARD_KEY, limit), list(CARD_KEY)).withColumns(
        {
            "utilization": F.when(
                limit > 0, F.col("net_amount").cast("double") / limit.cast("double")
            ),
            "previous_net_amount": F.coalesce(
                F.max("net_amount").over(prev_month_window), F.lit(0)
            ).cast(MONEY_TOTAL_TYPE),
        }
    )


def top_merchants_by_state(transactions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` merchants by purchase amount in each state, with their share of the state total."""
    purchases = transactions.where(
        (F.col("amount") > 0) & (F.col("merchant_name") != UNKNOWN)
    )
    spend_df = purchases.groupBy(
        F.upper("merchant_state").alias("merchant_state"), "merchant_name"
    ).agg(
        sum_money(F.col("amount")).alias("spend"),
        F.count("*").alias("transaction_count"),
    )
    spend_df = materialize(spend_df, "merchant-spend")
    state_totals_df = spend_df.groupBy("merchant_state").agg(
        F.sum("spend").cast("double").alias("state_spend")
    )
    top_n_df = top_n_per_key(
        spend_df,
        ["merchant_state"],
        [F.desc("spend"), "merchant_name"],
        n,
        "merchant_rank",
    )
    state_share = (F.col("spend").cast("double") / F.col("state_spend")).alias(
        "state_share"
    )
    return top_n_df.join(state_totals_df, "merchant_state").select(
        "merchant_state",
        "merchant_rank",
        "merchant_name",
        "spend",
        "transaction_count",
        state_share,
    )


def credit_risk_bands(users: DataFrame, cards: DataFrame, width: int = 50) -> DataFrame:
    """Compute user count, total debt, total credit limit and exact median debt-to-income ratio per credit score band.

    Users without a valid score are grouped under a null ``band_start``.
    """
    score = F.col("fico_score")
    band = F.when(
        score.between(*FICO_RANGE), (F.floor(score / width) * width).cast("int")
    ).alias("band_start")
    limits_df = cards.groupBy("user_id").agg(
        F.sum("credit_limit_amount").alias("limit")
    )
    banded_df = users.select("user_id", band, "total_debt", "debt_to_income")
    totals_df = (
        banded_df.join(limits_df, "user_id", "left")
        .groupBy("band_start")
        .agg(
            F.count("*").alias("user_count"),
            sum_money(F.col("total_debt")).alias("total_debt"),
            sum_money(F.col("limit")).alias("total_credit_limit"),
        )
    )
    medians_df = exact_quantiles(
        banded_df,
        ["band_start"],
        "debt_to_income",
        {"median_debt_to_income": Fraction(1, 2)},
    )
    medians_df = medians_df.withColumnRenamed("band_start", "median_band")
    return totals_df.join(
        medians_df, F.col("band_start").eqNullSafe(F.col("median_band")), "left"
    ).drop("median_band")
