"""Entry points that train and apply the models on a directory of raw tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.inputs import (
    accepted_cards,
    accepted_transactions,
    accepted_users,
    read_raw_table,
    read_transaction_keys,
)
from cardlake.lake import Lake
from cardlake.models import anomalies, fraud, rule_mining, users
from cardlake.operators.numbering import add_sequential_id
from cardlake.plans import CARDS, USERS
from cardlake.session import run_concurrently
from cardlake.storage import materialize

# Snapshot tables have no batches, so this fraction of their keys is held out by hash and treated as new records.
NEW_RECORD_FRACTION = 0.2
# Rules would expose the values of sensitive columns, and row and user ids increase monotonically.
RULE_MINING_EXCLUDED_COLUMNS = ("card_number", "cvv_digits", "src_row", "user_id")


def score_fraud(
    spark: SparkSession, data_dir: str, train_before: str = "2025-09-01"
) -> DataFrame:
    """Train on transactions before ``train_before``, save the model, and score those on or after that date."""
    features_df = fraud.fraud_traits(
        accepted_transactions(spark, data_dir),
        accepted_cards(spark, data_dir),
        accepted_users(spark, data_dir),
        read_transaction_keys(spark, data_dir),
    )
    features_df = materialize(features_df, "fraud-traits")
    is_training = F.col("transaction_datetime") < F.lit(train_before).cast(
        "timestamp_ntz"
    )
    model_path = Lake.scratch(spark, "fraud").state("fraud_model")
    fraud.train(features_df.where(is_training), model_path)
    return fraud.score(features_df.where(~is_training), model_path).select(
        "src_row", "is_fraud", "score"
    )


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incomes, imputing those that are missing after cleaning."""
    return users.impute_income(accepted_users(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by age, income, debt burden and credit score."""
    return users.segment_users(accepted_users(spark, data_dir))


def rank_anomalous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accepted users and cards separately by anomaly score, with rank 1 the most anomalous."""
    card_scores, user_scores = run_concurrently(
        spark,
        lambda: anomalies.compute_anomaly_scores(
            accepted_cards(spark, data_dir), CARDS.key, anomalies.card_bins()
        ),
        lambda: anomalies.compute_anomaly_scores(
            accepted_users(spark, data_dir), USERS.key, anomalies.user_bins()
        ),
    )
    scores_df = card_scores.withColumn("entity", F.lit(CARDS.name)).unionByName(
        user_scores.withColumn("entity", F.lit(USERS.name)), True
    )
    ranked_df = add_sequential_id(
        scores_df, "position", order=[F.desc("score"), *CARDS.key], within=["entity"]
    )
    return ranked_df.select(
        "entity",
        (F.col("position") + 1).alias("anomaly_rank"),
        *CARDS.key,
        "score",
        "reason",
    )


def rule_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value counts used for rule mining. Transactions in the latest batch are treated as new."""
    latest_ingest_date = (
        read_raw_table(spark, data_dir, "transactions")
        .agg(F.max("ingest_date"))
        .first()[0]
    )

    def is_holdout(key: tuple[str, ...]):
        return F.xxhash64(*key) < -(2**63) + int(NEW_RECORD_FRACTION * 2**64)

    datasets = {
        "transactions": (
            accepted_transactions(spark, data_dir),
            F.col("ingest_date") == F.lit(latest_ingest_date),
        ),
        "cards": (accepted_cards(spark, data_dir), is_holdout(CARDS.key)),
        "users": (accepted_users(spark, data_dir), is_holdout(USERS.key)),
    }

    def count_values(entity: str, df: DataFrame, is_new: Column) -> DataFrame:
        return rule_mining.compute_value_counts(
            df,
            entity,
            is_new,
            rule_mining.generate_rule_candidates(df, RULE_MINING_EXCLUDED_COLUMNS),
        )

    value_counts = run_concurrently(
        spark,
        *(partial(count_values, entity, *args) for entity, args in datasets.items()),
    )
    return materialize(reduce(DataFrame.unionByName, value_counts), "facts")


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest advisory data quality rules learned from historical records and evaluate them on new records."""
    return rule_mining.suggest_rules(rule_facts(spark, data_dir))
