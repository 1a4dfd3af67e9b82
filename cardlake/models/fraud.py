"""Fraud scoring with logistic regression on categorical features of the transaction, card and cardholder.

Because the features have low cardinality, training rows are aggregated into counts per feature combination. The
optimizer iterates over those counts, so its cost does not grow with the number of transactions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardlake.functions.labels import UNKNOWN
from cardlake.functions.text import NO_ERROR
from cardlake.operators.joins import lookup
from cardlake.plans.cards import CARD_KEY
from cardlake.session import create_local_df
from cardlake.storage import materialize

FEATURE_COLUMNS = (
    "channel",
    "category",
    "place",
    "day_part",
    "amount_band",
    "terminal_error",
    "on_dark_web",
)
NUM_HASHED_FEATURES = 2**13
# L2 regularization strength, in transactions: it matters for rare feature values and diminishes with more data.
PRIOR_STRENGTH = 3.0


def fraud_traits(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct transaction's ``src_row``, timestamp, label and features. Reads no card number or CVV."""
    input_columns = [
        "src_row",
        *CARD_KEY,
        "transaction_datetime",
        "is_fraud",
        "use_chip",
        "mcc",
        "merchant_state",
        "amount",
    ]
    df = transactions.select(
        *input_columns, (F.col("errors") != NO_ERROR).alias("terminal_error")
    ).distinct()
    keys = transactions if keys is None else keys
    home_states = users.select(
        "user_id", F.nullif(F.upper("state"), F.lit("")).alias("home_state")
    )
    df = lookup(
        df, cards.select(*CARD_KEY, "card_on_dark_web_bool"), CARD_KEY, sized_by=keys
    )
    df = lookup(df, home_states, ["user_id"], sized_by=keys)

    state = F.upper("merchant_state")
    amount = F.col("amount")
    location_type = (
        F.when(state.isin("", UNKNOWN), "nowhere")
        .when(F.length(state) > 2, "abroad")
        .when(state == F.col("home_state"), "home")
        .when(F.isnotnull("home_state"), "away")
    )
    features = (
        F.col("use_chip"),
        F.col("mcc"),
        location_type,
        F.floor(F.hour("transaction_datetime") / 5),
        F.when(
            amount > 0, F.floor(1.5 * F.log1p(F.least(amount, F.lit(2000))))
        ).otherwise(-1),
        F.col("terminal_error"),
        F.col("card_on_dark_web_bool"),
    )
    return df.select(
        "src_row",
        "transaction_datetime",
        "is_fraud",
        *[
            col.cast("string").alias(name)
            for name, col in zip(FEATURE_COLUMNS, features)
        ],
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Feature hashing needs no pass over the data and handles unseen categories."""
    return FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    ).transform(df)


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit the model on the output of :func:`fraud_traits` and save it to ``model_path``, which must not exist yet."""
    # A prior with total weight 1 and a 1% fraud rate keeps the fit defined if a class is missing or the input is empty.
    prior_df = create_local_df(
        training_df.sparkSession,
        [(0.0, 0.99), (1.0, 0.01)],
        "label double, weight double",
    )
    weighted_df = training_df.select(
        *FEATURE_COLUMNS,
        F.col("is_fraud").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    counts_df = (
        weighted_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*FEATURE_COLUMNS, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    observation = Observation()
    counts_df = materialize(
        counts_df.observe(observation, F.sum("weight").alias("rows")), "fraud-counts"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / observation.get["rows"],
        standardization=False,
        maxIter=25,
    )
    estimator.fit(_with_features(counts_df)).save(model_path)


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the fraud probability predicted by the saved model, to the output of :func:`fraud_traits`."""
    predictions = LogisticRegressionModel.load(model_path).transform(_with_features(df))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
