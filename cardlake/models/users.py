"""Income imputation and user segmentation."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.numbers import MONEY_TYPE
from cardlake.plans.users import AGE_RANGE, FICO_RANGE
from cardlake.session import run_concurrently
from cardlake.storage import materialize

# Every fifth user with a known income is held out for model evaluation.
HOLDOUT_DIVISOR = 5
# Clip values to these training set quantiles so that a few data entry errors cannot dominate the fit.
CLIP_QUANTILES = (0.01, 0.99)
AGE_BREAKPOINTS = (25, 30, 35, 45, 60, 65, 70)
DEBT_TO_INCOME_RANGE = (0, 10)
USERS_PER_TASK = 100_000


def _log_if_positive(name: str) -> Column:
    return F.when(F.col(name) > 0, F.log(F.col(name).cast("double")))


def impute_income(users: DataFrame) -> DataFrame:
    """Return each user's known and estimated yearly income, plus ``filled_income``, which coalesces the two.

    The model is a linear regression of log income on neighbourhood income, age, retirement, debt and credit score.
    ``data_split`` marks each user as used for fitting (train), held out (test) or without a known income (missing).
    """
    income = F.when(F.col("income_yearly_person") > 0, F.col("income_yearly_person"))
    split = (
        F.when(income.isNull(), "missing")
        .when(F.col("user_id") % HOLDOUT_DIVISOR == 0, "test")
        .otherwise("train")
    )
    age = F.when(F.col("age_current").between(*AGE_RANGE), F.col("age_current"))
    numeric_cols = {
        "log_income": _log_if_positive("income_yearly_person"),
        "log_neighbourhood": _log_if_positive("per_capita_income_zip"),
        "log_debt": _log_if_positive("total_debt"),
        "fico": F.col("fico_score").cast("double"),
    }
    flags = {f"age_{threshold}": age >= threshold for threshold in AGE_BREAKPOINTS}
    flags |= {"age_unknown": age.isNull(), "retired": F.col("years_to_retirement") <= 0}
    columns = [
        "user_id",
        split.alias("data_split"),
        income.alias("known_income"),
        *numeric_cols,
        *flags,
    ]
    df = materialize(
        users.withColumns(numeric_cols | flags).select(*columns), "incomes"
    )

    is_training = F.col("data_split") == "train"
    quantile_aggs = [
        F.percentile_approx(name, [CLIP_QUANTILES[0], 0.5, CLIP_QUANTILES[1]]).alias(
            name
        )
        for name in numeric_cols
    ]
    quantiles = df.where(is_training).agg(*quantile_aggs).first()

    def impute_and_clip(name: str, value: Column) -> Column:
        low, median, high = quantiles[name] or (0.0, 0.0, 0.0)
        return F.least(
            F.greatest(F.coalesce(value, F.lit(median)), F.lit(low)), F.lit(high)
        )

    if quantiles["log_income"] is None:
        predictions = df.withColumn("estimated_income", F.lit(None).cast("double"))
    else:
        predictors = [name for name in numeric_cols if name != "log_income"]
        features = [
            *[impute_and_clip(name, F.col(name)) for name in predictors],
            *[F.isnull(name).cast("double") for name in predictors],
            *[F.coalesce(name, F.lit(False)).cast("double") for name in flags],
        ]
        features_df = df.withColumns(
            {
                "features": array_to_vector(F.array(*features)),
                "label": impute_and_clip("log_income", F.col("log_income")),
            }
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(
            features_df.where(is_training)
        )
        predictions = model.transform(features_df).withColumn(
            "estimated_income",
            F.exp(impute_and_clip("log_income", F.col("prediction"))),
        )

    filled_income = F.coalesce(
        "known_income", F.col("estimated_income").try_cast(MONEY_TYPE)
    ).alias("filled_income")
    return predictions.select(
        "user_id", "data_split", "known_income", "estimated_income", filled_income
    )


def segment_users(
    users: DataFrame, num_segments: int = 5, seeds: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each user a k-means ``segment`` from standardized age, log income, debt-to-income and credit score.

    Users with a missing or out-of-range value are not ``usable`` and get no segment. One model is fitted per seed and
    the one with the lowest training cost is selected. Segments are numbered by centroid, youngest first.
    """
    is_usable = (
        F.col("age_current").between(*AGE_RANGE)
        & F.col("fico_score").between(*FICO_RANGE)
        & (F.col("income_yearly_person") > 0)
        & F.col("debt_to_income").between(*DEBT_TO_INCOME_RANGE)
    )
    features = {
        "age": F.col("age_current"),
        "log_income": _log_if_positive("income_yearly_person"),
        "burden": F.col("debt_to_income"),
        "fico": F.col("fico_score"),
    }
    columns = [value.cast("double").alias(name) for name, value in features.items()]
    df = materialize(
        users.select(
            "user_id", F.coalesce(is_usable, F.lit(False)).alias("usable"), *columns
        ),
        "segments",
    )
    unsegmented = df.where(~F.col("usable")).select(
        "user_id", "usable", F.lit(None).cast("int").alias("segment")
    )

    stat_aggs = [F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    count, *stats = df.where("usable").agg(F.count("*"), *stat_aggs).first()
    if not count:
        return unsegmented
    scaled = [
        (F.col(name) - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    ]
    # Initial centroids are sampled by position, so repartition and sort to make results independent of input layout.
    num_partitions = math.ceil(count / USERS_PER_TASK)
    sorted_df = (
        df.where("usable")
        .repartition(num_partitions, "user_id")
        .sortWithinPartitions("user_id")
    )
    points = sorted_df.select(
        "user_id", "usable", array_to_vector(F.array(*scaled)).alias("features")
    )

    # The block solver fails when there are fewer distinct points than segments.
    jobs = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01, solver="row").fit,
            points,
        )
        for seed in seeds
    ]
    model = min(
        run_concurrently(users.sparkSession, *jobs),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_id = F.lit([sorted(centroids).index(centroid) for centroid in centroids])[
        F.col("prediction")
    ]
    return (
        model.transform(points)
        .select("user_id", "usable", segment_id.alias("segment"))
        .unionByName(unsegmented)
    )
