"""Account segmentation for comparing each account with similar peers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from adlantern.functions import sum_micros, usd
from adlantern.operators.accounts import attach_rates
from adlantern.operators.campaigns import is_budget_limited
from adlantern.sources.scratch import materialize

FEATURES = ("log_cost", "log_conversions", "log_campaigns", "limited_share")


def account_features(
    settings: DataFrame, customers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute size, conversion and budget-limit features for each account with positive USD spend."""
    accounts = settings.groupBy("account_id").agg(
        sum_micros("cost").alias("cost"),
        log1p(greatest(F.sum("conversions"), lit(0.0))).alias("log_conversions"),
        ln(count_distinct("campaign_id")).alias("log_campaigns"),
        avg(is_budget_limited().cast("int")).alias("limited_share"),
    )
    return (
        attach_rates(accounts, customers, rates)
        .filter(usd("cost") > 0)
        .withColumn("log_cost", ln(usd("cost")))
        .select("account_id", *FEATURES)
    )


def account_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column by running k-means on the `FEATURES`, scaled to unit variance."""
    features = materialize(features)
    account_count, stddevs = features.agg(
        count("*"), array(*map(stddev_pop, FEATURES))
    ).first()
    if not account_count:
        return features.withColumn("segment", lit(0))
    scaled_cols = (
        col(name) / (stddev if stddev > 1e-12 else 1)
        for name, stddev in zip(FEATURES, stddevs)
    )
    feature_vectors = features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")
