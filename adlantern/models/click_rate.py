"""Asset click-through rate (CTR) prediction, including cold-start assets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import field_type, total
from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize

# CTR decays over time, so older observations are exponentially down-weighted.
HALF_LIFE_DAYS = 7
# Prior strengths: the number of clicks or assets at which a level has the same weight as its parent.
TYPE_PRIOR_CLICKS = 500
ACCOUNT_PRIOR_ASSETS = 4
ASSET_PRIOR_CLICKS = 4


def asset_ctr_model(
    daily_assets: DataFrame, known_through: date, horizon: int = 14
) -> DataFrame:
    """Predict the CTR of every asset that served in the `horizon` days after `known_through`.

    The model multiplies the global CTR by lift factors for the field type, account and asset. Each
    lift compares observed clicks with those expected from the parent levels, and shrinks towards 1
    when data is sparse. A new asset falls back to its account's CTR for the field type. The holdout
    `impressions` and `clicks` are returned for evaluation and are never used for training.
    """
    assets = materialize(_aggregate_observations(daily_assets, known_through, horizon))
    impressions = col("past_impressions")
    clicks = col("past_clicks")

    global_ctr = assets.agg(
        zeroifnull(try_divide(F.sum(clicks), F.sum(impressions)))
    ).scalar()
    type_rates = (
        assets.groupBy("field_type")
        .agg(
            F.sum(impressions).alias("past_impressions"),
            F.sum(clicks).alias("past_clicks"),
        )
        .withColumn("overall", global_ctr)
        .select(
            "field_type",
            _posterior_rate(col("overall"), TYPE_PRIOR_CLICKS).alias("type_rate"),
        )
    )
    with_type_rates = lookup_join(assets, type_rates, "field_type")

    type_rate = col("type_rate")
    lift = try_divide(_posterior_rate(type_rate, ASSET_PRIOR_CLICKS), type_rate)
    account_lifts = (
        with_type_rates.filter("seen_before")
        .groupBy("account_id")
        .agg(
            (
                (total(lift) + ACCOUNT_PRIOR_ASSETS)
                / (count(lift) + ACCOUNT_PRIOR_ASSETS)
            ).alias("lift")
        )
    )
    prediction = _posterior_rate(
        type_rate * coalesce("lift", lit(1.0)), ASSET_PRIOR_CLICKS
    )
    return lookup_join(
        with_type_rates.dropna(subset="impressions"), account_lifts, "account_id"
    ).select(
        "account_id",
        "asset_id",
        "field_type",
        "impressions",
        "clicks",
        "seen_before",
        least(prediction, lit(1.0)).alias("predicted_ctr"),
    )


def _posterior_rate(prior_rate: Column, prior_clicks: float) -> Column:
    """Return the gamma-Poisson posterior mean given the row's past clicks and impressions."""
    expected_clicks = prior_rate * col("past_impressions")
    return (
        prior_rate
        * (col("past_clicks") + prior_clicks)
        / (expected_clicks + prior_clicks)
    )


def _aggregate_observations(
    daily_assets: DataFrame, known_through: date, horizon: int
) -> DataFrame:
    is_past = col("date") <= known_through
    weight = when(
        is_past, F.pow(0.5, datediff(lit(known_through), "date") / HALF_LIFE_DAYS)
    )
    metrics = ("impressions", "clicks")
    return (
        daily_assets.filter("impressions > 0 AND clicks BETWEEN 0 AND impressions")
        .filter(col("date") <= known_through + timedelta(horizon))
        .groupBy(
            "account_id", "asset_id", field_type("resource_name").alias("field_type")
        )
        .agg(
            *(total(weight * col(name)).alias(f"past_{name}") for name in metrics),
            *(F.sum(when(~is_past, col(name))).alias(name) for name in metrics),
            bool_or(is_past).alias("seen_before"),
        )
    )
