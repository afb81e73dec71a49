"""Response curves that model a campaign's conversions as a function of spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    ln,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from adlantern.functions import units
from adlantern.operators.campaigns import CAMPAIGN_KEY


def spend_response_curves(
    daily_campaigns: DataFrame, increase: float = 0.2, min_days: int = 14
) -> DataFrame:
    """Fit `ln(1 + conversions) = intercept + elasticity * ln(cost)` for each campaign.

    The curve is evaluated at the mean daily cost and at `1 + increase` times that cost. Campaigns with
    constant cost or conversions are excluded. Regression aggregates fit all campaigns in one pass.
    """
    log_cost = ln(units("cost"))
    log_conversions = log1p("conversions")

    def predict_conversions(cost: Column) -> Column:
        return expm1(col("intercept") + col("elasticity") * ln(cost))

    return (
        daily_campaigns.filter("cost > 0 AND conversions >= 0")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            count("*").alias("days"),
            regr_intercept(log_conversions, log_cost).alias("intercept"),
            regr_slope(log_conversions, log_cost).alias("elasticity"),
            regr_r2(log_conversions, log_cost).alias("r_squared"),
            avg(units("cost")).alias("mean_cost"),
            expr("min(cost) < max(cost) AND min(conversions) < max(conversions)").alias(
                "varies"
            ),
        )
        .filter(col("varies") & (col("days") >= min_days))
        .withColumns(
            {
                "conversions_now": predict_conversions(col("mean_cost")),
                "conversions_raised": predict_conversions(
                    col("mean_cost") * (1 + increase)
                ),
            }
        )
        .drop("varies")
    )
