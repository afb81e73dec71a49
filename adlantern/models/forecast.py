"""Daily spend forecasting from a campaign's recent spend, budget and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    max_by,
    regr_slope,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from adlantern.functions import units
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.sources.scratch import materialize

HISTORY_DAYS = 28
MIN_HISTORY_ROWS = 14
HALF_LIFE_DAYS = 7


def spend_forecast(
    daily_campaigns: DataFrame, known_through: date, horizon: int = 7
) -> DataFrame:
    """Forecast cost for the `horizon` days after `known_through`, in the account's currency.

    A campaign's level is an exponentially weighted mean of daily cost, rescaled to the latest budget.
    Weekly seasonality and budget elasticity are pooled across all campaigns, because four weeks of
    data from one campaign is too noisy. `baseline_cost` is the unweighted mean, used as a benchmark.
    Rows after `known_through` only populate `actual_cost`.
    """
    costs = daily_campaigns.dropna(subset="cost").select(
        *CAMPAIGN_KEY, "date", "budget_amount", units("cost").alias("cost")
    )
    history = materialize(_training_history(costs, known_through))
    seasonality = history.groupBy("weekday").agg(
        avg(try_divide("cost", "baseline_cost")).alias("factor")
    )
    weekday_factors = broadcast(seasonality)
    seasonal_factor = coalesce("factor", lit(1.0))

    weight = F.pow(0.5, datediff(lit(known_through), "date") / HALF_LIFE_DAYS)
    rescaled_cost = col("cost") * exp(
        col("budget_growth") * _budget_elasticity(history)
    )
    levels = (
        history.join(weekday_factors, "weekday")
        .groupBy(*CAMPAIGN_KEY, "baseline_cost")
        .agg(
            try_divide(
                F.sum(weight * rescaled_cost), F.sum(weight * seasonal_factor)
            ).alias("level")
        )
    )
    forecast_dates = [known_through + timedelta(step + 1) for step in range(horizon)]
    actuals = costs.filter(col("date").between(forecast_dates[0], forecast_dates[-1]))
    return (
        levels.withColumn("date", explode(lit(forecast_dates)))
        .withColumn("weekday", weekday("date"))
        .join(weekday_factors, "weekday", "left")
        .join(actuals, [*CAMPAIGN_KEY, "date"], "left")
        .select(
            *CAMPAIGN_KEY,
            "date",
            "baseline_cost",
            col("cost").alias("actual_cost"),
            greatest(col("level") * seasonal_factor, lit(0.0)).alias("predicted_cost"),
        )
    )


def _training_history(costs: DataFrame, known_through: date) -> DataFrame:
    """Return training rows for campaigns with enough history, with log budget growth since each day."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    budget = when(col("budget_amount") > 0, col("budget_amount"))
    latest_budget = max_by(budget, when(budget.isNotNull(), col("date"))).over(
        campaign_window
    )
    return (
        costs.filter(
            col("date").between(
                known_through - timedelta(HISTORY_DAYS - 1), known_through
            )
        )
        .select(
            *CAMPAIGN_KEY,
            "date",
            "cost",
            weekday("date").alias("weekday"),
            zeroifnull(ln(latest_budget / budget)).alias("budget_growth"),
            (ln(budget) - avg(ln(budget)).over(campaign_window)).alias("budget_offset"),
            (ln("cost") - avg(ln("cost")).over(campaign_window)).alias("cost_offset"),
            avg("cost").over(campaign_window).alias("baseline_cost"),
            count("*").over(campaign_window).alias("rows"),
        )
        .filter(col("rows") >= MIN_HISTORY_ROWS)
    )


def _budget_elasticity(history: DataFrame) -> Column:
    """Estimate the elasticity of spend with respect to budget, clipped to [0, 1]."""
    slope = regr_slope("cost_offset", "budget_offset")
    return history.agg(least(greatest(slope, lit(0.0)), lit(1.0))).scalar()
