"""Predict which campaigns will be budget-limited one week ahead."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, try_divide, when, zeroifnull

from adlantern.functions import day_span
from adlantern.operators.campaigns import CAMPAIGN_KEY, is_budget_limited
from adlantern.sources.scratch import materialize

LEAD_DAYS = 7


def budget_limit_risk(
    campaign_days: DataFrame, learn_through: date, first: date, last: date
) -> DataFrame:
    """Predict the `risk` of being budget-limited a week later, for rows dated `first` through `last`.

    Trains a logistic regression on rows dated on or before `learn_through`. Only rows with a known
    outcome are used and returned, so `risk` can be evaluated against `limited_next_week`.
    """
    examples = materialize(
        _build_examples(
            campaign_days.filter(col("date") <= last + timedelta(LEAD_DAYS))
        )
    )
    examples = examples.withColumn("features", array_to_vector("signals"))
    training_set = examples.filter(col("date") <= learn_through)
    scoring_set = examples.filter(col("date").between(first, last))
    if training_set.isEmpty():
        scored = scoring_set.withColumn("risk", lit(0.5))
    else:
        labelled = training_set.withColumn(
            "label", col("limited_next_week").cast("double")
        )
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            labelled
        )
        scored = model.transform(scoring_set).withColumn(
            "risk", vector_to_array(col("probability"))[1]
        )
    return scored.select(*CAMPAIGN_KEY, "date", "limited_next_week", "risk")


def _build_examples(campaign_days: DataFrame) -> DataFrame:
    """Build each row's label and its `signals` features, which use no data after the row's date."""

    def trailing_mean(column: str, window_days: int) -> Column:
        return zeroifnull(
            avg(column).over(day_span(["campaign_id"], 1 - window_days, 0))
        )

    budget_used = try_divide("cost", "budget_amount")
    label = F.max("limited").over(day_span(["campaign_id"], LEAD_DAYS, LEAD_DAYS))
    features = array(
        "limited",
        trailing_mean("limited", 7),
        trailing_mean("limited", 28),
        trailing_mean("budget_used", 7),
        trailing_mean("budget_used", 28),
    )
    return (
        campaign_days.withColumns(
            {
                "limited": is_budget_limited().cast("double"),
                "budget_used": when(budget_used > 2, 2.0).when(
                    budget_used >= 0, budget_used
                ),
            }
        )
        .select(
            *CAMPAIGN_KEY,
            "date",
            (label == 1).alias("limited_next_week"),
            features.alias("signals"),
        )
        .dropna(subset="limited_next_week")
    )
