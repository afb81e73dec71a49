"""Best-practice lift, estimated by regressing cost per conversion (CPA) on practice adoption."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, lit, ln, struct

from adlantern.functions import sum_micros, usd
from adlantern.operators.accounts import attach_rates
from adlantern.operators.audits import meets_budget_floor
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.creatives import uses_product_feed
from adlantern.operators.extracts import is_live

PRACTICES = ("lookalike", "product_feed", "image_and_video", "budget_floor")

# Fields to extract from each ad for the regression.
AD_FORMAT_FIELDS = (
    "aga_id",
    "ag_id",
    *CAMPAIGN_KEY,
    "multi_asset_ad IS NOT NULL AS is_multi_asset",
    "video_ad IS NOT NULL AS is_video",
)


def campaign_practices(
    daily_campaigns: DataFrame,
    ads: DataFrame,
    lookalikes: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return the `PRACTICES` flags and `log_cpa` (USD) for each live campaign with conversions."""
    campaign_totals = (
        daily_campaigns.filter(is_live())
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            sum_micros("cost").alias("cost"),
            F.sum("conversions").alias("conversions"),
            F.max("budget_amount").alias("budget"),
            bool_or(uses_product_feed()).alias("product_feed"),
        )
    )
    has_both_formats = bool_or("is_multi_asset") & bool_or("is_video")
    format_flags = ads.groupBy("campaign_id").agg(
        has_both_formats.alias("image_and_video")
    )
    lookalike_flags = lookalikes.select(
        "campaign_id", lit(True).alias("lookalike")
    ).distinct()
    return (
        attach_rates(campaign_totals, customers, rates)
        .filter((usd("cost") > 0) & (col("conversions") > 0))
        .join(format_flags, "campaign_id", "left")
        .join(lookalike_flags, "campaign_id", "left")
        .withColumn("budget_floor", meets_budget_floor(usd("budget")))
        .select(
            *CAMPAIGN_KEY,
            *PRACTICES,
            ln(usd("cost") / col("conversions")).alias("log_cpa"),
        )
        .fillna(False, list(PRACTICES))
    )


def best_practice_lift(campaigns: DataFrame) -> DataFrame:
    """Fit least-squares coefficients for `log_cpa`; -0.1 means about 10% lower CPA, all else equal.

    Four boolean practices give sixteen combinations. Their counts and sums are sufficient statistics
    for the fit, so only those aggregates are collected to the driver. Coefficients are null if the
    design matrix is rank-deficient, for example when every campaign follows a given practice.
    """
    terms = ("intercept", *PRACTICES)
    group_stats = (
        campaigns.groupBy(*PRACTICES).agg(count("*"), F.sum("log_cpa")).collect()
    )
    stats_matrix = np.array([(1, *row) for row in group_stats], dtype=float).reshape(
        -1, len(terms) + 2
    )
    design = stats_matrix[:, :-2]
    counts = stats_matrix[:, -2]
    sums = stats_matrix[:, -1]
    coefficients = [None] * len(terms)
    if len(group_stats) >= len(terms) and np.linalg.matrix_rank(design) == len(terms):
        coefficients = np.linalg.solve(
            (design.T * counts) @ design, design.T @ sums
        ).tolist()
    rows = [
        struct(
            lit(term).alias("term"),
            lit(coefficient).cast("double").alias("coefficient"),
            lit(int(campaign_count)).cast("bigint").alias("campaigns"),
        )
        for term, coefficient, campaign_count in zip(
            terms, coefficients, counts @ design
        )
    ]
    return campaigns.sparkSession.tvf.inline(array(*rows))
