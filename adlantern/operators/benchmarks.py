"""Market-wide benchmarks computed from sketches, whose size is bounded regardless of row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
)

from adlantern.functions import day_span, field_type, month_of, usd
from adlantern.operators.accounts import attach_rates

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6%.
REGISTER_BITS = 15
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (25, 50, 75, 95)


def daily_activity_sketches(daily_assets: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the assets and campaigns that served, per channel and day.

    Duplicates and restatements don't change the set of ids, so raw rows need no deduplication.
    """
    return (
        daily_assets.filter(col("impressions") > 0)
        .groupBy("channel_type", "date")
        .agg(
            hll_sketch_agg("asset_id", REGISTER_BITS).alias("assets"),
            hll_sketch_agg("campaign_id", REGISTER_BITS).alias("campaigns"),
        )
    )


def estimate_active_assets(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct assets per day, and distinct assets and campaigns over a trailing window."""
    trailing_window = day_span(["channel_type"], 1 - window_days, 0)
    return sketches.select(
        "channel_type",
        "date",
        hll_sketch_estimate("assets").alias("assets_1"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(trailing_window)).alias(
                f"{name}_{window_days}"
            )
            for name in ("assets", "campaigns")
        ),
    )


def cpc_benchmarks(
    asset_metrics: DataFrame, customers: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute approximate percentiles of daily cost per click in USD, by field type and month."""
    clicked_assets = attach_rates(
        asset_metrics.filter(col("clicks") > 0), customers, rates
    )
    quantiles = percentile_approx(
        "cpc", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        clicked_assets.withColumn("cpc", try_divide(usd("cost"), "clicks"))
        .dropna(subset="cpc")
        .groupBy(
            field_type("asset_type_inferred").alias("field_type"),
            month_of("date").alias("month"),
        )
        .agg(count("*").alias("row_count"), quantiles.alias("cuts"))
        .withColumns(
            {
                f"p{percent}": col("cuts")[index]
                for index, percent in enumerate(PERCENTILES)
            }
        )
        .drop("cuts")
    )
