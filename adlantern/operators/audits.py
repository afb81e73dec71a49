"""Best-practice audits, and account and campaign rankings based on their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lag,
    lit,
    max_by,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import last_segment, sum_micros, total, usd
from adlantern.operators.accounts import attach_rates, micros_to_units
from adlantern.operators.campaigns import CAMPAIGN_KEY, resolve_bid_targets
from adlantern.operators.creatives import ASSET_COUNT_COLUMNS
from adlantern.operators.ranking import first_per_group, top_n_per_group
from adlantern.operators.videos import attach_aspect_ratios, lookup_first_video
from adlantern.sources.scratch import materialize

# Best-practice thresholds: small bid changes during the learning period, a budget large enough to
# compete in auctions, and enough creatives of each format for the ad system to choose from.
MAX_BID_CHANGE = 0.15
LEARNING_CONVERSIONS = 50
BUDGET_FLOOR_USD = 100
ASSETS_PER_FORMAT = 3

BUDGET_CHECKS = ("steady_bids_ok", "budget_ok", "lookalike_ok")
FORMAT_CHECKS = {
    "portrait_images_ok": "dmaa_portrait_mkt_imgs_count",
    "landscape_images_ok": "dmaa_mkt_imgs_count",
    "portrait_videos_ok": "portrait_video_count",
    "landscape_videos_ok": "landscape_video_count",
    "descriptions_ok": "dmaa_descriptions_count",
    "headlines_ok": "aga_headlines_count",
}
CREATIVE_CHECKS = ("image_plus_video_ok", *FORMAT_CHECKS)
_COVERAGE_TOTALS = (*CAMPAIGN_KEY, "campaign_name", "checks_passed", "asset_count")


def audit_bid_changes(
    daily_campaigns: DataFrame,
    max_change: float = MAX_BID_CHANGE,
    learning_conversions: float = LEARNING_CONVERSIONS,
    campaign: Sequence[str] = CAMPAIGN_KEY,
) -> DataFrame:
    """Return bid target changes above `max_change` made before reaching `learning_conversions`.

    Setting an initial target is not a change, and removing one is a 100% change. `daily_campaigns`
    should cover each campaign's full history, since only conversions in the input are counted.
    Values are rounded before comparison, so that 2.0 to 1.7 is exactly 15%. `campaign` lists the
    columns that partition the window.
    """
    campaign_window = Window.partitionBy(*campaign).orderBy("date")
    prior_days_window = campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    target_changes = [
        struct(
            lit(kind).alias("target_kind"),
            lag(kind).over(campaign_window).alias("previous_target"),
            col(kind).alias("new_target"),
        )
        for kind in ("troas", "tcpa")
    ]
    previous_target = col("previous_target")
    relative_change = try_divide(
        F.abs(col("new_target") - previous_target), previous_target
    )
    return (
        micros_to_units(resolve_bid_targets(daily_campaigns), ["tcpa"])
        .select(
            *campaign,
            "date",
            array(*target_changes).alias("moves"),
            zeroifnull(F.sum("conversions").over(prior_days_window)).alias(
                "prior_conversions"
            ),
        )
        .filter(F.round("prior_conversions", 6) < learning_conversions)
        .select(*campaign, "date", inline("moves"), "prior_conversions")
        .filter(F.round(relative_change, 9) > max_change)
        .select(
            *campaign,
            "date",
            "target_kind",
            "previous_target",
            "new_target",
            relative_change.alias("relative_change"),
            "prior_conversions",
        )
    )


def meets_budget_floor(
    budget_usd: Column, min_budget: float = BUDGET_FLOOR_USD
) -> Column:
    """Check whether a USD budget is at least `min_budget`, ignoring floating-point conversion error."""
    return F.round(budget_usd, 6) >= min_budget


def audit_budget_floor(
    campaign_data: DataFrame, min_budget: float = BUDGET_FLOOR_USD
) -> DataFrame:
    """Check each campaign's latest `budget_amount` (in USD) against `min_budget`; null if unknown."""
    latest_budget = max_by("budget_amount", "date")
    return campaign_data.groupBy(*CAMPAIGN_KEY).agg(
        F.max("date").alias("date"),
        latest_budget.alias("budget_usd"),
        meets_budget_floor(latest_budget, min_budget).alias("passed"),
        count_if(~meets_budget_floor(col("budget_amount"), min_budget)).alias(
            "days_below"
        ),
    )


def audit_lookalikes(campaigns: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Add `lookalike_count` and a `passed` flag for whether the campaign serves a lookalike audience."""
    return (
        campaigns.join(lookalikes, "campaign_id", "left")
        .select(
            *campaigns.columns, zeroifnull("lookalike_count").alias("lookalike_count")
        )
        .withColumn("passed", col("lookalike_count") > 0)
    )


def bid_and_budget_checks(
    budget_audit: DataFrame, bid_changes: DataFrame, lookalikes: DataFrame
) -> DataFrame:
    """Return one row per campaign with the three `BUDGET_CHECKS`."""
    bid_violations = (
        bid_changes.select(*CAMPAIGN_KEY)
        .distinct()
        .withColumn("steady_bids_ok", lit(False))
    )
    budgets = budget_audit.select(*CAMPAIGN_KEY, col("passed").alias("budget_ok"))
    campaigns = budgets.join(bid_violations, list(CAMPAIGN_KEY), "left").fillna(
        {"steady_bids_ok": True}
    )
    return (
        audit_lookalikes(campaigns, lookalikes)
        .withColumnRenamed("passed", "lookalike_ok")
        .select(*CAMPAIGN_KEY, *BUDGET_CHECKS)
    )


def audit_creative_coverage(
    asset_counts: DataFrame, min_assets: int = ASSETS_PER_FORMAT
) -> DataFrame:
    """Evaluate the seven `CREATIVE_CHECKS` for each campaign in the patched coverage report."""
    checks = {"image_plus_video_ok": col("has_image_plus_video") == "YES"}
    checks |= {
        check: col(count_col) >= min_assets
        for check, count_col in FORMAT_CHECKS.items()
    }
    return asset_counts.select(
        *CAMPAIGN_KEY,
        "campaign_name",
        *(condition.alias(check) for check, condition in checks.items()),
        sum(condition.cast("int") for condition in checks.values()).alias(
            "checks_passed"
        ),
        sum(map(col, ASSET_COUNT_COLUMNS)).alias("asset_count"),
    ).distinct()


def audit_ad_group_coverage(
    ads: DataFrame,
    assets: DataFrame,
    aspect_ratios: DataFrame,
    min_assets: int = ASSETS_PER_FORMAT,
) -> DataFrame:
    """Return each ad group's shortfall from `min_assets` distinct creatives per recommended format."""
    ad_group_key = (*CAMPAIGN_KEY, "ag_id")
    formats = [check.removesuffix("_ok") for check in FORMAT_CHECKS]
    arrays = [
        ("portrait_images", transform("dmaa_portrait_mkt_imgs", last_segment)),
        ("landscape_images", transform("dmaa_mkt_imgs", last_segment)),
        ("descriptions", col("dmaa_descriptions.text")),
        ("descriptions", col("dvra_descriptions.text")),
        ("headlines", col("aga_headlines.text")),
        ("headlines", col("dvra_headlines.text")),
    ]
    structs = [
        struct(lit(name).alias("asset_format"), values.alias("list"))
        for name, values in arrays
    ]
    # Use explode_outer to keep ad groups whose arrays are all empty.
    images_and_texts = ads.select(*ad_group_key, inline(array(*structs))).select(
        *ad_group_key, "asset_format", explode_outer("list").alias("creative")
    )

    ratio = col("aspect_ratio")
    video_format = when(ratio > 1, "landscape_videos").when(
        (ratio > 0) & (ratio < 1), "portrait_videos"
    )
    ad_videos = ads.select(
        *ad_group_key, explode(transform("dvra_videos", last_segment)).alias("asset_id")
    )
    videos = attach_aspect_ratios(
        lookup_first_video(ad_videos, assets), aspect_ratios
    ).select(
        *ad_group_key,
        video_format.alias("asset_format"),
        col("asset_id").alias("creative"),
    )

    def count_creatives(format_name: str) -> Column:
        return count(when(col("asset_format") == format_name, col("creative"))).alias(
            format_name
        )

    return (
        images_and_texts.unionByName(videos)
        .distinct()
        .groupBy(*ad_group_key)
        .agg(*map(count_creatives, formats))
        .unpivot(list(ad_group_key), formats, "asset_format", "present")
        .filter(col("present") < min_assets)
        .withColumn("missing", min_assets - col("present"))
    )


def account_scores(audit_results: DataFrame, checks: Sequence[str]) -> DataFrame:
    """Compute each account's pass rate across its campaigns' checks, ignoring null results."""
    return (
        audit_results.groupBy("account_id")
        .agg(
            sum(map(count, checks)).alias("checks"),
            sum(map(count_if, checks)).alias("passed"),
        )
        .withColumn("score", try_divide("passed", "checks"))
        .withColumn("passes_all", col("passed") == col("checks"))
    )


def rank_accounts(
    audit_results: DataFrame,
    checks: Sequence[str],
    customers: DataFrame,
    bottom_n: int = 3,
    top_n: int = 1,
) -> DataFrame:
    """Return the lowest- and highest-scoring accounts, breaking ties by ascending account id."""
    scores = account_scores(audit_results, checks).join(
        customers.select("account_id", "account_name"), "account_id", "left"
    )
    candidates = scores.withColumn("standing", explode(lit(["worst", "best"])))
    is_worst = col("standing") == "worst"
    sort_order = [
        when(is_worst, col("score")).otherwise(-col("score")).asc_nulls_last(),
        "account_id",
    ]
    return (
        top_n_per_group(candidates, ["standing"], sort_order, max(bottom_n, top_n))
        .filter(col("place") <= when(is_worst, bottom_n).otherwise(top_n))
        .select(
            "standing",
            "place",
            "account_id",
            "account_name",
            "checks",
            "passed",
            "score",
            "passes_all",
        )
    )


def _coverage_sort_order() -> list[Column | str]:
    tiebreakers = ["campaign_id", "account_id", asc_nulls_last("campaign_name")]
    return [desc("checks_passed"), desc("asset_count"), *tiebreakers]


def best_campaign_overall(coverage: DataFrame) -> DataFrame:
    """Return the top campaign by checks passed, then asset count; empty if there are no campaigns."""
    return coverage.select(*_COVERAGE_TOTALS).orderBy(*_coverage_sort_order()).limit(1)


def best_covered_campaign(coverage: DataFrame) -> DataFrame:
    """Return each account's top campaign by checks passed, then asset count, flagging the best overall."""
    candidates = coverage.select(*_COVERAGE_TOTALS)
    top_campaigns = materialize(
        first_per_group(candidates, ["account_id"], _coverage_sort_order())
    )
    best_account_id = best_campaign_overall(top_campaigns).select("account_id").scalar()
    return top_campaigns.withColumn(
        "best_overall", col("account_id") == best_account_id
    )


def account_scorecard(
    settings: DataFrame,
    budget_checks: DataFrame,
    coverage: DataFrame,
    dda: DataFrame,
    customers: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Return one row per account with spend, best-practice adoption rates and conversion setup."""
    spend = settings.groupBy("account_id").agg(
        count_distinct("campaign_id").alias("campaigns"),
        sum_micros("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
    )
    share_cols = ("steady_bid_share", "budget_share", "lookalike_share")
    adoption = budget_checks.groupBy("account_id").agg(
        *(
            avg(col(check).cast("int")).alias(name)
            for check, name in zip(BUDGET_CHECKS, share_cols)
        )
    )
    creative_scores = coverage.groupBy("account_id").agg(
        (total("checks_passed") / (len(CREATIVE_CHECKS) * count("*"))).alias(
            "creative_share"
        )
    )
    dda_counts = dda.groupBy("account_id").agg(count("*").alias("dda_actions"))
    return (
        attach_rates(spend, customers, rates)
        .join(adoption, "account_id", "left")
        .join(creative_scores, "account_id", "left")
        .join(dda_counts, "account_id", "left")
        .join(customers, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            "campaigns",
            usd("cost").alias("cost_usd"),
            "conversions",
            *share_cols,
            "creative_share",
            "ecl_enabled",
            "dda_actions",
        )
        .fillna({"ecl_enabled": False, "dda_actions": 0})
    )
