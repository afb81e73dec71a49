"""Audience performance report and comparison of lookalikes with other audience types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, struct, try_divide

from adlantern.functions import sum_micros, total, total_units
from adlantern.operators.accounts import attach_account_links, micros_to_units
from adlantern.operators.campaigns import CAMPAIGN_KEY
from adlantern.operators.joins import lookup_join

_CAMPAIGN_COLUMNS = ("account_name", "account_id", "campaign_id", "campaign_name")
_GRAIN = (*_CAMPAIGN_COLUMNS, "date", "audience_name", "audience_type", "ocid")
_METRICS = (
    "impressions",
    "clicks",
    "cost",
    "conversions",
    "conversions_value",
    "vt_conversions",
    "roas",
)


def attribute_audiences(
    audiences: DataFrame, ads: DataFrame, settings: DataFrame, links: DataFrame
) -> DataFrame:
    """Attribute audience rows to campaigns through the ads in their ad group.

    Ad groups without ads and accounts without a link are dropped. A renamed campaign's metrics are
    repeated in full under each name, and a campaign without daily rows has null ids and names.
    Identical output rows are deduplicated, even if they come from different ad groups.

    Ads and daily settings are deduplicated first, so the join never fans out audience rows by the
    number of ads or days.
    """
    campaign_names = settings.select(*_CAMPAIGN_COLUMNS).distinct()
    ad_groups = ads.select("ag_id", *CAMPAIGN_KEY).distinct()
    campaign_lookup = lookup_join(
        attach_account_links(ad_groups, links, "inner"),
        campaign_names.select(
            *CAMPAIGN_KEY, struct(*_CAMPAIGN_COLUMNS).alias("identity")
        ),
        CAMPAIGN_KEY,
    ).select("ag_id", "ocid", "identity.*")
    audience_metrics = micros_to_units(audiences.drop(*CAMPAIGN_KEY), ["cost"])
    attributed = lookup_join(
        audience_metrics, campaign_lookup, "ag_id", "inner"
    ).select(*_GRAIN, *_METRICS)
    # Repartition so that deduplication and the aggregation in `audience_totals` share one shuffle.
    return attributed.repartition(*_GRAIN).distinct()


def audience_totals(attributed: DataFrame) -> DataFrame:
    """Sum the metrics per campaign, audience and day. The source `roas` is also summed as is."""
    return attributed.groupBy(*_GRAIN).agg(
        *(F.sum(name).alias(name) for name in _METRICS)
    )


def audience_performance(
    audiences: DataFrame, ads: DataFrame, settings: DataFrame, links: DataFrame
) -> DataFrame:
    """Build the audience report. Cost stays in the account's currency."""
    return audience_totals(attribute_audiences(audiences, ads, settings, links))


def lookalike_performance(audiences: DataFrame, criteria: DataFrame) -> DataFrame:
    """Compute each account's CPA and ROAS for lookalikes and for every other audience type."""
    metrics = ("impressions", "clicks", "conversions", "conversions_value")
    per_audience = audiences.groupBy("account_id", "criterion_id", "audience_type").agg(
        *(F.sum(name).alias(name) for name in metrics), sum_micros("cost").alias("cost")
    )
    lookalikes = (
        criteria.select("criterion_id").distinct().withColumn("kind", lit("LOOKALIKE"))
    )
    per_class = (
        lookup_join(per_audience, lookalikes, "criterion_id")
        .groupBy(
            "account_id", coalesce("kind", "audience_type").alias("audience_class")
        )
        .agg(
            count_distinct("criterion_id").alias("audiences"),
            *(total(name).alias(name) for name in metrics),
            total_units("cost").alias("cost"),
        )
    )
    # Window partitions are small: each account now has only one row per audience type.
    account_cost = F.sum("cost").over(Window.partitionBy("account_id"))
    return per_class.withColumns(
        {
            "cpa": try_divide("cost", "conversions"),
            "roas": try_divide("conversions_value", "cost"),
            "cost_share": try_divide("cost", account_cost),
        }
    ).drop("conversions_value")
