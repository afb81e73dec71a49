"""Insight jobs that build digests of two reports and generate summaries from them.

The jobs read the tables published by the daily run if available, and otherwise start from the exports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from adlantern.operators import digests, insights, model_insights
from adlantern.operators.insights import BUDGET_SOURCE, CREATIVE_SOURCE
from adlantern.operators.service_calls import CALLS_PER_SECOND
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.plans.catalog import Catalog
from adlantern.sources.csv_files import export_digest_csv, read_digest_csv

# Paths of the insight log shown on the dashboard and the log of insights per account name.
INSIGHT_LOG = "insights/audits"
ACCOUNT_INSIGHT_LOG = "insights/model"

# Maps each source table to aggregates over its digest. Spark computes them so the model need not count rows.
Totals = Mapping[str, Sequence[Column]]


def _new_run_folder(catalog: Catalog, name: str) -> str:
    """Return a unique digest directory path, so that a rerun never overwrites earlier output."""
    return (
        f"{catalog.out_dir}/digests/{name}/{catalog.period.run_date}-{uuid4().hex[:8]}"
    )


def _export_and_read_digest(
    catalog: Catalog, name: str, digest: DataFrame
) -> DataFrame:
    folder = _new_run_folder(catalog, name)
    export_digest_csv(digest, folder)
    return read_digest_csv(catalog.spark, folder, digest.schema)


def _build_digests(catalog: Catalog) -> dict[str, DataFrame]:
    return {
        BUDGET_SOURCE: digests.budget_digest(catalog.campaign_data),
        CREATIVE_SOURCE: digests.creative_digest(catalog.enriched_counts),
    }


def _get_rankings(catalog: Catalog) -> dict[str, DataFrame]:
    catalog.share("budget_ranking", "creative_checks")
    return {
        BUDGET_SOURCE: catalog.budget_ranking,
        CREATIVE_SOURCE: catalog.creative_ranking,
    }


def budget_digest(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Export the bid and budget report by name columns and date as CSV, sorted by date descending."""
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    return _export_and_read_digest(
        catalog,
        "budget",
        digests.sort_digest(digests.budget_digest(catalog.campaign_data)),
    )


def creative_digest(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Export the patched coverage report as CSV, with readable column names and no IDs."""
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    return _export_and_read_digest(
        catalog, "creative", digests.creative_digest(catalog.enriched_counts)
    )


def insight_requests(
    spark: SparkSession, exports_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build an LLM request (a prompt and a CSV payload) for each digest and account name."""
    catalog = Catalog(spark, exports_dir, period=period)
    return insights.build_insight_requests(_build_digests(catalog))


def insight_request_files(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the LLM requests to `insights/requests`, using CSV directories to allow payloads of any size."""
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    requests = [
        model_insights.export_insight_requests(
            source, digest, _new_run_folder(catalog, f"{source}_requests")
        )
        for source, digest in _build_digests(catalog).items()
    ]
    return catalog.store("insights/requests", reduce(DataFrame.union, requests))


def insights_daily_append(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Summarise both audits without a model, append to `insights/audits` and return that log."""
    catalog = (
        Catalog(spark, exports_dir, out_dir, period).resume().share_campaign_rows()
    )
    rankings = _get_rankings(catalog)
    log = catalog.stored(INSIGHT_LOG)
    insights.append_insights(
        insights.insights(rankings, catalog.best_campaign), log, period.run_date
    )
    return log.read()


def report_insights(
    spark: SparkSession,
    exports_dir: str,
    client: model_insights.Model,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    totals: Totals | None = None,
) -> DataFrame:
    """Summarise each report with the given model, append to `insights/audits` and return that log.

    The model receives the full `digest` and the account `ranking`, plus `best_campaign` for creatives.
    If provided, `totals` are sent as an additional single-row attachment.
    """
    catalog = (
        Catalog(spark, exports_dir, out_dir, period).resume().share_campaign_rows()
    )
    catalog.publish_once("campaign_data")
    if not catalog.is_patched(CREATIVE_SOURCE):
        catalog.enriched_counts = catalog.publish(
            CREATIVE_SOURCE, catalog.enriched_counts, patched=True
        )
    rankings = _get_rankings(catalog)
    attachments = {
        source: {"digest": digest, "ranking": rankings[source]}
        for source, digest in _build_digests(catalog).items()
    }
    attachments[CREATIVE_SOURCE]["best_campaign"] = catalog.best_campaign
    for source, aggregates in (totals or {}).items():
        attachments[source]["totals"] = attachments[source]["digest"].agg(*aggregates)
    requests = [
        model_insights.prepare_report_request(
            source, source_attachments, _new_run_folder(catalog, source)
        )
        for source, source_attachments in attachments.items()
    ]
    return _generate_and_append_insights(
        catalog, requests, client, INSIGHT_LOG, CALLS_PER_SECOND
    )


def insights_from_model(
    spark: SparkSession,
    exports_dir: str,
    client: model_insights.Model,
    out_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    max_per_sec: float = CALLS_PER_SECOND,
    totals: Totals | None = None,
) -> DataFrame:
    """Summarise by account name with the given model, append to `insights/model` and return that log.

    Generates one insight per digest and account name, passing all of that name's rows as `digest`.
    If provided, `totals` are computed over those rows and sent as an additional single-row attachment.
    """
    catalog = Catalog(spark, exports_dir, out_dir, period).resume()
    requests = [
        model_insights.prepare_account_requests(
            source,
            digest,
            _new_run_folder(catalog, f"{source}_by_name"),
            (totals or {}).get(source, ()),
        )
        for source, digest in _build_digests(catalog).items()
    ]
    return _generate_and_append_insights(
        catalog, requests, client, ACCOUNT_INSIGHT_LOG, max_per_sec
    )


def _generate_and_append_insights(
    catalog: Catalog,
    requests: list[DataFrame],
    client: model_insights.Model,
    location: str,
    max_per_sec: float,
) -> DataFrame:
    """Generate insights and append them to the log. If any request fails, raise without modifying the log.

    The next run retries only the failed calls and those whose digest has since changed.
    """
    run_date = catalog.period.run_date
    log = catalog.stored(location)
    response_cache = catalog.stored(f"{location}_replies/{run_date}")
    batch = model_insights.generate_insights(
        reduce(DataFrame.union, requests), client, response_cache, max_per_sec
    )
    insights.append_insights(batch, log, run_date)
    response_cache.clear()
    return log.read()
