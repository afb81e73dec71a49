"""Defines how one period's extracts and reports are derived from the raw exports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adlantern.operators import (
    assets,
    audiences,
    audits,
    campaigns,
    conversions,
    creatives,
    enrichment,
    extracts,
    videos,
)
from adlantern.operators.accounts import convert_currency
from adlantern.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from adlantern.operators.versions import get_latest_records
from adlantern.period import DEFAULT_PERIOD, Period
from adlantern.session import run_concurrently
from adlantern.sources.exports import read_table
from adlantern.sources.files import Folder
from adlantern.sources.rates import EffectiveRates
from adlantern.sources.responses import parse_video_metadata
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.scratch import materialize, create_scratch_folder
from adlantern.sources.tables import StoredTable, commit_atomically, publish_report

# Path of each published table, relative to the output directory.
LOCATIONS = {
    "accounts": "raw/discover_accounts",
    "settings": "raw/extract_campaign_settings",
    "ads": "raw/extract_ads",
    "criteria": "raw/extract_lookalike_criteria",
    "asset_metrics": "raw/extract_asset_metrics",
    "video_assets": "raw/extract_video_assets",
    "audience_metrics": "raw/extract_audience_metrics",
    "actions": "raw/extract_conversion_actions",
    "dda_actions": "raw/extract_dda_actions",
    "changes": "raw/extract_change_events",
    "customers": "raw/extract_customers",
    "links": "raw/extract_account_links",
    "exchange_rates": "lookup/exchange_rates_refresh",
    "campaign_data": "reports/campaign_data",
    "video_aspect_ratio": "reports/video_aspect_ratio",
    "campaigns_assets_count": "reports/campaigns_assets_count",
    "account_conversion_action": "reports/account_conversion_action",
    "audience_performance": "reports/audience_performance",
    "assets_performance": "reports/assets_performance",
}
REPORTS = tuple(
    name for name, location in LOCATIONS.items() if location.startswith("reports/")
)
# These reports are first built with placeholder video values, which must not be visible to readers.
PATCHED_REPORTS = ("campaigns_assets_count", "assets_performance")
# Directory of commit markers: one empty file per set of tables committed together.
RELEASES = "releases"


class Catalog:
    """Exposes each table of a period as a DataFrame that is built lazily on first access.

    Once a table is published or materialized, tables built afterwards read the stored data. Without an
    `out_dir`, tables are published to a scratch directory that lasts for the lifetime of the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        exports_dir: str,
        out_dir: str | None = None,
        period: Period = DEFAULT_PERIOD,
    ):
        self.spark = spark
        self.exports_dir = exports_dir
        self.period = period
        self._given_out_dir = out_dir
        self._published: dict[str, dict] = {}
        self._shared: set[str] = set()
        self._held: tuple[str, ...] = ()

    @cached_property
    def out_dir(self) -> str:
        return self._given_out_dir or create_scratch_folder(self.spark)

    def export(self, name: str) -> DataFrame:
        """Read an export's raw records."""
        return read_table(self.spark, self.exports_dir, name)

    def current(self, name: str) -> DataFrame:
        """Return an export's latest record per key, across all accounts, channels and dates."""
        return get_latest_records(self.export(name), EXPORTS[name].key)

    def stored(self, location: str, partition_by: str | None = None) -> StoredTable:
        """Return the table at `location`, relative to the output directory."""
        return StoredTable(self.spark, f"{self.out_dir}/{location}", partition_by)

    def store(self, location: str, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite a table under the output directory and return the stored data."""
        return publish_report(rows, f"{self.out_dir}/{location}", **notes)

    def publish(self, name: str, rows: DataFrame | None = None, **notes) -> DataFrame:
        """Overwrite a table in `LOCATIONS` with `rows`, or by default the catalog's DataFrame of that name.

        A report that awaits its video patch is provisional: later jobs resume from it, but readers skip it.
        """
        rows = getattr(self, name) if rows is None else rows
        if name == "exchange_rates":
            notes |= self._rates_in_force.notes()
        provisional = name in self._held or (
            name in PATCHED_REPORTS and "patched" not in notes
        )
        stored_df = self.store(
            LOCATIONS[name],
            rows,
            provisional=provisional,
            period=str(self.period),
            **notes,
        )
        self._adopt(name, stored_df, notes)
        return stored_df

    @contextmanager
    def holding_back(self, names: tuple[str, ...]) -> Iterator[None]:
        """Keep the given tables provisional until the block succeeds, then commit them atomically."""
        self._held = names
        try:
            yield
        finally:
            self._held = ()
        tables = [self.stored(LOCATIONS[name]) for name in names]
        commit_atomically(tables, Folder(self.spark, f"{self.out_dir}/{RELEASES}"))

    def publish_once(self, name: str) -> DataFrame:
        """Publish a table unless this catalog has already published or resumed it."""
        return getattr(self, name) if name in self._published else self.publish(name)

    def resume(self) -> Catalog:
        """Load the tables that earlier jobs published for this period, including provisional versions."""
        if self._given_out_dir:
            for name, location in LOCATIONS.items():
                table = self.stored(location).draft.snapshot()
                if (metadata := table.notes()).get("period") == str(self.period):
                    self._adopt(name, table.read(), metadata)
        return self

    def is_patched(self, name: str) -> bool:
        """Return whether a report has been published with its actual video dimensions."""
        return "patched" in self._published.get(name, {})

    def share(self, *names: str) -> Catalog:
        """Eagerly materialize tables that several branches of a job will read."""
        pending = [
            name
            for name in names
            if name not in self._published and name not in self._shared
        ]
        materialized_dfs = run_concurrently(
            self.spark, materialize, [getattr(self, name) for name in pending]
        )
        vars(self).update(zip(pending, materialized_dfs))
        self._shared.update(pending)
        return self

    def share_campaign_rows(self) -> Catalog:
        """Deduplicate the channel's campaign rows once, for reuse by accounts, settings and bid changes."""
        if "settings" not in self._published:
            days_df = self.share("channel_days").channel_days
            self.accounts = materialize(
                days_df.filter(extracts.is_live()).select("account_id").distinct()
            )
            self.settings = extracts.filter_by_accounts(
                extracts.filter_by_period(days_df, self.period), self.scope
            )
        return self

    def _adopt(self, name: str, rows: DataFrame, notes: dict) -> None:
        setattr(self, name, rows)
        self._published[name] = notes

    def _for_lookups(self, name: str) -> DataFrame:
        """Return a narrow lookup table, broadcast if published and small to avoid a fact table shuffle."""
        df = getattr(self, name)
        return (
            broadcast_if_small(df, MAX_BROADCAST_ROWS)
            if name in self._published
            else df
        )

    # Extracts

    @cached_property
    def accounts(self) -> DataFrame:
        # Every extract joins to this table. Materialize it so it is computed once and its size is known.
        return materialize(extracts.discover_accounts(self.export("campaign_days")))

    @cached_property
    def scope(self) -> DataFrame:
        return broadcast_if_small(self.accounts)

    @cached_property
    def settings(self) -> DataFrame:
        return extracts.extract_campaign_settings(
            self.export("campaign_days"), self.scope, self.period
        )

    @cached_property
    def ads(self) -> DataFrame:
        return extracts.extract_ads(self.export("ad_group_ads"), self.scope)

    @cached_property
    def criteria(self) -> DataFrame:
        return extracts.extract_lookalike_criteria(
            self.export("ad_group_criteria"), self.scope
        )

    @cached_property
    def asset_metrics(self) -> DataFrame:
        return extracts.extract_asset_metrics(
            self.export("asset_days"), self.scope, self.period
        )

    @cached_property
    def video_assets(self) -> DataFrame:
        return extracts.extract_video_assets(self.export("ad_assets"), self.scope)

    @cached_property
    def audience_metrics(self) -> DataFrame:
        return extracts.extract_audience_metrics(
            self.export("audience_days"), self.scope, self.period
        )

    @cached_property
    def actions(self) -> DataFrame:
        return extracts.extract_conversion_actions(
            self.export("conversion_days"), self.scope, self.period
        )

    @cached_property
    def dda_actions(self) -> DataFrame:
        return extracts.extract_dda_actions(
            self.export("conversion_actions"), self.scope
        )

    @cached_property
    def changes(self) -> DataFrame:
        events = self.export("change_events")
        return extracts.extract_change_events(events, self.scope, self.period.run_date)

    @cached_property
    def customers(self) -> DataFrame:
        return extracts.extract_customers(self.export("ad_accounts"), self.scope)

    @cached_property
    def links(self) -> DataFrame:
        return extracts.extract_account_links(self.customers)

    # Latest campaign rows with channel and status: unfiltered, by channel, and scoped like the settings extract

    @cached_property
    def campaign_days(self) -> DataFrame:
        flattened_df = extracts.flatten_campaign_days(self.export("campaign_days"))
        return get_latest_records(flattened_df, EXPORTS["campaign_days"].key)

    @cached_property
    def channel_days(self) -> DataFrame:
        return self.campaign_days.filter(extracts.is_reported_channel())

    @cached_property
    def reported_days(self) -> DataFrame:
        return extracts.reported_campaign_days(
            self.export("campaign_days"), self.scope, self.period
        )

    # Lookups

    @cached_property
    def _rates_in_force(self) -> EffectiveRates:
        rates_table = (
            self.stored(LOCATIONS["exchange_rates"]) if self._given_out_dir else None
        )
        return EffectiveRates(self.export("rate_responses"), rates_table)

    @cached_property
    def rates(self) -> DataFrame:
        # Include non-ISO codes so that any account currency quoted by the rate service can be converted.
        return self._rates_in_force.rows(iso_only=False)

    @cached_property
    def exchange_rates(self) -> DataFrame:
        return self._rates_in_force.rows()

    @cached_property
    def lookalike_metrics(self) -> DataFrame:
        # Reuse the full extract if it is already available. Otherwise, filter out other audiences before
        # the deduplication shuffle, which is safe because the criterion is part of the deduplication key.
        if "audience_metrics" in vars(self):
            return self.audience_metrics
        lookalike_df = campaigns.filter_lookalike_audiences(
            self.export("audience_days"), self.criteria
        )
        return extracts.extract_audience_metrics(lookalike_df, self.scope, self.period)

    @cached_property
    def video_shapes(self) -> DataFrame:
        return videos.get_latest_video_dimensions(
            parse_video_metadata(self.export("video_responses"))
        )

    @cached_property
    def slot_ratios(self) -> DataFrame:
        return enrichment.slot_ratios(self.ads, self.video_assets, self.video_shapes)

    @cached_property
    def video_counts(self) -> DataFrame:
        return videos.video_orientation_counts(self.slot_ratios, campaigns.CAMPAIGN_KEY)

    # Reports

    @cached_property
    def campaign_data(self) -> DataFrame:
        # Materialize the settings, which provide both the daily rows and each campaign's latest targets.
        return campaigns.campaign_data(
            self.share("settings").settings,
            self.ads,
            self.lookalike_metrics,
            self.criteria,
            self.changes,
            self.links,
            self.customers,
            self.rates,
        )

    @cached_property
    def video_aspect_ratio(self) -> DataFrame:
        return videos.video_aspect_ratio(self.ads, self.video_assets)

    @cached_property
    def campaigns_assets_count(self) -> DataFrame:
        return creatives.campaigns_assets_count(
            self.ads, self.links, self.settings, self.video_aspect_ratio
        )

    @cached_property
    def enriched_counts(self) -> DataFrame:
        if self.is_patched("campaigns_assets_count"):
            return self.campaigns_assets_count
        return enrichment.apply_video_counts(
            self.campaigns_assets_count, self.video_counts
        )

    @cached_property
    def account_conversion_action(self) -> DataFrame:
        return conversions.account_conversion_action(
            self.actions, self.dda_actions, self.settings, self.links, self.customers
        )

    @cached_property
    def audience_performance(self) -> DataFrame:
        return audiences.audience_performance(
            self.audience_metrics, self.ads, self.settings, self.links
        )

    @cached_property
    def assets_performance(self) -> DataFrame:
        video_assets = self._for_lookups("video_assets")
        links = self._for_lookups("links")
        return assets.assets_performance(self.asset_metrics, video_assets, links)

    # Audits

    @cached_property
    def bid_changes(self) -> DataFrame:
        # The learning period begins at campaign start, so this reads data outside the report window.
        return audits.audit_bid_changes(self.channel_days)

    @cached_property
    def budget_floor(self) -> DataFrame:
        if "campaign_data" in vars(self):
            return audits.audit_budget_floor(self.campaign_data)
        budgets = convert_currency(
            self.settings, self.customers, self.rates, ["budget_amount"]
        )
        return audits.audit_budget_floor(budgets)

    @cached_property
    def lookalike_campaigns(self) -> DataFrame:
        return campaigns.lookalike_campaigns(self.lookalike_metrics, self.criteria)

    @cached_property
    def budget_checks(self) -> DataFrame:
        return audits.bid_and_budget_checks(
            self.budget_floor, self.bid_changes, self.lookalike_campaigns
        )

    @cached_property
    def creative_checks(self) -> DataFrame:
        return audits.audit_creative_coverage(self.enriched_counts)

    @cached_property
    def budget_ranking(self) -> DataFrame:
        return audits.rank_accounts(
            self.budget_checks, audits.BUDGET_CHECKS, self.customers
        )

    @cached_property
    def creative_ranking(self) -> DataFrame:
        return audits.rank_accounts(
            self.creative_checks, audits.CREATIVE_CHECKS, self.customers
        )

    @cached_property
    def best_campaign(self) -> DataFrame:
        return audits.best_campaign_overall(self.creative_checks)
