"""Incremental maintenance of a stored campaign table over the rolling report window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, struct, when

from adlantern.operators.extracts import is_reported_channel, filter_by_period
from adlantern.operators.versions import get_latest_records, distinct_partitions
from adlantern.period import Period
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.tables import StoredTable

_KEY = list(EXPORTS["campaign_days"].key)


def _is_fetched_as_of(as_of_date: date) -> Column:
    return col("fetched_at") < date_add(lit(as_of_date), 1).cast("timestamp_ntz")


def get_window_snapshot(campaign_versions: DataFrame, run_date: date) -> DataFrame:
    """Return the window's latest records for the reported channel, as of the run date."""
    available = filter_by_period(campaign_versions, Period.for_run(run_date)).filter(
        _is_fetched_as_of(run_date)
    )
    return get_latest_records(available, _KEY).filter(is_reported_channel())


def initialize_window(
    table: StoredTable, campaign_versions: DataFrame, run_date: date
) -> None:
    """Build the table from scratch for a run date."""
    table.replace(
        get_window_snapshot(campaign_versions, run_date), run_date=str(run_date)
    )


def advance_window(
    table: StoredTable, campaign_versions: DataFrame, run_date: date
) -> DataFrame:
    """Incrementally advance the table to a later run date and return the changed rows.

    Only newly fetched records and new dates are read. Their partitions are overwritten, expired
    partitions are dropped, and the rest are untouched. Advancing to the stored run date is a no-op.
    """
    old = Period.for_run(date.fromisoformat(table.notes()["run_date"]))
    new = Period.for_run(run_date)
    if new.run_date < old.run_date:
        raise ValueError(
            f"the window stands at {old.run_date} and can't go back to {run_date}"
        )
    is_unprocessed = ~_is_fetched_as_of(old.run_date) | (col("date") > old.end)
    updates = filter_by_period(campaign_versions, new).filter(
        is_unprocessed & _is_fetched_as_of(run_date)
    )
    expired_partitions = [
        partition for partition in table.partitions() if partition < str(new.start)
    ]
    affected_partitions = [*expired_partitions, *distinct_partitions(updates, "date")]
    before = table.read(affected_partitions)
    if new != old:
        merged = get_window_snapshot(before.unionByName(updates), run_date)
        table.replace_partitions(merged, affected_partitions, run_date=str(run_date))
    return diff_window_snapshots(before, table.read(affected_partitions))


def diff_window_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys inserted, deleted or updated (refetched) between two snapshots."""
    payload = struct("account_id", "cost", "conversions", "fetched_at")
    change_kind = (
        when(col("old").isNull(), "INSERT")
        .when(col("new").isNull(), "DELETE")
        .when(col("old.fetched_at") != col("new.fetched_at"), "UPDATE")
    )
    return (
        before.select(*_KEY, payload.alias("old"))
        .join(after.select(*_KEY, payload.alias("new")), _KEY, "full")
        .select(
            *_KEY,
            coalesce("new.account_id", "old.account_id").alias("account_id"),
            change_kind.alias("change_kind"),
            *(
                col(f"{side}.{metric}").alias(f"{side}_{metric}")
                for metric in ("cost", "conversions")
                for side in ("old", "new")
            ),
        )
        .dropna(subset="change_kind")
    )
