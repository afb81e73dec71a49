"""Change log analysis: editor activity, edit impact and campaign settings history.

`campaign_days` holds the latest version of each flattened campaign row; `events` is unique by `change_id`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    hour,
    lag,
    lead,
    lit,
    max_by,
    minute,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from adlantern.functions import day_span, sum_micros, total, total_units, units
from adlantern.operators.audits import LEARNING_CONVERSIONS
from adlantern.operators.campaigns import (
    CAMPAIGN_KEY,
    campaign_date_window,
    daily_change_counts,
    resolve_bid_targets,
)
from adlantern.operators.extracts import is_update
from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize

EDITOR_KEY = ("account_id", "client_type")
BUDGET_RESOURCE = "CAMPAIGN_BUDGET"
TRACKED_SETTINGS = ("budget_amount", "bidding_strategy", "troas", "tcpa")
SESSION_GAP_MINUTES = 30


def _count_daily_updates(events: DataFrame) -> DataFrame:
    updates = events.filter(is_update() & col("campaign_id").isNotNull())
    return daily_change_counts(updates.withColumnRenamed("changed_at", "date"))


def edit_impact(
    campaign_days: DataFrame, events: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute campaign metrics for the `window_days` before and after each edit date.

    Edit dates are unioned with the daily metrics and aggregated with window functions, which avoids
    duplicating a daily row for every nearby edit.
    """
    metrics = campaign_days.select(
        *CAMPAIGN_KEY, "date", "cost", "conversions", lit(True).alias("reported")
    )
    timeline = metrics.unionByName(
        _count_daily_updates(events), allowMissingColumns=True
    )
    windows = {
        "before": day_span(CAMPAIGN_KEY, -window_days, -1),
        "after": day_span(CAMPAIGN_KEY, 1, window_days),
    }
    costs = {
        period: units(zeroifnull(sum_micros("cost").over(window)))
        for period, window in windows.items()
    }
    return timeline.select(
        *CAMPAIGN_KEY,
        col("date").alias("edit_date"),
        "edits",
        *(
            count("reported").over(window).alias(f"days_{period}")
            for period, window in windows.items()
        ),
        *(cost.alias(f"cost_{period}") for period, cost in costs.items()),
        *(
            try_divide(costs[period], F.sum("conversions").over(window)).alias(
                f"cpa_{period}"
            )
            for period, window in windows.items()
        ),
    ).dropna(subset="edits")


def learning_period_progress(
    campaign_days: DataFrame,
    events: DataFrame,
    min_conversions: float = LEARNING_CONVERSIONS,
) -> DataFrame:
    """Return the date each campaign reached `min_conversions`, with its cost and edit count up to then."""
    running_conversions = F.sum("conversions").over(campaign_date_window())
    reached_date = F.min(when(F.round("collected", 6) >= min_conversions, col("date")))
    learning_periods = (
        campaign_days.withColumn("collected", running_conversions)
        .withColumn(
            "reached_date", reached_date.over(Window.partitionBy(*CAMPAIGN_KEY))
        )
        .filter("reached_date IS NULL OR date <= reached_date")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.min("reached_date").alias("reached_date"),
            F.max("date").alias("last_date"),
            total("conversions").alias("conversions"),
            total_units("cost").alias("cost"),
        )
    )
    in_learning_period = col("date").between(col("first_date"), col("last_date"))
    return (
        learning_periods.join(_count_daily_updates(events), list(CAMPAIGN_KEY), "left")
        .groupBy(*learning_periods.columns)
        .agg(total(when(in_learning_period, col("edits"))).alias("edits"))
        .select(
            *CAMPAIGN_KEY,
            "first_date",
            "reached_date",
            (datediff("last_date", "first_date") + 1)
            .cast("bigint")
            .alias("learning_days"),
            "conversions",
            "cost",
            "edits",
        )
    )


def campaign_settings_history(campaign_days: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's `TRACKED_SETTINGS`. `valid_to` is exclusive."""
    campaign_window = campaign_date_window()
    settings = struct(*TRACKED_SETTINGS)
    return (
        resolve_bid_targets(campaign_days)
        .withColumns(
            {
                "changed": ~settings.eqNullSafe(lag(settings).over(campaign_window)),
                "next_date": lead("date").over(campaign_window),
            }
        )
        .withColumn("version_number", count_if("changed").over(campaign_window))
        .groupBy(*CAMPAIGN_KEY, "version_number", *TRACKED_SETTINGS)
        .agg(
            F.min("date").alias("valid_from"),
            max_by("next_date", "date").alias("valid_to"),
            count("*").alias("days_seen"),
        )
        .select(
            *CAMPAIGN_KEY,
            "version_number",
            "valid_from",
            "valid_to",
            *TRACKED_SETTINGS,
            "days_seen",
        )
    )


def find_frequent_editors(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the account and client type pairs responsible for at least `min_share` of all events.

    The counts are exact. On deduplicated events, map-side aggregation reduces the heavy hitters
    as much as an approximate sketch would.
    """
    editor_counts = materialize(
        events.groupBy(*EDITOR_KEY).agg(count("*").alias("edits"))
    )
    total_edits = editor_counts.agg(F.sum("edits")).scalar()
    return editor_counts.withColumn("total_edits", total_edits).filter(
        col("edits") / col("total_edits") >= min_share
    )


def edit_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionise events per account and client type. A gap of `gap_minutes` or more ends a session.

    Events are grouped into time buckets no longer than the gap, so all events in a bucket belong to
    the same session. The window sorts only one row per bucket, so its partition size is bounded by
    the time range regardless of an account's event volume.
    """
    minute_of_day = hour("changed_at") * 60 + minute("changed_at")
    bucket_key = struct(
        *EDITOR_KEY,
        to_date("changed_at").alias("day"),
        floor(minute_of_day / gap_minutes).alias("slot"),
    )
    edit_counts = events.groupBy(bucket_key.alias("cell"), "campaign_id").agg(
        count("*").alias("edits"),
        count_if(col("resource_type") == BUDGET_RESOURCE).alias("budget_edits"),
    )
    editor_window = Window.partitionBy(
        *(f"cell.{column}" for column in EDITOR_KEY)
    ).orderBy("first_edit")
    session_expiry = lag("last_edit").over(editor_window) + lit(
        timedelta(minutes=gap_minutes)
    )
    new_session_start = when(col("first_edit") < session_expiry, None).otherwise(
        col("first_edit")
    )
    bucket_sessions = (
        events.groupBy(bucket_key.alias("cell"))
        .agg(
            F.min("changed_at").alias("first_edit"),
            F.max("changed_at").alias("last_edit"),
        )
        .withColumn("opening", new_session_start)
        .select(
            "cell",
            "last_edit",
            F.max("opening").over(editor_window).alias("session_start"),
        )
    )
    return (
        lookup_join(edit_counts, bucket_sessions, "cell", "inner")
        .groupBy(*(f"cell.{column}" for column in EDITOR_KEY), "session_start")
        .agg(
            F.max("last_edit").alias("session_end"),
            F.sum("edits").alias("edits"),
            count_distinct("campaign_id").alias("campaigns"),
            F.sum("budget_edits").alias("budget_edits"),
        )
    )
