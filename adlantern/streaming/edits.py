"""Streaming jobs for change events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_date,
)

from adlantern.functions import week_of
from adlantern.operators.campaigns import CAMPAIGN_KEY, is_budget_limited
from adlantern.operators.edits import (
    BUDGET_RESOURCE,
    EDITOR_KEY,
    SESSION_GAP_MINUTES,
    edit_sessions,
)
from adlantern.operators.extracts import is_live, is_update
from adlantern.operators.joins import lookup_join
from adlantern.operators.versions import distinct_partitions, upsert
from adlantern.plans.catalog import Catalog
from adlantern.session import run_concurrently
from adlantern.sources.scratch import materialize
from adlantern.sources.streams import process_available_batches, stream_table
from adlantern.streaming.weekly import maintain_weekly_aggregates

WEEK = timedelta(weeks=1)
OUTCOME_DAYS = 3


def stream_daily_change_counts(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain edit counts and first and last edit times per live campaign and day.

    Late-arriving edits are counted on their event date.
    """
    edits = (
        stream_table(spark, exports_dir, "change_events", files_per_batch)
        .filter(is_live() & is_update())
        .select(
            "change_id",
            *CAMPAIGN_KEY,
            "changed_at",
            week_of("changed_at").alias("week"),
        )
    )

    def count_edits(events: DataFrame) -> DataFrame:
        return events.groupBy(
            *CAMPAIGN_KEY, to_date("changed_at").alias("change_date"), "week"
        ).agg(
            count("*").alias("change_count"),
            F.min("changed_at").alias("first_change"),
            F.max("changed_at").alias("last_change"),
        )

    stream_dir = (
        f"{Catalog(spark, exports_dir, out_dir).out_dir}/streams/daily_change_counts"
    )
    return maintain_weekly_aggregates(
        edits, ["change_id"], count_edits, stream_dir
    ).drop("week")


def stream_edit_sessions(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize edits by account and client type to distinguish bulk changes from small fixes.

    Sessions are partitioned by the week in which they end. A late edit may extend or merge sessions,
    so each batch recomputes those within the session gap of its edits, per account and client type.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    events = (
        stream_table(spark, exports_dir, "change_events", files_per_batch)
        .select("change_id", *EDITOR_KEY, "campaign_id", "resource_type", "changed_at")
        .withColumn("week", week_of("changed_at"))
    )
    state_table = catalog.stored("streams/edit_sessions/ledger", "week").create(
        events.schema
    )

    def sessionize(edits: DataFrame) -> DataFrame:
        return edit_sessions(edits).withColumn("week", week_of("session_end"))

    sessions_table = catalog.stored("streams/edit_sessions/result", "week")
    sessions_table.create(sessionize(state_table.read([])).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upserted_weeks = upsert(state_table, batch_df, ["change_id"])
        if not upserted_weeks:
            return
        recent_sessions = sessions_table.read(
            week
            for week in sessions_table.partitions()
            if week >= str(upserted_weeks[0] - WEEK)
        )
        time_ranges = materialize(get_affected_time_ranges(batch_df, recent_sessions))
        week_sequence = sequence(
            week_of("since"), week_of("until"), expr("INTERVAL 7 DAYS")
        )
        affected_weeks = distinct_partitions(time_ranges, explode(week_sequence))
        edits = _join_on_time_ranges(
            state_table.read(affected_weeks), "changed_at", time_ranges, "left_semi"
        )
        unchanged = _join_on_time_ranges(
            sessions_table.read(affected_weeks), "session_end", time_ranges, "left_anti"
        )
        sessions_table.replace_partitions(
            unchanged.unionByName(sessionize(materialize(edits))), affected_weeks
        )

    process_available_batches(
        events, process_batch, f"{catalog.out_dir}/streams/edit_sessions/progress"
    )
    return sessions_table.read().drop("week")


def get_affected_time_ranges(batch_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the time range (`since`, `until`) in which sessions may change for each `editor` in a batch."""
    editor = struct(*EDITOR_KEY).alias("editor")
    gap = lit(timedelta(minutes=SESSION_GAP_MINUTES))
    batch_ranges = batch_df.groupBy(editor).agg(
        F.min("changed_at").alias("since"), F.max("changed_at").alias("until")
    )
    affected_sessions = lookup_join(
        sessions.select(editor, "session_start", "session_end"),
        batch_ranges,
        "editor",
        "inner",
    ).filter(
        (col("session_end") + gap > col("since"))
        & (col("session_start") - gap < col("until"))
    )
    all_ranges = batch_ranges.union(affected_sessions.drop("since", "until"))
    return all_ranges.groupBy("editor").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )


def _join_on_time_ranges(
    df: DataFrame, time_col: str, time_ranges: DataFrame, how: str
) -> DataFrame:
    join_condition = (struct(*EDITOR_KEY) == col("editor")) & col(time_col).between(
        col("since"), col("until")
    )
    return lookup_join(df, time_ranges, join_condition, how)


def budget_edit_outcomes(edits: DataFrame, results: DataFrame) -> DataFrame:
    """Join each edit to its campaign's results for the next `OUTCOME_DAYS` days.

    Exploding the dates allows an equi-join instead of a range join.
    """
    edit_days = edits.withColumn(
        "days_after", explode(sequence(lit(1), lit(OUTCOME_DAYS)))
    )
    edit_days = edit_days.withColumn(
        "date", date_add(to_date("changed_at"), "days_after")
    )
    return lookup_join(
        edit_days, results.drop("week"), [*CAMPAIGN_KEY, "date"], "inner"
    ).select(
        "change_id",
        *CAMPAIGN_KEY,
        "changed_at",
        "date",
        "days_after",
        "budget_amount",
        "cost",
        "still_limited",
        "week",
    )


def stream_budget_edit_outcomes(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track whether a campaign is still budget-limited in the three days after each budget edit.

    Either side may arrive first, and a restated day must replace its previous outcome, which an
    append-only stream-stream join cannot do. Instead, one query upserts each stream into its own state table.
    """
    catalog = Catalog(spark, exports_dir, out_dir)
    merge_keys = {"edits": ["change_id"], "results": ["campaign_id", "date"]}
    streams = {
        "edits": stream_table(spark, exports_dir, "change_events", files_per_batch)
        .filter(
            is_update()
            & (col("resource_type") == BUDGET_RESOURCE)
            & col("campaign_id").isNotNull()
        )
        .select(
            "change_id",
            *CAMPAIGN_KEY,
            "changed_at",
            week_of("changed_at").alias("week"),
        ),
        "results": stream_table(
            spark, exports_dir, "campaign_days", files_per_batch
        ).select(
            *CAMPAIGN_KEY,
            "date",
            "budget_amount",
            "cost",
            is_budget_limited().alias("still_limited"),
            "fetched_at",
            week_of("date").alias("week"),
        ),
    }
    state_tables = {
        source: catalog.stored(f"streams/budget_edit_outcomes/{source}", "week").create(
            stream.schema
        )
        for source, stream in streams.items()
    }

    def compute_outcomes(weeks: set) -> DataFrame:
        next_weeks = {week + WEEK for week in weeks}
        return budget_edit_outcomes(
            state_tables["edits"].read(weeks),
            state_tables["results"].read(weeks | next_weeks),
        )

    outcomes_table = catalog.stored(
        "streams/budget_edit_outcomes/result", "week"
    ).create(compute_outcomes(set()).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        def upsert_source(source: str) -> list:
            return upsert(
                state_tables[source],
                batch_df.dropna(subset=source).select(f"{source}.*"),
                merge_keys[source],
            )

        edit_weeks, result_weeks = run_concurrently(spark, upsert_source, streams)
        # Results early in a week can match edits from the end of the previous week.
        affected_weeks = {
            *edit_weeks,
            *result_weeks,
            *(week - WEEK for week in result_weeks),
        }
        outcomes_table.replace_partitions(
            compute_outcomes(affected_weeks), affected_weeks
        )

    edits, results = (
        stream.select(struct("*").alias(source)) for source, stream in streams.items()
    )
    combined_stream = edits.unionByName(results, allowMissingColumns=True)
    process_available_batches(
        combined_stream,
        process_batch,
        f"{catalog.out_dir}/streams/budget_edit_outcomes/progress",
    )
    return outcomes_table.read().drop("week")
