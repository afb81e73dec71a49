"""Join helpers for skewed data, where one account, asset or campaign has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from adlantern.sources.scratch import materialize

_MAX_PARTITIONS = 2**31 - 1

# Limits a broadcast hash table of IDs to a few hundred megabytes.
MAX_BROADCAST_IDS = 5_000_000
# The equivalent limit for rows with an ID and a few short values.
MAX_BROADCAST_ROWS = 2_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles both sides and
    AQE splits skewed partitions, but only if both sides come directly from a shuffle and no
    downstream step reuses the join's partitioning. A lookup table just grouped by the join key, or
    a subsequent `groupBy`, would silently send the hot key to a single task. To prevent this, the
    partitioning of both the lookup table and the result is hidden from the planner.
    """
    on = on if isinstance(on, (str, Column)) else list(on)
    return _hide_partitioning(facts.join(_hide_partitioning(lookup), on, how))


def broadcast_if_small(ids: DataFrame, max_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Add a broadcast hint to materialized IDs if broadcasting is enabled and their count is within `max_ids`.

    Spark's own threshold is much lower, and exceeding it would shuffle every fact table filtered by
    these IDs. Above `max_ids`, a shuffle join is still used.
    """
    broadcast_enabled = not ids.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast(ids) if broadcast_enabled and ids.count() <= max_ids else ids


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning from the planner. Coalescing to more partitions than exist moves no data."""
    return df.coalesce(_MAX_PARTITIONS)


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Add the named group-level aggregates to every row. The grouping columns must not be null.

    Uses map-side aggregation and a join back, because a window would process each group in a single task.
    """
    df = materialize(df)
    per_group = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, per_group, group_cols)
