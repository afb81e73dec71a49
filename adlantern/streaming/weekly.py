"""Incremental stream aggregation that recomputes only the weeks affected by each batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from adlantern.operators.versions import upsert
from adlantern.sources.streams import process_available_batches
from adlantern.sources.tables import StoredTable


def maintain_weekly_aggregates(
    stream: DataFrame,
    key_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    stream_dir: str,
) -> DataFrame:
    """Maintain the result of applying `aggregate` to a stream's latest rows per key.

    The stream and the result must both have a `week` column, and no result row may span multiple weeks.
    """
    state_table = StoredTable(
        stream.sparkSession, f"{stream_dir}/ledger", "week"
    ).create(stream.schema)
    result_table = StoredTable(stream.sparkSession, f"{stream_dir}/result", "week")
    result_table.create(aggregate(state_table.read([])).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_weeks = upsert(state_table, batch_df, key_cols)
        result_table.replace_partitions(
            aggregate(state_table.read(affected_weeks)), affected_weeks
        )

    process_available_batches(stream, process_batch, f"{stream_dir}/progress")
    return result_table.read()
