"""Deduplication and upserts that reduce duplicate and restated records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from adlantern.functions import ColumnOrName, month_of
from adlantern.operators.ranking import first_per_group
from adlantern.sources.scratch import materialize, scratch_scope
from adlantern.sources.tables import StoredTable


def get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest record per key, or an arbitrary duplicate if there is no `fetched_at` column.

    Filter on non-key columns only afterwards, or a superseded version may be returned. Predicate
    pushdown on key columns and pruning of columns and nested fields still apply.
    """
    order_by = [desc("fetched_at")] if "fetched_at" in df.columns else key_cols
    return first_per_group(df, key_cols, order_by)


def distinct_partitions(df: DataFrame, partition_col: ColumnOrName) -> list:
    """Collect the sorted distinct partition values. The result is bounded by the number of dates or buckets."""
    return sorted(row[0] for row in df.select(partition_col).distinct().collect())


def upsert(
    table: StoredTable, batch: DataFrame, key_cols: Sequence[str], **metadata
) -> list:
    """Upsert a batch into a table partitioned by date or bucket, and return the rewritten partitions.

    New keys are inserted, newer versions replace the whole stored row, and other rows are ignored, so
    upserts are idempotent and order-independent. All rows for a key must be in the same partition.
    """
    table.create(batch.schema)
    if affected := distinct_partitions(batch, table.stored_by):
        table.replace_partitions(
            get_latest_records(table.read(affected).unionByName(batch), key_cols),
            affected,
            **metadata,
        )
    return affected


def upsert_by_month(
    table: StoredTable, source: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert one batch per `fetched_at` month, skipping months that are already merged and unchanged.

    Each batch records a checksum of its keys and fetch timestamps, which identify its rows, in the table
    metadata. An unchanged export therefore costs one scan of those columns and no writes.
    """
    with_month = source.withColumn("month", month_of("fetched_at"))
    checksum = F.sum(xxhash64(*key_cols, "fetched_at").cast("decimal(20)"))
    checksums = {
        str(month): str(value)
        for month, value in with_month.groupBy("month").agg(checksum).collect()
    }
    merged_checksums = table.create(source.schema).notes().get("merged", {})
    if pending_months := sorted(
        month for month in checksums if merged_checksums.get(month) != checksums[month]
    ):
        with scratch_scope():
            staged = materialize(
                with_month.filter(col("month").isin(pending_months)), "month"
            )
            for month in pending_months:
                merged_checksums[month] = checksums[month]
                upsert(
                    table,
                    staged.filter(col("month") == month).drop("month"),
                    key_cols,
                    merged=merged_checksums,
                )
