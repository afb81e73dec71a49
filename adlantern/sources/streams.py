"""Incremental ingestion of export files with Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from adlantern.sources.exports import (
    READ_OPTIONS,
    STORED_TABLE_FORMAT,
    detect_export_format,
)
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.scratch import scratch_scope


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes new files oldest first and never skips late arrivals."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, exports_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an export's files as a streaming DataFrame."""
    file_format = detect_export_format(spark, exports_dir, name)
    if file_format == STORED_TABLE_FORMAT:
        raise ValueError(
            f"{name} is a stored table; only delivered files can be streamed"
        )
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    path = f"{exports_dir}/{{{name}}}.{file_format}"
    reader = create_file_stream_reader(spark, files_per_batch)
    return reader.load(path, file_format, EXPORTS[name].schema, **READ_OPTIONS)


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Process all available micro-batches, then stop. Progress is tracked in `checkpoint_dir`.

    Each batch's intermediate tables are deleted when the batch ends.
    """
    query = (
        stream.writeStream.foreachBatch(scratch_scope()(process_batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
