"""DataFrame helpers for adding result columns while preserving the caller's other columns."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from adlantern.operators.joins import lookup_join
from adlantern.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"

# This many keys make a hash table of about 100 MB. Larger tables use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SESSION_SETTINGS = {_SHUFFLE_CLEANUP_CONF: "true"}

SMALL_BATCH_BYTES = 1 << 19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(F.col(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ASCII-only text uses `lower`, which is much faster than `translate`."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_key() -> Column:
    """Hash a document's id and text into a 16-byte join key, so null and duplicate ids join correctly."""
    hex_hashes = (
        lpad(F.hex(xxhash64(col)), 16, "0")
        for col in (F.col("doc_id"), text_or_empty())
    )
    return unhex(concat(*hex_hashes)).alias("key")


def text_key(text: Column) -> Column:
    """Hash text of any length into a 16-byte join key."""
    return unhex(md5(text)).alias("key")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any of the same name."""
    temp_col = _temp_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
    join_key: Column | None = None,
) -> DataFrame:
    """Left join documents to `findings`, which has at most one row per `key`, and add derived columns.

    `join_key` defaults to `row_key`. `build_fields` receives the matching row of `findings` as a struct,
    or null if there is no match, and returns a struct whose fields are added as columns.
    """
    key_col = _temp_column_name(docs)
    keyed_docs = docs.withColumn(key_col, row_key() if join_key is None else join_key)
    findings_col = _temp_column_name(keyed_docs)
    lookup = findings.select(
        F.col("key").alias(key_col),
        struct(*findings.drop("key").columns).alias(findings_col),
    )
    return with_struct_fields(
        lookup_join(keyed_docs, lookup, key_col), build_fields(F.col(findings_col))
    ).drop(key_col, findings_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and delete its upstream shuffle files.

    Those files are never read again, but Spark would retain them until garbage collection. Shuffle cleanup
    can only be configured per session, so create sessions shared with other jobs with `SESSION_SETTINGS`.
    Otherwise, the setting is enabled for the duration of the write.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[bool]:
    """Temporarily reduce the Arrow batch size for Python workers, and yield whether the config changed.

    Batches default to at most 64 MB, and each task holds several copies off-heap. A batch size that is
    explicitly set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is not None:
        yield False
        return
    spark.conf.set(_BATCH_BYTES_CONF, str(SMALL_BATCH_BYTES))
    try:
        yield True
    finally:
        spark.conf.unset(_BATCH_BYTES_CONF)


def compute_in_small_batches(df: DataFrame) -> DataFrame:
    """Compute `df` under `small_batches`, materializing it now if a later action would use large batches."""
    with small_batches(df.sparkSession) as conf_changed:
        return materialize(df) if conf_changed else df


def _temp_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )
