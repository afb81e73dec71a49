"""Checksums for detecting changes in values or entire tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, sha2, struct, to_json, xxhash64

# Round doubles to one micro. Beyond that precision, sums vary between runs with summation order.
_DECIMALS = 6


def ordered_checksum(*cols: Column | str) -> Column:
    """Return an order-sensitive SHA-256 of string columns that distinguishes null from empty."""
    return sha2(to_json(array(*cols)), 256)


def rows_checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum that is sensitive to row values and duplicates, but not row order.

    Summing per-row hashes allows partial aggregation in each task, regardless of group size.
    """
    cols = (
        F.round(name, _DECIMALS).alias(name) if data_type == "double" else name
        for name, data_type in df.dtypes
    )
    row_hash = xxhash64(to_json(struct(*cols))).cast("decimal(28, 0)")
    return ordered_checksum(count("*").cast("string"), F.sum(row_hash).cast("string"))
