"""Hash partitioning for state with no date column, so that a batch rewrites only the affected buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

# Persisted state depends on the bucket count, so changing it requires rebuilding streams from scratch.
STATE_BUCKETS = 64


def with_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add a `bucket` column derived from the hash of `key_col`."""
    return df.withColumn("bucket", pmod(F.hash(key_col), STATE_BUCKETS))
