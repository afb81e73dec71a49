"""CSV helpers that round-trip user-entered names losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def to_csv_line(columns: Sequence[str | Column]) -> Column:
    """Serialize a row as a CSV record. Null is written as an empty field, and an empty string as `""`."""
    return to_csv(struct(*columns), _CSV_OPTIONS)


def collect_csv_text(columns: Sequence[str]) -> Column:
    """Aggregate a group's rows into a CSV string with a header. The group size must be bounded."""
    lines = sort_array(collect_list(to_csv_line(columns)))
    return concat_ws("\n", to_csv_line([lit(name) for name in columns]), lines, lit(""))


def export_digest_csv(digest: DataFrame, path: str, *partition_cols: str) -> None:
    """Write rows to a new directory as CSV files with headers. File name order preserves row order."""
    digest.write.partitionBy(*partition_cols).options(header=True, **_CSV_OPTIONS).csv(
        path
    )


def read_digest_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by `export_digest_csv`."""
    # Without a custom `nullValue`, Spark also reads a quoted empty string as null.
    reader = spark.read.options(
        header=True, multiLine=True, nullValue="\0null\0", **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path, mode="FAILFAST")
