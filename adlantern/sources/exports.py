"""Readers for the exports.

An export is a file or directory named `<name>.parquet`, `<name>.orc` or `<name>.json`,
or a stored table named `<name>`, such as one written by the JSON loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adlantern.sources.files import Folder
from adlantern.sources.schemas import EXPORTS
from adlantern.sources.tables import StoredTable

FORMATS = ("parquet", "orc", "json")
STORED_TABLE_FORMAT = "stored table"

# A malformed JSON line must not become a row of nulls. Use `json_lines` to load untrusted input.
READ_OPTIONS = {"mode": "FAILFAST"}


class IncompleteExportError(ValueError):
    """Raised when an export does not exist or is missing a declared column."""


def detect_export_format(spark: SparkSession, exports_dir: str, name: str) -> str:
    """Return the storage format of an export."""
    folder = Folder(spark, exports_dir)
    for file_format in FORMATS:
        if folder.holds(f"{name}.{file_format}"):
            return file_format
    if StoredTable(spark, f"{exports_dir}/{name}").exists():
        return STORED_TABLE_FORMAT
    raise IncompleteExportError(f"{exports_dir} holds no export called {name}")


def read_table(
    spark: SparkSession, exports_dir: str, name: str, file_format: str | None = None
) -> DataFrame:
    """Read all raw rows of an export, including duplicates and superseded versions."""
    file_format = file_format or detect_export_format(spark, exports_dir, name)
    if file_format == STORED_TABLE_FORMAT:
        return (
            StoredTable(spark, f"{exports_dir}/{name}")
            .read()
            .select(*declared_schema(name).names)
        )
    path = f"{exports_dir}/{name}.{file_format}"
    return spark.read.load(path, file_format, EXPORTS[name].schema, **READ_OPTIONS)


def declared_schema(name: str) -> StructType:
    """Return the expected schema of an export."""
    return StructType.fromDDL(EXPORTS[name].schema)
