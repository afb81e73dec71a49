"""Persistent views in the session catalog that expose published tables to SQL readers.

Each view references the directories of one table version. Pointing it to the next version is a single
catalog operation, and views are resolved on every query, so readers never need to refresh.
An external table would not work, because each session caches its file listing.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Marks a view as managed by this library, and records the path of its source table.
SOURCE_PROPERTY = "adlantern.source"


class NameConflictError(ValueError):
    """Raised when the name is taken by a table or view that this library didn't create."""


class PersistentCatalogName:
    """A persistent view named `<schema>.<table>` in the session's catalog."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"[A-Za-z]\w*\.\w+", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a schema and a table of letters, digits and underscores"
            )
        self.spark, self.name = spark, name
        self._schema, table = (f"`{part}`" for part in name.split("."))
        self._quoted = f"{self._schema}.{table}"

    def source(self) -> str | None:
        """Return the source table's path, or None if the view is missing or not managed by this library."""
        if not self._exists():
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted}").collect()).get(
            SOURCE_PROPERTY
        )

    def require_free(self) -> None:
        """Raise if the name is taken by a table or view that this library doesn't manage."""
        if self._exists() and self.source() is None:
            raise NameConflictError(
                f"{self.name} exists and was not made by this library"
            )

    def bind(self, source_path: str, query: str) -> None:
        """Create the view and its schema, or repoint an existing managed view to this source table."""
        self.require_free()
        escaped_path = source_path.replace("\\", "\\\\").replace("'", "\\'")
        properties = f"TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{escaped_path}')"
        if self._exists():
            self.show(query)
            self.spark.sql(f"ALTER VIEW {self._quoted} SET {properties}")
        else:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
            self.spark.sql(f"CREATE VIEW {self._quoted} {properties} AS {query}")

    def show(self, query: str) -> None:
        """Update the view definition. Unlike replacing the view, ALTER VIEW keeps it available throughout."""
        self.spark.sql(f"ALTER VIEW {self._quoted} AS {query}")

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self._quoted)
