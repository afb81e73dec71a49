"""General-purpose column expressions: flags, totals and medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, get, lit, shiftright, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def yes_no(condition: Column) -> Column:
    """Map a condition to a YES/NO dashboard flag. Null maps to NO."""
    return when(condition, "YES").otherwise("NO")


def enabled(condition: Column) -> Column:
    """Map a condition to an ENABLED/DISABLED dashboard status. Null maps to DISABLED."""
    return when(condition, "ENABLED").otherwise("DISABLED")


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def array_median(sorted_array: ColumnOrName) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two if its size is even."""
    size = array_size(sorted_array)
    lower = get(sorted_array, shiftright(size - 1, 1)).cast("double")
    upper = get(sorted_array, shiftright(size, 1))
    return (lower + upper) / 2
