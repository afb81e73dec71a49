"""Currency expressions. Exports store amounts as integer micros (millionths of the account currency)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from adlantern.functions.columns import ColumnOrName, as_column

MICROS = 1e6


def units(micros: ColumnOrName) -> Column:
    """Convert micros to units of the same currency."""
    return as_column(micros) / MICROS


def usd(micros: ColumnOrName, rate: ColumnOrName = "rate") -> Column:
    """Convert micros to USD at `rate` currency units per USD. Return null if the rate is null or 0."""
    return try_divide(units(micros), rate)


def sum_micros(micros: ColumnOrName) -> Column:
    """Sum amounts in micros as a double.

    A large account in a low-value currency would overflow a bigint. A double avoids that and still
    sums integers exactly, in any order, up to nine billion currency units.
    """
    return F.sum(as_column(micros).cast("double"))


def total_units(micros: ColumnOrName) -> Column:
    """Sum micros and convert to currency units, returning 0 if there are no non-null values."""
    return units(coalesce(sum_micros(micros), lit(0.0)))
