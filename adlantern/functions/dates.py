"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import to_date, trunc, unix_date

from adlantern.functions.columns import ColumnOrName


def week_of(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(date_col), "week")


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def day_span(keys: Sequence[str], start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-key window from `start_offset` to `end_offset` days relative to each row's `date`.

    The frame is a range of calendar days, so missing dates don't extend it.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )
