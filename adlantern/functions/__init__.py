"""Column expressions shared by the operators. All use only built-in Spark functions."""

from adlantern.functions.columns import (
    ColumnOrName,
    array_median,
    enabled,
    total,
    yes_no,
)
from adlantern.functions.dates import day_span, month_of, week_of
from adlantern.functions.json_text import parse_complete_json
from adlantern.functions.money import MICROS, sum_micros, total_units, units, usd
from adlantern.functions.resources import (
    action_id,
    field_type,
    last_segment,
    numeric_id,
)

__all__ = [
    "MICROS",
    "ColumnOrName",
    "action_id",
    "array_median",
    "day_span",
    "enabled",
    "field_type",
    "last_segment",
    "month_of",
    "numeric_id",
    "parse_complete_json",
    "sum_micros",
    "total",
    "total_units",
    "units",
    "usd",
    "week_of",
    "yes_no",
]
