"""Expressions for parsing resource names such as `customers/<account>/assets/<asset>`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when

from adlantern.functions.columns import ColumnOrName, as_column


def last_segment(resource: ColumnOrName) -> Column:
    """Return the substring after the last slash, or the whole string if it has no slash."""
    return substring_index(resource, "/", -1)


def numeric_id(col: ColumnOrName) -> Column:
    """Cast a canonical decimal string to a bigint id. Return null for anything else, such as `007`.

    Joining on the result matches the same rows as comparing ids as strings, with an 8-byte join key.
    """
    parsed_id = as_column(col).try_cast("bigint")
    return when(parsed_id.cast("string") == as_column(col), parsed_id)


def action_id(conversion_action: ColumnOrName) -> Column:
    """Extract the id from a conversion action's resource name, ignoring one trailing slash."""
    return last_segment(regexp_replace(conversion_action, r"/\z", ""))


def field_type(resource: ColumnOrName) -> Column:
    """Extract an asset's role in an ad: the substring after the last `~`, or empty if there is none."""
    resource = as_column(resource)
    return when(resource.contains("~"), substring_index(resource, "~", -1)).otherwise(
        ""
    )
