"""Strict parsing of JSON strings that may have been truncated or corrupted in transit."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    transform,
    when,
)

from adlantern.functions.columns import ColumnOrName

_STANDARD_JSON_ONLY = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# The name is random so that input data can't spoof the envelope's end marker.
_MARKER = f"end_{uuid4().hex}"


def parse_complete_json(json_col: ColumnOrName, schema: str) -> Column:
    """Parse exactly one complete JSON object with the given schema, returning null for any other input.

    On its own, `from_json` returns partial results for truncated documents and ignores trailing
    content. To detect both, the input is wrapped in an array and followed by a marker. The marker
    parses as the second and last element only if the input is exactly one value.

    Returns a single-row generator expression, which should be aliased in `select`. Downstream
    filters can't be pushed through it, so each string is parsed only once.
    """
    envelope = from_json(
        concat(lit(f'{{"{_MARKER}":['), json_col, lit(f',{{"{_MARKER}":true}}]}}')),
        f"{_MARKER} array<struct<{schema}, {_MARKER} boolean>>, damaged string",
        _STANDARD_JSON_ONLY,
    )

    def extract_document(parsed: Column) -> Column:
        entries = parsed[_MARKER]
        is_valid = (
            parsed["damaged"].isNull()
            & (array_size(entries) == 2)
            & get(entries, 1)[_MARKER]
        )
        return when(is_valid, get(entries, 0).dropFields(_MARKER))

    return explode_outer(transform(array(envelope), extract_document))
