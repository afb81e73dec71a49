"""Split conversations into bounded-size parts to handle data skew.

Even a conversation containing a third of all rows is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    substring,
    xxhash64,
)

from adlantern.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from adlantern.llm.tasks import map_rows
from adlantern.operators.joins import broadcast_if_small, lookup_join

# Start a new part once the current part's total text length reaches this many code points.
PART_CHARS = 1 << 16
# Range partitioning samples the sort keys, so keep them small: break ties on a prefix of this many
# code points, then on a hash.
TIE_CHARS = 64

_ROWS = pa.list_(
    pa.struct({"turn": pa.int64(), "role": pa.string(), "text": pa.string()})
)
_PARTS = pa.schema(
    {"conv_id": pa.int64(), "run": pa.int64(), "part": pa.int64(), "rows": _ROWS}
)


def split_conversations(
    turns: DataFrame, max_part_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split conversations into parts, returning single-part and multi-part conversations separately.

    Both DataFrames have `conv_id`, a zero-based `part`, `n_parts` and the ordered `rows`, with null roles
    and texts replaced by empty strings. The multi-part DataFrame also has a non-null `conversation` key.
    Texts are shuffled once, range-partitioned by (conversation, turn). A run is a conversation's rows
    within one partition.
    """
    rows = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        *(
            make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
        spark_partition_id().alias("origin"),
    )
    tiebreakers = [
        *(substring(name, 1, TIE_CHARS) for name in ("role", "text")),
        xxhash64("role", "text"),
    ]
    sort_keys = ["conv_id", "turn", *tiebreakers, "origin"]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.select(
        "conv_id", monotonically_increasing_id(), "turn", "role", "text"
    )
    parts = checkpoint_and_release_shuffles(
        map_rows(
            sorted_df, lambda rows: _pack_runs_into_parts(rows, max_part_rows), _PARTS
        )
    )

    # A conversation has at most one run per partition.
    conv_window = Window.partitionBy("conv_id")
    runs = checkpoint_and_release_shuffles(
        parts.groupBy("conv_id", "run")
        .count()
        .select(
            "run",
            F.min("run").over(conv_window).alias("conversation"),
            (F.sum("count").over(conv_window.orderBy("run")) - col("count")).alias(
                "parts_before"
            ),
            F.sum("count").over(conv_window).alias("n_parts"),
        )
        .filter("n_parts > 1")
    )
    single_part_df = parts.join(
        broadcast_if_small(runs.select("run")), "run", "left_anti"
    )
    return (
        single_part_df.selectExpr("conv_id", "part", "1L AS n_parts", "rows"),
        lookup_join(parts, runs, "run", "inner").selectExpr(
            "conv_id", "parts_before + part AS part", "n_parts", "rows", "conversation"
        ),
    )


def _pack_runs_into_parts(rows: Iterable[tuple], max_part_rows: int) -> Iterator[tuple]:
    """Split each run into bounded-size parts. A run is identified by the id of its first row."""
    for conv_id, group in groupby(rows, itemgetter(0)):
        run_id, part, buffer, n_chars = None, 0, [], 0
        for _, row_id, turn, role, text in group:
            run_id = row_id if run_id is None else run_id
            if len(buffer) == max_part_rows or n_chars >= PART_CHARS:
                yield conv_id, run_id, part, buffer
                part, buffer, n_chars = part + 1, [], 0
            buffer.append((turn, role, text))
            n_chars += len(text)
        yield conv_id, run_id, part, buffer
