"""Distinguish real record boundaries from false matches inside payloads, without a sequential file scan.

Tasks divide their file splits into pieces. Each piece starts with an apparent record header and declares
a length, which points to its successor. The real records are those reachable by following these pointers
from the file's first byte. Most pieces simply point to the next one, so each such run is collapsed into a
single node whose only outgoing edge comes from its last piece. Pointer jumping then traverses all chains
in a logarithmic number of passes.

Only offsets are needed, not payloads. The `pieces` DataFrame has these columns:

- `piece`: an id, consecutive within a split.
- `split`, `run`: the ids of the first piece in the split and in the run.
- `file`, `split_start`: the source file and the sort key for its splits.
- `offset`, `size`: the piece's offset within its split, and its size.
- `length`: the declared record length, if any.
- `closed`: the size up to the record terminator, if the piece ends with one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, first, sequence, struct

from adlantern.llm.frames import checkpoint_and_release_shuffles
from adlantern.operators.joins import lookup_join


class Chains(NamedTuple):
    """Locations of the verified records.

    - `entries`: each reachable `run`, the `entry` piece where the chain enters it, and its split's `base` offset.
    - `continuations`: each subsequent `piece` of a multi-piece `record`, with `number` giving the order.
    - `breaks`: each `file` whose chain breaks before the end of the file, and the `offset` of the break.
    """

    entries: DataFrame
    continuations: DataFrame
    breaks: DataFrame


def verify_chains(pieces: DataFrame) -> Chains:
    """Verify records by following pointers through the materialized `pieces` from the start of each file."""
    piece_index = checkpoint_and_release_shuffles(_with_file_positions(pieces))
    links = checkpoint_and_release_shuffles(_build_run_links(piece_index))
    start_runs = links.filter("run = archive").select("run")
    reachable = links.join(
        find_reachable_nodes(start_runs, links.select("run", "next_run").dropna()),
        "run",
        "left_semi",
    )
    entry_points = reachable.filter("next_run IS NOT NULL").selectExpr(
        "next_run AS run", "next_piece AS entry"
    )
    reachable = checkpoint_and_release_shuffles(
        reachable.join(entry_points, "run", "left").withColumn(
            "entry", coalesce("entry", "run")
        )
    )

    continuations = reachable.filter("last_number > number").select(
        "archive",
        col("piece").alias("record"),
        explode(sequence(col("number") + 1, "last_number")).alias("number"),
    )
    chain_breaks = reachable.filter("last_number IS NULL").selectExpr(
        "piece", "start AS offset"
    )
    return Chains(
        reachable.select("run", "entry", "base"),
        continuations.join(
            piece_index.select("archive", "number", "piece"), ["archive", "number"]
        ).drop("archive"),
        chain_breaks.join(pieces.select("piece", "file"), "piece").select(
            "file", "offset"
        ),
    )


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes reachable from `start_nodes`, using pointer jumping.

    `edges` holds acyclic (node, successor) pairs. A node has at most one successor but may have many
    predecessors. After pass `k`, the first 2**k nodes of each path are known and pointers span 2**k hops.
    """
    reachable = start_nodes.toDF("node")
    jumps = edges.toDF("node", "successor")
    while not (
        new_nodes := checkpoint_and_release_shuffles(
            reachable.join(jumps, "node").selectExpr("successor AS node")
        )
    ).isEmpty():
        reachable = reachable.union(new_nodes)
        doubled_jumps = lookup_join(
            jumps, jumps.toDF("successor", "onward"), "successor", "inner"
        )
        jumps = checkpoint_and_release_shuffles(
            doubled_jumps.selectExpr("node", "onward AS successor")
        )
    return reachable.toDF(*start_nodes.columns)


def _with_file_positions(pieces: DataFrame) -> DataFrame:
    """Compute each piece's index (`number`) and byte offset (`start`) within its file.

    The `archive` column identifies the file by the id of its first piece.
    """
    file_window = Window.partitionBy("file").orderBy("split_start")
    splits = (
        pieces.groupBy("file", "split_start", "split")
        .agg(count("*").alias("n_pieces"), F.sum("size").alias("n_bytes"))
        .select(
            "split",
            first("split").over(file_window).alias("archive"),
            (F.sum("n_pieces").over(file_window) - col("n_pieces")).alias(
                "pieces_before"
            ),
            (F.sum("n_bytes").over(file_window) - col("n_bytes")).alias("base"),
        )
    )
    return lookup_join(pieces, splits, "split", "inner").selectExpr(
        *("archive", "run", "piece", "base", "length", "closed"),
        "pieces_before + piece - split AS number",
        "base + offset AS start",
    )


def _build_run_links(piece_index: DataFrame) -> DataFrame:
    """Link each run's last piece to the piece that follows its record.

    `last_number` is the index of the piece that terminates the record, or null if there is none.
    """
    last_piece = F.max(
        struct("piece", "number", "start", (col("start") + col("length")).alias("stop"))
    )
    run_ends = piece_index.groupBy("archive", "run", "base").agg(
        last_piece.alias("last")
    )
    terminators = piece_index.filter("closed IS NOT NULL").selectExpr(
        "archive", "start + closed AS stop", "number AS last_number"
    )
    successors = piece_index.selectExpr(
        "archive", "number - 1 AS last_number", "run AS next_run", "piece AS next_piece"
    )
    record_ends = lookup_join(
        run_ends.select("archive", "run", "base", "last.*"),
        terminators,
        ["archive", "stop"],
    )
    return lookup_join(record_ends, successors, ["archive", "last_number"])
