"""Minimum-cost repair of conversations with missing, duplicate, blank, truncated or misattributed turns.

Repair is a shortest-path problem (`repair_paths`). A multi-part conversation is solved in three passes:
reduce each part to a single step, find the shortest path through those steps to get each part's start
and end states, then repair each part between those two states.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, pairwise, product
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lit,
    md5,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from adlantern.llm import repair_paths as paths
from adlantern.llm.conversation_parts import split_conversations
from adlantern.llm.frames import WHITE_SPACE, checkpoint_and_release_shuffles
from adlantern.llm.repair_paths import END, START, Move, RepairCosts, Step
from adlantern.llm.tasks import map_rows, map_values
from adlantern.operators.joins import lookup_join

SENTENCE_ENDS = (".", "!", "?")
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_MAX_COUNT = 2**63 - 1
_PART_KEYS = ["conversation", "part"]

_MOVES = pa.list_(pa.struct(dict.fromkeys(Move._fields, pa.int64())))
_TURN = pa.struct(
    {
        "role": pa.string(),
        "text": pa.string(),
        "edit": pa.string(),
        "source_turn": pa.int64(),
    }
)
_FINDINGS = {**dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string()}
_REPAIR = pa.struct({**_FINDINGS, "turns": pa.list_(_TURN)})
_SUMMARY = pa.schema(
    {"conv_id": pa.int64(), **_FINDINGS, "repaired_sha256": pa.string()}
)


def repair_conversations(
    turns: DataFrame, costs: RepairCosts = RepairCosts(), part_rows: int = 256
) -> DataFrame:
    """Repair each conversation into an optional system turn plus user/assistant pairs, or into no turns.

    The input has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Roles are identified by
    their first letter. Each row gets the first fault that applies: `blank`, `duplicate` (same role and text
    as an earlier row) or `truncated` (no sentence-ending punctuation). An edit keeps a row, changes its role,
    deletes it or inserts an empty turn. Blank and duplicate rows are always deleted. Cost ties go to the
    repair whose `audit`, a string of one-letter edit codes, sorts first.

    Returns one row for each `part` of a conversation's `n_parts`, covering at most `part_rows` input rows.
    Each row has the repaired `turns`, with their `edit` and `source_turn`, and the part's share of the audit
    and `COUNTS`: missing turn numbers, faults, invalid role transitions and cost. Part boundaries do not
    otherwise affect the result, and each task holds a bounded number of parts.

    Null roles and texts are treated as empty, null turns sort first, and rows with a null `conv_id` form one
    conversation. Rows with the same turn number are all included, ordered by role and text. Long texts are
    not split, and empty input produces empty output.
    """
    if part_rows < 2:
        raise ValueError("part_rows must be at least 2")
    repairer = _PartRepairer(costs)
    is_last = col("part") == col("n_parts") - 1
    single_part, multi_part = split_conversations(turns, part_rows)
    parts = single_part.selectExpr(
        "*",
        "CAST(NULL AS array<int>) AS seen",
        "CAST(NULL AS struct<turn: long, role: string>) AS previous",
        f"{START}L AS source",
        f"{END}L AS target",
    )
    if max_parts := multi_part.agg(F.max("n_parts")).first()[0]:
        multi_part = checkpoint_and_release_shuffles(
            _with_history(checkpoint_and_release_shuffles(multi_part))
        )
        moves = map_values(repairer.as_one_step, _MOVES)("rows", "seen", is_last)
        endpoints = _find_shortest_paths(
            multi_part.select(*_PART_KEYS, moves.alias("moves")), max_parts, part_rows
        )
        parts = parts.unionByName(
            multi_part.join(endpoints, _PART_KEYS).drop("conversation")
        )
    repair = map_values(repairer.repair, _REPAIR)(
        "rows", "seen", is_last, "previous", "source", "target"
    )
    return parts.withColumn("repair", repair).select(
        "conv_id", "part", "n_parts", "repair.*"
    )


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """Aggregate `repair_conversations` output into `COUNTS`, `audit` and `repaired_sha256` per conversation.

    The digest covers the `role:text` lines. Single-part conversations are hashed before the shuffle. Hashing
    is sequential, so multi-part conversations are streamed through one task, which buffers only the audit.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    is_single_part = col("n_parts") == 1
    parts = repairs.select(
        *("conv_id", "part", array(*COUNTS), "audit"),
        when(is_single_part, sha2(array_join(lines, "\n"), 256)).alias("digest"),
        when(~is_single_part, lines).alias("lines"),
    )
    sorted_parts = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return map_rows(sorted_parts, _summarize_parts, _SUMMARY)


def _summarize_parts(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        totals, audits, hasher, separator = [0] * len(COUNTS), [], sha256(), ""
        for _, counts, audit, digest, lines in conv_parts:
            totals = [
                min(total + count, _MAX_COUNT) for total, count in zip(totals, counts)
            ]
            audits.append(audit)
            for line in lines or ():
                hasher.update((separator + line).encode())
                separator = "\n"
        yield conv_id, *totals, "".join(audits), digest or hasher.hexdigest()


def _with_history(parts: DataFrame) -> DataFrame:
    """Add `seen` (positions of rows duplicated from earlier parts) and `previous` (the preceding row)."""
    digests = transform("rows", lambda row: unhex(md5(concat(md5(row.role), row.text))))
    row_digests = parts.select(
        *_PART_KEYS, posexplode(digests).alias("position", "digest")
    )
    first_parts = row_digests.groupBy("conversation", "digest").agg(
        F.min("part").alias("first_part")
    )
    seen = (
        lookup_join(row_digests, first_parts, ["conversation", "digest"], "inner")
        .filter("part > first_part")
        .groupBy(_PART_KEYS)
        .agg(collect_list("position").alias("seen"))
    )
    last_row = element_at("rows", -1).dropFields("text")
    previous = parts.select(
        "conversation", (col("part") + 1).alias("part"), last_row.alias("previous")
    )
    return parts.join(seen, _PART_KEYS, "left").join(previous, _PART_KEYS, "left")


def _find_shortest_paths(steps: DataFrame, max_steps: int, fan_in: int) -> DataFrame:
    """Return the `source` and `target` state of each step on its conversation's shortest path.

    Each conversation has at most `max_steps` steps. Groups of `fan_in` steps are merged recursively
    until one group remains.
    """
    groups = steps.groupBy(
        "conversation", expr(f"part div {fan_in}").alias("group")
    ).agg(sort_array(collect_list(struct("part", "moves")))["moves"].alias("steps"))
    groups = groups.withColumnRenamed("group", "part")
    if max_steps <= fan_in:
        groups = groups.withColumns({"source": lit(START), "target": lit(END)})
    else:
        groups = checkpoint_and_release_shuffles(groups)
        merged = map_values(lambda steps: paths.as_one_step(_as_steps(steps)), _MOVES)(
            "steps"
        )
        group_endpoints = _find_shortest_paths(
            groups.select(*_PART_KEYS, merged.alias("moves")),
            ceil(max_steps / fan_in),
            fan_in,
        )
        groups = groups.join(group_endpoints, _PART_KEYS)
    path = map_values(
        lambda steps, *endpoints: list(
            paths.shortest_path(_as_steps(steps), *endpoints)
        ),
        _MOVES,
    )
    return (
        groups.select(*_PART_KEYS, path("steps", "source", "target").alias("path"))
        .select(*_PART_KEYS, posexplode("path").alias("position", "move"))
        .selectExpr(
            "conversation",
            f"part * {fan_in} + position AS part",
            "move.source",
            "move.target",
        )
    )


def _as_steps(steps: Sequence[Sequence[dict]]) -> list[Step]:
    return [[Move(**move) for move in moves] for moves in steps]


def _detect_faults(
    rows: Sequence[dict], seen_positions: Collection[int] | None
) -> Iterator[str | None]:
    """Yield each row's first fault, or None. Rows at `seen_positions` duplicate a row in an earlier part."""
    seen_utterances = {
        (rows[position]["role"], rows[position]["text"])
        for position in seen_positions or ()
    }
    for row in rows:
        utterance = (row["role"], row["text"])
        trimmed_text = row["text"].rstrip(WHITE_SPACE)
        if not trimmed_text:
            yield "blank"
        elif utterance in seen_utterances:
            yield "duplicate"
        else:
            yield None if trimmed_text.endswith(SENTENCE_ENDS) else "truncated"
        seen_utterances.add(utterance)


def _apply_edits(rows: Sequence[dict], path: Sequence[Move]) -> Iterator[tuple]:
    for row, move in zip([*rows, None], path):
        state = move.source
        for edit in paths.decode_edits(move.code):
            if edit == "I":
                yield paths.expected_role(state), "", edit, None
                state = paths.state_after_expected_role(state)
            elif edit != "D":
                yield row["role"] if edit == "K" else paths.expected_role(state), row[
                    "text"
                ], edit, row["turn"]


class _PartRepairer:
    """Repairs one part at a time, using moves precomputed for each combination of role and fault."""

    def __init__(self, costs: RepairCosts):
        self._closing = list(paths.closing_moves(costs))
        self._moves = {
            (initial, fault): list(
                paths.row_moves(
                    initial,
                    fault in ("blank", "duplicate"),
                    fault == "truncated",
                    costs,
                )
            )
            for initial, fault in product(("s", "u", "a", ""), (None, *FAULTS))
        }

    def as_one_step(
        self, rows: list[dict], seen_positions: list[int] | None, is_last: bool
    ) -> list[Move]:
        """Reduce a part to the minimum-cost move between each pair of states."""
        return paths.as_one_step(
            self._steps(rows, _detect_faults(rows, seen_positions), is_last)
        )

    def repair(
        self,
        rows: list[dict],
        seen_positions: list[int] | None,
        is_last: bool,
        previous: dict | None,
        *endpoints: int,
    ) -> dict:
        """Return a part's counts, audit and repaired turns, given its start and end states."""
        faults = list(_detect_faults(rows, seen_positions))
        path = list(paths.shortest_path(self._steps(rows, faults, is_last), *endpoints))
        context_rows = [previous, *rows] if previous else rows
        fault_counts = Counter(faults)
        turn_numbers = {row["turn"] for row in context_rows} - {None}
        transitions = pairwise(row["role"][:1] for row in context_rows)
        return {
            "gaps": (
                min(
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers),
                    _MAX_COUNT,
                )
                if turn_numbers
                else 0
            ),
            **{fault: fault_counts[fault] for fault in FAULTS},
            "illegal": sum(
                prev + curr not in _VALID_ROLE_TRANSITIONS for prev, curr in transitions
            ),
            "cost": sum(move.cost for move in path),
            "audit": "".join(paths.decode_edits(move.code) for move in path),
            "turns": list(_apply_edits(rows, path)),
        }

    def _steps(
        self, rows: Sequence[dict], faults: Iterable[str | None], is_last: bool
    ) -> list[Step]:
        move_keys = zip((row["role"][:1] for row in rows), faults)
        steps = [
            self._moves.get((initial, fault)) or self._moves["", fault]
            for initial, fault in move_keys
        ]
        return [*steps, self._closing] if is_last else steps
