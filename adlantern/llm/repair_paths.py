"""Minimum-cost conversation repair, solved as a shortest-path problem with integer weights.

A node pairs the number of rows processed with a state of the pattern "system?, (user, assistant)+, or empty".
Each step advances the row count through one of its moves. A weight is a single big integer whose high
digits hold the cost. Below them, each step has a field of two octal digits, first step most significant,
which holds the move's edit letters, numbered alphabetically and right-padded with zeros.

A row's edit strings are prefix-free, so fields sort in the same order as the audit strings. Plain addition
and `min` therefore find the lowest cost and break ties by the lexicographically smallest audit string.
The path can be decoded from the weight itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# States: no turns yet; after the system turn; after a user turn; after an assistant turn; past the last row.
START, BRIEFED, ASKED, ANSWERED, END = range(5)

_OPEN_STATES = (START, BRIEFED, ASKED, ANSWERED)
_ROLE_TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# Padding, followed by the initials of Delete, Insert, Keep and Rerole.
_DIGITS = " DIKR"
_FIELD_BITS = 6


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each edit, plus the penalty for retaining a truncated row. Keeping a row has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Move(NamedTuple):
    """An edge between two states. `code` is stored in the step's bit field and is unique per source state."""

    source: int
    target: int
    cost: int
    code: int


Step = Sequence[Move]


def expected_role(state: int) -> str:
    """Return the role assigned to an inserted or reroled turn in this state."""
    return "assistant" if state == ASKED else "user"


def state_after_expected_role(state: int) -> int:
    """Return the next state after a turn with the expected role."""
    return ANSWERED if state == ASKED else ASKED


def decode_edits(code: int) -> str:
    """Decode the bit field of a row or of the closing step into edit letters."""
    return (_DIGITS[code >> 3] + _DIGITS[code & 7]).rstrip()


def row_moves(
    role_initial: str, must_delete: bool, truncated: bool, costs: RepairCosts
) -> Iterator[Move]:
    """Yield the candidate moves for a row with the given role initial.

    Two insertions before a row are never optimal, and an insertion before a deletion loses the tie-break
    to the reverse order, so neither is generated.
    """
    penalty = costs.truncated if truncated else 0
    for state in _OPEN_STATES:
        yield Move(state, state, costs.delete, _encode_edits("D"))
        if must_delete:
            continue
        for prefix, current, cost in (
            ("", state, penalty),
            ("I", state_after_expected_role(state), penalty + costs.insert),
        ):
            yield Move(
                state,
                state_after_expected_role(current),
                cost + costs.rerole,
                _encode_edits(prefix + "R"),
            )
            if (current, role_initial) in _ROLE_TRANSITIONS:
                yield Move(
                    state,
                    _ROLE_TRANSITIONS[current, role_initial],
                    cost,
                    _encode_edits(prefix + "K"),
                )


def closing_moves(costs: RepairCosts) -> Iterator[Move]:
    """Yield the moves that insert any turns needed to complete a conversation after its last row."""
    for state, edits in {START: "", BRIEFED: "II", ASKED: "I", ANSWERED: ""}.items():
        yield Move(state, END, costs.insert * len(edits), _encode_edits(edits))


def shortest_path(steps: Sequence[Step], source: int, target: int) -> Iterator[Move]:
    """Yield each step's move on the shortest path between two states, decoded from the path's weight."""
    weight = _shortest_distances(steps, source)[target]
    for shift, moves in zip(_field_shifts(steps), steps):
        code = (weight >> shift) % (1 << _FIELD_BITS)
        move = next(
            move for move in moves if move.source == source and move.code == code
        )
        yield move
        source = move.target


def as_one_step(steps: Sequence[Step]) -> list[Move]:
    """Collapse consecutive steps into a single step with one move per shortest path.

    Each path's edit letters are replaced by the rank of its audit string among paths with the same source.
    This preserves all later comparisons and keeps weights small regardless of how many rows are collapsed.
    """
    moves = []
    cost_unit = 1 << _FIELD_BITS * len(steps)
    for source in _OPEN_STATES:
        weights = _shortest_distances(steps, source)
        ranked = enumerate(
            sorted((weight % cost_unit, target) for target, weight in weights.items())
        )
        moves += [
            Move(source, target, weights[target] // cost_unit, rank)
            for rank, (_, target) in ranked
        ]
    return moves


def _shortest_distances(steps: Sequence[Step], start: int) -> dict[int, int]:
    """Return the minimum weight from `start` to each state reachable after the last step."""
    weights = {start: 0}
    cost_shift = _FIELD_BITS * len(steps)
    for shift, moves in zip(_field_shifts(steps), steps):
        next_weights = {}
        for source, target, cost, code in moves:
            if source in weights:
                weight = weights[source] + (cost << cost_shift) + (code << shift)
                next_weights[target] = min(weight, next_weights.get(target, weight))
        weights = next_weights
    return weights


def _field_shifts(steps: Sequence[Step]) -> range:
    return range(_FIELD_BITS * (len(steps) - 1), -1, -_FIELD_BITS)


def _encode_edits(edits: str) -> int:
    first, second = map(_DIGITS.index, edits.ljust(2))
    return first << 3 | second
