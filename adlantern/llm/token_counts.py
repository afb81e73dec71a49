"""Count tokens without materializing them, using a cascade of two deterministic transducers.

The first, in `piece_splitter`, pre-tokenizes text into pieces. It processes all chunks of a block at once
and composes their state maps with a prefix scan. The second consumes the bytes of a piece and emits a
token count on each transition. It resets at every piece boundary, so it is vectorized across pieces,
and a prefix sum of the emitted counts gives the total for each text.
"""

from __future__ import annotations

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from adlantern.llm.frames import text_or_empty
from adlantern.llm.piece_splitter import Pieces, PieceSplitter
from adlantern.llm.tasks import broadcast_per_worker
from adlantern.llm.text_blocks import TextBlock, map_blocks
from adlantern.llm.vocabulary import Vocabulary

# To bound memory use, a worker resets its cache after compiling more than this many transitions.
MAX_TRANSITIONS = 700_000
PIECE_BATCH_SIZE = 1 << 15
# Vectorization only pays off while many pieces are active, so the rare longer ones use a scalar loop.
LONG_PIECE_BYTES = 128

# A candidate partial token: (byte prefix, previous token, number of tokens not yet emitted).
_Hypothesis = tuple[bytes, int, int]
_NO_TOKEN = -1


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 512
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for each text.

    Counts match `bpe.encode`: a special token counts as one, no BOS or EOS tokens are added, and null or
    empty text counts as 0. Rows are counted independently, regardless of id, without a shuffle. Long texts
    are not truncated, and empty input gives empty output. Other columns are preserved unless an output
    column has the same name.
    """
    splitter = PieceSplitter(vocabulary.specials)
    get_transducers = broadcast_per_worker(
        docs.sparkSession, (splitter, CountingTransducer(vocabulary))
    )

    def count_block_tokens(block: TextBlock) -> pa.Array:
        splitter, counter = get_transducers()
        return pa.array(counter.count(block, splitter.split(block)))

    text = text_or_empty()
    count_columns = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": map_blocks(make_valid_utf8(text), count_block_tokens, "long"),
    }
    return docs.withColumns(count_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


class TokenBoundaryAutomaton:
    """Nondeterministic automaton that proposes token boundaries and validates them against the merge table.

    A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
    pair (Berglund et al. 2024, "Constructing a BPE Tokenization DFA").
    """

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks()
        # Maps each token to the merge that produces it: (rank, left token, right token).
        self._origin = {token: (-1, token, token) for token in vocabulary.byte_ids}
        reachable = set(vocabulary.byte_ids)
        for rank, (left, right, token) in enumerate(vocabulary.merges):
            if token in self._origin or not (
                left in self._origin and right in self._origin
            ):
                raise ValueError(
                    "each token must come from one merge, of tokens that earlier merges made"
                )
            self._origin[token] = (rank, left, right)
            if {left, right} <= reachable and self._stay_apart(left, right, rank):
                reachable.add(token)
        # Index every prefix of a reachable token, with its token id if the prefix is itself a token.
        token_ids = {vocabulary.tokens[token]: token for token in reachable}
        prefixes = {
            token_bytes[:length]
            for token_bytes in token_ids
            for length in range(1, len(token_bytes) + 1)
        }
        self._prefixes = {
            prefix: (prefix, token_ids.get(prefix, _NO_TOKEN)) for prefix in prefixes
        }

    def advance(
        self, hypotheses: tuple[_Hypothesis, ...], byte: int
    ) -> list[_Hypothesis]:
        """Return the hypotheses that remain valid after consuming `byte`.

        Exactly one token can end at this byte. The last hypothesis starts after that token.
        """
        active, boundary, suffix = [], None, bytes([byte])
        for prefix, previous, pending in hypotheses:
            if entry := self._prefixes.get(prefix + suffix):
                extended, token = entry
                active.append((extended, previous, pending))
                if (
                    not boundary
                    and token != _NO_TOKEN
                    and self._stay_apart(previous, token)
                ):
                    boundary = (b"", token, pending + 1)
        return [*active, boundary]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return whether encoding both tokens' bytes applies no merge below `rank_limit` across their boundary.

        Undoes the merges that produced the tokens, latest first. Each pair exposed at the boundary must
        rank after the merge that consumed one of its members. Ties go to the leftmost merge.
        """
        while left != _NO_TOKEN:
            if self._ranks[left].get(right, inf) < rank_limit:
                return False
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                break
        return True


class CountingTransducer:
    """A `TokenBoundaryAutomaton` determinized by weighted subset construction.

    Each state is a set of active hypotheses. A transition emits their minimum pending count, and the
    remainder is emitted at the end of the piece. There are too many states to precompute, so transitions
    are compiled lazily. Most states have few outgoing transitions, so the table has two levels: a byte's
    high nibble selects a row, and its low nibble selects the transition within that row.
    """

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = MAX_TRANSITIONS):
        self._guesser = TokenBoundaryAutomaton(vocabulary)
        self._max_transitions = max_transitions
        self._states: list[tuple[_Hypothesis, ...]] = []

    def count(self, block: TextBlock, pieces: Pieces) -> np.ndarray:
        """Return the number of tokens in each text of a block."""
        if not self._states:
            self._start_afresh()
        starts = pieces.edges[:-1]
        lengths = np.diff(pieces.edges)
        counts = np.empty_like(lengths)
        is_long = lengths > LONG_PIECE_BYTES
        short_indices = np.flatnonzero(~is_long)
        for batch_start in range(0, len(short_indices), PIECE_BATCH_SIZE):
            batch = short_indices[batch_start : batch_start + PIECE_BATCH_SIZE]
            counts[batch] = self._run_together(
                block.data, starts[batch], lengths[batch]
            )
        for piece in np.flatnonzero(is_long):
            counts[piece] = self._run_alone(
                block.data[starts[piece] : pieces.edges[piece + 1]].tobytes()
            )
        counts[pieces.special] = 1
        return np.diff(np.cumulative_sum(counts, include_initial=True)[pieces.bounds])

    def _run_alone(self, piece: bytes) -> int:
        state = total = 0
        for byte in piece:
            index = self._rows.item(state << 4 | byte >> 4) | byte & 15
            if not self._targets.item(index):
                index = self._transitions(np.array([state]), np.array([byte])).item()
            state = self._targets.item(index)
            total = total + self._emitted.item(index)
        return total + self._emitted_at_end.item(state)

    def _run_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count tokens in all pieces in lockstep, longest first so that active pieces always form a prefix."""
        order = np.argsort(-lengths)
        active_counts = len(order) - np.cumsum(np.bincount(lengths))
        starts = starts[order]
        states = np.zeros(len(order), np.intp)
        totals = np.zeros(len(order), np.int64)
        for offset, (n_active, n_remaining) in enumerate(
            zip(active_counts, active_counts[1:])
        ):
            transitions = self._transitions(
                states[:n_active], data.take(starts[:n_active] + offset)
            )
            states = self._targets.take(transitions).astype(np.intp)
            totals[:n_active] += self._emitted.take(transitions)
            totals[n_remaining:n_active] += self._emitted_at_end.take(
                states[n_remaining:]
            )
        counts = np.empty_like(totals)
        counts[order] = totals
        return counts

    def _transitions(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Return the table index for each (state, byte) pair, compiling any missing transitions."""
        if self._n_transitions > self._max_transitions:
            active_states = [self._states[state] for state in states]
            self._start_afresh()
            states = np.fromiter(map(self._number, active_states), np.intp)
        rows = states << 4 | input_bytes >> 4
        columns = input_bytes & 15
        indices = self._rows.take(rows) + columns
        if len(missing := np.flatnonzero(self._targets.take(indices) == 0)):
            for state, byte in set(
                zip(states[missing].tolist(), input_bytes[missing].tolist())
            ):
                self._compile(state, byte)
            indices[missing] = self._rows[rows[missing]] + columns[missing]
        return indices

    def _compile(self, state: int, byte: int) -> None:
        hypotheses = self._guesser.advance(self._states[state], byte)
        emitted = min([pending for _, _, pending in hypotheses])
        residuals = [
            (prefix, previous, pending - emitted)
            for prefix, previous, pending in hypotheses
        ]
        target = self._number(tuple(residuals))
        if not (row := self._rows.item(state << 4 | byte >> 4)):
            self._n_rows += 1
            row = self._rows[state << 4 | byte >> 4] = self._n_rows << 4
        self._targets[row | byte & 15], self._emitted[row | byte & 15] = target, emitted
        self._n_transitions += 1

    def _number(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
            _, _, self._emitted_at_end[state_id] = hypotheses[-1]
        return state_id

    def _start_afresh(self) -> None:
        """Reset the tables. No transition leads to the initial state 0, so target 0 means not yet compiled."""
        capacity = self._max_transitions + 2 * PIECE_BATCH_SIZE + 2
        self._rows, self._targets = np.zeros((2, 16 * capacity), np.int32)
        self._emitted, self._emitted_at_end = np.zeros(
            16 * capacity, np.int16
        ), np.zeros(capacity, np.int16)
        self._states, self._numbers, self._n_rows, self._n_transitions = [], {}, 0, 0
        self._number(((b"", _NO_TOKEN, 0),))
