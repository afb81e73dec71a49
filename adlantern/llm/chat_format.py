"""Format conversations as training examples with loss masks, using any chat template.

`turn_spans` finds each turn's offsets by rendering every prefix of the conversation. This is quadratic
in the number of turns, so the prefixes of a long conversation are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from adlantern.llm.chat_template import Turn, parse, render, unescape
from adlantern.llm.frames import checkpoint_and_release_shuffles, text_or_empty
from adlantern.llm.tasks import map_rows, map_values
from adlantern.llm.turn_spans import (
    Span,
    Template,
    locate_turns,
    spans_added,
    spans_in_whole,
)
from adlantern.operators.joins import broadcast_if_small
from adlantern.session import shuffle_partitions

_RANGE = {"start": pa.int32(), "stop": pa.int32()}
_SPANS = pa.list_(
    pa.struct({"role": pa.string(), **dict.fromkeys(Span._fields[1:], pa.int32())})
)
_EXAMPLES = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int32(),
        "whole": pa.bool_(),
        "formatted": pa.string(),
        "turn_spans": _SPANS,
        "loss_spans": pa.list_(pa.struct(_RANGE)),
        "rewrites_history": pa.bool_(),
        "mask_complete": pa.bool_(),
    }
)
_DIGESTS = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: Template = render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int | None = None,
    task_turns: int = 256,
) -> DataFrame:
    """Build one training example per conversation from rows of `conv_id`, `turn`, `role` and `text`.

    Each example has the `formatted` text, its `turn_spans`, `loss_spans` covering the content of
    `loss_roles` turns, and a `rewrites_history` flag set if the template modifies earlier turns. Content
    that can't be distinguished from template text gets no offsets and no loss span, in which case
    `mask_complete` is false. Other input columns are ignored.

    A template may depend on any earlier turn, so it always receives the full history, and a conversation
    must fit in a task's memory. For conversations longer than `task_turns`, span computation is
    distributed across tasks in chunks of that many turns.

    If `part_turns` is set, the formatted text is split into rows of that many turns, regardless of turn
    numbering. Concatenating them in `part` order restores the example, and `whole` marks an unsplit one.
    Examples with rewritten history have no turn boundaries, so they are never split.

    Null roles and texts are treated as empty, null turn numbers sort first, and rows with a null `conv_id`
    form one conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Texts
    are never truncated, and empty input produces empty output.
    """

    def to_examples(
        conv_id: int | None, formatted: str, spans: list[Span], rewrites: bool
    ) -> Iterator[tuple]:
        is_whole = rewrites or part_turns is None or len(spans) <= part_turns
        parts = (
            [(formatted, spans)]
            if is_whole
            else _split_formatted_text(formatted, spans, part_turns)
        )
        for part, (text, part_spans) in enumerate(parts):
            loss_spans = [
                (span.text_start, span.text_stop)
                for span in part_spans
                if span.role in loss_roles
            ]
            valid_spans = [offsets for offsets in loss_spans if None not in offsets]
            yield conv_id, part, is_whole, text, part_spans, valid_spans, rewrites, valid_spans == loss_spans

    def format_short(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            yield from to_examples(
                conv_id, *locate_turns(template, [Turn(*row[2:]) for row in group])
            )

    def format_long(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, messages, spans, rewrites in rows:
            formatted = template(_as_turns(messages))
            yield from to_examples(
                conv_id, formatted, [Span(**span) for span in spans], rewrites
            )

    if task_turns < 1 or (part_turns is not None and part_turns < 1):
        raise ValueError("part_turns and task_turns must be at least 1")
    rows = turns.select(
        col("conv_id").cast("long"),
        "turn",
        *(make_valid_utf8(text_or_empty(name)).alias(name) for name in Turn._fields),
    )
    turn_counts = rows.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = broadcast_if_small(
        checkpoint_and_release_shuffles(
            turn_counts.filter(col("count") > task_turns).drop("count")
        )
    )
    short_df, long_df = (
        rows.join(long_ids, expr("conv_id <=> long_id"), how)
        for how in ("anti", "semi")
    )
    result = map_rows(
        short_df.repartition("conv_id").sortWithinPartitions(rows.columns),
        format_short,
        _EXAMPLES,
    )
    if long_ids.isEmpty():
        return result
    return result.union(
        map_rows(
            _locate_turns_distributed(long_df, template, task_turns),
            format_long,
            _EXAMPLES,
        )
    )


def _locate_turns_distributed(
    turns: DataFrame, template: Template, task_turns: int
) -> DataFrame:
    """Return each conversation's messages (`said`), turn `spans` and history `rewrites` flag."""

    def compute_spans(
        conversations: DataFrame, locate: Callable, rewrites: bool
    ) -> DataFrame:
        def locate_chunk(messages: list[dict], start: int) -> list[Span] | None:
            return locate(
                template,
                _as_turns(messages),
                range(len(messages))[start : start + task_turns],
            )

        chunk_starts = explode(sequence(lit(0), F.size("said") - 1, lit(task_turns)))
        sorted_spans = flatten(sort_array(collect_list(struct("first", "spans"))).spans)
        return checkpoint_and_release_shuffles(
            conversations.withColumn("first", chunk_starts)
            .repartition(shuffle_partitions(turns.sparkSession), "key", "first")
            .select(
                "key",
                "first",
                map_values(locate_chunk, _SPANS)("said", "first").alias("spans"),
            )
            .groupBy("key")
            .agg(sorted_spans.alias("spans"), lit(rewrites).alias("rewrites"))
            .filter("spans IS NOT NULL")
        )

    messages = sort_array(collect_list(struct("turn", *Turn._fields))).alias("said")
    grouped = turns.groupBy("conv_id").agg(messages)
    conversations = checkpoint_and_release_shuffles(
        grouped.withColumn("key", monotonically_increasing_id())
    )
    append_only = compute_spans(conversations, spans_added, rewrites=False)
    rewritten = compute_spans(
        conversations.join(append_only, "key", "anti"), spans_in_whole, rewrites=True
    )
    return conversations.join(append_only.union(rewritten), "key").drop("key")


def _as_turns(messages: list[dict]) -> list[Turn]:
    return [Turn(message["role"], message["text"]) for message in messages]


def _split_formatted_text(
    formatted: str, spans: list[Span], size: int
) -> Iterator[tuple[str, list[Span]]]:
    """Split formatted text into parts of `size` turns, with spans relative to the start of each part."""
    for first_turn in range(0, len(spans), size):
        part = spans[first_turn : first_turn + size]
        start, stop = part[0].start, part[-1].stop
        shifted = [
            Span(role, *(None if pos is None else pos - start for pos in offsets))
            for role, *offsets in part
        ]
        yield formatted[start:stop], shifted


def parse_and_digest_examples(examples: DataFrame) -> DataFrame:
    """Parse examples rendered with the default template and hash each conversation's turns and loss text.

    `turns_sha256` covers role, newline, text, newline for every turn; `loss_sha256` covers the
    unescaped text in the loss spans. A `whole` example is hashed map-side, so its text is not
    shuffled. Hashing is sequential, so the parts of a split conversation are streamed in order
    through a single task, one batch at a time.

    Examples with a null `conv_id` form one conversation, empty text has no turns, and texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            _, digests, example = next(parts)
            yield conv_id, digests or _compute_digests(
                chain([example], map(itemgetter(2), parts))
            )

    digest_udf = map_values(
        lambda example: example and _compute_digests([example]), _DIGESTS
    )
    is_whole = col("whole")
    example = struct("formatted", "loss_spans", "rewrites_history")
    rows = examples.select(
        "conv_id",
        "part",
        digest_udf(when(is_whole, example)).alias("digests"),
        when(~is_whole, example).alias("output"),
    )
    sorted_df = (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "part").drop("part")
    )
    digests_df = map_rows(
        sorted_df,
        digest_partition,
        pa.schema({"conv_id": pa.int64(), "digests": _DIGESTS}),
    )
    return digests_df.select("conv_id", "digests.*")


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        turns = parse(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["stop"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= part["rewrites_history"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
