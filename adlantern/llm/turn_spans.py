"""Locate each turn in a chat template's output, treating the template as a black box from turns to text.

Successively longer prefixes of the conversation are rendered, and each output is compared with the previous
one. Prefixes are rendered independently, so any range of turns can be processed on its own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from adlantern.llm.chat_template import Turn

Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """Code point offsets of a turn and of its content in the rendered text, or None where unknown."""

    role: str
    start: int | None
    stop: int | None
    text_start: int | None
    text_stop: int | None


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[Span], bool]:
    """Return the rendered conversation, each turn's span, and whether the template rewrote earlier output."""
    turn_indices = range(len(turns))
    if (spans := spans_added(template, turns, turn_indices)) is not None:
        return template(turns), spans, False
    return template(turns), spans_in_whole(template, turns, turn_indices), True


def spans_added(
    template: Template, turns: Sequence[Turn], wanted: range
) -> list[Span] | None:
    """Return the span that each turn in `wanted` appends to the output.

    Returns None if a turn changes earlier output, e.g. by dropping old reasoning or moving an end marker.
    """
    spans = []
    rendered = template(turns[: wanted.start]) if wanted.start else ""
    for index in wanted:
        previous = rendered
        rendered = template(turns[: index + 1])
        if not rendered.startswith(previous):
            return None
        content_span = _locate_content(
            template, turns[: index + 1], index, rendered, previous
        )
        spans.append(
            Span(turns[index].role, len(previous), len(rendered), *content_span)
        )
    return spans


def spans_in_whole(
    template: Template, turns: Sequence[Turn], wanted: range
) -> list[Span]:
    """Return content-only spans of `wanted` turns in the final output, for templates that rewrite earlier output."""
    rendered = template(turns)
    return [
        Span(turns[index].role, *_locate_content(template, turns, index, rendered) * 2)
        for index in wanted
    ]


def _locate_content(
    template: Template,
    turns: Sequence[Turn],
    index: int,
    rendered: str,
    previous: str = "",
) -> tuple[int, int] | tuple[None, None]:
    """Find a turn's content offsets by rendering it with two different probe texts.

    The common prefix and suffix of those outputs are template markup, provided the actual output shares
    them. It may not, since a header can depend on the content. In that case the content is located only if
    it appears verbatim exactly once after the `previous` output.
    """
    role, text = turns[index]
    outputs = [
        template([*turns[:index], Turn(role, probe), *turns[index + 1 :]])
        for probe in "01"
    ]
    offset = (
        len(previous) if all(output.startswith(previous) for output in outputs) else 0
    )
    probe_a, probe_b, actual = (output[offset:] for output in (*outputs, rendered))
    prefix = probe_a[: _common_prefix_length(probe_a, probe_b)]
    suffix = probe_a[len(prefix) + 1 :]
    if (
        probe_b[len(prefix) + 1 :] == suffix
        and actual.startswith(prefix)
        and actual.endswith(suffix, len(prefix))
    ):
        return offset + len(prefix), len(rendered) - len(suffix)
    if text and actual.find(text) == actual.rfind(text) >= 0:
        return offset + actual.find(text), offset + actual.find(text) + len(text)
    return None, None


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )
