"""A reversible chat template whose output can be parsed back regardless of message content."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


# Opening and closing delimiters for standard roles, and the delimiters for a custom role's name and text.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(delim for pair in ROLE_DELIMITERS.values() for delim in pair),
    *CUSTOM_ROLE_DELIMITERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Double each backslash, then insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Concatenate the turns, wrapping each in its role's delimiters."""
    return "".join(map(_RENDER_CACHE.__getitem__, turns))


def parse(formatted: str) -> list[Turn]:
    """Parse the output of `render` back into turns."""
    turns = []
    parts = iter(_CONTROL_PATTERN.split(formatted)[1:])
    for delim, content in zip(parts, parts):
        if delim in _ROLE_BY_OPENING_DELIMITER:
            turns.append(Turn(_ROLE_BY_OPENING_DELIMITER[delim], unescape(content)))
        elif delim == CUSTOM_ROLE_DELIMITERS[0]:
            _, text = next(parts), next(parts)
            turns.append(Turn(unescape(content), unescape(text)))
    return turns


def _render_turn(turn: Turn) -> str:
    if turn.role in ROLE_DELIMITERS:
        return escape(turn.text).join(ROLE_DELIMITERS[turn.role])
    opening, separator, closing = CUSTOM_ROLE_DELIMITERS
    return f"{opening}{escape(turn.role)}{separator}{escape(turn.text)}{closing}"


class _RenderCache(dict):
    """Cache of rendered turns, which recur in every longer prefix. Cleared once it exceeds `MAX_CHARS`."""

    # Each entry counts as at least MIN_CHARS characters to account for per-entry memory overhead.
    MIN_CHARS, MAX_CHARS = 128, 1 << 24
    _chars = 0

    def __missing__(self, turn: Turn) -> str:
        if self._chars > self.MAX_CHARS:
            self.clear()
            self._chars = 0
        rendered = self[turn] = _render_turn(turn)
        self._chars += max(len(rendered), self.MIN_CHARS)
        return rendered


_RENDER_CACHE = _RenderCache()
