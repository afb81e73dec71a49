"""Load a byte-level BPE tokenizer from the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by id, merges in rank order as (left, right, merged id), and special tokens."""

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]

    def ranks(self) -> list[dict[int, int]]:
        """Return a merge rank lookup table, indexed by left token id and then right token id."""
        ranks = [{} for _ in self.tokens]
        for rank, (left, right, _) in enumerate(self.merges):
            ranks[left][right] = rank
        return ranks


def load_vocabulary(path: str | os.PathLike | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    The file is read on the driver, and its contents are sent to tasks. Raises `ValueError` if the tokenizer
    has options that would change its token ids, such as a normalizer.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_ids = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
    tokens = {
        token_id: text.translate(char_to_byte).encode("latin-1", "replace")
        for text, token_id in token_ids.items()
    }
    tokens |= {token_id: content for content, token_id in special_tokens.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    return Vocabulary(
        tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        byte_ids=[token_ids[char] for char in alphabet],
        merges=[
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ],
        specials=special_tokens,
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    byte_chars = map(chr, range(256))
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in byte_chars
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or spec.get("normalizer")
            or any(map(model.get, model_options))
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in token_options
        )
    )
