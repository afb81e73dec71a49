"""Judging texts by a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    flatten,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from adlantern.llm.frames import WHITE_SPACE, let, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Enough for any place in an array.
_START_BITS = 31

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les ne par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class Rule:
    """A text passes if its `measure` lies between `low` and `high`, both included, or is undefined."""

    measure: str
    low: float = -inf
    high: float = inf


# Each ratio, as the counts that it divides. A rule may also name a count itself.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# Too short or too repetitive for any use.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_share", high=0.5))

# Mostly after Rae et al. (2021), "Scaling Language Models", appendix A.
PROSE_RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=3, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.04),
    Rule("capital_share", high=0.3),
    Rule("duplicate_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the measures on which it fails as `failed_rules`, and `kept`.

    Words are runs of anything but ASCII white space. The counts are:

    - `n_words`, `word_chars` (code points in words), `n_stop_words`, `n_symbols` and `n_capitals`;
    - `n_repeat_words`: words in a three-word window that the text has more than once;
    - `n_lines` (those with a word), and of them `n_dup_lines` (equal to an earlier one),
      `n_bullet_lines` and `n_ellipsis_lines`.

    A null or empty text has all counts 0 and no ratios, so only rules on counts can reject it. Each row
    is judged by itself, whatever its id, and nothing is shuffled. A long text is read whole, no rows
    give no rows, and other columns pass through unless a finding of the same name replaces them.
    """

    def judge(counts: Column) -> Column:
        broken = [when(_violates_rule(rule, counts), rule.measure) for rule in rules]
        failed = array_compact(array(*broken).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    text = text_or_empty()
    parts = struct(
        _split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return with_struct_fields(
        docs,
        let(
            let(
                parts,
                lambda of: _compute_text_counts(text, of.words, of.lines, stop_words),
            ),
            judge,
        ),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
    else:
        value = counts[rule.measure]
    return ~value.between(rule.low, rule.high)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _split_words(text: Column) -> Column:
    """Every `WORD`. Splitting at a single character is quicker than matching a pattern."""
    for space in WHITE_SPACE.replace(" ", ""):
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash brings equal ones together, so a long text costs n log n.

    Numbers sort far quicker than structs. So half of each hash, packed with its start, first rules out
    the windows that can't have a twin, and whole hashes decide among the others.
    """

    def digest(start: Column) -> Column:
        return xxhash64(words[start], words[start + 1], words[start + 2])

    def packed(start: Column) -> Column:
        return shiftleft(digest(start), _START_BITS) + start

    def unpacked(number: Column) -> Column:
        start = number.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(digest(start).alias("digest"), start.alias("start"))

    windows = transform(sequence(lit(0), size(words) - 3), packed)
    suspects = _find_duplicates_by_key(
        windows, lambda number: shiftright(number, _START_BITS)
    )
    repeated = _find_duplicates_by_key(
        transform(suspects, unpacked), lambda window: window.digest
    )
    spans = transform(
        repeated, lambda window: array(*(window.start + step for step in range(3)))
    )
    return when(size(words) > 3, size(array_distinct(flatten(spans)))).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their `key`, which must be the part that they sort by first, with another."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_twin(this: Column, at: Column) -> Column:
            return (key(this) == key(get(ordered, at - 1))) | (
                key(this) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(values), beside_an_equal)
