"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit, size, spark_partition_id

from adlantern.llm.conversation_parts import split_conversations
from adlantern.llm.conversation_repair import repair_conversations, summarize_repairs
from adlantern.llm.repair_paths import RepairCosts
from tests.llm.samples import in_any_order

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def detect_faults(messages):
    for index, (role, text) in enumerate(messages):
        if not re.search(r"[^ \t-\r]", text):
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if re.search(r"[.!?][ \t-\r]*\Z", text) else "truncated"


def find_min_cost_edits(messages, faults, costs):
    """Find the cheapest valid repair by uniform-cost search, breaking ties alphabetically by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, turns = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        node = index, role_initials[-1:], len(audit)
        if node in visited or not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        visited.add(node)
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        edits = [
            (costs.insert, "I", index, [(role, "")]) for role in ("user", "assistant")
        ]
        if index < len(messages):
            edits.append((costs.delete, "D", index + 1, []))
        if index < len(messages) and faults[index] not in ("blank", "duplicate"):
            penalty, text = (
                costs.truncated * (faults[index] == "truncated"),
                messages[index][1],
            )
            edits.append((penalty, "K", index + 1, [messages[index]]))
            edits += [
                (penalty + costs.rerole, "R", index + 1, [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit_cost, edit_code, next_index, new_turns in edits:
            heappush(
                queue,
                (cost + edit_cost, audit + edit_code, next_index, (*turns, *new_turns)),
            )


def repairs_by_brute_force(rows, costs=RepairCosts()):
    rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    rows.sort(key=lambda row: (repr(row[0]), row[1] is not None, row[1] or 0, *row[2:]))
    summaries = []
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*conv_rows)
        messages = list(zip(roles, texts))
        turn_numbers = set(turn_numbers) - {None}
        faults = list(detect_faults(messages))
        cost, audit, turns = find_min_cost_edits(messages, faults, costs)
        summaries.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(
                    role[:1] + next_role[:1] not in ("su", "ua", "au")
                    for role, next_role in pairwise(roles)
                ),
                cost,
                audit,
                sha256(
                    "\n".join(f"{role}:{text}" for role, text in turns).encode()
                ).hexdigest(),
            )
        )
    return in_any_order(summaries)


def generate_dirty_rows(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        "{}.",
        "{}!",
        "{}? \n",
        "{}.",
        "{}.",
        "cut {}",
        "{}. ",
        "Same.",
        " \t",
        "",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([turn] * 12 + [turn - 1, turn + 5, None]),
            rng.choice(roles),
            (text := rng.choice(texts)) and text.format(rng.randrange(2 * length)),
        )
        for conv_id, length in zip([None, *range(len(lengths))], lengths)
        for turn in range(length)
    ]


@pytest.mark.parametrize(
    ("part_rows", "costs"),
    [
        (256, RepairCosts()),
        (4, RepairCosts()),
        (8, RepairCosts(rerole=1, delete=5, insert=1, truncated=2)),
    ],
)
def test_repairs_match_brute_force_regardless_of_part_size(
    spark, spread_out, part_rows, costs
):
    rows = generate_dirty_rows(part_rows, [9, 60, *range(1, 9)] + [3, 5, 6] * 60)
    repairs = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), costs, part_rows
    )
    assert in_any_order(summarize_repairs(repairs).collect()) == repairs_by_brute_force(
        rows, costs
    )


def test_repaired_turns_record_lineage(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "So?"),
    ]
    turns = spark.createDataFrame(
        [(7, 2 * n, *row) for n, row in enumerate(messages)], TURNS_SCHEMA
    )
    (repair,) = repair_conversations(turns).collect()
    assert (repair.gaps, repair.duplicate, repair.illegal, repair.cost) == (4, 1, 3, 10)
    assert repair.audit == "KKDIKR" < "KKDRKI"
    assert list(map(tuple, repair.turns)) == [
        ("system", "Be brief.", "K", 0),
        ("user", "Hi!", "K", 2),
        ("assistant", "", "I", None),
        ("user", "Hello.", "K", 6),
        ("assistant", "So?", "R", 8),
    ]


@pytest.mark.parametrize("turn", ["id", "NULL"])
def test_large_conversation_is_split_across_partitions_even_with_identical_rows(
    spark, spread_out, turn
):
    turns = spark.range(0, 30_000, 1, 6).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'user' AS role", "'Again.' AS text"
    )
    unsplit, split = split_conversations(turns, 256)
    parts = split.select("part", size("rows"), spark_partition_id()).collect()
    part_numbers, sizes, partition_ids = zip(*parts)
    assert unsplit.isEmpty() and sorted(part_numbers) == list(range(len(parts)))
    assert (max(sizes), sum(sizes)) == (256, 30_000) and len(set(partition_ids)) > 1
    (summary,) = summarize_repairs(repair_conversations(turns)).collect()
    assert (summary.duplicate, summary.audit) == (29_999, "K" + "D" * 29_999 + "I")
    assert summary.repaired_sha256 == sha256(b"user:Again.\nassistant:").hexdigest()


def test_handles_long_texts_extreme_turn_numbers_conflicting_columns_and_empty_input(
    spark,
):
    rows = [
        (1, n, role, f"{n} " * 200_000 + ".")
        for n, role in enumerate(["user", "user", "assistant"])
    ]
    conflicting_columns = dict.fromkeys(
        ["part", "rows", "origin", "cost"], lit("theirs")
    )
    turns = spark.createDataFrame(
        [*rows, (2, -(2**63), "u", "."), (2, 2**63 - 1, "a", ".")], TURNS_SCHEMA
    )
    summaries = summarize_repairs(
        repair_conversations(turns.withColumns(conflicting_columns))
    )
    long_text_summary, extreme_turn_summary = in_any_order(summaries.collect())
    assert [long_text_summary] == repairs_by_brute_force(rows)
    assert extreme_turn_summary[1:8] == (2**63 - 1, 0, 0, 0, 0, 0, "KK")
    empty = summarize_repairs(repair_conversations(turns.limit(0)))
    assert (empty.collect(), empty.dtypes) == ([], summaries.dtypes)


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        RepairCosts(insert=0)
