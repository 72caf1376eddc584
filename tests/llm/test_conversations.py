"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import itertools
import random
import re
import tracemalloc

import pytest
from pyspark.sql.functions import concat, lit

from gapsmith.llm.conversations import repair_conversations, repair_report
from gapsmith.llm.turn_edits import END, EditCosts, Editor
from tests.llm.corpus import LONG_TEXT, make_df, collect_tuples

WHITESPACE = " \t\n\v\f\r"


def enumerate_repairs(rows, costs, role_prefix=""):
    """Yield (cost, audit, lines) for every valid repair of ``rows``, given as (role, text, fault) tuples."""
    if not re.fullmatch("s?(ua)*u?", role_prefix):
        return
    if not rows and re.fullmatch("(s?(ua)+)?", role_prefix):
        yield 0, "", []
    for inserted in (
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    ):
        edits = [("", None, 0)] if inserted else []
        if rows:
            role, text, fault = rows[0]
            edits, penalty = [("D", None, costs.delete)], costs.truncated * (
                fault == "truncated"
            )
            if fault not in ("blank", "duplicate"):
                edits += [
                    ("K", role, penalty),
                    *(
                        ("R", new_role, costs.rerole + penalty)
                        for new_role in ("user", "assistant")
                    ),
                ]
        for opcode, output_role, cost in edits:
            lines = [f"{role}:" for role in inserted] + (
                [] if output_role is None else [f"{output_role}:{text}"]
            )
            next_prefix = role_prefix + "".join(line[0] for line in lines)
            base_case = [(0, "", [])] if re.fullmatch("(s?(ua)+)?", next_prefix) else []
            for suffix in (
                enumerate_repairs(rows[1:], costs, next_prefix) if rows else base_case
            ):
                audit = "I" * len(inserted) + opcode + suffix[1]
                yield len(inserted) * costs.insert + cost + suffix[
                    0
                ], audit, lines + suffix[2]


def reference_report(conv_id, turns, costs=EditCosts()):
    """Compute the expected repair report for (turn, role, text) rows by brute force."""
    turns = sorted(
        ((turn is not None, turn or 0), role or "", text or "")
        for turn, role, text in turns
    )
    rows = []
    turn_numbers = {number for (has_number, number), _, _ in turns if has_number}
    for _, role, text in turns:
        faults = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in [row[:2] for row in rows],
            "truncated": not text.rstrip(WHITESPACE).endswith((".", "!", "?")),
        }
        rows.append((role, text, next(filter(faults.get, faults), None)))
    cost, audit, lines = min(enumerate_repairs(rows, costs))
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            [row[2] for row in rows].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_random_conversation(rng, length):
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "agent", "", None]
    )

    def make_text():
        line = f"Line {rng.randrange(length * 2)}"
        return rng.choice(
            [
                f"{line}.",
                f"{line}.",
                f"{line} 🙂?\n",
                f"{line}!",
                line,
                f"{line}.\xa0",
                " \v",
                None,
            ]
        )

    return [
        (rng.choice([*range(2 * length), None]), rng.choice(roles), make_text())
        for _ in range(length)
    ]


def make_turns_df(spark, chats):
    records = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    turns_df = make_df(
        spark, records, conv_id="int64", turn="int64", role="string", text="string"
    )
    return turns_df.withColumns(
        {
            name: lit("extra")
            for name in ("fault", "part", "position", "count", "long_id")
        }
    )


@pytest.mark.parametrize("whole_rows", [10_000, 2])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=0)]
)
def test_reports_match_brute_force(spark, costs, whole_rows):
    rng = random.Random(7)
    chats = {
        conv_id: make_random_conversation(rng, 1 + rng.randrange(5))
        for conv_id in [None, *range(200)]
    }
    report_df = repair_report(
        repair_conversations(make_turns_df(spark, chats), costs, whole_rows)
    )
    assert collect_tuples(report_df) == sorted(
        (reference_report(*chat, costs) for chat in chats.items()), key=repr
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Anyone"),
        (5, "assistant", "Yes."),
        (6, "user", " "),
    ]
    rows = (
        repair_conversations(
            make_turns_df(spark, {1: turns, 2: [(0, "assistant", "Hi.")]})
        )
        .orderBy("conv_id")
        .collect()
    )
    assert rows[0][:9] == (1, 0, 2, 1, 1, 1, 2, 12, "KKDDKD")
    assert [turn.text for turn in rows[0].turns] == ["Be brief.", "Hello?", "Yes."]
    assert list(map(tuple, rows[1].turns)) == [
        ("I", None, "user", ""),
        ("K", 0, "assistant", "Hi."),
    ]


def test_long_conversations_are_split_without_changing_the_result(spark):
    rng = random.Random(8)
    chats = {
        1: make_random_conversation(rng, 2_500),
        2: [(3, "user", "Again.")] * 900,
        3: make_random_conversation(rng, 50),
    }
    unsplit_df, split_df = (
        repair_conversations(make_turns_df(spark, chats), whole_rows=limit)
        for limit in (10_000, 100)
    )
    assert collect_tuples(repair_report(split_df)) == collect_tuples(
        repair_report(unsplit_df)
    )
    assert collect_tuples(split_df.groupBy("conv_id").count()) == [
        (1, 50),
        (2, 30),
        (3, 1),
    ]
    turns = [
        turn
        for part in split_df.where("conv_id = 1").orderBy("part").collect()
        for turn in part.turns
    ]
    assert turns == unsplit_df.where("conv_id = 1").first().turns
    assert re.fullmatch("s?(ua)+", "".join(turn.role[0] for turn in turns))


def test_editor_keeps_only_checkpoints_and_one_vector_block_in_memory():
    rows = [
        *random.Random(9).choices(
            [("u", None), ("a", None), ("a", "truncated")], k=40_000
        ),
        END,
    ]
    tracemalloc.start()
    rows_consumed = sum(edit.letter != "I" for edit in Editor(EditCosts()).edits(rows))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows_consumed == 40_000 and peak_bytes < 200_000


def test_handles_edge_cases(spark):
    chats = {
        1: [(None, None, None)],
        2: [(-(2**63), "user", f"{LONG_TEXT}."), (2**63 - 1, "assistant", "Ok.")],
    }
    first, second = collect_tuples(
        repair_report(repair_conversations(make_turns_df(spark, chats)))
    )
    assert first == reference_report(1, chats[1])
    assert second[1] == 2**63 - 1 and second[2:] == reference_report(2, chats[2])[2:]
    string_id_df = make_turns_df(spark, chats).withColumn(
        "conv_id", concat(lit("chat-"), "conv_id")
    )
    assert collect_tuples(
        repair_conversations(string_id_df, whole_rows=1), "conv_id", "audit"
    ) == [("chat-1", "D"), ("chat-2", "KK")]
    assert repair_report(repair_conversations(make_turns_df(spark, {}))).count() == 0
    with pytest.raises(ValueError):
        EditCosts(insert=0)
