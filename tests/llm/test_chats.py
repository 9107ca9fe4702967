"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from skymart.llm.chats import ChatTemplate, format_chats
from skymart.llm.queries import rendered_chats
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted, read_table_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_conversations(turns) -> dict[int, tuple[int, str]]:
    """Return (copy count, rendered text) for each distinct log that is not a prefix of another."""
    logs = defaultdict(set)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            digest = hashlib.sha256((text or "").encode()).digest()
            logs[conv_id].add(
                (turn is not None, turn or 0, role or "unknown", digest, text or "")
            )
    ids_by_log = defaultdict(list)
    for conv_id, log in logs.items():
        ids_by_log[tuple((role, text) for _, _, role, _, text in sorted(log))].append(
            conv_id
        )
    return {
        min(ids_by_log[log]): (
            len(ids_by_log[log]),
            "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in log),
        )
        for log in ids_by_log
        if not any(other != log and other[: len(log)] == log for other in ids_by_log)
    }


def reassemble_conversations(rendered_df) -> dict[int, tuple[int, str]]:
    conversations = {}
    for conv_id, _, copies, text in collect_sorted(
        rendered_df, "conv_id", "part", "copies", "text"
    ):
        conversations[conv_id] = copies, conversations.get(conv_id, (0, ""))[1] + text
    return conversations


def test_drops_prefix_snapshots_and_keeps_branches(spark):
    hello = ("user", "Hi")
    reply = ("assistant", "𝔸llo")
    logs = {
        1: [hello],
        2: [hello, reply],
        3: [hello, reply, ("user", "Bye")],
        4: [hello, reply, ("user", "Bye")],
        5: [hello, ("assistant", "Yes?")],
        6: [reply, hello],
    }
    turns = [
        (conv_id, 10 * i + conv_id, *message)
        for conv_id in logs
        for i, message in enumerate(logs[conv_id])
    ]
    rendered_df = format_chats(
        make_df(spark, TURNS_SCHEMA, turns), ChatTemplate("[", "] ", ";")
    )
    assert collect_sorted(rendered_df) == [
        (3, 0, 2, 3, "[user] Hi;[assistant] 𝔸llo;[user] Bye;", [(22, 27)]),
        (5, 0, 1, 2, "[user] Hi;[assistant] Yes?;", [(22, 27)]),
        (6, 0, 1, 2, "[assistant] 𝔸llo;[user] Hi;", [(12, 17)]),
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_edge_case_logs_match_brute_force(spark, turns_per_part):
    rng = random.Random(4)
    turns = [
        (
            conv_id,
            turn + conv_id % 3,
            rng.choice(["user", None]),
            rng.choice(["a", "", None]),
        )
        for conv_id in range(300)
        for turn in range(rng.randrange(1, 6))
    ]
    turns += rng.sample(turns, 50)
    turns += [
        (None, 0, "user", "lost"),
        (7, None, "user", "early"),
        (8, 2, "user", "tied"),
    ]
    turns += [(9, -4, "system", "negative"), (300, 0, "user", "long " * 300_000)]
    turns_df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns))
    rendered_df = format_chats(turns_df, turns_per_part=turns_per_part)
    assert reassemble_conversations(rendered_df) == brute_force_conversations(turns)


def test_long_conversation_is_split_into_parts(spark):
    turn_counts = {1: 2000, 2: 2500}
    turns = [
        (conv_id, i, "assistant", str(i))
        for conv_id in turn_counts
        for i in range(turn_counts[conv_id])
    ]
    rows = collect_sorted(format_chats(make_df(spark, TURNS_SCHEMA, turns)))
    assert [row[:4] for row in rows] == [
        (2, 0, 1, 1024),
        (2, 1, 1, 1024),
        (2, 2, 1, 452),
    ]
    replies = [text[start:end] for *_, text, spans in rows for start, end in spans]
    assert replies == [f"{i}<|im_end|>\n" for i in range(2500)]


def test_skewed_conv_id_with_tied_turns_is_split_into_small_parts(spark):
    turn_numbers = [None, 0, 0, 1, 5000]
    turns = [
        (conv_id, turn_numbers[i % 5], "user", str(i))
        for conv_id in (0, 1)
        for i in range(4000)
    ]
    turns += [(2, None, "user", str(i)) for i in range(0, 4000, 5)]
    turns += [(3, 0, "user", "again")] * 300 + [(3, 1, "assistant", "once")]
    rendered_df = format_chats(make_df(spark, TURNS_SCHEMA, turns), turns_per_part=100)
    expected = brute_force_conversations(turns)
    assert reassemble_conversations(rendered_df) == expected and expected.keys() == {
        0,
        3,
    }
    *hot_key_parts, deduplicated_part = collect_sorted(
        rendered_df, "conv_id", "part", "n_turns"
    )
    assert [part for _, part, _ in hot_key_parts] == list(range(40))
    assert max(n_turns for *_, n_turns in hot_key_parts) < 150
    assert deduplicated_part == (3, 0, 2)


def test_formats_conversations_table_and_empty_input(spark, folders):
    turns = [
        row.values() for row in read_table_rows(folders["medium"], "conversations")
    ]
    assert reassemble_conversations(
        rendered_chats(spark, folders["medium"])
    ) == brute_force_conversations(turns)
    assert format_chats(make_df(spark, TURNS_SCHEMA, [])).collect() == []
