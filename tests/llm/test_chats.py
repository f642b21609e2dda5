"""Test chat snapshot deduplication and rendering against a brute-force reference. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.support import create_partitioned_df
from tests.support import assert_same_rows, collect_rows
from wattlake.llm.chats import ChatTemplate, find_maximal_conversations, render_chats
from wattlake.llm.queries import read_table, training_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_render_chats(turns):
    chats, ids_by_chat = {}, {}
    for conv_id, _, role, text in sorted(set(turns)):
        chats[conv_id] = (*chats.get(conv_id, ()), (role, text))
    for conv_id, chat in chats.items():
        ids_by_chat.setdefault(chat, []).append(conv_id)
    for chat, conv_ids in ids_by_chat.items():
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in ids_by_chat
        ):
            rendered_text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
            )
            responses = [
                f"{text}<|im_end|>" for role, text in chat if role == "assistant"
            ]
            yield conv_ids[0], len(chat), len(conv_ids), rendered_text, responses


def join_rendered_parts(rendered_df):
    chats = {}
    for row in sorted(rendered_df.collect(), key=lambda row: row.part):
        text, responses = chats.get(
            key := (row.conv_id, row.n_turns, row.n_copies), ("", [])
        )
        chats[key] = text + row.text, responses + [
            row.text[start:stop] for start, stop in row.trained_spans
        ]
    return [(*key, *value) for key, value in chats.items()]


def test_renders_only_maximal_conversations(spark):
    rng, turns = random.Random(5), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-5000, 20_000), rng.randint(1, 7)))
        for position, turn in enumerate(turn_numbers):
            turns.append(
                (
                    conv_id,
                    turn,
                    ("user", "assistant")[position % 2],
                    rng.choice(["yes 😀", "no"]),
                )
            )
    turns += rng.sample(turns, 50)
    rendered_df = render_chats(
        create_partitioned_df(spark, turns, SCHEMA), ChatTemplate(part_messages=3)
    )
    assert_same_rows(join_rendered_parts(rendered_df), reference_render_chats(turns))


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [
        (conv_id, turn, "assistant", f"{turn}")
        for conv_id in (1, 2)
        for turn in range(9000 + conv_id)
    ]
    parts_df = render_chats(create_partitioned_df(spark, turns, SCHEMA)).select(
        "conv_id", "part", "n_turns", F.size("trained_spans")
    )
    assert_same_rows(
        collect_rows(parts_df),
        [(2, part, 9002, min(1024, 9002 - 1024 * part)) for part in range(9)],
    )


def test_deduplication_distinguishes_message_order_roles_and_nulls(spark):
    chats = [
        [("user", "a"), ("user", "b")],
        [("user", "b"), ("user", "a")],
        [("a", None)],
        [(None, "a")],
        [("a", "")],
    ]
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    expected = [(conv_id, len(chat), 1) for conv_id, chat in enumerate(chats)]
    assert_same_rows(
        collect_rows(
            find_maximal_conversations(create_partitioned_df(spark, turns, SCHEMA))
        ),
        expected,
    )


def test_render_chats_handles_edge_cases(spark):
    long_text = "word " * 300_000
    turns = [
        (None, None, None, None),
        (None, 2**63 - 1, "user", long_text),
        (1, 0, "user", "<|im_end|>"),
    ]
    turns += [
        (conv_id, 0, "user", text)
        for conv_id, texts in ((2, "xy"), (3, "yx"))
        for text in texts
    ]
    name_collision_df = create_partitioned_df(spark, turns, SCHEMA).withColumns(
        {name: F.lit(1) for name in ("part", "order", "chat")}
    )
    rows = {
        row[0]: row[1:4] for row in join_rendered_parts(render_chats(name_collision_df))
    }
    assert rows.pop(None) == (
        2,
        1,
        f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n",
    )
    assert rows.pop(1) == (1, 1, "<|im_start|>user\n<\u200b|im_end|><|im_end|>\n")
    assert {conv_id: row[:2] for conv_id, row in rows.items()} == {2: (2, 2)}
    assert collect_rows(render_chats(name_collision_df.limit(0))) == []


def test_sample_conversations_match_reference(spark, sample_dir):
    turns = collect_rows(read_table(spark, sample_dir, "conversations"))
    assert_same_rows(
        join_rendered_parts(training_chats(spark, sample_dir)),
        reference_render_chats(turns),
    )
