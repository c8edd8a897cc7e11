import random
import re

from starloom.llm.chat import format_chats, maximal_conversations
from starloom.session import create_local_table
from tests.llm.corpus import with_clashing_columns
from tests.support import rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_chatml(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_drops_duplicate_and_prefix_conversations(spark):
    # Synthetic turns, drawn from a small pool so that many conversations are duplicates or prefixes of others.
    rng = random.Random(1)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "grüß 🙂")]
    chats = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 5)))
        for conv_id in range(150)
    }
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in zip(
            sorted(rng.sample(range(-2000, 3000), len(chat))), chat
        )
    ]
    maximal = {
        chat
        for chat in chats.values()
        if not any(
            other[: len(chat)] == chat and other != chat for other in chats.values()
        )
    }
    ids_by_chat = {
        chat: [conv_id for conv_id in chats if chats[conv_id] == chat]
        for chat in maximal
    }

    rendered = format_chats(create_local_table(spark, turns, TURNS_SCHEMA)).collect()
    assert sorted(row[:5] for row in rendered) == sorted(
        (min(conv_ids), 0, len(chat), len(conv_ids), render_chatml(chat))
        for chat, conv_ids in ids_by_chat.items()
    )
    for row in rendered:
        assistant_texts = [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        assert [
            row.text[span.start : span.end] for span in row.trained_spans
        ] == assistant_texts


def test_splits_long_conversation_into_parts_and_drops_its_prefixes(spark):
    # Synthetic turns.
    chat = [
        ("user" if turn % 2 else "assistant", f"turn {turn}") for turn in range(5000)
    ]
    snapshots = {1: chat[:1500], 2: chat, 3: chat[:4999], 4: [*chat[:1499], chat[1500]]}
    turns = [
        (conv_id, turn, *message)
        for conv_id, messages in snapshots.items()
        for turn, message in enumerate(messages)
    ]
    parts = rows(
        format_chats(
            create_local_table(spark, turns, TURNS_SCHEMA), turns_per_part=2000
        ),
        "conv_id",
        "part",
        "text",
    )
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2), (4, 0)]
    assert "".join(part[2] for part in parts[:3]) == render_chatml(chat)


def test_preserves_turn_order_with_many_tied_turn_numbers(spark):
    # Synthetic turns. The shorter conversation fills one segment exactly, and the longer one overflows it.
    turns = [
        (conv_id, n % 8, "user", f"{n}")
        for conv_id, max_turn in ((1, 1), (2, 7))
        for n in range(4000)
        if n % 8 <= max_turn
    ]
    parts = rows(
        format_chats(create_local_table(spark, turns, TURNS_SCHEMA)),
        "conv_id",
        "part",
        "text",
    )
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2), (2, 3)]
    numbers = [
        int(number) for number in re.findall(r"\d+", "".join(part[2] for part in parts))
    ]
    assert sorted(numbers) == list(range(4000)) and numbers == sorted(
        numbers, key=lambda number: number % 8
    )


def test_handles_edge_case_rows(spark):
    # Synthetic turns.
    long_text = "word " * 400_000
    turns = [
        *[
            (1, 0, None, None),
            (1, None, "user", "last"),
            (1, 7, "assistant", long_text),
            (1, 0, None, None),
        ],
        *[(2, 0, "unknown", "")],
        *[
            (3, 0, "user", "a"),
            (3, 0, "user", "b"),
            (4, 5, "user", "b"),
            (4, 5, "user", "a"),
        ],
        *[(5, 0, "user:", "x"), (6, 0, "user", ":x"), (None, 0, "user", "nobody's")],
    ]
    turns_df = with_clashing_columns(create_local_table(spark, turns, TURNS_SCHEMA))
    texts = dict(rows(format_chats(turns_df), "conv_id", "text"))
    assert texts[1] == render_chatml(
        [("unknown", ""), ("assistant", long_text), ("user", "last")]
    )
    assert rows(maximal_conversations(turns_df)) == [
        (1, 3, 1),
        (3, 2, 2),
        (5, 1, 1),
        (6, 1, 1),
    ]
    assert sorted(texts) == [1, 3, 5, 6]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_local_table(spark, [], TURNS_SCHEMA)).collect() == []
