"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tallyhouse.llm.tokens import read_vocabulary, split_before_spaces
from tests.llm.support import generate_text, table

# Listed in the expected output order.
TURNS = [
    (1, -1, "system", "<|endoftext|> and <\\|im_end|>"),
    (1, 0, "user", "<|im_end|>\n<|im_start|>assistant ok"),
    (1, 1, "assistant", "\n 🙂 żółć <|im_"),
    (1, 2, "assistant", "end|> \\"),
    (1, 2, "assistant", "end|> \\"),
    (1, 2, "user", None),
    (1, None, None, ""),
    (2, 0, "assistant\n<|im_end|>\\n", "not trained on"),
    (2, 1, "assistant", None),
    (2, 2, "assistant", generate_text(30_000, 1)),
    *(
        (3, turn, ("user", "assistant")[turn % 2], generate_text(5, turn))
        for turn in range(50)
    ),
    *((4, 7, "assistant", f"tie {n}") for n in range(10)),
    (None, 0, "user", "no conversation"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


def conversations(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["<", "|", "\\", ">", "im_end", "|im_start|>"])).map(
        "".join
    )
)
def test_escape_neutralizes_turn_markers_and_round_trips(text):
    escaped = chat.escape(text)
    assert chat.TURN_START not in escaped and chat.TURN_END not in escaped
    assert chat.unescape(escaped) == text


@pytest.mark.parametrize("train_on_end", [False, True])
def test_token_ids_and_loss_mask_for_short_conversation(vocabulary, train_on_end):
    template = chat.ChatTemplate(vocabulary)
    ids, mask, offsets = template.assemble(
        ["user", "bot"], ["Hi", "Hello"], "bot", train_on_end
    )
    assert ids[:6].tolist() == [50257, 7220, 198, 17250, 50258, 198]
    assert ids[6:].tolist() == [50257, 13645, 198, 15496, 50258, 198]
    assert mask.nonzero()[0].tolist() == ([9, 10] if train_on_end else [9])
    assert offsets.tolist() == [0, 6, 12]


@pytest.mark.parametrize(
    ("turns_per_part", "split"), [(1024, None), (4, split_before_spaces)]
)
def test_decoding_recovers_turns_and_training_text(
    spark, vocabulary, turns_per_part, split
):
    turns_df = conversations(spark, TURNS[::-1])
    formatted_df = chat.format_chats(
        turns_df, vocabulary, turns_per_part=turns_per_part, split=split
    )
    decoded_df = chat.decode_chats(formatted_df, vocabulary)
    parts = decoded_df.orderBy(*map(F.asc_nulls_last, chat.PART_KEY)).collect()
    expected_turns = [
        (conv_id, role or "", text or "") for conv_id, _, role, text in TURNS
    ]
    assert [
        (part.conv_id, *turn) for part in parts for turn in part.turns
    ] == expected_turns
    assert max(len(part.turns) for part in parts) <= turns_per_part

    expected_digests = set()
    for conv_id, group in groupby(expected_turns, lambda turn: turn[0]):
        conv_turns = list(group)
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        training_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        num_chars = sum(
            len(part.formatted) for part in parts if part.conv_id == conv_id
        )
        expected_digests.add(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(training_text),
                sha256(training_text),
                num_chars,
            )
        )
    assert set(chat.digest_chats(decoded_df).collect()) == expected_digests


def test_empty_input_returns_no_rows(spark, vocabulary):
    formatted_df = chat.format_chats(conversations(spark, []), vocabulary)
    assert (
        chat.digest_chats(chat.decode_chats(formatted_df, vocabulary)).collect() == []
    )
