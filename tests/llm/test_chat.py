"""Tests for chat formatting. All conversations and attachment URIs are synthetic."""

import itertools

import pytest
from pyspark.sql.functions import col, lit

from barflow.llm import chat
from tests.llm.support import get_physical_plan, create_df

PART = ", ".join(f"{name}: {dtype}" for name, dtype in chat.PART_FIELDS.items())
TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<struct<{PART}>>"


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def collect_decoded_examples(examples):
    formatted = col("formatted")
    decoded_cols = {
        "turns": chat.parse_turns(formatted),
        "trained": chat.extract_spans(formatted, col("loss_spans")),
        "placeholders": chat.extract_spans(formatted, col("attachments")),
    }
    return examples.withColumns(decoded_cols).orderBy("conv_id", "segment").collect()


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 1.01}
    document = {"type": "document", "uri": "cats.pdf", "pages": 3}
    nan_audio = {"type": "audio", "seconds": float("nan")}
    rows = [
        (
            1,
            1,
            "assistant",
            [
                *make_text_parts("Un chât 🙂"),
                document,
                *make_text_parts("<|image_1|>"),
                nan_audio,
            ],
        ),
        (1, 0, "user", [*make_text_parts("What is this?"), image, audio]),
    ]
    (example,) = collect_decoded_examples(
        chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert example.formatted == (
        "<|turn|>user<|says|>What is this?\n<|image_1|>\n<|audio_2|><|end|>\n"
        "<|turn|>assistant<|says|>Un chât 🙂\n<|document_3|>\n<\\|image_1|>\n<|audio_4|><|end|>\n"
    )
    assert [tuple(attachment)[2:] for attachment in example.attachments] == [
        (1, 0, "image", "cat.png", 3),
        (2, 0, "audio", "purr.wav", 26),
        (3, 1, "document", "cats.pdf", 768),
        (4, 1, "audio", None, 256),
    ]
    assert example.attachment_tokens == 3 + 26 + 768 + 256
    assert example.placeholders == [
        "<|image_1|>",
        "<|audio_2|>",
        "<|document_3|>",
        "<|audio_4|>",
    ]
    assert example.trained == ["Un chât 🙂", "<|image_1|>"]


def test_control_tokens_are_escaped_and_text_round_trips(spark):
    fragments = (
        "<",
        "|",
        "\\",
        "[",
        "s>",
        "/s>",
        "/INST]",
        "[INST]",
        "$1",
        chat.END,
        chat.TURN,
        "é",
    )
    texts = ["".join(triple) for triple in itertools.product(fragments, repeat=3)]
    turns = [("assistant" if i % 2 else text, text) for i, text in enumerate(texts)]
    rows = [(1, i, role, make_text_parts(text)) for i, (role, text) in enumerate(turns)]
    (example,) = collect_decoded_examples(
        chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert list(map(tuple, example.turns)) == turns
    assert example.trained == texts[1::2]
    assert example.formatted.count("<|") == 3 * len(texts)
    assert not any(token in example.formatted for token in chat.CONTROL_STRINGS[1:])


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, 0, "user", make_text_parts("no id")),
        (1, None, "user", make_text_parts("last")),
        (1, 0, "user", make_text_parts("b")),
        (1, 0, "user", make_text_parts("a")),
        (1, 1, "assistant", make_text_parts("twice")),
        (1, 1, "assistant", make_text_parts("twice")),
        (1, 2, None, None),
        (1, 3, "assistant", []),
        (
            1,
            4,
            "assistant",
            [None, *make_text_parts(None), {"type": "poem", "text": "verse"}],
        ),
    ]
    turns = create_df(spark, rows, TURNS_SCHEMA).withColumns(
        {"segment": lit("x"), "start": lit(None)}
    )
    null_id_example, example = collect_decoded_examples(
        chat.format_conversations(turns)
    )
    assert (null_id_example.conv_id, null_id_example.n_turns, example.n_turns) == (
        None,
        1,
        8,
    )
    texts = ["a", "b", "twice", "twice", "", "", "\n\nverse", "last"]
    assert [turn.text for turn in example.turns] == texts and example.turns[
        4
    ].role == ""
    assert example.trained == ["twice", "twice", "verse"]


def test_segments_long_conversations_without_splitting_long_texts(spark):
    texts = ["ü" * 300_000, *map(str, range(9))]
    rows = [(1, i, "assistant", make_text_parts(text)) for i, text in enumerate(texts)]
    segments = collect_decoded_examples(
        chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA), segment_turns=4)
    )
    assert [segment.trained for segment in segments] == [
        texts[:4],
        texts[4:8],
        texts[8:],
    ]


@pytest.mark.parametrize(
    "numbers",
    [
        [10_000 * n for n in range(-2, 8)],
        [7] * 10,
        [None] * 10,
        [*range(5, 12), None, None, None],
    ],
    ids=["sparse", "tied", "null", "null last"],
)
def test_segments_by_turn_count_not_turn_number(spark, numbers):
    texts = list("abcdefghij")
    turns = [
        (turn, "assistant", make_text_parts(text)) for turn, text in zip(numbers, texts)
    ]
    lengths = {None: 10, 1: 4, 2: 5}
    rows = [
        (conv_id, *turn)
        for conv_id, length in lengths.items()
        for turn in turns[:length]
    ]
    examples = chat.format_conversations(
        create_df(spark, rows[::-1], TURNS_SCHEMA), segment_turns=4
    )
    assert [
        (e.conv_id, e.segment, e.is_split, e.trained)
        for e in collect_decoded_examples(examples)
    ] == [
        (None, 0, True, texts[:4]),
        (None, 1, True, texts[4:8]),
        (None, 2, True, texts[8:]),
        (1, 0, False, texts[:4]),
        (2, 0, True, texts[:4]),
        (2, 1, True, texts[4:5]),
    ]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.format_conversations(create_df(spark, [(1, 0, "user", [])], TURNS_SCHEMA))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert chat.format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []
