"""Tests for BPE encoding, decoding and token counts against the tokenizers library."""

import hashlib
import json
import os
import random
import string
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from barflow.llm import bpe, queries, token_counts
from barflow.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.support import get_physical_plan, create_df, load_texts

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE

FRAGMENTS = (
    *" \t\n\r\u00a0\u2003\x1c\x85'!.<|01²aéA漢🙂\u0301\u088f\x00",
    *(
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'l",
        "'S",
        "s",
        "re",
        "the",
        "aaaa",
        "====",
    ),
    *("<|endoftext|>", "<|endoftext", "|>"),
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_FILE))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_both_merge_implementations_match_reference_tokenizer(
    vocabulary, library, texts
):
    expected = [encode_with_reference(library, text) for text in texts]
    batch = pa.array(["before", *texts], pa.string())[1:]
    ids = bpe._encode_batch(vocabulary, batch)
    assert ids.to_pylist() == expected
    assert bpe._decode_batch(vocabulary, ids).to_pylist() == texts
    assert token_counts._count_tokens_batch(vocabulary, batch).to_pylist() == list(
        map(len, expected)
    )


def test_very_long_pre_tokens_match_reference_tokenizer(vocabulary, library):
    letters = "".join(
        random.Random(0).choices(string.ascii_lowercase + "é漢", k=100_000)
    )
    texts = [f"{letters}<|endoftext|>it's", "=" * 5001, " " * 3000 + "a", ""]
    expected = [encode_with_reference(library, text) for text in texts]
    assert bpe._encode_batch(vocabulary, pa.array(texts)).to_pylist() == expected
    assert token_counts._count_tokens_batch(
        vocabulary, pa.array(texts)
    ).to_pylist() == list(map(len, expected))


def test_every_document_is_encoded_decoded_and_counted(spark, corpus, library):
    encoded = {
        row.doc_id: row[1:]
        for row in queries.encoded_documents(spark, corpus).collect()
    }
    counts = {
        row.doc_id: row[1:]
        for row in queries.document_token_counts(spark, corpus).collect()
    }
    assert encoded.keys() == counts.keys() == load_texts(corpus).keys()
    for doc_id, text in load_texts(corpus).items():
        ids = encode_with_reference(library, text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        assert encoded[doc_id] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )
        assert counts[doc_id] == (len(text.encode()), len(ids), len(ids) > 512)


def test_decoding_truncated_sequences_and_unknown_ids_matches_reference(
    spark, vocabulary, library
):
    partial_emoji_ids = encode_with_reference(library, "🙂")[:1]
    id_lists = [
        [],
        partial_emoji_ids,
        [*partial_emoji_ids, 64, 50256, *partial_emoji_ids],
        [64, 99_999, 65],
    ]
    ids_df = create_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -3, 64]]], "ids array<int>"
    )
    decoded = [
        text for (text,) in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted = unhex(lit("61FF62")).cast("string")
    text = bpe.decode(bpe.encode(corrupted, vocabulary), vocabulary)
    assert spark.range(1).select(text).first()[0] == "a\ufffdb"


def test_handles_empty_input_and_preserves_other_columns(spark, vocabulary):
    docs_df = create_df(spark, [("hello", "mine")], "text string, ids string")
    token_columns = bpe.encode("text", vocabulary), token_counts.token_count(
        "text", vocabulary
    )
    assert tuple(docs_df.select("ids", *token_columns).first()) == ("mine", [31373], 1)
    assert create_df(spark, []).select(*token_columns).collect() == []


def test_texts_are_encoded_once_and_not_shuffled(spark, corpus):
    for job in (queries.encoded_documents, queries.document_token_counts):
        plan = get_physical_plan(job(spark, corpus))
        assert plan.count("over_texts") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "spoil",
    [
        lambda spec: spec["model"]["merges"].reverse(),
        lambda spec: spec.update(normalizer={"type": "NFC"}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, spoil):
    spec = json.loads(TOKENIZER_FILE.read_text(encoding="utf-8"))
    spoil(spec)
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        load_vocabulary(tmp_path / "other.json")
