import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.llm.bpe import Vocabulary, decode_tokens, encode_texts

TEXT_FRAGMENTS = [
    "'s",
    "'ll",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "a",
    "aa",
    "0",
    "é",
    "=",
]
TEXT_FRAGMENTS += ["the", "😀", "<|endoftext|>", "<|endoftext", "灯"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def ids_by(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(
    vocabulary, tokenizer, texts
):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == ids_by(tokenizer, texts)
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encodes_edge_case_rows_without_truncation(frame, vocabulary, tokenizer):
    long_word = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    texts = [None, "", "a" * 100_001, long_word, "so long " * 700_000, "twice", "twice"]
    docs = frame(
        "text string, token_ids string, decoded int", [(text, "x", 1) for text in texts]
    )
    columns = (
        decode_tokens(encode_texts(docs, vocabulary), vocabulary).toArrow().to_pydict()
    )
    assert list(columns) == docs.columns
    assert columns["token_ids"] == ids_by(tokenizer, texts)
    assert columns["decoded"] == [text or "" for text in texts]
    assert encode_texts(docs.limit(0), vocabulary).isEmpty()


def test_decode_matches_reference_tokenizer_on_invalid_token_ids(
    frame, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("灯").ids[:1]
    token_id_lists = [None, [], [None, -1, 60_000, 64], partial_char_ids, [50_256]]
    rows = decode_tokens(
        frame("token_ids array<int>", zip(token_id_lists)), vocabulary
    ).collect()
    expected = ["", "", "a", tokenizer.decode(partial_char_ids), "<|endoftext|>"]
    assert [row.decoded for row in rows] == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
