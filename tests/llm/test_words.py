"""Test that word hashes are equal if and only if the words are equal."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm.words import (
    get_chunk_slices,
    tokenize_alphanumeric,
    tokenize_on_whitespace,
    tokenize_with_punctuation,
)

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0😀.! \t\n ", max_size=40) | st.text("ab", max_size=30),
    max_size=8,
)


def assert_hashes_match_items(hashed, expected: list[list]) -> None:
    assert hashed.counts.tolist() == [len(items) for items in expected]
    items = [item for doc_items in expected for item in doc_items]
    assert (
        len(set(zip(hashed.hashes.tolist(), items)))
        == len(set(items))
        == len(set(hashed.hashes.tolist()))
    )


@given(TEXTS, st.integers(1, 5))
@settings(database=None, deadline=None)
def test_whitespace_token_shingles_match_reference(texts, size):
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        [
            tuple(doc_words[i : i + size])
            for i in range(max(len(doc_words) - size + 1, bool(doc_words)))
        ]
        for doc_words in words
    ]
    hashed = tokenize_on_whitespace(pa.array(texts, pa.string())).hashed()
    assert_hashes_match_items(hashed.ngrams(size, whole_if_short=True), shingles)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_alphanumeric_tokenizer_ignores_case_and_punctuation(texts):
    words = [re.findall("[abé😀]+", (text or "").lower()) for text in texts]
    spans = tokenize_alphanumeric(pa.array(texts, pa.string()))
    assert_hashes_match_items(spans.hashed(), words)
    assert_hashes_match_items(
        spans.hashed(first_bytes=4),
        [[word.encode()[:4] for word in doc_words] for doc_words in words],
    )


def test_punctuation_is_tokenized_separately():
    hashed = tokenize_with_punctuation(pa.array(["Buy!! buy !!", "“Buy”"])).hashed()
    assert_hashes_match_items(hashed, [["Buy", "!!", "buy", "!!"], ["“", "Buy", "”"]])


def test_chunk_slices_cover_each_row_exactly_once():
    texts = pa.array(["x" * 500, None, "x" * 5000, "", "x" * 700, "x" * 700])
    chunks = get_chunk_slices(texts, 1000)
    assert len(chunks) > 2 and [
        row for chunk in chunks for row in range(6)[chunk]
    ] == list(range(6))
