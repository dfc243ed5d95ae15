"""Test the flat-array text utilities against pure Python implementations."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from refrange.llm.texts import (
    NON_SPACE,
    WORDS_AND_MARKS,
    Words,
    iter_chunks,
    shingle_hashes,
)
from tests.llm.corpora import to_string_array

TEXTS = st.lists(st.text("aab \n.,é\x00", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_match_iff_words_are_equal(texts):
    words = Words(to_string_array(["skipped", *texts]).slice(1), WORDS_AND_MARKS)
    expected = [
        (i, word)
        for i, text in enumerate(texts)
        for word in re.findall("[abé]+|[.,\x00]+", text)
    ]
    distinct_words, indices = words.spellings
    assert list(zip(words.owners, distinct_words.take(indices).to_pylist())) == expected
    assert (
        len(set(zip(indices, words.hashes())))
        == len(set(words.hashes()))
        == len(distinct_words)
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_shingles_are_equal(texts):
    tokenized = [text.split() for text in texts]
    shingles = [
        tuple(words[i : i + 3])
        for words in tokenized
        if words
        for i in range(max(len(words) - 2, 1))
    ]
    _, hashes = shingle_hashes(Words(to_string_array(texts), NON_SPACE), 3)
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_chunking_never_splits_a_text(texts):
    chunks = [chunk.to_pylist() for chunk in iter_chunks(to_string_array(texts), 20)]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= 20 for chunk in chunks
    )
