"""Test PPM language identification against a naive byte-by-byte coder and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrange.llm.language import (
    ContextTree,
    LanguageModel,
    extract_byte_ngrams,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    to_string_array,
    table,
)


def iter_byte_contexts(text, order):
    data = bytes(order) + text.encode()
    for i in range(order, len(data)):
        yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]


def compute_code_length_naive(train_texts, text, order):
    context_counts = defaultdict(Counter)
    for example in train_texts:
        for contexts, byte in iter_byte_contexts(example, order):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0
    for contexts, byte in iter_byte_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1), min_size=1),
    st.lists(st.text("abcé\x00")),
    st.integers(0, 6),
)
def test_code_lengths_match_naive_coder_and_probabilities_sum_to_one(
    train_texts, texts, order
):
    tree = ContextTree(
        *np.unique(
            extract_byte_ngrams(to_string_array(train_texts), order)[0],
            return_counts=True,
        ),
        order
    )
    bits = LanguageModel(order, {"only": tree}).code_lengths(to_string_array(texts))[
        :, 0
    ]
    assert bits.tolist() == pytest.approx(
        [compute_code_length_naive(train_texts, text, order) for text in texts]
    )
    ab_continuations = int.from_bytes(b"ab\0", "big") + np.arange(256)
    assert np.exp2(-tree.code_lengths(ab_continuations)).sum() == pytest.approx(1)


@pytest.mark.parametrize("most_bytes", [8 << 20, 1500])
def test_identifies_language_of_held_out_texts(spark, most_bytes):
    rng = random.Random(1)
    languages = ["aa", "bb"] * 20
    examples = [
        *[(" ".join(generate_words(rng, 50, lang)), lang) for lang in languages],
        ("unnamed", None),
        (None, "cc"),
    ]
    model = fit_language_model(
        table(spark, "text string, lang string", examples),
        bytes_per_language=most_bytes,
    )
    assert list(model.trees) == ["aa", "bb"]
    for lang, tree in model.trees.items():
        n_bytes = sum(len(text.encode()) for text, label in examples if label == lang)
        assert tree.levels[-1].counts.sum() in (
            [n_bytes] if n_bytes <= most_bytes else range(500, most_bytes + 1)
        )
    mixed_language_text = " ".join(
        generate_words(rng, 3000, "aa") + generate_words(rng, 9000, "bb")
    )
    texts = [
        *(" ".join(generate_words(rng, 5, lang)) for lang in languages),
        mixed_language_text,
    ]
    assert collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred"
    ) == [*languages, "bb"]


def test_adding_languages_does_not_change_existing_context_tree(spark):
    rng = random.Random(2)
    rows = [(" ".join(generate_words(rng, 50)), "aa") for _ in range(40)]
    corpora = (
        table(
            spark, "text string, lang string", rows + [("x", str(i)) for i in range(n)]
        )
        for n in (0, 96)
    )
    expected, actual = (
        fit_language_model(df, bytes_per_language=5000).trees["aa"].levels[-1]
        for df in corpora
    )
    assert all(map(np.array_equal, expected, actual))


def test_ties_resolve_to_first_language_and_texts_without_letters_are_undetermined(
    spark,
):
    model = fit_language_model(
        table(
            spark, "text string, lang string", [("same", "second"), ("same", "first")]
        )
    )
    actual = collect_by_doc_id(
        identify_languages(documents(spark, EDGE_CASE_TEXTS), model),
        "lang_pred",
        "score",
    )
    assert actual == [
        ("first", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)
        for text in EDGE_CASE_TEXTS
    ]
