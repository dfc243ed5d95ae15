"""Test the tagger's marginals against brute force and its spans on held-out texts. The insults are made-up words."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refrange.llm.learning import chain_marginals
from refrange.llm.queries import read_table, toxicity_scores
from refrange.llm.toxicity import fit_tagger, fit_tagger_to_documents, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
)

INSULTS = ("blorvag", "snurfle", "gribblewick")


@settings(deadline=None, database=None)
@given(
    st.lists(st.one_of(st.floats(-9, 9), st.just(-math.inf)), max_size=10),
    st.floats(-4, 4),
)
def test_forward_backward_matches_brute_force(scores, coupling):
    tag_sequences = list(product([0, 1], repeat=len(scores)))
    pair_indicators = [[a * b for a, b in pairwise(tags)] for tags in tag_sequences]
    unary_scores = [
        sum(score for score, tag in zip(scores, tags) if tag) for tags in tag_sequences
    ]
    weights = np.exp(
        np.array(unary_scores) + coupling * np.sum(pair_indicators, axis=1)
    )
    *marginals, log_partition = chain_marginals(np.array(scores), coupling)
    assert log_partition == pytest.approx(math.log(weights.sum()))
    for actual, indicators in zip(marginals, (tag_sequences, pair_indicators)):
        assert actual == pytest.approx(
            weights @ np.array(indicators) / weights.sum(), abs=1e-9
        )


def test_learns_toxic_spans_from_document_level_labels(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        words = generate_words(rng, 60) + rng.choices(INSULTS, k=2 * (doc_id % 5 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    # Duplicates of a toxic text must not cause its benign words to be tagged as toxic.
    train_texts = [*texts[:300], *[f"{texts[0]} bystander"] * 40]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)
    ]
    tagger = fit_tagger_to_documents(
        documents(spark, train_texts),
        table(spark, "doc_id long, toxic int", label_rows),
    )

    long_clean_text = " ".join(generate_words(rng, 50_000))
    test_texts = [
        *texts[300:],
        *EDGE_CASE_TEXTS,
        "kami bystander",
        long_clean_text,
        f"İ😀 {long_clean_text}, SNURFLE! ka blorvag",
    ]
    scores, spans = zip(
        *collect_by_doc_id(
            score_toxicity(documents(spark, test_texts), tagger), "score", "spans"
        )
    )
    assert [score >= 0.7 for score in scores] == [
        any(word in (text or "") for word in INSULTS) for text in test_texts
    ]
    assert [test_texts[-1][span.start : span.end] for span in spans[-1]] == [
        "SNURFLE",
        "blorvag",
    ]
    assert scores[100:103] == (0, 0, 0)


def test_learns_rare_toxic_inflection_with_benign_stem(spark):
    rng = random.Random(3)
    injected_words = [
        *[["snurflebang"] * 3] * 60,
        *[["snurflebit"] * 3] * 3,
        *[["snurfleb"]] * 150,
    ]
    texts = [
        " ".join(rng.sample(generate_words(rng, 60) + words, 60 + len(words)))
        for words in injected_words
    ]
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < 63)) for doc_id in range(len(texts))],
    )
    tagger = fit_tagger_to_documents(documents(spark, texts), labels_df)
    test_df = documents(
        spark, [f"ka {word} mi to {word} ru" for word in ("snurflebit", "snurfleb")]
    )
    assert [
        score >= 0.7
        for score in collect_by_doc_id(score_toxicity(test_df, tagger), "score")
    ] == [True, False]


def test_held_out_recall_and_precision_are_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    test_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    true_positives, n_toxic, n_flagged = test_df.selectExpr(
        "sum(predicted * toxic)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert true_positives >= 0.9 * n_toxic > 0 and true_positives >= 0.9 * n_flagged


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rng = random.Random(2)
    examples = [(None, None), ("ka mi", [(None, 2), (9, 99)])]
    for _ in range(150):
        prefix, suffix = (" ".join(generate_words(rng, 8)) for _ in range(2))
        examples.append(
            (f"{prefix} wet sock {suffix}", [(len(prefix) + 1, len(prefix) + 9)])
        )
        examples.append((f"sock {prefix} wet {suffix}", []))
    tagger = fit_tagger(
        spark.createDataFrame(
            examples, "text string, spans array<struct<start long, end long>>"
        )
    )
    scored_df = score_toxicity(
        documents(spark, ["é ka wet  sock mi", "ka sock mi wet", "sock ka"]), tagger
    )
    assert collect_by_doc_id(scored_df, "spans") == [[(5, 14)], [], []]
    assert tagger.coupling > 0
