"""The quality rules against brute force, and the quality classifier on held-out documents."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from refrange.llm.learning import Network, sigmoid
from refrange.llm.quality_model import (
    fit_quality_model,
    learn_word_vectors,
    pool_word_vectors,
    score_quality,
)
from refrange.llm.quality_rules import QualityBand, apply_quality_rules, measure_texts
from refrange.llm.queries import FERTILITY_VOCABULARIES
from refrange.llm.sampling import labelled_sample
from refrange.llm.texts import NON_SPACE, Words, splitmix64
from refrange.llm.vocabularies import load_vocabulary, vocabulary_path
from tests.llm.corpora import (
    ENGLISH_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    to_string_array,
    table,
)
from tests.support import values

RUSSIAN_TEXT = (
    "Летучие мыши покидают убежища вскоре после заката и летят вдоль рек, опушек и живых изгородей к местам охоты. "
    "Прибор, поставленный у такого пути, записывает каждый сигнал, и по записям за ночь можно узнать, какие виды "
    "пролетали мимо и как часто. Число пролётов зависит от погоды и времени года, поэтому сравнивают похожие ночи."
)


def compute_metrics_naive(text, tokenizer):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    token_counts = Counter(
        token_id for word in words for token_id in tokenizer.encode(word)
    )
    n_chars = sum(map(len, words))
    n_tokens = token_counts.total()
    counts = (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )
    if not n_tokens:
        return *counts, n_chars, 0, 0
    fallback_share = (
        sum(n for token_id, n in token_counts.items() if tokenizer.is_byte(token_id))
        / n_tokens
    )
    return (
        *counts,
        n_chars / n_tokens,
        fallback_share,
        -math.log2(sum((n / n_tokens) ** 2 for n in token_counts.values())),
    )


def test_metrics_match_naive_implementation(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        ENGLISH_TEXT,
        *("".join(rng.choices("aaA#  \n\n\rሀ", k=size)) for size in range(0, 400, 7)),
    ]
    metrics_df = measure_texts(documents(spark, texts), [path]).drop("text", "script")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [
        pytest.approx(compute_metrics_naive(text or "", tokenizer)) for text in texts
    ]
    assert collect_by_doc_id(metrics_df, *metrics_df.columns[1:]) == expected


def test_long_word_tokens_match_reference_tokenizer():
    rng = random.Random(4)
    words = [
        "".join(rng.choices(alphabet, k=10_000))
        for alphabet in ("etaoinsh", "the's12,é")
    ]
    ids, _ = load_vocabulary(vocabulary_path("byte_bpe_50k.tiktoken")).encode_words(
        Words(to_string_array(words), NON_SPACE)
    )
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert (
        ids.tolist()
        == reference_tokenizer.encode(
            " " + " ".join(words), add_special_tokens=False
        ).ids
    )


def test_rules_keep_prose_and_report_rejection_reasons(spark):
    # The encoded data, corrupted encoding and table cases are all synthetic.
    rng = random.Random(2)
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(60)
    )
    cases = [
        (ENGLISH_TEXT, None, []),
        (RUSSIAN_TEXT, "ru", []),
        (ENGLISH_TEXT, "terse", ["chars_per_token"]),
        (base64_text, "en", ["chars_per_token"]),
        (ENGLISH_TEXT.replace("s", "s"), "en", ["fallback_share", "token_entropy"]),
        (ENGLISH_TEXT.replace(" ", " | "), "en", ["token_entropy"]),
        (f"{ENGLISH_TEXT} {ENGLISH_TEXT}", "en", ["repetitive"]),
        ("xy" * 1_000_000, "en", ["too_short", "token_entropy"]),
        (None, None, ["too_short", "no_band"]),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, lang string",
        [(i, *case[:2]) for i, case in enumerate(cases)],
    )
    paths = [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    result_df = apply_quality_rules(
        docs_df,
        paths,
        language="lang",
        language_bands={"terse": QualityBand(1, 2, 1, 0)},
    )
    assert collect_by_doc_id(result_df, "reasons", "kept") == [
        (reasons, not reasons) for *_, reasons in cases
    ]
    assert collect_by_doc_id(result_df, "script")[:2] == ["Latin", "Cyrillic"]


def hashed_plainly(text):
    """Hash each word or run of punctuation independently."""
    words = re.findall(
        "[0-9A-Za-z\x80-\U0010ffff]+|[^ \t-\r0-9A-Za-z\x80-\U0010ffff]+", text or ""
    )
    return Words(to_string_array(words), NON_SPACE).hashes()


def test_word_vectors_match_naive_random_indexing(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], ENGLISH_TEXT, RUSSIAN_TEXT, ENGLISH_TEXT]
    sums = np.zeros((256, 8))
    for hashes in map(hashed_plainly, texts):
        for position, seed in enumerate(splitmix64(hashes).tolist()):
            index_vector = np.zeros(8)
            for bits in (seed & 0xFFFF, seed >> 16 & 0xFFFF):
                index_vector[bits // 2 % 8] += 1 if bits % 2 else -1
            for neighbour in {
                position - 2,
                position - 1,
                position + 1,
                position + 2,
            } & set(range(len(hashes))):
                sums[hashes[neighbour] % 256] += np.roll(
                    index_vector, position - neighbour
                )
    nonzero = sums.any(axis=1)
    sums[nonzero] /= np.linalg.norm(sums[nonzero], axis=1, keepdims=True)
    sums[nonzero] -= sums[nonzero].mean(axis=0)
    sums[nonzero] /= np.linalg.norm(sums[nonzero], axis=1, keepdims=True)
    assert learn_word_vectors(
        documents(spark, texts), buckets=256, dimensions=8
    ) == pytest.approx(sums, abs=1e-6)


def test_pooling_matches_naive_implementation_for_any_text_length():
    vectors = np.random.default_rng(2).normal(size=(64, 3))
    texts = [*EDGE_CASE_TEXTS[1:-1], ENGLISH_TEXT * 150, RUSSIAN_TEXT]
    for text, pooled in zip(
        texts, pool_word_vectors(to_string_array(texts), vectors), strict=True
    ):
        word_vectors = [vectors[word_hash % 64] for word_hash in hashed_plainly(text)]
        products = [
            first * second for first, second in zip(word_vectors, word_vectors[1:])
        ]
        mean, mean_product = (
            sum(rows, np.zeros(3)) / max(len(word_vectors), 1)
            for rows in (word_vectors, products)
        )
        assert pooled == pytest.approx(
            [*mean, *mean_product, math.log(1 + len(word_vectors))]
        )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, 9)
    network = Network(
        np.zeros(3), np.ones(3), [rng.normal(size=shape) for shape in ((3, 4), 4, 4, 1)]
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(inputs))).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(inputs, labels, np.ones(9), decay=0)
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=weight.shape)
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_probabilities_are_calibrated_on_noisy_labels():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(6000, 2))
    true_probs = sigmoid(2 * inputs[:, 0] * inputs[:, 1])
    labels = (rng.random(6000) < true_probs).astype(int)
    sample_weights = np.ones(6000)
    network = Network.fit(inputs, labels, sample_weights, hidden=16)
    network.weights[2] *= 3
    network.weights[3] *= 3
    network.calibrate(inputs, labels, sample_weights)
    assert network.temperature == pytest.approx(3, rel=0.2)
    assert np.abs(network.probabilities(inputs) - true_probs).mean() < 0.04


def test_model_detects_low_quality_held_out_documents(spark):
    rng = random.Random(3)
    formatters = [
        " ".join,
        " ".join,
        "!! ".join,
        lambda words: " ".join(sorted(words[:6] * 12)),
    ]
    texts = [
        formatters[doc_id % 4](generate_words(rng, rng.randint(40, 120)))
        for doc_id in range(400)
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    labels_df = table(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(300)],
    )
    model = fit_quality_model(docs_df, labels_df)
    scores = collect_by_doc_id(score_quality(docs_df, model), "score")
    assert (
        sum((scores[doc_id] > 0.5) == (doc_id % 4 < 2) for doc_id in range(300, 400))
        >= 97
    )
    assert scores[400:403] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert np.array_equal(
        model.word_vectors, learn_word_vectors(docs_df.repartition(5))
    )


def test_sample_is_capped_per_class_and_ignores_invalid_labels(spark):
    label_rows = [
        *[(doc_id, int(doc_id < 3)) for doc_id in range(50)] * 2,
        (None, 1),
        (60, None),
        (404, 1),
    ]
    labels_df = table(spark, "doc_id long, quality int", label_rows)
    sample_df = labelled_sample(
        documents(spark, ["text"] * 70), labels_df, "quality", 10, "doc_id", "text"
    )
    assert values(sample_df, "label") == [0] * 10 + [1] * 3
