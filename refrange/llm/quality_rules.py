"""Filter low-quality documents using heuristic counts and tokenisation metrics from public vocabularies.

Prose in a given script has a known range of characters per token, few byte-fallback tokens, and high token
entropy. Encoded data, broken encodings, tables, markup and spam fall outside these ranges.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, with_text_results
from refrange.llm.texts import (
    NON_SPACE,
    Words,
    dictionary_encode,
    bounds_to_run_ids,
    reduce_runs,
    run_bounds,
)
from refrange.llm.vocabularies import Vocabulary, load_vocabulary


class QualityBand(NamedTuple):
    """Inclusive thresholds for the tokenisation metrics of prose. Entropy is in bits."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_entropy: float


# Loose thresholds for vocabularies of 32,000 to 50,000 tokens trained mostly on Latin-script text.
# Scripts with less vocabulary coverage need more byte-fallback tokens, which also repeat more and lower the entropy.
SCRIPT_BANDS = {
    "Latin": QualityBand(1.4, 7.0, 0.15, 4.5),
    "Cyrillic": QualityBand(1.2, 7.0, 0.2, 4.5),
    "Greek": QualityBand(0.6, 7.0, 0.4, 3.5),
    "Arabic": QualityBand(0.6, 7.0, 0.4, 3.0),
    "Hebrew": QualityBand(0.6, 7.0, 0.4, 3.0),
    "Devanagari": QualityBand(0.4, 7.0, 0.7, 3.0),
    "Thai": QualityBand(0.4, 7.0, 0.7, 3.0),
    "Hangul": QualityBand(0.35, 4.0, 0.8, 3.0),
    "Hiragana": QualityBand(0.4, 4.0, 0.7, 4.0),
    "Katakana": QualityBand(0.4, 4.0, 0.7, 3.5),
    "Han": QualityBand(0.35, 4.0, 0.85, 4.0),
    "Other": QualityBand(0.2, 7.0, 1.0, 1.5),
}
# Overrides for languages whose many accented letters put them outside the band of their script.
LANGUAGE_BANDS = {
    "vi": QualityBand(0.8, 7.0, 0.4, 4.0),
    "yo": QualityBand(0.7, 7.0, 0.5, 3.5),
    "ig": QualityBand(0.9, 7.0, 0.4, 4.0),
    "az": QualityBand(1.1, 7.0, 0.2, 4.0),
    "kk": QualityBand(0.8, 7.0, 0.5, 4.0),
    "mn": QualityBand(0.9, 7.0, 0.4, 4.0),
}
SYMBOLS = "#*$%&|<>"

_SCRIPTS = list(SCRIPT_BANDS)
_SPACE, _SYMBOL, _REST = range(len(_SCRIPTS), len(_SCRIPTS) + 3)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


def measure_texts(
    documents: DataFrame, vocabulary_paths: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add counts and tokeniser fertility metrics for each text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs at least twice.
    - ``script``: the script with the most letters, or null if there are none. Ties follow ``SCRIPT_BANDS`` order.
    - ``chars_per_token``, ``fallback_share`` (fraction of byte-fallback tokens) and ``token_entropy`` (order-2 Renyi
      entropy, which a few dominant tokens lower at any text length). Each is the worst value across vocabularies.

    All numeric metrics are 0 for a null or empty text.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, object]:
        words = Words(texts, NON_SPACE)
        strings = texts.to_pylist()
        char_counts = np.array([_count_characters(string) for string in strings])
        letter_counts = char_counts[:, : len(_SCRIPTS)]
        word_chars = char_counts.sum(axis=1) - char_counts[:, _SPACE]
        n_tokens, fallback, entropy = zip(
            *(
                _compute_fertility(words, load_vocabulary(path))
                for path in vocabulary_paths
            )
        )
        return {
            "n_words": np.diff(words.bounds),
            "word_chars": word_chars,
            "n_symbols": char_counts[:, _SYMBOL],
            "n_dup_lines": [
                _count_duplicate_lines(words.data[a:b].tobytes())
                for a, b in pairwise(words.text_bounds)
            ],
            "n_repeat_words": _count_repeated_words(words),
            "script": pa.array(_SCRIPTS).take(
                pa.array(letter_counts.argmax(axis=1), mask=~letter_counts.any(axis=1))
            ),
            "chars_per_token": word_chars / np.max(n_tokens, axis=0),
            "fallback_share": np.max(fallback, axis=0),
            "token_entropy": np.min(entropy, axis=0),
        }

    return with_text_results(documents, text_col, compute_metrics, _METRICS_SCHEMA)


def apply_quality_rules(
    documents: DataFrame,
    vocabulary_paths: Sequence[str],
    text_col: str = "text",
    language: str | None = None,
    least_words: int = 50,
    max_repeat_percent: int = 50,
    script_bands: Mapping[str, QualityBand] = SCRIPT_BANDS,
    language_bands: Mapping[str, QualityBand] = LANGUAGE_BANDS,
) -> DataFrame:
    """Add the ``measure_texts`` columns, plus ``base_failed``, ``reasons`` (the failed rules) and ``kept``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. Fertility metrics
    are checked against the band for the ``language`` column, falling back to the script's band if the language is
    null or has no band. A text without letters has no script band, and texts with no band are rejected.
    """
    band = _lookup_band(F.col("script"), script_bands)
    if language:
        band = F.coalesce(
            _lookup_band(column(language).cast("string"), language_bands), band
        )
    limits = QualityBand(*(band[i] for i in range(len(QualityBand._fields))))
    violations = {
        "too_short": F.col("n_words") < least_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > max_repeat_percent * F.col("n_words"),
        "no_band": band.isNull(),
        "chars_per_token": ~F.col("chars_per_token").between(
            limits.least_chars_per_token, limits.most_chars_per_token
        ),
        "fallback_share": F.col("fallback_share") > limits.most_fallback_share,
        "token_entropy": F.col("token_entropy") < limits.least_entropy,
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return (
        measure_texts(documents, vocabulary_paths, text_col)
        .withColumns(
            {
                "base_failed": violations["too_short"] | violations["repetitive"],
                "reasons": reasons,
            }
        )
        .withColumn("kept", F.size("reasons") == 0)
    )


def _lookup_band(key: Column, bands: Mapping[str, QualityBand]) -> Column:
    band = F.lit(None).cast("array<double>")
    for name, limits in bands.items():
        band = F.when(key == name, F.lit(list(map(float, limits)))).otherwise(band)
    return band


def _compute_fertility(
    words: Words, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token count (at least 1), byte-fallback fraction and token entropy of each text."""
    token_ids, bounds = vocabulary.encode_words(words)
    n_tokens = np.maximum(np.diff(bounds), 1)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(vocabulary.is_byte[token_ids]), bounds)
    )
    runs = run_bounds(
        np.sort(bounds_to_run_ids(bounds) * len(vocabulary.is_byte) + token_ids)
    )
    sum_squared_counts = np.maximum(
        reduce_runs(np.diff(runs) ** 2, np.searchsorted(runs, bounds)), 1
    )
    return n_tokens, n_fallbacks / n_tokens, np.log2(n_tokens**2 / sum_squared_counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    distinct_words, word_ids = words.spellings
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    # Prune by bigram first: a trigram can only repeat within a text if its leading bigram does.
    ngram_ids = words.owners[starts] * len(distinct_words) + word_ids[starts]
    for offset in (1, 2):
        _, ngram_ids = dictionary_encode(
            ngram_ids * len(distinct_words) + word_ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeated_word_mask = np.zeros(len(words), np.int64)
    repeated_word_mask[starts] = repeated_word_mask[starts + 1] = repeated_word_mask[
        starts + 2
    ] = 1
    return reduce_runs(repeated_word_mask, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_characters(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(_character_class_table().take(code_points), minlength=_REST + 1)


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: a script (for letters), whitespace, symbol or other."""
    table = np.full(sys.maxunicode + 1, _REST, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = {
        _SCRIPTS.index("Other"): r"\p{L}+",
        **{
            class_id: rf"[\p{{L}}&&\p{{Script={name}}}]+"
            for class_id, name in enumerate(_SCRIPTS)
            if name != "Other"
        },
        _SPACE: r"[\x20\x09-\x0d]",
        _SYMBOL: f"[{regex.escape(SYMBOLS)}]",
    }
    for class_id, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table
