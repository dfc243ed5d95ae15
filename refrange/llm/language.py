"""Language identification using prediction by partial matching (PPM): pick the language that compresses a text best.

Each language has a tree of byte contexts. A byte is encoded in its longest known context. If it is unseen in that
context, the model encodes an escape and backs off to the next shorter context, excluding the bytes seen in the longer
one. The escape count is the number of distinct bytes in the context (Moffat's method C). Scoring never updates counts.

A *gram* is a byte n-gram packed into one integer, with its last byte in the least significant position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, prepare_workers, text_column, with_text_results
from refrange.llm.texts import (
    iter_chunks,
    dictionary_encode,
    reduce_runs,
    run_bounds,
    utf8_buffers,
)
from refrange.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000


class _ContextLevel(NamedTuple):
    """Counts for contexts of one length. ``ruled_out`` is the count each excludes from its parent on backoff."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """One language's PPM contexts of 0 to ``order`` bytes, built from the highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                grams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            bounds = run_bounds(suffixes >> 8)
            parent_counts = np.zeros(len(suffixes))
            if depth:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, suffixes & _low_bytes_mask(depth))
                ]
            contexts = suffixes[bounds[:-1]] >> 8
            totals = reduce_runs(suffix_counts, bounds)
            self.levels.append(
                _ContextLevel(
                    suffixes,
                    suffix_counts,
                    contexts,
                    totals,
                    np.diff(bounds),
                    reduce_runs(parent_counts, bounds),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte. Bytes unseen in all contexts are equally likely."""
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & _low_bytes_mask(depth + 1)
            context_idx, context_found = _search_sorted(level.contexts, suffixes >> 8)
            gram_idx, gram_found = _search_sorted(level.grams, suffixes)
            weight = np.where(
                gram_found, level.counts[gram_idx], level.escapes[context_idx]
            )
            total_weight = (
                level.totals[context_idx] - excluded_counts + level.escapes[context_idx]
            )
            bits[pending[context_found]] += np.log2(
                total_weight[context_found] / weight[context_found]
            )
            excluded_counts = (level.ruled_out[context_idx] * context_found)[
                ~gram_found
            ]
            pending = pending[~gram_found]
        bits[pending] += np.log2(256 - len(self.levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        grams, offsets = extract_byte_ngrams(texts, self.order)
        unique_grams, indices = dictionary_encode(grams)
        costs = (
            tree.code_lengths(unique_grams.to_numpy()) for tree in self.trees.values()
        )
        return np.column_stack([reduce_runs(cost[indices], offsets) for cost in costs])


def fit_language_model(
    documents: DataFrame,
    language: str = "lang",
    text: str = "text",
    order: int = 3,
    bytes_per_language: int = 8 << 20,
) -> LanguageModel:
    """Fit a PPM model with contexts of up to ``order`` bytes on documents with a language label and non-empty text.

    A language that exceeds ``bytes_per_language`` is trained on a sample of whole documents within that limit. The
    sample is independent of row order and of the other languages. N-gram counts are not pruned.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must lie between 0 and 6.")

    def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["language"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["language"], lang))
                ):
                    grams, counts = pc.value_counts(
                        extract_byte_ngrams(texts, order)[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    prepare_workers(documents.sparkSession)
    labelled = documents.select(
        column(language).cast("string").alias("language"),
        text_column(text).alias("text"),
    )
    counts = (
        _sample_within_byte_limit(
            labelled.filter("language IS NOT NULL"), bytes_per_language
        )
        .mapInArrow(count_grams, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts_by_language = {
        lang: counts.filter(pc.field("language") == lang)
        for lang in counts["language"].unique().to_pylist()
    }
    trees = {
        lang: ContextTree(table["gram"].to_numpy(), table["count"].to_numpy(), order)
        for lang, table in counts_by_language.items()
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` (posterior under a uniform prior) and ``bits_per_byte``.

    Ties are broken alphabetically. A text that is null or contains no letters is labelled ``und``, with score 0 and
    null ``bits_per_byte``. The same applies to every text if the model has no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict[str, object]:
        languages = list(broadcast_model.value.trees)
        bits = (
            broadcast_model.value.code_lengths(texts)
            if languages
            else np.zeros((len(texts), 1))
        )
        is_classifiable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        min_bits = bits.min(axis=1)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(is_classifiable, bits.argmin(axis=1), len(languages))
            ),
            "score": is_classifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(np.diff(utf8_buffers(texts)[1]), 1),
                mask=~is_classifiable,
            ),
        }

    return with_text_results(
        documents,
        text,
        predict_batch,
        "lang_pred string, score double, bits_per_byte double",
    )


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the text offsets. Each text is left-padded with zero bytes."""
    data, offsets = utf8_buffers(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    grams = np.ndarray(len(data), ">i8", padded, strides=(1,)) & _low_bytes_mask(
        order + 1
    )
    for position in range(order):
        indices = offsets[:-1] + position
        grams[indices[indices < offsets[1:]]] &= _low_bytes_mask(position + 1)
    return grams, offsets


def _sample_within_byte_limit(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Hash texts into about 500 buckets of increasing size and greedily select up to ``max_bytes`` per language."""
    bucket = F.floor(8 * F.log2(F.shiftrightunsigned(F.xxhash64("text"), 1) + 1.0))
    bucketed = labelled.filter(F.octet_length("text").between(1, max_bytes)).withColumn(
        "lot", bucket
    )
    bucket_sizes = materialize(
        bucketed.groupBy("language", "lot").agg(
            F.sum(F.octet_length("text")).alias("size")
        )
    )
    if bucket_sizes.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} labels, which cannot all be languages."
        )
    sorted_buckets = bucket_sizes.toArrow().sort_by("lot")
    bytes_used = Counter()
    keep_mask = []
    for lang, size in zip(
        sorted_buckets["language"].to_pylist(), sorted_buckets["size"].to_pylist()
    ):
        keep_mask.append(bytes_used[lang] + size <= max_bytes)
        bytes_used[lang] += size * keep_mask[-1]
    selected_buckets = labelled.sparkSession.createDataFrame(
        sorted_buckets.filter(pa.array(keep_mask, pa.bool_())), bucket_sizes.schema
    )
    return bucketed.join(
        F.broadcast(selected_buckets), ["language", "lot"], "left_semi"
    ).select("language", "text")


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
