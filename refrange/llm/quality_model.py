"""Score document quality with pooled random-indexing word vectors and a small calibrated neural network.

Random indexing (Kanerva, 2000; Sahlgren, 2005) assigns each word a sparse random *index vector* and represents a
word as the sum of its neighbours' index vectors across the corpus. This takes a single unsupervised pass of integer
sums over all documents. Runs of punctuation count as words, and case is preserved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, prepare_workers, text_column, with_text_results
from refrange.llm.learning import Network
from refrange.llm.sampling import labelled_sample
from refrange.llm.texts import WORDS_AND_MARKS, Words, iter_chunks, splitmix64

_NONZEROS = 2
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def learn_word_vectors(
    documents: DataFrame,
    text: str = "text",
    buckets: int = 1 << 16,
    dimensions: int = 32,
    window: int = 2,
) -> np.ndarray:
    """Learn a unit vector for each word hash bucket. A bucket whose words have no neighbours gets a zero vector.

    Each neighbour up to ``window`` words away contributes its index vector, rotated by its distance to encode word
    order. The result has a fixed size of ``buckets`` rows and does not depend on how the documents are partitioned.
    """
    dimension_cols = [f"dimension_{i}" for i in range(dimensions)]

    def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((buckets, dimensions), np.int64)
        for batch in batches:
            for texts in iter_chunks(batch.column(0)):
                _add_contexts(sums, Words(texts, WORDS_AND_MARKS), window)
        nonzero = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero, *sums[nonzero].T], names=["bucket", *dimension_cols]
        )

    prepare_workers(documents.sparkSession)
    schema = ", ".join(f"{name} long" for name in ["bucket", *dimension_cols])
    partial_sums = documents.select(text_column(text)).mapInArrow(sum_contexts, schema)
    totals = partial_sums.groupBy("bucket").sum(*dimension_cols).toArrow()
    vectors = np.zeros((buckets, dimensions))
    vectors[totals["bucket"].to_numpy()] = _l2_normalise(
        np.column_stack([col.to_numpy() for col in totals.columns[1:]])
    )
    nonzero = vectors.any(axis=1)
    # Mean-centre the vectors: the most frequent words occur in every context and do not help distinguish words.
    vectors[nonzero] = _l2_normalise(
        vectors[nonzero] - vectors.sum(axis=0) / max(nonzero.sum(), 1)
    )
    return vectors.astype(np.float32)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 10_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Learn word vectors from all documents, then train the network on at most ``rows_per_class`` rows per label.

    Only the sample's pooled vectors (see ``labelled_sample``) are collected. Samples are reweighted to the class
    distribution of all labels, so the probabilities are calibrated to it. Without labels, every score is 0.5.
    """
    vectors = learn_word_vectors(documents, text)
    vectors_bc = documents.sparkSession.sparkContext.broadcast(vectors)
    sample = labelled_sample(documents, labels, label, rows_per_class, key, text)
    pooled = with_text_results(
        sample,
        "text",
        lambda texts: {"pooled": list(pool_word_vectors(texts, vectors_bc.value))},
        "pooled array<double>",
    )
    examples = (
        pooled.drop("text")
        .toArrow()
        .sort_by([("turn", "ascending"), ("label", "ascending")])
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _pooled_width(vectors))
    )
    targets = examples["label"].to_numpy()
    class_counts = np.array(
        labels.agg(
            *(F.count_if(column(label).try_cast("int") == value) for value in (0, 1))
        ).first()
    )
    sample_weights = class_counts[targets] / np.bincount(targets)[targets]
    return QualityModel(
        vectors, Network.fit(features, targets, sample_weights, hidden_size)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the text. Null texts and texts without words score 0."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        pooled = pool_word_vectors(texts, model_bc.value.word_vectors)
        return {
            "score": model_bc.value.network.probabilities(pooled) * pooled.any(axis=1)
        }

    return with_text_results(documents, text, score_batch, "score double")


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, mean element-wise product of adjacent word vectors, and log word count."""
    words = Words(texts, WORDS_AND_MARKS)
    buckets = (words.hashes() % len(vectors)).astype(np.int64)
    sums, products = (np.zeros((len(texts), vectors.shape[1])) for _ in range(2))
    for text_index, (text_start, text_end) in enumerate(
        pairwise(words.bounds.tolist())
    ):
        for start in range(text_start, text_end, _WORDS_PER_BATCH):
            batch_with_overlap = vectors.take(
                buckets[start : min(start + _WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            sums[text_index] += np.einsum(
                "wd->d", batch_with_overlap[:_WORDS_PER_BATCH]
            )
            products[text_index] += np.einsum(
                "wd,wd->d", batch_with_overlap[1:], batch_with_overlap[:-1]
            )
    counts = np.diff(words.bounds)[:, None]
    return np.hstack(
        [
            sums / np.maximum(counts, 1),
            products / np.maximum(counts, 1),
            np.log1p(counts),
        ]
    )


def _pooled_width(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + 1


def _add_contexts(sums: np.ndarray, words: Words, window: int) -> None:
    buckets, dimensions = sums.shape
    hashes = words.hashes()
    flat_sums = sums.reshape(-1)
    row_offsets = (hashes % buckets).astype(np.int64) * dimensions
    same_text_masks = {
        distance: words.owners[distance:] == words.owners[:-distance]
        for distance in range(1, window + 1)
    }
    # Each 16-bit slice of a second hash gives the position and sign of one non-zero entry in the word's index vector.
    for bits in splitmix64(hashes).view(np.uint16).reshape(-1, 4).T[:_NONZEROS]:
        positions = (bits >> 1) % dimensions
        signs = (bits & 1).astype(np.int64) * 2 - 1
        for distance, same_text in same_text_masks.items():
            following = (positions[distance:] + distance) % dimensions
            preceding = (positions[:-distance] + (dimensions - distance)) % dimensions
            np.add.at(
                flat_sums,
                row_offsets[:-distance] + following,
                signs[distance:] * same_text,
            )
            np.add.at(
                flat_sums,
                row_offsets[distance:] + preceding,
                signs[:-distance] * same_text,
            )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
