"""Toxic span detection and document toxicity scoring with a linear-chain conditional random field (CRF).

Each word is tagged toxic or non-toxic. Its features are the word itself, its byte prefixes and suffixes, and the
adjacent words; a transition weight couples consecutive tags. There is no built-in word list: the tagger trains on
labelled spans, which ``fit_tagger_to_documents`` infers when only document-level labels are available.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, text_column, with_text_results
from refrange.llm.learning import chain_marginals, minimise_lbfgs, sigmoid
from refrange.llm.sampling import labelled_sample
from refrange.llm.texts import (
    ALPHANUMERIC,
    Words,
    lengths_to_bounds,
    dictionary_encode,
    reduce_runs,
    run_bounds,
    splitmix64,
    shingle_hashes,
)
from refrange.sources.workspace import materialize

PREFIX_BYTES, SUFFIX_BYTES = (4, 5, 6, 7), (4,)
# Number of feature hashing buckets, which keeps the model size fixed.
NUM_WEIGHTS = 1 << 21
# Minimum precision of a cue word. Inflections get a lower threshold, as one wrong label matters more for rare words.
LEAST_CUE_PRECISION = 0.9
LEAST_INFLECTION_PRECISION = 0.75
# Marginals below this threshold are excluded from the sum, otherwise length alone would make a document toxic.
NOISE_FLOOR = 0.2

_SPANS_SCHEMA = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class Tagger:
    """CRF weights, plus the aggregation weights that map the expected toxic word count to a document score.

    With the default aggregation, a single high-confidence toxic word makes a document of any length toxic.
    """

    weights: np.ndarray
    bias: float
    coupling: float
    aggregation: tuple[float, ...] = (2.0, 2.5, 0.0)


class _WordChain:
    """The lower-cased words of a batch of texts as one sequence, with a non-toxic separator after each text."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
        self.places = np.arange(len(words)) + words.owners
        distinct, self.spelling = dictionary_encode(words.hashes())
        representatives = np.zeros(len(distinct), np.int64)
        representatives[self.spelling] = np.arange(len(words))
        starts = words.starts[representatives]
        ends = words.ends[representatives]
        hashes = [
            distinct.to_numpy(),
            *(
                words.hash_spans(starts, np.minimum(starts + size, ends))
                for size in PREFIX_BYTES
            ),
            *(
                words.hash_spans(np.maximum(ends - size, starts), ends)
                for size in SUFFIX_BYTES
            ),
        ]
        # For each distinct word: its full-word and prefix hashes, and the weight slots of its features.
        self.stems = hashes[: 1 + len(PREFIX_BYTES)]
        slots = (
            splitmix64(hashed + salt) % NUM_WEIGHTS
            for salt, hashed in enumerate([*hashes, hashes[0], hashes[0]])
        )
        *self._own, self._as_previous, self._as_next = (
            indices.astype(np.int64) for indices in slots
        )
        self._links = np.full(len(words) + len(texts), len(distinct))
        self._links[self.places] = self.spelling
        self._breaks = words.bounds[1:] + np.arange(len(texts))

    def __len__(self) -> int:
        return len(self._links)

    def marginals(self, tagger: Tagger) -> tuple[np.ndarray, np.ndarray, float]:
        word_scores = (
            sum(tagger.weights[slots].astype(float) for slots in self._own)
            + tagger.bias
        )
        scores = np.append(word_scores, -np.inf)[self._links]
        scores[1:] += np.append(tagger.weights[self._as_previous], 0.0)[
            self._links[:-1]
        ]
        scores[:-1] += np.append(tagger.weights[self._as_next], 0.0)[self._links[1:]]
        return chain_marginals(scores, tagger.coupling)

    def feature_sums(self, values: np.ndarray, num_slots: int) -> np.ndarray:
        """For each weight slot, sum ``values`` over the positions with a feature in that slot."""

        def sum_by_word(word_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.bincount(word_ids, weights, len(self._as_next) + 1)[:-1]

        word_sums = sum_by_word(self._links, values)
        sums = sum(np.bincount(slots, word_sums, num_slots) for slots in self._own)
        sums = sums + np.bincount(
            self._as_previous, sum_by_word(self._links[:-1], values[1:]), num_slots
        )
        return sums + np.bincount(
            self._as_next, sum_by_word(self._links[1:], values[:-1]), num_slots
        )

    def renumber_slots(self) -> np.ndarray:
        """Reindex the active slots from 0 so training can skip the rest, and return their original indices."""
        active_slots, slots = dictionary_encode(
            np.concatenate([*self._own, self._as_previous, self._as_next])
        )
        *self._own, self._as_previous, self._as_next = np.split(
            slots, len(self._own) + 2
        )
        return active_slots.to_numpy()

    def characters_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the concatenated texts to code-point offsets."""
        return offsets - np.searchsorted(
            np.flatnonzero(self.words.data & 0xC0 == 0x80), offsets
        )

    def spans(self, is_toxic: np.ndarray) -> pa.Array:
        """Return the code-point offsets of each text's runs of toxic words."""
        words = self.words
        toxic_indices = np.flatnonzero(is_toxic)
        run_starts = toxic_indices[np.diff(self.places[toxic_indices], prepend=-2) > 1]
        run_ends = toxic_indices[
            np.diff(self.places[toxic_indices], append=len(self) + 1) > 1
        ]
        offsets = np.stack(
            [
                words.text_bounds[words.owners[run_starts]],
                words.starts[run_starts],
                words.ends[run_ends],
            ]
        )
        text_starts, starts, ends = self.characters_before(offsets)
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(run_starts, words.bounds).astype(np.int32), spans
        )


def fit_tagger_to_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    rows_per_class: int = 5_000,
    bytes_per_class: int = 4 << 20,
) -> Tagger:
    """Fit the CRF and aggregation weights to document-level labels, on a sample within the per-class limits.

    A word is weakly labelled toxic if it or one of its prefixes is a *cue*: it occurs almost only in toxic documents,
    and the association is significant after correcting for multiple testing across words at least as frequent. Words
    that share a prefix with a cue are then retested as a separate group, which finds its rarer inflections.
    Near-duplicate toxic documents count once. Toxic documents with no cue are excluded, because either the label is
    wrong or the toxic span cannot be located.
    """
    sample = labelled_sample(documents, labels, label, rows_per_class, key, text)
    examples = _collect_within_byte_limit(sample, bytes_per_class)
    texts = _get_texts(examples)
    is_toxic = examples["label"].to_numpy() == 1
    cue_counts, word_counts, spans = _build_weak_labels(texts, is_toxic)
    train_mask = ~is_toxic | (cue_counts > 0)
    tagger = _fit_crf(texts.filter(train_mask), spans.filter(train_mask))
    # The CRF was trained on these texts, so cue counts are a better proxy for its predictions on unseen data.
    features = _document_features(cue_counts, word_counts)[train_mask]
    return replace(
        tagger,
        aggregation=_fit_aggregation(
            features, is_toxic[train_mask], np.array(tagger.aggregation)
        ),
    )


def fit_tagger(
    labelled_df: DataFrame,
    text: str = "text",
    spans: str = "spans",
    max_rows: int = 10_000,
    max_bytes: int = 8 << 20,
) -> Tagger:
    """Fit the CRF by L2-regularised maximum likelihood on a sample capped at ``max_rows`` and ``max_bytes``.

    ``spans`` holds the ``start`` and exclusive ``end`` of each toxic span in code points; null means no spans.
    A word is toxic if it starts inside a span. If the sample has no toxic words, the tagger never tags anything.
    """
    df = labelled_df.select(
        text_column(text).alias("text"),
        column(spans).cast(_SPANS_SCHEMA).alias("spans"),
    )
    sample = (
        df.withColumn("turn", F.xxhash64("text", "spans"))
        .orderBy("turn")
        .limit(max_rows)
    )
    examples = _collect_within_byte_limit(
        sample.withColumn("label", F.lit(0)), max_bytes
    )
    return _fit_crf(_get_texts(examples), examples["spans"].combine_chunks())


def score_toxicity(
    documents: DataFrame, tagger: Tagger, text: str = "text"
) -> DataFrame:
    """Add ``score``, ``toxic_share`` (the expected fraction of toxic words) and the toxic ``spans``.

    The score is a logistic function of the log word count and the log expected toxic word count. That count is the sum
    of the marginals above ``NOISE_FLOOR``, falling back to the highest marginal. Spans are runs of words with a
    marginal above 0.5, given as zero-based ``start`` and exclusive ``end`` in code points. A text that is null or has
    no words scores 0 and has no spans.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)
    schema = f"score double, toxic_share double, spans {_SPANS_SCHEMA}"
    return with_text_results(
        documents,
        text,
        lambda texts: _score_texts(texts, broadcast_tagger.value),
        schema,
    )


def _fit_crf(
    texts: pa.Array, spans: pa.Array, steps: int = 25, l2_penalty: float = 0.1
) -> Tagger:
    chain = _WordChain(texts)
    tags = np.zeros(len(chain))
    tags[chain.places] = _inside_spans(chain, spans)
    if not tags.any():
        return Tagger(np.zeros(NUM_WEIGHTS, np.float32), -np.inf, 0.0)

    slots = chain.renumber_slots()
    pa.default_memory_pool().release_unused()

    def count_features(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
        return np.append(
            chain.feature_sums(unary, len(slots)), [unary.sum(), pairwise.sum()]
        )

    observed = count_features(tags, tags[1:] * tags[:-1])
    # Regularise towards a model that predicts the base rate for every word.
    prior = np.append(np.zeros(len(slots)), [np.log(tags.mean()), 0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        unary, pairwise, log_partition = chain.marginals(
            Tagger(params[:-2], *params[-2:])
        )
        delta = params - prior
        loss = log_partition - params @ observed + l2_penalty / 2 * (delta @ delta)
        return loss, count_features(unary, pairwise) - observed + l2_penalty * delta

    fitted_params = minimise_lbfgs(objective, prior, steps)
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    weights[slots] = fitted_params[:-2]
    return Tagger(weights, *fitted_params[-2:].tolist())


def _score_texts(texts: pa.Array, tagger: Tagger) -> dict[str, object]:
    chain = _WordChain(texts)
    marginals = chain.marginals(tagger)[0][chain.places]
    bounds = chain.words.bounds
    toxic_counts = reduce_runs(marginals * (marginals > NOISE_FLOOR), bounds)
    toxic_counts = np.maximum(toxic_counts, reduce_runs(marginals, bounds, np.maximum))
    lengths = np.diff(bounds)
    return {
        "score": sigmoid(
            (_document_features(toxic_counts, lengths) * tagger.aggregation).sum(axis=1)
        )
        * (lengths > 0),
        "toxic_share": reduce_runs(marginals, bounds) / np.maximum(lengths, 1),
        "spans": chain.spans(marginals > 0.5),
    }


def _document_features(toxic_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(word_counts)), np.log(toxic_counts + 0.1), np.log1p(word_counts)]
    )


def _fit_aggregation(
    features: np.ndarray, is_toxic: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularised towards the ``prior`` weights."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits, delta = features @ params, params - prior
        loss = (np.logaddexp(0, logits) - is_toxic * logits).sum() + delta @ delta / 2
        return loss, (sigmoid(logits) - is_toxic) @ features + delta

    return tuple(minimise_lbfgs(objective, prior, steps=50).tolist())


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect rows in ``turn`` order, up to ``max_bytes`` per ``label``. The sample must already be row-limited."""
    sample = materialize(
        sample.withColumn("size", F.octet_length("text")).filter(
            F.col("size") <= max_bytes
        )
    )
    bytes_by_label, cutoffs = Counter(), {}
    for sort_key, label, size in sorted(
        sample.select("turn", "label", "size").collect()
    ):
        bytes_by_label[label] += size
        if bytes_by_label[label] > max_bytes:
            cutoffs.setdefault(label, sort_key)
    for label, sort_key in cutoffs.items():
        sample = sample.filter((F.col("label") != label) | (F.col("turn") < sort_key))
    return sample.toArrow().sort_by([("turn", "ascending"), ("label", "ascending")])


def _get_texts(examples: pa.Table) -> pa.Array:
    return examples["text"].combine_chunks().cast(pa.large_string())


def _inside_spans(chain: _WordChain, spans: pa.Array) -> np.ndarray:
    text_bounds = chain.characters_before(chain.words.text_bounds)
    text_indices = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        text_bounds[text_indices]
        + np.clip(
            field.fill_null(default).to_numpy(), 0, np.diff(text_bounds)[text_indices]
        )
        for field, default in zip(spans.flatten().flatten(), (int(text_bounds[-1]), 0))
    )
    starts, ends = np.sort(starts[starts < ends]), np.sort(ends[starts < ends])
    word_starts = chain.characters_before(chain.words.starts)
    return np.searchsorted(starts, word_starts, "right") > np.searchsorted(
        ends, word_starts, "right"
    )


def _build_weak_labels(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's cue word count, total word count and, for toxic texts, the spans of its cue words."""
    is_included = ~is_toxic
    is_included[is_toxic] = _is_mostly_novel(
        Words(texts.filter(is_toxic), ALPHANUMERIC)
    )
    chain = _WordChain(texts)
    is_cue = _find_cue_words(chain, is_toxic, is_included)[chain.spelling]
    words = chain.words
    return (
        reduce_runs(is_cue.astype(float), words.bounds),
        np.diff(words.bounds),
        chain.spans(is_cue & is_toxic[words.owners]),
    )


def _find_cue_words(
    chain: _WordChain, is_toxic: np.ndarray, is_included: np.ndarray
) -> np.ndarray:
    """Return a mask of the distinct words with a stem that predicts toxicity in the included texts."""
    vocab_size = len(chain.stems[0])
    pairs = np.sort(
        (chain.words.owners * vocab_size + chain.spelling)[
            is_included[chain.words.owners]
        ]
    )
    text_indices, word_ids = np.divmod(
        pairs[run_bounds(pairs)[:-1]], max(vocab_size, 1)
    )
    in_toxic = is_toxic[text_indices]
    if in_toxic.all() or not in_toxic.any():
        return np.zeros(vocab_size, bool)
    base_rate = in_toxic.mean()

    def select_cues(
        stems: np.ndarray, mask: np.ndarray, min_precision: float
    ) -> np.ndarray:
        _, stem_ids = dictionary_encode(stems)
        seen = stem_ids[word_ids[mask[word_ids]]]
        seen_in_toxic = in_toxic[mask[word_ids]]
        totals = np.bincount(seen, minlength=vocab_size)
        hits = np.bincount(seen, seen_in_toxic, vocab_size)
        precision = np.clip(hits / np.maximum(totals, 1), 1e-9, 1 - 1e-9)
        log_ratio = hits * np.log(precision / base_rate) + (totals - hits) * np.log(
            (1 - precision) / (1 - base_rate)
        )
        num_tests = len(totals) - lengths_to_bounds(np.bincount(totals))[totals]
        return (
            mask
            & (
                (precision >= max(min_precision, base_rate))
                & (log_ratio > np.log(num_tests) + 1)
            )[stem_ids]
        )

    word_hashes, *prefixes = chain.stems
    cues = np.any(
        [
            select_cues(stems, np.ones(vocab_size, bool), LEAST_CUE_PRECISION)
            for stems in chain.stems
        ],
        axis=0,
    )
    candidates = (np.isin(prefix, prefix[cues]) & ~cues for prefix in prefixes)
    return cues | np.any(
        [
            select_cues(word_hashes, mask, LEAST_INFLECTION_PRECISION)
            for mask in candidates
        ],
        axis=0,
    )


def _is_mostly_novel(words: Words) -> np.ndarray:
    """Return, for each text, whether most of its distinct three-word shingles appear in no earlier text."""
    text_indices, shingles = shingle_hashes(words, 3)
    num_texts = len(words.bounds) - 1
    _, first_seen, shingle_ids = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    pairs = np.sort(shingle_ids * num_texts + text_indices)
    distinct_counts = np.bincount(
        pairs[run_bounds(pairs)[:-1]] % max(num_texts, 1), minlength=num_texts
    )
    return (
        2 * np.bincount(text_indices[first_seen], minlength=num_texts) > distinct_counts
    )
