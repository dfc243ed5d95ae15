"""Fold assignment and size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import column, text_column


def in_fold(key_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``n_folds``, is ``fold``. Null keys are in no fold."""
    return (
        F.crc32(column(key_col).cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int,
    key_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``rows_per_class`` documents per class (0 and 1), returning ``turn``, ``label`` and ``text``.

    Rows are selected by ``turn``, a hash of the key, so the sample is independent of row order. Null labels, null keys
    and labels with no matching document are ignored, and labels are deduplicated. A document with both labels appears
    in both classes. If several documents share a key, the lexicographically smallest text is used.
    """
    valid = (
        labels.select(
            column(key_col).alias("key"),
            column(label_col).try_cast("int").alias("label"),
        )
        .dropna()
        .distinct()
    )
    valid = valid.withColumn("turn", F.xxhash64("key"))
    negatives, positives = (
        valid.filter(F.col("label") == value).orderBy("turn").limit(rows_per_class)
        for value in (0, 1)
    )
    texts = documents.select(
        column(key_col).alias("key"), column(text_col).alias("text")
    )
    sampled = texts.join(F.broadcast(negatives.union(positives)), "key")
    return sampled.groupBy("turn", "label").agg(
        F.min(text_column("text")).alias("text")
    )
