"""Pipeline from raw documents to packed training sequences, built on the ``refrange.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The first four only
filter rows and preserve the input schema; all five accept an empty DataFrame. The first stage drops null and empty
texts. Near-duplicate removal keeps or drops all rows that share a ``doc_id`` together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.llm.decontamination import drop_contaminated
from refrange.llm.frames import unwrap_rows, wrap_rows
from refrange.llm.jaccard import JaccardJoin
from refrange.llm.language import fit_language_model, identify_languages
from refrange.llm.packing import split_into_pieces, pack_pieces
from refrange.llm.quality_rules import apply_quality_rules
from refrange.llm.queries import (
    END_OF_DOCUMENT,
    FERTILITY_VOCABULARIES,
    PACKING_VOCABULARY,
    read_table,
)
from refrange.llm.vocabularies import vocabulary_path
from refrange.sources.workspace import materialize

MIN_LANGUAGE_SCORE = 0.65
# Treat the language as unknown if even the best-matching model needs more bits per byte than raw ASCII.
MAX_BITS_PER_BYTE = 7.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop documents it cannot classify confidently.

    If there are no labels to train on, only drop documents that contain no letters.
    """
    if not (model := fit_language_model(docs)).trees:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(wrap_rows(docs, text=F.col("text")), model)
    is_confident = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    return unwrap_rows(identified_df.filter(is_confident))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside the token fertility range for their language or script."""
    vocab_paths = [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    flagged_df = apply_quality_rules(
        wrap_rows(docs, text=F.col("text"), lang=F.col("lang")),
        vocab_paths,
        language="lang",
    )
    return unwrap_rows(flagged_df.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin(docs).without_duplicates()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence.

    ``doc_id`` is the only input column retained.
    """
    pieces_df = split_into_pieces(
        docs.select("doc_id", "text"),
        vocabulary_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
