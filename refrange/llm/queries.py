"""Queries that run each operator on full tables with production settings and return a compact per-row report.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). The ``.sql`` files in this package are
DuckDB equivalents of the parts of each report that plain SQL can express.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrange.llm.archives import archive_pages, base32_digest, read_pages
from refrange.llm.concatenation import concatenate_and_split
from refrange.llm.decontamination import find_contamination
from refrange.llm.fill_in_middle import fill_in_middle, restore_text
from refrange.llm.frames import text_column
from refrange.llm.jaccard import JaccardJoin
from refrange.llm.language import fit_language_model, identify_languages
from refrange.llm.license_rules import RULES
from refrange.llm.licenses import scan_licenses
from refrange.llm.packing import split_into_pieces, pack_pieces
from refrange.llm.quality_model import fit_quality_model, score_quality
from refrange.llm.quality_rules import apply_quality_rules
from refrange.llm.sampling import in_fold
from refrange.llm.sharding import assign_shards
from refrange.llm.toxicity import fit_tagger_to_documents, score_toxicity
from refrange.llm.vector_codes import encode_vectors, fit_codebooks
from refrange.llm.vocabularies import vocabulary_path
from refrange.operators.joins import join_salted
from refrange.sources.workspace import materialize, make_folder_path

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Token ID appended to each document when documents are concatenated across sequences.
DOCUMENT_SEPARATOR = 2
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# Rule patterns whose matches are always reported, even if a stronger rule suppresses them.
BASE_PHRASES = ("mit license", "apache license", "general public license")
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token ID checksum."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = split_into_pieces(
        documents, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.select(
            "doc_id",
            "piece",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
        )
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the positions of the three most common licence names."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections.word).alias("first_word"),
        F.array_max(base_detections.word).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_detections.label)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union(base_detections.label, "labels")), ","
        ).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and fertility, and whether the quality rules keep it."""
    paths = [vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), paths, language="lang"
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
        F.array_join("reasons", ",").alias("reasons"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality model, holding out a fifth of the labels from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 5, 0)
    scored = score_quality(
        documents, fit_quality_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: chains of pairs that share 75% of their five-word shingles."""
    components = JaccardJoin(read_table(spark, data_dir, "documents")).with_components()
    return components.select("doc_id", "n_shingles", "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold("doc_id", 3, 1)
    scored = score_toxicity(
        documents, fit_tagger_to_documents(documents, labels.filter(~held_out))
    )
    spans = F.array_join(
        F.transform("spans", lambda span: F.concat_ws("-", span.start, span.end)), ","
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, spans.alias("spans")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return the size and digest of each payload."""
    pages = read_table(spark, data_dir, "pages")
    folder = output_folder or make_folder_path(spark, "archives")
    archive_pages(pages, folder)
    size = F.octet_length("payload").cast("long")
    digest = base32_digest(F.sha1("payload"))
    page_id, refers_to = (
        F.col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    reloaded = read_pages(spark, folder, payload_bytes=size, payload_digest=digest)
    return reloaded.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size."""
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        F.crc32(text_column("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings with eight 16-entry codebooks; return each code, its error and its label's total error."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    encoded = materialize(
        encode_vectors(embeddings, codebooks).select("vec_id", "label", "code", "error")
    )
    error_by_label = materialize(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    return join_salted(encoded, error_by_label, ["label"], spread_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    return fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def concatenated_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all documents, split every 4,096 tokens, and return each piece's position and token ID checksum."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return concatenate_and_split(
        documents, vocabulary_path(PACKING_VOCABULARY), DOCUMENT_SEPARATOR
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
