"""Every operator handles empty tables, nulls, duplicate rows and column names that collide with its own."""

import pytest
from pyspark.sql import functions as F

from refrange.llm.archives import archive_pages, read_pages
from refrange.llm.decontamination import find_contamination
from refrange.llm.frames import column
from refrange.llm.jaccard import JaccardJoin
from refrange.llm.language import fit_language_model, identify_languages
from refrange.llm.licenses import scan_licenses
from refrange.llm.packing import split_into_pieces, pack_pieces
from refrange.llm.quality_model import fit_quality_model, score_quality
from refrange.llm.quality_rules import apply_quality_rules
from refrange.llm.sharding import assign_shards
from refrange.llm.toxicity import fit_tagger_to_documents, score_toxicity
from refrange.llm.vocabularies import vocabulary_path
from tests.llm.corpora import table
from tests.support import values

SCHEMA = "doc_id long, text string, lang string, quality int, toxic int"
ROWS = [
    (None,) * 5,
    (None, "no key", "aa", 1, 0),
    *[(1, "twice over", None, 1, 1)] * 2,
    (2, "", "aa", 0, 0),
]
INTERMEDIATE_COLUMNS = [
    "row",
    "key",
    "doc",
    "words",
    "hash",
    "count",
    "label",
    "rank",
    "range",
    "pieces",
    "a.b`c",
]
OUTPUT_COLUMNS = ["SCORE", "n_words", "length", "size", "spans", "kept", "component_id"]
# Any valid sequence or shard assignment is acceptable, and any input column may be used as a tiebreaker.
NONDETERMINISTIC_COLUMNS = ["sequence_id", "offset", "shard", "slot"]

OPERATORS = {
    "packing": lambda df: pack_pieces(
        split_into_pieces(df, vocabulary_path("word_bpe_49k.json"), 1)
    ),
    "licences": scan_licenses,
    "quality rules": lambda df: apply_quality_rules(
        df, [vocabulary_path("piece_bpe_32k.model")], language="lang"
    ),
    "quality model": lambda df: score_quality(df, fit_quality_model(df, df)),
    "near duplicates": lambda df: JaccardJoin(df).with_components(),
    "language": lambda df: identify_languages(df, fit_language_model(df)),
    "toxicity": lambda df: score_toxicity(df, fit_tagger_to_documents(df, df)),
    "sharding": lambda df: assign_shards(df, 3),
    "decontamination": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
}


def create_edge_case_table(spark, rows):
    extra_columns = (
        F.lit("mine").alias(name) for name in INTERMEDIATE_COLUMNS + OUTPUT_COLUMNS
    )
    return table(spark, SCHEMA, rows).select("*", *extra_columns)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_extra_columns_without_affecting_results(spark, name, rows):
    result_df = OPERATORS[name](create_edge_case_table(spark, rows))
    assert len({col_name.lower() for col_name in result_df.columns}) == len(
        result_df.columns
    )
    actual = result_df.select(*map(column, result_df.columns)).collect()
    assert [{row[col_name] for col_name in INTERMEDIATE_COLUMNS} for row in actual] == [
        {"mine"}
    ] * len(rows)
    if rows:
        baseline_df = OPERATORS[name](table(spark, SCHEMA, rows)).drop(
            *NONDETERMINISTIC_COLUMNS
        )
        expected = sorted(repr(list(row)) for row in baseline_df.collect())
        assert (
            sorted(
                repr([row[col_name] for col_name in baseline_df.columns])
                for row in actual
            )
            == expected
        )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_each_page_is_archived(spark, tmp_path, rows):
    archive_pages(
        create_edge_case_table(spark, rows),
        str(tmp_path / "new"),
        key="doc_id",
        url="lang",
        html="text",
    )
    payloads = values(read_pages(spark, str(tmp_path / "new")), "payload")
    assert payloads == sorted((row[1] or "").encode() for row in rows)
