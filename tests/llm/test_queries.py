"""End-to-end tests for the reports and pipeline, using reference SQL and held-out accuracy."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from refrange.llm import queries
from refrange.sources.workspace import materialize
from tests.llm.corpora import ENGLISH_TEXT, EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, create_duckdb_connection, values


@pytest.fixture
def database(typical_dir):
    return create_duckdb_connection(typical_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.license_mentions, "license_mentions"),
        (queries.quality_verdicts, "quality_counts"),
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.archived_pages, "archived_pages"),
        (queries.contaminated_documents, "contaminated_documents"),
        (queries.rearranged_documents, "rearranged_documents"),
    ],
)
def test_report_matches_reference_sql(spark, typical_dir, database, report, statement):
    expected = database.execute(queries.read_sql(statement))
    assert_same_rows(
        report(spark, typical_dir).select(
            *[column[0] for column in expected.description]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("report", "right", "least"),
    [
        (queries.quality_scores, "predicted = quality", 0.95),
        (queries.toxicity_scores, "predicted = toxic", 0.95),
        (queries.predicted_languages, "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, typical_dir, database, report, right, least
):
    database.register("scored", report(spark, typical_dir).toArrow())
    from_clause = "scored JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)"
    ((accuracy,),) = database.execute(
        f"SELECT avg(({right})::INT) FROM {from_clause} WHERE held_out"
    ).fetchall()
    assert accuracy >= least


def test_each_pipeline_stage_removes_only_expected_documents(
    spark, typical_dir, database
):
    clean_texts = database.execute(
        f"""SELECT text FROM documents JOIN labels USING (doc_id)
            JOIN ({queries.read_sql("contaminated_documents")}) USING (doc_id)
            JOIN ({queries.read_sql("near_duplicate_components")}) USING (doc_id)
            JOIN ({queries.read_sql("quality_counts")}) USING (doc_id)
            WHERE quality = 1 AND lang = 'en' AND NOT contaminated AND component_id = doc_id AND NOT base_failed
            ORDER BY doc_id"""
    ).fetchall()
    clean_texts = [text for (text,) in clean_texts]
    ((benchmark_text,),) = database.execute(
        "SELECT min(text) FROM benchmark"
    ).fetchall()
    # Derive a pipe-delimited word table, a near-duplicate and a benchmark leak from clean documents.
    shuffled = [
        random.Random(seed).sample(clean_texts[1].split(), len(clean_texts[1].split()))
        for seed in range(2)
    ]
    injected_texts = [
        " | ".join(shuffled[0]),
        f"{clean_texts[0]} appended",
        " ".join([*shuffled[1], benchmark_text]),
    ]
    texts = [*clean_texts, *reversed(injected_texts), *EDGE_CASE_TEXTS[:3]]
    docs_df = table(
        spark,
        "doc_id long, text string, lang string",
        [(*row, "en") for row in enumerate(texts)],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(None).cast("string") for name in ("score", "kept", "row")}
    )

    expected_dtypes = docs_df.dtypes
    for (_, stage), n_injected_remaining in zip(
        corpus_pipeline.STAGES, (3, 2, 1, 0, 0)
    ):
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, typical_dir))
        assert set(values(docs_df, "doc_id")) == set(
            range(len(clean_texts) + n_injected_remaining)
        )


def test_pipeline_handles_long_duplicate_tied_and_unlabelled_rows(spark, typical_dir):
    rng = random.Random(1)
    # Generate prose from random words so that no trigram repeats often.
    words = [
        stem + suffix
        for stem in ENGLISH_TEXT.split()
        for suffix in ("", "s", "ed", "ing")
    ]
    short_text, long_text = (
        " ".join(rng.choices(words, k=size)) for size in (200, 100_000)
    )
    rows = [
        (1, short_text, None),
        (1, short_text, None),
        (2, short_text, None),
        (3, long_text, None),
        (4, None, None),
    ]
    docs_df = table(spark, "doc_id long, text string, lang string", rows)
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[1, 1, 2, 3]] * 2 + [[1, 1, 3]] * 2
    ):
        docs_df = materialize(stage(spark, docs_df, typical_dir))
        assert values(docs_df, "doc_id") == expected_ids
    pieces = values(
        corpus_pipeline.pack_sequences(spark, docs_df, typical_dir), "doc_id", "piece"
    )
    assert len(pieces) > 25 and pieces == [
        (1, 0),
        (1, 0),
        *((3, piece) for piece in range(len(pieces) - 2)),
    ]


def test_pipeline_handles_empty_corpus(spark, typical_dir, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_table(spark, typical_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
