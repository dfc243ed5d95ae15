"""Test decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from refrange.llm.decontamination import (
    BLOCK_WORDS,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, table
from tests.support import QueryRecording, settings, values

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination_naive(text, items, ngram_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), ngram_size)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        sorted(matched_positions),
    )


@pytest.mark.parametrize("most_broadcast_bytes", [64 << 20, 2000])
def test_finds_all_matches_without_python_udfs(spark, most_broadcast_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAbéÉ") + rng.choice([" ", ", ", "_\n"])
            for _ in range(num_words)
        )

    items = [
        *[(item_id, generate_text(7)) for item_id in range(8, 14)],
        (9, "b b"),
        (None, "over and"),
        (1, None),
        (2, "?"),
    ]
    texts = [*EDGE_CASE_TEXTS, *map(generate_text, range(60))]
    benchmark = table(spark, ITEM_SCHEMA, items * 2)
    with QueryRecording(spark) as recording:
        result_df = find_contamination(
            documents(spark, texts),
            benchmark,
            4,
            most_broadcast_bytes=most_broadcast_bytes,
        )
        rows = collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "spans")
    actual = [
        (*row[:3], [position for span in row[3] for position in range(*span)])
        for row in rows
    ]
    assert actual == [find_contamination_naive(text, items, 4) for text in texts]
    assert recording.plans and not re.search(
        "Python|Pandas|Arrow", "".join(recording.plans)
    )


@pytest.mark.parametrize("generated", ["true", "false"])
def test_finds_items_of_every_length_across_blocks_of_long_document(spark, generated):
    items = [
        (length, " ".join(f"w{length}x{position}" for position in range(length)))
        for length in range(1, 11)
    ]
    words, expected_spans = ["filler"] * 200_000, []
    for i, start in enumerate(range(0, len(words) - 10, 131)):
        length, item_text = items[i // BLOCK_WORDS % 10]
        words[start : start + length] = item_text.split()
        expected_spans.append((start, start + length))
    with settings(spark, {"spark.sql.codegen.wholeStage": generated}):
        (result,) = find_contamination(
            documents(spark, [" ".join(words)]), table(spark, ITEM_SCHEMA, items)
        ).collect()
    assert (result.n_words, list(map(tuple, result.spans)), len(result.item_ids)) == (
        len(words),
        expected_spans,
        10,
    )


def test_removes_spans_or_documents_per_row_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "(Keep: ONE two, three! this) one two three"),
        (1, "one two"),
        (None, "one two three"),
        (None, None),
    ]
    corpus = table(spark, "doc_id long, text string", rows)
    benchmark = table(spark, ITEM_SCHEMA, [(1, "One two three.")])
    assert values(remove_contaminated_spans(corpus, benchmark), "text") == [
        None,
        "",
        "(Keep: this) ",
        "one two",
    ]
    assert values(drop_contaminated(corpus, benchmark)) == [
        (None, None),
        (1, "one two"),
    ]
