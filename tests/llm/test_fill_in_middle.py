"""Fill-in-the-middle matches naive slicing, round-trips exactly, and summarises shared passages only once."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refrange.llm.content_chunks import (
    LONGEST_CHUNK,
    WINDOW,
    ChunkedTexts,
    ChunkCache,
    find_chunk_bounds,
)
from refrange.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from refrange.llm.texts import utf8_buffers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    to_string_array,
    table,
)
from tests.support import get_executed_plan, values

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}


def fill_in_middle_naive(key, text, unit="code_point"):
    units = re.findall(UNIT_PATTERNS[unit], text or "")
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    *split_draws, apply_draw, order_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not units or re.search("<[PSM]>", text) or apply_draw % 100 >= 90:
        return "plain", text or "", len(units), None, None
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    parts = {"p": units[:start], "m": units[start:end], "s": units[end:]}
    form = "spm" if order_draw % 100 < 20 else "psm"
    return (
        form,
        "".join(f"<{part.upper()}>{''.join(parts[part])}" for part in form),
        len(units),
        start,
        end - start,
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_output_matches_naive_slicing_and_round_trips(spark, unit):
    rng = random.Random(1)
    sentinel_like_texts = ["".join(rng.choices("<PSM>é\n ", k=12)) for _ in range(300)]
    long_texts = [
        rng.choice(" \n").join(generate_words(rng, size, "bb"))
        for size in (50, 500, 5000, 300_000)
    ]
    texts = [*EDGE_CASE_TEXTS * 3, *sentinel_like_texts, *long_texts * 2, "a<S>b"]
    fim_df = fill_in_middle(documents(spark, texts), unit=unit)
    restored_df = fim_df.withColumn(
        "restored", restore_text(F.col("output"), F.col("form"))
    )
    results = collect_by_doc_id(
        restored_df,
        "form",
        "output",
        "n_units",
        "prefix_units",
        "middle_units",
        "restored",
    )
    assert results == [
        (*fill_in_middle_naive(key, text, unit), text or "")
        for key, text in enumerate(texts)
    ]
    assert {row[0] for row in results} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "rows",
    [[(None, None), (None, "no key"), *[(-1, "twice")] * 2], []],
    ids=["odd", "empty"],
)
def test_preserves_other_columns_with_null_keys_and_duplicate_rows(spark, rows):
    extra_columns = dict.fromkeys(
        ["row", "digest", "prefix_bytes", "a.b`c", "FORM", "output"], F.lit("mine")
    )
    fim_df = fill_in_middle(
        table(spark, "doc_id long, text string", rows).withColumns(extra_columns)
    )
    assert values(fim_df.toDF(*map(str, range(11)))) == [
        (key, text, *["mine"] * 4, *fill_in_middle_naive(key or "", text))
        for key, text in rows
    ]


def test_custom_sentinels_and_invalid_utf8_use_single_python_udf_pass(spark):
    sentinels = Sentinels("⟦pre⟧", "⟦suf⟧", "⟦mid⟧")
    # Synthetic bytes that are deliberately invalid UTF-8.
    invalid_df = spark.range(20, numPartitions=1).selectExpr(
        "id AS doc_id", "CAST(X'3C503EFF8041' AS string) AS text"
    )
    fim_df = fill_in_middle(
        invalid_df, seed=7, percent=100, suffix_first_percent=100, sentinels=sentinels
    )
    restored_df = fim_df.select(
        "form",
        "n_units",
        restore_text(F.col("output"), F.col("form"), sentinels).alias("text"),
    )
    assert set(values(restored_df)) == {("spm", 6, "<P>��A")}
    assert re.findall("Exchange|EvalPython", get_executed_plan(restored_df)) == [
        "EvalPython"
    ]


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "<a>,a,b", "ab,bc,d", "|a|,b,c"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3000), max_size=4),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.integers(),
)
def test_byte_offsets_are_correct_under_cache_eviction(sizes, unit, seed):
    rng = random.Random(seed)
    cache = ChunkCache(unit, most_bytes=3000)
    source_text = "".join(rng.choices("ab é\n€😀", k=3000))
    for _ in range(3):
        units_per_text = [
            re.findall(UNIT_PATTERNS[unit], source_text[rng.randint(0, size) : size])
            for size in sizes
        ]
        chunked = ChunkedTexts(
            to_string_array(list(map("".join, units_per_text))), cache
        )
        assert chunked.lengths.tolist() == list(map(len, units_per_text))
        for _ in range(20):
            unit_offsets = [rng.randint(0, len(units)) for units in units_per_text]
            expected = [
                len("".join(units[:offset]).encode())
                for units, offset in zip(units_per_text, unit_offsets)
            ]
            assert (
                chunked.byte_offsets(np.array(unit_offsets, int)).tolist() == expected
            )


def test_shared_passage_is_summarised_once_regardless_of_offset():
    passage = " ".join(generate_words(random.Random(2), 20_000))
    cache = ChunkCache("code_point")
    ChunkedTexts(to_string_array([passage]), cache)
    initial_count = cache.summarised
    ChunkedTexts(
        to_string_array(["é" * shift + passage + "!" * shift for shift in range(10)]),
        cache,
    )
    assert initial_count > 200 and cache.summarised - initial_count <= 3 * 10


def test_chunk_sizes_stay_within_bounds_for_repeated_bytes():
    for byte in range(256):
        sizes = np.diff(
            find_chunk_bounds(np.full(10_000, byte, np.uint8), np.array([0, 10_000]))
        )
        assert WINDOW <= sizes.min() and sizes.max() <= LONGEST_CHUNK


def test_chunks_do_not_depend_on_neighbouring_texts():
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, 30)) for _ in range(300)]
    expected = [
        size
        for text in texts
        for size in np.diff(find_chunk_bounds(*utf8_buffers(to_string_array([text]))))
    ]
    assert (
        np.diff(find_chunk_bounds(*utf8_buffers(to_string_array(texts)))).tolist()
        == expected
    )
