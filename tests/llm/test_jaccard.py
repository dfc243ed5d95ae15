"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from refrange.llm import jaccard
from refrange.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    table,
)
from tests.support import find_components_bfs, settings, values


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def generate_near_duplicate_corpus(rng):
    """Generate clusters of edited, shortened and spliced copies, so many pairs are near the similarity threshold."""
    texts = [generate_words(rng, rng.choice([3, 12, 40, 90])) for _ in range(12)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = rng.choice(texts)[
                : rng.randint(0, 6)
            ]
        texts.append(words)
    rng.shuffle(texts)
    return [
        rng.choice([" ", "\n "]).join(words).replace("ka", rng.choice(["ka", "KA"]))
        for words in texts
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "hot_documents", "broadcast"),
    [(Fraction(3, 4), 5, 100_000, "10m"), (Fraction(1, 2), 3, 16, "-1")],
)
def test_links_and_components_match_brute_force(
    spark, threshold, width, hot_documents, broadcast
):
    boundary_texts = ["a b c d e f g", "a b c d e f g h", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *generate_near_duplicate_corpus(random.Random(width)),
    ]
    sets = [shingles(text, width) for text in texts]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    links = [pair for pair in pairs if pair[2] and pair[2] >= threshold * pair[3]]
    components = find_components_bfs(range(len(sets)), [link[:2] for link in links])
    component_ids = {
        doc: min(component) for component in components for doc in component
    }
    representatives = [sets.index(shingle_set) for shingle_set in sets]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        join = JaccardJoin(
            documents(spark, texts),
            float(threshold),
            width,
            hot_documents=hot_documents,
        )
        actual = collect_by_doc_id(join.with_components(), "n_shingles", "component_id")
        assert actual == [
            (len(shingle_set), component_ids[doc])
            for doc, shingle_set in enumerate(sets)
        ]
        assert values(join.without_duplicates(), "doc_id") == sorted(
            set(component_ids.values())
        )
        assert values(join.links()) == [
            link for link in links if {*link[:2]} <= set(representatives)
        ]
        members = values(join.memberships(), "doc", "representative")
        assert members == [
            (doc, representative)
            for doc, representative in enumerate(representatives)
            if sets[doc]
        ]
        degrees = Counter(doc for link in links for doc in link[:2])
        assert values(join.link_counts()) == [(doc, degrees[doc]) for doc, _ in members]


def test_triangle_inequality_pruning_keeps_all_cross_component_links(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "LARGE_GROUP", 2)
    texts = generate_near_duplicate_corpus(random.Random(9))
    sets = {doc: shingles(text) for doc, text in enumerate(texts)}
    join = JaccardJoin(documents(spark, texts))
    members_df = join._buckets.withColumn("component", F.col("size") % 7)
    doc_ids = values(members_df.select("doc").distinct())
    cross_component_pairs = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if len(sets[a]) % 7 != len(sets[b]) % 7
    ]
    links = [
        (a, b)
        for a, b in cross_component_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert (
        len(links) > 100
        and values(
            join._verified(join._across_components(members_df)), "first", "second"
        )
        == links
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each JaccardJoin._overlaps call."""
    counts = []

    def overlaps_spy(join, candidates_df, original_overlaps=JaccardJoin._overlaps):
        counts.append(candidates_df.count())
        return original_overlaps(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_overlaps", overlaps_spy)
    return counts


def test_large_clusters_just_below_threshold_are_not_compared_pairwise(spark, compared):
    def make_words(prefix, count):
        return [f"{prefix}{i}" for i in range(count)]

    def make_document(cluster, index):
        return [
            *make_words("body", 800),
            *make_words(f"footer{cluster}x", 200),
            f"own{cluster}x{index}",
        ]

    texts = [
        " ".join(make_document(cluster, i)) for cluster in range(2) for i in range(200)
    ]
    assert (
        collect_by_doc_id(
            JaccardJoin(documents(spark, texts)).with_components(), "component_id"
        )
        == [0] * 200 + [200] * 200
    )
    assert sum(compared) < 4 * len(texts)


def test_comparisons_scale_linearly_for_near_duplicates_and_shared_passages(
    spark, compared
):
    rng = random.Random(1)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 160)
    copies = [
        [*original[: i % 200], f"edit{i}", *original[i % 200 + 1 :]] for i in range(600)
    ]
    passage_docs = [[*passage, *(f"own{i}-{j}" for j in range(40))] for i in range(600)]
    result_df = JaccardJoin(
        documents(spark, [" ".join(words) for words in copies + passage_docs])
    ).with_components()
    assert collect_by_doc_id(result_df, "component_id") == [0] * 600 + list(
        range(600, 1200)
    )
    assert sum(compared) < 2 * 1200


def test_duplicate_keys_form_one_document_and_null_keys_get_null_results(spark):
    rows = [
        (None, "a b c d e"),
        (1, "a b c d e"),
        (1, "a b c d e"),
        (1, "b c d e f"),
        (-2, "a b c d e f"),
    ]
    actual = defaultdict(list)
    for row in (
        JaccardJoin(table(spark, "doc_id long, text string", rows))
        .with_components()
        .collect()
    ):
        actual[row.doc_id].append((row.n_shingles, row.component_id))
    assert actual == {None: [(None, None)], 1: [(2, -2)] * 3, -2: [(2, -2)]}
