"""Test radius counts and connected components against brute force, using block sizes that force splitting."""

import random
from collections import Counter

import numpy as np
import pytest

from refrange.operators.components import with_component
from refrange.operators.sites import cluster_positions
from refrange.plain_sql import load_job_queries
from refrange.plans.analysis.ranges import approx_range_sizes
from refrange.schemas import RECORD
from refrange.sources.store import read_table
from tests.support import (
    find_components_bfs,
    group_by_label,
    create_duckdb_connection,
    values,
)


@pytest.mark.parametrize(
    "data_dir", ["typical_dir", "awkward_dir", "misdated_dir"], indirect=True
)
def test_estimated_range_sizes_are_within_two_percent(spark, data_dir):
    exact = create_duckdb_connection(data_dir).execute(
        f"""
        SELECT external_key, pass_definition_id, day, count(*), count(DISTINCT ({", ".join(RECORD)}))
        FROM nights JOIN range(1, 367) days(day) ON abs(day - day_of_year) <= 30
        WHERE easting + northing IS NOT NULL AND external_key IS NOT NULL GROUP BY ALL"""
    )
    for row, expected in zip(
        values(approx_range_sizes(spark, data_dir)),
        sorted(exact.fetchall()),
        strict=True,
    ):
        assert row[:4] == expected[:4]
        assert row[4] == pytest.approx(expected[4], rel=0.02)


@pytest.mark.parametrize("edges_per_block", [10_000, 60])
def test_components_match_bfs_for_path_star_and_random_graphs(spark, edges_per_block):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *[(400, n) for n in range(400, 700)] * 2]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(120)]
    result_df = with_component(
        spark.range(1010),
        "id",
        spark.createDataFrame(edges, "a long, b long"),
        edges_per_block,
    )
    assert group_by_label(
        result_df.select("id", "component").collect()
    ) == find_components_bfs(range(1010), edges)


def test_isolated_nodes_form_singleton_components(spark):
    result_df = with_component(
        spark.range(2),
        "id",
        spark.createDataFrame([(0, 0), (1, None)], "a long, b long"),
    )
    assert values(result_df) == [(0, 0), (1, 1)]


@pytest.mark.parametrize("link_m", [250, 7])
def test_site_clusters_match_all_pairs_search(spark, link_m):
    rng = random.Random(3)
    extent = 12 * link_m
    sparse = [
        (rng.randint(-extent, extent), rng.randint(-extent, extent)) for _ in range(600)
    ]
    dense = [(rng.randint(0, link_m), rng.randint(0, link_m)) for _ in range(300)]
    positions = Counter(
        sparse
        + dense
        + [(90_000, 0), (90_000 + link_m, 0), (90_000 + link_m, link_m + 1)]
    )
    edges = [
        (a, b)
        for a in positions
        for b in positions
        if (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= link_m**2
    ]
    rows = [(id, *position) for id, position in enumerate(positions.elements())]

    sites = cluster_positions(
        spark.createDataFrame(rows, "id long, easting int, northing int"), link_m
    ).collect()
    clusters = group_by_label(
        ((row.easting, row.northing), row.site_id) for row in sites
    )
    assert clusters == find_components_bfs(positions, edges)
    assert {(row.easting, row.northing): row.nights for row in sites} == positions
