"""Distributed connected components by iterative graph contraction.

The edges are partitioned into blocks of bounded size. Each task finds the components within its block, every node
takes its top-priority label across blocks, and the edge endpoints are replaced by their labels. This repeats until
no edges remain. Label priorities are rehashed with a new seed each iteration, so even a long chain shrinks by a
constant factor each time. Edges are range partitioned, so a hub node with a third of all edges spans many blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.operators.joins import join_salted
from refrange.operators.kernels import label_block
from refrange.schemas import LONG, layout
from refrange.sources.workspace import materialize

EDGES_PER_BLOCK = 250_000


def with_component(
    nodes: DataFrame, key: str, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add ``component`` to ``nodes``, identifying each node's connected component in the two-column ``edges``."""
    edges = _normalize_edges(edges.toDF("a", "b"))
    label_mappings: list[DataFrame] = []
    while num_blocks := math.ceil(edges.count() / edges_per_block):
        if not label_mappings:
            # The first iteration always uses all cores. Only the contracted graph may use fewer blocks.
            num_blocks = max(
                num_blocks, nodes.sparkSession.sparkContext.defaultParallelism
            )
        label_mappings.append(
            materialize(
                _label_local_components(edges, num_blocks, seed=len(label_mappings))
            )
        )
        if num_blocks == 1:
            break
        edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, label_mappings[-1], "edge")
        edges = _normalize_edges(edges)

    labelled_nodes = nodes.withColumn("component", F.col(key))
    if not label_mappings:
        return labelled_nodes
    # Compose the mappings in reverse, smallest first, so that the largest ones are joined only once.
    final_mapping = label_mappings.pop()
    while label_mappings:
        final_mapping = materialize(
            _relabel(label_mappings.pop(), "label", final_mapping, "node")
        )
    return _relabel(labelled_nodes, "component", final_mapping, key)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_local_components(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    partitioned_edges = (
        edges.coalesce(1)
        if num_blocks == 1
        else edges.repartitionByRange(num_blocks, "a", "b")
    )
    return (
        partitioned_edges.withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(label_block, layout(node=node_type, label=node_type, priority=LONG))
        .groupBy("node")
        .agg(F.min_by("label", "priority").alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame, salt_by: str) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
    joined = join_salted(df, lookup, [column], "left", salt_by)
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
