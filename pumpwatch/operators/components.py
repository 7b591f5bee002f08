"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.runtime import materialize_step

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BLOCK_BATCHES = 200


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Reduce ``edges`` (``node``, ``other``; numeric or string) to star graphs without a shuffle, preserving components.

    Within each block of a partition, every node keeps one edge to the root of its local component, and each root
    has a self-loop. Roots depend on row order, so materialize the result before shuffling it.
    """
    edges = edges.select("node", "other")
    return edges.mapInArrow(_build_star_edges, edges.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected ``edges`` (``node``, ``other``) with a ``component``.

    Each pass merges every node into the member of its neighbourhood with the lowest hash. The graph
    shrinks by a constant factor per pass, so even a long chain takes few passes, and no component is ever
    collected into a single task. The label is one of the component's nodes.
    """
    edges, contractions = _symmetrize_edges(edges), []
    for seed in count():
        sort_key = f"struct(xxhash64({seed}, {{0}}), {{0}} AS id)".format
        min_hash_node = f"min(least({sort_key('node')}, {sort_key('other')})).id"
        contractions.append(
            Lookup.measure(
                edges.groupBy("node").agg(*aliased_exprs(component=min_hash_node))
            )
        )
        partly_relabelled = lookup_join(edges, contractions[-1], ["node"]).selectExpr(
            "other AS node", "component AS other"
        )
        edges = _symmetrize_edges(
            lookup_join(partly_relabelled, contractions[-1], ["node"]).selectExpr(
                "component AS node", "other"
            )
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    while contractions:
        node_mapping = contractions.pop().rows.selectExpr(
            "node AS member", "component AS node"
        )
        propagated = lookup_join(node_mapping, labels, ["node"], "left")
        labels = Lookup.measure(
            propagated.selectExpr(
                "member AS node", "coalesce(component, node) AS component"
            )
        )
    return labels.rows


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    symmetric_edges = edges.filter("node <> other").selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return materialize_step(symmetric_edges.distinct())


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in batched(batches, _BLOCK_BATCHES):
        endpoints = pa.concat_arrays(
            pa.concat_batches(block).columns
        ).dictionary_encode()
        roots = _find_roots(
            len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": endpoints.dictionary, "other": endpoints.dictionary.take(roots)}
        )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link roots to smaller roots and compress paths until each edge's endpoints share a root."""
    parent = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return parent
