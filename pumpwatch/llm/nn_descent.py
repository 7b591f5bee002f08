"""Near-duplicate embedding detection using an NN-descent neighbour graph (Dong, Charikar and Li, WWW 2011).

Each iteration groups vectors into *cells* (candidate buckets), compares all pairs within each cell, and merges the
results into the vectors' neighbour lists. The initial cells come from random-hyperplane locality-sensitive hashing
(LSH). After that, each vector gets a cell of its neighbours and reverse neighbours, so neighbours of neighbours are
compared. A *link* is an edge that meets the similarity threshold. A neighbour list doubles in size when it fills up
with links, so no link is ever evicted. When an iteration finds no new links, recall is estimated against brute-force
results for a sample of vectors. If it is too low, the search is reseeded with new hyperplanes and continues.

An isolated pair may be unreachable through neighbours, so LSH alone must find it. Larger datasets use more hyperplanes
per hash table, and the number of hash tables grows to keep the probability of missing such a pair constant.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import run_offsets, rebatch_by_key
from pumpwatch.llm.clusters import min_value_per_component
from pumpwatch.llm.vectors import (
    nullify_invalid_vectors,
    most_common_dimension,
    to_unit_vectors,
)
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import salted_join

_EDGES_SCHEMA = "node LONG, other LONG, other_rows LONG, cosine DOUBLE"
_MEAN_CELL_SIZE = 128
_BLOCK_ROWS = 2048
_MIN_HASH_TABLES = 12

_SAMPLE_RANGE = 2**40
_PROBE_VALUES_PER_BATCH = 2**21
_PROBE_BLOCK_ROWS = 512

# Low-degree nodes benefit little from NN-descent. Measure their recall separately so dense clusters cannot mask misses.
_IS_LOW_DEGREE = "degree <= 2"


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    list_size: int = 8,
    n_tables: int | None = None,
    min_recall: float = 0.99,
    audit_size: int = 1000,
    max_rounds: int = 60,
    tile_size: int = 1024,
    miss_probability: float = 1e-4,
    min_linked_probes: int = 300,
) -> DataFrame:
    """Link ``embedding`` vectors with cosine similarity >= ``threshold``. May miss links, but has no false positives.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (minimum id in the connected component), ``kept`` (whether that is the row's own id) and ``audited_recall``. Raises
    if the search does not converge with at least ``min_recall`` within ``max_rounds``. By default, ``n_tables`` is
    chosen so that LSH misses a pair at the threshold with at most ``miss_probability``, regardless of the row count.

    The recall audit compares about ``audit_size`` random vectors with all others, then keeps sampling until
    ``min_linked_probes`` of them have one or two links or all vectors have been sampled. The rarer these low-degree
    vectors are, the closer the cost gets to an all-pairs comparison. ``audited_recall`` is the lower of the mean
    recalls of the low-degree and high-degree vectors. It is null if there are no links between distinct vectors.

    Vectors that are null, zero, contain non-finite values or differ from the most common dimension get no links.
    Identical vectors, including duplicate rows, are searched once and all link to each other. Rows with a null id are
    linked normally but never kept. Other columns are ignored. Empty input returns an empty result.
    """
    descent = _NNDescent(
        most_common_dimension(embeddings), threshold, list_size, tile_size
    )
    vectors_df = nullify_invalid_vectors(embeddings, descent.dimension)
    distinct_df = (
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(*aliased_exprs(value="min(vec_id)", n_rows="count(*)"))
    )
    with Workspace(embeddings.sparkSession, "descent") as workspace:
        nodes = workspace.store(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        true_degrees = descent.audit(workspace, nodes, audit_size, min_linked_probes)
        links, recall = descent.run(
            workspace,
            nodes,
            true_degrees,
            n_tables,
            miss_probability,
            min_recall,
            max_rounds,
        )
        degrees = links.groupBy("node").agg(*aliased_exprs(n_linked="sum(other_rows)"))
        node_stats = nodes.join(degrees, "node", "left").join(
            min_value_per_component(workspace, nodes, links), "node", "left"
        )
        summary_cols = aliased_exprs(
            n_links="n_rows - 1 + coalesce(n_linked, 0)", least="coalesce(least, value)"
        )
        node_stats = workspace.keep(
            workspace.store(node_stats.select("vector", "n_rows", *summary_cols))
        )
    valid_df = salted_join(
        vectors_df.filter("vector IS NOT NULL"),
        node_stats,
        ["vector"],
        key_counts=node_stats,
    )
    invalid_df = vectors_df.filter("vector IS NULL").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    result_df = valid_df.selectExpr("vec_id", "n_links", "least AS component_id").union(
        invalid_df
    )
    recall_col = F.lit(recall).cast("double").alias("audited_recall")
    return result_df.select(
        "*", *aliased_exprs(kept="coalesce(vec_id = component_id, false)"), recall_col
    )


def required_hash_tables(
    n_planes: int, threshold: float, miss_probability: float
) -> int:
    """Return the number of LSH tables needed to miss a pair at ``threshold`` with at most ``miss_probability``."""
    collision_probability = (
        1 - math.acos(min(max(threshold, -1), 1)) / math.pi
    ) ** n_planes
    if collision_probability in (0, 1):
        return _MIN_HASH_TABLES
    return max(
        math.ceil(math.log(miss_probability) / math.log1p(-collision_probability)),
        _MIN_HASH_TABLES,
    )


@dataclass(frozen=True)
class _NNDescent:
    dimension: int
    threshold: float
    list_size: int
    tile_size: int

    @property
    def is_link(self) -> str:
        """SQL predicate for edges that meet the similarity threshold."""
        return f"cosine >= {self.threshold!r}D"

    def audit(
        self,
        workspace: Workspace,
        nodes: DataFrame,
        audit_size: int,
        min_linked_probes: int,
    ) -> DataFrame:
        """Return the exact ``degree`` of random linked nodes, sampling until enough are low-degree or none remain."""
        sample_key = F.pmod(F.xxhash64("vector"), F.lit(_SAMPLE_RANGE))
        n_nodes = max(nodes.count(), 1)
        degree_dfs = []
        start = 0
        sample_size = max(audit_size, 1)
        n_low_degree = 0
        while start < _SAMPLE_RANGE and n_low_degree < max(min_linked_probes, 1):
            end = start + math.ceil(_SAMPLE_RANGE * sample_size / n_nodes)
            degrees = self._true_degrees(
                nodes, nodes.filter(sample_key.between(start, end - 1)).toArrow()
            )
            degrees, metrics = workspace.store_with(
                degrees, n_linked=f"count_if({_IS_LOW_DEGREE})"
            )
            degree_dfs.append(degrees)
            start = end
            n_low_degree = n_low_degree + metrics["n_linked"]
            sample_size = max(
                sample_size,
                min(4 * sample_size, _PROBE_VALUES_PER_BATCH // self.dimension),
            )
        return reduce(DataFrame.union, degree_dfs)

    def run(
        self,
        workspace: Workspace,
        nodes: DataFrame,
        true_degrees: DataFrame,
        n_tables: int | None,
        miss_probability: float,
        min_recall: float,
        max_rounds: int,
    ) -> tuple[DataFrame, float | None]:
        """Run NN-descent and return the links between ``nodes`` in both directions, with their estimated recall."""
        n_planes = math.ceil(math.log2(max(nodes.count() / _MEAN_CELL_SIZE, 1)))
        n_tables = n_tables or required_hash_tables(
            n_planes, self.threshold, miss_probability
        )
        graph = workspace.store(
            nodes.sparkSession.createDataFrame(
                [], f"{_EDGES_SCHEMA}, is_sampled BOOLEAN"
            ).limit(0)
        )
        n_links, needs_seeding = None, True
        for iteration in range(max_rounds):
            cells = self._neighbourhoods(graph)
            if needs_seeding:
                cells = cells.unionByName(
                    self._random_cells(
                        nodes, n_tables if n_planes else 1, n_planes, iteration
                    )
                )
            cells = workspace.store(cells)
            updated_graph = self._best_neighbours(
                graph.drop("is_sampled").union(
                    self._local_join(workspace, nodes, cells)
                )
            )
            updated_graph, metrics = workspace.store_with(
                updated_graph, n_links=f"count_if({self.is_link})"
            )
            workspace.release(graph, cells)
            graph = updated_graph
            needs_seeding = metrics["n_links"] == n_links
            n_links = metrics["n_links"]
            if needs_seeding:
                recall = _estimate_recall(graph.filter(self.is_link), true_degrees)
                # The audit is only empty if it compared all pairs, in which case there are no links to find.
                if recall is None or recall >= min_recall:
                    return graph.filter(self.is_link), recall
        raise RuntimeError(
            f"The links did not settle with a recall of {min_recall} in {max_rounds} rounds."
        )

    def _random_cells(
        self, nodes: DataFrame, n_tables: int, n_planes: int, seed: int
    ) -> DataFrame:
        """Assign each vector to one cell per hash table using random-hyperplane LSH."""
        planes = np.random.default_rng(seed).standard_normal(
            (n_tables, self.dimension, n_planes)
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table_idx, hash_bits in enumerate(
                    to_unit_vectors(batch["vector"], self.dimension) @ planes > 0
                ):
                    # Use negative ids to avoid collisions with neighbourhood cells, which are keyed by node id.
                    cell_ids = (
                        -1
                        - (table_idx << n_planes)
                        - hash_bits @ (1 << np.arange(n_planes))
                    )
                    yield pa.record_batch({"cell": cell_ids, "node": batch["node"]})

        return nodes.select("node", "vector").mapInArrow(
            assign_cells, "cell LONG, node LONG"
        )

    def _neighbourhoods(self, graph: DataFrame) -> DataFrame:
        """Build one cell per node containing the node, its sampled neighbours and the nodes that sampled it.

        The sample is the nearest half of a ``list_size`` list plus the linked node with the lowest id. All members of
        a dense cluster converge on that node, so the cluster is compared in one cell instead of once per member.
        """
        sampled_edges = graph.filter("is_sampled")
        return sampled_edges.selectExpr(
            "stack(3, node, other, other, node, node, node) AS (cell, node)"
        ).distinct()

    def _local_join(
        self, workspace: Workspace, nodes: DataFrame, cells: DataFrame
    ) -> DataFrame:
        """Compare all pairs within each cell. Oversized cells are hash-partitioned, with one tile per pair of
        partitions, so every pair is compared without a task holding more than two partitions at once.
        """
        oversized_cells = workspace.store(
            cells.groupBy("cell")
            .agg(*aliased_exprs(n_rows="count(*)"))
            .filter(f"n_rows > {self.tile_size}")
        )
        n_parts_expr = f"coalesce(ceil(n_rows / {self.tile_size}), 1)"
        partitioned_df = salted_join(
            cells, oversized_cells, ["cell"], "left", key_counts=oversized_cells
        )
        partitioned_df = partitioned_df.withColumn(
            "part", F.expr(f"pmod(xxhash64(cell, node), {n_parts_expr})")
        )
        replicated_df = partitioned_df.selectExpr(
            "*", f"explode(sequence(0, {n_parts_expr} - 1)) AS met"
        )
        tile_expr = "xxhash64(cell, least(part, met), greatest(part, met)) AS tile"
        members = replicated_df.selectExpr(
            "node", tile_expr, "int(sign(part - met)) AS side"
        ).join(nodes.drop("value"), "node")
        return (
            members.repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(self._compare, _EDGES_SCHEMA)
        )

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "tile", _BLOCK_ROWS):
            vectors = to_unit_vectors(block["vector"], self.dimension)
            sides = block["side"].to_numpy()
            candidates = []
            for start, end in pairwise(run_offsets(block["tile"].to_numpy()).tolist()):
                cosines = vectors[start:end] @ vectors[start:end].T
                np.fill_diagonal(cosines, -np.inf)
                if sides[start]:
                    cosines[sides[start:end, None] == sides[start:end]] = -np.inf
                cutoff = -2.0
                if end - start > self.list_size + 1:
                    cutoff = np.partition(cosines, -self.list_size)[
                        :, [-self.list_size]
                    ].clip(cutoff, self.threshold)
                row, column = np.nonzero(cosines >= cutoff)
                candidates.append((row + start, column + start, cosines[row, column]))
            row, column, cosine = map(np.concatenate, zip(*candidates))
            edges = [
                block["node"].take(row),
                block["node"].take(column),
                block["n_rows"].take(column),
                cosine,
            ]
            yield pa.record_batch(edges, ["node", "other", "other_rows", "cosine"])

    def _best_neighbours(self, edges: DataFrame) -> DataFrame:
        """Keep the top-k edges per node, doubling k from ``list_size`` until it exceeds the node's link count."""
        distinct_edges = edges.groupBy("node", "other", "other_rows").agg(
            *aliased_exprs(cosine="max(cosine)")
        )
        rank_window = "PARTITION BY node ORDER BY cosine DESC, other"
        unbounded_window = (
            f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        window_cols = aliased_exprs(
            rank=f"row_number() OVER ({rank_window})",
            n_links=f"count_if({self.is_link}) OVER ({unbounded_window})",
            least_linked=f"min(if({self.is_link}, other, NULL)) OVER ({unbounded_window})",
        )
        n_doublings = f"greatest(0, ceil(log2((n_links + 0.5) / {self.list_size})))"
        top_edges = distinct_edges.select("*", *window_cols).filter(
            f"rank <= {self.list_size} * power(2, {n_doublings})"
        )
        is_sampled = f"2 * rank <= {self.list_size + 1} OR other <=> least_linked"
        return top_edges.select(
            *distinct_edges.columns, *aliased_exprs(is_sampled=is_sampled)
        )

    def _true_degrees(self, nodes: DataFrame, probes: pa.Table) -> DataFrame:
        """Compute the exact degree of each probe by brute force, omitting probes with no links."""
        probe_ids = probes["node"].to_numpy()
        probe_vectors = to_unit_vectors(probes["vector"], self.dimension)

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            degrees = np.zeros(len(probe_ids), np.int64)
            for batch in batches:
                for start in range(0, len(batch), _BLOCK_ROWS):
                    block = batch[start : start + _BLOCK_ROWS]
                    block_ids = block["node"].to_numpy()
                    block_vectors = to_unit_vectors(block["vector"], self.dimension).T
                    for probe_start in range(0, len(probe_ids), _PROBE_BLOCK_ROWS):
                        probe_slice = slice(
                            probe_start, probe_start + _PROBE_BLOCK_ROWS
                        )
                        is_similar = (
                            probe_vectors[probe_slice] @ block_vectors >= self.threshold
                        )
                        degrees[probe_slice] += (
                            is_similar & (probe_ids[probe_slice, None] != block_ids)
                        ).sum(axis=1)
            yield pa.record_batch({"node": probe_ids, "degree": degrees}).filter(
                pa.array(degrees > 0)
            )

        partial_counts = nodes.mapInArrow(count_links, "node LONG, degree LONG")
        return partial_counts.groupBy("node").agg(*aliased_exprs(degree="sum(degree)"))


def _estimate_recall(links: DataFrame, true_degrees: DataFrame) -> float | None:
    """Return the lower of the mean recalls of low-degree and high-degree audited nodes, or None if there are none."""
    audit_df = true_degrees.join(
        links.groupBy("node").agg(*aliased_exprs(n_found="count(*)")), "node", "left"
    )
    recalls = audit_df.groupBy(F.expr(_IS_LOW_DEGREE)).agg(
        *aliased_exprs(recall="avg(least(coalesce(n_found, 0) / degree, 1))")
    )
    return recalls.agg(F.min("recall")).first()[0]
