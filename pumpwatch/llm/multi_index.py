"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantized with its own codebook, and the pair of centroids is the vector's *cell*. A query
probes cells in order of summed distance until it has enough candidates, which are reranked by exact distance. The
number of candidates needed depends on the data, so it is calibrated against brute force. Cells are packed into shards
of bounded size, with large cells split across shards, and each shard is cogrouped with blocks of its queries.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import (
    to_object_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from pumpwatch.llm.documents import bounded_sample
from pumpwatch.llm.vectors import (
    nullify_invalid_vectors,
    most_common_dimension,
    to_matrix,
)
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import Lookup, lookup_join

_NEIGHBOURS_SCHEMA = "query_id LONG, vec_id LONG, cell LONG, score DOUBLE"
_MEAN_CELL_SIZE = 16
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 15
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Quantizer:
    """A product quantizer with one codebook of centroids for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Quantizer":
        """Run a few k-means iterations on each half. Less accurate centroids affect search time, not recall."""
        return cls(
            *(
                _fit_centroids(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from every vector to every centroid, one matrix per half."""
        return list(
            map(
                _squared_distances,
                np.array_split(vectors, 2, axis=1),
                (self.first, self.second),
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, using the multi-sequence algorithm with a heap of centroid pairs."""
        first, second = (
            sorted(zip(half[0].tolist(), range(half.size)))
            for half in self.distances(query[None])
        )
        frontier = [(first[0][0] + second[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield first[i][1] * len(second) + second[j][1]
            if j + 1 < len(second):
                heapq.heappush(frontier, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(frontier, (first[i + 1][0] + second[0][0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: a quantizer, its cell sizes and the stored ``entries`` (``vec_id``, ``vector``, ``cell``).

    Index rows and query rows are validated the same way. A row is dropped if its ``vec_id`` is null, or if its
    ``embedding`` is null, zero, non-finite or not of the index's most common dimension. Rows are deduplicated by id,
    keeping the minimum vector. Other columns are ignored, and an empty index or query table returns an empty result.
    """

    quantizer: Quantizer
    cell_sizes: np.ndarray
    entries: DataFrame

    @classmethod
    def build(cls, embeddings: DataFrame, sample_size: int = 32768) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_size`` vectors, and index every row."""
        dimension = most_common_dimension(embeddings)
        with Workspace(embeddings.sparkSession, "multi-index") as workspace:
            valid_vectors = workspace.store(_clean_vectors(embeddings, dimension))
            sample = to_matrix(
                bounded_sample(valid_vectors, sample_size, "vec_id").toArrow()[
                    "vector"
                ],
                dimension,
            )
            quantizer = Quantizer.fit(
                sample,
                min(
                    math.isqrt(valid_vectors.count() // _MEAN_CELL_SIZE) + 1,
                    _MAX_CENTROIDS,
                ),
            )

            @F.arrow_udf("long")
            def assign_cells(vectors: pa.Array) -> pa.Array:
                blocks = np.array_split(
                    to_matrix(vectors, dimension), len(vectors) // _ROWS_PER_BATCH + 1
                )
                return pa.array(
                    np.concatenate([quantizer.cells(block) for block in blocks])
                )

            entries = workspace.keep(
                workspace.store(
                    valid_vectors.withColumn("cell", assign_cells("vector"))
                )
            )
        cells, counts = entries.groupBy("cell").count().toArrow().columns
        sizes = np.zeros(len(quantizer.first) * len(quantizer.second), np.int64)
        sizes[cells.to_numpy()] = counts.to_numpy()
        return cls(quantizer, sizes, entries)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        n_entries: int | None = None,
        shard_size: int = 8192,
        block_queries: int = 1024,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

        The score is the exact Euclidean distance. Ties go to the smaller id, and the entry with the query's own id
        is excluded. Whole cells are probed until there are ``n_entries`` candidates, which defaults to the result of
        ``entries_for_recall``. Each task holds about ``shard_size`` entries and ``block_queries`` queries.
        """
        n_entries = max(
            self.entries_for_recall(queries, k) if n_entries is None else n_entries,
            k + 1,
        )
        dimension = self.quantizer.dimension
        spark = queries.sparkSession
        route_queries = partial(
            _route_queries_to_shards,
            self.quantizer,
            self.cell_sizes,
            n_entries,
            shard_size,
        )
        schema = "shard LONG, query_id LONG, vector ARRAY<DOUBLE>, cells ARRAY<INT>"
        with Workspace(spark, "multi-index") as workspace:
            routed_queries = workspace.keep(
                workspace.store(
                    _clean_vectors(queries, dimension).mapInArrow(route_queries, schema)
                )
            )
        block_counts = Lookup.measure(
            routed_queries.groupBy("shard").agg(
                *aliased_exprs(n_blocks=f"ceil(count(*) / {block_queries})")
            )
        )
        routed_queries = lookup_join(
            routed_queries, block_counts, ["shard"]
        ).selectExpr("*", "pmod(xxhash64(query_id), n_blocks) AS block")

        sizes = self.cell_sizes
        layout = pa.table(
            {
                "cell": np.arange(len(sizes)),
                "size": sizes,
                "before": lengths_to_offsets(sizes)[:-1],
            }
        )
        entries = self.entries.join(
            F.broadcast(spark.createDataFrame(layout.filter(sizes > 0))), "cell"
        )
        entries = entries.withColumn(
            "shard", F.expr(f"(before + pmod(xxhash64(vec_id), size)) DIV {shard_size}")
        )
        entries = lookup_join(entries, block_counts, ["shard"]).selectExpr(
            "shard",
            "explode(sequence(0, n_blocks - 1)) AS block",
            "cell",
            "vec_id",
            "vector",
        )

        def rerank(shard: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return _rerank(shard.sort_by("cell"), shard_queries, dimension, k)

        cogrouped = entries.groupBy("shard", "block").cogroup(
            routed_queries.drop("n_blocks").groupBy("shard", "block")
        )
        return _select_top_k(
            cogrouped.applyInArrow(rerank, _NEIGHBOURS_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")

    def entries_for_recall(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.99,
        audit_size: int = 128,
    ) -> int:
        """Estimate how many entries a search must scan to reach the target ``recall``.

        Ground truth is computed by brute force for up to ``audit_size`` queries and up to as many indexed vectors.
        """
        sources = (
            _clean_vectors(queries, self.quantizer.dimension),
            self.entries.drop("cell"),
        )
        query_sample, index_sample = (
            bounded_sample(df, audit_size, "vec_id") for df in sources
        )
        eval_queries = (
            query_sample.union(index_sample).dropDuplicates(["vec_id"]).toArrow()
        )
        ground_truth = self._brute_force(eval_queries, k).toArrow()
        depths = []
        for query_id, vector in zip(
            eval_queries["vec_id"].to_numpy(),
            to_matrix(eval_queries["vector"], self.quantizer.dimension),
        ):
            cell_distances = np.add.outer(
                *self.quantizer.distances(vector[None])
            ).ravel()
            for cell in ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]:
                depths.append(
                    self.cell_sizes[cell_distances <= cell_distances[cell]].sum()
                    - self.cell_sizes[cell]
                    + 1
                )
        return int(np.quantile(depths, recall, method="higher")) if depths else 0

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int = 10, audit_size: int = 256
    ) -> float:
        """Return the recall@k of ``results`` against brute force, on a sample of at most ``audit_size`` queries."""
        eval_queries = bounded_sample(
            _clean_vectors(queries, self.quantizer.dimension),
            audit_size,
            "vector",
            "vec_id",
        ).toArrow()
        retrieved = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
        ground_truth = self._brute_force(eval_queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        dimension = self.quantizer.dimension
        queries = queries.rename_columns({"vec_id": "query_id"})

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(pa.table(batch), queries, dimension, k).to_batches()

        return _select_top_k(self.entries.mapInArrow(scan, _NEIGHBOURS_SCHEMA), k)


def _clean_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    return (
        nullify_invalid_vectors(embeddings, dimension)
        .dropna()
        .groupBy("vec_id")
        .agg(*aliased_exprs(vector="min(vector)"))
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)")
    return candidates.withColumn("rank", rank).filter(f"rank <= {k}")


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :n_centroids
    ]
    blocks = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in sample.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _route_queries_to_shards(
    quantizer: Quantizer,
    cell_sizes: np.ndarray,
    n_entries: int,
    shard_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each query, emit one row per shard that contains any of its probed cells."""
    sizes = cell_sizes.tolist()
    offsets = lengths_to_offsets(cell_sizes)
    first_shard = offsets[:-1] // shard_size
    last_shard = (offsets[1:] - 1) // shard_size
    for batch in batches:
        for query_id, query in zip(
            batch["vec_id"].to_pylist(), to_matrix(batch["vector"], quantizer.dimension)
        ):
            cells, n_candidates = [], 0
            for cell in filter(sizes.__getitem__, quantizer.cells_by_distance(query)):
                cells.append(cell)
                if (n_candidates := n_candidates + sizes[cell]) >= n_entries:
                    break
            if cells:
                cells = np.sort(cells).astype(np.int32)
                n_shards = last_shard[cells] - first_shard[cells] + 1
                shards = concat_ranges(first_shard[cells], n_shards)
                shard_offsets = run_offsets(shards)
                yield pa.record_batch(
                    {
                        "shard": shards[shard_offsets[:-1]],
                        "query_id": [query_id] * (len(shard_offsets) - 1),
                        "vector": [query] * (len(shard_offsets) - 1),
                        "cells": pa.ListArray.from_arrays(
                            shard_offsets, np.repeat(cells, n_shards)
                        ),
                    }
                )


def _rerank(entries: pa.Table, queries: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries by exact distance. If ``queries`` has a ``cells`` column, only those
    cells are searched and ``entries`` must be sorted by cell; otherwise all entries are searched.
    """
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = to_matrix(entries["vector"], dimension)
    cells_per_query = (
        to_object_array(queries["cells"])
        if "cells" in queries.column_names
        else [None] * len(queries)
    )
    results = [(ids[:0], ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, probed_cells in zip(
        queries["query_id"].to_numpy(),
        to_matrix(queries["vector"], dimension),
        cells_per_query,
    ):
        if probed_cells is None:
            rows = np.arange(len(ids))
        else:
            starts = np.searchsorted(cells, probed_cells)
            rows = concat_ranges(
                starts, np.searchsorted(cells, probed_cells, "right") - starts
            )
        rows = rows[ids[rows] != query_id]
        differences = vectors[rows] - query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        top_k_with_ties = np.flatnonzero(
            distances
            <= (np.partition(distances, k - 1)[k - 1] if len(rows) > k else np.inf)
        )
        top_k = top_k_with_ties[
            np.lexsort((ids[rows[top_k_with_ties]], distances[top_k_with_ties]))[:k]
        ]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                cells[rows[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "cell", "score"],
    )
