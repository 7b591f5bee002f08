import numpy as np
import pytest

from pumpwatch.llm.multi_index import MultiIndex, Quantizer
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_embeddings_df

DIMENSION = 9


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate clustered vectors, a third of which are identical."""
    rng = np.random.default_rng(1)
    samples = rng.choice(
        3 * rng.standard_normal((40, DIMENSION)), 3000
    ) + rng.standard_normal((3000, DIMENSION))
    samples[::3] = samples[0]
    return samples.astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def table(spark, vectors):
    invalid_vectors = (
        [1.0] * (DIMENSION - 1) + [value] for value in (None, np.nan, -np.inf)
    )
    invalid_rows = [
        *zip(
            range(5000, 6000, 50),
            [None, [], [1.0], [0.0] * DIMENSION, *invalid_vectors],
        ),
        (None, vectors[1].tolist()),
    ]
    duplicate_id_rows = [(50, vectors[50].tolist()), (100, [99.0] * DIMENSION)]
    return make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *invalid_rows, *duplicate_id_rows]
    )


@pytest.fixture(scope="module")
def index(table) -> MultiIndex:
    return MultiIndex.build(table, sample_size=1000)


def brute_force(vectors: np.ndarray) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 50):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def test_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(2)
    quantizer = Quantizer(rng.standard_normal((7, 3)), rng.standard_normal((5, 2)))
    query = rng.standard_normal(5)
    centroids = np.array(
        [[*first, *second] for first in quantizer.first for second in quantizer.second]
    )
    assert (
        list(quantizer.cells_by_distance(query))
        == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    )


def test_exhaustive_search_matches_brute_force_across_shards_and_blocks(
    vectors, table, index
):
    result_df = index.search(
        table.filter("vec_id % 50 = 0"),
        n_entries=10**6,
        shard_size=300,
        block_queries=16,
    )
    assert index.cell_sizes.sum() == len(vectors)
    assert_same_rows(result_df.collect(), brute_force(vectors))


def test_calibrated_search_depth_achieves_high_recall_without_full_scan(
    vectors, table, index
):
    queries_df = table.filter("vec_id % 50 = 0")
    ground_truth = {row[::2] for row in brute_force(vectors)}
    assert len(
        {row[::2] for row in index.search(queries_df).collect()} & ground_truth
    ) >= 0.95 * len(ground_truth)
    assert index.entries_for_recall(queries_df) < len(vectors) / 2

    shallow_search_df = index.search(queries_df, n_entries=1)
    hits = [row[::2] in ground_truth for row in shallow_search_df.collect()]
    assert len(hits) == len(ground_truth) > sum(hits)
    assert index.measure_recall(queries_df, shallow_search_df) == pytest.approx(
        np.mean(hits)
    )


def test_search_with_fewer_than_k_candidates_or_empty_index(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [2.0]), (2, [1.0]), (1, [3.0])])
    assert sorted(
        MultiIndex.build(embeddings_df)
        .search(embeddings_df.filter("vec_id = 0"))
        .collect()
    ) == [(0, 1, 1, 1), (0, 2, 2, 1)]
    assert (
        MultiIndex.build(make_embeddings_df(spark, [])).search(embeddings_df).collect()
        == []
    )


def test_no_queries(spark, index):
    assert index.search(make_embeddings_df(spark, [])).collect() == []
