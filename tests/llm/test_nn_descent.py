from collections import Counter

import numpy as np
import pytest

from pumpwatch.llm.nn_descent import find_embedding_duplicates
from tests.llm.corpus import find_connected_components, make_embeddings_df, min_non_null

DIMENSION = 24
INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * DIMENSION,
    *([1.0] * (DIMENSION - 1) + [value] for value in (None, np.nan, np.inf)),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors = zip(*rows)
    vectors = np.array(vectors, np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = vectors @ vectors.T >= 0.95
    min_ids = [
        min_non_null(ids[n] for n in component)
        for component in find_connected_components(len(rows), np.argwhere(adjacency))
    ]
    return [
        (vec_id, n - 1, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(1), min_ids)
    ]


def make_near_duplicates(
    rng: np.random.Generator, originals: np.ndarray, cosine: float
) -> np.ndarray:
    unit_vectors = originals / np.linalg.norm(originals, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(originals.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_matches_brute_force_on_clusters_chains_duplicates_and_invalid_vectors(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((500, DIMENSION))
    clusters = [
        centroid + 0.1 * rng.standard_normal((n, DIMENSION))
        for centroid, n in zip(base_vectors, [150, 20, 3, 1])
    ]
    chain = [
        np.cos(angle) * base_vectors[7] + np.sin(angle) * base_vectors[8]
        for angle in np.arange(0, 3, 0.2)
    ]
    duplicates = [
        base_vectors[9],
        base_vectors[9],
        1e30 * base_vectors[9],
        clusters[1][0],
    ]
    vectors = (
        np.vstack([base_vectors, *clusters, chain, duplicates])
        .astype(np.float32)
        .tolist()
    )
    rows = [
        *enumerate(vectors),
        (10, vectors[10]),
        (None, vectors[11]),
        (12, vectors[13]),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS, 9000))

    actual = find_embedding_duplicates(
        make_embeddings_df(spark, rows + invalid_rows), list_size=4, tile_size=64
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(
        brute_force(rows) + [(n, 0, n, True) for n, _ in invalid_rows]
    )
    assert {row.audited_recall for row in actual} == {1}


def test_failed_recall_audit_adds_hyperplanes_or_raises(spark):
    rng = np.random.default_rng(2)
    originals = rng.standard_normal((300, 256))
    near_duplicates = originals + 0.27 * rng.standard_normal(originals.shape)
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.vstack([originals, near_duplicates]).tolist())
    )
    minimal_options = {"n_tables": 1, "list_size": 1, "min_recall": 0.9}
    assert (
        find_embedding_duplicates(embeddings_df, **minimal_options)
        .filter("n_links = 1")
        .count()
        >= 0.9 * 600
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        find_embedding_duplicates(embeddings_df, **minimal_options, max_rounds=2)


def test_lsh_finds_isolated_pairs_without_audit_retries(spark):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((600, 256))
    # With a low threshold, LSH separates as many pairs in this small table as with a high one on millions of rows.
    embeddings_df = make_embeddings_df(
        spark,
        enumerate(
            np.vstack([originals, make_near_duplicates(rng, originals, 0.52)]).tolist()
        ),
    )
    result_df = find_embedding_duplicates(
        embeddings_df, threshold=0.5, list_size=1, min_recall=0
    )
    assert result_df.filter("n_links = 1").count() == 1200


def test_audit_expands_sample_to_measure_rare_pair_recall_separately_from_dense_clusters(
    spark,
):
    rng = np.random.default_rng(4)
    originals = rng.standard_normal((20, 128))
    clusters = np.repeat(
        rng.standard_normal((30, 128)), 20, axis=0
    ) + 0.01 * rng.standard_normal((600, 128))
    embeddings_df = make_embeddings_df(
        spark,
        enumerate(
            np.vstack(
                [originals, make_near_duplicates(rng, originals, 0.951), clusters]
            ).tolist()
        ),
    )
    actual = find_embedding_duplicates(
        embeddings_df, n_tables=1, list_size=1, min_recall=0, audit_size=10
    ).collect()
    pair_recall = sum(row.n_links for row in actual if row.vec_id < 40) / 40
    assert pair_recall < 1
    assert actual[0].audited_recall == pytest.approx(pair_recall)


def test_matches_brute_force_on_isolated_pairs_in_dense_cluster_below_threshold(spark):
    rng = np.random.default_rng(5)
    cluster = rng.standard_normal(128) + 0.4 * rng.standard_normal((400, 128))
    rows = list(
        enumerate(
            np.vstack([cluster, make_near_duplicates(rng, cluster[:100], 0.96)])
            .astype(np.float32)
            .tolist()
        )
    )
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, rows), list_size=1, min_recall=0, tile_size=16
    ).collect()
    assert sum(row.n_links for row in actual) == 200
    assert Counter(row[:4] for row in actual) == Counter(brute_force(rows))


def test_recall_is_null_without_duplicates(spark):
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(np.eye(DIMENSION).tolist())), audit_size=1
    ).collect()
    assert [(row.n_links, row.audited_recall) for row in actual] == [
        (0, None)
    ] * DIMENSION


def test_empty_input(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).collect() == []
