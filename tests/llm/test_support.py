"""Test the helpers for temporary tables, sampling, batching and connected components."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pumpwatch.llm import clusters
from pumpwatch.llm.batches import rebatch_by_key
from pumpwatch.llm.documents import bounded_sample
from pumpwatch.llm.workspace import Workspace
from tests.building import make_df
from tests.llm.corpus import make_documents_df, sort_distinct_documents


def test_workspace_cleans_up_its_tables_unless_retained(spark):
    with pytest.raises(OSError, match="stopped midway"), Workspace(
        spark, "test"
    ) as workspace:
        retained_df = workspace.keep(workspace.store(spark.range(3)))
        temp_df = workspace.store(spark.range(3))
        temp_file = Path(urlparse(temp_df.inputFiles()[0]).path)
        raise OSError("stopped midway")
    assert retained_df.count() == 3
    assert temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not temp_file.parent.exists()


def test_workspace_cleans_up_its_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("*/*"))
    with Workspace(spark, "test") as workspace:
        checkpointed_df, n_partitions = workspace.checkpoint(spark.range(0, 6, 1, 3))
        assert (checkpointed_df.count(), n_partitions) == (6, 3)
        assert set(checkpoint_dir.glob("*/*")) > initial_paths
    assert set(checkpoint_dir.glob("*/*")) == initial_paths


def test_documents_are_ordered_by_id_with_nulls_last(spark):
    docs_df = make_documents_df(spark, [(None, "a"), (2, "b"), (-5, None), (2, "b")])
    assert sort_distinct_documents(docs_df) == [(-5, None), (2, "b"), (None, "a")]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), 40, "id").collect()
        for n_partitions in (1, 7)
    )
    assert len(single_partition) == 40
    assert single_partition == multi_partition


@given(st.lists(st.integers(0, 6)), st.integers(1, 5), st.integers(1, 9))
def test_rebatch_preserves_rows_without_splitting_key_groups(
    keys, batch_rows, block_rows
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    blocks = [
        block["key"].to_pylist() for block in rebatch_by_key(batches, "key", block_rows)
    ]
    assert sum(blocks, []) == sorted(keys)
    assert all(previous[-1] != current[0] for previous, current in pairwise(blocks))
    assert all(len(block) <= block_rows or len(set(block)) == 1 for block in blocks)


def test_components_merge_across_locally_contracted_blocks(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_BLOCK_LINKS", 10)
    edges_df = make_df(
        spark, "node LONG, other LONG", [*pairwise(range(30)), (41, 40), (40, 41)]
    ).repartition(4)
    with Workspace(spark, "test") as workspace:
        result_df = clusters.min_value_per_component(
            workspace,
            spark.range(50).selectExpr("id AS node", "-id AS value"),
            edges_df,
        )
        assert dict(result_df.collect()) == dict.fromkeys(range(30), -29) | {
            40: -41,
            41: -41,
        }
