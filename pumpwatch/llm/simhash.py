"""Near-duplicate document detection with SimHash and an inverted index on (position, byte).

Fingerprints within Hamming distance ``d`` have matching bytes at ``8 - d`` or more positions. The index holds a
posting list per (position, byte). Pairs that share at least ``8 - d`` posting lists are candidates, which are then
verified by exact Hamming distance.

There are only 2,048 posting lists, so the index is sharded by the bytes at a pair's first three matching positions.
Oversized shards are split repeatedly on the next matching position. Every similar pair shares at least one shard,
so there are no false negatives, and the work per fingerprint does not grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import (
    slices_by_weight,
    to_object_array,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from pumpwatch.llm.clusters import min_value_per_component
from pumpwatch.llm.documents import (
    attach,
    doc_id_from_key,
    key_columns,
    text_bytes,
    unique_column_name,
)
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import salted_join

_FINGERPRINT_BYTES = 8

# Shards keyed on fewer bytes would be oversized in any large corpus, so their sizes are not computed.
_INITIAL_SHARD_DEPTH = 3

_SHINGLES_PER_BATCH = 2**15
_PAIR_COUNTS_PER_BATCH = 2**20
_BLOCK_ROWS = 4096


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` space-joined words is
    hashed with XXH64 (seed 42), and a bit is set if it is set in more than half of the hashes. A shorter text forms
    a single shingle. Null texts and texts without words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_object_array(texts)],
            pa.int64(),
        )

    return simhash(text_bytes())


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts without
    words form one group. Duplicate input rows produce duplicate output rows. Rows with a null id are grouped
    normally, and a group with only null ids gets a null ``component_id``. Other columns are ignored, and empty input
    gives empty output. ``shard_size`` tunes the work per task and does not affect the result.
    """
    with Workspace(documents.sparkSession, "simhash") as workspace:
        fingerprints, groups = _fingerprint_and_group(
            workspace, documents, shingle_words, max_distance, shard_size
        )
        joined = salted_join(
            workspace.keep(fingerprints),
            workspace.keep(groups),
            ["node"],
            key_counts=groups,
        )
        return joined.select(
            "doc_id",
            F.col("node").alias("fingerprint"),
            doc_id_from_key("first.doc").alias("component_id"),
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 512,
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by row hash.
    """
    with Workspace(documents.sparkSession, "simhash") as workspace:
        groups = workspace.keep(
            _fingerprint_and_group(
                workspace, documents, shingle_words, max_distance, shard_size
            )[1]
        )
    joined, key_col = attach(
        documents, groups.filter("value = first").select("first.*")
    )
    row_number_col = unique_column_name(joined, "number")
    non_text_cols = F.struct(
        *(f"`{column}`" for column in documents.drop("text").columns)
    )
    window = Window.partitionBy(f"{key_col}.doc", f"{key_col}.variant").orderBy(
        F.xxhash64(F.to_json(non_text_cols))
    )
    ranked = joined.filter(F.col(key_col).isNotNull()).withColumn(
        row_number_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def find_similar_fingerprints(
    workspace: Workspace, fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return pairs (``node``, ``other``) within ``max_distance`` bits, given distinct fingerprints in ``node``.

    The result may contain duplicate pairs. Shard splitting stops when ``max_distance + 1`` byte positions remain
    unmasked, which caps a shard at 256 ** (max_distance + 1) fingerprints regardless of corpus size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES - 1:
        raise ValueError(
            f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 2}."
        )
    max_depth = _FINGERPRINT_BYTES - max_distance - 1
    oversized = fingerprints.selectExpr("node", "0L AS mask", "0 AS next_position")
    final_shards = []
    for depth in range(1, max_depth + 1):
        entries = oversized = _split_shards(
            oversized, last_position=depth - 1 + max_distance
        )
        if depth < min(_INITIAL_SHARD_DEPTH, max_depth):
            continue
        shard_sizes = (
            entries.groupBy("shard")
            .agg(*aliased_exprs(n_rows="count(*)"))
            .filter("n_rows > 1")
        )
        shard_sizes, metrics = workspace.store_with(
            shard_sizes, largest="coalesce(max(n_rows), 0)"
        )
        entries = workspace.store(
            salted_join(entries, shard_sizes, ["shard"], key_counts=shard_sizes)
        )
        if depth == max_depth or metrics["largest"] <= shard_size:
            final_shards.append(entries)
            break
        final_shards.append(entries.filter(f"n_rows <= {shard_size}"))
        oversized = entries.filter(f"n_rows > {shard_size}")
    shards = (
        reduce(DataFrame.union, final_shards)
        .select("shard", "mask", "node")
        .repartition("shard")
    )
    find_pairs = partial(_count_filter, max_distance=max_distance)
    return shards.sortWithinPartitions("shard").mapInArrow(
        find_pairs, "node LONG, other LONG"
    )


def _fingerprint_and_group(
    workspace: Workspace,
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and the minimum document key per fingerprint (``value``) and its group (``first``)."""
    fingerprints = workspace.store(
        documents.select(
            "doc_id", *key_columns(), fingerprint(shingle_words).alias("node")
        )
    )
    nodes = workspace.store(
        fingerprints.groupBy("node").agg(
            *aliased_exprs(value="min(struct(doc, variant))", n_rows="count(*)")
        )
    )
    components = min_value_per_component(
        workspace,
        nodes,
        find_similar_fingerprints(workspace, nodes, max_distance, shard_size),
    )
    groups = nodes.join(components, "node", "left").withColumn(
        "first", F.coalesce("least", "value")
    )
    return fingerprints, workspace.store(groups.drop("least"))


def _split_shards(entries: DataFrame, last_position: int) -> DataFrame:
    """Explode each fingerprint into one sub-shard per byte position where a similar fingerprint could next match."""
    return (
        entries.selectExpr(
            "node",
            "mask",
            f"explode(sequence(next_position, {last_position})) AS position",
        )
        .selectExpr(
            "node",
            "mask | shiftleft(255L, 8 * position) AS mask",
            "position + 1 AS next_position",
        )
        .withColumn("shard", F.expr("xxhash64(mask, node & mask)"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(42))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(digests) // _FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _count_filter(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs that share enough posting lists within a shard, then verify their Hamming distance."""
    for block in rebatch_by_key(batches, "shard", _BLOCK_ROWS):
        nodes, masks = block["node"].to_numpy(), block["mask"].to_numpy()
        is_unmasked = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
        min_matches = is_unmasked.sum(axis=1) - max_distance
        postings, posting_idx, n_following = _build_posting_lists(
            block["shard"].to_numpy(), nodes, is_unmasked
        )
        for probes in slices_by_weight(n_following.sum(axis=1), _PAIR_COUNTS_PER_BATCH):
            probe_idx = posting_idx[probes].ravel()
            counts = n_following[probes].ravel()
            pair_keys = (
                np.repeat(postings[probe_idx], counts) * len(nodes)
                + postings[concat_ranges(probe_idx + 1, counts)]
            )
            pairs, n_matches = np.unique(pair_keys, return_counts=True)
            left, right = (
                nodes[idx]
                for idx in divmod(
                    pairs[n_matches >= min_matches[pairs // len(nodes)]], len(nodes)
                )
            )
            is_similar = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                {"node": left[is_similar], "other": right[is_similar]}
            )


def _build_posting_lists(
    shards: np.ndarray, nodes: np.ndarray, is_unmasked: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return row indices sorted by (shard, position, byte), plus each (row, position)'s index in that array and
    the number of rows after it in its posting list. That count is zero for positions in the shard key.
    """
    shard_idx = np.unique(shards, return_inverse=True)[1]
    posting_keys = (
        shard_idx[:, None] * _FINGERPRINT_BYTES + np.arange(_FINGERPRINT_BYTES)
    ) * 256 + nodes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    order = np.argsort(posting_keys.ravel(), kind="stable")
    offsets = run_offsets(posting_keys.ravel()[order])
    posting_idx = np.argsort(order).reshape(-1, _FINGERPRINT_BYTES)
    n_following = (
        np.repeat(offsets[1:], np.diff(offsets))[posting_idx] - posting_idx - 1
    )
    return order // _FINGERPRINT_BYTES, posting_idx, n_following * is_unmasked
