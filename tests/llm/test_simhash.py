import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from pumpwatch.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pumpwatch.llm.workspace import Workspace
from tests.building import make_df
from tests.llm.corpus import (
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    min_non_null,
    prose,
)


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    originals = [prose(rng, 1200) for _ in range(3)]
    texts = [
        apply_random_edits(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(12)
    ]
    texts += [
        "",
        " \t\r\n\x0b\x0c",
        None,
        "One",
        "one  TWO",
        "É a\xa0b\x1cc d e",
        "a b c d",
        prose(rng, 40_000),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, "same id, other text"),
        (None, texts[13]),
        (None, "no id at all"),
    ]


def expected_groups(rows: list[tuple]) -> tuple[list[int], list[frozenset]]:
    fingerprints = [simhash(text) for _, text in rows]
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return fingerprints, find_connected_components(len(rows), similar_pairs)


def test_fingerprints_and_groups_match_brute_force(spark, rows):
    fingerprints, groups = expected_groups(rows)
    expected = [
        (row[0], signed(fingerprints[n]), min_non_null(rows[m][0] for m in groups[n]))
        for n, row in enumerate(rows)
    ]
    assert Counter(
        map(tuple, find_near_duplicate_groups(make_documents_df(spark, rows)).collect())
    ) == Counter(expected)
    assert any(len({fingerprints[n] for n in group}) > 2 for group in groups)


def test_keeps_one_unmodified_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    min_ids = [
        min_non_null(rows[n][0] for n in group)
        for group in set(expected_groups(rows)[1])
    ]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(min_ids)
    assert deduped_df.exceptAll(docs_df).count() == 0


@pytest.mark.parametrize(("max_distance", "shard_size"), [(2, 4), (3, 2000), (0, 2000)])
def test_finds_all_similar_pairs_in_dense_clusters(spark, max_distance, shard_size):
    rng = Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(900)
    )
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    with Workspace(spark, "test") as workspace:
        nodes_df = make_df(
            spark, "node LONG", [(signed(value),) for value in fingerprints]
        )
        actual = find_similar_fingerprints(
            workspace, nodes_df, max_distance, shard_size
        ).collect()
    assert set(map(frozenset, actual)) == {
        frozenset(map(signed, pair)) for pair in similar_pairs
    }


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
