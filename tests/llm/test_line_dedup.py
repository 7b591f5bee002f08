import re
from collections import Counter
from fractions import Fraction
from functools import partialmethod
from random import Random

import pytest

from pumpwatch.llm.line_dedup import remove_similar_lines, find_similar_lines
from pumpwatch.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_distinct_documents,
    prose,
)


def words(line: str) -> set[str]:
    return set(re.findall(r"[^ \t\r]+", line))


def jaccard(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b))


def brute_force_line_dedup(
    sorted_docs: list[tuple], threshold: str
) -> dict[tuple, tuple]:
    """Return the cleaned text, original line count and removed line indices for each document."""
    seen, results = [], {}
    for doc_id, text in sorted_docs:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line_words in enumerate(map(words, lines)):
            if line_words and any(
                jaccard(line_words, earlier_words) >= Fraction(threshold)
                for earlier_words in seen
            ):
                removed.append(line_index)
            seen.append(line_words)
        cleaned_text = text and "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[doc_id, text] = (cleaned_text, len(lines), tuple(removed))
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    base_lines = [prose(rng, n) for n in (4, 5, 9, 10, 20, 45, 75, 90, 300)]

    def generate_line() -> str:
        if rng.random() < 0.3:
            return " ".join(rng.choices("abcdefg", k=rng.randrange(9)))
        tokens = rng.choice(base_lines).split()
        return apply_random_edits(
            rng,
            " ".join(tokens[rng.randrange(len(tokens) // 5 + 1) :]),
            rng.randrange(len(tokens) // 7 + 2),
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 12)))
        for _ in range(120)
    ]
    long_line = " ".join(map(str, range(5000)))
    texts += [
        None,
        "",
        "\n\n \n",
        "x\ty\r\ny  x\nX y\n",
        f"{long_line}\n{long_line} end",
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, texts[2]),
        (None, texts[3]),
        (None, "only here\nonly here"),
    ]


@pytest.mark.parametrize(
    ("threshold", "tuning"), [("0.8", {}), ("0.55", {"rarity_bits": 4, "tile_size": 8})]
)
def test_line_dedup_matches_brute_force(spark, rows, threshold, tuning):
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_line_dedup(sort_distinct_documents(docs_df), threshold)
    cleaned_df = remove_similar_lines(docs_df, float(threshold), **tuning)
    actual = [
        (row.doc_id, row.text, row.n_lines, tuple(row.removed_lines), row.line)
        for row in cleaned_df.collect()
    ]
    assert Counter(actual) == Counter((row[0], *expected[row], "extra") for row in rows)
    assert cleaned_df.columns == docs_df.columns


def test_threshold_is_inclusive_and_removed_lines_still_match(spark, no_broadcast):
    chain_df = make_documents_df(
        spark, [(1, "a b c d"), (2, "other\na b c d e"), (3, "b c d e"), (4, "a b c x")]
    )
    assert sorted(find_similar_lines(chain_df).collect()) == [
        (2, 1, 1, 0, 0.8),
        (3, 0, 2, 1, 0.8),
    ]


def test_large_duplicate_cluster_avoids_pair_explosion_and_python_udfs(
    spark, monkeypatch
):
    row_counts, plans = [], []

    def record_plan_and_count(workspace, original_method, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        result = original_method(workspace, df, **options)
        row_counts.append((result[0] if isinstance(result, tuple) else result).count())
        return result

    for name in ("store", "checkpoint"):
        monkeypatch.setattr(
            Workspace,
            name,
            partialmethod(record_plan_and_count, getattr(Workspace, name)),
        )
    rng = Random(2)
    line = prose(rng, 60)
    cleaned_df = remove_similar_lines(
        make_documents_df(
            spark, ((n, apply_random_edits(rng, line, 1)) for n in range(2000))
        ),
        rarity_bits=14,
    )
    assert cleaned_df.where("text <> ''").select("doc_id").collect() == [(0,)]
    assert max(row_counts) < 20 * 2000
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))


def test_empty_input(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
