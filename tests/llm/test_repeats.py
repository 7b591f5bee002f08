import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pumpwatch.llm.repeats import remove_repeats, find_repeat_groups
from pumpwatch.llm.suffix_array import find_maximal_repeats
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    sort_distinct_documents,
    prose,
)


def brute_force_remove_repeats(
    sorted_docs: list[tuple], min_length: int
) -> dict[tuple, tuple]:
    """Return the remaining bytes and the removed (start, length) spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted_docs:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = tuple(
            (match.start(), len(match[0]))
            for match in re.finditer(b"\x01+", removed_mask.tobytes())
        )
        results[doc_id, text] = (
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            spans,
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    passages = [prose(rng, n, "bb") for n in (6, 12, 17, 20, 60, 200)]

    def generate_fragment() -> str:
        passage = rng.choice(passages)
        choices = [
            passage,
            passage[rng.randrange(20) :],
            apply_random_edits(rng, passage, 1),
            prose(rng, 5, "ee"),
        ]
        return rng.choice(
            [*choices, rng.choice(["\0", "ab", "ñu "]) * rng.randrange(160)]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(8)))
        for _ in range(150)
    ]
    digits = "".join(rng.choices("0123456789", k=160))
    texts += [
        None,
        "",
        digits[:80],
        digits[80:],
        digits,
        digits[:99],
        digits[:100],
        "z" * 70_000,
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (4, texts[9]),
        (None, texts[5]),
        (None, prose(rng, 50) * 2),
    ]


@pytest.mark.parametrize(
    ("min_length", "anchor_size"), [(100, 1024), (100, 2), (7, 20), (250, 1024)]
)
def test_remove_repeats_matches_brute_force(spark, rows, min_length, anchor_size):
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_remove_repeats(sort_distinct_documents(docs_df), min_length)
    cleaned_df = remove_repeats(
        docs_df, min_length, whole_characters=False, anchor_size=anchor_size
    )
    actual = [
        (row.doc_id, row.text, bytes(row.kept), tuple(row.removed_spans), row.data)
        for row in cleaned_df.collect()
    ]
    assert Counter(actual) == Counter((*row, *expected[row], "extra") for row in rows)
    assert cleaned_df.columns == docs_df.columns


def test_handles_long_texts_and_preserves_utf8_character_boundaries(spark):
    long_text = Random(2).randbytes(700_000).hex()
    shared_text = "x" + prose(Random(3), 40) + "x"
    texts = [long_text, f"<{long_text}>", f"é{shared_text}é", f"ѩ{shared_text}è"]
    cleaned_df = remove_repeats(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.kept.decode() for row in cleaned_df.collect()] == [
        long_text,
        "<>",
        texts[2],
        "ѩè",
    ]


def test_repeat_group_lists_every_occurrence_of_its_substring(spark, rows):
    texts = [(text or "").encode() for _, text in rows[:40]]
    groups = defaultdict(list)
    for *group_key, doc_id, start in find_repeat_groups(
        make_documents_df(spark, rows[:40])
    ).collect():
        groups[tuple(group_key)].append((doc_id, start))
    for (doc_id, start, length), members in groups.items():
        pattern = re.compile(
            b"(?=%b)" % re.escape(texts[doc_id][start : start + length])
        )
        occurrences = [
            (n, match.start())
            for n, text in enumerate(texts)
            for match in pattern.finditer(text)
        ]
        assert sorted(members) == occurrences
        assert (
            occurrences[0] == (doc_id, start) and len(occurrences) > 1 and length >= 100
        )
    assert max(map(len, groups.values())) > 10


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=2, max_size=9), st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(excerpts):
    occurrences = defaultdict(list)
    for excerpt_id, (text, is_duplicated) in enumerate(excerpts):
        for copy_id in range(1 + is_duplicated):
            with_sentinels = [(excerpt_id, copy_id), *text, (excerpt_id, copy_id)]
            for start in range(len(text)):
                for end in range(start + 2, len(text) + 1):
                    occurrences[text[start:end]].append(
                        (
                            (excerpt_id, start),
                            with_sentinels[start],
                            with_sentinels[end + 1],
                        )
                    )
    contexts = {
        substring: list(map(set, zip(*matches)))
        for substring, matches in occurrences.items()
    }
    expected = [
        (len(s), sorted(positions))
        for s, (positions, left, right) in contexts.items()
        if min(len(left), len(right)) > 1
    ]

    texts, is_duplicated = zip(*excerpts)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    repeats = find_maximal_repeats(
        data, np.array([len(text) for text in texts]), np.array(is_duplicated), 2
    )
    members = zip(repeats.excerpt, repeats.offset)
    groups = [
        (length, sorted(next(members) for _ in range(n)))
        for length, n in zip(repeats.length, repeats.n_members)
    ]
    assert sorted(groups) == sorted(expected)


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
