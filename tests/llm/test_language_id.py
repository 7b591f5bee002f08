from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from pumpwatch.llm import language_id
from pumpwatch.llm.language_id import LanguageIdentifier, build_codewords
from tests.building import make_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    prose,
    add_conflicting_columns,
)


def fit(spark, rows: list[tuple], **options) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        add_conflicting_columns(make_df(spark, "lang STRING, text STRING", rows)),
        **options,
    )


def identify(spark, identifier: LanguageIdentifier, texts: list) -> list[tuple]:
    rows = (
        identifier.identify(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score, row.ambiguous) for row in rows]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = Random(1)
    rows = [
        (language, prose(rng, 150, language))
        for language in SYLLABLES
        for _ in range(60)
    ]
    edge_cases = [
        (None, "no language"),
        ("zz", None),
        ("zz", "123 !"),
        *[("aa", "one text many times")] * 2000,
    ]
    return fit(spark, rows + edge_cases, max_per_language=50)


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, identifier):
    rng = Random(2)
    samples = [
        (language, prose(rng, n, language))
        for language in SYLLABLES
        for n in [8, 30, 300] * 5 + [20_000]
    ]
    samples += [
        (language, "!! ".join(text.split()).upper())
        for language, text in samples
        if language != "cc"
    ]
    predictions = identify(spark, identifier, [text for _, text in samples])
    assert identifier.languages == list(SYLLABLES)
    assert [language for language, *_ in predictions] == [
        language for language, _ in samples
    ]
    assert all(
        0.5 < score <= 1 and not ambiguous for _, score, ambiguous in predictions
    )


def test_prediction_uses_full_text(spark, identifier):
    rng = Random(3)
    assert (
        identify(
            spark, identifier, [f"{prose(rng, 3000, 'aa')} {prose(rng, 30_000, 'dd')}"]
        )[0][0]
        == "dd"
    )


@pytest.mark.parametrize(
    ("options", "size"), [({}, 600), ({"passage_characters": 400}, 400)]
)
def test_rare_language_samples_extra_passages_up_to_quota_or_full_text(
    spark, monkeypatch, options, size
):
    train, passages = language_id._train_bits, []
    monkeypatch.setattr(
        language_id,
        "_train_bits",
        lambda *args: passages.extend(args[0].collect()) or train(*args),
    )
    # Every character in the synthetic text is unique, so the distinct count measures how much of it was sampled.
    rare_text = "".join(map(chr, range(0x4E00, 0x4E00 + 3100)))
    rng = Random(4)
    rows = [
        (language, prose(rng, 1000, language)) for language in ["aa"] * 30 + ["bb"] * 3
    ]
    fit(
        spark,
        [*rows, ("gg", rare_text), ("gg", rare_text)],
        max_per_language=10,
        **options,
    )
    assert len(
        {char for row in passages if row.lang == "gg" for char in row.snippet}
    ) == len(rare_text)
    assert (
        sorted(Counter(row.draw for row in passages if row.lang == "aa").values())
        == [1] * 10
    )
    assert sorted(
        Counter(row.draw for row in passages if row.lang == "bb").values()
    ) == [3, 3, 4]
    assert {len(row.snippet) for row in passages} == {size}


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        identify(spark, identifier, [None, "", " 12 !? ½ 😀"]) == [("und", 0, True)] * 3
    )


def test_preserves_rows_and_extra_columns(spark, identifier):
    docs_df = make_documents_df(spark, [(None, "ción"), (None, "ción")])
    assert (
        identifier.identify(docs_df).select("doc_id", "language", "lang_pred").collect()
        == [(None, "extra", "dd")] * 2
    )
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


def test_decode_corrects_bit_errors_and_flags_ties(identifier):
    first, second = 4 * identifier.code[:2]
    assert identifier.decode(np.where(np.arange(len(first)) < 4, -first, first))[
        ::2
    ] == ("aa", False)
    uniform_identifier = LanguageIdentifier(
        identifier.languages,
        identifier.code,
        identifier.weights,
        np.ones_like(identifier.trust),
    )
    assert uniform_identifier.decode((first + second) / 2) == (
        "aa",
        pytest.approx(0.5, abs=0.01),
        True,
    )


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (60, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, distance
):
    codewords = build_codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_fit_with_single_language_or_empty_input(spark):
    assert identify(spark, fit(spark, [("aa", "a")]), ["word"]) == [("aa", 1, False)]
    assert identify(spark, fit(spark, []), ["word"]) == [("und", 0, True)]
