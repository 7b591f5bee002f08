from collections import Counter
from random import Random

import pytest

from pumpwatch.llm import compression_quality
from pumpwatch.llm.compression_quality import CompressionClassifier
from tests.building import make_df
from tests.llm.corpus import make_documents_df, junk, prose, add_conflicting_columns


def make_labels_df(spark, rows):
    return add_conflicting_columns(make_df(spark, "doc_id LONG, quality INT", rows))


def scores(spark, classifier: CompressionClassifier, texts: list) -> list[float]:
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", classifier.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def classifier(spark) -> CompressionClassifier:
    rng = Random(1)
    rows = [(n, prose(rng, 300) if n % 4 else junk(rng, 300)) for n in range(400)]
    edge_case_rows = [(None, "no id"), (400, None), (401, ""), rows[1], rows[1]]
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (5, 7),
        (400, 1),
        (401, 0),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(400)] + edge_case_labels
    )
    return CompressionClassifier.fit(
        make_documents_df(spark, rows + edge_case_rows), labels_df, max_documents=300
    )


def test_classifies_unseen_texts(spark, classifier):
    rng = Random(2)
    lengths = [40, 200, 1000] * 20 + [200_000]
    assert min(scores(spark, classifier, [prose(rng, n) for n in lengths])) >= 0.7
    assert max(scores(spark, classifier, [junk(rng, n) for n in lengths])) < 0.3


def test_score_reflects_entire_text(spark, classifier):
    rng = Random(3)
    texts = [prose(rng, 500) + junk(rng, 20_000), junk(rng, 500) + prose(rng, 20_000)]
    bad_tail_score, good_tail_score = scores(spark, classifier, texts)
    assert bad_tail_score < 0.3 < 0.7 < good_tail_score


@pytest.mark.parametrize(
    ("options", "good_blocks"), [({}, 5), ({"text_bytes_per_label": 80_000}, 2)]
)
def test_fit_uses_full_text_when_within_per_label_byte_budget(
    spark, monkeypatch, options, good_blocks
):
    build_dictionary = compression_quality._dictionary
    captured_samples = []
    monkeypatch.setattr(
        compression_quality,
        "_dictionary",
        lambda *args: captured_samples.append(args[0]) or build_dictionary(*args),
    )
    rng = Random(5)
    rows = [(n, (junk if n < 4 else prose)(rng, 2000)[:5000]) for n in range(40)]
    labels_df = make_labels_df(spark, [(n, int(n >= 4)) for n in range(40)])
    CompressionClassifier.fit(
        make_documents_df(spark, rows), labels_df, max_documents=40, **options
    )
    n_bad_bytes, n_good_bytes = (
        sum(map(len, set().union(*captured_samples[label::2]))) for label in (0, 1)
    )
    assert (n_bad_bytes, n_good_bytes) == (4 * 5000, 36 * good_blocks * 1000)


def test_blank_texts_score_zero_and_tiny_texts_score_as_majority_class(
    spark, classifier
):
    *blank_scores, tiny_score = scores(spark, classifier, [None, "", " \n", "é"])
    assert blank_scores == [0] * 3
    assert 0.7 <= tiny_score <= 1


def test_filter_preserves_columns_and_duplicate_rows(spark, classifier):
    rng = Random(4)
    good_text = prose(rng, 200)
    df = make_documents_df(
        spark, [(1, good_text), (1, good_text), (None, good_text), (2, junk(rng, 200))]
    )
    assert Counter(classifier.keep_good(df).collect()) == Counter(
        df.filter(df.text == good_text).collect()
    )
    assert classifier.keep_good(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("known", "expected"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, expected):
    model = CompressionClassifier.fit(
        make_documents_df(spark, [(1, "a")][: len(known)]), make_labels_df(spark, known)
    )
    assert scores(spark, model, ["a", None]) == [expected, 0]


def test_two_training_examples_produce_valid_scores(spark):
    model = CompressionClassifier.fit(
        make_documents_df(spark, [(1, "a"), (2, "")]),
        make_labels_df(spark, [(1, 1), (2, 0)]),
    )
    assert all(
        0 <= score <= 1 for score in scores(spark, model, ["a", "b" * 5000, None])
    )
