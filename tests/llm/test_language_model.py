import math
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from pumpwatch.llm.language_model import LanguageModel
from pumpwatch.llm.markov import HiddenMarkovModel
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, prose

LANGUAGES = ("aa", "bb", "cc")


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = Random(1)
    texts = [prose(rng, rng.randrange(600), language) for language in LANGUAGES * 40]
    return [
        *enumerate([*texts, None, "", "É\xa0A\x0bB \x1c"]),
        (0, texts[0]),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> LanguageModel:
    return LanguageModel.fit(
        make_documents_df(spark, training), max_word_symbols=200, max_frequent=500
    )


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(1)
    hmm = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 1]]
    likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        path_probs = {
            path: hmm.initial[path[0]]
            * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
            * hmm.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, path * 2), prob / likelihoods[-1])
    batch = np.concatenate(sequences), np.array([0, 1, 6]), np.array([1, 5, 3])
    assert hmm.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert hmm.expected_counts(*batch) == pytest.approx(counts)


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark, training, model):
    counts = Counter(token for _, text in training for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [*training, (500, "unheard " * 3000), (501, prose(Random(2), 30_000, "bb"))]

    def compute_expected_stats(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
        )

    scored_df = model.score(make_documents_df(spark, rows))
    assert (model.vocabulary.n_tokens, model.vocabulary.n_distinct) == (
        counts.total(),
        len(counts),
    )
    assert model.vocabulary.rare.count() >= len(counts) - 501
    assert_same_rows(
        scored_df.drop("score").collect(),
        [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows],
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_hmm_outperforms_unigram_baseline_on_unseen_text(spark, model):
    rng = Random(3)
    texts = [prose(rng, 200, language) for language in LANGUAGES]
    concatenated = " ".join(texts)
    shuffled = " ".join(rng.sample(" ".join(texts).split(), 600))
    *monolingual, concatenated, shuffled = sorted(
        model.score(
            make_documents_df(spark, enumerate([*texts, concatenated, shuffled]))
        ).collect()
    )
    assert all(row.score > row.base_score + 0.3 * row.n_tokens for row in monolingual)
    assert concatenated.base_score == pytest.approx(shuffled.base_score)
    assert concatenated.score > shuffled.score + 100


def test_token_probabilities_sum_to_one(spark, training):
    unigram = LanguageModel.fit(
        make_documents_df(spark, training),
        n_states=1,
        n_passes=1,
        max_word_symbols=9,
        max_frequent=99,
    )
    words = sorted({token.decode() for _, text in training for token in tokenize(text)})
    scored_df = unigram.score(
        make_documents_df(spark, enumerate([*words, "unheard"]))
    ).orderBy("doc_id")
    eos_prob, *known_probs, unknown_prob = (
        10**row.score for row in scored_df.collect()
    )
    n_suffix_classes = len(unigram.vocabulary.alphabet.mass) - 9 - 1
    assert eos_prob + (
        sum(known_probs) + n_suffix_classes * unknown_prob
    ) / eos_prob == pytest.approx(1)


def test_empty_training_and_scoring_input(spark):
    untrained = LanguageModel.fit(make_documents_df(spark, []), n_passes=1)
    row = untrained.score(make_documents_df(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert untrained.score(make_documents_df(spark, [])).collect() == []
