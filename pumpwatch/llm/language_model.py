"""A hidden Markov language model, trained on a full corpus with Baum-Welch and scored with the forward algorithm.

States emit symbols (see ``vocabulary``). When several words share a symbol, its probability is divided among them
in proportion to their counts plus one. This bounds the size of the HMM's parameter matrices while still giving every
word in the corpus its own probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import (
    slices_by_weight,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from pumpwatch.llm.documents import text_bytes
from pumpwatch.llm.markov import HiddenMarkovModel
from pumpwatch.llm.vocabulary import BYTES_PER_BATCH, Alphabet, EncodedTexts, Vocabulary
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import salted_join

_TOKENS_PER_BATCH = 2**18
_SCORES_SCHEMA = "doc_id LONG, n_tokens LONG, n_known LONG, log_counts DOUBLE, log_symbols DOUBLE, rare_words ARRAY<BINARY>"


@dataclass(frozen=True)
class LanguageModel:
    """A language model consisting of the training token counts and a fitted HMM."""

    vocabulary: Vocabulary
    states: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_states: int = 8,
        n_passes: int = 6,
        segment_tokens: int = 256,
        max_word_symbols: int = 2**14,
        max_frequent: int = 2**18,
    ) -> "LanguageModel":
        """Count the tokens in the ``text`` column, then run ``n_passes`` Baum-Welch iterations over all of them.

        Each iteration accumulates expected counts per partition and sums them in Spark. Training splits texts into
        segments of ``segment_tokens`` tokens to bound the memory used by the backward pass. At most ``max_frequent``
        word counts are broadcast; the rest stay in a DataFrame. Null texts are treated as empty, and rows are not
        deduplicated. Empty input produces a model that treats every token as unknown.
        """
        with Workspace(documents.sparkSession, "language-model") as workspace:
            vocabulary = Vocabulary.count(
                workspace, documents, max_frequent, max_word_symbols
            )
            encode_fn = partial(
                _encode_segments,
                alphabet=vocabulary.alphabet,
                segment_tokens=segment_tokens,
            )
            segments = workspace.store(
                documents.select(text_bytes()).mapInArrow(encode_fn, "symbols BINARY")
            )
            hmm = HiddenMarkovModel.starting_guess(vocabulary.alphabet.mass, n_states)
            for _ in range(n_passes):
                hmm = HiddenMarkovModel.from_counts(
                    _expected_counts(segments, hmm), vocabulary.alphabet.mass
                )
        return cls(vocabulary, hmm)

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log-likelihood of each document.

        The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
        probability of the full text) and ``base_score`` (the same under a unigram model with add-one smoothing).

        A null or empty text is scored as just the end token. Rows are scored independently, even if their IDs are
        null or duplicated. Other columns are ignored, and empty input produces an empty result.
        """
        score_fn = partial(
            _score_batches, alphabet=self.vocabulary.alphabet, states=self.states
        )
        scored = documents.select(
            F.col("doc_id").cast("long"), text_bytes()
        ).mapInArrow(score_fn, _SCORES_SCHEMA)
        with Workspace(documents.sparkSession, "language-model") as workspace:
            scored = workspace.store(
                scored.withColumn("row", F.monotonically_increasing_id())
            )
            rare_counts = salted_join(
                scored.selectExpr("row", "explode(rare_words) AS word"),
                self.vocabulary.rare,
                ["word"],
            )
            rare_counts = rare_counts.groupBy("row").agg(
                *aliased_exprs(n_rare="count(*)", log_rare="sum(log10(count + 1))")
            )
            log_counts_expr = "log_counts + coalesce(log_rare, 0)"
            log_total = math.log10(
                self.vocabulary.n_tokens + self.vocabulary.n_distinct + 1
            )
            score_cols = aliased_exprs(
                n_known="n_known + coalesce(n_rare, 0)",
                base_score=f"{log_counts_expr} - n_tokens * {log_total!r}D",
                score=f"{log_counts_expr} + log_symbols",
            )
            return workspace.keep(
                workspace.store(
                    scored.join(rare_counts, "row", "left").select(
                        "doc_id", "n_tokens", *score_cols
                    )
                )
            )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, segment_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices_by_bytes(batch["data"], BYTES_PER_BATCH):
            symbols, n_tokens, *_ = alphabet.encode(batch["data"][rows])
            offsets = np.append(
                np.flatnonzero(concat_ranges(0, n_tokens) % segment_tokens == 0),
                len(symbols),
            )
            yield pa.record_batch(
                {
                    "symbols": unflatten_bytes(
                        symbols, symbols.itemsize * offsets
                    ).cast(pa.binary())
                }
            )


def _expected_counts(segments: DataFrame, states: HiddenMarkovModel) -> np.ndarray:
    """Run one Baum-Welch E-step. Only a single model-sized count matrix is collected to the driver."""
    n_symbols, n_states = states.emission.shape
    shape = (1 + n_states + n_symbols, n_states)
    columns = [f"state_{i}" for i in range(n_states)]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            data, offsets = flatten_bytes(batch["symbols"])
            starts = offsets // 2
            lengths = np.diff(offsets) // 2
            for rows in slices_by_weight(lengths, _TOKENS_PER_BATCH):
                counts += states.expected_counts(
                    data.view(np.uint16), starts[rows], lengths[rows]
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *columns]
        )

    partial_counts = segments.mapInArrow(
        accumulate_counts,
        ", ".join(["row LONG", *(f"{column} DOUBLE" for column in columns)]),
    )
    rows, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("row").sum(*columns).toArrow().columns
    )
    totals = np.zeros(shape)
    totals[rows] = np.column_stack(sums)
    return totals


def _score_batches(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet, states: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    # Divide emissions by symbol mass so that converting to a word probability only needs a factor of count + 1.
    scaled_hmm = HiddenMarkovModel(
        states.initial, states.transition, states.emission / alphabet.mass[:, None]
    )
    for batch in filter(len, batches):
        chunks = [
            alphabet.encode(batch["data"][rows])
            for rows in slices_by_bytes(batch["data"], BYTES_PER_BATCH)
        ]
        *numeric_fields, rare_words = zip(*chunks)
        texts = EncodedTexts(
            *map(np.concatenate, numeric_fields), pa.concat_arrays(rare_words)
        )
        log_symbols = scaled_hmm.log10_likelihoods(
            texts.symbols, lengths_to_offsets(texts.n_tokens), texts.n_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": texts.n_tokens,
                "n_known": texts.n_known,
                "log_counts": texts.log_counts,
                "log_symbols": log_symbols,
                "rare_words": texts.rare_words,
            }
        )
