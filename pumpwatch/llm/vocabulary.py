"""Exact corpus token counts and the finite emission alphabet of a hidden Markov model.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The end token and the most
frequent words have dedicated symbols; every other word is hashed to a bucket by its last three bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import flatten_bytes, lengths_to_offsets, slices_by_bytes
from pumpwatch.llm.documents import text_bytes
from pumpwatch.llm.workspace import Workspace

BYTES_PER_BATCH = 2**23

# Symbol id layout: suffix buckets from 0, then the end token, then the frequent words.
_N_SUFFIX_BUCKETS = 1021
_END_SYMBOL = _N_SUFFIX_BUCKETS
_MIN_SYMBOL_COUNT = 5


class EncodedTexts(NamedTuple):
    """Concatenated symbols for a batch of texts, with each text's frequent-token statistics and rare words."""

    symbols: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    log_counts: np.ndarray
    rare_words: pa.ListArray


@dataclass(frozen=True)
class Alphabet:
    """The broadcast part of a vocabulary: a bounded number of the most frequent words and their counts.

    ``mass`` is the sum of add-one smoothed token counts per symbol. Each suffix bucket also includes one
    out-of-vocabulary word.
    """

    frequent: Broadcast
    mass: np.ndarray

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode binary texts as symbols. ``log_counts`` is the per-text sum of log10(count + 1)."""
        frequent_words, counts = self.frequent.value
        words, text_idx = _split_words(texts)
        ranks = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
        is_rare = ranks < 0
        symbols = ranks + _END_SYMBOL + 1
        use_suffix = is_rare | (symbols >= len(self.mass))
        symbols[use_suffix] = _hash_suffixes(words.filter(use_suffix))
        n_words, n_rare = (
            np.bincount(idx, minlength=len(texts))
            for idx in (text_idx, text_idx[is_rare])
        )
        log_counts = np.bincount(
            text_idx, np.append(np.log10(counts + 1), 0)[ranks], len(texts)
        )
        return EncodedTexts(
            symbols=np.insert(symbols, np.cumsum(n_words), _END_SYMBOL).astype(
                np.uint16
            ),
            n_tokens=n_words + 1,
            n_known=n_words - n_rare + (self.mass[_END_SYMBOL] > 1),
            log_counts=log_counts + np.log10(self.mass[_END_SYMBOL]),
            rare_words=pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.filter(is_rare)
            ),
        )


@dataclass(frozen=True)
class Vocabulary:
    """Corpus token counts, with frequent words in ``alphabet`` and the rest in ``rare`` (``word``, ``count``)."""

    alphabet: Alphabet
    rare: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(
        cls,
        workspace: Workspace,
        documents: DataFrame,
        max_frequent: int,
        max_word_symbols: int,
    ) -> "Vocabulary":
        """Count every token in ``documents``. The two limits control where counts are stored; none are dropped."""
        if _END_SYMBOL + max_word_symbols >= 2**16:
            raise ValueError(f"max_word_symbols must be below {2**16 - _END_SYMBOL}.")
        partial_counts = documents.select(text_bytes()).mapInArrow(
            _count_words, "word BINARY, symbol INT, count LONG"
        )
        counts = workspace.keep(
            workspace.store(
                partial_counts.groupBy("word", "symbol").agg(
                    *aliased_exprs(count="sum(count)")
                )
            )
        )
        words = counts.filter(f"symbol <> {_END_SYMBOL}")

        # Bucket counts on a log scale so the collected histogram has at most a few hundred rows.
        bucket_expr = "floor(16 * log2(count))"
        histogram = sorted(
            words.selectExpr(f"{bucket_expr} AS level")
            .groupBy("level")
            .count()
            .collect(),
            reverse=True,
        )
        cutoff_idx = np.searchsorted(
            np.cumsum([n_words for _, n_words in histogram]), max_frequent, "right"
        )
        is_frequent = f"{bucket_expr} > {histogram[cutoff_idx].level if cutoff_idx < len(histogram) else -1}"
        frequent = (
            words.filter(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )
        frequent_counts = frequent["count"].to_numpy()

        totals = np.zeros((_END_SYMBOL + 1, 2), np.int64)
        for symbol, *symbol_totals in (
            counts.groupBy("symbol")
            .agg(*aliased_exprs(tokens="sum(count)", words="count(*)"))
            .collect()
        ):
            totals[symbol] = symbol_totals
        mass = totals.sum(axis=1) + 1
        mass[_END_SYMBOL] = totals[_END_SYMBOL, 0] + 1
        word_mass = (
            frequent_counts[frequent_counts >= _MIN_SYMBOL_COUNT][:max_word_symbols] + 1
        )
        np.subtract.at(mass, frequent["symbol"].to_numpy()[: len(word_mass)], word_mass)

        frequent_bc = documents.sparkSession.sparkContext.broadcast(
            (frequent["word"].combine_chunks(), frequent_counts)
        )
        rare = words.filter(f"NOT {is_frequent}").select("word", "count")
        return cls(
            Alphabet(frequent_bc, np.append(mass, word_mass)),
            rare,
            *totals.sum(axis=0).tolist(),
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts into a flat array of lowercased words, and return it with each word's source text index."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        np.repeat(np.arange(len(texts)), word_lists.value_lengths())[is_nonempty],
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    suffix_bytes = (
        data[np.maximum(offsets[1:] - i, offsets[:-1])].astype(np.int32)
        for i in (1, 2, 3)
    )
    return (
        sum(byte << 8 * index for index, byte in enumerate(suffix_bytes))
        % _N_SUFFIX_BUCKETS
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "word": [b""],
                "symbol": pa.array([_END_SYMBOL], pa.int32()),
                "count": [len(batch)],
            }
        )
        for row_slice in slices_by_bytes(batch["data"], BYTES_PER_BATCH):
            words, counts = (
                _split_words(batch["data"][row_slice])[0].value_counts().flatten()
            )
            yield pa.record_batch(
                {"word": words, "symbol": _hash_suffixes(words), "count": counts}
            )
