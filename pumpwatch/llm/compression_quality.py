"""Classify text quality by comparing compressed sizes under dictionaries trained on good and bad text.

Texts are compressed in blocks because a dictionary has little effect once the compressor has seen enough of the text
itself. A text's *compression gain* is the number of bytes the good dictionary saves over the bad one per input byte,
and Platt scaling converts it to a probability. There are four dictionary pairs, each trained with one fold held out,
so that the scaling is fitted on out-of-fold texts.
"""

import random
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.batches import to_object_array
from pumpwatch.llm.documents import bounded_sample, text_bytes
from pumpwatch.llm.workspace import Workspace

_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_FOLDS = range(4)

# Compression gain is noisy for very short texts, so smooth it by adding this many pseudo-bytes at the median gain.
_SMOOTHING_BYTES = 64

# Size both dictionaries for the label with less training text, so each can be filled with recurring strings.
_TEXT_PER_DICTIONARY_BYTE = 3
_MIN_DICTIONARY_BYTES = 4096


class DictionaryPair(NamedTuple):
    """Zstandard dictionaries trained on text labelled 0 (bad) and 1 (good)."""

    bad: bytes
    good: bytes


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier made of dictionary pairs, the median compression gain (``usual``) and Platt scaling parameters."""

    pairs: Sequence[DictionaryPair]
    usual: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 8000,
        dictionary_bytes: int = 2**16,
        text_bytes_per_label: int = 2**23,
    ) -> "CompressionClassifier":
        """Train on a uniform sample of at most ``max_documents`` ids that have a ``quality`` in ``labels``.

        Dictionaries are trained on a label's full texts if they fit in ``text_bytes_per_label``. Otherwise, longer
        texts are downsampled to as many random 1 KB blocks as fit, with at least one per text. Platt scaling is always
        fitted on full texts.

        Null ids, labels other than 0 and 1, and ids with conflicting labels are ignored. Duplicate ids count once, using
        the minimum text. Unless both classes are present, texts score 0 if all examples are bad, and 1 otherwise.
        """
        labelled = (
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        labelled = labelled.filter("label IN (0, 1)").join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = F.broadcast(bounded_sample(labelled, max_documents, "doc_id"))
        texts = documents.select("doc_id", text_bytes()).join(sampled_labels, "doc_id")
        texts = texts.groupBy("doc_id", "label").agg(F.min("data").alias("data"))
        with Workspace(documents.sparkSession, "quality") as workspace:
            with_folds = texts.withColumn(
                "fold", F.pmod(F.xxhash64("doc_id"), F.lit(len(_FOLDS)))
            )
            sample, metrics = workspace.store_with(
                with_folds, n_texts="count(*)", n_good="count_if(label = 1)"
            )
            if metrics["n_good"] in (0, metrics["n_texts"]):
                return cls(
                    [],
                    0.0,
                    0.0,
                    np.inf if metrics["n_good"] == metrics["n_texts"] else -np.inf,
                )
            pairs = _build_dictionaries(
                sample,
                _max_blocks_per_text(sample, text_bytes_per_label),
                dictionary_bytes,
            )
            data = F.col("data")
            out_of_fold = [
                sample.filter(f"fold = {fold}").select(
                    _bytes_saved([pairs[fold]], data), F.length(data), "label"
                )
                for fold in _FOLDS
            ]
            savings, n_bytes, y_true = np.array(
                sorted(reduce(DataFrame.union, out_of_fold).collect())
            ).T
        median_gain = float(np.median(savings / np.maximum(n_bytes, 1)))
        return cls(
            pairs,
            median_gain,
            *_fit_platt_scaling(
                _smoothed_compression_gain(savings, n_bytes, median_gain), y_true
            ),
        )

    def score(self) -> Column:
        """Return the probability that the full ``text`` is good. Null, empty and blank texts score 0."""
        savings = _bytes_saved(self.pairs, text_bytes()) if self.pairs else F.lit(0.0)
        log_odds = (
            _smoothed_compression_gain(savings, F.octet_length("text"), self.usual)
            * self.slope
            + self.intercept
        )
        return F.when(F.col("text").rlike(r"\S"), 1 / (1 + F.exp(-log_odds))).otherwise(
            0.0
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns. A row's score depends only on its text."""
        return documents.filter(self.score() >= threshold)


def _smoothed_compression_gain[Numbers: (Column, np.ndarray)](
    savings: Numbers, n_bytes: Numbers, usual: float
) -> Numbers:
    return (savings + _SMOOTHING_BYTES * usual) / (n_bytes + _SMOOTHING_BYTES)


def _bytes_saved(pairs: Sequence[DictionaryPair], data: Column) -> Column:
    """Return the bytes saved by compressing ``data`` with the good dictionary versus the bad, averaged over ``pairs``."""

    @F.arrow_udf("double")
    def bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            (sign, _build_compressor(dictionary))
            for pair in pairs
            for sign, dictionary in zip((1, -1), pair)
        ]
        for batch in batches:
            texts, savings = to_object_array(batch), 0
            # Process one dictionary at a time to keep its tables in the CPU cache.
            for sign, compressor in compressors:
                savings += sign * np.array(
                    [
                        sum(
                            map(len, map(compressor.compress, _split_into_blocks(text)))
                        )
                        for text in texts
                    ]
                )
            yield pa.array(savings / len(pairs), pa.float64())

    return bytes_saved(data)


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the text into blocks of roughly equal size."""
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * index // n_blocks : len(text) * (index + 1) // n_blocks]
        for index in range(n_blocks)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_dict_id=False,
        write_content_size=False,
    )


def _max_blocks_per_text(sample: DataFrame, max_bytes: int) -> dict[float, int]:
    """Return each label's largest per-text block limit that fits in ``max_bytes``. Shorter texts are used in full."""

    def find_block_limit(lengths: np.ndarray) -> int:
        n_blocks = np.maximum(-(-lengths // _BLOCK_BYTES), 1)
        counts = range(2, n_blocks.max() + 1)
        return 1 + bisect_right(
            counts,
            max_bytes,
            key=lambda count: lengths @ np.minimum(count / n_blocks, 1),
        )

    lengths_by_label = sample.groupBy("label").agg(
        F.sort_array(F.collect_list(F.length("data")))
    )
    return {
        label: find_block_limit(np.array(lengths))
        for label, lengths in lengths_by_label.collect()
    }


def _build_dictionaries(
    sample: DataFrame, blocks_per_text: Mapping[float, int], max_bytes: int
) -> list[DictionaryPair]:
    """Train a dictionary pair per fold on the other folds, sampling up to ``blocks_per_text[label]`` blocks per text.

    Lines shared by multiple texts are excluded. Such boilerplate occurs under both labels, and would bias any short
    text containing it toward whichever dictionary happened to include it.
    """
    sampler = partial(_sample_blocks, counts=blocks_per_text)
    sampled_rows = sorted(
        sample.mapInArrow(
            sampler, "fold LONG, label DOUBLE, seed LONG, blocks ARRAY<BINARY>"
        ).collect()
    )
    doc_frequency = Counter(
        line
        for row in sampled_rows
        for line in set(b"\n".join(row.blocks).split(b"\n"))
    )
    train_data = {(fold, label): [] for fold in _FOLDS for label in (0, 1)}
    for fold, label, _, blocks in sampled_rows:
        filtered_blocks = [
            b"\n".join(line for line in block.split(b"\n") if doc_frequency[line] == 1)
            for block in blocks
        ]
        for other_fold in set(_FOLDS) - {fold}:
            train_data[other_fold, label] += filtered_blocks
    min_train_bytes = min(sum(map(len, blocks)) for blocks in train_data.values())
    size = min(
        max(min_train_bytes // _TEXT_PER_DICTIONARY_BYTE, _MIN_DICTIONARY_BYTES),
        max_bytes,
    )
    return [
        DictionaryPair(
            _dictionary(train_data[fold, 0], size),
            _dictionary(train_data[fold, 1], size),
        )
        for fold in _FOLDS
    ]


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=256, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough data to train on, so fall back to the raw text as the dictionary.
        return b" ".join(blocks)[-size:]


def _sample_blocks(
    batches: Iterator[pa.RecordBatch], counts: Mapping[float, int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds, sampled_blocks = [], []
        for text, label in zip(
            to_object_array(batch["data"]), batch["label"].to_pylist()
        ):
            blocks = _split_into_blocks(text)
            rng = random.Random(text)
            seeds.append(rng.getrandbits(63))
            sampled_blocks.append(rng.sample(blocks, min(counts[label], len(blocks))))
        columns = {
            "seed": pa.array(seeds, pa.int64()),
            "blocks": pa.array(sampled_blocks, pa.list_(pa.binary())),
        }
        yield pa.record_batch(
            {"fold": batch["fold"], "label": batch["label"], **columns}
        )


def _fit_platt_scaling(gains: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept to Platt's smoothed targets using Newton's method with step halving.

    With smoothed targets, extreme gains would flatten the curve, so gains are clipped to lie between the class medians.
    """
    gains = gains.clip(*sorted(np.median(gains[y_true == label]) for label in (0, 1)))
    n_good, stddev = y_true.sum(), gains.std() or 1.0
    targets = np.where(
        y_true == 1, (n_good + 1) / (n_good + 2), 1 / (len(y_true) - n_good + 2)
    )
    design = np.column_stack([gains / stddev, np.ones(len(y_true))])

    def log_loss(weights: np.ndarray) -> float:
        return (np.logaddexp(0, design @ weights) - targets * (design @ weights)).sum()

    weights, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        step = np.linalg.lstsq(
            design.T * (probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
        while (improvement := log_loss(weights) - log_loss(weights + step)) < 0:
            step /= 2
        weights = weights + step
    return float(weights[0] / stddev), float(weights[1])
