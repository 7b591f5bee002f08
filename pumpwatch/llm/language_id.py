"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1 and -1 values. For each bit, a logistic classifier on hashed character
n-grams separates the +1 languages from the rest. Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects
the codeword with the lowest loss, weighting each bit by its training accuracy for that language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.llm.batches import to_object_array
from pumpwatch.llm.documents import text_bytes, unique_column_name
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import lookup_join

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_CHARACTERS_PER_BATCH = 2**13

_SAMPLE_RANGE = 2**48
_SHORT_TEXT_CHARACTERS = 40
_SNIPPETS_PER_TASK = 1000
_EPOCHS = 3
_LEARNING_RATE = 0.3

# Odd multiplier for Fibonacci hashing: approximately 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier with codewords, per-bit n-gram weights and decoding weights (``trust``)."""

    languages: Sequence[str]
    code: np.ndarray
    weights: Broadcast
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_per_language: int = 2000,
        passage_characters: int = 600,
    ) -> "LanguageIdentifier":
        """Train a classifier that predicts ``lang`` from ``text``.

        Uses at most ``max_per_language`` passages of ``passage_characters`` characters per language. If a language
        has at least that many texts, they are sampled and one random passage is taken from each. Otherwise, passages
        are taken round-robin until the quota is reached or the texts are exhausted.

        Rows with a null language or no letters are ignored, and duplicate texts count once.
        """
        spark = documents.sparkSession
        with Workspace(spark, "languages") as workspace:
            snippets = workspace.store(
                _sample_snippets(documents, max_per_language, passage_characters)
            )
            counts = dict(snippets.groupBy("lang").count().collect())
            languages = sorted(counts)
            codewords = build_codewords(len(counts))
            targets = dict(zip(languages, codewords))
            n_tasks = max(math.ceil(sum(counts.values()) / _SNIPPETS_PER_TASK), 1)
            weights = spark.sparkContext.broadcast(
                _train_bits(snippets, targets, codewords.shape[1], n_tasks)
            )
            accuracies = np.ones(codewords.shape)
            for lang, bit, accuracy in _compute_bit_accuracies(
                snippets, targets, weights
            ).collect():
                accuracies[languages.index(lang), bit] = accuracy
        return cls(
            languages,
            codewords,
            weights,
            accuracies / accuracies.mean(axis=1, keepdims=True),
        )

    def identify(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Predict each row's language, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. Each row is classified
        independently on its full ``text``. Existing columns with the output names are replaced; all others are
        preserved. Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first.
        """

        @F.arrow_udf("lang_pred STRING, score DOUBLE, ambiguous BOOLEAN")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_mask = _build_letter_mask()
            result_type = pa.struct(
                [
                    ("lang_pred", pa.string()),
                    ("score", pa.float64()),
                    ("ambiguous", pa.bool_()),
                ]
            )
            for batch in batches:
                texts = (
                    data.decode(errors="replace") for data in to_object_array(batch)
                )
                batch_margins = (
                    _compute_margins(text, self.weights.value, letter_mask)
                    for text in texts
                )
                yield pa.array(
                    [self.decode(margins, min_score_gap) for margins in batch_margins],
                    result_type,
                )

        temp_col = unique_column_name(documents, "language")
        predictions = documents.withColumn(temp_col, predict_language(text_bytes()))
        return predictions.withColumns(
            {
                name: F.col(temp_col)[name]
                for name in ("lang_pred", "score", "ambiguous")
            }
        ).drop(temp_col)

    def decode(
        self, margins: np.ndarray | None, min_score_gap: float = 0.5
    ) -> tuple[str, float, bool]:
        """Decode per-bit classifier margins into a language, a score and an ambiguity flag."""
        if margins is None or not self.languages:
            return UNDETERMINED, 0.0, True
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        second_score, best_score = np.sort(np.append(odds, 0) / odds.sum())[-2:]
        return (
            self.languages[losses.argmin()],
            float(best_score),
            bool(best_score - second_score < min_score_gap),
        )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language.

    Uses an exhaustive code for up to six languages, and otherwise the best-separated of 200 random codes.
    """
    if n_languages <= 6:
        splits = np.arange(1, max(2 ** (n_languages - 1), 2), dtype=np.int64)
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample_snippets(
    documents: DataFrame, max_per_language: int, passage_characters: int
) -> DataFrame:
    """Sample up to ``max_per_language`` snippets per language.

    A hash threshold first downsamples each language to about twice its quota, so that no task has to rank every
    text of a large language.
    """
    texts = documents.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    texts = texts.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.expr(f"pmod(xxhash64(text), {_SAMPLE_RANGE})")
    )
    counts = texts.groupBy("lang").agg(F.count_distinct("draw").alias("n_texts"))
    threshold = (2.0 * max_per_language + 100) * _SAMPLE_RANGE / F.col("n_texts")
    sampled_texts = lookup_join(texts, counts, ["lang"]).filter(
        F.col("draw") < threshold
    )
    passages = _extract_passages(
        sampled_texts, max_per_language, passage_characters
    ).distinct()
    round_robin_window = Window.partitionBy("lang").orderBy("turn", "draw", "snippet")
    return passages.withColumn(
        "number", F.row_number().over(round_robin_window)
    ).filter(f"number <= {max_per_language}")


def _extract_passages(texts: DataFrame, quota: int, size: int) -> DataFrame:
    """Extract one ``snippet`` per text for each sampling round (``turn``) it is eligible for.

    For languages with fewer than ``quota`` texts, rounds start at a random passage and wrap around the text. The
    last passage is aligned with the end of the text.
    """
    texts = texts.withColumn(
        "last_start", F.expr(f"greatest(length(text) - {size}, 0)")
    )
    n_passages_expr = f"ceil(last_start / {size}) + 1"
    rounds_expr = f"explode(sequence(0, least({n_passages_expr} - 1, greatest({quota} - n_texts, 0)))) AS turn"
    cyclic_start_expr = (
        f"least(pmod(draw + turn, {n_passages_expr}) * {size}, last_start)"
    )
    start_expr = f"int(1 + if(n_texts < {quota}, {cyclic_start_expr}, pmod(draw, last_start + 1)))"
    passage_expr = f"make_valid_utf8(substring(text, {start_expr}, {size})) AS snippet"
    return texts.selectExpr("*", rounds_expr).selectExpr(
        "lang", "draw", "turn", passage_expr
    )


def _train_bits(
    snippets: DataFrame, targets: dict[str, np.ndarray], n_bits: int, n_tasks: int
) -> np.ndarray:
    """Train the bit classifiers on equal-sized shards in parallel and average the weights (Zinkevich et al., 2010)."""

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = list(
            _featurize_snippets(
                shard.sort_by([("number", "ascending"), ("lang", "ascending")])
            )
        )
        weights, squared_grad_sums = np.zeros((2, 2**_BUCKET_BITS, n_bits), np.float32)
        for lang, buckets, values in examples * _EPOCHS:
            error = 0.5 * (np.tanh(values @ weights[buckets] / 2) - targets[lang])
            gradient = np.outer(values, error.astype(np.float32))
            squared_grad_sums[buckets] += gradient**2
            weights[buckets] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[buckets] + 1e-3)
            )
        bucket, bit = np.nonzero(weights)
        return pa.table({"bucket": bucket, "bit": bit, "weight": weights[bucket, bit]})

    shards = snippets.withColumn("share", F.col("number") % n_tasks).repartition(
        4 * n_tasks, "share"
    )
    shard_weights = shards.groupBy("share").applyInArrow(
        train_shard, "bucket LONG, bit LONG, weight FLOAT"
    )
    bucket, bit, weight_sum = (
        shard_weights.groupBy("bucket", "bit").sum("weight").toArrow().columns
    )
    weights = np.zeros((2**_BUCKET_BITS, n_bits), np.float32)
    weights[bucket.to_numpy(), bit.to_numpy()] = weight_sum.to_numpy() / n_tasks
    return weights


def _featurize_snippets(
    snippets: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (language, buckets, feature values) for each snippet, and for its suffix to simulate short texts."""
    letter_mask = _build_letter_mask()
    for lang, snippet in zip(
        to_object_array(snippets["lang"]), to_object_array(snippets["snippet"])
    ):
        for text in (snippet, snippet[-_SHORT_TEXT_CHARACTERS:]):
            buckets, counts = np.unique(
                _hash_ngrams(text, letter_mask), return_counts=True
            )
            if len(buckets):
                yield lang, buckets, (counts / math.sqrt(counts.sum())).astype(
                    np.float32
                )


def _compute_bit_accuracies(
    snippets: DataFrame, targets: dict[str, np.ndarray], weights: Broadcast
) -> DataFrame:
    """Compute each bit classifier's smoothed accuracy per language."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("hits", pa.list_(pa.bool_()))])
        for batch in batches:
            rows = [
                {
                    "lang": lang,
                    "hits": values @ weights.value[buckets] * targets[lang] > 0,
                }
                for lang, buckets, values in _featurize_snippets(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    evaluations = snippets.mapInArrow(
        evaluate_batches, "lang STRING, hits ARRAY<BOOLEAN>"
    )
    hits = evaluations.selectExpr("lang", "posexplode(hits) AS (bit, hit)")
    return hits.groupBy("lang", "bit").agg(
        F.expr("(count_if(hit) + 1) / (count(*) + 2)")
    )


def _build_letter_mask() -> np.ndarray:
    """Build a boolean lookup table marking which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_ngrams(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Return the hash bucket of every n-gram, after lowercasing and collapsing each run of non-letters to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letter_mask.take(code_points)
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    if len(code_points) == 1:
        return code_points[:0]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> np.uint32(32 - _BUCKET_BITS)


def _compute_margins(
    text: str, weights: np.ndarray, letter_mask: np.ndarray
) -> np.ndarray | None:
    """Return each bit classifier's margin on the full text, or None if the text has no letters."""
    totals, n_ngrams = np.zeros(weights.shape[1]), 0
    for start in range(0, len(text), _CHARACTERS_PER_BATCH):
        buckets = _hash_ngrams(text[start : start + _CHARACTERS_PER_BATCH], letter_mask)
        totals += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        n_ngrams += len(buckets)
    return totals / math.sqrt(n_ngrams) if n_ngrams else None
