"""N-best SentencePiece segmentation of full texts, with exact decoding.

A text's lattice narrows to a single node between words, so it splits into small independent segments. The forward
Viterbi pass runs once per distinct segment in a batch and also computes the score margin between its two best paths.
The text's N best paths can only deviate from the best path in the N - 1 segments with the smallest margins, so the
backward A* search is limited to those segments and gives the same result as searching the full lattice.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.batches import (
    slices_by_weight,
    unflatten_bytes,
    flatten_bytes,
    to_object_array,
    lengths_to_offsets,
    slices_by_bytes,
)
from pumpwatch.llm.lattice import Lattice

_SEGMENTATIONS_SCHEMA = (
    "doc_id LONG, rank INT, score DOUBLE, ids ARRAY<INT>, round_trip BOOLEAN"
)
_BYTES_PER_BATCH = 2**23
_LATTICE_BYTES = 2**17
_OUTPUT_BYTES = 2**19

# Longer segments would stall the vectorized Viterbi pass, so they always use the A* search instead.
_SHORT_SEGMENT_LENGTH = 40


def encode_n_best(documents: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """Return the ``n_best`` segmentations of each row: ``doc_id``, one-based ``rank``, piece ``ids``, total model
    ``score``, and ``round_trip`` (whether the ids decode back to the exact text).

    Texts with fewer than ``n_best`` segmentations return all of them; null or empty text has one empty segmentation.
    Ties are broken deterministically for a given text. Invalid UTF-8 bytes are replaced before encoding.
    All rows are encoded, including those with null or duplicate ids. Other columns are ignored. Empty input returns an
    empty result. The model file is loaded on the driver and broadcast to executors.

    Paths are ranked by score, as in a unigram model. For a BPE model, the best path may differ from merge-based output.
    """
    text_col = (
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary").alias("data")
    )
    encode_partition = partial(
        _encode_batches, model=_broadcast_model(documents, model_path), n_best=n_best
    )
    return documents.select(F.col("doc_id").cast("long"), text_col).mapInArrow(
        encode_partition, _SEGMENTATIONS_SCHEMA
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the piece ``ids`` into a ``text`` column, preserving other columns.

    Null ``ids`` decode to null. Control pieces produce no output, null or out-of-range ids map to the unknown piece,
    and byte pieces that form invalid UTF-8 become the replacement character.
    """
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        texts = [
            data.decode(errors="replace")
            for data in _decode(Lattice(**model.value), ids)
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))

    return df.withColumn("text", decode_udf("ids"))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(Lattice.load(model_path)))


def _decode(lattice: Lattice, id_lists: pa.Array) -> list[bytes]:
    ids = id_lists.flatten().fill_null(lattice.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(lattice.surfaces)), ids, lattice.unknown_id)
    data, offsets = flatten_bytes(
        pa.array(lattice.surfaces, pa.large_binary()).take(ids)
    )
    texts = unflatten_bytes(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
    )
    return [text.removeprefix(lattice.leading_space) for text in to_object_array(texts)]


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, n_best: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lattice = Lattice(**model.value)
        for input_slice in slices_by_bytes(batch["data"], _BYTES_PER_BATCH):
            doc_ids, texts = batch[input_slice].columns
            segmented_texts = _SegmentedTexts(lattice, texts)
            for output_slice in slices_by_bytes(texts, _OUTPUT_BYTES):
                row_indices, ranks, scores, paths = zip(
                    *(
                        (row_idx, rank, *path)
                        for row_idx in range(output_slice.start, output_slice.stop)
                        for rank, path in enumerate(
                            segmented_texts.n_best(row_idx, n_best), 1
                        )
                    )
                )
                row_indices = np.array(row_indices)
                ids = pa.array(paths, pa.list_(pa.int32()))
                decoded = pa.array(_decode(lattice, ids), texts.type)
                columns = [
                    doc_ids.take(row_indices),
                    np.int32(ranks),
                    np.float64(scores),
                    ids,
                ]
                column_names = ["doc_id", "rank", "score", "ids", "round_trip"]
                yield pa.record_batch(
                    [*columns, pc.equal(decoded, texts.take(row_indices))], column_names
                )


class _SegmentedTexts:
    """A batch of texts split into segments, with the Viterbi path precomputed for each short segment."""

    def __init__(self, lattice: Lattice, texts: pa.Array):
        prefixed_texts = [
            text and lattice.leading_space + text for text in to_object_array(texts)
        ]
        data, offsets = flatten_bytes(pa.array(prefixed_texts, pa.large_binary()))
        is_boundary = lattice.bottlenecks(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        self._lattice = lattice
        self._data = data
        self._cuts = boundaries
        self._firsts = np.searchsorted(boundaries, offsets)

        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        lengths = pc.binary_length(segments.dictionary).to_numpy()
        short_indices = np.flatnonzero(lengths <= _SHORT_SEGMENT_LENGTH)
        ids = [np.zeros(0, np.int32)]
        n_ids = np.zeros(len(lengths), np.int64)
        scores = np.zeros(len(lengths))
        margins = np.full(len(lengths), -np.inf)
        for block in slices_by_weight(lengths[short_indices], _LATTICE_BYTES):
            indices = short_indices[block]
            best_ids, path_offsets, scores[indices], margins[indices] = (
                lattice.best_two(*flatten_bytes(segments.dictionary.take(indices)))
            )
            n_ids[indices] = np.diff(path_offsets)
            ids.append(best_ids)
        paths, path_offsets = flatten_bytes(
            unflatten_bytes(np.concatenate(ids), 4 * lengths_to_offsets(n_ids)).take(
                segments.indices
            )
        )
        self._ids = paths.view(np.int32)
        self._id_bounds = path_offsets // 4
        self._scores = scores[segments.indices]
        self._losses = margins[segments.indices]

    def n_best(self, text_idx: int, n: int) -> Iterator[tuple[float, np.ndarray]]:
        """Search the text's long and lowest-margin segments, and splice each result into the Viterbi path."""
        start, end = self._firsts[text_idx : text_idx + 2]
        margins = self._losses[start:end]
        search_indices = start + np.sort(
            np.argsort(margins, kind="stable")[: np.count_nonzero(margins < 0) + n - 1]
        )
        fixed_score = self._scores[start:end].sum() - self._scores[search_indices].sum()
        search_indices = search_indices.tolist()
        fixed_ranges = zip(
            [start, *(idx + 1 for idx in search_indices)], [*search_indices, end]
        )
        fixed_paths = [
            self._ids[self._id_bounds[low] : self._id_bounds[high]]
            for low, high in fixed_ranges
        ]
        segments = [
            self._data[self._cuts[idx] : self._cuts[idx + 1]].tobytes()
            for idx in search_indices
        ]
        for score, segment_paths in self._lattice.n_best(segments, n):
            parts = [part for pair in zip(fixed_paths, segment_paths) for part in pair]
            yield fixed_score + score, np.concatenate(
                [*parts, fixed_paths[-1]], dtype=np.int32
            )
