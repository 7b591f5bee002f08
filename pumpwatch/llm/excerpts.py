"""Split documents into short overlapping excerpts, keyed so that identical strings always get the same key.

A *window* is a string of the minimum repeat length. Its *anchor* is the substring with the lowest hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003), which depends only on the window's contents. An *excerpt* is the text covered
by a run of consecutive windows that share an anchor. Every window belongs to exactly one excerpt, and identical
windows have identical anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.batches import (
    flatten_bytes,
    to_object_array,
    run_offsets,
    slices_by_bytes,
)
from pumpwatch.llm.documents import DOCUMENT_KEY, key_columns, text_bytes
from pumpwatch.llm.workspace import Workspace
from pumpwatch.operators.joins import salted_join

_BYTES_PER_BATCH = 2**20
_EXCERPTS_PER_BATCH = 2**16
_BANDS = 9

# Odd multiplier for Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing-based excerpt extraction with a sliding window of ``window`` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes."""
        return min(max(self.window // 3, 1), 32)

    @property
    def n_leads(self) -> int:
        """Number of possible anchor offsets within a window. The anchor's offset is called the window's *lead*."""
        return min(self.window - self.anchor_bytes + 1, _BANDS**2)

    def shared_excerpts(self, workspace: Workspace, documents: DataFrame) -> DataFrame:
        """Return the excerpts whose anchor occurs more than once in the corpus. Only these can contain a repeat.

        Anchors are counted before any text is shuffled. The output columns are ``anchor``, ``digest``, the location
        (``doc``, ``variant``, ``start``), ``length``, the first window's ``lead``, and the bytes as ``data``. Among
        duplicate excerpts, at least one has ``data`` populated; it may be null for the others.
        """
        texts = documents.select(*key_columns(), text_bytes()).filter(
            f"length(data) >= {self.window}"
        )
        anchors = workspace.store(
            texts.mapInArrow(
                self._find_anchors, "doc LONG, variant LONG, anchor LONG, run LONG"
            )
        )
        shared_anchors = workspace.store(
            anchors.groupBy("anchor")
            .agg(*aliased_exprs(n_rows="count(*)"))
            .filter("n_rows > 1")
        )
        candidates = salted_join(
            anchors,
            shared_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
            key_counts=shared_anchors,
        )
        runs = workspace.store(
            candidates.groupBy(*DOCUMENT_KEY).agg(
                *aliased_exprs(runs="collect_set(run)")
            )
        )
        workspace.release(anchors, shared_anchors)
        schema = "anchor LONG, digest BINARY, doc LONG, variant LONG, start LONG, length LONG, lead LONG, data BINARY"
        excerpts = workspace.store(
            texts.join(runs.hint("merge"), DOCUMENT_KEY).mapInArrow(self._cut, schema),
            codec="zstd",
        )
        workspace.release(runs)
        return excerpts

    def split(self, excerpts: DataFrame, n_leads: int) -> tuple[DataFrame, int]:
        """Split excerpts spanning at most ``n_leads`` leads into bands by lead. Return the parts and the band width.

        All windows in a band cover a common byte range around the anchor, which becomes their longer, more selective
        anchor. For a band with a single lead, that range is the whole window. Each part records its source excerpt's
        digest as ``parent`` and its offset in that excerpt as ``shift``.
        """
        width = -(-n_leads // _BANDS)
        last_lead_expr = f"lead - (length(data) - {self.window})"
        band_start_expr = f"explode(sequence(({last_lead_expr}) DIV {width} * {width}, lead, {width})) AS low"
        bands = excerpts.selectExpr("*", band_start_expr).selectExpr(
            "*", f"least(low + {width}, {self.n_leads}) - 1 AS high"
        )
        bands = bands.selectExpr("*", "greatest(lead - high, 0) AS shift")
        parts = bands.selectExpr(
            f"xxhash64(low, substring(data, lead - low + 1, {self.window} - (high - low))) AS anchor",
            f"substring(data, shift + 1, {self.window} + lead - shift - low) AS data",
            "lead - shift AS lead",
            "named_struct('doc', first.doc, 'variant', first.variant, 'start', first.start + shift) AS first",
            "recurs",
            "digest AS parent",
            "shift",
        )
        return parts.selectExpr("*", "unhex(md5(data)) AS digest"), width

    def _find_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch["data"], _BYTES_PER_BATCH):
                anchors, runs = zip(
                    *map(self._runs, to_object_array(batch["data"][rows]))
                )
                row_indices = np.repeat(
                    np.arange(rows.start, rows.stop),
                    [len(text_runs) for text_runs in runs],
                )
                key_arrays = {
                    name: batch[name].take(row_indices) for name in DOCUMENT_KEY
                }
                yield pa.record_batch(
                    {
                        **key_arrays,
                        "anchor": np.concatenate(anchors),
                        "run": np.concatenate(runs),
                    }
                )

    def _runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's anchor hashes and their window runs, each bit-packed as (start, window count, lead)."""
        words = _sliding_uint64_view(text)
        n_windows = len(text) - self.window + 1
        starts, anchor_positions = [], []
        for batch_start in range(0, n_windows, _BYTES_PER_BATCH):
            n_hashes = min(_BYTES_PER_BATCH, n_windows - batch_start) + self.n_leads - 1
            hashes = self._hashes(words, slice(batch_start, batch_start + n_hashes))
            sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(
                batch_start, batch_start + n_hashes, dtype=np.uint64
            )
            min_keys = _sliding_minimum(sort_keys, self.n_leads)
            change_indices = run_offsets(min_keys)[:-1]
            starts.append(change_indices + batch_start)
            anchor_positions.append(
                (min_keys[change_indices] & _LOW_32_BITS_MASK).astype(np.int64)
            )
        starts = np.concatenate(starts)
        anchor_positions = np.concatenate(anchor_positions)
        distinct_indices = run_offsets(anchor_positions)[:-1]
        starts = starts[distinct_indices]
        anchor_positions = anchor_positions[distinct_indices]
        runs = (
            starts << 16
            | np.diff(starts, append=n_windows) << 8
            | anchor_positions - starts
        )
        return self._hashes(words, anchor_positions).view(np.int64), runs

    def _hashes(self, words: np.ndarray, positions: slice | np.ndarray) -> np.ndarray:
        """Hash the anchor-length substring at each position."""
        if self.anchor_bytes < 8:
            return (
                words[positions] & np.uint64(256**self.anchor_bytes - 1)
            ) * _HASH_MULTIPLIER
        hashes = words[self.anchor_bytes - 8 :][positions] * _HASH_MULTIPLIER
        for offset in range(0, self.anchor_bytes - 8, 8):
            hashes = (
                hashes ^ hashes >> np.uint64(32) ^ words[offset:][positions]
            ) * _HASH_MULTIPLIER
        return hashes

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_bytes(batch["data"], 8 * _BYTES_PER_BATCH):
                yield from self._cut_texts(batch[rows])

    def _cut_texts(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flatten_bytes(texts["data"])
        data = data.tobytes()
        words = _sliding_uint64_view(data)
        all_runs = texts["runs"].flatten().to_numpy()
        all_row_indices = np.repeat(
            np.arange(len(texts)), texts["runs"].value_lengths()
        )
        for batch_start in range(0, len(all_runs), _EXCERPTS_PER_BATCH):
            runs, row_indices = (
                values[batch_start : batch_start + _EXCERPTS_PER_BATCH]
                for values in (all_runs, all_row_indices)
            )
            start, length, lead = (
                runs >> 16,
                (runs >> 8 & 255) + self.window - 1,
                runs & 255,
            )
            buffer_start = offsets[row_indices] + start
            excerpts = [
                data[low:high]
                for low, high in zip(
                    buffer_start.tolist(), (buffer_start + length).tolist()
                )
            ]
            digests = pa.array(list(map(xxhash.xxh3_128_digest, excerpts)), pa.binary())
            is_duplicate = np.ones(len(runs), bool)
            is_duplicate[
                np.unique(digests.dictionary_encode().indices, return_index=True)[1]
            ] = False
            yield pa.record_batch(
                {
                    "anchor": self._hashes(words, buffer_start + lead).view(np.int64),
                    "digest": digests,
                    **{name: texts[name].take(row_indices) for name in DOCUMENT_KEY},
                    "start": start,
                    "length": length,
                    "lead": lead,
                    "data": pa.array(excerpts, pa.binary(), mask=is_duplicate),
                }
            )


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
