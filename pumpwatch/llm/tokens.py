"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pumpwatch.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_object_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from pumpwatch.llm.documents import text_bytes

ID_BYTES = 4

_PIECES_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
_BYTES_PER_BATCH = 2**22
_WORDS_PER_BATCH = 256
_WORD_CACHE_SIZE = 600_000


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode ``text`` with a byte-level BPE ``tokenizers`` file, append ``end_id``, and split into pieces.

    Only documents longer than ``capacity`` tokens are split, and only the first piece can be partial. Returns one
    row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``
    (little-endian 32-bit integers). Null or empty text encodes to just ``end_id``. Rows with null or duplicate ids
    are encoded too. Other columns are ignored, and empty input gives empty output. The tokenizer file is read on
    the driver and broadcast to executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_level(json.loads(definition))
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)
    encode = partial(
        _encode_batches, definition=definition_bc, capacity=capacity, end_id=end_id
    )
    return documents.select(documents["doc_id"].cast("long"), text_bytes()).mapInArrow(
        encode, _PIECES_SCHEMA
    )


class _WordEncoder:
    """Tokenizer wrapper that caches token ids per word and produces the same output as the tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(to_object_array(words.dictionary).tolist()).take(words.indices)
        )
        return (
            ids.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_BYTES,
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        if uncached := [word for word in words if word not in self._known]:
            self._known.update(
                zip(
                    uncached,
                    self._tokenized(
                        [word.decode(errors="replace") for word in uncached]
                    ),
                )
            )
        return pa.array([self._known[word] for word in words], pa.large_binary())

    def _tokenized(self, words: list[str]) -> np.ndarray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        id_batches = (
            encode([words[i : i + _WORDS_PER_BATCH]])[0].ids
            for i in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), "<u4")
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            flatten_bytes(pa.array(words))[1],
        )
        return to_object_array(unflatten_bytes(ids, ID_BYTES * id_offsets))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where the byte-level pre-tokenizer always splits.

    These boundaries fall before a space followed by a visible character, and between an ASCII letter and a newline
    or punctuation mark.
    """
    is_letter, is_delimiter, is_visible = np.zeros((3, 256), bool)
    is_letter[list(string.ascii_letters.encode())] = is_delimiter[list(b"\n.,;:!?")] = (
        is_visible[0x21:]
    ) = True
    # Exclude the UTF-8 lead bytes of non-ASCII whitespace characters.
    is_visible[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible.take(data[1:])
    is_boundary[1:-1] |= is_letter.take(data[:-1]) & is_delimiter.take(data[1:])
    return is_boundary


def _require_plain_byte_level(definition: dict) -> None:
    """Validate that only the standard split pattern precedes the BPE merges, as exact per-word encoding requires."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = [
        token | {"bytes": token["content"].encode()}
        for token in definition.get("added_tokens", [])
    ]
    if (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("ByteLevel", False, True)
        or any(definition.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or not token["bytes"].isascii()
            for token in added_tokens
        )
        or any(
            _word_starts(np.frombuffer(token["bytes"] + b"a", np.uint8)).any()
            for token in added_tokens
        )
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE without normalizer, prefix space or padding."
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _WordEncoder(definition.value)
        for row_slice in slices_by_bytes(batch["data"], _BYTES_PER_BATCH):
            ids, offsets = encoder.encode(batch["data"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            n_ids = np.diff(offsets) + 1
            n_pieces = -(-n_ids // capacity)
            doc_idx = np.repeat(np.arange(len(n_ids)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            end = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": unflatten_bytes(
                        ids, ID_BYTES * lengths_to_offsets(length)
                    ).cast(pa.binary()),
                }
            )
