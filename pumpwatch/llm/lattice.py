"""Viterbi and n-best search over the piece lattice of a SentencePiece model.

Nodes are byte offsets, edges are pieces, and a path's score is the sum of its piece scores. A character with no piece
of its own can fall back to byte pieces, scored with SentencePiece's unknown-character penalty.
"""

from bisect import insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from pumpwatch.llm.batches import concat_ranges, run_offsets

# SentencePiece's whitespace marker, unknown-piece surface form and unknown-character penalty.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# UTF-8 sequence length, indexed by the top four bits of the first byte (0 for continuation bytes).
_CHARACTER_BYTES = (1, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 2, 2, 3, 4)


@dataclass(frozen=True)
class Lattice:
    """A SentencePiece vocabulary indexed for lattice search, with whitespace markers replaced by spaces.

    ``prefixes`` maps every piece prefix to its piece ID, or to -1 if the prefix is not itself a piece.
    """

    surfaces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    leading_space: bytes
    prefixes: dict[bytes, int]
    trie_edges: pd.Index
    trie_pieces: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "Lattice":
        """Load a SentencePiece model. For lossless decoding, it must have byte fallback and must not normalize text."""
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        leading_space, *rest = (
            model.normalize("ﬁ  A\n ").replace(_SPACE, " ").partition("ﬁ")
        )
        if not all(map(model.is_byte, byte_ids)) or "".join(rest) != "ﬁ  A\n ":
            raise ValueError(
                "The model must have byte fallback and must not normalize text."
            )

        surfaces = [
            (
                b""
                if model.is_control(i)
                else model.id_to_piece(i).replace(_SPACE, " ").encode()
            )
            for i in ids
        ]
        surfaces[model.unk_id()] = _UNKNOWN_TEXT.encode()
        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            surfaces[i]: i
            for i in ids
            if not any(check(i) for check in special_piece_checks)
        }
        scores = [model.get_score(i) for i in ids]
        unknown_score = min(scores[i] for i in pieces.values()) - _UNKNOWN_PENALTY
        for byte, i in enumerate(byte_ids):
            surfaces[i], scores[i] = bytes([byte]), (
                unknown_score if _CHARACTER_BYTES[byte >> 4] else 0.0
            )

        prefixes = {
            piece[:end]: -1 for piece in pieces for end in range(1, len(piece))
        } | pieces
        node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
        trie_edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        joinable_pairs = np.zeros((256, 256), bool)
        joinable_pairs[:, 0x80:0xC0] = True
        for pair in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            joinable_pairs[pair[0], pair[1]] = True
        trie = (
            prefixes,
            trie_edges,
            np.array([-1, *prefixes.values()], np.int32),
            joinable_pairs.ravel(),
        )
        return cls(
            surfaces, scores, byte_ids, model.unk_id(), leading_space.encode(), *trie
        )

    def bottlenecks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points over the offsets 0 to ``len(data)``.

        Every path passes through these offsets because no piece spans the bytes on either side.
        """
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_split_point

    def n_best(
        self, segments: Sequence[bytes], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the ``n`` best paths through consecutive segments as (score, piece IDs per segment) pairs.

        Runs A* backward from the end. The Viterbi score of the remaining prefix is an exact heuristic, so paths
        complete in best-first order and hypotheses outside the top ``n`` can be pruned immediately.
        """
        best_scores, incoming_edges = self._viterbi(segments)
        paths = []
        agenda = [(best_scores[-1], 0, len(best_scores) - 1, 0.0, None)]
        tiebreaker = 0
        while agenda and len(paths) < n:
            _, _, node, score, tail = agenda.pop()
            if node == 0:
                ids = [[] for _ in segments]
                while tail:
                    segment_index, piece, tail = tail
                    ids[segment_index].append(piece)
                paths.append((score, ids))
            for start, segment_index, piece in incoming_edges[node]:
                suffix_score = score + self.scores[piece]
                tiebreaker = tiebreaker + 1
                insort(
                    agenda,
                    (
                        best_scores[start] + suffix_score,
                        tiebreaker,
                        start,
                        suffix_score,
                        (segment_index, piece, tail),
                    ),
                )
            del agenda[:-n]
        return paths

    def best_two(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run a vectorized Viterbi pass over many short segments, also tracking the second-best score.

        Returns the best paths' concatenated piece IDs, offsets, scores and margins over the second-best paths.
        """
        segment_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        start, end, piece = self._edges(data, offsets[1:][segment_indices])
        # Edges with the same length and end depth never share a node, so they can be relaxed together.
        group_keys = (
            (end - offsets[segment_indices[start]]) * 256 + end - start
        ).astype(np.uint16)
        order = np.argsort(group_keys, kind="stable")
        shift = segment_indices[start]
        start = (start + shift)[order]
        end = (end + shift)[order]
        piece = piece[order]
        first_nodes, last_nodes = (
            bound + np.arange(len(bound)) for bound in (offsets[:-1], offsets[1:])
        )

        best_scores, second_scores = np.full((2, last_nodes[-1] + 1), -np.inf)
        best_scores[first_nodes], backpointers, edge_scores = (
            0,
            np.full(len(best_scores), -1),
            np.array(self.scores)[piece],
        )
        for low, high in pairwise(run_offsets(group_keys[order])):
            source, target = start[low:high], end[low:high]
            candidate_best = best_scores[source] + edge_scores[low:high]
            current_best = best_scores[target]
            candidate_second = np.maximum(
                second_scores[target], second_scores[source] + edge_scores[low:high]
            )
            best_scores[target] = np.maximum(candidate_best, current_best)
            second_scores[target] = np.maximum(
                candidate_second, np.minimum(candidate_best, current_best)
            )
            improved = np.flatnonzero(candidate_best > current_best)
            backpointers[target[improved]] = improved + low

        on_path = np.zeros(len(best_scores), bool)
        nodes = last_nodes
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes], nodes = True, start[backpointers[nodes]]
        path_offsets = np.append(0, np.cumsum(on_path)[last_nodes])
        return (
            piece[backpointers[on_path]],
            path_offsets,
            best_scores[last_nodes],
            best_scores[last_nodes] - second_scores[last_nodes],
        )

    def _viterbi(
        self, segments: Sequence[bytes]
    ) -> tuple[list[float], list[list[tuple[int, int, int]]]]:
        """Return each node's best score from the start and its incoming (start, segment, piece) edges."""
        n_nodes = sum(map(len, segments)) + 1
        best_scores = [0.0] + [-np.inf] * (n_nodes - 1)
        incoming_edges = [[] for _ in range(n_nodes)]
        base = 0
        for segment_index, text in enumerate(segments):
            is_unknown = False
            for start, byte in enumerate(text):
                if char_length := _CHARACTER_BYTES[byte >> 4]:
                    is_unknown = (
                        self.prefixes.get(text[start : start + char_length], -1) < 0
                    )
                edges = [(start + 1, self.byte_ids[byte])] if is_unknown else []
                end = start + 1
                while (
                    end <= len(text)
                    and (piece := self.prefixes.get(text[start:end])) is not None
                ):
                    if piece >= 0:
                        edges.append((end, piece))
                    end += 1
                for end, piece in edges:
                    incoming_edges[base + end].append(
                        (base + start, segment_index, piece)
                    )
                    best_scores[base + end] = max(
                        best_scores[base + end],
                        best_scores[base + start] + self.scores[piece],
                    )
            base += len(text)
        return best_scores, incoming_edges

    def _edges(
        self, data: np.ndarray, segment_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece ID of every edge.

        Traverses the trie from all character offsets at once, stopping at each one's segment end.
        """
        char_lengths = np.array(_CHARACTER_BYTES)[data >> 4]
        start = np.flatnonzero(char_lengths)
        is_unknown = char_lengths > 0
        edges = []
        length = 0
        node = np.zeros(len(start), np.int64)
        while len(start):
            node = self.trie_edges.get_indexer(node * 256 + data[start + length]) + 1
            length = length + 1
            piece = self.trie_pieces[node]
            match_starts = start[piece >= 0]
            edges.append((match_starts, match_starts + length, piece[piece >= 0]))
            is_unknown[match_starts[char_lengths[match_starts] == length]] = False
            is_active = (node > 0) & (start + length < segment_ends[start])
            start, node = start[is_active], node[is_active]
        fallback_offsets = concat_ranges(
            np.flatnonzero(is_unknown), char_lengths[is_unknown]
        )
        edges.append(
            (
                fallback_offsets,
                fallback_offsets + 1,
                np.array(self.byte_ids, np.int32)[data[fallback_offsets]],
            )
        )
        return tuple(map(np.concatenate, zip(*edges)))
