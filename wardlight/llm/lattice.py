"""A unigram model over subword pieces that marginalises over all segmentations of a word.

A word's lattice has a node at each byte boundary and an edge for each matching piece (Kudo,
"Subword Regularization", 2018). Single bytes are pieces too, so every word has a path.

If two adjacent bytes never appear consecutively in any piece, all paths pass through the node
between them and the sum factorises there. Words are split into independent segments at these
points, so text without spaces, such as Chinese or encoded data, needs about as much time and memory
as any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardlight.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    chunks,
    concat_ranges,
    indices_by_position,
)

_LATTICE_BYTES = 1 << 17
# Id of the end-of-text piece. It has no bytes, so it never matches inside a word.
END = 0


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces with natural log probabilities. A leading space marks the start of a word."""

    pieces: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float], end: float) -> Self:
        """Build a model by normalising log weights. Missing single bytes get the minimum score."""
        min_score = min(scores.values())
        weights = (
            {b"": end} | {bytes([byte]): min_score for byte in range(256)} | scores
        )
        values = np.array(list(weights.values()))
        return cls(list(weights), values - np.logaddexp.reduce(values))

    @classmethod
    def from_sentencepiece(cls, path: str, end_probability: float = 1e-3) -> Self:
        """Load pieces and scores from a SentencePiece model file.

        Unigram models score pieces by log probability. BPE models use integer merge ranks, which
        are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        pieces = [processor.id_to_piece(n).replace("▁", " ").encode() for n in ids]
        scores = np.array([processor.get_score(n) for n in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
            scores -= np.logaddexp.reduce(scores)
        return cls.from_scores(dict(zip(pieces, scores)), np.log(end_probability))

    def adapted(self, expected_counts: np.ndarray, prior_strength: float) -> Self:
        """Return a model re-estimated from expected counts, smoothed with this one as the prior."""
        weights = expected_counts + prior_strength * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))


class WordScorer:
    """Runs the forward-backward algorithm on batches of word lattices."""

    def __init__(self, model: PieceModel):
        # A trie of the reversed pieces. Edge n has the key 256 * parent + byte and leads to n + 1.
        edges, piece_by_node = {}, {}
        for piece_id, piece in enumerate(model.pieces):
            node = 0
            for byte in reversed(piece):
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            piece_by_node[node] = piece_id
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )
        # Append a weight for the sentinel piece id -1, which marks a missing edge.
        self._weights = np.append(model.log_probs, -np.inf)
        data, offsets = to_byte_buffer(pa.array(model.pieces))
        non_initial = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
        self._are_neighbours = np.zeros((256, 256), bool)
        self._are_neighbours[data[non_initial - 1], data[non_initial]] = True

    def log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        result = np.zeros(len(words))
        for segments, word_indices in self._stretches(words):
            pieces, sizes = self._lattices(segments)
            np.add.at(
                result, word_indices, self._forward(pieces, sizes)[np.cumsum(sizes) - 1]
            )
        return result

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        expected_counts = np.zeros(len(self._weights))
        for segments, word_indices in self._stretches(words):
            pieces, sizes = self._lattices(segments)
            forward = self._forward(pieces, sizes)
            # Propagate word counts backward from each final node, split by edge posterior.
            node_counts = np.zeros(len(forward))
            node_counts[np.cumsum(sizes) - 1] = word_counts[word_indices]
            for step, nodes in reversed(list(enumerate(indices_by_position(sizes)))):
                incoming_pieces, sources, path_scores = self._arrivals(
                    pieces, forward, step, nodes
                )
                edge_counts = np.exp(path_scores - forward[nodes]) * node_counts[nodes]
                node_counts[sources] += edge_counts[:step]
                np.add.at(expected_counts, incoming_pieces.ravel(), edge_counts.ravel())
        return expected_counts[:-1]

    def _stretches(self, words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield bounded batches of independent word segments, with each segment's word index."""
        data, offsets = to_byte_buffer(pc.binary_replace_slice(words, 0, 0, " "))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._are_neighbours[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries)
        for rows in chunks(segments, _LATTICE_BYTES):
            yield segments[rows], np.searchsorted(
                offsets, boundaries[rows], "right"
            ) - 1

    def _lattices(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids by length (rows) and end position (columns), and the segment sizes."""
        data, offsets = to_byte_buffer(segments)
        sizes = np.diff(offsets)
        bytes_before = concat_ranges(0, sizes)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        by_length = []
        while len(ends):
            nodes = (
                self._edges.get_indexer(256 * nodes + data[ends - len(by_length)]) + 1
            )
            ends, nodes = ends[nodes > 0], nodes[nodes > 0]
            by_length.append(np.full(len(data), -1, np.int32))
            by_length[-1][ends] = self._piece_at[nodes]
            can_extend = bytes_before[ends] >= len(by_length)
            ends, nodes = ends[can_extend], nodes[can_extend]
        return np.array(by_length), sizes

    def _forward(self, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the log probability of the segment prefix ending at each byte, inclusive."""
        forward = np.empty(pieces.shape[1])
        for step, nodes in enumerate(indices_by_position(sizes)):
            _, _, path_scores = self._arrivals(pieces, forward, step, nodes)
            max_scores = path_scores.max(axis=0)
            forward[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return forward

    def _arrivals(
        self, pieces: np.ndarray, forward: np.ndarray, step: int, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece ids, source nodes and path log probabilities of edges into `nodes`.

        An edge from the start of a segment has no source node.
        """
        incoming_pieces = pieces[: step + 1].take(nodes, axis=1)
        sources = nodes - np.arange(1, min(step, len(pieces)) + 1)[:, None]
        path_scores = self._weights[incoming_pieces]
        path_scores[:step] += forward[sources]
        return incoming_pieces, sources, path_scores
