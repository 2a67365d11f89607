"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and n-best search.

Nodes are byte positions in a text, and edges are the pieces that end at them. Scores are integers
in units of ``1 / SCORE_SCALE`` nats, so ties are exact and break the same way on every machine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SCORE_SCALE = 2**20
NO_ALTERNATIVE = 2**61

# This byte never occurs in valid UTF-8, so no piece can span it.
_SEPARATOR = 0xFF
_FALLBACK_PENALTY = 10.0


class PieceVocabulary:
    """A model's pieces as bytes, with their scores and the lookup tables used to match them."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        self.fallback = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self.fallback.tolist())):
            raise ValueError(
                "The model needs byte fallback, or some texts could not be decoded."
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        surface_to_id = {
            piece.replace("▁", " ").encode(): i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        id_to_surface = {i: text for text, i in surface_to_id.items()}
        id_to_surface |= {
            i: bytes([byte]) for byte, i in enumerate(self.fallback.tolist())
        }
        self.surfaces = pa.array(
            [id_to_surface.get(i, b"") for i in range(len(pieces))], pa.binary()
        )
        self.lengths = pc.binary_length(self.surfaces).to_numpy()
        self.scores = _log_probabilities(processor, list(surface_to_id.values()))

        # All pieces ending at a node are suffixes of the longest, so suffix links enumerate them.
        self.shorter = np.full(len(pieces), -1)
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        transitions, state_to_id = {}, {}
        for text, i in surface_to_id.items():
            suffix_ids = (
                surface_to_id[text[k:]]
                for k in range(1, len(text))
                if text[k:] in surface_to_id
            )
            self.shorter[i] = next(suffix_ids, -1)
            self.joined[list(text[:-1]), list(text[1:])] = True
            state = 0
            for byte in text:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            state_to_id[state] = i
        self._trie = pd.Index(list(transitions))
        self._ending = np.array(
            [state_to_id.get(state, -1) for state in range(len(transitions) + 1)]
        )

    def longest(self, data: np.ndarray) -> np.ndarray:
        """Return the ID of the longest piece ending at each byte, or its byte fallback if none."""
        longest_ids = self.fallback[data]
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        data = np.append(data, np.uint8(_SEPARATOR))
        while len(positions):
            states = self._trie.get_indexer(256 * states + data[positions]) + 1
            active = np.flatnonzero(states)
            positions = positions[active]
            states = states[active]
            piece_ids = self._ending[states]
            matched = np.flatnonzero(piece_ids >= 0)
            longest_ids[positions[matched]] = piece_ids[matched]
            positions += 1
        return longest_ids


class Lattice:
    """Lattices for a batch of segments, which are byte ranges whose boundaries no piece crosses.

    ``paths`` holds each segment's Viterbi path and ``scores`` its total score. ``slack`` is the
    score difference between the best and second-best paths.
    """

    def __init__(self, vocab: PieceVocabulary, segments: pa.Array):
        lengths = pc.binary_length(segments).to_numpy().astype(np.int64)
        self._pieces = vocab
        self._ends = np.cumsum(lengths + 1) - 1
        self._starts = self._ends - lengths
        data = np.insert(
            _concat_bytes(segments), np.cumsum(lengths) - lengths, _SEPARATOR
        )
        self._longest = vocab.longest(data)
        self._forward, best_edges, margins = self._viterbi(lengths)
        self.scores = self._forward[self._ends]

        on_path = np.zeros(len(data), bool)
        nodes = self._ends
        starts = self._starts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - vocab.lengths[best_edges[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        path_nodes = np.flatnonzero(on_path)
        offsets = np.searchsorted(path_nodes, self._starts)
        self.paths = pa.ListArray.from_arrays(
            np.append(offsets, len(path_nodes)), best_edges[path_nodes]
        )
        self.slack = np.minimum.reduceat(margins[path_nodes], offsets)

    def search(self, segments: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield ``(loss, piece IDs per segment)`` for paths through the segments, best first.

        Runs A* backward from the last node of the concatenated segments. A partial path is ranked
        by its own score plus the forward score of its current node, which is an exact heuristic.
        Complete paths are therefore popped in score order, starting with the Viterbi path.
        """
        starts = self._starts[segments].tolist()
        ends = self._ends[segments].tolist()
        forward_score = self._forward.item
        vocab = self._pieces
        # Break ties in LIFO order, so paths with equal scores are expanded depth-first.
        tiebreaker = count(0, -1)
        heap = [(0, next(tiebreaker), len(segments) - 1, ends[-1], None)]
        while heap:
            loss, _, segment, node, tail = heapq.heappop(heap)
            if node == starts[segment]:
                if segment == 0:
                    yield loss, _group_paths_by_segment(tail, len(segments))
                    continue
                segment, node = segment - 1, ends[segment - 1]
            edges = [self._longest.item(node)]
            while (piece_id := vocab.shorter.item(edges[-1])) >= 0:
                edges.append(piece_id)
            for piece_id in reversed(edges):
                source = node - vocab.lengths.item(piece_id)
                edge_loss = (
                    forward_score(node)
                    - forward_score(source)
                    - vocab.scores.item(piece_id)
                )
                step = (segment, piece_id, tail)
                heapq.heappush(
                    heap, (loss + edge_loss, next(tiebreaker), segment, source, step)
                )

    def _viterbi(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score, best incoming piece (longest on ties) and its margin."""
        vocab = self._pieces
        num_nodes = len(self._longest)
        forward = np.zeros(num_nodes, np.int64)
        best_edges = self._longest.astype(np.int32)
        second_best = np.full(num_nodes, -2 * NO_ALTERNATIVE)
        active = np.arange(len(lengths))
        for depth in range(1, lengths.max() + 1):
            active = active[lengths[active] >= depth]
            nodes = self._starts[active] + depth
            edges = self._longest[nodes]
            forward[nodes] = forward[nodes - vocab.lengths[edges]] + vocab.scores[edges]
            while len(with_suffix := np.flatnonzero(vocab.shorter[edges] >= 0)):
                nodes = nodes[with_suffix]
                edges = vocab.shorter[edges[with_suffix]]
                current = forward[nodes]
                candidate = forward[nodes - vocab.lengths[edges]]
                candidate += vocab.scores[edges]
                second_best[nodes] = np.maximum(
                    second_best[nodes], np.minimum(current, candidate)
                )
                improved = np.flatnonzero(candidate > current)
                forward[nodes[improved]], best_edges[nodes[improved]] = (
                    candidate[improved],
                    edges[improved],
                )
        return forward, best_edges, forward - second_best


def _concat_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate binary values into a single byte array."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def _log_probabilities(
    processor: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return scaled log probabilities from unigram scores, or from BPE ranks using Zipf's law."""
    normal_scores = np.array(processor.get_score(normal_ids))
    if (normal_scores == normal_scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-normal_scores, kind="stable")))
        normal_scores = np.log(weights / weights.sum())
    scores = np.full(len(processor), normal_scores.min() - _FALLBACK_PENALTY)
    scores[normal_ids] = normal_scores
    return np.rint(scores * SCORE_SCALE).astype(np.int64)


def _group_paths_by_segment(steps: tuple | None, num_segments: int) -> list[list[int]]:
    paths: list[list[int]] = [[] for _ in range(num_segments)]
    while steps:
        segment, piece_id, steps = steps
        paths[segment].append(piece_id)
    return paths
