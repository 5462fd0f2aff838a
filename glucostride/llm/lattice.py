"""Compute word probabilities under a unigram subword model, summed over all segmentations."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from glucostride.llm.arrays import offsets_to_row_indices, run_starts, slices_of_size
from glucostride.llm.texts import byte_lengths, flat_bytes

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_LATTICE_BYTES = 128 * 1024


@dataclass(frozen=True)
class PieceModel:
    """A byte-level trie of subword pieces, with a natural log probability for each node.

    Node `n` is reached by the edge `edges[n]`, encoded as `256 * (parent + 1) + byte` with -1 for
    the root. Nodes that don't complete a piece have probability 0. The last probability is for the
    end-of-text token. A word's first piece starts with a space, and every single byte is a piece.
    """

    edges: pd.Index
    log_probabilities: np.ndarray

    @classmethod
    def from_weights(
        cls, weights: dict[bytes, float], end_weight: float
    ) -> "PieceModel":
        """Build a model by normalising the weights. Missing bytes get the minimum piece weight."""
        min_weight = min(weights.values())
        nodes: dict[int, int] = {}
        weight_by_node = {}
        for piece, weight in (
            {bytes([byte]): min_weight for byte in range(256)} | weights
        ).items():
            node = -1
            for byte in piece:
                node = nodes.setdefault(256 * (node + 1) + byte, len(nodes))
            weight_by_node[node] = weight
        dense_weights = [
            *(weight_by_node.get(node, 0.0) for node in range(len(nodes))),
            end_weight,
        ]
        return cls(pd.Index(list(nodes)), _log_probabilities(np.array(dense_weights)))

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are only ranks, so they are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        pieces = (
            piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls.from_weights(dict(zip(pieces, weights)), float(weights.mean()))

    def adapted(self, expected_counts: np.ndarray, prior_count: float) -> "PieceModel":
        """Return a copy reweighted by the counts plus `prior_count` pseudo-counts from this model."""
        weights = expected_counts + prior_count * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=_log_probabilities(weights))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        log_probs = np.zeros(len(words))
        for batch in slices_of_size(byte_lengths(words) + 1, _LATTICE_BYTES):
            lattice = _Lattice(self, words[batch])
            log_probs[batch] = lattice.forward()[lattice.last_nodes]
        return log_probs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word `counts`."""
        piece_counts = np.zeros(len(self.log_probabilities))
        for batch in slices_of_size(byte_lengths(words) + 1, _LATTICE_BYTES):
            lattice = _Lattice(self, words[batch])
            arc_counts = lattice.posteriors() * counts[batch][lattice.words]
            piece_counts += np.bincount(lattice.pieces, arc_counts, len(piece_counts))
        return piece_counts


class _Lattice:
    """Segmentation lattice for a batch of words: a node per byte boundary, an arc per piece match."""

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = flat_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        word_indices = offsets_to_row_indices(offsets)
        arcs = []
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        remaining_bytes = offsets[word_indices + 1] - starts
        while len(starts):
            nodes = model.edges.get_indexer(256 * (nodes + 1) + data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            matches = np.flatnonzero(model.log_probabilities[nodes] > -np.inf)
            arcs.append(
                (starts[matches], np.full(len(matches), length), nodes[matches])
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, lengths, self.pieces = map(np.concatenate, zip(*arcs))
        self.words = word_indices[starts]
        self.first_nodes = offsets[:-1] + np.arange(len(words))
        self.last_nodes = offsets[1:] + np.arange(len(words))
        self._sources = starts + self.words
        self._targets = self._sources + lengths
        self._weights = model.log_probabilities[self.pieces]

    def forward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from a word's start to each node."""
        return self._sweep(self.first_nodes, self._sources, self._targets)

    def posteriors(self) -> np.ndarray:
        """Return each arc's posterior probability given its word, using forward-backward."""
        log_alpha = self.forward()
        log_beta = self._sweep(self.last_nodes, self._targets, self._sources)
        arc_log_probs = (
            log_alpha[self._sources] + self._weights + log_beta[self._targets]
        )
        return np.exp(arc_log_probs - log_alpha[self.last_nodes][self.words])

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Accumulate log probabilities for all words at once, in order of distance from the origin."""
        node_log_probs = np.full(self.last_nodes[-1] + 1, -np.inf)
        node_log_probs[origins] = 0.0
        distances = np.abs(sources - origins[self.words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        for arcs in np.split(order, run_starts(distances[order])[1:]):
            target_nodes = targets[arcs]
            path_log_probs = node_log_probs[sources[arcs]] + self._weights[arcs]
            node_log_probs[target_nodes] = np.logaddexp(
                node_log_probs[target_nodes], path_log_probs
            )
        return node_log_probs


def _log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), where=weights > 0, out=np.full(len(weights), -np.inf)
    )
