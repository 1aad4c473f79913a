"""A linear-chain conditional random field that labels a page's blocks as main text or boilerplate.

Each feature has a single weight for the main-text label. Adjacent labels have two sets of
transition weights: one for blocks in the same container and one for all other pairs (Lafferty,
McCallum and Pereira, "Conditional Random Fields", 2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import distinct, indices_by_position
from wardlight.llm.descent import minimise_lbfgs
from wardlight.llm.html_blocks import Block

_TRANSITIONS_SHAPE = (2, 2, 2)


@dataclass(frozen=True)
class BlockCrf:
    """A CRF defined by feature weights and `transitions[is_sibling, previous label, label]`."""

    weights: dict[str, float]
    transitions: np.ndarray

    @classmethod
    def fit(cls, pages: pa.Array, l2_penalty: float = 0.2, steps: int = 70) -> Self:
        """Fit by maximum likelihood with an L2 term of `l2_penalty * sum(weights**2) / 2`.

        Each page is a list of (`features`, `is_sibling`, `is_main`) structs.
        """
        blocks = pages.flatten()
        chain = indices_by_position(pc.list_value_length(pages).to_numpy())
        names, feature_ids = distinct(blocks.field("features").flatten())
        block_ids = pc.list_parent_indices(blocks.field("features")).to_numpy()
        edge_types, labels = (
            np.asarray(blocks.field(n)).astype(int) for n in ("is_sibling", "is_main")
        )
        successors = np.setdiff1d(np.arange(len(blocks)), chain[0])
        observed = np.zeros(_TRANSITIONS_SHAPE)
        np.add.at(
            observed,
            (edge_types[successors], labels[successors - 1], labels[successors]),
            1,
        )

        def gradient(params: np.ndarray) -> np.ndarray:
            scores = np.bincount(block_ids, params[feature_ids], len(blocks))
            transitions = params[len(names) :].reshape(_TRANSITIONS_SHAPE)[edge_types]
            node_probs, edge_probs = compute_marginals(scores, transitions, chain)
            feature_grad = np.bincount(
                feature_ids, (node_probs - labels)[block_ids], len(names)
            )
            expected = np.array(
                [edge_probs[edge_types == t].sum(axis=0) for t in (0, 1)]
            )
            return np.append(feature_grad, expected - observed) + l2_penalty * params

        params = minimise_lbfgs(gradient, np.zeros(len(names) + observed.size), steps)
        weights = dict(zip(names.to_pylist(), params.tolist()))
        return cls(weights, params[len(names) :].reshape(_TRANSITIONS_SHAPE))

    def decode(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return the most probable block labels for each page, where 1 means main text."""
        blocks = [block for page in pages for block in page]
        sizes = np.array([*map(len, pages)])
        scores = np.array(
            [sum(map(self.weights.get, b.features, repeat(0.0))) for b in blocks]
        )
        transitions = self.transitions[[int(block.is_sibling) for block in blocks]]
        return np.split(
            viterbi(scores, transitions, indices_by_position(sizes)),
            np.cumsum(sizes)[:-1],
        )


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, chain: list[np.ndarray]
) -> np.ndarray:
    """Return the most probable labels for a batch of sequences; ties go to label 0.

    `scores` holds the emission scores for label 1, `transitions[n]` holds the transition weights
    from block n - 1 to block n, and `chain` groups block indices by position within their page.
    """
    best_scores = np.column_stack([np.zeros(len(scores)), scores])
    backpointers = np.zeros(best_scores.shape, int)
    for blocks in chain[1:]:
        path_scores = best_scores[blocks - 1, :, None] + transitions[blocks]
        backpointers[blocks] = path_scores.argmax(axis=1)
        best_scores[blocks] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for blocks in reversed(chain[1:]):
        labels[blocks - 1] = backpointers[blocks, labels[blocks]]
    return labels


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, chain: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's marginal for label 1 and the pairwise marginals of its incoming edge."""
    forward = np.column_stack([np.zeros(len(scores)), scores])
    edge_probs = np.zeros(transitions.shape)
    for blocks in chain[1:]:
        path_scores = forward[blocks - 1, :, None] + transitions[blocks]
        incoming_scores = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        edge_probs[blocks] = np.exp(path_scores - incoming_scores[:, None])
        forward[blocks] += incoming_scores
    # The normalised forward scores are the marginals of a page's last block; propagate backward.
    node_probs = np.exp(forward - np.logaddexp(forward[:, :1], forward[:, 1:]))
    for blocks in reversed(chain[1:]):
        edge_probs[blocks] *= node_probs[blocks, None]
        node_probs[blocks - 1] = edge_probs[blocks].sum(axis=2)
    return node_probs[:, 1], edge_probs
