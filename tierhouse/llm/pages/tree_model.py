"""A tree-structured conditional random field (CRF) with exact inference by sum-product message passing.

Each node takes one of a small set of states. Unary log potentials are linear in the node's features, and pairwise
potentials couple its state to its parent's. Inference runs an upward pass followed by a downward pass, one level at
a time, vectorised across all trees in a forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

from tierhouse.llm.optimizers import lbfgs


class Forest:
    """A batch of trees as flat arrays. `parents` holds node indices; node `owners[i]` has feature `features[i]`."""

    def __init__(
        self,
        parents: np.ndarray,
        depths: np.ndarray,
        owners: np.ndarray,
        features: np.ndarray,
    ):
        self.parents = parents
        self.owners = owners
        self.features = features
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: `weights` is indexed by (state, feature) and `ties` by (parent state, child state)."""

    weights: np.ndarray
    ties: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        states: np.ndarray,
        n_states: int,
        n_features: int,
        steps: int = 80,
        l2_penalty: float = 1.0,
    ) -> TreeModel:
        """Maximise the L2-regularised log-likelihood of `states`.

        The log-likelihood gradient is the observed counts minus the expected counts.
        """

        def unpack_params(params: np.ndarray) -> TreeModel:
            return cls(
                *(
                    part.reshape(n_states, -1)
                    for part in np.split(params, [n_states * n_features])
                )
            )

        def compute_counts(
            node_marginals: np.ndarray, edge_counts: np.ndarray
        ) -> np.ndarray:
            feature_counts = [
                np.bincount(forest.features, probs[forest.owners], n_features)
                for probs in node_marginals
            ]
            return np.concatenate([*feature_counts, edge_counts.ravel()])

        one_hot = np.eye(n_states)[:, states]
        children = np.setdiff1d(np.arange(len(states)), forest.roots)
        observed_counts = compute_counts(
            one_hot, one_hot[:, forest.parents[children]] @ one_hot[:, children].T
        )
        # Precondition so that frequent features take smaller steps, which speeds up convergence severalfold.
        scale = (
            10
            + compute_counts(
                np.ones_like(one_hot), np.full((n_states, n_states), len(children) / 10)
            )
        ) ** -0.25

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            params = point * scale
            log_partition, node_marginals, edge_counts = unpack_params(params).infer(
                forest
            )
            loss = (
                log_partition
                - observed_counts @ params
                + l2_penalty / 2 * params @ params
            )
            return (
                loss,
                (
                    compute_counts(node_marginals, edge_counts)
                    - observed_counts
                    + l2_penalty * params
                )
                * scale,
            )

        return unpack_params(lbfgs(objective, len(observed_counts), steps) * scale)

    def infer(self, forest: Forest) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the marginals indexed by (state, node) and the summed edge marginals."""
        n_nodes = len(forest.parents)
        unary_scores = [
            np.bincount(forest.owners, weights[forest.features], n_nodes)
            for weights in self.weights
        ]
        subtree_scores = np.array(unary_scores, float)
        conditionals = []
        for level in reversed(forest.levels):
            joint = self.ties.T[:, :, None] + subtree_scores[:, None, level]
            message = reduce(np.logaddexp, joint)
            conditionals.append(np.exp(joint - message))
            for state, values in enumerate(message):
                np.add.at(subtree_scores[state], forest.parents[level], values)

        log_partitions = reduce(np.logaddexp, subtree_scores[:, forest.roots])
        marginals = np.zeros_like(subtree_scores)
        edge_counts = np.zeros_like(self.ties)
        marginals[:, forest.roots] = np.exp(
            subtree_scores[:, forest.roots] - log_partitions
        )
        for level, conditional in zip(forest.levels, reversed(conditionals)):
            joint = conditional * marginals[:, forest.parents[level]]
            marginals[:, level] = joint.sum(axis=1)
            edge_counts += joint.sum(axis=2).T
        return log_partitions.sum(), marginals, edge_counts
