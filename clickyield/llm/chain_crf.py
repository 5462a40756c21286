"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

_TRANSITION_TYPES = 2


class Chain(NamedTuple):
    """A training sequence: the features, incoming transition type and label at each position."""

    features: Sequence[Sequence[str]]
    joints: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with emission ``weights`` for label 1 and ``transitions[type][previous][label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    @classmethod
    def fit(
        cls, chains: Sequence[Chain], l2: float = 0.2, steps: int = 120
    ) -> ChainCRF:
        """Maximize the L2-regularized log-likelihood of one or more non-empty chains with Adam."""
        likelihood = Likelihood(chains)
        n_features = len(likelihood.names)
        params = np.zeros(n_features + 4 * _TRANSITION_TYPES)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, steps + 1):
            grad = (
                likelihood.slope(
                    params[:n_features], params[n_features:].reshape(-1, 2, 2)
                )
                - l2 * params
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.1 * (grad**2 - second_moment)
            params += (
                0.3
                * (1 - step / (steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        weights = dict(zip(likelihood.names, params[:n_features].tolist()))
        return cls(weights, params[n_features:].reshape(-1, 2, 2).tolist())

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[int]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to 0."""
        emissions = [
            sum(map(self.weights.get, names, repeat(0.0))) for names in features
        ]
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, transition_type in zip(emissions[1:], transition_types[1:]):
            (t00, t01), (t10, t11) = self.transitions[transition_type]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [int(score_1 > score_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


class Likelihood:
    """The training objective. Chains are concatenated to vectorize the forward-backward passes."""

    def __init__(self, chains: Sequence[Chain]) -> None:
        positions = [names for chain in chains for names in chain.features]
        self.names = sorted({name for names in positions for name in names})
        feature_ids = {name: i for i, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for names in positions for name in names]
        )
        self._positions = np.repeat(
            np.arange(len(positions)), list(map(len, positions))
        )
        self._joints = np.concatenate([chain.joints for chain in chains])
        self._labels = np.concatenate([chain.labels for chain in chains])
        offsets = np.concatenate([np.arange(len(chain.labels)) for chain in chains])
        self._later = np.flatnonzero(offsets)
        self._by_offset = [
            np.flatnonzero(offsets == i) for i in range(1, offsets.max() + 1)
        ]

    def slope(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts), weights first."""
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._positions, weights[self._features], len(emissions)
        )
        log_potentials = transitions[self._joints] + emissions[:, None, :]
        forward = emissions
        backward = np.zeros_like(emissions)
        for idx in self._by_offset:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + log_potentials[idx], axis=1
            )
        for idx in reversed(self._by_offset):
            backward[idx - 1] = np.logaddexp.reduce(
                log_potentials[idx] + backward[idx, None, :], axis=2
            )
        log_z = np.logaddexp(*(forward + backward).T)
        residuals = self._labels - np.exp(forward[:, 1] + backward[:, 1] - log_z)
        weight_grad = np.bincount(
            self._features, residuals[self._positions], len(weights)
        )

        idx = self._later
        normalized_backward = (backward[idx] - log_z[idx, None])[:, None, :]
        pair_residuals = -np.exp(
            forward[idx - 1, :, None] + log_potentials[idx] + normalized_backward
        )
        pair_residuals[
            np.arange(len(idx)), self._labels[idx - 1], self._labels[idx]
        ] += 1
        transition_grad = [
            pair_residuals[self._joints[idx] == kind].sum(0)
            for kind in range(_TRANSITION_TYPES)
        ]
        return np.append(weight_grad, transition_grad)
