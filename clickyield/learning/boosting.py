"""Gradient-boosted trees for a rare label, stopped early on a metric.

MLlib's ``GBTClassifier`` is not used because it cannot stop on AUC or on a caller's metric, cannot
continue a fit, rejects missing values, and trains one model at a time.

A job per tree level would spend most of its time on starting jobs, so successive trees overlap:
each job starts one tree, deepens those under way and finishes the oldest. A tree's upper splits are
thus chosen a few rounds early. Its last splits and all its leaf values follow every tree before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.learning.ensemble import Ensemble
from clickyield.learning.growth import sample_indices
from clickyield.learning.matrix import Predictors
from clickyield.learning.params import BoostingParams
from clickyield.learning.shards import DistributedShards
from clickyield.learning.training import Member, MemberGroup, fit_bag, init_growth_state
from clickyield.learning.tree_bag import TreeBag
from clickyield.learning.trees import Trees, chance


def fit_boosted_trees(
    rows: DataFrame,
    predictors: Predictors,
    params: BoostingParams,
    train_on: Column | None = None,
    watch: Column | None = None,
    members: Sequence[int] | None = None,
    identity: str = "id",
) -> TreeBag:
    """Fit the labelled rows that satisfy ``train_on`` and cut the model at its best round.

    The metric is taken on the labelled rows that satisfy ``watch``, by default the training rows.
    With ``members``, each one is fitted on the rows that hold its number in ``member``. ``rows`` is
    scanned a few times, so store it first if it is costly to compute.
    """
    train_on = F.lit(True) if train_on is None else train_on
    return fit_bag(
        rows,
        predictors,
        partial(_boost, _WeightedLogLoss(params)),
        params,
        train_on=train_on,
        watch=train_on if watch is None else watch,
        members=members,
        identity=[identity],
    )


@dataclass(frozen=True)
class _WeightedLogLoss:
    params: BoostingParams
    shares_derivatives = True

    @property
    def rate(self) -> float:
        return self.params.learning_rate

    def start(self, member: Member) -> float:
        negatives, positives = member.class_sizes
        return log((positives * self.params.positive_weight + 0.5) / (negatives + 0.5))

    def draws(self, luck: np.ndarray) -> np.ndarray:
        return luck <= min(int(self.params.row_share * 2**32), 2**32 - 1)

    def derivatives(
        self, luck: np.ndarray, label: np.ndarray, ticks: np.ndarray
    ) -> tuple:
        score = chance(ticks)
        weight = 1.0 + label * (self.params.positive_weight - 1.0)
        return (score - label) * weight, score * (1 - score) * weight

    def offer(
        self, tree_keys: np.ndarray, node_keys: np.ndarray, predictors: int
    ) -> np.ndarray:
        return sample_indices(
            tree_keys,
            max(1, round(predictors * self.params.predictor_share)),
            predictors,
        )

    def stays_open(self, totals: np.ndarray, can_split: np.ndarray) -> np.ndarray:
        return np.ones_like(can_split)


@dataclass
class _MetricHistory:
    """One member's metric after each round so far."""

    params: BoostingParams
    curve: list[float] = field(default_factory=list)
    best_round: int = 1
    best_merit: float = -np.inf

    @property
    def goes_on(self) -> bool:
        return len(self.curve) < min(
            self.params.max_rounds, self.best_round + self.params.patience
        )

    def record(self, value: float | None) -> None:
        self.curve.append(np.nan if value is None else value)
        merit = (
            self.curve[-1] if self.params.metric.higher_is_better else -self.curve[-1]
        )
        if merit > self.best_merit:
            self.best_round, self.best_merit = len(self.curve), merit


def _boost(
    loss: _WeightedLogLoss, shards: DistributedShards, teams: Sequence[MemberGroup]
) -> dict[int, Ensemble]:
    """Train all members in step. Each job also measures the trees that were finished before it."""
    rounds = [
        [Trees.stumps(range(len(team)), list(map(loss.start, team)))] for team in teams
    ]
    progress = [[_MetricHistory(loss.params) for _ in team] for team in teams]
    growing = [[] for _ in teams]
    active = {at: range(len(team)) for at, team in enumerate(teams)}
    shards.add_trees({at: rounds[at][0] for at in active})
    while active:
        for at, owners in active.items():
            number = len(rounds[at]) + len(growing[at])
            growing[at].append(
                init_growth_state(teams[at], loss, Trees.stumps(owners), number)
            )
        finished = {}
        for at, (growths, values) in shards.grow(
            {at: growing[at] for at in active}
        ).items():
            for owner, value in values.items():
                progress[at][owner].record(value)
            if len(growths) == loss.params.max_depth:
                finished[at] = growths.pop(0).trees
                rounds[at].append(finished[at])
            growing[at] = growths
            active[at] = [owner for owner in active[at] if progress[at][owner].goes_on]
        shards.add_trees(finished)
        active = {at: owners for at, owners in active.items() if owners}
    return {
        member.number: member.ensemble(
            trees.owned_by(owner, own.best_round + 1), own.curve
        )
        for team, trees, curves in zip(teams, map(Trees.joined, rounds), progress)
        for owner, (member, own) in enumerate(zip(team, curves))
    }
