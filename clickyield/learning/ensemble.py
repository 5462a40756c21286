"""One fitted member of a bag, which scores a batch of rows inside a task."""

from __future__ import annotations

import io
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from functools import cached_property

import numpy as np

from clickyield.learning.binning import Binning
from clickyield.learning.matrix import Predictors
from clickyield.learning.trees import FIXED_POINT_SCALE, LeafMasks, Trees, chance

_TRAVERSAL_BATCH_SIZE = 2**14
_METADATA_FIELDS = ("averages", "curve", "class_sizes", "watched_sizes")


@dataclass(frozen=True)
class Ensemble:
    """One member's binning and trees. The first tree is a constant to start from.

    A forest ``averages`` its leaves; boosted trees add up to log-odds. ``curve`` has the metric
    after every boosting round that was trained, NaN where it is not defined. ``class_sizes`` and
    ``watched_sizes`` count the negative and positive rows that it learned from and was measured on.
    """

    binning: Binning
    trees: Trees
    averages: bool
    curve: np.ndarray
    class_sizes: np.ndarray
    watched_sizes: np.ndarray

    @property
    def tree_count(self) -> int:
        """The number of fitted trees. Boosted trees are cut at their best round, so it is that."""
        return len(self.trees.roots) - 1

    @property
    def best_value(self) -> float | None:
        """The metric at the best boosting round."""
        value = self.curve[self.tree_count - 1] if len(self.curve) else np.nan
        return None if np.isnan(value) else float(value)

    @property
    def size_in_bytes(self) -> int:
        """The memory that its trees and bins take."""
        return sum(part.nbytes for part in self._arrays().values()) + 8 * sum(
            self.binning.sizes
        )

    @property
    def mask_bytes(self) -> int:
        """The most memory that its ``LeafMasks`` would take."""
        return (
            len(self.trees.roots) * sum(self.binning.sizes) * self.trees.mask_bits // 8
        )

    def chances(
        self, columns: Sequence[np.ndarray], by_masks: bool = False
    ) -> np.ndarray:
        """Each row's chance of label 1, given a batch of predictor columns.

        Shallow trees give the same chances sooner ``by_masks``, which then stay in memory.
        """
        bins = self.binning.apply(columns)
        ticks = (
            self._masked(bins)
            if by_masks and self.trees.mask_bits
            else self._walked(bins)
        )
        return (
            ticks / (FIXED_POINT_SCALE * self.tree_count)
            if self.averages
            else chance(ticks)
        )

    def to_bytes(self) -> bytes:
        """The member in NumPy's ``npz`` format, which holds no code."""
        content = io.BytesIO()
        facts = {name: getattr(self, name) for name in _METADATA_FIELDS}
        binning = json.dumps(asdict(self.binning)).encode()
        np.savez(content, binning=binning, **facts, **self._arrays())
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Ensemble:
        """The reverse of ``to_bytes``."""
        with np.load(io.BytesIO(content)) as arrays:
            binning = json.loads(arrays["binning"].item())
            return cls(
                Binning(Predictors(**binning["predictors"]), binning["cuts"]),
                Trees(*[arrays[field.name] for field in fields(Trees)]),
                *[arrays[name] for name in _METADATA_FIELDS],
            )

    def _walked(self, bins: np.ndarray) -> np.ndarray:
        count, trees = bins.shape[1], self.trees
        ticks = np.zeros(count, np.int64)
        step = 1 + _TRAVERSAL_BATCH_SIZE // (count + 1)
        for roots in np.split(
            trees.roots.astype(np.intp), range(step, len(trees.roots), step)
        ):
            leaves = trees.leaves(
                bins, np.tile(np.arange(count), len(roots)), roots.repeat(count)
            )
            ticks += trees.ticks.take(leaves).reshape(len(roots), count).sum(axis=0)
        return ticks

    def _masked(self, bins: np.ndarray) -> np.ndarray:
        values = self.trees.ticks[self._masks.leaves].astype(np.int64)
        step = 1 + 2 * _TRAVERSAL_BATCH_SIZE // len(self.trees.roots)
        parts = np.split(bins, range(step, bins.shape[1], step), axis=1)
        return np.concatenate(
            [values.take(self._masks.places(part)).sum(axis=1) for part in parts]
        )

    @cached_property
    def _masks(self) -> LeafMasks:
        return LeafMasks(self.trees, self.trees.roots)

    def _arrays(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self.trees, field.name) for field in fields(Trees)}
