"""Decision trees flattened into NumPy arrays for vectorized traversal across rows and trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BATCH_ROWS = 512


class Split(NamedTuple):
    """An internal node. Values <= ``threshold`` go left; each child is a split or a leaf value."""

    feature: int
    threshold: float
    left: Split | float
    right: Split | float


@dataclass(frozen=True)
class FlatTrees:
    """The nodes of all trees in breadth-first order, so the first ``tree_count`` are the roots.

    A right child follows its left sibling. A leaf is its own left child and never sends a row
    right.
    """

    tree_count: int
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    left_children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Split | float]) -> FlatTrees:
        """Flatten one or more trees."""
        queue, nodes = [(tree, 0) for tree in trees], []
        for i, (node, level) in enumerate(queue):
            if isinstance(node, Split):
                nodes.append((node.feature, node.threshold, len(queue), 0.0))
                queue += [(node.left, level + 1), (node.right, level + 1)]
            else:
                nodes.append((0, np.inf, i, node))
        return cls(len(trees), queue[-1][1], *map(np.array, zip(*nodes)))

    def leaf_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        sums = np.empty(len(matrix))
        for start in range(0, len(matrix), _BATCH_ROWS):
            batch = matrix[start : start + _BATCH_ROWS]
            nodes = np.tile(np.arange(self.tree_count), (len(batch), 1))
            for _ in range(self.depth):
                feature_values = np.take_along_axis(batch, self.features[nodes], axis=1)
                nodes = self.left_children[nodes] + (
                    feature_values > self.thresholds[nodes]
                )
            sums[start : start + len(batch)] = self.values[nodes].sum(axis=1)
        return sums

    def leaf_sum(self, vector: Column) -> Column:
        """Apply ``leaf_sums`` to an array column using an Arrow UDF."""

        def leaf_sums(vectors: pa.Array) -> pa.Array:
            return pa.array(self.leaf_sums(as_matrix(vectors)))

        return F.arrow_udf(leaf_sums, "double")(vector)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
