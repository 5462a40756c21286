"""Array-backed decision trees with vectorized traversal over batches of binned rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np

# Leaf values are fixed-point integers. A model therefore has a bounded number of distinct scores,
# and counting rows per score gives its exact AUC without sorting the table.
FIXED_POINT_SCALE = 4096
# Beyond these log-odds the sigmoid saturates in double precision.
MAX_FIXED_POINT_SCORE = 37 * FIXED_POINT_SCALE

_LEVELS_PER_PASS = 3
_MAX_MASK_BITS = 64


def to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Convert leaf values to fixed-point integers."""
    return np.rint(values * FIXED_POINT_SCALE).astype(np.int32)


def chance(scores: np.ndarray) -> np.ndarray:
    """Convert fixed-point log-odds to positive-class probabilities."""
    return 1 / (
        1
        + np.exp(
            scores.clip(-MAX_FIXED_POINT_SCORE, MAX_FIXED_POINT_SCORE)
            / -FIXED_POINT_SCALE
        )
    )


@dataclass(frozen=True)
class Trees:
    """Trees stored as node-indexed arrays, with each right child just after its ``left`` sibling.

    ``owner`` is the bag member that a node belongs to. Each split uses the next ``n_bytes`` of
    ``right_bits``, a bitset of the ``predictor`` bins that go right. A leaf uses no bytes and is
    its own left child, so further traversal steps are no-ops.
    """

    roots: np.ndarray
    owner: np.ndarray
    predictor: np.ndarray
    left: np.ndarray
    n_bytes: np.ndarray
    right_bits: np.ndarray
    gain: np.ndarray
    ticks: np.ndarray

    @classmethod
    def stumps(
        cls, member_ids: Sequence[int], values: Sequence[float] | float = 0.0
    ) -> Trees:
        """Create a single-leaf tree for each entry in ``member_ids``."""
        nodes = np.arange(len(member_ids), dtype=np.int32)
        return cls(
            roots=nodes,
            owner=np.array(member_ids, np.int32),
            predictor=np.zeros(len(nodes), np.int16),
            left=nodes,
            n_bytes=np.zeros(len(nodes), np.int16),
            right_bits=np.zeros(0, np.uint8),
            gain=np.zeros(len(nodes), np.float32),
            ticks=to_fixed_point(np.broadcast_to(values, len(nodes))),
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate the trees in ``parts``, preserving their order."""
        offsets = np.cumsum([0, *(len(part.left) for part in parts)]).tolist()
        shifted = [
            replace(p, roots=p.roots + offset, left=p.left + offset)
            for p, offset in zip(parts, offsets)
        ]
        return cls(
            *[
                np.concatenate([getattr(p, f.name) for p in shifted])
                for f in fields(cls)
            ]
        )

    def with_splits(
        self,
        nodes: np.ndarray,
        gain: np.ndarray,
        predictor: np.ndarray,
        n_bytes: np.ndarray,
        right_bits: np.ndarray,
    ) -> Trees:
        """Return a copy with the given leaves split. Their children are appended with value 0."""
        trees = Trees.joined([self, Trees.stumps(self.owner[nodes].repeat(2))])
        trees.left[nodes], trees.gain[nodes] = trees.roots[len(self.roots) :: 2], gain
        trees.predictor[nodes], trees.n_bytes[nodes] = predictor, n_bytes
        splits = np.append(np.flatnonzero(self.n_bytes), nodes)
        right_bits = np.append(self.right_bits, right_bits)
        if (np.diff(splits) < 0).any():
            right_bits = right_bits[
                splits.repeat(trees.n_bytes[splits]).argsort(kind="stable")
            ]
        return replace(trees, roots=self.roots, right_bits=right_bits)

    def owned_by(self, member_id: int, n_trees: int) -> Trees:
        """Return a member's first ``n_trees`` trees. Their nodes must precede its other trees."""
        keep_mask = self.owner == member_id
        keep_mask[
            self.roots[keep_mask[self.roots]][n_trees:].min(initial=len(keep_mask)) :
        ] = False
        new_indices = np.cumsum(keep_mask, dtype=np.int32) - 1
        return Trees(
            roots=new_indices[self.roots[keep_mask[self.roots]]],
            owner=self.owner[keep_mask] - member_id,
            left=new_indices[self.left[keep_mask]],
            right_bits=self.right_bits[np.repeat(keep_mask, self.n_bytes)],
            predictor=self.predictor[keep_mask],
            n_bytes=self.n_bytes[keep_mask],
            gain=self.gain[keep_mask],
            ticks=self.ticks[keep_mask],
        )

    def leaves(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf reached by each of the ``rows`` of ``bins``, starting from ``nodes``."""
        bits, byte_offsets, left, depth = self._walk
        for _ in range(min(depth, _LEVELS_PER_PASS)):
            bin_ids = bins.take(
                self.predictor.take(nodes) * np.intp(bins.shape[1]) + rows
            )
            byte = bits.take(byte_offsets.take(nodes) + (bin_ids >> 3), mode="clip")
            nodes = left.take(nodes) + (byte >> (bin_ids & 7) & 1)
        if depth > _LEVELS_PER_PASS and len(
            active := np.flatnonzero(self.n_bytes.take(nodes))
        ):
            nodes[active] = self.leaves(bins, rows[active], nodes[active])
        return nodes

    @property
    def mask_bits(self) -> int:
        """The bit width of a tree's ``LeafMasks``, or 0 if the trees are too deep to fit."""
        bits = max(8, 2 ** self._walk[-1])
        return bits if bits <= _MAX_MASK_BITS else 0

    @cached_property
    def _walk(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Traversal data: bitsets with a zero sentinel for leaves, offsets, ``left`` and depth."""
        byte_offsets = self.n_bytes.cumsum() - self.n_bytes
        byte_offsets[self.n_bytes == 0] = len(self.right_bits)
        level, depth = self.roots, 0
        while len(left := self.left[level[self.n_bytes[level] > 0]]):
            level = np.append(left, left + 1)
            depth = depth + 1
        return (
            np.append(self.right_bits, np.uint8(0)),
            byte_offsets,
            self.left.astype(np.intp),
            depth,
        )


class LeafMasks:
    """Bitmask lookup tables that evaluate one member's shallow trees a column at a time.

    Each bin of a predictor has a bit set for every reachable leaf. ANDing the masks of a row's bins
    identifies its exit leaf (Lucchese et al., "QuickScorer", 2015). Trees too deep for the mask
    width are truncated, and the nodes at the cutoff are treated as leaves.
    """

    def __init__(self, trees: Trees, roots: Sequence[int]) -> None:
        (bits, byte_offsets, *_), width = trees._walk, trees.mask_bits or _MAX_MASK_BITS
        self.leaves = np.zeros(len(roots) * width, np.intp)
        self._firsts = np.arange(len(roots)) * width
        self._all_leaves = np.zeros(len(roots), f"uint{width}")
        dtype, unreachable = self._all_leaves.dtype, {}
        stack = [(tree, root, 0, width) for tree, root in enumerate(roots)]
        while stack:
            tree, node, first_bit, span = stack.pop()
            if span == 1 or not trees.n_bytes[node]:
                self.leaves[tree * width + first_bit] = node
                self._all_leaves[tree] |= 1 << first_bit
                continue
            half, left, predictor = span // 2, trees.left[node], trees.predictor[node]
            node_bits = bits[byte_offsets[node] :][: trees.n_bytes[node]]
            goes_right = np.unpackbits(node_bits, bitorder="little")
            if predictor not in unreachable:
                unreachable[predictor] = np.zeros((len(roots), len(goes_right)), dtype)
            left_mask = (2**half - 1) << first_bit
            sibling_masks = np.array([left_mask << half, left_mask], dtype)
            unreachable[predictor][tree] |= sibling_masks.take(goes_right)
            stack += [
                (tree, left, first_bit, half),
                (tree, left + 1, first_bit + half, half),
            ]
        self._tables = {
            predictor: (~table).T.copy() for predictor, table in unreachable.items()
        }

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return the exit leaf's index in ``leaves`` for each row of ``bins`` and each tree."""
        masks = np.empty((bins.shape[1], len(self._all_leaves)), self._all_leaves.dtype)
        masks[:] = self._all_leaves
        for predictor, table in self._tables.items():
            masks &= table.take(bins[predictor], axis=0)
        return self._firsts + np.bitwise_count(masks - 1)
