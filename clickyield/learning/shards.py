"""Training data shards cached on the executors, and the job that aggregates their histograms."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from math import ceil, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CloudPickleSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from clickyield import folders
from clickyield.learning.blocks import (
    BLOCK_ROWS,
    METADATA_DTYPES,
    Block,
    to_block_rdd,
    spans,
)
from clickyield.learning.growth import (
    CURVATURE,
    GRADIENT,
    GrowthState,
    LevelSplits,
    Objective,
)
from clickyield.learning.trees import MAX_FIXED_POINT_SCORE, LeafMasks, Trees, chance
from clickyield.session import get_setting
from clickyield.workspace import checkpoint_root

# A metric key packs an evaluation row's member, score and label into one integer, in that order.
METRIC_BINS_PER_MEMBER = 4 * MAX_FIXED_POINT_SCORE + 2

# Gradients are quantised at this scale so that their sums do not depend on summation order.
_GRADIENT_SCALE = 2.0**20
# With at least this many rows per tree, scanning whole columns is faster than gathering rows.
_MIN_COLUMN_ROWS = 2**12
_MIN_MASKED_ROWS = 2**16
_MAX_JOINT_SLOTS = 32
_MAX_BUNDLE_CELLS = 2**17
_MIN_ROWS_PER_CELL = 12
_TASKS_PER_CORE = 2
_FAN_IN = 64
_MAX_COLLECTED_NODES = 2**12
_ROUNDS_PER_REFRESH = 6
_REFRESHES_PER_CHECKPOINT = 8


class SparseHistogram(NamedTuple):
    """A histogram with unique, ascending ``keys`` and one or more ``sums`` per key."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[SparseHistogram]) -> SparseHistogram:
        """Merge partial histograms by summing their values by key."""
        keys, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        order = keys.argsort(kind="stable")
        is_new = np.diff(keys[order], prepend=-1) > 0
        inverse = np.empty(len(keys), np.intp)
        inverse[order] = is_new.cumsum() - 1
        return cls(
            keys[order[is_new]], np.array([np.bincount(inverse, stat) for stat in sums])
        )

    def to_bytes(self) -> bytes:
        """Serialise as zigzag integers, split into mostly zero byte planes and compressed."""
        values = np.vstack([np.diff(self.keys, prepend=0), self.sums.astype(np.int64)])
        zigzag = (values << 1 ^ values >> 63).astype("<i8", copy=False)
        planes = zigzag.reshape(-1, 1).view(np.uint8).T.copy().tobytes()
        return np.array(values.shape, "<i8").tobytes() + pa.compress(
            planes, "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> SparseHistogram:
        """Deserialise a histogram produced by ``to_bytes``."""
        shape = np.frombuffer(content, "<i8", 2)
        planes = pa.decompress(content[shape.nbytes :], 8 * int(shape.prod()), "zstd")
        zigzag = np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1).view(
            "<i8"
        )
        values = (zigzag >> 1 ^ -(zigzag & 1)).reshape(shape)
        return cls(values[0].cumsum(), values[1:])


class StepResult(NamedTuple):
    """A member group's growth states after a job, and its metrics from before the job.

    ``values`` holds the metric for each member of the last state. It is empty until the first round
    completes.
    """

    growths: list[GrowthState]
    values: dict[int, float | None]


SplitResult = tuple[list[LevelSplits], dict[int, float | None]]


@dataclass(frozen=True)
class Shard:
    """A size-bounded, random partition of the rows of one member group, indexed by ``team``."""

    team: int
    number: int
    bins: np.ndarray
    owner: np.ndarray
    label: np.ndarray
    ticket: np.ndarray
    trains: np.ndarray
    watched: np.ndarray

    def totals(
        self, ticks: np.ndarray, growths: Sequence[GrowthState]
    ) -> list[SparseHistogram]:
        """Build a histogram of quantised gradients, Hessians and row counts for each growth state.

        When a member's trees share derivatives, the smaller trees are aggregated in a single pass.
        """
        shares_derivatives = growths[0].objective.shares_derivatives
        if not (
            shares_derivatives
            and all(self._suits_columns(state.trees) for state in growths)
        ):
            return [self._picked_totals(ticks, state) for state in growths]
        passes_by_owner: dict[int, list[dict[_NodeSlots, int]]] = {}
        for i, state in reversed(list(enumerate(growths))):
            for root in state.trees.roots:
                slots, passes = _NodeSlots(state, root), passes_by_owner.setdefault(
                    state.trees.owner[root], []
                )
                if (
                    not passes
                    or slots.count * prod(s.count for s in passes[-1])
                    > _MAX_JOINT_SLOTS
                ):
                    passes.append({})
                passes[-1][slots] = i
        partials = [[] for _ in growths]
        for owner, passes in passes_by_owner.items():
            batches = self._batches(owner)
            grad_pairs = [
                self._pairs(growths[0].objective, None, ticks, rows) for rows in batches
            ]
            for trees in passes:
                for i, hist in zip(
                    trees.values(), self._joint_totals([*trees], batches, grad_pairs)
                ):
                    partials[i].append(hist)
        return [
            hists[0] if len(hists) == 1 else SparseHistogram.merged(hists)
            for hists in partials
        ]

    def outcomes(self, ticks: np.ndarray, trees: Trees) -> SparseHistogram:
        """Count evaluation rows by member, score and label, for the members that own ``trees``."""
        keys, counts = [], []
        for owner in np.unique(trees.owner[trees.roots]).tolist():
            rows = slice(*self._bounds(owner))
            score, label = (
                column[rows][self.watched[rows]] for column in (ticks, self.label)
            )
            unique = np.unique_counts(
                2
                * (
                    score.clip(-MAX_FIXED_POINT_SCORE, MAX_FIXED_POINT_SCORE)
                    + MAX_FIXED_POINT_SCORE
                )
                + label
            )
            keys.append(unique.values + np.int64(owner * METRIC_BINS_PER_MEMBER))
            counts.append(unique.counts)
        return SparseHistogram(np.concatenate(keys), np.concatenate(counts)[None])

    def scored(self, ticks: np.ndarray, rounds: Iterable[Trees]) -> np.ndarray:
        """Return the fixed-point scores ``ticks`` plus the leaf values of each round's trees."""
        ticks = ticks.copy()
        for trees in rounds:
            if not self._suits_columns(trees):
                for rows, roots in self._visits(trees, trees.roots):
                    np.add.at(
                        ticks,
                        rows,
                        trees.ticks.take(trees.leaves(self.bins, rows, roots)),
                    )
                continue
            for root in trees.roots:
                masks = LeafMasks(trees, [root])
                leaf_values = trees.ticks[masks.leaves]
                for rows in self._batches(trees.owner[root]):
                    ticks[rows] += leaf_values.take(
                        masks.places(self.bins[:, rows]).ravel()
                    )
        return ticks

    def _joint_totals(
        self,
        trees: Sequence[_NodeSlots],
        batches: Sequence[slice],
        grad_pairs: Sequence[np.ndarray],
    ) -> Iterable[SparseHistogram]:
        """Build a member's joint histogram over the slots of ``trees``, then marginalise per tree.

        Pairs of predictors share a pass in the same way when rows far outnumber joint cells.
        """
        bin_offsets = trees[0].first_bins
        slot_counts = [tree.count for tree in trees]
        joint_slots = []
        for rows in batches:
            joint_slot = 0
            for tree in trees:
                joint_slot = joint_slot * tree.count + tree.of(
                    self.bins[:, rows], self.ticket[rows]
                )
            joint_slots.append(joint_slot * self.trains[rows])
        totals = [
            np.zeros((prod(slot_counts), bin_offsets[-1]), dtype)
            for dtype in (np.complex128, np.int64)
        ]
        predictors = np.unique(np.concatenate([tree.offered.ravel() for tree in trees]))
        bin_counts = dict(
            zip(predictors.tolist(), np.diff(bin_offsets)[predictors].tolist())
        )
        max_cells = min(
            _MAX_BUNDLE_CELLS, sum(map(len, joint_slots)) // _MIN_ROWS_PER_CELL
        )
        for bundle in _bundles(bin_counts, max_cells // prod(slot_counts)):
            shape = prod(slot_counts), *(bin_counts[predictor] for predictor in bundle)
            sums, counts = (np.zeros(prod(shape), total.dtype) for total in totals)
            for rows, cells, batch_pairs in zip(batches, joint_slots, grad_pairs):
                for predictor in bundle:
                    cells = (
                        cells * np.uint32(bin_counts[predictor])
                        + self.bins[predictor, rows]
                    )
                cells = cells.astype(np.intp)
                np.add.at(sums, cells, batch_pairs)
                np.add.at(counts, cells, 1)
            for axis, predictor in enumerate(bundle, 1):
                bin_slice = slice(*bin_offsets[predictor : predictor + 2])
                for total, part in zip(totals, (sums, counts)):
                    total[:, bin_slice] = _marginalize(
                        part.reshape(shape), keeping=(0, axis)
                    )
        for axis, tree in enumerate(trees):
            keep_axes = axis, len(trees)
            yield tree.tally(
                *[
                    _marginalize(total.reshape(*slot_counts, -1), keep_axes)
                    for total in totals
                ]
            )

    def _picked_totals(self, ticks: np.ndarray, state: GrowthState) -> SparseHistogram:
        """Build a histogram by row-wise traversal, which suits deep trees and many small members."""
        candidates, bounds = state.layout()
        cell_offsets = bounds[:-1].reshape(candidates.shape).T.copy()
        col_offsets = candidates.T.copy() * len(ticks)
        slot_by_node = np.full(len(state.trees.left), -1)
        slot_by_node[state.nodes] = np.arange(len(state.nodes))
        sums = np.zeros(bounds[-1], np.complex128)
        counts = np.zeros(bounds[-1], np.int64)
        for rows, sample_hashes, leaves in self._drawn(state):
            slots = slot_by_node.take(leaves)
            active = np.flatnonzero(slots >= 0)
            rows, sample_hashes, slots = (
                column.take(active) for column in (rows, sample_hashes, slots)
            )
            grad_pairs = self._pairs(state.objective, sample_hashes, ticks, rows)
            for cell_offset, col_offset in zip(cell_offsets, col_offsets):
                cells = cell_offset.take(slots) + self.bins.take(
                    col_offset.take(slots) + rows
                )
                np.add.at(sums, cells, grad_pairs)
                np.add.at(counts, cells, 1)
        cells = np.flatnonzero(counts > 0)
        return SparseHistogram(
            cells, np.array([sums.real[cells], sums.imag[cells], counts[cells]])
        )

    def _drawn(
        self, state: GrowthState
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of each tree's sampled rows, with their sampling hashes and leaves.

        Large members evaluate the upper levels column-wise and traverse only the rest row-wise.
        """
        trees = state.trees
        is_sampled = state.objective.draws
        active_roots = np.unique(state.tree_of)
        multipliers = state.tree_keys.astype(np.uint32) | 1
        if len(self.label) < _MIN_MASKED_ROWS * len(state.bin_counts):
            for rows, roots in self._visits(trees, active_roots):
                sample_hashes = self.ticket.take(rows) * multipliers.take(roots)
                sampled = np.flatnonzero(
                    self.trains.take(rows) & is_sampled(sample_hashes)
                )
                rows = rows.take(sampled)
                yield rows, sample_hashes.take(sampled), trees.leaves(
                    self.bins, rows, roots.take(sampled)
                )
            return
        for root in active_roots:
            masks = LeafMasks(trees, [root])
            for batch in self._batches(trees.owner[root]):
                sample_hashes = self.ticket[batch] * multipliers[root]
                sampled = np.flatnonzero(self.trains[batch] & is_sampled(sample_hashes))
                rows = sampled + batch.start
                nodes = masks.leaves.take(
                    masks.places(self.bins[:, batch]).take(sampled)
                )
                leaves = (
                    nodes if trees.mask_bits else trees.leaves(self.bins, rows, nodes)
                )
                yield rows, sample_hashes.take(sampled), leaves

    def _pairs(
        self,
        objective: Objective,
        sample_hashes: np.ndarray | None,
        ticks: np.ndarray,
        rows: np.ndarray | slice,
    ) -> np.ndarray:
        """Pack quantised gradients and Hessians into complex numbers to sum both in one pass."""
        gradient, hessian = objective.derivatives(
            sample_hashes, self.label[rows], ticks[rows]
        )
        grad_pairs = np.empty(len(gradient), np.complex128)
        grad_pairs.real = np.rint(gradient * _GRADIENT_SCALE)
        grad_pairs.imag = np.ceil(hessian * _GRADIENT_SCALE)
        return grad_pairs

    def _suits_columns(self, trees: Trees) -> bool:
        return trees.mask_bits > 0 and len(self.label) >= _MIN_COLUMN_ROWS * len(
            trees.roots
        )

    def _bounds(self, owner: int) -> list[int]:
        return np.searchsorted(
            self.owner, np.array([owner, owner + 1], self.owner.dtype)
        ).tolist()

    def _batches(self, owner: int) -> list[slice]:
        return spans(*self._bounds(owner))

    def _visits(
        self, trees: Trees, roots: np.ndarray
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(rows, roots)`` batches that pair each root with every row of its member."""
        bounds = np.searchsorted(
            self.owner, [trees.owner[roots], trees.owner[roots] + 1]
        )
        ends = np.cumsum(bounds[1] - bounds[0])
        for start in range(0, ends.max(initial=0), BLOCK_ROWS):
            counts = np.diff(ends.clip(start, start + BLOCK_ROWS), prepend=start)
            rows = np.arange(start, start + counts.sum()) + (bounds[1] - ends).repeat(
                counts
            )
            yield rows, roots.astype(np.intp).repeat(counts)


class _NodeSlots:
    """Maps a growing tree's active nodes to slots numbered from 1. Slot 0 is for excluded rows."""

    def __init__(self, state: GrowthState, root: int) -> None:
        node_indices = np.flatnonzero(state.tree_of == root)
        candidates, bounds = state.layout()
        self.count = len(node_indices) + 1
        self.offered = candidates[node_indices]
        self.first_bins = np.append(
            0, state.bin_counts[state.trees.owner[root]].cumsum()
        )
        self._first_cells = np.full((self.count, len(state.is_category)), -1)
        cell_offsets = bounds[:-1].reshape(candidates.shape)[node_indices]
        np.put_along_axis(self._first_cells[1:], self.offered, cell_offsets, axis=1)
        slot_by_node = np.zeros(len(state.trees.left), np.uint8)
        slot_by_node[state.nodes[node_indices]] = np.arange(1, self.count)
        self._masks = LeafMasks(state.trees, [root])
        self._seats = slot_by_node[self._masks.leaves]
        self._draws = state.objective.draws
        self._multiplier = state.tree_keys.astype(np.uint32)[root] | 1

    def of(self, bins: np.ndarray, row_hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each row in a batch."""
        slots = self._seats.take(self._masks.places(bins).ravel())
        return slots * self._draws(row_hashes * self._multiplier)

    def tally(self, sums: np.ndarray, counts: np.ndarray) -> SparseHistogram:
        """Convert dense slot-by-bin totals to a sparse histogram in the growth state's layout."""
        predictor_by_bin = np.arange(len(self.first_bins) - 1).repeat(
            np.diff(self.first_bins)
        )
        nonempty = np.flatnonzero(
            (counts > 0) & (self._first_cells >= 0).take(predictor_by_bin, axis=1)
        )
        cells = (self._first_cells - self.first_bins[:-1]).take(
            predictor_by_bin, axis=1
        )
        cells = (cells + np.arange(len(predictor_by_bin))).take(nonempty)
        sums = sums.take(nonempty)
        return SparseHistogram(
            cells, np.array([sums.real, sums.imag, counts.take(nonempty)])
        )


def get_tasks_per_group(spark: SparkSession, width: int) -> int:
    """Return the number of tasks used to process a member group's ``width`` shards.

    Every task reports to the driver each round, so the count scales with cores rather than rows.
    """
    return min(width, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


class DistributedShards:
    """The shards of all member groups, one or more per partition, with their current row scores.

    RDDs are used to hold NumPy arrays across thousands of short jobs. Shards are immutable and
    cached once. A reliable checkpoint truncates their lineage; otherwise every job would ship the
    source query's plan and every task would report its metrics. Tasks apply pending trees to the
    scores on the fly. Scores are re-cached every few rounds and periodically checkpointed to
    truncate their lineage. Partitions on a lost executor are recomputed from checkpoints.
    """

    def __init__(
        self, records_df: DataFrame, record_dtype: np.dtype, width: int
    ) -> None:
        checkpoint_root(records_df.sparkSession)
        self._tasks = get_tasks_per_group(records_df.sparkSession, width)
        self._shuffled = [to_block_rdd(records_df, record_dtype)]
        self._blocks = _reserialize_unbatched(
            self._shuffled[0].map(lambda row: pickle.loads(row.block))
        )
        self._blocks.checkpoint()
        self._held = _persist_unbatched(
            _coalesce_shards(self._blocks, width // self._tasks)
        )
        zeros = self._held.map(lambda block: np.zeros(len(block.facts[0]), np.int32))
        self._scores = [_persist_unbatched(zeros)]
        self._scored = self._held.zip(self._scores[-1]).mapPartitions(_assemble_shard)
        self._checkpointed: list[RDD] = []
        self._newest: list[Mapping[int, Trees]] = []
        self._spark = records_df.sparkSession
        self._width = width
        self._refreshes = 0
        self._rounds, self._collectable = -1, get_setting(
            self._spark, "collectMaxBytes"
        )

    def grow(
        self, growths: Mapping[int, Sequence[GrowthState]]
    ) -> dict[int, StepResult]:
        """Grow each group's trees by one level and evaluate its members in a single job.

        Histograms are shuffled, and splits and metrics are computed on the reducers, so the driver
        receives little more than the model. Small fits avoid the shuffle by collecting histograms,
        until their cumulative size across jobs reaches ``collectMaxBytes``.
        """
        num_nodes = sum(
            len(state.nodes) for states in growths.values() for state in states
        )
        is_small = (
            self._width <= _FAN_IN and num_nodes * self._width <= _MAX_COLLECTED_NODES
        )
        find_splits = (
            self._on_driver
            if is_small and self._collectable > 0
            else self._on_executors
        )
        results = find_splits(growths, [*self._newest], self._rounds > 0)
        self._release(keep=1)
        return {
            group_id: StepResult(
                list(map(GrowthState.grown, growths[group_id], splits)), metrics
            )
            for group_id, (splits, metrics) in results.items()
        }

    def add_trees(self, trees: Mapping[int, Trees]) -> None:
        """Add each group's finished trees to its row scores. The first call sets the base scores."""
        self._newest.append(trees)
        self._rounds += bool(trees)
        if len(self._newest) < _ROUNDS_PER_REFRESH:
            return
        self._scores.append(
            _persist_unbatched(
                self._scored.flatMap(partial(_update_block_scores, self._newest))
            )
        )
        self._newest, self._refreshes = [], self._refreshes + 1
        if self._refreshes % _REFRESHES_PER_CHECKPOINT == 0:
            self._scores[-1].checkpoint()
            self._checkpointed.append(self._scores[-1])
        self._scored = self._held.zip(self._scores[-1]).mapPartitions(_assemble_shard)

    def close(self) -> None:
        """Unpersist the cached RDDs and delete their checkpoints."""
        self._held.unpersist()
        folders.remove_checkpoint(self._spark, self._blocks)
        self._release(keep=0)

    def _on_driver(
        self,
        growths: Mapping[int, Sequence[GrowthState]],
        newest: Sequence[Mapping[int, Trees]],
        watches: bool,
    ) -> dict[int, SplitResult]:
        partials = _aggregate_task_histograms(
            self._scored, growths.get, newest
        ).collect()
        self._collectable -= sum(len(hist) for _, hists in partials for hist in hists)
        by_group = [
            [hists for (key, _), hists in partials if key == group_id]
            for group_id in growths
        ]
        with ThreadPoolExecutor() as pool:
            results = pool.map(
                partial(_choose_splits, watches), growths.values(), by_group
            )
        return dict(zip(growths, results))

    def _on_executors(
        self,
        growths: Mapping[int, Sequence[GrowthState]],
        newest: Sequence[Mapping[int, Trees]],
        watches: bool,
    ) -> dict[int, SplitResult]:
        # Use cloudpickle because a broadcast cannot pickle a metric defined as a local function.
        pickled = {
            group_id: CloudPickleSerializer().dumps(states)
            for group_id, states in growths.items()
        }
        states_bc = self._spark.sparkContext.broadcast(pickled)
        width = self._tasks

        def load_states(group_id: int) -> Sequence[GrowthState] | None:
            return (
                pickle.loads(states_bc.value[group_id])
                if group_id in states_bc.value
                else None
            )

        partials = _aggregate_task_histograms(self._scored, load_states, newest)
        while (width := ceil(width / _FAN_IN)) > 1:
            merged_rdd = _partition_by_group(
                partials, sorted(growths), width
            ).mapValues(_merge_histograms)
            partials = merged_rdd.mapValues(
                lambda hists: [hist.to_bytes() for hist in hists]
            )
        grouped_rdd = _partition_by_group(partials, sorted(growths), 1).map(
            lambda kv: (kv[0][0], kv[1])
        )
        results_rdd = grouped_rdd.map(
            lambda kv: (kv[0], _choose_splits(watches, load_states(kv[0]), kv[1]))
        )
        results = results_rdd.collectAsMap()
        results_rdd.cleanShuffleDependencies()
        states_bc.destroy()
        return results

    def _release(self, keep: int) -> None:
        if self._shuffled:
            self._shuffled.pop().cleanShuffleDependencies()
        while len(self._scores) > keep:
            self._scores.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            folders.remove_checkpoint(self._spark, self._checkpointed.pop(0))


def _reserialize_unbatched(rdd: RDD) -> RDD:
    """Pickle elements individually so that RDDs can be zipped without a Python round trip."""
    return rdd._reserialize(CPickleSerializer())


def _persist_unbatched(rdd: RDD) -> RDD:
    return _reserialize_unbatched(rdd).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _coalesce_shards(blocks: RDD, count: int) -> RDD:
    """Coalesce blocks already marked for checkpointing to ``count`` whole shards per partition.

    A zero-partition job writes the checkpoint first, so each shard is sorted in its own task.
    """
    if count == 1:
        return blocks
    blocks.context.runJob(blocks, list, partitions=[])
    return blocks.coalesce(blocks.getNumPartitions() // count)


def _bundles(bin_counts: Mapping[int, int], most: int) -> Iterator[list[int]]:
    """Yield predictors in pairs with no more than ``most`` joint bins, or singly if none fit."""
    remaining = sorted(bin_counts, key=bin_counts.get)
    while remaining:
        largest = remaining.pop()
        num_candidates = sum(
            bin_counts[other] * bin_counts[largest] <= most for other in remaining
        )
        yield (
            [remaining.pop(num_candidates - 1), largest]
            if num_candidates
            else [largest]
        )


def _marginalize(totals: np.ndarray, keeping: Sequence[int]) -> np.ndarray:
    return totals.sum(tuple(axis for axis in range(totals.ndim) if axis not in keeping))


def _assemble_shard(
    partition: Iterable[tuple[Block, np.ndarray]],
) -> Iterator[tuple[Shard, np.ndarray]]:
    """Assemble a partition's blocks into shards, yielding each with its row scores."""
    for block, block_scores in partition:
        if block.rows.start == 0:
            dtypes = {column.dtype for column in block.bins}
            bins = np.empty(
                (len(block.bins), block.shard_rows), np.result_type(*dtypes)
            )
            metadata = [
                np.empty(block.shard_rows, dtype) for dtype in METADATA_DTYPES.values()
            ]
            scores = np.empty(block.shard_rows, block_scores.dtype)
        for dest, src in zip(
            [*bins, *metadata, scores], [*block.bins, *block.facts, block_scores]
        ):
            dest[block.rows] = src
        if block.rows.stop == block.shard_rows:
            yield Shard(block.team, block.number, bins, *metadata), scores


def _update_block_scores(
    newest: Sequence[Mapping[int, Trees]], scored: tuple[Shard, np.ndarray]
) -> list[np.ndarray]:
    scores = _update_shard_scores(newest, scored)
    return [scores[rows] for rows in spans(0, len(scores))]


def _update_shard_scores(
    newest: Sequence[Mapping[int, Trees]], scored: tuple[Shard, np.ndarray]
) -> np.ndarray:
    shard, scores = scored
    return shard.scored(
        scores, [trees[shard.team] for trees in newest if shard.team in trees]
    )


def _aggregate_task_histograms(
    scored: RDD,
    growths_of: Callable[[int], Sequence[GrowthState] | None],
    newest: Sequence[Mapping[int, Trees]],
) -> RDD:
    """Return serialised histograms keyed by group and task, summed over each task's shards."""
    return scored.flatMap(
        partial(_compute_shard_histograms, growths_of, newest)
    ).mapPartitionsWithIndex(_sum_histograms_by_group)


def _compute_shard_histograms(
    growths_of: Callable[[int], Sequence[GrowthState] | None],
    newest: Sequence[Mapping[int, Trees]],
    scored: tuple[Shard, np.ndarray],
) -> Iterable[tuple[int, list[SparseHistogram]]]:
    shard = scored[0]
    if states := growths_of(shard.team):
        scores = _update_shard_scores(newest, scored)
        yield shard.team, [
            *shard.totals(scores, states),
            shard.outcomes(scores, states[-1].trees),
        ]


def _sum_histograms_by_group(
    task: int, measured: Iterable[tuple[int, list[SparseHistogram]]]
) -> Iterable[tuple[tuple[int, int], list[bytes]]]:
    sums: dict[int, list[SparseHistogram]] = {}
    for group_id, hists in measured:
        sums[group_id] = (
            list(map(SparseHistogram.merged, zip(sums[group_id], hists)))
            if group_id in sums
            else hists
        )
    for group_id, hists in sums.items():
        yield (group_id, task), [hist.to_bytes() for hist in hists]


def _partition_by_group(parts: RDD, group_ids: Sequence[int], width: int) -> RDD:
    """Shuffle each group's partial histograms into ``width`` buckets, one per partition."""

    def combine_partition(partition: Iterable[tuple]) -> Iterable[tuple]:
        if pairs := list(partition):
            yield pairs[0][0], [hists for _, hists in pairs]

    keyed_rdd = parts.map(lambda kv: ((kv[0][0], kv[0][1] % width), kv[1]))
    partitioned_rdd = keyed_rdd.partitionBy(
        len(group_ids) * width, lambda key: group_ids.index(key[0]) * width + key[1]
    )
    return partitioned_rdd.mapPartitions(combine_partition)


def _merge_histograms(parts: Iterable[Sequence[bytes]]) -> Iterable[SparseHistogram]:
    return (
        SparseHistogram.merged(map(SparseHistogram.from_bytes, hists))
        for hists in zip(*parts)
    )


def _choose_splits(
    watches: bool, growths: Sequence[GrowthState], parts: Iterable[Sequence[bytes]]
) -> SplitResult:
    hists, splits = iter(_merge_histograms(parts)), []
    for state, (cells, sums) in zip(growths, hists):
        sums = sums.astype(np.float64, copy=False)
        sums[[GRADIENT, CURVATURE]] /= _GRADIENT_SCALE
        splits.append(state.next_level(cells, sums))
    return splits, dict(_compute_metrics(growths[-1], next(hists))) if watches else {}


def _compute_metrics(
    state: GrowthState, eval_hist: SparseHistogram
) -> Iterable[tuple[int, float | None]]:
    metric = state.objective.params.metric.function
    for owner in state.trees.owner[state.trees.roots].tolist():
        offset = owner * METRIC_BINS_PER_MEMBER
        member_slice = slice(
            *np.searchsorted(eval_hist.keys, [offset, offset + METRIC_BINS_PER_MEMBER])
        )
        keys = eval_hist.keys[member_slice] - offset
        yield owner, metric(
            keys & 1,
            chance((keys >> 1) - MAX_FIXED_POINT_SCORE),
            eval_hist.sums[0, member_slice],
        )
