"""Partition documents into size-balanced shards via fixed virtual slots, using only DataFrames.

Each record is hashed to one of a few thousand slots, and a small versioned map assigns each slot to
a shard. Rebalancing updates the map, so only records in reassigned slots change shards.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.operators.ordering import number_rows
from clickyield.workspace import materialize

_UNASSIGNED = -1
_HOT_SHARE_OF_SHARD = 0.25


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null), plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards, where ``shards[slot]`` is the assigned shard.

    Records are hashed by text, which co-locates duplicates. Heavy duplication would skew a shard,
    so records whose text hashes to a hot slot in ``scattered`` are salted with their id.
    """

    shards: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    @classmethod
    def blank(cls, slot_count: int = 4096) -> SlotMap:
        """Create a map with all slots unassigned. Use at least a few dozen slots per shard."""
        return cls((_UNASSIGNED,) * slot_count)

    def slot(self) -> Column:
        """Return a document's virtual slot."""
        slot_count = F.lit(len(self.shards))
        unsalted = F.pmod(F.xxhash64("text"), slot_count)
        salted = F.pmod(F.xxhash64("text", "doc_id"), slot_count)
        return (
            F.when(unsalted.isin(sorted(self.scattered)), salted)
            .otherwise(unsalted)
            .cast("int")
        )

    def rebalanced(
        self, documents: DataFrame, shard_count: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Return an updated map that balances ``documents`` by bytes over ``shard_count`` shards.

        Slots move only while two shards differ by more than ``tolerance`` times the mean size.
        """
        if not 0 < shard_count <= len(self.shards):
            raise ValueError(f"shard_count must be between 1 and {len(self.shards)}")
        sizes, counts = self._slot_totals(documents)
        hot_slots = _find_hot_slots(sizes, shard_count) | _find_hot_slots(
            counts, shard_count
        )
        updated = replace(
            self, scattered=self.scattered | {s for s in hot_slots if counts[s] > 1}
        )
        if updated != self:
            sizes, _ = updated._slot_totals(documents)
        return replace(
            updated, shards=balance_slots(self.shards, sizes, shard_count, tolerance)
        )

    def _slot_totals(self, documents: DataFrame) -> tuple[list[int], list[int]]:
        sizes = [0] * len(self.shards)
        counts = [0] * len(self.shards)
        totals_df = documents.groupBy(self.slot()).agg(
            F.sum(record_size()), F.count("*")
        )
        for slot, size, count in totals_df.collect():
            sizes[slot], counts[slot] = size, count
        return sizes, counts


@dataclass(frozen=True)
class SlotMapStore:
    """Versioned slot map storage, with one immutable Parquet table per version."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            v
            for v in self._begun()
            if folders.is_write_complete(self.spark, self._path(v))
        ]

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        slots = sorted(self.spark.read.parquet(self._path(version)).collect())
        salted_slots = frozenset(row.slot for row in slots if row.scattered)
        return SlotMap(tuple(row.shard for row in slots), salted_slots)

    def rebalance(
        self, documents: DataFrame, shard_count: int, slot_count: int = 4096
    ) -> int:
        """Rebalance the latest map, or create the first one, and return the current version."""
        versions = self.versions()
        latest = self.load(versions[-1]) if versions else SlotMap.blank(slot_count)
        updated = latest.rebalanced(documents, shard_count)
        if updated == latest:
            return versions[-1]
        version = max(self._begun(), default=0) + 1
        slot = F.col("id").cast("int")
        self.spark.range(len(updated.shards), numPartitions=1).select(
            slot.alias("slot"),
            _array_lookup(updated.shards, slot).cast("int").alias("shard"),
            slot.isin(sorted(updated.scattered)).alias("scattered"),
        ).write.parquet(self._path(version))
        return version

    def _begun(self) -> list[int]:
        parts = [
            name.partition("=") for name in folders.list_folder(self.spark, self.folder)
        ]
        return sorted(int(number) for key, _, number in parts if key == "version")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


def assign_shards(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot`` and ``shard`` columns.

    Requires no shuffle. Every row is assigned a shard, even if its id or text is null, and rows
    with the same id and text go to the same shard.
    """
    df = documents.withColumns({"size": record_size(), "virtual_slot": slot_map.slot()})
    return df.withColumn(
        "shard", _array_lookup(slot_map.shards, F.col("virtual_slot")).cast("int")
    )


def number_within_shards(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number per shard, sorted by ``order_by``.

    Each shard is numbered in parallel by multiple tasks. The rows are materialized and shuffled, so
    drop the text column first.
    """
    df = materialize(df.drop(output_col))
    counts = dict(df.groupBy("shard").count().collect())
    offsets = [
        0,
        *accumulate(
            counts.get(shard, 0) for shard in range(max(counts, default=0) + 1)
        ),
    ]
    numbered_df = number_rows(
        df, ["shard", *order_by], output_col, row_count=offsets[-1]
    )
    return numbered_df.withColumn(
        output_col, F.col(output_col) - _array_lookup(offsets, F.col("shard"))
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet directory, partitioned by shard."""
    sharded_df = assign_shards(documents, slot_map)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def balance_slots(
    shards: Sequence[int], sizes: Sequence[int], shard_count: int, tolerance: float
) -> tuple[int, ...]:
    """Assign every slot to a shard, minimising data movement from the current ``shards`` mapping.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most to
    the least loaded shard while that reduces the imbalance. Empty slots are assigned round-robin.
    """
    shard_slots = [set() for _ in range(shard_count)]
    unassigned = []
    for slot, shard in enumerate(shards):
        if sizes[slot] and 0 <= shard < shard_count:
            shard_slots[shard].add(slot)
        elif sizes[slot]:
            unassigned.append(slot)
    heap = sorted(
        (sum(sizes[slot] for slot in slots), i) for i, slots in enumerate(shard_slots)
    )
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        load, shard = heap[0]
        shard_slots[shard].add(slot)
        heapq.heapreplace(heap, (load + sizes[slot], shard))

    loads = {shard: load for load, shard in sorted(heap)}
    mean = sum(sizes) / shard_count
    while True:
        source, dest = max(loads, key=loads.get), min(loads, key=loads.get)
        gap, ideal_size = loads[source] - loads[dest], min(
            loads[source] - mean, mean - loads[dest]
        )
        candidates = [slot for slot in shard_slots[source] if sizes[slot] < gap]
        if gap <= tolerance * mean or not candidates:
            break
        slot = min(candidates, key=lambda slot: (abs(sizes[slot] - ideal_size), slot))
        shard_slots[source].remove(slot)
        shard_slots[dest].add(slot)
        loads[source] -= sizes[slot]
        loads[dest] += sizes[slot]
    slot_to_shard = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return tuple(
        slot_to_shard.get(slot, slot % shard_count) for slot in range(len(shards))
    )


def _find_hot_slots(weights: Sequence[int], shard_count: int) -> set[int]:
    threshold = _HOT_SHARE_OF_SHARD * sum(weights) / shard_count
    return {slot for slot, weight in enumerate(weights) if weight > threshold}


def _array_lookup(values: Sequence[int], index: Column) -> Column:
    return F.get(F.from_json(F.lit(json.dumps(values)), "array<long>"), index)
