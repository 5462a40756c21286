"""Compact encodings of training rows: records for shuffling and blocks for caching."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from clickyield.learning.binning import Binning
from clickyield.operators.sampling import MEMBER

# Process this many rows at a time to keep the working set in the CPU cache.
BLOCK_ROWS = 2**14
# Per-row metadata that a shard stores alongside the bin indices.
METADATA_DTYPES = {
    "_owner": "i4",
    "_label": "i1",
    "_ticket": "u4",
    "_trains": "?",
    "_watched": "?",
}

_PLACEMENT_COLUMNS = (MEMBER, "_team", "_shard")


class Block(NamedTuple):
    """A slice of a shard's rows, with each column stored in the smallest dtype that fits.

    Every job copies the cached rows to a Python worker. Small blocks allow buffer reuse, whereas
    a whole shard would require several shard-sized allocations each time.
    """

    team: int
    number: int
    shard_rows: int
    rows: slice
    facts: list[np.ndarray]
    bins: list[np.ndarray]


def spans(start: int, stop: int) -> list[slice]:
    """Split the row range ``[start, stop)`` into slices of at most ``BLOCK_ROWS`` rows."""
    return [slice(i, min(i + BLOCK_ROWS, stop)) for i in range(start, stop, BLOCK_ROWS)]


def get_record_dtype(binnings: Sequence[Sequence[Binning]]) -> np.dtype:
    """Return the smallest record dtype (``METADATA_DTYPES`` plus bins) that fits all members."""
    sizes = np.max([binning.sizes for group in binnings for binning in group], axis=0)
    metadata_dtypes = METADATA_DTYPES | {
        "_owner": np.min_scalar_type(max(map(len, binnings)))
    }
    bin_dtypes = {
        f"bin_{i}": np.min_scalar_type(size - 1) for i, size in enumerate(sizes)
    }
    return np.dtype([*metadata_dtypes.items(), *bin_dtypes.items()])


def as_records(rows: DataFrame, binnings: Sequence[Sequence[Binning]]) -> DataFrame:
    """Bin and pack each row into a binary ``_record``, keeping member, ``_team`` and ``_shard``."""
    dtype = get_record_dtype(binnings)
    names = binnings[0][0].predictors.names

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.empty(len(batch), dtype)
            for name in METADATA_DTYPES:
                records[name] = np.asarray(batch[name])
            columns = [np.asarray(batch[name], np.float64) for name in names]
            members = batch[MEMBER].to_numpy()
            for member in np.unique(members):
                idx = np.flatnonzero(members == member)
                binning = binnings[batch["_team"][idx[0]].as_py()][
                    records["_owner"][idx[0]]
                ]
                for i, bins in enumerate(
                    binning.apply([column[idx] for column in columns])
                ):
                    records[f"bin_{i}"][idx] = bins
            buffers = [None, pa.py_buffer(records.view(np.uint8))]
            packed = pa.Array.from_buffers(
                pa.binary(dtype.itemsize), len(batch), buffers
            )
            yield batch.select(_PLACEMENT_COLUMNS).append_column(
                "_record", packed.cast(pa.binary())
            )

    schema = ", ".join(
        [*(f"{name} int" for name in _PLACEMENT_COLUMNS), "_record binary"]
    )
    return rows.mapInArrow(encode, schema)


def to_block_rdd(records_df: DataFrame, dtype: np.dtype) -> RDD:
    """Sort each partition by ``_owner`` and return an RDD with one pickled ``block`` per row."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [np.empty(0, dtype)]
        for batch in batches:
            group_id = batch["_team"][0].as_py()
            shard_id = batch["_shard"][0].as_py()
            packed = batch["_record"].cast(pa.binary(dtype.itemsize))
            byte_offset = packed.offset * dtype.itemsize
            chunks.append(
                np.frombuffer(packed.buffers()[1], dtype, len(packed), byte_offset)
            )
        shard = np.concatenate(chunks)
        chunks.clear()
        owner_order = shard["_owner"].argsort(kind="stable")
        for row_slice in spans(0, len(shard)):
            block_records = shard.take(owner_order[row_slice])
            columns = [block_records[name].copy() for name in dtype.names]
            metadata = columns[: len(METADATA_DTYPES)]
            bins = columns[len(METADATA_DTYPES) :]
            block = Block(group_id, shard_id, len(shard), row_slice, metadata, bins)
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return records_df.mapInArrow(build_blocks, "block binary").rdd
