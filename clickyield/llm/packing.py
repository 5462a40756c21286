"""Pack documents, ordered by id, into context windows that end at natural boundaries.

Dynamic programming selects the split points that minimise padding plus a penalty for each split
inside a document. The sorted documents are range-partitioned into runs that are packed in parallel.
Run boundaries depend only on the documents, so the result is deterministic across storage layouts
and job retries.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.tokenizing import TOKEN_ID, TextEncoder, shared_encoder
from clickyield.operators.ordering import SLICE, RangeSlices
from clickyield.workspace import ship_package

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_SORT_COLUMNS = ["doc_id", "text_hash"]
_MAX_RUNS = 2**16
_BATCH_TOKENS = 2**21
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingSettings:
    """Context window size and split penalties, with penalties measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs ``sentence_penalty``.
    Only sentences longer than ``long_sentence`` tokens can be split internally, every
    ``forced_step`` tokens at a cost of ``forced_penalty``; neither length may exceed the window.
    A run averages ``run_bytes`` of text, or more if needed to stay within 65,536 runs.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    forced_penalty: int = 48
    long_sentence: int = 96
    forced_step: int = 8
    run_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.forced_step <= self.long_sentence <= self.window:
            raise ValueError("expected 0 < forced_step <= long_sentence <= window")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A
    segment holds ``length`` tokens from ``start`` as little-endian 32-bit ``token_ids``, and begins
    at ``offset`` in sequence ``sequence_id``. Sequence ids increase in document order, with gaps
    between runs.

    Null or empty text encodes to just ``end_id``. Null ids sort first, ties are broken by text
    hash, and duplicate rows are each packed. The tokenizer file is read on the driver and defaults
    to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_json = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for run_id, run_rows in groupby(rows, itemgetter(0)):
            yield from _pack_run(
                run_id, run_rows, shared_encoder(tokenizer_json.value), settings
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    runs = _partition_into_runs(texts, settings.run_bytes)
    sorted_df = runs.gather(runs.assign(texts)).sortWithinPartitions(*_SORT_COLUMNS)
    return sorted_df.select(SLICE, "doc_id", "text").mapInArrow(
        pack_partition, _SEGMENT_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, window: int = PackingSettings.window
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``token_ids`` and ``piece_offsets`` per sequence.

    Token ids are zero-padded to ``window``. The offsets mark where the attention mask should reset.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "token_ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_segments)
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(token_ids, window * TOKEN_ID.itemsize, F.lit(b"\0")).alias(
                "token_ids"
            ),
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the split positions that minimise padding plus penalties, including both endpoints.

    ``positions`` must be ascending and at most ``window`` apart. Total padding up to a split is
    ``window`` times the number of windows so far, minus the split position. Each window therefore
    has a fixed cost of ``window``, and the best predecessor is the cheapest split within one
    window: the head of a monotonic queue. Ties go to the later split.
    """
    predecessors = {}
    queue = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _partition_into_runs(texts: DataFrame, run_bytes: int) -> RangeSlices:
    """Sample run boundaries by document hash, with probability proportional to document size."""
    priority = F.pmod(F.xxhash64(*_SORT_COLUMNS), F.lit(run_bytes)) / (
        F.octet_length("text") + 1
    )
    bounds = texts.select(*_SORT_COLUMNS, priority.alias("draw")).filter(
        F.col("draw") < 1
    )
    bounds = (
        bounds.orderBy("draw", *_SORT_COLUMNS)
        .limit(_MAX_RUNS - 1)
        .select(*_SORT_COLUMNS)
    )
    sorted_bounds = F.sort_array(F.collect_set(F.struct(*_SORT_COLUMNS)))
    (bounds_json,) = bounds.agg(
        F.transform(sorted_bounds, lambda bound: F.to_json(bound))
    ).first()
    return RangeSlices(bounds.schema.toNullable(), bounds_json)


def _pack_run(
    run_id: int,
    rows: Iterable[Sequence],
    encoder: TextEncoder,
    settings: PackingSettings,
) -> Iterator[pa.RecordBatch]:
    sequence_id = run_id << _SEQUENCE_BITS
    for batch in _iter_encoded_batches(rows, encoder, settings.end_id):
        doc_ids, encoded_docs = zip(*batch)
        ids = np.frombuffer(b"".join(encoded_docs), TOKEN_ID)
        bounds = np.cumsum([0, *map(len, encoded_docs)]) // TOKEN_ID.itemsize
        positions, penalties = _get_candidate_splits(
            bounds, encoder.sentence_starts(ids), settings
        )
        splits = np.array(find_optimal_splits(positions, penalties, settings.window))
        yield _build_segments(doc_ids, ids, bounds, splits, sequence_id)
        sequence_id += len(splits) - 1


def _iter_encoded_batches(
    rows: Iterable[Sequence], encoder: TextEncoder, end_id: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield batches of whole tokenized documents, sized to be packed in bounded memory."""
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    batch, token_count = [], 0
    for _, doc_id, text in rows:
        token_ids = encoder.encode(text) + end_token
        batch.append((doc_id, token_ids))
        token_count += len(token_ids) // TOKEN_ID.itemsize
        if token_count >= _BATCH_TOKENS:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


def _get_candidate_splits(
    bounds: np.ndarray, sentence_starts: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return the positions where a window may end, and their penalties."""
    penalties = np.full(bounds[-1] + 1, -1, np.int32)
    penalties[sentence_starts] = settings.sentence_penalty
    penalties[bounds] = 0
    natural_splits = np.flatnonzero(penalties >= 0)
    step = settings.forced_step
    for i in np.flatnonzero(np.diff(natural_splits) > settings.long_sentence):
        penalties[natural_splits[i] + step : natural_splits[i + 1] : step] = (
            settings.forced_penalty
        )
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_segments(
    doc_ids: Sequence,
    ids: np.ndarray,
    bounds: np.ndarray,
    splits: np.ndarray,
    first_sequence: int,
) -> pa.RecordBatch:
    """Slice the token ``ids`` into segments at document ``bounds`` and window ``splits``."""
    edges = np.union1d(bounds, splits)
    starts = edges[:-1]
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(splits, starts, "right") - 1
    byte_offsets = pa.py_buffer((edges * TOKEN_ID.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - bounds[doc_indices],
            "length": np.diff(edges),
            "doc_tokens": np.diff(bounds)[doc_indices],
            "sequence_id": first_sequence + sequence_indices,
            "offset": starts - splits[sequence_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
