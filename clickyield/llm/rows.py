"""Row keys for documents with null or duplicate ids, and bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.keys import ticket, hash_threshold
from clickyield.operators.skew import apply_join_hint

ROW_KEY = ["id_hash", "text_hash"]


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which match only when both id and text match."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def join_by_row_key(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to the materialized ``decisions`` table on ``ROW_KEY``.

    The document columns are nested in a ``row`` struct to avoid column name collisions.
    """
    keyed_df = documents.select(F.struct("*").alias("row"), *row_key())
    return keyed_df.join(apply_join_hint(decisions), ROW_KEY, how)


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows, ordered by a seeded hash of the row."""
    row_hash = ticket(seed, *df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= hash_threshold(fraction))
        .orderBy(row_hash)
        .limit(max_rows)
    )
