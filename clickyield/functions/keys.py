"""Categorical keys, feature crosses and deterministic hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LEVEL = "nan"


def category_key(*columns: str) -> Column:
    """Concatenate category codes with ``_`` into a non-null key, using ``nan`` for nulls."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(MISSING_LEVEL)) for name in columns
    ]
    return parts[0] if len(parts) == 1 else F.concat_ws("_", *parts)


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Hash ``key`` deterministically to a bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def ticket(seed: int, *id_cols: str | Column) -> Column:
    """Return a uniform 64-bit sampling hash of ``seed`` and the row's ``id_cols``.

    Unlike ``rand``, it is stable across partitioning, row order and task retries.
    """
    return F.xxhash64(F.lit(seed).cast("long"), *id_cols)


def hash_threshold(fraction: float) -> int:
    """Return the threshold below which ``fraction`` of all sampling hashes fall."""
    return max(-(2**63), min(int(fraction * 2**64) - 2**63, 2**63 - 1))
