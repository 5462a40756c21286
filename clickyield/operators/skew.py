"""Detect hot keys and join lookup tables, broadcasting or salting to avoid data skew."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.session import run_in_parallel, get_setting, get_shuffle_partitions
from clickyield.workspace import materialize

_MAX_HOT_KEYS = 2**14
_SAMPLED_ROWS_PER_HOT_KEY = 200


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    num_partitions: int = 0,
) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of tasks to spread it over.

    A key is hot above half an average shuffle partition's rows, which bounds the hot key count.
    Detection uses a sample, so the result may be used for partitioning but not to compute values.
    Pass ``row_count`` to skip a count, and ``num_partitions`` if it exceeds the session's setting.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    max_hot_keys = min(
        2 * max(get_shuffle_partitions(spark), num_partitions), _MAX_HOT_KEYS
    )
    threshold = max(get_setting(spark, "hotKeyMinRows"), total_rows // max_hot_keys, 1)
    if total_rows <= threshold:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = key_counts.filter(F.col("count") > threshold * fraction).collect()
    return {key: ceil(count / fraction / threshold) for key, count in hot_keys}


def size_in_bytes(df: DataFrame) -> int:
    """Estimate in-memory size by scanning a table of scalar and numeric array columns."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += F.coalesce(F.array_size(name).cast("long") * 8 + 16, F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's measured size is within the broadcast limit."""
    return size_in_bytes(df) <= get_setting(df.sparkSession, "broadcastMaxBytes")


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table is small, and a sort-merge join otherwise."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, and a join strategy suited to its size."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool
    salts: dict[int, int]

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], df: DataFrame) -> Lookup:
        """Build a lookup, finding the hot keys of ``df`` if ``table`` is too large to broadcast."""
        is_small = fits_broadcast(table)
        return cls(
            table, tuple(keys), is_small, {} if is_small else find_hot_keys(df, keys)
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the non-key columns onto ``df``; they are null for null or unmatched keys."""
        value_columns = [name for name in self.table.columns if name not in self.keys]
        if self.is_small:
            joined = df.join(F.broadcast(self.table), list(self.keys), "left")
        elif self.salts:
            joined = self._salted_join(df)
        else:
            joined = df.join(self.table.hint("merge"), list(self.keys), "left")
        return joined.select(*df.columns, *value_columns)

    def _salted_join(self, df: DataFrame) -> DataFrame:
        """Salt the hot keys in ``df`` and join to lookup rows replicated once per salt."""
        hot_keys_json = json.dumps(
            [{"_hot_key": key, "_salts": n} for key, n in self.salts.items()]
        )
        hot_keys = F.inline(
            F.from_json(
                F.lit(hot_keys_json), "array<struct<_hot_key long, _salts long>>"
            )
        )

        def add_salt_counts(side: DataFrame) -> DataFrame:
            salt_counts = F.broadcast(
                df.sparkSession.range(1, numPartitions=1).select(hot_keys)
            )
            side = side.withColumn("_hot_key", F.xxhash64(*self.keys))
            return (
                side.join(salt_counts, "_hot_key", "left")
                .fillna({"_salts": 1})
                .drop("_hot_key")
            )

        key_casts = {
            key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys
        }
        salted_df = add_salt_counts(df).withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), F.col("_salts"))
        )
        replicated_lookup = add_salt_counts(
            self.table.withColumns(key_casts)
        ).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        return salted_df.join(
            replicated_lookup.hint("merge"), [*self.keys, "_salt"], "left"
        )


def materialize_lookups(
    tables: Mapping[tuple[str, ...], DataFrame], df: DataFrame
) -> list[Lookup]:
    """Materialize ``tables``, indexed by join keys, in parallel and build lookups for ``df``."""
    return run_in_parallel(
        df.sparkSession,
        lambda keys: Lookup.of(materialize(tables[keys]), keys, df),
        tables,
    )


def join_lookups(df: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Left join each lookup onto ``df`` in order."""
    for lookup in lookups:
        df = lookup.attach(df)
    return df
