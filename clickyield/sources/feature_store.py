"""Cache computed features so that later runs over the same data can reuse them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.operators.features import (
    add_features,
    validate_features,
    compute_group_statistics,
)
from clickyield.operators.skew import Lookup
from clickyield.operators.statistics import Feature
from clickyield.reporting import report
from clickyield.session import run_in_parallel
from clickyield.workspace import materialize


def fingerprint(rows: DataFrame) -> str:
    """Hash a table's schema and content, ignoring row order. Requires one full scan."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    row_hash = F.xxhash64(*rows.columns, *[F.isnull(name) for name in rows.columns])
    totals = rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    return digest(rows.dtypes, tuple(totals))


@dataclass(frozen=True)
class FeatureStore:
    """The stored features of one data set.

    ``dataset`` must change whenever the rows do: pass a version name or their ``fingerprint``. An
    entry's path also holds a digest of its definition, and it is used only if its write finished.
    ``recompute`` ignores what is stored, as bagging runs on fresh samples want.
    """

    spark: SparkSession
    folder: str
    dataset: str
    recompute: bool = False

    def table(
        self, name: str, definition: object, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a feature table, computing and writing it on a cache miss."""
        path = self._path(name, definition)
        is_cached = self._holds(path)
        if not is_cached:
            folders.overwrite_writer(compute()).parquet(path)
        report(f"{name} features", reused=is_cached)
        return self.spark.read.parquet(path)

    def attach(
        self,
        rows: DataFrame,
        features: Sequence[Feature],
        order_by: Sequence[str],
        anchor: Sequence[str] = (),
    ) -> tuple[DataFrame, bool]:
        """Apply ``add_features`` with caching; return the result and whether all were cache hits.

        Group statistics are keyed by their grouping columns, and sequence features by
        ``order_by``, which must uniquely identify a row.
        """
        validate_features(rows, features, order_by)
        paths = {
            f: self._path(f.name, (f, f.is_sequence and [*order_by])) for f in features
        }
        missing = [feature for feature in features if not self._holds(paths[feature])]
        missing_sequences = [feature for feature in missing if feature.is_sequence]
        if missing_sequences:
            computed = add_features(rows, missing_sequences, order_by, anchor)
            row_features = materialize(
                computed.select(*order_by, *[f.name for f in missing_sequences])
            )

        def build_lookup(feature: Feature) -> Lookup:
            join_keys = order_by if feature.is_sequence else feature.keys
            if feature in missing_sequences:
                folders.overwrite_writer(
                    row_features.select(*join_keys, feature.name)
                ).parquet(paths[feature])
            elif feature in missing:
                folders.overwrite_writer(
                    compute_group_statistics(rows, join_keys, [feature])
                ).parquet(paths[feature])
            return Lookup.of(self.spark.read.parquet(paths[feature]), join_keys, rows)

        # Join sequence features consecutively so that they share one shuffle on the row key.
        sorted_features = sorted(features, key=lambda feature: feature.is_sequence)
        enriched = rows
        for lookup in run_in_parallel(self.spark, build_lookup, sorted_features):
            enriched = lookup.attach(enriched)
        report(
            "stored features",
            reused=len(features) - len(missing),
            computed=len(missing),
        )
        return enriched.select(*rows.columns, *[f.name for f in features]), not missing

    def _path(self, name: str, definition: object) -> str:
        return f"{self.folder}/{self.dataset}/{name}-{digest(definition)}"

    def _holds(self, path: str) -> bool:
        return not self.recompute and folders.is_write_complete(self.spark, path)


def digest(*values: object) -> str:
    """Return a truncated SHA-256 hash of the values' ``repr``."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:20]
