"""Upserts on plain Parquet, for tables that are updated one delivery or batch at a time."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.functions.keys import hash_bucket

_VERSION = "_version"
_BUCKET = "bucket"
_VERSION_NAME = re.compile(r"(\d{10})\.(snapshot|changes)(?:\.([\w.-]+))?")


@dataclass(frozen=True)
class Version:
    """A committed upsert: the full table if ``is_snapshot``, otherwise only the changed rows."""

    number: int
    is_snapshot: bool
    tag: str | None
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per combination of non-null ``keys``.

    Upserts are atomic: each is written to its own folder and becomes visible only once complete.
    An upsert writes only its own rows, and reads return the latest row per key. Folders are hash
    partitioned into ``buckets`` by the first key, so a lookup scans only the buckets of its keys.
    The bucket count must not change once the table exists.

    Every ``snapshot_every``-th upsert compacts the history into a snapshot, provided the changes
    have reached half the size of the last one. Compaction cost is thus proportional to the upserted
    data, regardless of table size. Deleting folders before the latest snapshot is up to the caller.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 8
    buckets: int = 16

    def versions(self, before: int | None = None) -> list[Version]:
        """List committed versions, oldest first; optionally only those below ``before``."""
        return [
            version for version in self._listed(before) if self._is_finished(version)
        ]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a given version.

        ``matching`` filters the result with a semi join on all its columns, which must include the
        first key column.
        """
        active_versions = self._current(before)
        if not active_versions:
            return self._empty()
        if matching is None:
            df = self._scan(active_versions, range(self.buckets))
        else:
            bucket_ids = [
                bucket
                for (bucket,) in matching.select(self._bucket()).distinct().collect()
            ]
            df = self._scan(active_versions, bucket_ids).join(
                matching.distinct(), matching.columns, "semi"
            )
        return (self._newest(df) if len(active_versions) > 1 else df).select(
            *self._empty().columns
        )

    def upsert(
        self, df: DataFrame, version_number: int, tag: str | None = None
    ) -> None:
        """Upsert ``df`` as ``version_number``. Retrying a version overwrites the prior attempt."""
        active_versions = self._current(version_number)
        is_snapshot = not active_versions or self._is_worth_folding(active_versions)
        name = f"{version_number:010d}.{'snapshot' if is_snapshot else 'changes'}"
        name = name if tag is None else f"{name}.{tag}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(f"{tag!r} may hold only letters, digits, '_', '.' and '-'")
        df = df.to(self._empty().schema)
        if is_snapshot and active_versions:
            history = self._scan(active_versions, range(self.buckets))
            history = history.unionByName(
                df.withColumn(_VERSION, F.lit(version_number))
            )
            df = self._newest(history).select(*df.columns)
        bucketed = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        folders.overwrite_writer(bucketed).partitionBy(_BUCKET).parquet(
            f"{self.folder}/{name}"
        )

    def _bucket(self) -> Column:
        return hash_bucket(F.col(self.keys[0]).cast("string"), self.buckets)

    def _listed(self, before: int | None) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, folders.list_folder(self.spark, self.folder)
        )
        return [
            Version(
                int(match[1]),
                match[2] == "snapshot",
                match[3],
                f"{self.folder}/{match[0]}",
            )
            for match in matches
            if match and (before is None or int(match[1]) < before)
        ]

    def _is_finished(self, version: Version) -> bool:
        return folders.is_write_complete(self.spark, version.path)

    def _current(self, before: int | None) -> list[Version]:
        """Return the latest snapshot and the versions committed after it."""
        active_versions: list[Version] = []
        for version in filter(self._is_finished, reversed(self._listed(before))):
            active_versions.insert(0, version)
            if version.is_snapshot:
                break
        return active_versions

    def _is_worth_folding(self, active_versions: Sequence[Version]) -> bool:
        if len(active_versions) % self.snapshot_every:
            return False
        snapshot_size, *change_sizes = (
            folders.get_folder_size(self.spark, v.path) for v in active_versions
        )
        return 2 * sum(change_sizes) >= snapshot_size

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _scan(
        self, versions: Sequence[Version], bucket_ids: Sequence[int]
    ) -> DataFrame:
        """Read the given buckets of ``versions`` in one scan, tagging each row with its version."""
        bucket_folders = {f"{_BUCKET}={bucket}" for bucket in bucket_ids}
        paths = [
            f"{version.path}/{name}"
            for version in versions
            for name in bucket_folders.intersection(
                folders.list_folder(self.spark, version.path)
            )
        ]
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        return df.withColumn(
            _VERSION, F.substring_index(relative_path, ".", 1).cast("long")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, _VERSION)
        ]
        return df.groupBy(*self.keys).agg(
            *[F.max_by(c, _VERSION).alias(c) for c in value_columns]
        )
