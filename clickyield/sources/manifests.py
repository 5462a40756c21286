"""Record each output's provenance so that a resumed job never uses stale files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickyield import folders
from clickyield.sources.feature_store import digest, fingerprint

_PREFIX = "_MADE_FROM_"


@dataclass(frozen=True)
class Manifest:
    """A hash of a job's input tables and settings, stored as a marker file in each output."""

    spark: SparkSession
    marker: str

    @classmethod
    def of(cls, tables: Sequence[DataFrame], *settings: object) -> Manifest:
        """Build a manifest from input tables and settings. Scans each table once."""
        return cls(
            tables[0].sparkSession,
            _PREFIX + digest(*map(fingerprint, tables), *settings),
        )

    def stamp(self, folder: str) -> None:
        """Add the marker file to a newly written output folder."""
        folders.write_bytes(self.spark, f"{folder}/{self.marker}", b"")

    def is_finished(self, folder: str) -> bool:
        """Return whether the output is complete; raise if its inputs or settings differ."""
        markers = [
            name
            for name in folders.list_folder(self.spark, folder)
            if name.startswith(_PREFIX)
        ]
        if markers and markers != [self.marker]:
            raise ValueError(
                f"{folder} was made from other data or settings; choose a new folder"
            )
        return bool(markers) and folders.is_write_complete(self.spark, folder)
