"""Statistics per IP and app, updated incrementally as new logs are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.sources.keyed_table import KeyedTable
from clickyield.workspace import materialize

_KEYS = ["ip", "app"]
_TOTAL_COLUMNS = ("click_count", "hour_count", "hour_sum", "hour_square_sum")
_SCHEMA = f"ip long, app int, {', '.join(f'{name} long' for name in _TOTAL_COLUMNS)}, os_codes array<int>"


class IpAppTable:
    """Click count, distinct OS count and click hour mean and variance per ``ip`` and ``app``.

    Each group is stored as integer totals and a set of 16-bit ``os`` codes. These aggregates merge
    exactly, so the result is independent of delivery order and earlier logs are never rescanned.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, _KEYS)

    def merge(self, clicks: DataFrame, delivery_id: str) -> bool:
        """Merge a log idempotently. Return ``False`` if ``delivery_id`` was already merged."""
        versions = self._table.versions()
        if any(version.tag == delivery_id for version in versions):
            return False
        aggregates = _aggregate_clicks(clicks)
        if versions:
            aggregates = materialize(aggregates)
            aggregates = _add_up(
                aggregates, self._table.read(matching=aggregates.select(*_KEYS))
            )
        self._table.upsert(
            aggregates, versions[-1].number + 1 if versions else 0, delivery_id
        )
        return True

    def read(self) -> DataFrame:
        """Return the statistics across all merged deliveries."""
        count, total, sum_of_squares = (
            F.col(name).cast("decimal(18,0)") for name in _TOTAL_COLUMNS[1:]
        )
        variance_numerator = (count * sum_of_squares - total * total).cast("double")
        return self._table.read().select(
            *_KEYS,
            "click_count",
            F.size("os_codes").cast("long").alias("distinct_os"),
            F.try_divide("hour_sum", "hour_count").alias("mean_hour"),
            F.try_divide(
                variance_numerator, (count * (count - 1)).cast("double")
            ).alias("var_hour"),
        )


def _aggregate_clicks(clicks: DataFrame) -> DataFrame:
    hour = F.col("hour")
    return (
        clicks.dropna(subset=_KEYS)
        .withColumn("hour", F.hour("click_time"))
        .groupBy(*_KEYS)
        .agg(
            F.count("*").alias("click_count"),
            F.count(hour).alias("hour_count"),
            F.coalesce(F.sum(hour), F.lit(0)).alias("hour_sum"),
            F.coalesce(F.sum(hour * hour), F.lit(0)).alias("hour_square_sum"),
            F.collect_set("os").alias("os_codes"),
        )
    )


def _add_up(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    totals = [
        (F.col(f"new.{name}") + F.coalesce(f"known.{name}", F.lit(0))).alias(name)
        for name in _TOTAL_COLUMNS
    ]
    os_codes = F.coalesce(
        F.array_union("new.os_codes", "known.os_codes"), "new.os_codes"
    )
    joined = incoming.alias("new").join(existing.alias("known"), _KEYS, "left")
    return joined.select(*_KEYS, *totals, os_codes.alias("os_codes"))
