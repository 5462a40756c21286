"""Spark session setup, tuning settings and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults for the ``spark.clickyield.<name>`` tuning settings, which do not affect results.
DEFAULT_SETTINGS = {
    "hotKeyMinRows": 100_000,
    "broadcastMaxBytes": 32 * 2**20,
    "sliceMinRows": 2_000,
    "sortTaskRows": 250_000,
    "shardMinValues": 2_000_000,
    "shardMaxRows": 2_000_000,
    "branchMaxRows": 1_000_000,
    "waveMaxValues": 1_200_000_000,
    "collectMaxBytes": 32 * 2**20,
    "modelMaxBytes": 2**30,
}

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    name: str = "clickyield", master: str | None = None, **conf: str
) -> SparkSession:
    """Return a session configured for the jobs; ``conf`` adds or overrides Spark settings."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for ``spark.clickyield.<name>``, or its default."""
    return int(spark.conf.get(f"spark.clickyield.{name}", str(DEFAULT_SETTINGS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort ``row_count`` rows with bounded memory per task."""
    return ceil(row_count / get_setting(spark, "sortTaskRows"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit Spark jobs for independent ``items`` concurrently; return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
