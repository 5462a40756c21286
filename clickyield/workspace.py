"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that a job reuses are written there so they survive executor loss.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickyield import folders
from clickyield.reporting import report

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[folders.TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_shipped_to: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="clickyield-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the application or ``scratch_scope`` exits."""
    folder = folders.TemporaryFolder(spark, checkpoint_root(spark))
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so they don't accumulate in long jobs."""
    created_folders: list[folders.TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new persistent path under the checkpoint directory."""
    if output_dir:
        return output_dir
    folder = f"{checkpoint_root(spark)}/{new_run_name('output')}"
    report("output", folder=folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    return _write_and_scan(rows, scratch_folder(rows.sparkSession))


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return _write_and_scan(steps(), folder)


def materialize_sequentially(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` to ``rows`` in order, deleting each step's table once the next is written."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps[:-1]:
        folder = folders.TemporaryFolder(spark, checkpoint_root(spark))
        rows = _write_and_scan(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    rows = materialize(steps[-1](rows))
    if previous_folder:
        previous_folder.remove()
    return rows


def _write_and_scan(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    Intended for blocks whose steps exchange data through scratch tables.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def new_run_name(prefix: str) -> str:
    """Generate a unique run name that sorts by start time."""
    return f"{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers when it runs from a checkout."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    # Keep the archive outside any scratch scope: executors added later also need to fetch it.
    folder = folders.TemporaryFolder(spark, checkpoint_root(spark))
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folders.write_bytes(spark, f"{folder.path}/{archive_name}", buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{archive_name}")
    _shipped_to.add(sc.applicationId)
