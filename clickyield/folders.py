"""Path helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/clickyield-{uuid.uuid4().hex}"
        self._system, self._target = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._system.makeQualified(self._target).toUri().toString()

    def remove(self) -> None:
        """Delete the folder now instead of on exit."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files of an RDD that the application no longer needs."""
    if rdd.isCheckpointed():
        fs, hadoop_path = _get_filesystem_and_path(spark, rdd.getCheckpointFile())
        fs.delete(hadoop_path, True)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all output and writes a ``_SUCCESS`` marker on commit."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def partition_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a partitioned writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")
