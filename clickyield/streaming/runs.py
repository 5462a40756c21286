"""Run a micro-batch streaming query with its output and checkpoint in the same folder.

On restart, Spark replays the uncommitted batch with the same rows and batch id. Every sink here is
idempotent, overwriting any earlier output for that id, so no row is lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickyield import folders
from clickyield.workspace import scratch_scope


@dataclass(frozen=True)
class StreamRun:
    """Output, checkpoint and trigger settings for running a streaming query.

    The query resumes the latest run in ``folder``; ``fresh`` starts over and replaces its output.
    It stops after all available data, unless ``interval`` (e.g. ``"1 minute"``) keeps it polling.
    """

    folder: str
    fresh: bool = False
    interval: str | None = None

    def process(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        tables: Sequence[str] = (),
    ) -> None:
        """Call ``process_batch(batch_df, batch_id)`` for each micro-batch of ``stream``.

        ``tables`` lists the tables it appends to, which are truncated before a run's first batch.
        """
        checkpoint = self._begin(stream.sparkSession, tables)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(scratch_scope()(process_batch))
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self, stream: DataFrame, table: str, schema: StructType) -> DataFrame:
        """Read a Parquet output table of ``stream``; the result is empty before the first batch."""
        spark = stream.sparkSession
        path = f"{self.folder}/{table}"
        if not folders.exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*schema.names)

    def require_resumable(self) -> None:
        """Reject ``fresh`` for an upsert stream, as its table would mix versions from two runs."""
        if self.fresh:
            raise ValueError("a stream that upserts starts afresh only in a new folder")

    def _begin(self, spark: SparkSession, tables: Sequence[str]) -> str:
        """Return the checkpoint path, created before truncation so the old run cannot resume."""
        run_ids = [
            int(name)
            for name in folders.list_folder(spark, f"{self.folder}/checkpoints")
        ]
        checkpoint = (
            f"{self.folder}/checkpoints/{max(run_ids) + self.fresh if run_ids else 0}"
        )
        if not folders.list_folder(spark, f"{checkpoint}/offsets"):
            folders.write_bytes(spark, f"{checkpoint}/_BEGUN", b"")
            empty_df = spark.range(0).withColumn("batch", F.lit(0))
            for path in (f"{self.folder}/{table}" for table in tables):
                if folders.exists(spark, path):
                    folders.overwrite_writer(empty_df).partitionBy("batch").parquet(
                        path
                    )
        return checkpoint


def batch_append_writer(
    df: DataFrame, batch_id: int, *partition_columns: str
) -> DataFrameWriter:
    """Return an idempotent batch writer, partitioned by ``partition_columns`` and ``batch``."""
    return folders.partition_overwrite_writer(
        df.withColumn("batch", F.lit(batch_id)), *partition_columns, "batch"
    )
