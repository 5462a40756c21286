"""Stateful streams that upsert into a table and accept arbitrarily late data.

There is no watermark, because no row may be dropped. Each function runs its streaming query and
returns the persisted result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickyield.functions.scores import known
from clickyield.functions.times import epoch_second, hour_start
from clickyield.operators.blending import mean_of_members
from clickyield.operators.features import add_features
from clickyield.operators.recipes import DEVICE_APP_KEYS, SECOND
from clickyield.operators.skew import Lookup
from clickyield.operators.statistics import Feature
from clickyield.schemas import LABEL
from clickyield.sources.keyed_table import KeyedTable
from clickyield.streaming.runs import StreamRun, batch_append_writer
from clickyield.workspace import materialize

_GAP_COLUMNS = ("row_id", "next_row_id", "earlier_clicks", "next_gap")
_GAP_SCHEMA = StructType([StructField(name, LongType()) for name in _GAP_COLUMNS])
_PENDING_CLICK_SCHEMA = f"ip long, app int, os int, device int, row_id long, {SECOND} long, earlier_clicks long"
_PAIRING_FEATURES = (
    Feature("position", "position", DEVICE_APP_KEYS),
    Feature("id_step", "next_gap", DEVICE_APP_KEYS, "row_id"),
    Feature("next_gap", "next_gap", DEVICE_APP_KEYS, SECOND),
)


def count_clicks_per_ip_hour(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain hourly click counts per IP in the ``ip_hour_counts`` table."""
    run.require_resumable()
    table = KeyedTable(
        clicks.sparkSession,
        f"{run.folder}/ip_hour_counts",
        "ip long, hour_start timestamp_ntz, ip_tcount long",
        ["ip", "hour_start"],
    )
    counts = (
        clicks.dropna(subset=["ip", "click_time"])
        .groupBy("ip", hour_start().alias("hour_start"))
        .agg(F.count("*").alias("ip_tcount"))
    )
    run.process(counts, table.upsert, mode="update")
    return table.read()


def blend_as_scores_arrive(scores: DataFrame, run: StreamRun) -> DataFrame:
    """Incrementally blend rows from score files into the ``blend`` table.

    The only state is the ``member_scores`` table, which holds running totals per click and file.
    Each batch updates the totals and recomputes the blend only for the clicks it contains.
    """
    run.require_resumable()
    spark = scores.sparkSession
    member_table = KeyedTable(
        spark,
        f"{run.folder}/member_scores",
        "click_id long, file_name string, total double, count long",
        ["click_id", "file_name"],
    )
    blend_table = KeyedTable(
        spark,
        f"{run.folder}/blend",
        f"click_id long, {LABEL} double, members int",
        ["click_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_totals = member_table.read(
            before=batch_id, matching=batch_df.select("click_id")
        )
        grouped = batch_df.unionByName(previous_totals).groupBy("click_id", "file_name")
        totals = materialize(
            grouped.agg(*[F.sum(name).alias(name) for name in ("total", "count")])
        )
        member_table.upsert(totals, batch_id)
        means = totals.withColumn(LABEL, F.try_divide("total", "count"))
        blend_table.upsert(mean_of_members(means), batch_id)

    agg_inputs = known(LABEL).alias("total"), known(LABEL).isNotNull().cast(
        "long"
    ).alias("count")
    run.process(
        scores.dropna(subset=["click_id"]).select("click_id", "file_name", *agg_inputs),
        process_batch,
    )
    return blend_table.read()


def pair_with_next_clicks(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Append a click's time gap to ``gaps`` once the next click for its device and app arrives.

    Batches must arrive in ``row_id`` order. Each group's last click is kept in a state table and
    prepended to the group's next rows. This lets pairing use the batch operator, which splits
    skewed groups; a stateful function would have to process each group in a single task.
    """
    run.require_resumable()
    spark = clicks.sparkSession
    state_table = KeyedTable(
        spark, f"{run.folder}/waiting_clicks", _PENDING_CLICK_SCHEMA, DEVICE_APP_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending = materialize(
            state_table.read(
                before=batch_id, matching=batch_df.select(*DEVICE_APP_KEYS)
            )
        )
        combined = batch_df.unionByName(pending.drop("earlier_clicks"))
        offsets = Lookup.of(
            pending.select(*DEVICE_APP_KEYS, "earlier_clicks"),
            DEVICE_APP_KEYS,
            combined,
        )
        paired = materialize(
            offsets.attach(
                add_features(
                    combined, _PAIRING_FEATURES, ["row_id"], anchor=DEVICE_APP_KEYS
                )
            )
            .withColumn(
                "earlier_clicks", F.col("position") + F.zeroifnull("earlier_clicks")
            )
            .withColumn("next_row_id", F.col("row_id") + F.col("id_step"))
        )
        gaps = paired.dropna(subset=["next_row_id"]).select(*_GAP_COLUMNS)
        batch_append_writer(gaps, batch_id).parquet(f"{run.folder}/gaps")
        state_table.upsert(paired.filter(F.isnull("next_row_id")), batch_id)

    valid_clicks = clicks.dropna(subset=list(DEVICE_APP_KEYS))
    click_times = valid_clicks.select(
        *DEVICE_APP_KEYS, "row_id", epoch_second().alias(SECOND)
    )
    run.process(click_times, process_batch, tables=["gaps"])
    return run.read(clicks, "gaps", _GAP_SCHEMA)
