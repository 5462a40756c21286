"""Target-encode high-cardinality categories, such as IP addresses, as conversion rates.

Rates are stored in a lookup table and joined to the data, so cardinality is unbounded. Each member
of a bag computes rates from its own training rows and treats unseen codes as missing.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.sampling import MEMBER
from clickyield.operators.skew import Lookup
from clickyield.workspace import materialize

_FOLDS = 16


def target_encode_out_of_fold(
    df: DataFrame, col_name: str, prior: Column
) -> tuple[DataFrame, DataFrame]:
    """Target-encode ``col_name`` and return the encoded rows and a lookup table for scoring.

    To avoid target leakage, each training row is encoded using only the other folds.
    ``prior`` is the overall rate of the row's member, and has a smoothing weight of one row.
    """
    fold = F.when(
        F.col("_trains"), F.pmod(F.xxhash64("_ticket"), F.lit(_FOLDS))
    ).otherwise(-1)
    df = df.withColumn("_fold", fold)
    join_keys = [MEMBER, col_name, "_fold"]
    counts_df = materialize(
        df.dropna(subset=col_name)
        .groupBy(*join_keys)
        .agg(
            F.count_if("_trains").alias("rows"),
            F.count_if(F.col("_trains") & (F.col("_label") == 1)).alias("positives"),
        )
    )

    def smoothed_rate(positives: Column, count: Column) -> Column:
        return F.when(count > 0, (positives + prior) / (count + 1)).alias("_rate")

    code_window = Window.partitionBy(MEMBER, col_name)
    oof_counts = [F.sum(c).over(code_window) - F.col(c) for c in ("positives", "rows")]
    oof_lookup = Lookup.of(
        materialize(counts_df.select(*join_keys, smoothed_rate(*oof_counts))),
        join_keys,
        df,
    )
    rates_df = (
        counts_df.groupBy(MEMBER, col_name)
        .agg(smoothed_rate(F.sum("positives"), F.sum("rows")))
        .dropna()
        .groupBy(col_name)
        .agg(F.collect_list(F.struct(MEMBER, "_rate")).alias("found"))
        .select(col_name, f"found.{MEMBER}", "found._rate")
        .toDF(col_name, *rate_columns(col_name))
    )
    encoded_df = (
        oof_lookup.attach(df)
        .withColumn(col_name, F.col("_rate"))
        .drop("_fold", "_rate")
    )
    return materialize(encoded_df), materialize(rates_df)


def rate_columns(col_name: str) -> tuple[str, str]:
    """Return the names of a rate table's parallel array columns: member IDs and their rates."""
    return f"_{col_name}_members", f"_{col_name}_rates"


def rates_by_member(
    batch: pa.StructArray, members: Iterable[int]
) -> dict[int, np.ndarray]:
    """Pivot a batch of ``rate_columns`` into one column per member, with NaN for missing rates."""
    member_ids, rates = batch.flatten()
    row_indices = pc.list_parent_indices(member_ids).to_numpy()
    member_ids = member_ids.flatten().to_numpy()
    rates = rates.flatten().to_numpy()
    columns = {member: np.full(len(batch), np.nan) for member in members}
    for member, column in columns.items():
        matches = np.flatnonzero(member_ids == member)
        column[row_indices[matches]] = rates[matches]
    return columns
