"""Categorical encoders: top levels, rare-level pooling, one-hot encoding and feature crosses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.keys import hash_bucket, category_key
from clickyield.operators.skew import Lookup, join_lookups
from clickyield.session import run_in_parallel
from clickyield.workspace import materialize

RARE_LEVEL = "-1"
CHANNEL_CROSSES = {
    f"channel_{code}": ("channel", code) for code in ("app", "device", "os")
}

_RANKING_BUCKETS = 1024


def add_channel_crosses(df: DataFrame) -> DataFrame:
    """Add feature crosses of channel with app, device and os, as strings such as ``7_nan``."""
    return df.withColumns(
        {name: category_key(*pair) for name, pair in CHANNEL_CROSSES.items()}
    )


def count_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``click_count`` per ``column_name`` and ``code``, including nulls, in one scan."""
    return (
        df.unpivot([], list(columns), "column_name", "code")
        .groupBy("column_name", "code")
        .agg(F.count("*").alias("click_count"))
    )


def get_top_levels(df: DataFrame, columns: Sequence[str], top_k: int) -> DataFrame:
    """Return each column's ``top_k`` most frequent levels as strings, with ties in string order."""
    levels = count_codes(df, columns).select(
        "column_name", category_key("code").alias("level"), "click_count"
    )
    # Rank within buckets first so a high-cardinality column is not sorted in a single task.
    for partition_cols in (
        ["column_name", hash_bucket(F.col("level"), _RANKING_BUCKETS)],
        ["column_name"],
    ):
        by_frequency = Window.partitionBy(*partition_cols).orderBy(
            F.desc("click_count"), "level"
        )
        rank = F.row_number().over(by_frequency)
        levels = levels.withColumn("frequency_rank", rank).filter(
            F.col("frequency_rank") <= top_k
        )
    return levels


def pool_rare_levels(df: DataFrame, columns: Sequence[str], top_k: int) -> DataFrame:
    """Convert the columns to strings, with ``-1`` for levels outside the ``top_k`` most frequent."""
    levels = materialize(get_top_levels(df, columns, top_k))
    ranked = _join_level_lookup(df, columns, levels, "frequency_rank")
    pooled = {
        name: F.when(F.isnull(f"_{name}_found"), RARE_LEVEL).otherwise(
            category_key(name)
        )
        for name in columns
    }
    return ranked.withColumns(pooled).select(*df.columns)


def add_one_hot(df: DataFrame, columns: Sequence[str], top_k: int) -> DataFrame:
    """Add a sparse one-hot encoding of the columns, pooled as in ``pool_rare_levels``.

    Indicators are indexed by column, then by level string. ``width`` is the number of indicators,
    and ``hot_indices`` and ``hot_names`` list the active ones for each row.
    """
    column_position = F.array_position(F.lit(list(columns)), F.col("column_name"))
    # The level ranked top_k + 1 represents all pooled levels, and exists only if there are any.
    pooled = F.when(F.col("frequency_rank") > top_k, RARE_LEVEL).otherwise(
        F.col("level")
    )
    # An unpartitioned window is safe here: there are at most top_k + 1 levels per column.
    indicators = materialize(
        get_top_levels(df, columns, top_k + 1)
        .select("column_name", pooled.alias("level"))
        .distinct()
        .withColumn(
            "index", F.row_number().over(Window.orderBy(column_position, "level")) - 1
        )
    )
    rare_entry = F.when(F.col("level") == RARE_LEVEL, F.struct("column_name", "index"))
    width, rare_indices = indicators.agg(
        F.count("*"), F.map_from_entries(F.collect_list(rare_entry))
    ).first()

    indices, names = [], []
    for name in columns:
        level_index = F.col(f"_{name}_found")
        level = F.when(level_index.isNull(), RARE_LEVEL).otherwise(category_key(name))
        indices.append(F.coalesce(level_index, F.lit(rare_indices.get(name))))
        names.append(F.concat(F.lit(f"{name}_"), level))
    return _join_level_lookup(df, columns, indicators, "index").select(
        *df.columns,
        F.lit(width).alias("width"),
        F.array(*indices).alias("hot_indices"),
        F.array(*names).alias("hot_names"),
    )


def _join_level_lookup(
    df: DataFrame, columns: Sequence[str], levels: DataFrame, value_col: str
) -> DataFrame:
    """Add ``_<column>_found``: the level's ``value_col`` from ``levels``, or null if unmatched."""
    keyed = df.withColumns({f"_{name}_level": category_key(name) for name in columns})

    def build_lookup(name: str) -> Lookup:
        table = levels.filter(F.col("column_name") == name).select(
            F.col("level").alias(f"_{name}_level"),
            F.col(value_col).alias(f"_{name}_found"),
        )
        return Lookup.of(table, [f"_{name}_level"], keyed)

    return join_lookups(keyed, run_in_parallel(df.sparkSession, build_lookup, columns))
