"""Target-encode categories by conversion rate, without leaking a row's own label.

A level's statistic is ``(positives + prior) / (rows + 1)``, where the prior is the overall rate.
Training rows use only the preceding rows; rows to be scored use the whole training table
(Prokhorenkova et al., "Unbiased boosting with categorical features", 2018). A category is a single
column or a feature cross, and null is treated as its own level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.keys import category_key
from clickyield.functions.scores import is_labelled
from clickyield.operators.encoding import CHANNEL_CROSSES
from clickyield.operators.ordering import SLICE, RangeSlices, sum_preceding
from clickyield.operators.skew import Lookup, join_lookups
from clickyield.operators.stacking import union_all
from clickyield.schemas import CATEGORIES, LABEL
from clickyield.session import run_in_parallel

Categories = Mapping[str, Sequence[str]]

CLICK_CATEGORIES: Categories = {
    **{name: (name,) for name in CATEGORIES},
    **CHANNEL_CROSSES,
}


def statistic_names(categories: Categories) -> list[str]:
    """Return the output column name of each category's target statistic."""
    return [f"{name}_stat" for name in categories]


def add_ordered_statistics(
    train_df: DataFrame, categories: Categories, identity: str = "row_id"
) -> DataFrame:
    """Return the labelled rows with target statistics from the rows with a smaller ``identity``.

    The rows are shuffled once, into range slices, so even a heavily skewed level is spread over all
    tasks. Within each slice, an offset row initializes each level's running totals.
    """
    labelled = train_df.filter(is_labelled())
    row_count, prior = labelled.agg(F.count("*"), F.avg(LABEL)).first()
    prior = F.lit(prior).cast("double")
    slices = RangeSlices.of(labelled, [identity], row_count)
    sliced = slices.assign(labelled)
    increments = _with_levels(sliced, categories).withColumns(
        {"_rows": F.lit(1), "_positives": F.col(LABEL), "_is_opening": F.lit(False)}
    )
    df = slices.gather(
        union_all([increments, _build_slice_offsets(sliced, categories)])
    )
    for name, output_column in zip(categories, statistic_names(categories)):
        window = Window.partitionBy(SLICE, _level(name)).orderBy(
            F.desc("_is_opening"), identity
        )
        positives = sum_preceding("_positives", window)
        total = sum_preceding("_rows", window)
        df = df.withColumn(output_column, (positives + prior) / (total + 1))
    return df.filter(~F.col("_is_opening")).select(
        *train_df.columns, *statistic_names(categories)
    )


def level_totals(train_df: DataFrame, categories: Categories) -> DataFrame:
    """Aggregate labelled rows to ``row_count`` and ``positives`` per ``category`` and ``level``."""
    category = F.get(F.lit(list(categories)), F.col("category_no"))
    return (
        _explode_levels(train_df.filter(is_labelled()), categories, LABEL)
        .groupBy("category_no", "level")
        .agg(F.count("*").alias("row_count"), F.sum(LABEL).alias("positives"))
        .select(category.alias("category"), "level", "row_count", "positives")
    )


def add_scoring_statistics(
    df: DataFrame, totals: DataFrame, categories: Categories
) -> DataFrame:
    """Add statistics from a materialized ``level_totals`` table; unseen levels get the prior."""
    prior = totals.agg(F.sum("positives") / F.sum("row_count")).first()[0]
    prior = F.lit(prior).cast("double")
    statistic = (F.col("positives") + prior) / (F.col("row_count") + 1)
    keyed = _with_levels(df, categories)

    def build_lookup(name: str) -> Lookup:
        table = totals.filter(F.col("category") == name).select(
            F.col("level").alias(_level(name)), statistic.alias(f"{name}_stat")
        )
        return Lookup.of(table, [f"_{name}_level"], keyed)

    joined = join_lookups(
        keyed, run_in_parallel(df.sparkSession, build_lookup, categories)
    )
    stat_columns = [
        F.coalesce(name, prior).alias(name) for name in statistic_names(categories)
    ]
    return joined.select(*df.columns, *stat_columns)


def _build_slice_offsets(sliced: DataFrame, categories: Categories) -> DataFrame:
    """Return preceding slices' totals per slice and level; other categories' levels are null."""
    slice_window = Window.partitionBy("category_no", "level").orderBy(SLICE)
    level_columns = [
        F.when(F.col("category_no") == index, F.col("level")).alias(_level(name))
        for index, name in enumerate(categories)
    ]
    return (
        _explode_levels(sliced, categories, SLICE, LABEL)
        .groupBy("category_no", "level", SLICE)
        .agg(F.count("*").alias("_rows"), F.sum(LABEL).alias("_positives"))
        .withColumns(
            {
                name: sum_preceding(name, slice_window)
                for name in ("_rows", "_positives")
            }
        )
        .filter(F.col("_rows") > 0)
        .select(
            SLICE,
            *level_columns,
            "_rows",
            "_positives",
            F.lit(True).alias("_is_opening"),
        )
    )


def _level(category: str) -> str:
    return f"_{category}_level"


def _with_levels(df: DataFrame, categories: Categories) -> DataFrame:
    return df.withColumns(
        {_level(name): category_key(*cols) for name, cols in categories.items()}
    )


def _explode_levels(
    df: DataFrame, categories: Categories, *keep_columns: str
) -> DataFrame:
    """Explode to one narrow row per input row and category, so all categories share shuffles."""
    levels = F.array(*[category_key(*columns) for columns in categories.values()])
    return df.select(*keep_columns, F.posexplode(levels).alias("category_no", "level"))
