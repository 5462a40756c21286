"""Compute features for groups that fit in a task, with one shuffle and one window per key set."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.statistics import (
    DISTINCT_STATISTICS,
    NULL_ORDER_FLAG,
    Feature,
    group_statistic_expr,
    is_defined,
    sequence_statistic_expr,
)


def add_window_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str],
    partition_keys: Sequence[str],
    min_partitions: int = 1,
) -> DataFrame:
    """Add features whose keys all include ``partition_keys``. Each key's rows must fit in one task.

    A task buffers its rows once per sort, using many times their shuffle size. The partition count
    is therefore set explicitly when ``min_partitions`` exceeds 1, not left to Spark's byte sizing.
    """
    groupings: dict[frozenset[str], _Grouping] = {}

    def get_or_create_grouping(columns: Sequence[str]) -> _Grouping:
        keys = tuple(dict.fromkeys([*partition_keys, *columns]))
        return groupings.setdefault(frozenset(keys), _Grouping(keys))

    for feature in features:
        get_or_create_grouping(feature.keys).features.append(feature)
    for feature in features:
        if (
            feature.statistic in DISTINCT_STATISTICS
            and feature.column not in feature.keys
        ):
            get_or_create_grouping(feature.inputs).marks.append(feature)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    repartition_args = [max(min_partitions, parallelism)] if min_partitions > 1 else []
    features_df = df.repartition(*repartition_args, *partition_keys)
    for grouping in _order_finest_first(list(groupings.values())):
        features_df = grouping.apply(features_df, order)
    feature_columns = [
        F.when(is_defined(f), F.col(f.name)).alias(f.name) for f in features
    ]
    return features_df.select(*df.columns, *feature_columns)


@dataclass
class _Grouping:
    """The ``features`` that group by ``keys``.

    Window functions do not support distinct counts. For each feature in ``marks``, this finer
    grouping flags one row per value in the feature's column; its own grouping counts the flags.
    """

    keys: tuple[str, ...]
    features: list[Feature] = field(default_factory=list)
    marks: list[Feature] = field(default_factory=list)

    @property
    def is_ordered(self) -> bool:
        return any(feature.is_sequence for feature in self.features)

    def apply(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        window = window.orderBy(NULL_ORDER_FLAG, *order) if self.is_ordered else window
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Which row is flagged for each value is arbitrary and does not affect the count.
        is_marked = F.col("_tag") == F.min("_tag").over(full_window)
        exprs = {
            feature.name: is_marked & F.isnotnull(feature.column)
            for feature in self.marks
        }
        for feature in self.features:
            if feature.is_sequence:
                exprs[feature.name] = sequence_statistic_expr(feature, window)
            elif feature.statistic not in DISTINCT_STATISTICS:
                exprs[feature.name] = group_statistic_expr(feature, full_window)
            elif feature.column in self.keys:
                exprs[feature.name] = F.lit(1).cast("long")
            else:
                exprs[feature.name] = F.count_if(feature.name).over(full_window)
        return df.withColumn("_tag", F.monotonically_increasing_id()).withColumns(exprs)


def _order_finest_first(groupings: list[_Grouping]) -> Iterator[_Grouping]:
    """Yield each grouping after all finer ones, preferring those that can reuse the last sort."""
    sorted_by: tuple[str, ...] = ()
    while groupings:
        ready = [
            g
            for g in groupings
            if not any(set(g.keys) < set(h.keys) for h in groupings)
        ]
        presorted = [
            g for g in ready if not g.is_ordered and g.keys == sorted_by[: len(g.keys)]
        ]
        next_grouping = (presorted or ready)[0]
        sorted_by = sorted_by if presorted else next_grouping.keys
        groupings.remove(next_grouping)
        yield next_grouping
