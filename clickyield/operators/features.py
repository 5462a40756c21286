"""Add group and sequence features to every row of a log.

Most click log features group by IP address plus other keys. A single shuffle on that shared key,
the anchor, co-locates all their groups, so window functions can compute them without a join.

A window processes each group in one task, which a hot IP or a low-cardinality key such as the app
would overload. Those rows and features use a skew-safe path instead: group statistics are
pre-aggregated and joined back, and sequences are computed per range slice. Both paths give the same
values. Approximate statistics always use the skew-safe path, as sketches merge without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.ordering import SLICE, RangeSlices
from clickyield.operators.skew import (
    Lookup,
    join_lookups,
    find_hot_keys,
    materialize_lookups,
)
from clickyield.operators.statistics import (
    NULL_ORDER_FLAG,
    Feature,
    all_not_null,
    group_features_by_keys,
    apply_carry,
    carry_value,
    group_statistic_expr,
    is_defined,
    crosses_slice_boundary,
    sequence_statistic_expr,
    slice_summary,
)
from clickyield.operators.windows import add_window_features
from clickyield.schemas import require_columns
from clickyield.session import estimate_sort_tasks
from clickyield.workspace import materialize


def add_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str] = (),
    anchor: Sequence[str] = (),
) -> DataFrame:
    """Add one column per feature, keeping every row exactly once.

    ``order`` is the sort key for sequences. It must be unique within a group; rows with a null in
    it are excluded from sequences. ``anchor`` names high-cardinality columns that many features
    group by. It only affects performance, as does listing shared keys first in ``Feature.keys``.
    """
    validate_features(df, features, order)
    columns = [*df.columns, *(feature.name for feature in features)]
    source = df.withColumn(NULL_ORDER_FLAG, ~all_not_null(order))
    exact = [feature for feature in features if feature.statistic != "approx_distinct"]
    anchored = [
        feature for feature in exact if anchor and set(anchor) <= set(feature.keys)
    ]
    remaining = [feature for feature in features if feature not in anchored]
    enriched = (
        _add_anchored_features(source, anchored, order, anchor) if anchored else source
    )
    return _add_features_from_aggregates(
        enriched, source, remaining, order, anchor
    ).select(*columns)


def compute_group_statistics(
    df: DataFrame, keys: Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Aggregate ``features`` to one row per combination of non-null ``keys``."""
    agg_exprs = [
        group_statistic_expr(feature).alias(feature.name) for feature in features
    ]
    return df.filter(all_not_null(keys)).groupBy(*keys).agg(*agg_exprs)


def add_context_features(
    df: DataFrame,
    context: DataFrame,
    features: Sequence[Feature],
    anchor: Sequence[str] = (),
) -> DataFrame:
    """Add group statistics computed over ``context`` to ``df``, with nulls for unmatched groups.

    For features that group by ``anchor``, the context is first filtered to the anchor values
    present in ``df``.
    """
    validate_features(context, features, order=())
    anchored = [
        feature for feature in features if anchor and set(anchor) <= set(feature.keys)
    ]
    filtered_context = context
    if anchored:
        anchor_keys = materialize(
            df.select(*anchor, F.lit(True).alias("_wanted")).distinct()
        )
        inputs = context.select(
            *dict.fromkeys(name for feature in anchored for name in feature.inputs)
        )
        filtered_context = materialize(
            Lookup.of(anchor_keys, anchor, inputs).attach(inputs).filter("_wanted")
        )
    tables = {
        keys: compute_group_statistics(
            filtered_context if group[0] in anchored else context, keys, group
        )
        for keys, group in group_features_by_keys(features).items()
    }
    return join_lookups(df, materialize_lookups(tables, df))


def validate_features(
    df: DataFrame, features: Sequence[Feature], order: Sequence[str]
) -> None:
    """Raise if a feature reads unknown columns, reuses a name or lacks a required sort order."""
    used_names = {name.lower() for name in df.columns}
    require_columns(df, order, "order")
    for feature in features:
        require_columns(df, feature.inputs, f"feature {feature.name}")
        if feature.name.lower() in used_names:
            raise ValueError(f"feature {feature.name}: the name is already taken")
        if feature.is_sequence and not order:
            raise ValueError(
                f"feature {feature.name}: {feature.statistic} needs a row order"
            )
        used_names.add(feature.name.lower())


def _add_anchored_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str],
    anchor: Sequence[str],
) -> DataFrame:
    row_count = df.count()
    num_tasks = estimate_sort_tasks(df.sparkSession, row_count)
    hot_keys = find_hot_keys(df, anchor, row_count, num_tasks)
    if not hot_keys:
        return add_window_features(df, features, order, anchor, num_tasks)
    is_hot = F.xxhash64(*anchor).isin(list(hot_keys))
    hot_df = materialize(df.filter(is_hot))
    non_hot_df = add_window_features(
        df.filter(~is_hot), features, order, anchor, num_tasks
    )
    return non_hot_df.unionByName(
        _add_features_from_aggregates(hot_df, hot_df, features, order)
    )


def _add_features_from_aggregates(
    df: DataFrame,
    source: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str],
    anchor: Sequence[str] = (),
) -> DataFrame:
    """Compute features for groups of any size. ``source`` is a cheap scan of the same rows."""
    groups = group_features_by_keys(
        feature for feature in features if not feature.is_sequence
    )
    sequences = group_features_by_keys(
        feature for feature in features if feature.is_sequence
    )
    tables = {
        keys: compute_group_statistics(source, keys, group)
        for keys, group in groups.items()
    }
    lookups = materialize_lookups(tables, source)
    if not sequences:
        return _join_lookups_by_anchor(df, source, lookups, anchor)

    slices = RangeSlices.of(source, order)
    source, df = slices.assign(source), slices.gather(slices.assign(df))
    for keys, group in sequences.items():
        df = _add_sequence_features(
            df, slices, _build_carry_table(source, keys, group, order), keys, group
        )
    for lookup in lookups:
        if lookup.is_small:
            df = lookup.attach(df)
        else:
            # Co-partition the lookup with the slices to avoid reshuffling the rows for each table.
            slice_lookup = lookup.attach(source.select(SLICE, *lookup.keys).distinct())
            df = slices.attach(df, slice_lookup, lookup.keys)
    return df.drop(SLICE)


def _add_sequence_features(
    partitioned_df: DataFrame,
    slices: RangeSlices,
    carry_table: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
) -> DataFrame:
    """Compute sequence features per slice, then apply cross-slice values from ``carry_table``.

    A task buffers its rows once per sort. The window runs first so the join can reuse its sort.
    """
    window = Window.partitionBy(SLICE, *keys).orderBy(NULL_ORDER_FLAG, *slices.order)
    local_cols, final_cols = {}, {}
    for i, feature in enumerate(features):
        value_col = f"_within_{i}"
        boundary_col = f"_open_{i}"
        local_cols |= {
            value_col: sequence_statistic_expr(feature, window),
            boundary_col: crosses_slice_boundary(feature, window),
        }
        adjusted = F.when(
            F.col(boundary_col),
            apply_carry(feature, F.col(value_col), F.col(feature.name)),
        )
        final_cols[feature.name] = F.when(
            is_defined(feature), adjusted.otherwise(F.col(value_col))
        )
    joined = slices.attach(partitioned_df.withColumns(local_cols), carry_table, keys)
    return joined.withColumns(final_cols).drop(*local_cols)


def _join_lookups_by_anchor(
    df: DataFrame, source: DataFrame, lookups: Sequence[Lookup], anchor: Sequence[str]
) -> DataFrame:
    """Join lookups, sharing one shuffle of ``df`` among large ones whose keys include ``anchor``."""
    large_lookups = [
        lookup
        for lookup in lookups
        if anchor and not lookup.is_small and {*anchor} <= {*lookup.keys}
    ]
    if not large_lookups:
        return join_lookups(df, lookups)
    spark, row_count = df.sparkSession, source.count()
    num_tasks = max(
        estimate_sort_tasks(spark, row_count), spark.sparkContext.defaultParallelism
    )
    hot_keys = find_hot_keys(source, anchor, row_count, num_tasks)
    is_hot = F.xxhash64(*anchor).isin(list(hot_keys))

    def repartition_non_hot(side: DataFrame) -> DataFrame:
        partition_id = F.pmod(F.xxhash64(*anchor), F.lit(num_tasks)).cast("int")
        return (
            side.filter(~is_hot)
            .withColumn("_task", partition_id)
            .repartitionById(num_tasks, "_task")
        )

    joined = repartition_non_hot(df)
    for lookup in large_lookups:
        joined = joined.join(
            repartition_non_hot(lookup.table).hint("merge"),
            ["_task", *lookup.keys],
            "left",
        )
    joined = joined.drop("_task")
    if hot_keys:
        hot_lookups = [
            Lookup.of(lookup.table.filter(is_hot), lookup.keys, source.filter(is_hot))
            for lookup in large_lookups
        ]
        joined = joined.unionByName(join_lookups(df.filter(is_hot), hot_lookups))
    return join_lookups(
        joined, [lookup for lookup in lookups if lookup not in large_lookups]
    )


def _build_carry_table(
    sliced_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Feature],
    order: Sequence[str],
) -> DataFrame:
    """Compute, per group and slice, the values that sequence features need from other slices.

    The result has at most one row per group and slice, regardless of group size.
    """
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    return (
        sliced_df.filter(is_defined(features[0]))
        .groupBy(SLICE, *keys)
        .agg(
            *[slice_summary(feature, order).alias(feature.name) for feature in features]
        )
        .withColumns(
            {
                feature.name: carry_value(
                    feature, F.col(feature.name), cross_slice_window
                )
                for feature in features
            }
        )
    )
