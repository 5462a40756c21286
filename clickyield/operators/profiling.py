"""Profile tables: shapes, frequency tables and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

from clickyield.operators.encoding import count_codes
from clickyield.operators.features import compute_group_statistics
from clickyield.operators.ordering import RangeSlices, add_exclusive_running_totals
from clickyield.operators.stacking import union_all
from clickyield.operators.statistics import Feature, group_features_by_keys
from clickyield.workspace import materialize


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, type, non-null count and the table's shape."""
    column_profiles = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(index).alias("column_no"),
            F.lit(_describe_type(field.dataType)).alias("column_kind"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("non_null"),
        )
        for index, field in enumerate(df.schema)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's full frequency table, ranked from 1; ties go to the smaller code."""
    counts = materialize(
        count_codes(df, columns)
        .filter(F.col("code").isNotNull())
        .withColumn("rarity", -F.col("click_count"))
    )
    order = ["rarity", "code"]
    sliced = RangeSlices.of(counts, order).assign(counts)
    return add_exclusive_running_totals(
        sliced, ["column_name"], order, {"ahead": F.lit(1)}
    ).select(
        "column_name",
        "code",
        "click_count",
        (F.col("ahead") + 1).alias("frequency_rank"),
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values in at least ``min_share`` of the non-null rows, with their ``click_count``.

    A fixed-size sketch finds candidates with no false negatives. Only those candidates are then
    counted, so neither pass shuffles the full frequency table.
    """
    values = df.select(column).dropna()
    (candidates,) = values.freqItems([column], min_share / 2).first()
    return (
        values.filter(F.col(column).isin(candidates))
        .groupBy(column)
        .agg(F.count("*").alias("click_count"))
        .filter(F.col("click_count") / values.count() >= min_share)
    )


def build_overflow_report(df: DataFrame, limits: Mapping[Feature, int]) -> DataFrame:
    """Report each group statistic's maximum and the number of rows that exceed its type limit.

    Groups are weighted by their row counts, which avoids joining the features back to the rows.
    """

    def check_limits(keys: tuple[str, ...], features: Sequence[Feature]) -> DataFrame:
        groups = compute_group_statistics(
            df, keys, [*features, Feature("_rows", "count", keys)]
        )
        checks = [
            F.struct(
                F.lit(name).alias("feature"),
                F.max(name).cast("long").alias("max_value"),
                F.lit(limit).cast("long").alias("type_limit"),
                F.zeroifnull(F.sum(F.when(F.col(name) > limit, F.col("_rows")))).alias(
                    "rows_over"
                ),
            )
            for name, limit in ((feature.name, limits[feature]) for feature in features)
        ]
        return groups.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))

    checks = union_all(
        check_limits(*group) for group in group_features_by_keys(limits).items()
    )
    return checks.withColumn("fits", F.col("rows_over") == 0)


def downcast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to smaller types. Overflow fails the job instead of wrapping around."""
    casts = {}
    for name, dtype in target_types.items():
        value = F.col(name).try_cast(dtype)
        overflow = F.raise_error(
            F.format_string(f"{name} = %s does not fit {dtype}", name)
        )
        casts[name] = F.when(value.isNull() & F.isnotnull(name), overflow).otherwise(
            value
        )
    return df.withColumns(casts)


def _describe_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return data_type.simpleString()
