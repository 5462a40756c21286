"""Skew-resistant group aggregation, bucketing and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.operators.skew import Lookup, find_hot_keys

_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    Rows are salted by ``salt_cols``. The aggregation tracks each group's salts in a bitmask, so
    its aggregates are replicated for those salts only. The keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_SALT_BUCKETS)).cast("int")
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
        lambda salt: F.bit_get("_used", salt) == 1,
    )
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(
            F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_used"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
        .select(*keys, F.explode(used_salts).alias("_salt"), *aggregates)
    )
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")


def with_weighted_buckets(
    df: DataFrame, key: str, member_col: str, weight_col: str, limit: int
) -> DataFrame:
    """Add ``part``, hashing each group's members into buckets of weight up to roughly ``limit``."""
    with_bucket_counts = with_group_aggregates(
        df, [key], [member_col], _parts=F.ceil(F.sum(weight_col) / limit)
    )
    return with_bucket_counts.withColumn(
        "part", F.pmod(F.xxhash64(key, member_col), "_parts")
    ).drop("_parts")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a potentially large lookup table with one row per join key, salting hot keys."""
    return Lookup(
        lookup_df, tuple(keys), is_small=False, salts=find_hot_keys(df, keys)
    ).attach(df)
