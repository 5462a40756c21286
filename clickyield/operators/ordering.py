"""Order-dependent operations that avoid sorting a whole table or group in a single task.

Rows are range-partitioned into slices of roughly equal size. Window functions run within each
slice, and one summary row per slice carries over the state from preceding slices.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clickyield.session import get_setting, get_shuffle_partitions, estimate_sort_tasks

SLICE = "_slice"

_MAX_SLICES = 2**16
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 2**20
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangeSlices:
    """Contiguous ranges of a sort key.

    The sort key is a struct of the order columns, with schema ``place_type``. ``ends`` holds the
    inclusive upper bound of every slice except the last, as JSON. ``min_tasks`` is the minimum
    number of tasks needed to sort the rows.
    """

    place_type: StructType
    ends: Sequence[str]
    min_tasks: int = 1

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], row_count: int | None = None
    ) -> RangeSlices:
        """Choose range boundaries from a sample whose size is bounded by the number of slices.

        Pass ``row_count``, if known, to avoid an extra scan.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        num_tasks = estimate_sort_tasks(spark, row_count)
        num_slices = max(
            _SLICES_PER_PARTITION * get_shuffle_partitions(spark), num_tasks
        )
        num_slices = max(
            1,
            min(
                num_slices, row_count // get_setting(spark, "sliceMinRows"), _MAX_SLICES
            ),
        )
        stride = max(
            1, min(_SAMPLES_PER_SLICE, min(row_count, _MAX_SAMPLES) // num_slices)
        )
        sample = df.select(*order).sample(
            min(1.0, num_slices * stride / max(row_count, 1)), seed=0
        )
        sort_keys = F.sort_array(F.collect_set(F.struct(*order)))
        bounds = F.filter(sort_keys, lambda _, i: i % stride == stride - 1)
        (json_bounds,) = sample.agg(
            F.transform(bounds, lambda bound: F.to_json(bound, _JSON_TIMESTAMP_OPTIONS))
        ).first()
        return cls(sample.schema.toNullable(), json_bounds, num_tasks)

    @property
    def order(self) -> list[str]:
        """The names of the sort columns."""
        return self.place_type.names

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in the sort key.

        Uses binary search: each comparison with a range's midpoint adds one bit to the slice ID.
        """
        df = df.withColumns({"_place": self._place(), SLICE: F.lit(0)})
        for bit in reversed(range(len(self.ends).bit_length())):
            midpoints = self._array(self.ends[(1 << bit) - 1 :: 2 << bit])
            is_above = F.when(
                F.col("_place") > F.get(midpoints, F.col(SLICE)), 1
            ).otherwise(0)
            df = df.withColumn(SLICE, F.shiftleft(SLICE, 1).bitwiseOR(is_above))
        return df.drop("_place")

    def gather(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition whole slices round-robin, ready for any window that partitions by slice.

        The partition count is fixed: duplicates compress so well that byte-based sizing would
        coalesce partitions. It is rounded up so a few extra slices do not double some tasks' rows.
        """
        num_slices = len(self.ends) + 1
        num_tasks = max(
            get_shuffle_partitions(sliced_df.sparkSession),
            num_slices // _SLICES_PER_PARTITION,
        )
        required_tasks = ceil(num_slices / max(1, num_slices // max(1, self.min_tasks)))
        return sliced_df.repartitionById(
            min(max(num_tasks, required_tasks), num_slices), SLICE
        )

    def attach(
        self, partitioned_df: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left-join a table of any size, unique on slice and ``keys``, to the output of ``gather``.

        The table is co-partitioned with ``partitioned_df``, so the latter is not shuffled again.
        """
        return partitioned_df.join(
            self.gather(table).hint("merge"), [SLICE, *keys], "left"
        )

    def offsets(self, df: DataFrame) -> list[int]:
        """Return the starting row offset of each slice, followed by the total row count."""
        sizes = dict(self.assign(df).groupBy(SLICE).count().collect())
        return list(
            accumulate((sizes.get(i, 0) for i in range(len(self.ends) + 1)), initial=0)
        )

    def spans(self, first: int, stop: int) -> Column:
        """Return a predicate for rows in slices ``[first, stop)``; no ``SLICE`` column is needed.

        The bounds are repeated on the leading sort column to enable predicate pushdown.
        """
        condition = F.lit(True)
        leading_col = self.order[0]
        if 0 < first <= len(self.ends):
            lower = self._array([self.ends[first - 1]])[0]
            condition &= self._place() > lower
            condition &= lower[leading_col].isNull() | (
                F.col(leading_col) >= lower[leading_col]
            )
        if 0 < stop <= len(self.ends):
            upper = self._array([self.ends[stop - 1]])[0]
            condition &= self._place() <= upper
            condition &= F.isnull(leading_col) | (
                F.col(leading_col) <= upper[leading_col]
            )
        return condition if first < min(stop, len(self.ends) + 1) else F.lit(False)

    def ends_slice(self) -> Column:
        """Return whether a row's sort key equals the upper bound of its assigned slice."""
        return self._place().eqNullSafe(F.get(self._array(self.ends), F.col(SLICE)))

    def _place(self) -> Column:
        return F.struct(*self.order).cast(self.place_type)

    def _array(self, json_bounds: Sequence[str]) -> Column:
        json_array = F.lit(f"[{','.join(json_bounds)}]")
        return F.from_json(
            json_array, ArrayType(self.place_type), _JSON_TIMESTAMP_OPTIONS
        )


def sum_preceding(value: str | Column, window: WindowSpec) -> Column:
    """Sum ``value`` over the window's preceding rows, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding), F.lit(0))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "row_no",
    start: int = 0,
    stop: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add zero-based row numbers by the unique sort key ``order`` and filter to ``[start, stop)``.

    Slices outside the range are pruned before the shuffle.
    """
    slices = RangeSlices.of(df, order, row_count)
    offsets = slices.offsets(df)
    stop = offsets[-1] if stop is None else stop
    pruned_df = df.filter(
        slices.spans(bisect_right(offsets, start) - 1, bisect_left(offsets, stop))
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), F.col(SLICE))
    row_number = (
        offset + F.row_number().over(Window.partitionBy(SLICE).orderBy(*order)) - 1
    )
    return (
        slices.gather(slices.assign(pruned_df))
        .select(row_number.alias(name), *df.columns)
        .filter((F.col(name) >= start) & (F.col(name) < stop))
    )


def add_exclusive_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, excluding the current row, for each entry in ``totals``.

    Rows must already be assigned to slices of ``order``, which must be unique within a group. The
    keys must not be null.
    """
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    carry_table = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *keys,
            SLICE,
            *[sum_preceding(name, cross_slice_window).alias(name) for name in totals],
        )
    )
    return (
        sliced_df.join(carry_table, [*keys, SLICE], "left")
        .withColumns(
            {
                name: F.col(name) + sum_preceding(totals[name], slice_window)
                for name in totals
            }
        )
        .drop(SLICE)
    )


def add_lag_columns(
    df: DataFrame, slices: RangeSlices, lag_columns: Mapping[str, str]
) -> DataFrame:
    """Lag columns by one row across the whole table; ``lag_columns`` maps output to source names.

    Each slice's last row is replicated to the next slice, so one pass suffices. ``slices`` must
    be built from a table with exactly these rows, and the sort key must be unique.
    """
    slice_shifts = F.when(slices.ends_slice(), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    replicated_df = slices.assign(df).withColumn("_hop", F.explode_outer(slice_shifts))
    window = Window.partitionBy(SLICE).orderBy(*slices.order)
    return (
        slices.gather(replicated_df.withColumn(SLICE, F.col(SLICE) + F.col("_hop")))
        .withColumns(
            {name: F.lag(column).over(window) for name, column in lag_columns.items()}
        )
        .filter(F.col("_hop") == 0)
        .drop(SLICE, "_hop")
    )
