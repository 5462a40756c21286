"""The ``Feature`` specification and the column expressions that compute each statistic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from clickyield.operators.ordering import sum_preceding

DISTINCT_STATISTICS = ("distinct", "approx_distinct")
GROUP_STATISTICS = ("count", "mean", "variance", "skewness", *DISTINCT_STATISTICS)
SEQUENCE_STATISTICS = ("position", "next_gap", "previous_gap")

# Flags rows with a null sort key. They sort last and are excluded from sequence statistics.
NULL_ORDER_FLAG = "_unplaced"

_SKETCH_BITS = 14
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Feature:
    """A statistic of ``column`` grouped by ``keys``; null if any key is null.

    Group statistics ignore nulls and are the same for all rows of a group:

    - ``count``: the number of non-null values, or of rows if there is no column.
    - ``mean``, ``variance`` (sample variance, null for fewer than two values).
    - ``skewness``: bias-corrected, null for fewer than three values and 0 if all are equal.
    - ``distinct``; ``approx_distinct`` may be a few percent off for large groups.

    Sequence statistics depend on row order:

    - ``position``: the number of preceding rows in the group.
    - ``next_gap``: the next row's value minus this row's. ``horizon`` is used as the next value
      for a group's last row.
    - ``previous_gap``: this row's value minus the previous row's.
    """

    name: str
    statistic: str
    keys: tuple[str, ...]
    column: str | None = None
    horizon: int | None = None

    def __post_init__(self) -> None:
        if self.statistic not in GROUP_STATISTICS + SEQUENCE_STATISTICS:
            raise ValueError(
                f"feature {self.name}: unknown statistic {self.statistic!r}"
            )
        if not self.keys or isinstance(self.keys, str):
            raise ValueError(
                f"feature {self.name}: keys must be a list of at least one column"
            )
        if self.column is None and self.statistic not in ("count", "position"):
            raise ValueError(
                f"feature {self.name}: {self.statistic} needs a value column"
            )
        if self.horizon is not None and self.statistic != "next_gap":
            raise ValueError(f"feature {self.name}: only next_gap takes a horizon")
        object.__setattr__(self, "keys", tuple(dict.fromkeys(self.keys)))

    @property
    def is_sequence(self) -> bool:
        """Whether the value depends on the row's position in its group."""
        return self.statistic in SEQUENCE_STATISTICS

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns that the feature reads."""
        return self.keys if self.column is None else (*self.keys, self.column)


def group_features_by_keys(
    features: Iterable[Feature],
) -> dict[tuple[str, ...], list[Feature]]:
    """Group features by their key columns, ignoring key order."""
    canonical_keys: dict[frozenset[str], tuple[str, ...]] = {}
    features_by_keys: dict[tuple[str, ...], list[Feature]] = {}
    for feature in features:
        keys = canonical_keys.setdefault(frozenset(feature.keys), feature.keys)
        features_by_keys.setdefault(keys, []).append(feature)
    return features_by_keys


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate for rows where all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_defined(feature: Feature) -> Column:
    """Return a predicate for non-null grouping keys and, for sequence features, sort keys."""
    has_keys = all_not_null(feature.keys)
    return has_keys & ~F.col(NULL_ORDER_FLAG) if feature.is_sequence else has_keys


def group_statistic_expr(feature: Feature, window: WindowSpec | None = None) -> Column:
    """Build a group statistic as an aggregate, or over ``window`` (except for distinct counts)."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    value = F.lit(1) if feature.column is None else F.col(feature.column)
    match feature.statistic:
        case "count":
            return apply_window(F.count(value))
        case "mean":
            return apply_window(F.avg(value))
        case "variance":
            return apply_window(F.var_samp(value))
        case "skewness":
            count = apply_window(F.count(value)).cast("double")
            corrected = apply_window(F.skewness(value)) * F.sqrt(count * (count - 1))
            corrected = F.try_divide(corrected, count - 2)
            skewness = F.when(
                F.abs(corrected) >= _ROUNDING_TOLERANCE, corrected
            ).otherwise(0.0)
            return F.when(count >= 3, skewness)
        case "distinct":
            return F.count_distinct(value)
        case _:
            return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))


def sequence_statistic_expr(feature: Feature, window: WindowSpec) -> Column:
    """Build a sequence statistic over a window ordered by ``NULL_ORDER_FLAG``, then sort keys."""
    if feature.statistic == "position":
        return F.row_number().over(window).cast("long") - 1
    value = F.col(feature.column)
    default = F.lit(feature.horizon)
    if feature.statistic == "next_gap":
        value_or_default = F.when(F.col(NULL_ORDER_FLAG), default).otherwise(value)
        return (
            F.call_function("lead", value_or_default, F.lit(1), default).over(window)
            - value
        )
    return value - F.call_function("lag", value, F.lit(1), default).over(window)


def crosses_slice_boundary(feature: Feature, window: WindowSpec) -> Column:
    """Return a predicate for rows whose ``sequence_statistic_expr`` depends on other slices."""
    if feature.statistic == "position":
        return F.lit(True)
    offset_fn = F.lead if feature.statistic == "next_gap" else F.lag
    return offset_fn(NULL_ORDER_FLAG, 1, True).over(window)


def apply_carry(feature: Feature, local_value: Column, carry: Column) -> Column:
    """Apply the slice's ``carry_value`` to a row for which ``crosses_slice_boundary`` is true."""
    if feature.statistic == "position":
        return local_value + carry
    value = F.col(feature.column)
    return carry - value if feature.statistic == "next_gap" else value - carry


def slice_summary(feature: Feature, order: Sequence[str]) -> Column:
    """Aggregate one slice of a group to the row count or boundary value that other slices need."""
    if feature.statistic == "position":
        return F.count("*")
    agg_fn = F.min_by if feature.statistic == "next_gap" else F.max_by
    return agg_fn(feature.column, order[0] if len(order) == 1 else F.struct(*order))


def carry_value(feature: Feature, summary: Column, slice_window: WindowSpec) -> Column:
    """Derive a slice's offset or adjacent value from the ``slice_summary`` of the other slices."""
    if feature.statistic == "position":
        return sum_preceding(summary, slice_window)
    if feature.statistic == "next_gap":
        return F.lead(summary, 1, feature.horizon).over(slice_window)
    return F.lag(summary).over(slice_window)
