"""Discretise predictors into small integer bins for histogram-based tree learners."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.functions.scores import finite_or_null
from clickyield.learning.matrix import Predictors
from clickyield.learning.params import TreeParams
from clickyield.operators.sampling import MEMBER
from clickyield.operators.stacking import union_all

MISSING_BIN = 0
RARE_BIN = 1

_MAX_LEVELS = 2**16
_STEPS_PER_OCTAVE = 4096


@dataclass(frozen=True)
class Binning:
    """Sorted ``cuts`` for each predictor: codes if categorical, bin edges if numeric."""

    predictors: Predictors
    cuts: dict[str, list[float]]

    @classmethod
    def per_member(
        cls,
        rows: DataFrame,
        members: Sequence[int],
        predictors: Predictors,
        params: TreeParams,
    ) -> dict[int, Binning]:
        """Fit a separate binning for each member on all of that member's rows.

        Each category code gets its own bin, unless it has too few rows for a split to separate it
        from other rare codes. A predictor with more frequent codes than fit in 16 bits raises
        ``ValueError`` and should be listed as ``rated`` instead.
        """
        cut_dfs = []
        if predictors.categories:
            cut_dfs.append(
                _frequent_category_codes(
                    rows, predictors.categories, params.min_level_rows
                )
            )
        if predictors.numbers:
            cut_dfs.append(
                _quantile_edges(rows, predictors.numbers, params.number_bins)
            )
        cuts = {member: dict.fromkeys(predictors.names, []) for member in members}
        for member, name, column_cuts in union_all(cut_dfs).collect():
            if len(column_cuts) > _MAX_LEVELS:
                raise ValueError(
                    f"{name} has too many codes to split on; list it as rated"
                )
            cuts[member][name] = column_cuts
        return {
            member: cls(predictors, member_cuts) for member, member_cuts in cuts.items()
        }

    @classmethod
    def of_numbers(cls, rows: DataFrame, names: Sequence[str], bins: int) -> Binning:
        """Fit quantile bins on all rows, using one bin per value for low-cardinality columns."""
        edges_df = _quantile_edges(
            rows.withColumn(MEMBER, F.lit(0)), names, bins, exact_up_to=bins
        )
        cuts_by_name = {name: cuts for _, name, cuts in edges_df.collect()}
        return cls(Predictors(tuple(names)), dict.fromkeys(names, []) | cuts_by_name)

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each predictor."""
        return [len(self.cuts[name]) + 2 for name in self.predictors.names]

    def apply(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Map a batch of predictor columns to bin indices, with one output row per predictor."""
        bins = np.empty(
            (len(columns), len(columns[0])), np.min_scalar_type(max(self.sizes))
        )
        for row, name, column in zip(bins, self.predictors.names, columns):
            values = np.asarray(column, np.float64)
            cuts = np.array([*self.cuts[name], np.nan])
            if name in self.predictors.categories:
                indices = np.searchsorted(cuts[:-1], values)
                row[:] = np.where(
                    cuts[indices] == values, indices + RARE_BIN + 1, RARE_BIN
                )
            else:
                # Use float32 so rounding noise in a mean or variance does not change its bin.
                row[:] = (
                    np.searchsorted(cuts[:-1], values.astype(np.float32))
                    + MISSING_BIN
                    + 1
                )
            row[np.isnan(values)] = MISSING_BIN
        return bins


def _frequent_category_codes(
    rows: DataFrame, columns: Sequence[str], min_rows: int
) -> DataFrame:
    window = Window.partitionBy(MEMBER, "column").orderBy("value")
    return (
        _unpivot_columns(rows, columns)
        .groupBy(MEMBER, "column", "value")
        .count()
        .filter(F.col("count") >= min_rows)
        .withColumn(
            "cut",
            F.when(F.row_number().over(window) <= _MAX_LEVELS + 1, F.col("value")),
        )
        .transform(_listed, columns)
    )


def _quantile_edges(
    rows: DataFrame, columns: Sequence[str], bins: int, exact_up_to: int = 0
) -> DataFrame:
    """Compute quantile bin edges that, unlike a sketch's, do not depend on row order.

    Values within a few parts in 10,000 of each other are grouped to bound the window size.
    """
    value = F.col("value")
    window = Window.partitionBy(MEMBER, "column")
    total, cumsum = (
        F.sum("count").over(spec) for spec in (window, window.orderBy("value"))
    )
    is_edge = F.floor(cumsum * bins / total) > F.floor(
        (cumsum - F.col("count")) * bins / total
    )
    if exact_up_to:
        is_edge |= F.count("*").over(window) <= exact_up_to
    return (
        _unpivot_columns(rows, [finite_or_null(name).cast("float") for name in columns])
        .groupBy(
            MEMBER,
            "column",
            value > 0,
            F.ceil(F.log2(F.abs(value)) * _STEPS_PER_OCTAVE),
        )
        .agg(F.count("*").alias("count"), F.max(value).alias("value"))
        .withColumn("cut", F.when(is_edge & (cumsum < total), value))
        .transform(_listed, columns)
    )


def _unpivot_columns(rows: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Unpivot to one row per value, keyed by column index (cheaper to group by than a name)."""
    return rows.select(
        MEMBER, F.posexplode(F.array(*columns)).alias("column", "value")
    ).dropna()


def _listed(cuts: DataFrame, names: Sequence[str]) -> DataFrame:
    sorted_cuts = F.sort_array(F.collect_list(F.col("cut").cast("double")))
    agg_df = cuts.groupBy(MEMBER, "column").agg(sorted_cuts.alias("cuts"))
    return agg_df.select(
        MEMBER, F.get(F.lit(list(names)), F.col("column")).alias("name"), "cuts"
    )
