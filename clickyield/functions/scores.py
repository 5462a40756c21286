"""Column expressions for labels and conversion scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.schemas import LABEL


def is_labelled(label_col: str = LABEL) -> Column:
    """Return whether the label is 0 or 1. Null and any other value count as unlabelled."""
    return F.col(label_col).isNotNull() & F.col(label_col).isin(0, 1)


def known(column: str) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))


def finite_or_null(column: str) -> Column:
    """Cast to double and replace NaN and infinite values with null."""
    value = F.col(column).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def hard_label(score_col: str) -> Column:
    """Return 1 for scores strictly above 0.5, null for missing scores, and 0 otherwise."""
    return (known(score_col) > 0.5).cast("int")


def format_probability(score_col: str) -> Column:
    """Format a probability to nine decimals, rounding half up. Return null outside [0, 1]."""
    probability = F.when(F.col(score_col).between(0, 1), F.col(score_col))
    # Add 10 to avoid scientific notation for tiny values, then strip the extra leading digit.
    return F.substring((probability.cast("decimal(10,9)") + 10).cast("string"), 2, 11)
