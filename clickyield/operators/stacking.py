"""Union tables so that features can be computed across them, and filter the result by split."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.scores import is_labelled
from clickyield.operators.ordering import number_rows

SPLITS = ("train", "valid", "test")

# Sort keys for stacked logs. ``log_no`` is 0 in the labelled log and 1 in the unlabelled one.
FILE_ORDER = ("log_no", "id")
TIME_ORDER = ("click_time", *FILE_ORDER)

_MAX_DEFAULT_HOLDOUT = 2_500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stack(tables: Mapping[str, DataFrame], tag_column: str = "split") -> DataFrame:
    """Union tables with their names in ``tag_column`` and ``row_id`` or ``click_id`` as ``id``."""
    id_renames = {"row_id": "id", "click_id": "id"}
    return union_all(
        df.withColumnsRenamed(id_renames).select(F.lit(name).alias(tag_column), "*")
        for name, df in tables.items()
    )


def stack_logs(
    labelled: DataFrame, unlabelled: DataFrame, holdout_rows: int | None = 0
) -> DataFrame:
    """Union the labelled and unlabelled click logs as the ``train`` and ``test`` splits.

    The last ``holdout_rows`` labelled rows become ``valid``; ``None`` holds out a tenth of the log,
    up to 2.5 million rows.
    """
    logs = stack(
        {
            "train": labelled.withColumn("log_no", F.lit(0)),
            "test": unlabelled.withColumn("log_no", F.lit(1)),
        }
    )
    start_id = (
        None if holdout_rows == 0 else _find_holdout_start_id(labelled, holdout_rows)
    )
    if start_id is None:
        return logs
    is_holdout = (F.col("log_no") == 0) & (F.col("id") >= start_id)
    return logs.withColumn(
        "split", F.when(is_holdout, "valid").otherwise(F.col("split"))
    )


def in_split(*names: str) -> Column:
    """Return a predicate for rows in any of the given splits."""
    return F.col("split").isin(*names)


def is_training_row() -> Column:
    """Return a predicate for labelled rows in the ``train`` split."""
    return in_split("train") & is_labelled()


def _find_holdout_start_id(labelled: DataFrame, size: int | None) -> int | None:
    """Find the first ``row_id`` of the last ``size`` rows by row number, since ids have gaps."""
    total = labelled.count()
    size = min(_MAX_DEFAULT_HOLDOUT, total // 10) if size is None else size
    if not 0 <= size <= total:
        raise ValueError(f"cannot hold out {size} of {total} labelled rows")
    if size == 0:
        return None
    start = total - size
    ids = labelled.select("row_id")
    (first_row,) = number_rows(
        ids, ["row_id"], start=start, stop=start + 1, row_count=total
    ).collect()
    return first_row.row_id
