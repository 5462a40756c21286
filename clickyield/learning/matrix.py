"""Predictor column definitions and the weighted training matrix built from them."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.scores import is_labelled, known
from clickyield.schemas import LABEL, require_columns


@dataclass(frozen=True)
class Predictors:
    """Ordered, deduplicated predictor column names, and which of them are categorical.

    ``categories`` have a fixed set of codes, which trees split on directly. ``rated`` columns may
    grow in cardinality with the data, so they are target-encoded as conversion rates.
    """

    names: tuple[str, ...]
    categories: tuple[str, ...] = ()
    rated: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        names = tuple(dict.fromkeys(self.names))
        unknown = [
            name for name in (*self.categories, *self.rated) if name not in names
        ]
        if unknown:
            raise ValueError(
                f"categories that are not predictors: {', '.join(unknown)}"
            )
        categorical = set(self.categories).difference(self.rated)
        object.__setattr__(
            self, "categories", tuple(n for n in names if n in categorical)
        )
        object.__setattr__(self, "rated", tuple(n for n in names if n in self.rated))
        object.__setattr__(self, "names", names)

    @property
    def numbers(self) -> tuple[str, ...]:
        """The numeric predictors, including target-encoded ones."""
        return tuple(name for name in self.names if name not in self.categories)


def build_training_matrix(
    df: DataFrame,
    predictors: Predictors,
    positive_weight: float,
    id_col: str = "row_id",
) -> DataFrame:
    """Return the labelled rows as ``features``, ``label`` and ``weight``; missing values stay null.

    ``predictors`` is stored in the column metadata of ``features``, which Parquet preserves.
    The ``rated`` key is omitted when there are no target-encoded predictors.
    """
    require_columns(df, predictors.names, "training matrix")
    features = F.array(*[known(name) for name in predictors.names])
    metadata = {
        key: names
        for key, names in asdict(predictors).items()
        if names or key != "rated"
    }
    return df.filter(is_labelled()).select(
        id_col,
        features.alias("features", metadata=metadata),
        F.col(LABEL).alias("label"),
        F.when(F.col(LABEL) == 1, float(positive_weight))
        .otherwise(1.0)
        .alias("weight"),
    )
