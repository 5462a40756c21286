"""Replace numeric predictors with their principal components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.scores import finite_or_null


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA of unscaled columns centred on ``means``, with ``names`` in descending variance order.

    Null, NaN and infinite values are treated as 0. Each axis is oriented so that its largest
    loading is positive, which makes the components reproducible. When fitted on fewer than two
    rows, there is no model and every component is 0.
    """

    names: tuple[str, ...]
    means: Mapping[str, float]
    model: PCAModel | None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], num_components: int
    ) -> PrincipalComponents:
        """Fit ``num_components`` principal components on all rows of ``df``."""
        row_count, *averages = df.agg(
            F.count("*"), *map(F.avg, map(_fill_with_zero, columns))
        ).first()
        means = dict(zip(columns, averages))
        pca = PCA(k=num_components, inputCol="_centred", outputCol="_components")
        model = pca.fit(_add_centred_vector(df, means)) if row_count > 1 else None
        return cls(tuple(f"pc{i}" for i in range(num_components)), means, model)

    def project(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their principal components."""
        other_cols = [name for name in df.columns if name not in self.means]
        if self.model is None:
            return df.select(
                *other_cols, *[F.lit(0.0).alias(name) for name in self.names]
            )
        signs = [
            1 if max(axis, key=abs) > 0 else -1 for axis in self.model.pc.toArray().T
        ]
        values = F.col("_components")
        return (
            self.model.transform(_add_centred_vector(df, self.means))
            .withColumn("_components", vector_to_array(values))
            .select(
                *other_cols,
                *[(values[i] * signs[i]).alias(n) for i, n in enumerate(self.names)],
            )
        )


def _fill_with_zero(column: str) -> Column:
    return F.coalesce(finite_or_null(column), F.lit(0.0))


def _add_centred_vector(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    centred = F.array(*[_fill_with_zero(name) - mean for name, mean in means.items()])
    return df.withColumn("_centred", array_to_vector(centred))
