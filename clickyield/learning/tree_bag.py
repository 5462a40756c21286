"""Fitted tree ensembles: scoring, feature importance, learning curves and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield import folders
from clickyield.learning.ensemble import Ensemble
from clickyield.learning.matrix import Predictors
from clickyield.learning.rates import rate_columns, rates_by_member
from clickyield.operators.skew import Lookup, join_lookups
from clickyield.schemas import require_columns
from clickyield.session import get_setting
from clickyield.sources.manifests import Manifest
from clickyield.workspace import ship_package

_MODEL_TABLE = "tree_bag.parquet"
_MAX_MASK_BYTES = 192 * 2**20


@dataclass(frozen=True)
class TreeBag:
    """Bagged ensembles that share the same predictors. A single model has one member.

    ``rates`` holds a materialized lookup table for each target-encoded predictor.
    """

    predictors: Predictors
    members: dict[int, Ensemble]
    rates: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def only(self) -> Ensemble:
        """The ensemble of a single-member model."""
        (ensemble,) = self.members.values()
        return ensemble

    def score(
        self, rows: DataFrame, name: str = "score", member: str | None = None
    ) -> DataFrame:
        """Add the positive-class probability, averaged over all members. It is never null.

        If ``member`` names a column of member IDs, each row is scored by its own member instead.
        """
        return self.scorer(rows.sparkSession, name, member)(rows)

    def scorer(
        self, spark: SparkSession, name: str = "score", member: str | None = None
    ) -> Callable[[DataFrame], DataFrame]:
        """Return ``score`` as a reusable function, so that the model is broadcast only once."""
        model_bytes = sum(ensemble.size_in_bytes for ensemble in self.members.values())
        if model_bytes > get_setting(spark, "modelMaxBytes"):
            raise ValueError(
                f"a model of {model_bytes} bytes exceeds spark.clickyield.modelMaxBytes"
            )
        ship_package(spark)
        bc_members = spark.sparkContext.broadcast(self.members)
        use_masks = (
            sum(model.mask_bytes for model in self.members.values()) <= _MAX_MASK_BYTES
        )

        @F.arrow_udf("double")
        def predict_mean(*columns: pa.Array) -> pa.Array:
            batches = _iter_member_features(columns, list(bc_members.value))
            total = sum(
                bc_members.value[member_id].chances(features, use_masks)
                for member_id, features in batches
            )
            return pa.array(total / len(bc_members.value))

        @F.arrow_udf("double")
        def predict_by_member(members: pa.Array, *columns: pa.Array) -> pa.Array:
            member_ids = members.to_numpy()
            probs = np.empty(len(members))
            for member_id, features in _iter_member_features(
                columns, np.unique(member_ids).tolist()
            ):
                row_indices = np.flatnonzero(member_ids == member_id)
                member_features = [column[row_indices] for column in features]
                probs[row_indices] = bc_members.value[member_id].chances(
                    member_features, use_masks
                )
            return pa.array(probs)

        feature_names = self.predictors.names
        inputs = [
            F.struct(*rate_columns(col)) if col in self.rates else col
            for col in feature_names
        ]
        probability = (
            predict_mean(*inputs)
            if member is None
            else predict_by_member(member, *inputs)
        )

        def score(rows: DataFrame) -> DataFrame:
            require_columns(rows, feature_names, "rows to score")
            lookups = [
                Lookup.of(rate_df, [feature], rows)
                for feature, rate_df in self.rates.items()
            ]
            rate_cols = [
                column for feature in self.rates for column in rate_columns(feature)
            ]
            return (
                join_lookups(rows, lookups)
                .withColumn(name, probability)
                .drop(*rate_cols)
            )

        return score

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count, share of the total gain and rank by gain."""
        feature_names = self.predictors.names
        forests = [ensemble.trees for ensemble in self.members.values()]
        split_features = np.concatenate(
            [trees.predictor[trees.n_bytes > 0] for trees in forests]
        )
        gains = np.concatenate(
            [trees.gain[trees.n_bytes > 0] for trees in forests], dtype=float
        )
        split_counts = np.bincount(
            split_features, minlength=len(feature_names)
        ).tolist()
        gain_shares = (
            np.bincount(split_features, gains, len(feature_names)) / (gains.sum() or 1)
        ).tolist()
        ranked = sorted(
            zip(feature_names, split_counts, gain_shares),
            key=lambda row: (-row[2], row[0]),
        )
        tree_count = sum(ensemble.tree_count for ensemble in self.members.values())
        return spark.createDataFrame(
            [
                (name, tree_count, *stats, rank)
                for rank, (name, *stats) in enumerate(ranked, 1)
            ],
            "feature string, trees int, split_count long, gain_share double, gain_rank int",
        )

    def curves(self, spark: SparkSession, name: str = "auc") -> DataFrame:
        """Return the per-round metric of boosted members trained and validated on both classes."""
        rounds = [
            (
                member_id,
                round_no,
                *model.watched_sizes[::-1],
                value,
                round_no == model.tree_count,
            )
            for member_id, model in self.members.items()
            if model.class_sizes.all() and model.watched_sizes.all()
            for round_no, value in enumerate(model.curve, 1)
        ]
        names = "member", "round_no", "positives", "negatives", name, "is_best"
        types = pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()
        table = pa.Table.from_struct_array(
            pa.array(rounds, pa.struct(zip(names, types)))
        )
        return spark.createDataFrame(table).coalesce(1)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model_dir`` as Parquet: one row per member, plus the rate tables.

        Overwrites any existing model but leaves other files in the directory untouched.
        """
        members = [
            (member_id, ensemble.to_bytes())
            for member_id, ensemble in self.members.items()
        ]
        members_rdd = spark.sparkContext.parallelize(members, len(members) // 8 + 1)
        folders.overwrite_writer(
            members_rdd.toDF("member int, ensemble binary")
        ).parquet(f"{model_dir}/{_MODEL_TABLE}")
        for name, rate_df in self.rates.items():
            rate_df.write.parquet(f"{model_dir}/{_MODEL_TABLE}/_rates/{name}")
        folders.write_bytes(spark, f"{model_dir}/{_MODEL_TABLE}/_SAVED", b"")

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether a ``save`` to ``model_dir`` completed."""
        return folders.exists(spark, f"{model_dir}/{_MODEL_TABLE}/_SAVED")

    @classmethod
    def ensure(
        cls, model_dir: str, manifest: Manifest, fit: Callable[[], TreeBag]
    ) -> str:
        """Fit and save the model unless the manifest marks it complete. Return ``model_dir``."""
        if not manifest.is_finished(f"{model_dir}/{_MODEL_TABLE}"):
            fit().save(manifest.spark, model_dir)
            manifest.stamp(f"{model_dir}/{_MODEL_TABLE}")
        return model_dir

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TreeBag:
        """Load a model written by ``save``."""
        if not cls.is_saved(spark, model_dir):
            raise FileNotFoundError(f"{model_dir} holds no completely saved model")
        rows = sorted(spark.read.parquet(f"{model_dir}/{_MODEL_TABLE}").collect())
        members = {row.member: Ensemble.from_bytes(row.ensemble) for row in rows}
        predictors = members[rows[0].member].binning.predictors
        rates = {
            n: spark.read.parquet(f"{model_dir}/{_MODEL_TABLE}/_rates/{n}")
            for n in predictors.rated
        }
        return cls(predictors, members, rates)


def _iter_member_features(
    columns: tuple[pa.Array, ...], member_ids: list[int]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each member's ID and feature batch, using its own rates for target-encoded features."""
    features = [
        (
            rates_by_member(column, member_ids)
            if pa.types.is_struct(column.type)
            else dict.fromkeys(member_ids, np.asarray(column, np.float64))
        )
        for column in columns
    ]
    return (
        (member, [by_member[member] for by_member in features]) for member in member_ids
    )
