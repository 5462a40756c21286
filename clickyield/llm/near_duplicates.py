"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The similarity join is exact, apart from 64-bit hash collisions. Identical shingle sets are
deduplicated, and sets that provably overlap too little with the rest of the corpus are pruned
before the token-group matrix is built.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.groups import salted_left_join, with_group_aggregates
from clickyield.llm.rows import ROW_KEY, join_by_row_key, row_key
from clickyield.llm.shingles import set_id, shingle_sets
from clickyield.llm.token_groups import TokenGroupMatrix
from clickyield.session import ensure_min_partitions
from clickyield.workspace import (
    materialize,
    materialize_steps,
    ship_package,
    short_lived_shuffles,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match when their sets of ``width``-word shingles are at least ``percent`` similar.

    ``group_tokens`` sets the group size of the token-group matrix and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    group_tokens: int = 2**16

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def head_and_spare(self, size: int) -> tuple[int, int]:
        """Return a set's prefix-filter length and how many prefix hashes may be unique to it.

        The prefix holds the set's smallest hashes; a hash is unique if no other prefix has it. A
        matching set lacks at most ``size - min_overlap`` of the hashes, so the prefix contains a
        margin of shared ones. That set has at least ``min_overlap`` hashes, which gives a lower
        bound on its own margin.
        """
        min_overlap = -(-size * self.percent // 100)
        prefix_length = min(size, size - min_overlap + _margin(size))
        return prefix_length, prefix_length - min(min_overlap, _margin(min_overlap))


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. The
    similarity threshold is inclusive. Null texts and texts with no words never match. Rows with
    null or duplicate ids are matched on their own text; a group with only null ids has a null
    ``component_id``.
    """
    rows = _assign_components(documents, settings)
    return rows.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group."""
    rows = _assign_components(documents, settings)
    duplicate_counts = materialize(
        rows.groupBy(*ROW_KEY, "leads").count().filter("NOT leads OR count > 1")
    )
    unique_rows = join_by_row_key(
        documents, duplicate_counts.select(*ROW_KEY), "left_anti"
    ).select("row.*")
    keys_to_deduplicate = duplicate_counts.filter("leads").select(*ROW_KEY)
    if keys_to_deduplicate.isEmpty():
        return unique_rows
    deduplicated = join_by_row_key(
        documents, keys_to_deduplicate, "left_semi"
    ).dropDuplicates(ROW_KEY)
    return unique_rows.union(deduplicated.select("row.*"))


def _margin(size: int) -> int:
    return size // 20 + 4


def _assign_components(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``ROW_KEY``, ``doc_id``, ``size``, ``component_id`` and ``leads`` for each row.

    ``leads`` flags the canonical row of each connected component.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    ship_package(spark)

    def compute_components() -> DataFrame:
        sketches = _compute_sketches(texts, settings)
        candidate_sets = materialize_steps(
            spark,
            lambda: _filter_by_shared_tokens(
                texts, _find_candidate_sets(sketches), settings
            ),
        )
        matrix = TokenGroupMatrix.of(
            candidate_sets, settings.percent, settings.group_tokens
        )
        components = matrix.components().withColumnRenamed("node", "set_id")
        rows = salted_left_join(sketches.drop("head", "spare"), components, ["set_id"])
        fallback_id = F.when(F.col("size") > 0, F.col("set_id")).otherwise(
            F.xxhash64(*ROW_KEY)
        )
        rows = rows.withColumn("component", F.coalesce("component", fallback_id))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)
        return with_group_aggregates(
            rows, ["component"], ROW_KEY, first=F.min(sort_key)
        ).select(
            *ROW_KEY,
            "doc_id",
            "size",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == sort_key).alias("leads"),
        )

    with short_lived_shuffles(spark):
        return materialize_steps(spark, compute_components)


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute ``set_id``, ``size`` and the prefix filter's ``head`` and ``spare`` for each row."""
    fields = dict.fromkeys(["set_id", "size", "spare"], pa.int64()) | {
        "head": pa.list_(pa.int64())
    }

    @F.arrow_udf("set_id long, size long, spare long, head array<long>")
    def build_sketch(batch: pa.Array) -> pa.Array:
        rows = []
        for shingles in shingle_sets(batch, settings.width):
            prefix_length, max_unshared = settings.head_and_spare(len(shingles))
            rows.append(
                (
                    set_id(shingles),
                    len(shingles),
                    max_unshared,
                    shingles[:prefix_length].copy(),
                )
            )
        return pa.array(rows, pa.struct(fields))

    sketches = ensure_min_partitions(texts).select(
        *row_key(), "doc_id", build_sketch("text").alias("sketch")
    )
    return materialize(sketches.select(*ROW_KEY, "doc_id", "sketch.*"))


def _find_candidate_sets(sketches: DataFrame) -> DataFrame:
    """Return ``set_id`` and one ``ROW_KEY`` for each set that passes the prefix filter."""
    unshared_counts = (
        sketches.select("set_id", F.explode("head").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .filter(F.col("set_id") == F.col("last"))
        .groupBy("set_id")
        .count()
    )
    return materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("set_id", "spare")
        .agg(F.min(F.struct(*ROW_KEY)).alias("key"))
        .join(unshared_counts, "set_id", "left")
        .filter(F.coalesce("count", F.lit(0)) <= F.col("spare"))
        .select("set_id", "key.*")
    )


def _filter_by_shared_tokens(
    texts: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the candidate sets with enough shared tokens, as input for ``TokenGroupMatrix``."""

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets(batch, settings.width)), pa.list_(pa.int64()))

    candidate_texts = join_by_row_key(texts, candidates, "inner").select(
        "set_id", "row.text"
    )
    sets = materialize(
        candidate_texts.dropDuplicates(["set_id"]).select(
            "set_id", hash_shingles("text").alias("tokens")
        )
    )
    sets_with_size = sets.withColumn("size", F.size("tokens").cast("long"))
    tokens = sets_with_size.select("set_id", "size", F.explode("tokens").alias("token"))
    shared_token_counts = materialize(
        tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    return (
        salted_left_join(tokens, shared_token_counts, ["token"])
        .filter(F.col("count").isNotNull())
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(rarest_first.alias("tokens"))
        .filter(F.size("tokens").cast("long") * 100 >= F.col("size") * settings.percent)
    )
