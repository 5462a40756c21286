"""Exact set similarity join using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

Similar sets are partitioned into groups of bounded size, and each group's matrix row is the union
of its members' tokens. A query's overlap with the union is an upper bound on its overlap with any
member, so a group is pruned unless that bound meets the threshold.

The matrix columns also serve as an inverted index for prefix filtering: similar sets share one of
their rarest tokens, so a query only checks the groups indexed under those tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.components import connected_components
from clickyield.llm.groups import with_group_aggregates, with_weighted_buckets
from clickyield.workspace import materialize

_SET_COLUMNS = ("set_id", "size", "tokens")


def meets_similarity_threshold(overlap, size, other_size, percent: int):
    """Return whether Jaccard similarity is at least ``percent``. Accepts columns or arrays."""
    return overlap * (100 + percent) >= (size + other_size) * percent


@dataclass(frozen=True)
class TokenGroupMatrix:
    """Materialized sets with their ``group_id``, and groups with their ``union`` and ``members``."""

    sets: DataFrame
    groups: DataFrame
    percent: int
    group_tokens: int

    @classmethod
    def of(cls, sets: DataFrame, percent: int, group_tokens: int) -> TokenGroupMatrix:
        """Group materialized sets by minimum hash, up to about ``group_tokens`` tokens per group.

        Each set has a ``set_id``, a ``size`` and the ``tokens`` it shares with any other set,
        sorted rarest first in a single global order.
        """
        families = sets.withColumn("family", F.array_min("tokens"))
        bucketed = with_weighted_buckets(
            families, "family", "set_id", "size", group_tokens
        )
        sets = materialize(
            bucketed.select(
                *_SET_COLUMNS, F.xxhash64("family", "part").alias("group_id")
            )
        )
        groups = sets.groupBy("group_id").agg(
            F.collect_list(F.struct(*_SET_COLUMNS)).alias("members")
        )
        union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        return cls(
            sets, materialize(groups.withColumn("union", union)), percent, group_tokens
        )

    def components(self) -> DataFrame:
        """Return the ``connected_components`` of the similarity graph.

        The first pass probes one group per set, which connects large clusters of near-duplicates
        in linear time. The second probes every group that could link a set to another component.
        """
        initial = connected_components(self._links(self._one_group_each()))
        extra_edges = materialize(self._links(self._groups_beyond(initial)))
        return (
            initial
            if extra_edges.isEmpty()
            else connected_components(initial.union(extra_edges))
        )

    def _rarest_tokens(self, sets: DataFrame) -> DataFrame:
        """Explode each set's prefix: the tokens that could be the first shared with a similar set.

        ``rest`` counts the tokens from that position on, an upper bound on the overlap. A token is
        indexed (``listed``) if the bound suffices for an equal-sized set; larger sets need more.
        """
        slack = F.size("tokens") - F.ceil(F.col("size") * self.percent / 100)
        other_cols = [name for name in sets.columns if name != "tokens"]
        prefix = F.posexplode(F.slice("tokens", 1, (slack + 1).cast("int"))).alias(
            "at", "token"
        )
        return (
            sets.select(
                *other_cols, "tokens", F.size("tokens").cast("long").alias("shared")
            )
            .select(*other_cols, "shared", prefix)
            .select(*other_cols, "token", (F.col("shared") - F.col("at")).alias("rest"))
            .withColumn(
                "listed",
                meets_similarity_threshold(
                    *map(F.col, ["rest", "size", "size"]), self.percent
                ),
            )
        )

    def _one_group_each(self) -> DataFrame:
        """For each set, pick the lowest group ID indexed under its most frequent prefix token."""
        min_group_id = F.min(F.when(F.col("listed"), F.col("group_id")))
        tokens = with_group_aggregates(
            self._rarest_tokens(self.sets), ["token"], ["set_id"], first=min_group_id
        )
        by_set = tokens.dropna(subset="first").groupBy("set_id", "size")
        return by_set.agg(F.min_by("first", "rest").alias("group_id"))

    def _groups_beyond(self, components: DataFrame) -> DataFrame:
        """For each set, find groups that may hold an equal or smaller match in another component."""
        sets = self.sets.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        sets = sets.withColumn("component", F.coalesce("component", "set_id"))
        may_merge = (F.min("component") < F.max("component")) & F.max("listed")
        tokens = with_group_aggregates(
            self._rarest_tokens(sets), ["token"], ["set_id"], open=may_merge
        )
        tokens = materialize(tokens.filter("open"))
        postings = (
            tokens.filter("listed")
            .groupBy("token", F.col("component").alias("other"), "group_id")
            .agg(F.min("size").alias("smallest"), F.max("rest").alias("reach"))
        )
        max_overlap = F.least("rest", "reach")
        size = F.col("size")
        min_size = F.col("smallest")
        # Join to each token's components first so a set is never paired with its own component's groups.
        return (
            tokens.drop("group_id")
            .join(postings.select("token", "other").distinct(), "token")
            .filter(F.col("component") != F.col("other"))
            .join(postings, ["token", "other"])
            .filter(
                (min_size <= size)
                & meets_similarity_threshold(max_overlap, size, min_size, self.percent)
            )
            .select("set_id", "size", "group_id")
            .distinct()
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Probe each group with size-bounded batches of queries and return the similarity edges."""
        query_batches = (
            with_weighted_buckets(
                materialize(candidates), "group_id", "set_id", "size", self.group_tokens
            )
            .join(self.sets.select("set_id", "tokens"), "set_id")
            .groupBy("group_id", "part")
            .agg(F.collect_list(F.struct(*_SET_COLUMNS)).alias("queries"))
            .join(self.groups, "group_id")
        )
        return query_batches.mapInArrow(
            partial(_probe_groups, self.percent), "one long, other long"
        )


def _probe_groups(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["union"], batch["members"], batch["queries"])
        edges = [
            edge
            for row in rows
            for edge in _find_similar_pairs(*(cell.values for cell in row), percent)
        ]
        src_ids, dst_ids = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"one": src_ids, "other": dst_ids})


def _find_similar_pairs(
    union: pa.Array, members: pa.StructArray, queries: pa.StructArray, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect each query to all similar group members.

    Members already connected by an earlier query share a label and need only one edge.
    """
    union = union.to_numpy()
    tokens = members.field("tokens")
    sizes = members.field("size").to_numpy()
    labels = members.field("set_id").to_numpy().copy()
    token_indices = np.searchsorted(union, tokens.flatten().to_numpy())
    offsets = tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()
    for query in queries:
        query_tokens = query["tokens"].values.to_numpy()
        query_size = query["size"].as_py()
        hits = np.searchsorted(union, query_tokens) % len(union)
        hits = hits[union[hits] == query_tokens]
        if not meets_similarity_threshold(
            len(hits), query_size, max(len(hits), sizes.min()), percent
        ):
            continue
        in_query = np.zeros(len(union), np.int64)
        in_query[hits] = 1
        overlaps = np.add.reduceat(in_query[token_indices], offsets)
        matched_labels = np.unique(
            labels[meets_similarity_threshold(overlaps, query_size, sizes, percent)]
        )
        yield from ((query["set_id"].as_py(), label) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = matched_labels[:1]
