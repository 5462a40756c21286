"""Connected components with DataFrame operations only.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows,
and even a long chain converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.llm.groups import with_group_aggregates
from clickyield.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows, where ``component`` is the smallest connected node.

    ``edges`` has two columns of the same orderable type. Direction, self-loops, duplicates and
    edges with a null endpoint are ignored. Nodes that are their own component ID are omitted.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") > F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], ["neighbour"], best=F.min("neighbour")
    )
    return neighbours_df.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), F.least("node", "best").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(edges, ["high"], ["low"], best=F.min("low"))
    source_node = F.when(F.col("low") == F.col("best"), F.col("high")).otherwise(
        F.col("low")
    )
    return neighbours_df.select(source_node.alias("high"), F.col("best").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    nodes = nodes.agg(F.min("neighbour").alias("best"), F.count("*").alias("degree"))
    unconverged_df = nodes.filter(
        (F.col("best") < F.col("node")) & (F.col("degree") > 1)
    )
    return unconverged_df.count() == 0
