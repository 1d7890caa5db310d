"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path of length n converges in about log(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    pmod,
    struct,
    when,
)

from tickweave.scratch import materialize
from tickweave.session import get_shuffle_partitions


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add the minimum of each edge's node and its neighbors. The join is salted to avoid skew on high-degree nodes."""
    salted = edges.withColumn(
        "salt", pmod(F.hash("other"), get_shuffle_partitions(edges.sparkSession))
    )
    min_node = least("node", F.min("other")).alias("smallest")
    min_neighbors = salted.groupBy("node").agg(
        min_node, collect_set("salt").alias("salt")
    )
    return salted.join(
        min_neighbors.withColumn("salt", explode("salt")), ["node", "salt"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).where(
        col("other") > col("node")
    )
    return larger_neighbors.select("other", "smallest").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    return (
        _with_min_neighbor(edges)
        .select(source_node, "smallest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("other"),
    )
    edges = edges.where(col("node") != col("other"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.toDF("node", "root")
