"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.frames import settle
from heatwise.llm.lanes import salted_join, with_group_aggregates


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves get no row. Both steps use a pre-aggregated minimum and a salted join, so no single task collects
    all neighbours of a high-degree node. A chain of n nodes takes about log n iterations, each written to shared storage.
    """
    node_cols = edge_list.columns
    edges = settle(
        _clean_edges(edge_list.select(F.greatest(*node_cols), F.least(*node_cols)))
    )
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = salted_join(
        edges, edges.toDF("root", "smallest"), ["root"], spread_by=["node"], how="left"
    )
    return _clean_edges(joined_df.select("node", F.coalesce("smallest", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _clean_edges(
        with_group_aggregates(
            edges, ["node"], spread_by=["root"], smallest=F.min("root")
        ).select(src, "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees_df.filter("is_leaf = 1 AND degree > 1").count() == 0


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "root").filter("node != root").distinct()
