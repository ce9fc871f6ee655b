"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import materialize, with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum, given edges from `node` to a smaller `root`.

    The result has one row per non-root node. No step increases the edge count or collects a node's
    adjacency list, and the number of iterations is logarithmic in the number of nodes.
    """
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = edges_df.union(edges_df.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    min_node = F.min(F.least("centre", "neighbour")).alias("root")
    joined_df = with_group_aggregates(
        symmetric_df, ["centre"], [min_node], spread_by=["neighbour"]
    )
    return joined_df.filter("neighbour > centre").select(
        F.col("neighbour").alias("node"), "root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = with_group_aggregates(
        edges_df, ["node"], [F.min("root").alias("lowest")], ["root"]
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 AND degree > 1").count() == 0
