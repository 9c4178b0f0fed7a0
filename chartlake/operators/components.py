"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import join_on_keys
from chartlake.storage.scratch import make_loop_materializer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component, given two columns of undirected edges.

    Returns ``node`` and ``root``. Nodes that are their own root are omitted.
    """
    edge_list = edges.toDF("one", "other")
    materialize_step = make_loop_materializer(edges.sparkSession, keep=2)
    directed_edges = materialize_step(
        edge_list.filter(F.col("one") != F.col("other"))
        .select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_step(
            _small_star(materialize_step(_large_star(directed_edges)))
        )
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_on_keys(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_on_keys(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
