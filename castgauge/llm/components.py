"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from castgauge.operators.joins import lookup_join
from castgauge.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component. Edges must have `root` < `node`.

    In each iteration a node selects its smallest neighbour as its parent, shortcuts to its grandparent, and moves its
    other edges to the parents (Liu and Tarjan, 2019). The number of iterations is logarithmic in the component size.
    High-degree nodes do not cause skew: minima are aggregated before the shuffle, and joins distribute hot keys.
    """
    edges = materialize(edges.select("node", "root"), "links")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        joined = lookup_join(edges, parents, ["node"], ["root"])
        joined = lookup_join(
            joined, root_parents, ["root"], ["node"], "left", keys_from=edges
        )
        is_parent_edge = col("root") == col("parent")
        endpoints = [
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "root"),
        ]
        observation = Observation()
        updated_edges = (
            joined.select(
                greatest(*endpoints).alias("node"),
                least(*endpoints).alias("root"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
        )
        edges = materialize(
            updated_edges.filter(col("node") != col("root")).drop("moved"), "links"
        )
        if edges.isEmpty() or not observation.get["moved"]:
            return edges
