"""Distributed connected components for graphs too large for one machine."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.checkpoints import checkpoint_reliably, broadcast_or_salted_join
from tamiz.operators.skew import hot_keys


def _to_canonical_edges(pairs: DataFrame) -> DataFrame:
    endpoint_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return edges.filter("high != low").distinct()


def _compute_degrees_and_parents(edges: DataFrame) -> DataFrame:
    """Compute each node's `degree` and `parent`, the minimum id among itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given id pairs, map each `node` to the minimum id in its `component`. The minimum nodes themselves are omitted.

    Each iteration rewires a node's parent edge to its grandparent (pointer jumping), and every other
    edge to the parents of its two endpoints. The edge count never grows, and even a long path
    contracts to a star in a logarithmic number of iterations.
    """
    while True:
        edges = checkpoint_reliably(_to_canonical_edges(pairs))
        nodes = checkpoint_reliably(_compute_degrees_and_parents(edges))
        if nodes.filter("parent < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")
        find_hot_keys = partial(hot_keys, nodes, "node", F.col("degree"))
        for endpoint in ("high", "low"):
            edges = broadcast_or_salted_join(
                edges,
                nodes.selectExpr(f"node AS {endpoint}", f"parent AS {endpoint}_parent"),
                endpoint,
                find_hot_keys,
            )
        pairs = edges.selectExpr(
            "if(low = high_parent, high, high_parent) AS moved", "low_parent"
        )
