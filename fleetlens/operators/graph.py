"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.operators.joins import join_lookup


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node id in the row's connected component, which may be the row's own node."""
    labels = find_connected_components(edges).withColumnRenamed("node", node_column)
    return join_lookup(df, labels, [node_column], "left").withColumn(
        "component", F.coalesce("component", node_column)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node that the two-column ``edges`` connect to another node.

    ``component`` is the minimum node id in the component. Each iteration contracts every node into the
    neighbour with the lowest hash, which is expected to remove at least a quarter of the nodes even from
    a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). An
    iteration is one aggregation and two joins, so a high-degree node's neighbours are never collected.
    Contraction repeats until no edges remain, then the mappings are applied in reverse to label the nodes.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges, representatives.toDF(endpoint, f"head_{endpoint}"), [endpoint]
            )
        edges = materialize(_normalize_edges(edges.select("head_a", "head_b")))
        contractions.append(representatives)

    labels = edges.toDF("node", "component")
    for representatives in reversed(contractions):
        expanded = join_lookup(
            representatives, labels.withColumnRenamed("node", "head"), ["head"], "left"
        )
        labels = expanded.select(
            "node", F.coalesce("component", "head").alias("component")
        )
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return join_lookup(labels, min_nodes, ["component"]).select(
        "node", F.col("least").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return non_loop_edges.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column)

    min_hash_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("head")
    )
    return candidates.groupBy("node").agg(
        F.min_by("head", hash_node("head")).alias("head")
    )
