"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.grouping import salted_join, with_group_aggregates
from emberwatch.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the materialized edges ``(a, b)`` with its component id, ``root``.

    Each iteration relabels a node with the lowest-ranked of itself and its neighbours, then drops
    edges whose endpoints share a label. Ranks are hashes, so each iteration removes a constant
    fraction of the nodes, even on a long chain. Edges are undirected and may include duplicates
    and self-loops.
    """
    min_label = F.min_by("low", F.xxhash64("low"))
    label_mappings = []
    while True:
        min_endpoint = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
            F.col("b")
        )
        endpoints_df = edges_df.select(
            "a",
            "b",
            min_endpoint.alias("low"),
            F.explode(F.array("a", "b")).alias("node"),
        )
        label_mappings.append(endpoints_df.groupBy("node").agg(min_label.alias("root")))
        relabelled_df = with_group_aggregates(
            endpoints_df, ["node"], {"name": min_label}, spread_by=["a", "b"]
        )
        edge_labels_df = relabelled_df.groupBy("a", "b").agg(
            F.min("name").alias("x"), F.max("name").alias("y")
        )
        edges_df = materialize(
            edge_labels_df.filter("x != y").selectExpr("x AS a", "y AS b").distinct()
        )
        if edges_df.isEmpty():
            break

    roots_df = materialize(label_mappings.pop())
    for mapping_df in reversed(label_mappings):
        root_lookup_df = roots_df.selectExpr("node AS root", "root AS final")
        joined_df = salted_join(
            materialize(mapping_df), root_lookup_df, "root", ["node"], how="left"
        )
        roots_df = materialize(
            joined_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots_df
