"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.frames import Workspace


def connected_components(workspace: Workspace, input_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges_df`` has the same two columns, with ``root`` less than ``node``. Each iteration
    takes a node's smallest root as its parent, links its other roots to that parent, and then
    applies pointer jumping. This halves path lengths until every component is a star graph.
    """
    edges_df = workspace.table(input_edges_df.select("node", "root"))
    while True:
        parents_df = workspace.lookup(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        needs_relink = F.col("root") != F.col("parent")
        relinked_df = edges_df.join(parents_df, "node").select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            "parent",
            needs_relink.alias("moved"),
        )
        edges_df = workspace.table(
            relinked_df.join(parents_df.toDF("parent", "grandparent"), "parent", "left")
            .groupBy("node", F.coalesce("grandparent", "parent").alias("root"))
            .agg(F.bool_or(F.col("moved") | F.isnotnull("grandparent")).alias("moved"))
        )
        if edges_df.filter("moved").count() == 0:
            return edges_df.drop("moved")
