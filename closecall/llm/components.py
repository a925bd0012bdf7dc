"""Distributed connected components using star contraction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from closecall.llm.hot_keys import balanced_join
from closecall.storage.scratch import Materializer


def find_component_roots(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is its component's smallest id.

    ``edges_df`` has two integer columns. Each iteration links a node's smaller neighbours to the
    smallest of them, then moves every edge one step towards the root (pointer jumping). This
    halves path lengths without ever collecting a node's adjacency list.
    """
    endpoints = (
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    edges_df = materialize(
        edges_df.select(*endpoints).filter("node <> root").distinct()
    )
    skew_join = partial(balanced_join, weight="degree")
    parent_aggs = (F.min("root").alias("parent"), count("*").alias("degree"))
    while True:
        parents_df = materialize(edges_df.groupBy("node").agg(*parent_aggs))
        relinked_df = skew_join(
            edges_df, parents_df, ["node"], spread_by=["root"]
        ).filter("root <> parent")
        parent_edges_df = parents_df.select(
            "node", "parent", lit(False).alias("moved")
        ).union(relinked_df.select("root", "parent", lit(True)))
        grandparents_df = parents_df.select("node", "parent").toDF(
            "parent", "grandparent"
        )
        parent_weights_df = parents_df.groupBy("parent").agg(
            F.sum("degree").alias("degree")
        )
        edges_df = materialize(
            skew_join(
                parent_edges_df,
                grandparents_df,
                ["parent"],
                "left",
                spread_by=["node"],
                census=parent_weights_df,
            )
            .groupBy("node", coalesce("grandparent", "parent").alias("root"))
            .agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")
