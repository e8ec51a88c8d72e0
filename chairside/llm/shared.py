"""Intermediate tables in the shared folder, and groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.sources.tables import fresh_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later steps start from files that outlive any executor, and Spark knows their size, so that it
    broadcasts one of them only if that is small.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The groups that links (columns ``a`` and ``b``) join: columns ``node`` and ``component``, its smallest node.

    Every node takes the smallest label among its neighbours, then the label of that label, until none
    changes. Only minima meet at a node with many links, so they combine before the shuffle.
    """
    both = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("component")
        ),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        above = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = saved(
            lower.join(above, "next").select(
                "node", F.least("next", "far").alias("component"), (F.least("next", "far") < F.col("component")).alias("moved")
            ),
            "labels",
        )
        labels = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return labels
