"""Connected components of a large set of links, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import save_table


def _roots(parents: DataFrame) -> DataFrame:
    """(node, root) for (node, parent) rows in which every parent is smaller than its node."""
    parents = save_table(parents.select("node", F.col("parent").alias("root")), "roots")
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        jumped = parents.join(above, "root", "left")
        if jumped.where("higher IS NOT NULL").isEmpty():
            return parents
        parents = save_table(jumped.select("node", F.coalesce("higher", "root").alias("root")), "roots")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not the smallest of its component;
    ``root`` is that smallest node.

    In each round all nodes follow their smallest neighbour, chains are shortened to their
    end by doubling steps, and links inside a group fall away. Every step is a stored table.
    """
    links = save_table(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "near")
        parents = both.groupBy("node").agg(F.min("near").alias("parent")).where("parent < node")
        found = _roots(parents)
        if labels is None:
            labels = found
        else:
            moved = labels.join(found.toDF("root", "higher"), "root", "left").select(
                "node", F.coalesce("higher", "root").alias("root"))
            labels = save_table(moved.union(found), "labels")
        for side in ("a", "b"):
            links = links.join(found.toDF(side, "root"), side, "left").withColumn(
                side, F.coalesce("root", side)).drop("root")
        links = save_table(links.where("a <> b").select("a", "b").distinct(), "links")
    return labels if labels is not None else links.toDF("node", "root")
