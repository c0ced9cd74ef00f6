"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.session import stored


def roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers (always to a smaller ``node``) to their ends by doubling."""
    parents = stored(parents.select("node", "parent"), "parents")
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(above, "parent", "left"), "parents")
        if jumped.where("above IS NOT NULL").isEmpty():
            return parents
        parents = jumped.select("node", F.coalesce("above", "parent").alias("parent"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``. Each round hangs every node under its
    smallest neighbour, replaces nodes by the roots of the resulting trees and
    goes on with the links left between roots. Roots themselves have no row.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    found = None
    while not links.isEmpty():
        both = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("below"))
        tops = roots(both.groupBy("node").agg(F.min("below").alias("parent"))).withColumnRenamed("parent", "root")
        found = tops if found is None else stored(relabelled(found, "root", tops).unionByName(tops), "components")
        links = relabelled(relabelled(links, "a", tops), "b", tops).where("a <> b").distinct()
        links = stored(links, "links")
    return found if found is not None else links.selectExpr("a AS node", "b AS root")


def relabelled(table: DataFrame, column: str, tops: DataFrame) -> DataFrame:
    """``table`` with the nodes of ``column`` replaced by their roots."""
    names = tops.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return table.join(names, column, "left").withColumn(column, F.coalesce("_root", column)).select(*table.columns)
