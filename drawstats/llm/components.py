"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored


def _flattened(parents: DataFrame) -> DataFrame:
    """Every node's root, by pointer jumping over ``id`` and ``parent``."""
    while True:
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        jumped = stored(parents.join(above, "parent", "left").select(
            "id", F.coalesce("root", "parent").alias("parent"),
            (F.coalesce("root", "parent") != F.col("parent")).alias("moved")), "components_jump")
        parents = jumped.select("id", "parent")
        if not jumped.where("moved").limit(1).count():
            return parents


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of all nodes that links name.

    ``links`` has ``a`` and ``b``.  Every round hangs each node below its smallest
    neighbour and contracts the trees that arise, so a few rounds are enough and
    no task sees more than the links themselves.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "components_links")
    found = None
    while True:
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("parent")), "components_parents")
        roots = _flattened(parents)
        if found is None:
            found = roots.withColumnRenamed("parent", "component")
        else:
            found = found.join(roots.withColumnRenamed("id", "component"), "component", "left").select(
                "id", F.coalesce("parent", "component").alias("component"))
        found = stored(found, "components_found")
        left, right = (roots.select(F.col("id").alias(x), F.col("parent").alias(f"root_{x}")) for x in "ab")
        links = stored(links.join(left, "a").join(right, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "components_links")
        if not links.limit(1).count():
            return found
