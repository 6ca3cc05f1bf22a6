"""Hash-tree manifest of a document collection, with an inclusion proof for every record.

Records of one source are the leaves of that source's tree, in the order of
their ids.  Runs of three nodes become their parent until one node, the subroot,
remains; the subroots, ordered by source, become the root in the same way.

Every node is labelled with the interval of leaf ranks that it covers.  A node's
ancestor is then the one whose interval contains its own, found by a join on the
bucket that both fall into at the ancestor's level, and its siblings are what the
parent's interval holds besides its own.  Each level is one shuffle of small rows;
no group is larger than three nodes, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.llm.common import stored

FAN = 3  # nodes that one parent has at most


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of a record's fields, each with its length in front, so no two records look alike; ``-`` is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with the interval ``lo``, ``hi`` of their own rank in ``tree``, and the ``size`` of that tree.

    Rows are dealt out and sorted by ranges, so a rank is a row's place in its
    partition plus what earlier partitions hold: no task sees a whole tree.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "manifest_leaves")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", "first", F.sum("n").over(tree).alias("size"),
                       (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    lo = F.col("at") - F.col("first") + F.col("before")
    return stored(placed.join(runs, ["tree", "part"]).withColumn("lo", lo).withColumn("hi", lo + 1)
                  .drop("at", "part", "first", "before"), "manifest_leaves")


def _bucket(width: int) -> Column:
    return F.col("lo") - F.col("lo") % width


def _whole() -> Column:
    """Whether a node covers its whole tree."""
    return F.col("hi") - F.col("lo") == F.col("size")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level from the leaves; those above keep their children as ``parts``."""
    levels, width = [leaves], FAN
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < FAN * largest:
        runs = levels[-1].where(~_whole()).groupBy("tree", "size", _bucket(width).alias("lo")).agg(
            F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("parts"))
        levels.append(stored(runs.select(
            "tree", "size", "lo", F.array_max("parts.hi").alias("hi"),
            F.sha2(F.array_join("parts.digest", ""), 256).alias("digest"), "parts"), "manifest_level"))
        width *= FAN
    return levels


def _siblings() -> Column:
    """Digests of what the parent's interval holds before and behind the node's own."""
    def joined(beside):
        return F.array_join(F.transform(F.filter("parent.parts", beside), lambda p: p["digest"]), "")
    return F.struct(joined(lambda p: p["hi"] <= F.col("lo")).alias("left"),
                    joined(lambda p: p["lo"] >= F.col("hi")).alias("right"))


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the ``path`` of siblings up to the root, from the top level down.

    ``tops`` has one row per ``tree``: the ``path`` from its top node on and any other columns to hand down.
    """
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    above = None
    for height in reversed(range(len(levels))):
        nodes = levels[height]
        here = nodes.where(_whole()).join(tops, "tree")
        if above is not None:
            parents = above.select("tree", F.col("lo").alias("bucket"),
                                   F.struct("hi", "parts", "path", *handed).alias("parent"))
            below = (nodes.where(~_whole()).withColumn("bucket", _bucket(FAN ** (height + 1)))
                     .join(parents, ["tree", "bucket"]).where(F.col("hi") <= F.col("parent.hi")))
            here = here.unionByName(below.select(
                *nodes.columns, F.concat(F.array(_siblings()), "parent.path").alias("path"),
                *[F.col(f"parent.{c}").alias(c) for c in handed]))
        above = stored(here, "manifest_paths") if height else here
    return above


def proofs(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``doc_id``, ``source`` and ``leaf`` (a record's digest) and prove every leaf.

    Adds ``subroot``, ``root`` and ``path``: from the leaf up, the digests that
    stand ``left`` and ``right`` of the way in each run.  Other columns are kept.
    Leaves with equal or null ids are ordered by their digests, nulls first; the
    null source is a source of its own, before all others.  No rows give no rows.
    """
    own = [F.col(c) for c in leaves.columns]
    named = leaves.select(F.struct(*own).alias("record"), "doc_id", F.col("leaf").alias("digest"),
                          F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"))
    levels = _levels(_numbered(stored(named, "manifest_records"), "doc_id", "digest"))
    subroots = [nodes.where(_whole()).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
                for nodes in levels]
    together = subroots[0]
    for more in subroots[1:]:
        together = together.unionByName(more)
    upper = _levels(_numbered(together, "source_tree"))
    root = upper[-1].where(_whole()).select(
        "tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    tops = stored(_proven(upper, root).select(
        F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "manifest_tops")
    return _proven(levels, tops).select("record.*", "subroot", "root", "path")


def folded_root(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's digest leads to along its path of siblings."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def verification(leaves: DataFrame) -> DataFrame:
    """Check records against the manifest of their collection.

    Besides ``doc_id``, ``source`` and ``leaf``, the digest that the manifest is
    built from, ``leaves`` has ``found``: the digest of the record as the copy to
    be checked holds it.  Returns per record ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (digest of all siblings on the way to the root),
    ``folded_root`` (where ``found`` leads) and ``verified``, whether that is the root.
    """
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    return proofs(leaves.select("doc_id", "source", "leaf", "found")).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root("found").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
