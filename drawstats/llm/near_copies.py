"""Joining documents whose shingle sets overlap, through trees over count vectors.

Shingles are hashed into groups; the number of a document's shingles per group
is a point.  Two sets can share no more shingles than the sum of the smaller
coordinates of their points, and the sets below two tree nodes no more than the
sum of the smaller upper corners of their boxes.  A tree join drops whatever
cannot reach the wanted overlap; only surviving pairs are compared exactly.

A tree over all documents would have to live in one task, so documents first
meet in blocks: those that agree in four smallest shingle hashes.  With 48 such
chances two documents at the threshold miss each other once in 10^8.  Large
groups of copies fill many blocks, so these are handled in two steps.  First
every document of a block meets the block's smallest one, which links most copies
at a cost linear in the block; the bound on their points alone decides whether
their sets are compared.  Then blocks that still hold unconnected documents are
joined by trees, where pairs that are already connected are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns, stored
from drawstats.llm.components import components
from drawstats.llm.shingles import mixed, shingle_sets
from drawstats.session import ship_package

PERCENT = 75  # shared shingles per hundred in either set that link two documents
GROUPS = 256  # coordinates of a point
CHANCES, AGREE = 48, 4  # blocks per document, and smallest hashes that a block's members share
TILE = 3000  # members of a block that one tree holds
FANOUT = 16
TEXTS_AT_ONCE = 200

_RNG = np.random.default_rng(7)
_FACTORS = (_RNG.integers(1, 2**31, CHANCES * AGREE, dtype=np.uint64) * 2 + 1).astype(np.uint32)
_SHIFTS = _RNG.integers(0, 2**32, CHANCES * AGREE, dtype=np.uint64).astype(np.uint32)


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """The blocks of a shingle set: one key for every few smallest hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start:start + 1024, None] * _FACTORS + _SHIFTS
        np.minimum(smallest, (part ^ (part >> np.uint32(15))).min(axis=0), out=smallest)
    rows, keys = smallest.reshape(CHANCES, AGREE).astype(np.uint64), np.arange(CHANCES, dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
    return keys.view(np.int64)


def point(shingles: np.ndarray) -> bytes:
    """The number of shingles per group."""
    return np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes()


_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("mark1", pa.int64()), ("mark2", pa.int64()),
                   ("keys", pa.list_(pa.int64())), ("point", pa.binary())])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            sets = shingle_sets(part.column(1).to_pylist())
            marks = [(mixed(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s + np.uint64(1)))) if len(s) else (0, 0)
                     for s in sets]
            columns = [part.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                       *(pa.array(np.array([m[k] for m in marks], np.uint64).view(np.int64)) for k in (0, 1)),
                       pa.array([block_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                       pa.array([point(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=_SETS)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            sets = [s.view(np.int64) for s in shingle_sets(part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])


def may_link(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes that share at most ``shared`` elements can be linked."""
    return (100 + PERCENT) * shared >= PERCENT * (size_a + size_b)


class CountTree:
    """A packed tree over points: each node has the upper corner of its box and its smallest set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, parts: np.ndarray) -> None:
        # Neighbours are of one component and of similar size, which keeps boxes small.
        self.order = np.lexsort((points @ np.arange(GROUPS), sizes, parts))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > 1:
            corner, size = self.levels[-1]
            starts = np.arange(0, len(size), FANOUT)
            self.levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(size, starts)))

    def pairs(self) -> np.ndarray:
        """Pairs of different points that can be linked, as positions in the input."""
        nodes = np.zeros((1, 2), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            corner, size = self.levels[level]
            if level < len(self.levels) - 1:
                grid = np.stack(np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"), -1).reshape(-1, 2)
                nodes = (nodes[:, None] * FANOUT + grid).reshape(-1, 2)
                nodes = nodes[(nodes < len(size)).all(axis=1) & (nodes[:, 0] <= nodes[:, 1])]
            keep = [may_link(np.minimum(corner[p[:, 0]], corner[p[:, 1]]).sum(axis=1), size[p[:, 0]], size[p[:, 1]])
                    for p in np.array_split(nodes, 1 + len(nodes) // 4096)]
            nodes = nodes[np.concatenate(keep)]
        return self.order[nodes[nodes[:, 0] < nodes[:, 1]]]


def _tree_join(members: pd.DataFrame) -> pd.DataFrame:
    """Unconnected pairs of one tile, or between two tiles, of a block that may be linked.

    Copies share many blocks; a pair is reported only by the first one that it shares.
    """
    ids, parts, tiles = (members[c].to_numpy() for c in ("id", "part", "tile"))
    points = np.frombuffer(b"".join(members["point"]), "<u4").reshape(-1, GROUPS).astype(np.int64)
    pairs = CountTree(points, points.sum(axis=1), parts).pairs()
    a, b = pairs[:, 0], pairs[:, 1]
    wanted = (parts[a] != parts[b]) & ((tiles[a] != tiles[b]) | (members["first"].iloc[0] == members["second"].iloc[0]))
    a, b = a[wanted], b[wanted]
    keys = np.stack(members["keys"].to_list())
    block = (keys[0] == members["key"].iloc[0]).argmax()
    first = [(keys[x] == keys[y]).argmax(axis=1) == block
             for x, y in zip(*(np.array_split(side, 1 + len(a) // 10_000) for side in (a, b)))]
    first = np.concatenate(first)
    a, b = ids[a[first]], ids[b[first]]
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose points leave room for enough shared shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            one, other = (np.frombuffer(b"".join(part.column(k).to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64)
                          for k in (2, 3))
            kept = may_link(np.minimum(one, other).sum(axis=1), one.sum(axis=1), other.sum(axis=1))
            yield part.select([0, 1]).filter(pa.array(kept))


def possible(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` that the summed minima of their points do not rule out."""
    side = lambda name: members.select(F.col("id").alias(name), F.col("point").alias(f"point_{name}"))
    met = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return met.select("a", "b", "point_a", "point_b").mapInArrow(_within_bound, "a bigint, b bigint")


def linked(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose shingle sets overlap enough."""
    pairs = stored(pairs.distinct(), "near_copies_pairs")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_copies_compared")
    texts = documents.join(wanted, documents["doc_id"] == wanted["id"], "left_semi").select("doc_id", "text")
    sets = stored(texts.dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "id bigint, shingles array<bigint>"),
                  "near_copies_sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        (100 + PERCENT) * shared >= PERCENT * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def near_copies(documents: DataFrame) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 75 percent or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a
    document is connected with by links, one row per input row.  A null text, or
    one without words, has no shingles and no links; repeated rows are linked;
    an empty table gives no rows; columns but ``doc_id`` and ``text`` are not read.
    An id must stand for one text: of several, only one is compared with others.
    """
    ship_package(documents.sparkSession)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(documents.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, mark1 bigint, mark2 bigint, "
                                                  "keys array<bigint>, point binary"), "near_copies_described")
    # Equal sets are one from here on.
    same = ["n_shingles", "mark1", "mark2"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "near_copies_classes")
    members = (sets.join(classes.select("id"), sets["doc_id"] == classes["id"], "left_semi").dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("id"), "keys", "point"))
    routes = members.select("id", F.explode("keys").alias("key"))
    shared = stored(routes.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                    .where("first_id < last_id").select("key", "first_id"), "near_copies_blocks")
    routes = stored(routes.join(shared, "key"), "near_copies_routes")
    met = routes.where("id <> first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    links = stored(linked(documents, possible(met, members)), "near_copies_links")
    parts = components(links)
    # Blocks whose members are not all connected yet.
    labelled = routes.select("key", "id").join(parts, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("part"))
    open_blocks = stored(labelled.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                                     F.count("*").alias("size")).where("low < high AND size > 2")
                         .select("key", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")), "near_copies_open")
    tile = F.pmod(F.xxhash64("id"), "tiles").cast("int")
    dealt = (labelled.join(open_blocks, "key").withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
             .join(members.select("id", "keys", "point"), "id"))
    more = dealt.groupBy("key", "first", "second").applyInPandas(_tree_join, "a bigint, b bigint")
    links = links.unionByName(linked(documents, more))
    groups = classes.join(components(links), "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return sets.join(groups, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of each group of near copies kept, all columns unchanged.

    Documents without words (null and empty texts) resemble nothing and stay, as do rows without an id.
    """
    dropped = stored(near_copies(documents).where("doc_id <> component_id").select("doc_id"), "near_copies_dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_columns(spark, data_dir, "documents", "doc_id", "text"))
