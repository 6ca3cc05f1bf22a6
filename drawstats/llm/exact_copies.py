"""Exact deduplication of an incoming batch against an immutable snapshot.

The snapshot's content digests are compiled once into static binary fuse
filters, one per digest shard (about nine bits a text, no false negatives).
Incoming digests are grouped among themselves first, so a text sent a million
times is screened once.  Digests that the filters have certainly never seen are
new; the few others join the snapshot's exact digest buckets, and the texts
behind each match are compared byte by byte before the groups are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns, stored
from drawstats.session import ship_package

SHARD_KEYS = 500_000  # digests that one filter (about 0.6 MB) holds, or that are screened at once
FILTER_SCHEMA = "shard int, seed long, segment int, segments int, marks binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser over keys and seed."""
    h = keys + np.uint64(seed)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots in consecutive segments for each hash, one row per key."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((hashes >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashes & mask)
    return np.stack([first, second, third], axis=1).astype(np.int64)


def _marks(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """``(seed, segment, segments, marks)`` of the filter over distinct 64-bit keys.

    Keys are peeled in waves: every key that is alone in one of its slots
    leaves, which frees further slots.  Marks are then set in reverse order.
    """
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 2 ** max(2, int(np.floor(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1, 1000):
        if seed % 50 == 0:
            segments += 1 + segments // 10
        hashes = _mixed(keys, seed)
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        degree = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # xor of the keys in each slot
        for j in range(3):
            np.bitwise_xor.at(owner, slots[:, j], np.arange(n))
        waves, left = [], n
        alone = np.flatnonzero(degree == 1)
        while len(alone):
            who, at = np.unique(owner[alone], return_index=True)
            waves.append((who, alone[at]))
            left -= len(who)
            touched = slots[who].ravel()
            np.subtract.at(degree, touched, 1)
            np.bitwise_xor.at(owner, touched, np.repeat(who, 3))
            touched = np.unique(touched)
            alone = touched[degree[touched] == 1]
        if left:
            continue
        marks, wanted = np.zeros(size, np.uint8), _marks(hashes)
        for who, at in reversed(waves):
            row = slots[who]
            marks[at] = 0
            marks[at] = wanted[who] ^ marks[row[:, 0]] ^ marks[row[:, 1]] ^ marks[row[:, 2]]
        return seed, segment, segments, marks.tobytes()
    raise RuntimeError("no seed places these keys")


def maybe_in(keys: np.ndarray, seed: int, segment: int, segments: int, marks: bytes) -> np.ndarray:
    """False where a key is certainly not in the filter; true for all its keys."""
    hashes = _mixed(keys.astype(np.uint64), seed)
    slots, table = _slots(hashes, segment, segments), np.frombuffer(marks, np.uint8)
    return (table[slots[:, 0]] ^ table[slots[:, 1]] ^ table[slots[:, 2]]) == _marks(hashes)


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), dtype="<u8")


def _build(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([(int(group["shard"].iloc[0]), *build_filter(_keys(group["digest"])))],
                        columns=["shard", "seed", "segment", "segments", "marks"])


def _screen(incoming: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if incoming.empty or filters.empty:
        return incoming[["digest"]].head(0)
    f = filters.iloc[0]
    hit = maybe_in(_keys(incoming["digest"]), f["seed"], f["segment"], f["segments"], f["marks"])
    return incoming.loc[hit, ["digest"]]


def text_digest(text: Column) -> Column:
    """The SHA-256 of a text (a null text is empty)."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def content_keys(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``digest`` of each text."""
    return documents.select("doc_id", text_digest(F.col("text")).alias("digest"))


def _grouped(keys: DataFrame) -> DataFrame:
    return keys.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def merge_batch(documents: DataFrame, snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Text groups of a snapshot and an incoming batch together.

    ``snapshot`` and ``incoming`` hold grouped digests (``digest``, ``keep_id``,
    ``group_size``); ``documents`` holds the texts of both.  Returns the same
    columns with one row per distinct text.
    """
    shards = 1 + max(snapshot.count(), incoming.count()) // SHARD_KEYS
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    filters = (snapshot.select("digest", shard).groupBy("shard").applyInPandas(_build, FILTER_SCHEMA))
    maybe = stored(incoming.select("digest", shard).groupBy("shard").cogroup(filters.groupBy("shard"))
                   .applyInPandas(_screen, "digest binary"), "exact_copies_screened")
    # The exact buckets of screened digests, with one document of either side to compare.
    old = snapshot.join(maybe, "digest", "left_semi")
    new = incoming.join(maybe, "digest", "left_semi").join(old.select("digest"), "digest", "left_semi")
    pairs = stored(old.join(new.select("digest", F.col("keep_id").alias("new_id"),
                                       F.col("group_size").alias("new_size")), "digest"), "exact_copies_matched")
    sides = pairs.select("digest", F.explode(F.array("keep_id", "new_id")).alias("doc_id"))
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    # Matched ids grow with the corpus, so the join is planned as a merge at every size.
    # An id may stand for several texts; only the one with this digest counts.
    same = (texts.join(sides.hint("merge"), "doc_id").where(text_digest(F.col("text")) == F.col("digest")).groupBy("digest")
            .agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest"))
    matched = stored(pairs.join(same, "digest", "left_semi"), "exact_copies_confirmed")
    merged = (snapshot.join(matched.select("digest", "new_id", "new_size"), "digest", "left")
              .select("digest", F.greatest("keep_id", "new_id").alias("keep_id"),
                      (F.col("group_size") + F.coalesce("new_size", F.lit(0))).alias("group_size")))
    return merged.unionByName(incoming.join(matched, "digest", "left_anti"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """The group of identical texts of every document.

    The half of the id range with the smaller ids is the snapshot, the rest the
    incoming batch.  Returns ``doc_id``, ``keep_id`` (the largest id with this
    text), ``group_size``, ``kept`` and ``text_sha256``, one row per input row.
    A null text equals an empty one; repeated rows count towards the size and
    share one decision; an id with several texts is judged text by text; rows
    without an id stay only where no row with this text has one; an empty table
    gives no rows.  Other columns are not read.
    """
    ship_package(documents.sparkSession)
    keys = stored(content_keys(documents), "exact_copies_keys")
    middle = keys.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    cut = ((middle["low"] or 0) + (middle["high"] or 0)) // 2
    older = stored(_grouped(keys.where(F.col("doc_id") <= cut)), "exact_copies_snapshot")
    newer = stored(_grouped(keys.where((F.col("doc_id") > cut) | F.col("doc_id").isNull())), "exact_copies_incoming")
    groups = merge_batch(documents, older, newer)
    return (keys.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of identical texts kept, all columns unchanged.

    Of rows with the same id and text, too, one stays: always the same one, whatever their other columns hold.
    """
    shared = stored(exact_copies(documents).where("group_size > 1")
                    .groupBy("doc_id", F.unhex("text_sha256").alias("digest"), "kept").agg(F.count("*").alias("rows"))
                    .where("NOT kept OR rows > 1"), "exact_copies_shared")
    same = lambda some: documents["doc_id"].eqNullSafe(some["doc_id"]) & (text_digest(documents["text"]) == some["digest"])
    single = documents.join(shared, same(shared), "left_anti")
    repeated = shared.where("kept")
    if not repeated.limit(1).count():
        return single
    row = F.struct("*")
    one = (documents.join(repeated, same(repeated), "left_semi").groupBy("doc_id", text_digest(F.col("text")))
           .agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")))
    return single.union(one.select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical texts among all documents, with the one of each group to keep."""
    return exact_copies(read_columns(spark, data_dir, "documents", "doc_id", "text"))


# The same groups stated directly.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
