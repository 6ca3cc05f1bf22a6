"""Hard negatives: rows of other labels that come close to, but stay below, an anchor's own matches.

Scores are inner products of whole numbers, so they are exact and ties are real.
Every vector stores its angles to a few reference directions.  By the triangle
inequality the angle between two vectors lies between the difference and the sum
of their angles to any reference; its cosine, times both lengths, bounds their
score.  Rows are sorted into small blocks of similar angles and one label.  A
block is scored against an anchor only if the interval of scores it can reach
overlaps the window asked for.

Anchors and rows meet in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.llm.common import stored
from drawstats.session import ship_package

REFERENCES = 16  # directions to which angles are stored, taken from the vectors themselves
STEPS = 256  # whole numbers per unit of a component
TILE = 32_768  # rows in one tile
ANCHORS = 8_192  # anchors in one tile
BLOCK = 128  # rows that are skipped or scored together
LONGEST = 2.0 ** 22  # of shorter vectors, in whole numbers, floats hold every score and its percentages exactly

_ROW = "vec_id bigint, label int, parts array<bigint>, norm double, angles array<double>"


def angles_to(references: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of vectors and their angles to the reference directions; a zero vector counts as orthogonal."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    units = references / np.maximum(np.sqrt((references * references).sum(axis=1)), 1e-300)[:, None]
    cosines = vectors @ units.T / np.where(norms == 0, 1, norms)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def score_bounds(anchor_norms: np.ndarray, anchor_angles: np.ndarray, norms: np.ndarray,
                 angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a block, rounded outwards."""
    low, high = angles.min(axis=0), angles.max(axis=0)
    nearest = np.maximum(0, np.maximum(anchor_angles - high, low - anchor_angles)).max(axis=1)
    farthest = np.minimum(np.pi, np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1))
    most, least = np.cos(nearest) + 1e-6, np.cos(farthest) - 1e-6
    shortest, longest = norms.min() * anchor_norms, norms.max() * anchor_norms
    return (np.ceil(np.minimum(least * shortest, least * longest)) - 1,
            np.floor(np.maximum(most * shortest, most * longest)) + 1)


class Best:
    """The ``keep`` highest scores of every slot, equal scores by the smaller id."""

    def __init__(self, slots: int, keep: int) -> None:
        self.keep, self.least = keep, np.full(slots, -np.inf)
        self.slots, self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(x) for x in
                              ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept = rank < self.keep
        self.slots, self.scores, self.ids = slots[kept], scores[order][kept], ids[order][kept]
        full = rank[kept] == self.keep - 1
        self.least[self.slots[full]] = self.scores[full]


def _blocks(labels: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of rows of one label with similar lengths and angles, few at a time."""
    lengths = np.round(2 * np.log2(np.maximum(norms, 1)))
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), lengths, labels))
    for rows in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        for start in range(0, len(rows), BLOCK):
            yield rows[start:start + BLOCK]


def _columns(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    return (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["parts"].to_list()).astype(np.float64),
            rows["norm"].to_numpy(), np.stack(rows["angles"].to_list()))


def search_tile(keep: int, same_label: bool):
    """Best rows of a tile for every window of the anchors; ``slot`` says which of an anchor's windows it was."""
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or anchors.empty:
            return pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})
        ids, labels, parts, norms, angles = _columns(rows)
        own, own_labels, own_parts, own_norms, own_angles = _columns(anchors)
        sizes = anchors["lows"].map(len).to_numpy()
        lows, highs = (np.concatenate(anchors[c].to_list()).astype(np.float64) for c in ("lows", "highs"))
        owner, firsts = np.repeat(np.arange(len(own)), sizes), np.cumsum(sizes) - sizes
        best = Best(len(owner), keep)
        for block in _blocks(labels, norms, angles):
            fitting = (own_labels == labels[block[0]]) == same_label
            least, most = score_bounds(own_norms, own_angles, norms[block], angles[block])
            floor = np.maximum(lows, best.least)
            asked = np.flatnonzero(fitting[owner] & (most[owner] >= floor) & (least[owner] <= highs))
            if not len(asked):
                continue
            needed, place = np.unique(owner[asked], return_inverse=True)
            scores = (own_parts[needed] @ parts[block].T)[place]
            slot, row = np.nonzero((scores >= floor[asked, None]) & (scores <= highs[asked, None])
                                   & (ids[block] != own[needed][place][:, None]))
            if len(slot):
                best.add(asked[slot], scores[slot, row], ids[block][row])
        return pd.DataFrame({"anchor_id": own[owner[best.slots]], "slot": best.slots - firsts[owner[best.slots]],
                             "vec_id": best.ids, "score": best.scores.astype(np.int64)})
    return search


def _best_in_windows(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """For every anchor and window (``lows``, ``highs``), the best rows with scores inside: ``slot``, ``rank``, ``vec_id``, ``score``."""
    tiles, asked_tiles = 1 + rows.count() // TILE, 1 + anchors.count() // ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    met = rows.withColumn("tile", own(tiles)).withColumn("asked", every(asked_tiles)).groupBy("tile", "asked")
    asking = anchors.withColumn("asked", own(asked_tiles)).withColumn("tile", every(tiles)).groupBy("tile", "asked")
    found = met.cogroup(asking).applyInPandas(search_tile(keep, same_label),
                                              "anchor_id bigint, slot int, vec_id bigint, score bigint")
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= keep)


def _with_angles(references: np.ndarray):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                norms, angles = angles_to(references, np.stack(batch["parts"].to_list()).astype(np.float64))
                yield batch.assign(norm=norms, angles=list(angles))
    return add


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that meet ``anchor``.

    Components are rounded down to 1/256.  An anchor's positives are its best
    other rows of the same label.  For each, the best rows of other labels that
    score between ``low_percent`` and ``high_percent`` of the positive's score are
    returned: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Equal scores go by the smaller id.

    Rows take no part if id, label or vector is null, if a component is null or not
    finite, if the vector has not the most common number of components, or if it is
    longer than 16,384.  Of several rows with one id the smallest counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LONGEST / STEPS) & ~F.isnan(x)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    rows = stored(usable.select("vec_id", F.struct(F.col("label").cast("int").alias("label"), whole.alias("parts")).alias("row"))
                  .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "negatives_parts")
    common = rows.groupBy(F.size("parts").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    rows = rows.where(F.size("parts") == common["size"])
    chosen = rows.orderBy(F.xxhash64("vec_id")).limit(REFERENCES).select("parts").collect()
    references = np.array([r["parts"] for r in chosen], np.float64)
    rows = stored(rows.mapInPandas(_with_angles(references), _ROW).where(F.col("norm") < LONGEST), "negatives_rows")
    anchors = rows.where(anchor)
    anywhere = anchors.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    matches = stored(_best_in_windows(rows, anywhere, positives, True), "negatives_positives")
    # Whole scores between the two shares of a positive's score.
    match = F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(match)).alias("matches"))
    share = lambda percent: F.transform("matches", lambda m: m["positive_score"] * percent / 100.0)
    asking = stored(anchors.join(windows.select(
        "vec_id", F.transform(share(low_percent), lambda s: F.ceil(s).cast("double")).alias("lows"),
        F.transform(share(high_percent), lambda s: F.floor(s).cast("double")).alias("highs")), "vec_id"), "negatives_anchors")
    found = _best_in_windows(rows, asking, negatives, False)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        matches.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score")), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
