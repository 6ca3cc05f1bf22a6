"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learnt on a bounded sample turns each unit vector into a code of up
to 64 bits whose Hamming distance follows the angle.  Codes are split into four
substrings, each with an index of its own.  Two codes within distance r agree to
within r // 4 in at least one substring, so probing the near values of each index
finds every code within r.  The codes found are ranked by the cosine of the
original vectors, and r grows until no nearer vector is likely to lie outside.

Vectors and queries meet in tiles of bounded size, each with its own index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns, stored
from drawstats.session import ship_package

SAMPLE_ROWS = 10_000  # vectors that the rotation is learnt from at most
PARTS = 4  # substrings of a code
TILE = 16_384  # vectors, or queries, in one tile
COVERED = 0.99  # share of true neighbours in the sample that the search radius reaches


class Coder:
    """Binary codes of unit vectors."""

    def __init__(self, sample: np.ndarray, rounds: int = 30) -> None:
        bits = min(64, sample.shape[1])
        _, _, axes = np.linalg.svd(sample, full_matrices=False)
        axes = axes[:bits].T
        flat, rng = sample @ axes, np.random.default_rng(1)
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):  # turn the axes until coordinates are as near to +-1 as they get
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat, full_matrices=False)
            turn = (left @ right).T
        self.axes, self.bits = axes @ turn, axes.shape[1]
        self.slack = self._slack(sample)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(self.bits, dtype=np.uint64)
        return ((vectors @ self.axes >= 0) * weights).sum(axis=1, dtype=np.uint64)

    def _slack(self, sample: np.ndarray, queries: int = 300, nearest: int = 5) -> float:
        """How far the distance of true neighbours exceeds what their angle suggests, at most."""
        codes, asked = self.codes(sample), np.arange(min(queries, len(sample)))
        cosine = sample[asked] @ sample.T
        cosine[asked, asked] = -2
        near = np.argsort(-cosine, axis=1)[:, :min(nearest, len(sample) - 1)]
        if not near.size:
            return float(self.bits)
        apart = np.bitwise_count(codes[asked][:, None] ^ codes[near])
        return float(np.quantile(apart - self.expected(np.take_along_axis(cosine, near, 1)), COVERED))

    def expected(self, cosine: np.ndarray) -> np.ndarray:
        return self.bits * np.arccos(np.clip(cosine, -1, 1)) / np.pi

    def radius(self, cosine: float) -> int:
        """Within this distance lie nearly all vectors of at least this cosine."""
        return min(self.bits, int(np.ceil(self.expected(np.float64(cosine)) + max(0.0, self.slack))))


class MultiIndex:
    """Codes indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.codes, self.width = codes, -(-bits // PARTS)
        self.tables = []
        for part in range(PARTS):
            keys = self._part(codes, part)
            order = np.argsort(keys, kind="stable")
            values, starts = np.unique(keys[order], return_index=True)
            self.tables.append((values, np.append(starts, len(order)), order))

    def _part(self, codes: np.ndarray, part: int) -> np.ndarray:
        return (codes >> np.uint64(part * self.width)) & np.uint64((1 << self.width) - 1)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Positions of all codes within a Hamming distance."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, starts, order) in enumerate(self.tables):
            hit = np.flatnonzero(np.bitwise_count(values ^ self._part(code, part)) <= radius // PARTS)
            sizes = starts[hit + 1] - starts[hit]
            ends = np.cumsum(sizes)
            found[order[np.repeat(starts[hit] - ends + sizes, sizes) + np.arange(sizes.sum())]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Original vectors, their norms and unit vectors."""
    original = np.stack(vectors.to_list()).astype(np.float64)
    norms = np.sqrt((original * original).sum(axis=1))
    return original, norms, original / norms[:, None]


def search_tile(coder: Coder, nearest: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            ids = rows["vec_id"].to_numpy()
            vectors, norms, units = _unit(rows["embedding"])
            index, quick = MultiIndex(coder.codes(units), coder.bits), units.astype(np.float32)
            asked, asked_norms, asked_units = _unit(queries["embedding"])
            codes = coder.codes(asked_units)
            for k, query in enumerate(queries["vec_id"].to_numpy()):
                radius, tried = max(1, coder.bits // 8), -1
                while radius > tried:
                    tried = radius
                    near = index.within(codes[k], radius)
                    near = near[ids[near] != query]
                    if len(near) < nearest:
                        radius = min(coder.bits, 2 * radius)
                        continue
                    rough = quick[near] @ asked_units[k].astype(np.float32)
                    least = np.partition(rough, -nearest)[-nearest]
                    radius = max(radius, coder.radius(least))
                if not len(near):
                    continue
                if len(near) > nearest:
                    near = near[rough >= least - 1e-5]
                score = (vectors[near] * asked[k]).sum(axis=1) / (norms[near] * asked_norms[k])
                best = np.lexsort((ids[near], -score))[:nearest]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``nearest`` vectors of each query by cosine, itself left out.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine in double precision; equal scores
    go by the smaller id, and a query with fewer candidates gets them all.
    Vectors take no part if they are null, all zero, hold a null or non-finite
    number, or are not of the most common length.  Repeated rows of one id all
    count.  The search is approximate; it misses about one neighbour in a hundred.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
            F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))

    table = stored(usable(vectors), "nearest_vectors")
    sizes = table.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], empty)
    alike = F.size("embedding") == sizes["size"]
    table, asked = table.where(alike), stored(usable(queries).where(alike), "nearest_queries")
    sample = table.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toPandas()
    coder = Coder(_unit(sample["embedding"])[2])
    tiles, asked_tiles = 1 + table.count() // TILE, 1 + asked.count() // TILE
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    rows = table.withColumn("tile", own(tiles)).withColumn("asked", every(asked_tiles)).groupBy("tile", "asked")
    asked = asked.withColumn("asked", own(asked_tiles)).withColumn("tile", every(tiles)).groupBy("tile", "asked")
    found = rows.cogroup(asked).applyInPandas(search_tile(coder, nearest), "query_id bigint, vec_id bigint, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
