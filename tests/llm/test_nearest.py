"""Search finds what comparing everything finds, but for a few misses."""

from __future__ import annotations

import numpy as np

from drawstats.llm.nearest import Coder, MultiIndex, embedding_neighbours, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(rows, wanted, nearest=5):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    out = {}
    for q in wanted:
        cosine = {i: float(v @ vectors[q] / np.linalg.norm(v) / np.linalg.norm(vectors[q])) for i, v in vectors.items() if i != q}
        out[q] = sorted(cosine.items(), key=lambda x: (-round(x[1], 12), x[0]))[:nearest]
    return out


def recall(found, expected):
    hits = total = 0
    for q, near in expected.items():
        hits += len({i for i, _ in near} & found.get(q, {}).keys())
        total += len(near)
    return hits / total


def by_query(rows):
    out = {}
    for r in rows:
        out.setdefault(r["query_id"], {})[r["vec_id"]] = (r["rank"], r["score"])
    return out


def test_stored_embeddings(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = exact(rows, [i for i, _ in rows if i % 50 == 0])
    found = by_query(embedding_neighbours(spark, sf_dir).collect())
    assert recall(found, expected) >= 0.95
    for q, near in expected.items():
        assert sorted(r for r, _ in found[q].values()) == [1, 2, 3, 4, 5]
        for i, score in near:
            if i in found[q]:
                assert abs(found[q][i][1] - score) < 1e-12


def test_recall_over_many_clustered_vectors(spark, table):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 32))
    data = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    vectors = table([(i, v, "x") for i, v in rows], SCHEMA)
    found = by_query(nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect())
    assert recall(found, exact(rows, range(0, 3000, 50))) >= 0.95


def test_few_vectors_find_all_others(spark, table):
    rng = np.random.default_rng(5)
    vectors = table([(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(6, 16)))], SCHEMA)
    found = by_query(nearest_vectors(vectors, vectors).collect())
    assert {q: set(near) for q, near in found.items()} == {q: set(range(6)) - {q} for q in range(6)}


def test_ties_and_unusable_vectors(spark, table):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(10)] + [(20, None), (21, [0.0] * 3), (22, [1.0, None, 1.0]),
            (23, [float("nan"), 1.0, 1.0]), (24, [float("inf"), 1.0, 1.0]), (25, [1.0]), (26, [])]
    vectors = table([(i, v, None) for i, v in rows], SCHEMA)
    found = nearest_vectors(vectors, vectors.where("vec_id IN (0, 7, 20, 21, 25)")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, i) for i in range(1, 6)] + [(7, i) for i in range(5)]
    assert nearest_vectors(table([], SCHEMA), table([], SCHEMA)).collect() == []
    few = table([(1, [1.0, 0.0], None), (2, [0.5, 0.5], None)], SCHEMA)
    assert [tuple(r)[:3] for r in nearest_vectors(few, few.where("vec_id = 1")).collect()] == [(1, 1, 2)]


def test_probing_finds_every_code_within_a_radius():
    rng = np.random.default_rng(9)
    coder = Coder(rng.normal(size=(500, 64)))
    codes = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    codes[:50] = codes[0] ^ (np.uint64(1) << np.arange(50, dtype=np.uint64))
    index = MultiIndex(codes, coder.bits)
    for radius in (0, 3, 9, 24, 40):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius)
        assert index.within(codes[0], radius).tolist() == expected.tolist()
