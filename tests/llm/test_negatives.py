"""Hard negatives equal those found by scoring everything."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawstats.llm import negatives
from drawstats.llm.negatives import angles_to, hard_negatives, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, norm string, slot int"


def plain(rows, chosen, positives=5, kept=3):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for anchor in filter(chosen, whole):
        label, own = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i, l) for i, (l, v) in whole.items() if i != anchor)
        for score, match, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:kept]
            out += [(anchor, match, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(out)


def clustered(n, labels=4, dims=12):
    """Made-up vectors around a few centres, with many equal ones and lengths from 0.2 to 3."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, dims))
    vectors = (centres[rng.integers(0, 9, n)] + rng.normal(scale=0.3, size=(n, dims))).round(1)
    vectors *= rng.choice([0.2, 1, 3], n)[:, None]
    vectors[::50] = vectors[0]
    return [(i, np.float32(v).astype(float).tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, rng.integers(0, labels, n)))]


@pytest.mark.parametrize("tile", [200, 32_768])
def test_equal_to_scoring_everything(spark, table, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "ANCHORS", tile // 5)
    rows = clustered(1000)
    found = hard_negatives(table([(*r, "x", 0) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_spare_most_scores():
    rows = clustered(4000)
    parts = np.floor(256 * np.array([v for _, v, _ in rows]))
    norms, angles = angles_to(parts[1:17], parts)
    fifth = np.sort(parts[:100] @ parts.T, axis=1)[:, -5]
    scored = 0
    for block in negatives._blocks(np.zeros(len(rows)), norms, angles):
        least, most = score_bounds(norms[:100], angles[:100], norms[block], angles[block])
        exact = parts[:100] @ parts[block].T
        assert (exact >= least[:, None]).all() and (exact <= most[:, None]).all()
        scored += (most >= fifth).sum() * len(block)
    assert scored < 0.4 * 100 * len(rows)


def test_odd_rows(spark, table):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.8, 0.0], 2), (3, [0.0, 0.0], 2), (4, [0.8, 0.0], 3)]
    odd = [(10, None, 1), (11, [1.0, None], 1), (12, [nan, 1.0], 2), (13, [inf, 1.0], 2), (14, [1.0, 1.0], None),
           (15, [1.0], 1), (16, [], 1), (None, [1.0, 0.0], 2), (17, [1e30, 0.0], 2)]
    found = hard_negatives(table([(*r, "x", 0) for r in rows + odd + rows], SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i == 0)
    assert [r["negative_id"] for r in found.orderBy("rank").collect()] == [2, 4]
    for few in ([], odd, rows[:1]):
        assert hard_negatives(table([(*r, "x", 0) for r in few], SCHEMA), F.col("vec_id") == 0).count() == 0
