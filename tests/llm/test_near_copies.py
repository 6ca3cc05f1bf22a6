"""Groups of near copies equal those of comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np

from drawstats.llm.near_copies import GROUPS, CountTree, document_near_copies, may_link, near_copies
from drawstats.llm.shingles import shingle_sets


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Sizes and components by comparing all pairs that share a shingle."""
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    parent = {i: i for i in range(len(sets))}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, (_, own) in enumerate(sets):
        for j in {j for s in own for j in where.get(s, ())}:
            other = sets[j][1]
            if 100 * len(own & other) >= 75 * len(own | other):
                parent[root(i)] = root(j)
        for s in own:
            where.setdefault(s, []).append(i)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(own), least[root(i)]) for i, (doc_id, own) in enumerate(sets))


def test_stored_documents(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_near_copies(spark, sf_dir).collect())) == brute_force(map(tuple, rows))


def test_chains_and_odd_rows(spark, table):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=120)
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one"), (905, "a b c d"), (906, "A B c D"),
            (907, "a b c d e"), (907, "a b c d e"), (908, "x y"), (909, "x y")]
    for i in range(80):  # every text differs a little more from the first one
        base = base[:]
        base[rng.randrange(len(base))] = rng.choice(words)
        rows.append((i, " ".join(base)))
    rows += [(200 + i, " ".join(rng.choices(words, k=60) + ["common"] * 30)) for i in range(40)]
    found = near_copies(table([(d, t, "k") for d, t in rows], "doc_id long, text string, key string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table(spark, table):
    assert near_copies(table([], "doc_id long, text string")).collect() == []


def test_shingle_sets_match_the_plain_definition():
    texts = ["", "a", "A b", "a b c d e f", "x " * 50, "É é Z z\x0b1", "a  b\tc\nd\re f", "ab c d e f", "a bc d e f"]
    hashed = shingle_sets(texts)
    assert [len(h) for h in hashed] == [len(shingles(t)) for t in texts]
    for i, one in enumerate(texts):
        for j, other in enumerate(texts):
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(shingles(one) & shingles(other))


def test_tree_keeps_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (300, GROUPS))
    points[150:] = points[:150] + rng.poisson(0.3, (150, GROUPS))
    sizes = points.sum(axis=1)
    found = {tuple(sorted(p)) for p in CountTree(points, sizes, np.zeros(300)).pairs().tolist()}
    expected = {(i, j) for i in range(300) for j in range(i + 1, 300)
                if may_link(np.minimum(points[i], points[j]).sum(), sizes[i], sizes[j])}
    assert found == expected and len(expected) >= 150
