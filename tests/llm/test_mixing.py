"""Mixed words come near the targets, copies are whole, and reruns agree."""

from __future__ import annotations

import random
from collections import defaultdict

from drawstats.llm.mixing import mix, mixed_documents, source_targets, source_mix

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while free and left > 1e-9:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target


def documents(table, seed=1):
    rng = random.Random(seed)
    rows = [(i, " ".join("w" * rng.randint(1, 80)), rng.choice(["a", "a", "a", "b", "c", "d", None]), "x") for i in range(6000)]
    rows += [(9001, None, "a", ""), (9002, "", None, ""), (9003, " \n", "empty", ""), (9004, "one two", "tiny", "")]
    return table(rows, SCHEMA)


def test_targets_and_words(spark, table):
    mixed = mix(documents(table)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r["doc_id"]: r["source"] for r in documents(table).collect()}
    for r in mixed:
        name = source[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
        assert r["taken"] in {r["size"] * k for k in range(4)}
    assert len(mixed) == 6004
    expected = plain_targets(dict(sizes))
    for name in sizes:
        assert abs(target[name] - expected[name]) < 1e-6 * max(1, expected[name])
        assert abs(taken[name] - target[name]) <= max(80, 0.01 * target[name]), name


def test_reruns_agree(spark, table):
    once = sorted(map(tuple, mix(documents(table)).collect()))
    assert once == sorted(map(tuple, mix(documents(table).repartition(7)).collect()))


def test_repeated_documents(spark, table):
    docs = documents(table)
    copies = {r["doc_id"]: r["copies"] for r in mix(docs).collect()}
    counts = defaultdict(int)
    result = mixed_documents(docs)
    for r in result.collect():
        counts[r["doc_id"]] += 1
    assert result.columns == docs.columns
    assert counts == {d: n for d, n in copies.items() if n}


def test_rows_without_id_and_clashing_columns(spark, table):
    docs = table([(None, "a b", "s", 1, 2), (3, "c d", "s", 1, 2)], "doc_id long, text string, source string, mix_copies int, mix_copy int")
    result = mixed_documents(docs)
    assert result.columns == docs.columns
    assert {tuple(r) for r in result.collect()} == {tuple(r) for r in docs.collect()}


def test_small_tables(spark, table):
    assert mix(table([], SCHEMA)).collect() == []
    (row,) = mix(table([(1, "a b", None, "")], SCHEMA)).collect()
    assert (row["target"], row["taken"]) == (2.0, 2)
    sizes = spark.createDataFrame([("a", 0)], "source string, size long")
    assert [tuple(r) for r in source_targets(sizes).collect()] == [("a", 0, 0.0)]


def test_stored_documents_meet_their_targets(spark, sf_dir):
    """Each source misses its target by 2 percent or its median document at most, and reruns agree."""
    mixed = source_mix(spark, sf_dir)
    rows = mixed.collect()
    sources = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source").collect())
    by_source = {}
    for r in rows:
        by_source.setdefault(sources[r["doc_id"]], []).append(r)
    for docs in by_source.values():
        median, target = sorted(r["size"] for r in docs)[len(docs) // 2], docs[0]["target"]
        assert abs(sum(r["taken"] for r in docs) - target) <= max(0.02 * target, median)
        assert all(r["taken"] <= 3 * r["size"] for r in docs)
    assert sorted(source_mix(spark, sf_dir).collect()) == sorted(rows)
