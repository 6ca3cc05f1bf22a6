"""The manifest's digests and proofs equal those of trees built in plain Python."""

from __future__ import annotations

import hashlib

from drawstats.llm.manifest import folded_root, proofs, record_digest, verification

SCHEMA = "doc_id long, source string, text string, path string, size int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for every leaf what stands left and right of its way, run by run."""
    paths, owned, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        for k, leaves in enumerate(owned):
            first = k - k % 3
            for leaf in leaves:
                paths[leaf].append(("".join(level[first:k]), "".join(level[k + 1:first + 3])))
        level = [digest(*level[k:k + 3]) for k in range(0, len(level), 3)]
        owned = [sum(owned[k:k + 3], []) for k in range(0, len(owned), 3)]
    return level[0], paths


def plain_proofs(rows):
    """(doc_id, leaf) to (subroot, root, path) of rows of doc_id, source and leaf."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted(((r[0], r[2]) for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for s in sources]
    trees = [plain_tree([leaf for _, leaf in part]) for part in parts]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    return {(*key, source): (subroot, root, path + top)
            for source, part, (subroot, paths), top in zip(sources, parts, trees, upper) for key, path in zip(part, paths)}


def test_proofs_of_trees_of_many_sizes(spark, table):
    sizes = {"a": 1, "b": 2, "é": 3, "B": 4, "": 9, None: 10, "z": 28, "y": 100}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7919 % 1009, source, digest(str(n)), "kept", n))
            n += 1
    leaves = table(rows, "doc_id long, source string, leaf string, path_name string, size int", partitions=5)
    found = proofs(leaves).collect()
    expected = plain_proofs(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], [tuple(p) for p in r["path"]]) == expected[r["doc_id"], r["leaf"], r["source"]]
        assert r["path_name"] == "kept"


def test_changed_records_are_found(spark, table):
    rows = [(i, "s", f"text {i}", None, i) for i in range(20)] + [(None, None, None, None, None), (5, "s", "text 5", "x", 5)]
    fields = ["doc_id", "source", "text"]
    documents = table(rows, SCHEMA)
    changed = documents.selectExpr("*", "CASE WHEN doc_id % 4 = 0 THEN text || ' ' ELSE text END AS copy")
    out = verification(changed.select("doc_id", "source", record_digest(*fields).alias("leaf"),
                                      record_digest("doc_id", "source", "copy").alias("found"))).collect()
    assert len(out) == 22
    for r in out:
        assert r["verified"] == (r["doc_id"] is None or r["doc_id"] % 4 != 0)
        assert (r["folded_root"] == r["root"]) == r["verified"]
    assert {r["leaf"] for r in out if r["doc_id"] is None} == {digest("---")}
    assert {r["leaf"] for r in out if r["doc_id"] == 7} == {digest("1:7", "1:s", "6:text 7")}


def test_one_record_and_none(spark, table):
    one = proofs(table([(1, "s", "abc")], "doc_id long, source string, leaf string"))
    row = one.select("*", folded_root("leaf").alias("folded")).first()
    assert (row["subroot"], row["root"], row["path"], row["folded"]) == ("abc", "abc", [], "abc")
    assert proofs(table([], "doc_id long, source string, leaf string")).count() == 0
