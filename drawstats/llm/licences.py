"""Licence notices found by conditional compression.

Texts are read as runs of words, so a notice is found whole however its lines
are wrapped and whatever comment marks they begin with.  Stretches that share
neighbouring words with known wordings are candidate blocks.  Each block is
compressed on its own and again with every known wording as a raw Zstandard
dictionary: the wording that saves most bytes comes first.  In that order wordings
are compared with the text word by word, which confirms or rejects them and shows
exactly what differs.  Where savings are too close to tell two wordings apart, the
one with fewer differences wins.
"""

from __future__ import annotations

import difflib
import functools
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns
from drawstats.llm.licence_texts import LICENCE_TEXTS
from drawstats.session import ship_package

# Usual wordings of licence notices, by SPDX identifier where there is one.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                "published by the Free Software Foundation."),
    *((f"{short}-{version}{'' if '.' in version else '.0'}-or-later",
       f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free "
       f"Software Foundation, either version {version} of the License, or (at your option) any later version.")
      for short, name, version in [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
                                   ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
                                   ("AGPL", "Affero General", "3")]),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]

# A notice has one of these words.
HINT = r"(?i)licen[cs]|rights\W+reserved|permission\W+(?:is\W+hereby|to\W+use)|public\W+domain|redistribut"
_HINT, _WORD = re.compile(HINT), re.compile(r"\w(?:[\w.+-]*\w)?")
LIKE = 0.8  # share of equal words that confirms a wording
SEED = 8  # equal words in a row from which a full text is compared
CLAUSE = 12  # words in a row that are a clause of their own: a full text with one more or less is another licence
BLOCK = 400  # most words of a block that are compressed together
APART = 3  # words between two shared pairs of one block
CLOSE = 8  # bytes by which savings must differ to tell two wordings apart
FOUND = ["doc_id", "line_no", "licence", "likeness", "bytes_saved", "differences", "notice"]


class Notice(NamedTuple):
    """A licence notice and where it stands in the text."""

    licence: str
    likeness: float
    bytes_saved: int
    differences: str
    start: int
    end: int


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


KNOWN = WORDINGS + LICENCE_TEXTS


@functools.cache
def _wordings() -> tuple[list[list[str]], dict[tuple[str, str], list[tuple[int, int]]]]:
    """The words of every wording, and where each pair of neighbouring words stands in them."""
    split, pairs = [words(text) for _, text in KNOWN], defaultdict(list)
    for k, wording in enumerate(split):
        for i, pair in enumerate(zip(wording, wording[1:])):
            pairs[pair].append((k, i))
    return split, dict(pairs)


@functools.cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    """A plain compressor, and one for each wording that knows it."""
    def with_known(wording: list[str]) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(" ".join(wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=19)
        return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)
    return zstandard.ZstdCompressor(level=19, write_content_size=False), [with_known(w) for w in _wordings()[0]]


@functools.lru_cache(maxsize=2_000)
def savings(block: str) -> tuple[int, ...]:
    """Bytes that each known wording saves when a block of words is compressed."""
    plain, known = _compressors()
    data = block.encode()
    alone = len(plain.compress(data))
    return tuple(alone - len(compressor.compress(data)) for compressor in known)


def _best_run(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The neighbouring matches with most equal words less the words between them; a stray word far off is left out."""
    best, run, top, score = [], [], 0, 0
    for a, b, size in matches:
        between = max(a - run[-1][0] - run[-1][2], b - run[-1][1] - run[-1][2]) if run else 0
        if score < between:
            run, score, between = [], 0, 0
        run, score = [*run, (a, b, size)], score - between + size
        if score >= top:
            best, top = run, score
    return best


def _has_number(some: list[str]) -> bool:
    return any(c.isdigit() for word in some for c in word)


def _compare(wording: list[str], own: list[str], lines: list[int], low: int, high: int) -> tuple[float, int, int, int, str] | None:
    """Share of equal words, score, first and last word and differences of the notice in ``own[low:high]``.

    Either the whole wording stands there, or whole lines are part of the wording.
    """
    matcher = difflib.SequenceMatcher(None, wording, own[low:high], autojunk=False)
    run = _best_run([(a, b + low, size) for a, b, size in matcher.get_matching_blocks() if size])
    if not run:
        return None
    (a, b, _), (last_a, last_b, last) = run[0], run[-1]
    enda, endb = last_a + last, last_b + last
    # Another number in the run, or next to it, makes it another licence's.
    missing, added = wording[a:enda], own[b:endb]
    if (_has_number([w for w in missing if w not in added]) and _has_number([w for w in added if w not in missing])
            or a and b and _has_number([wording[a - 1]]) and _has_number([own[b - 1]])
            or enda < len(wording) and endb < len(own) and _has_number([wording[enda]]) and _has_number([own[endb]])):
        return None

    def judged(run: list[tuple[int, int, int]], part: range, used: range, least: int) -> tuple[float, int, int, int, str] | None:
        equal = sum(size for *_, size in run)
        missing = [wording[i] for i in part if not any(a <= i < a + size for a, _, size in run)]
        added = [own[i] for i in used if not any(b <= i < b + size for _, b, size in run)]
        share = equal / max(len(used), least)
        if _has_number(missing + added) or share < LIKE or equal < min(3, len(wording)):
            return None
        return share, equal - len(missing) - len(added), used[0], used[-1], " ".join([f"-{w}" for w in missing] + [f"+{w}" for w in added])

    whole = judged(run, range(len(wording)), range(b, endb), len(wording))
    if whole:
        return whole
    # Parts are judged by whole lines; a first or last line with other words in it may be left out.
    firsts = {bisect_left(lines, lines[b]), bisect_right(lines, lines[b])}
    lasts = {bisect_right(lines, lines[endb - 1]), bisect_left(lines, lines[endb - 1])}
    found = []
    for first in firsts:
        for end in lasts:
            cut = [(x + max(0, first - y), max(y, first), min(y + size, end) - max(y, first)) for x, y, size in run]
            cut = [match for match in cut if match[2] > 0]
            if cut and end - first < len(wording):
                part = range(cut[0][0], cut[-1][0] + cut[-1][2])
                found.append(judged(cut, part, range(cut[0][1], cut[-1][1] + cut[-1][2]), end - first))
    return max(filter(None, found), key=lambda f: (f[1], f[0]), default=None)


def _compare_text(wording: list[str], own: list[str], low: int, high: int) -> tuple[float, int, int, int, str] | None:
    """The same for a full licence text, which must stand there whole, with no clause more or less."""
    matcher = difflib.SequenceMatcher(None, wording, own[low:high], autojunk=False)
    run = _best_run([(a, b + low, size) for a, b, size in matcher.get_matching_blocks() if size])
    if not run:
        return None
    first, end = run[0][1], run[-1][1] + run[-1][2]
    missing, added, at, place = [], [], 0, first
    for a, b, size in [*run, (len(wording), end, 0)]:
        if max(a - at, b - place) >= CLAUSE:
            return None
        missing, added, at, place = missing + wording[at:a], added + own[place:b], a + size, b + size
    equal = len(wording) - len(missing)
    share = equal / max(len(wording), end - first)
    if share < LIKE:
        return None
    return share, equal - len(missing) - len(added), first, end - 1, " ".join([f"-{w}" for w in missing] + [f"+{w}" for w in added])


def _blocks(shared: list[int], own: list[str]) -> dict[int, tuple[int, ...]]:
    """For every place where a shared pair of words begins, the savings of the block around it."""
    found, block = {}, []
    for j in [*shared, None]:
        if block and (j is None or j - block[-1] > APART + 1 or j - block[0] >= BLOCK):
            found.update(dict.fromkeys(block, savings(" ".join(own[block[0]:block[-1] + 2]))))
            block = []
        block.append(j)
    return found


def notices(text: str, hinted: bool = True) -> list[Notice]:
    """The licence notices of a text in their order, none of which overlap.

    Differences list missing words as ``-word`` and changed or added ones inside
    the notice as ``+word``.  A notice whose numbers differ is another licence's,
    and one that fits several licences equally well names none of them.
    With ``hinted``, only notices with a word of ``HINT`` count.
    """
    split, pairs = _wordings()
    places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    own = [text[start:end].lower() for start, end in places]
    breaks = [m.start() for m in re.finditer("\n", text)]
    lines = [bisect_left(breaks, start) for start, _ in places]
    near = range(len(own))
    if hinted:  # as far from a hint as a notice can reach
        reach, starts = 2 * max(map(len, split)), [start for start, _ in places]
        near, done = [], 0
        for hint in _HINT.finditer(text):
            at = bisect_right(starts, hint.start())
            near.extend(range(max(done, at - reach), min(len(own), at + reach)))
            done = max(done, min(len(own), at + reach))
    # Runs of equal words by wording and by how far the text is ahead of it.
    runs, growing, shared = [], {}, [j for j in near if j + 1 < len(own) and (own[j], own[j + 1]) in pairs]
    for j in shared:
        for k, i in pairs[own[j], own[j + 1]]:
            start, end = growing.get((k, j - i), (j, j))
            growing[k, j - i] = (start, j + 1) if end == j else (j, j + 1)
            runs.append((growing[k, j - i][1] - growing[k, j - i][0], k, j - i, j))
    saved = _blocks(shared, own)
    kept, unclear, seen = [], set(), defaultdict(set)
    for size, k, ahead, j in sorted(runs, key=lambda run: (-saved[run[3]][run[1]], -run[0], run[1:])):
        full = k >= len(WORDINGS)
        saves = saved[j][k]
        if saves <= 0 or ahead in seen[k] or full and size + 1 < SEED:
            continue
        at = bisect_right(kept, places[j][0], key=lambda other: other[0].end)
        if at < len(kept) and kept[at][0].start <= places[j][0] and kept[at][0].bytes_saved > saves + CLOSE:
            continue  # another wording that saves clearly more stands here
        seen[k].add(ahead)
        slack = 1 + len(split[k]) // 4
        low, high = max(0, ahead - slack), max(0, ahead + len(split[k]) + slack)
        compared = _compare_text(split[k], own, low, high) if full else _compare(split[k], own, lines, low, high)
        if not compared:
            continue
        share, score, first, last, differences = compared
        start, end = places[first][0], places[last][1]
        if hinted and not _HINT.search(text, start, end):
            continue
        new = Notice(KNOWN[k][0], share, saves, differences, start, end), score, share
        at = bisect_right(kept, start, key=lambda other: other[0].end)
        over = bisect_left(kept, end, lo=at, key=lambda other: other[0].start)
        if at == over:
            kept.insert(at, new)
        elif over == at + 1 and kept[at][0].bytes_saved <= saves + CLOSE:
            if kept[at][1:] < new[1:]:
                kept[at] = new
            elif kept[at][1:] == new[1:] and kept[at][0].licence != new[0].licence:
                unclear.add(kept[at][0])
    return [notice for notice, *_ in kept if notice not in unclear]


def best_wording(line: str) -> tuple[str, float, int, str] | None:
    """Licence, share of equal words, bytes saved and wording differences of a line, if it is a notice."""
    found = notices(line, hinted=False)
    return max(found, key=lambda n: (n.end - n.start, n.likeness))[:4] if found else None


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        rows = [(doc_id, text.count("\n", 0, n.start), *n[:4], text[n.start:n.end])
                for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()) for n in notices(text)]
        if rows:
            types = [ids.type, pa.int32(), pa.string(), pa.float64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=FOUND)


def licence_notices(documents: DataFrame) -> DataFrame:
    """Every licence notice in the texts.

    Returns ``doc_id``, ``line_no`` (from 0, where the notice begins), ``licence``,
    ``likeness`` (share of equal words), ``bytes_saved``, ``differences`` from the
    usual wording and the ``notice`` itself; documents without a notice, null and
    empty texts give no rows, repeated rows repeat theirs.
    """
    ship_package(documents.sparkSession)
    return documents.where(F.col("text").rlike(HINT)).select("doc_id", "text").mapInArrow(
        _judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, line_no int, licence string, "
                "likeness double, bytes_saved int, differences string, notice string")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_columns(spark, data_dir, "documents", "doc_id", "text"))
