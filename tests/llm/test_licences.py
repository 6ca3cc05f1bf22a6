"""Notices are told apart by their exact wording, and other lines are left alone."""

from __future__ import annotations

import pytest

from drawstats.llm import licences
from drawstats.llm.licence_texts import LICENCE_TEXTS
from drawstats.llm.licences import KNOWN, WORDINGS, best_wording, document_licences, licence_notices, notices, savings, words


@pytest.mark.parametrize("licence, wording", WORDINGS)
def test_usual_wordings(licence, wording):
    assert best_wording(wording)[:2] == (licence, 1.0)
    assert best_wording(f"Some words before. {wording}")[0] == licence


@pytest.mark.parametrize("line, licence, differences", [
    ("This program is licensed under the GNU General Public License, version 3.", "GPL-3.0", "-work +program"),
    ("this work is licensed under the gnu general public license version 2", "GPL-2.0", ""),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0", ""),
    ("associated documentation files (the \"Software\"), to deal in the Software", "MIT", ""),
])
def test_variants(line, licence, differences):
    found = best_wording(line)
    assert (found[0], found[3]) == (licence, differences)


@pytest.mark.parametrize("line", ["A driving licence is needed.", "Licensed under the Foo License, Version 7.1.",
                                  "The public domain is large and all of it is free.", "license", ""])
def test_other_lines(line):
    assert best_wording(line) is None


@pytest.mark.parametrize("text, licences", [
    ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Dual-licensed under the MIT License and the Apache License, Version 2.0, as you like.", ["MIT", "Apache-2.0"]),
    ("All rights reserved. " * 3, ["all-rights-reserved"] * 3),
])
def test_several_notices_in_a_line(text, licences):
    assert [n.licence for n in notices(text)] == licences


def test_changed_notices_in_texts_without_line_breaks():
    text = ("In this town 12 works were shown under the old roof. " * 40
            + "This program is licensed under the GNU General Public License, version 3. "
            + "After this, 7 more licensed works of the town were shown. " * 40
            + "Redistribution and use in source and binary forms, with or without any modification, are permitted provided "
              "that these conditions are met: this is all, says version 9 of this text.")
    assert [(n.licence, n.differences) for n in notices(text)] == [
        ("GPL-3.0", "-work +program"), ("BSD-3-Clause", "-the -following +any +these")]


HEADER = """{mark} This program is free software; you can redistribute it and/or modify
{mark} it under the terms of the GNU {name} Public License as published by
{mark} the Free Software Foundation; either version {version} of the License, or
{mark} (at your option) any later version.
"""


@pytest.mark.parametrize("mark", ["", " *", "#", "--", "//"])
@pytest.mark.parametrize("name, version, licence", [
    ("General", "2", "GPL-2.0-or-later"), ("General", "3", "GPL-3.0-or-later"), ("Lesser General", "2.1", "LGPL-2.1-or-later"),
    ("Lesser General", "3", "LGPL-3.0-or-later"), ("Affero General", "3", "AGPL-3.0-or-later")])
def test_wrapped_headers(mark, name, version, licence):
    found = notices("A first line.\n" + HEADER.format(mark=mark, name=name, version=version) + "\nfrom here on, code")
    assert [(n.licence, n.likeness, n.differences) for n in found] == [(licence, 1.0, "")]


@pytest.mark.parametrize("text", [
    "it under the terms of the GNU General Public License as published by", HEADER.format(mark="#", name="General", version="1"),
    "Licensed under the Apache License, Version 1.1 (the \"License\");\nyou may not use this file except in compliance with the License."])
def test_parts_that_name_no_known_version(text):
    assert notices(text) == []


@pytest.mark.parametrize("licence, text", LICENCE_TEXTS)
@pytest.mark.parametrize("layout", [str, str.lower, lambda text: " * " + text.replace("\n", "\n * "), lambda text: " ".join(text.split())])
def test_full_texts(licence, text, layout):
    found = notices(f"A first line.\n\n{layout(text)}\n\nfrom here on, code")
    assert [(n.licence, n.likeness, n.differences) for n in found] == [(licence, 1.0, "")]


def test_neighbouring_and_changed_full_texts():
    text = "\n\n".join(text for _, text in LICENCE_TEXTS).replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS")
    found = notices(text)
    assert [n.licence for n in found] == [licence for licence, _ in LICENCE_TEXTS]
    assert {n.differences for n in found if n.licence.startswith("BSD")} == {"-copyright -holders +regents"}


def test_savings_rank_the_wordings(monkeypatch):
    for k, (licence, text) in enumerate(KNOWN):
        saved = savings(" ".join(words(text)))
        assert saved[k] >= max(saved) - licences.CLOSE, licence
    line = "This program is licensed under the GNU Lesser General Public License, version 3."
    assert [n.licence for n in notices(line)] == ["LGPL-3.0"]
    # With the savings of the plain and the lesser licence swapped, the other wording is the one confirmed.
    names = [licence for licence, _ in KNOWN]
    plain, lesser = names.index("GPL-3.0"), names.index("LGPL-3.0")

    def swapped(block):
        saved = list(savings(block))
        saved[plain], saved[lesser] = saved[lesser] + 2 * licences.CLOSE, saved[plain]
        return tuple(saved)
    monkeypatch.setattr(licences, "savings", swapped)
    assert [(n.licence, n.differences) for n in notices(line)] == [("GPL-3.0", "-work +program +lesser")]


def test_odd_rows(spark, table):
    rows = [(1, None, "a"), (2, "", "b"), (3, f"x\n{WORDINGS[0][1]}\r\n\nAll rights reserved.", "c"), (4, "x" * 200_000, "d"),
            (5, WORDINGS[0][1], "e"), (5, WORDINGS[0][1], "e")]
    found = licence_notices(table(rows, "doc_id long, text string, line string")).collect()
    assert sorted((r["doc_id"], r["line_no"], r["licence"]) for r in found) == [
        (3, 1, "MIT"), (3, 3, "all-rights-reserved"), (5, 0, "MIT"), (5, 0, "MIT")]
    assert licence_notices(table([], "doc_id long, text string")).collect() == []


def test_stored_documents(spark, sf_dir):
    texts = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect())
    plain = {(d, n, licence) for d, text in texts.items() for n, line in enumerate((text or "").split("\n"))
             for licence, wording in WORDINGS if line == wording}
    found = {(r["doc_id"], r["line_no"], r["licence"]) for r in document_licences(spark, sf_dir).collect()}
    assert plain <= found and len(plain) > 10
