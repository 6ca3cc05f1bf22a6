"""Token ids come back from the files exactly as the library makes them."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from drawstats.llm import token_files
from drawstats.llm.token_files import file_index, read_token_files, stored_tokens, write_token_files
from drawstats.session import run_folder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = ["", None, " ", "\n\n", "It's  here\r\n", "a" * 5000, "Çà va é \ńx", "ΣΑΣ   mixed\tspace",
       "<|endoftext|> in text<|startoftext|>", "日本語 のテキスト", "#### #", "don't 've 12345 ½", "\x00\x0b\x0c", "İstanbul ﬁ"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected(rows, library, end_id=2):
    start, out = 0, []
    for doc_id, text in sorted(rows):
        ids = library(text) + [end_id]
        out.append((doc_id, start, ids))
        start += len(ids)
    return out


def read_back(spark, folder):
    return sorted((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist())
                  for r in read_token_files(spark, folder).collect())


@pytest.mark.parametrize("file_ids", [1, 500, 1 << 20])
def test_odd_texts_in_files_of_any_size(spark, table, library, file_ids, monkeypatch):
    rows = [(i * 37 % 101 - 50, text) for i, text in enumerate(ODD * 4)]
    folder = run_folder(spark, "test_token_files")
    documents = table([(i, t, "x") for i, t in rows] + [(None, "no place", "x")], "doc_id long, text string, partition string")
    write_token_files(documents, PATH, folder, end_id=2, file_ids=file_ids)
    assert read_back(spark, folder) == expected([(i, t or "") for i, t in rows], library)
    index = file_index(spark, folder).collect()
    assert sum(r["documents"] for r in index) == len(rows)
    assert min(r["start"] for r in index) == 0


def test_documents_longer_than_a_block(library):
    file = token_files.IdFile()
    long = [np.random.default_rng(k).integers(0, 50_000, n).astype("<u4").tobytes()
            for k, n in enumerate((3, 200_000, 65_536, 0, 65_535, 1))]
    for k, ids in enumerate(long):
        file.add(-k, ids)
    data = file.closed(4, 2) + b"\n"
    assert token_files.file_tail(data)[:2] == (4, 2)
    assert [(i, ids) for i, _, ids in token_files.file_documents(data)] == [(-k, ids) for k, ids in enumerate(long)]
    assert len(data) < 0.6 * sum(map(len, long))
    with pytest.raises(ValueError):
        token_files.file_tail(data[:-1])


def test_a_full_memory_of_words_changes_no_ids(library, monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_BYTES", 500)
    with open(PATH, encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read())
    for texts in [[t or "" for t in ODD], ["a \x1e b", "\x1e", "x\x1ey"], ["", "It's"], []]:
        assert [np.frombuffer(ids, "<u4").tolist() for ids in map(encoder.encode, texts)] == [library(t) for t in texts]


def test_the_library_is_asked_once_for_each_part_of_plain_words(library):
    with open(PATH, encoding="utf-8") as source:
        encoder = token_files.WordEncoder(source.read())
    text = "Été, été! (ÉTÉ) it's IT'S\tits-it 7:77\n'tis--'s \x1c\x1f"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library(text)
    assert set(encoder.parts) == {"été", ",", "!", "(", ")", "it", "'s", "its", "-", "7", ":", "'t", "is", "--'", "s", "\x1c\x1f"}
    odd = text + " “it's” <|endoftext|>it ½ it"
    assert np.frombuffer(encoder.encode(odd), "<u4").tolist() == library(odd)
    assert set(encoder.words) == {"“it's”", "<|endoftext|>it", "½"}


def test_no_documents(spark, table):
    folder = run_folder(spark, "test_token_files")
    write_token_files(table([], "doc_id long, text string"), PATH, folder, end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_stored_documents(spark, sf_dir, library):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(tuple(r) for r in stored_tokens(spark, sf_dir).collect())
    assert found == [(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
                     for i, start, ids in expected([(i, t or "") for i, t in rows], library)]
