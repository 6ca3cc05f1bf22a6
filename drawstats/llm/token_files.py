"""Token ids in binary files: blocks of ids split into byte planes, each compressed by itself.

The bytes of a 32-bit id differ in kind: the upper two are nearly always zero, the
lowest is nearly random.  Stored plane by plane, each kind compresses as well as
it can.  A file holds whole documents:

* ``MAGIC``, then the planes of every block of ``BLOCK_IDS`` ids, lowest byte first
* three lists of 64-bit integers, in planes too: the size in bytes of every
  plane (the block index), the id of every document and its number of token ids
* ``TAIL``: the partition that wrote the file, the file's place in it, and the
  numbers of planes, documents, token ids and bytes of each list; a line feed ends the file

Documents stand in ascending order of their ids, file after file.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns, stored
from drawstats.session import run_folder, ship_package

MAGIC = b"IDPLANE1"
TAIL = struct.Struct("<8q")
BLOCK_IDS = 65_536
FILE_IDS = 1 << 23  # a file is closed at the first document that ends behind so many ids
KEPT_BYTES = 96_000_000  # pieces of text and their ids that a worker remembers, with their overhead


class WordEncoder:
    """Ids of a tokenizer that looks at each word, between spaces or line feeds, by itself.

    The library encodes each distinct piece of text once; its ids are remembered, up to
    a bounded size.  Pieces are whole words.  If the tokenizer ignores case and splits
    words by ``SPLIT``, plain words are split first, as far fewer of their parts differ.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    # Plain text is ASCII and accented Latin letters, which no normal form changes.
    PLAIN = re.compile("[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
    # SPLIT for plain text in lower case; letters, the most frequent, are tried first.
    PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\sa-z0-9ß-öø-ÿ]+", re.ASCII)

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.normalizers import ByteLevel
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.splits = json.dumps(self.SPLIT) in definition and '"Lowercase"' in definition
        self.model, self.as_bytes = self.tokenizer.model, ByteLevel()
        self.parts, self.words = _Known(self._part_ids), _Known(self._word_ids)

    def _part_ids(self, part: str) -> list[int]:
        """Ids of a part of a plain word, which needs the tokenizer's last step only."""
        written = part if part.isascii() and part.isprintable() else self.as_bytes.normalize_str(part)
        return [token.id for token in self.model.tokenize(written)]

    def _word_ids(self, word: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids

    def _plain(self, text: str) -> bool:
        return self.splits and self.PLAIN.fullmatch(text) is not None and not any(token in text for token in self.added)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self._plain(text):
            return b"".join(map(self.parts.__getitem__, self.PARTS.findall(text.lower())))
        words = text.replace("\n", " ").split(" ")
        return b"".join([self.encode(w) if self._plain(w) else self.words[w] for w in words])


class _Known(dict):
    """Ids by piece of text, found when first asked for; all are forgotten at ``KEPT_BYTES``."""

    def __init__(self, find: Callable[[str], list[int]]) -> None:
        self.find, self.size = find, 0

    def __missing__(self, piece: str) -> bytes:
        if self.size > KEPT_BYTES:
            self.clear()
            self.size = 0
        found = self.find(piece)
        ids = self[piece] = struct.pack(f"<{len(found)}I", *found)
        self.size += 4 * len(piece) + len(ids) + 190
        return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process: tasks that follow each other in a worker share what is known."""
    return WordEncoder(definition)


def _planes(data: bytes, width: int, press: zstandard.ZstdCompressor) -> list[bytes]:
    """Integers of ``width`` bytes as one compressed plane a byte."""
    table = np.frombuffer(data, np.uint8).reshape(-1, width)
    return [press.compress(np.ascontiguousarray(table[:, k])) for k in range(width)]


def _joined(planes: list[bytes], unpress: zstandard.ZstdDecompressor) -> bytes:
    return np.stack([np.frombuffer(unpress.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


class IdFile:
    """A file in the making: ids are compressed block by block as documents are added."""

    def __init__(self) -> None:
        self.press = zstandard.ZstdCompressor(level=3)
        self.body, self.open = [MAGIC], bytearray()
        self.planes, self.documents, self.sizes, self.ids = [], [], [], 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.documents.append(doc_id)
        self.sizes.append(len(ids) // 4)
        self.ids += len(ids) // 4
        self.open += ids
        full = len(self.open) - len(self.open) % (4 * BLOCK_IDS)
        for start in range(0, full, 4 * BLOCK_IDS):
            self._store(self.open[start:start + 4 * BLOCK_IDS])
        del self.open[:full]

    def _store(self, block: bytes) -> None:
        planes = _planes(bytes(block), 4, self.press)
        self.planes += map(len, planes)
        self.body += planes

    def closed(self, partition: int, place: int) -> bytes:
        if self.open:
            self._store(self.open)
        lists = []
        for numbers in (self.planes, self.documents, self.sizes):
            planes = _planes(np.array(numbers, "<i8").tobytes(), 8, self.press) if numbers else []
            lists.append(b"".join(struct.pack("<q", len(p)) + p for p in planes))
        tail = TAIL.pack(partition, place, len(self.planes), len(self.documents), self.ids, *map(len, lists))
        return b"".join([*self.body, *lists, tail])


def file_tail(data: bytes) -> tuple[int, ...]:
    """The numbers at the end of a file; an error if it is not one of these files or was cut off."""
    if data[:len(MAGIC)] != MAGIC or data[-1:] != b"\n":
        raise ValueError("not a whole file of token ids")
    return TAIL.unpack_from(data, len(data) - 1 - TAIL.size)


def file_documents(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Id, first place and token ids of every document of a file, one block in memory at a time."""
    unpress = zstandard.ZstdDecompressor()
    _, _, _, n_documents, _, *sizes = file_tail(data)
    at, lists = len(data) - 1 - TAIL.size - sum(sizes), []
    for size in sizes:
        planes, end = [], at + size
        while at < end:
            length, = struct.unpack_from("<q", data, at)
            planes.append(data[at + 8:at + 8 + length])
            at += 8 + length
        lists.append(np.frombuffer(_joined(planes, unpress), "<i8") if planes else np.zeros(0, np.int64))
    planes, documents, lengths = lists
    ends = (len(MAGIC) + np.cumsum(planes)).tolist()
    starts = [len(MAGIC), *ends[:-1]]
    waiting, block, place = bytearray(), 0, 0
    for doc_id, length in zip(documents.tolist(), lengths.tolist()):
        while len(waiting) < 4 * length:
            waiting += _joined([data[starts[k]:ends[k]] for k in range(block, block + 4)], unpress)
            block += 4
        yield doc_id, place, bytes(waiting[:4 * length])
        del waiting[:4 * length]
        place += length


def _write_batches(definition: str, end_id: int, file_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"value": pa.array([file.closed(partition, place)], pa.binary())})

        encoder, closing = word_encoder(definition), struct.pack("<I", end_id)
        file, place = IdFile(), 0
        for batch in batches:
            for row in zip(*batch.columns):
                doc_id, text, partition = (value.as_py() for value in row)
                file.add(doc_id, encoder.encode(text) + closing)
                if file.ids >= file_ids:
                    yield closed()
                    file, place = IdFile(), place + 1
        if file.documents:
            yield closed()
    return write


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      file_ids: int = FILE_IDS) -> None:
    """Encode ``doc_id`` and ``text`` with a word-level tokenizer and write the ids below a new folder.

    ``end_id`` closes every document.  A null text is empty; rows without an id are
    left out, as they have no place in the order; rows with equal ids follow each
    other by their text's hash.  An empty table writes no ids.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    placed = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    files = placed.select("doc_id", "text", F.spark_partition_id().alias("partition")).mapInArrow(
        _write_batches(definition, end_id, file_ids), "value binary")
    files.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _stored_files(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")


def _tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tails = [file_tail(content.as_buffer().to_pybytes())[:5] for content in batch.column(1)]
        columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*tails))] if tails else []
        if tails:
            yield pa.RecordBatch.from_arrays(columns, ["path", "partition", "place", "planes", "documents", "ids"])


def file_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: ``path``, ``start`` (ids in all files before it), ``ids`` and ``documents``."""
    tails = _stored_files(spark, folder).mapInArrow(
        _tails, "path string, partition long, place long, planes long, documents long, ids long")
    before = Window.orderBy("partition", "place").rowsBetween(Window.unboundedPreceding, -1)
    return tails.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"), "ids", "documents")


_DOCUMENT = pa.schema([("path", pa.string()), ("doc_id", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())])


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            rows, size = [], 0
            for row in file_documents(content.as_buffer().to_pybytes()):
                rows.append((path.as_py(), *row))
                size += len(row[2])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DOCUMENT)],
                                                     schema=_DOCUMENT)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DOCUMENT)],
                                                 schema=_DOCUMENT)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of id files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds the
    document's own as little-endian 32-bit integers.
    """
    index = stored(file_index(spark, folder).select("path", "start"), "token_file_index")
    documents = _stored_files(spark, folder).mapInArrow(_read_batches, "path string, doc_id long, place long, ids binary")
    return documents.join(index, "path").select("doc_id", (F.col("start") + F.col("place")).alias("start"), "ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids of ``$TOKENIZER_DIR/word_bpe_49k.json``, closed by id 2, and list them as read back."""
    folder = run_folder(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_columns(spark, data_dir, "documents", "doc_id", "text"), tokenizer, folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
