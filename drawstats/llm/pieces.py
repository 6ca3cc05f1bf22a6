"""SentencePiece encoding with byte offsets, and decoding, over whole columns of texts.

A text is first normalised through the model's compiled character map: at every
place the longest mapped prefix is replaced, and each normalised byte remembers
the byte of the text it came from.  The normalised text is cut wherever no piece
of the vocabulary could join the two characters, so each cut (mostly a word) can
be merged on its own.  All new cuts of a batch are merged together in numpy, best
pair first, and the result is kept for the next batch.  Ids, spans and decoded
texts are then gathered from flat tables.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import read_columns
from drawstats.session import ship_package

SPACE = "▁"  # how pieces write a space
LONG = 48  # characters beyond which a cut is merged on its own
KEPT_BYTES = 24_000_000  # cuts and their pieces that a worker keeps, with their overhead
BATCH_CHARS = 300_000  # text that is encoded at once, unless one text alone is longer
NEVER = np.int64(1) << 40  # the rank of symbols that do not merge

_BY_SPACE = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


# --- the model file ---------------------------------------------------------

def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of prefixes, then their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text[at:]``."""
        if not self.units:
            return None
        found, node = None, 0
        offset = lambda unit: (unit >> 10) << ((unit & 1 << 9) >> 6)
        node ^= offset(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(self.units) or self.units[node] & (1 << 31 | 0xFF) != text[end]:
                break
            unit = self.units[node]
            node ^= offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & (1 << 31) - 1
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found


class Model:
    """Vocabulary, merge table and normaliser of a BPE model file with byte pieces."""

    NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

    def __init__(self, data: bytes) -> None:
        pieces, scores, kinds = [], [], []
        self.dummy_prefix, self.trim, self.escape, self.charmap = True, True, True, CharacterMap(b"")
        for key, value in _fields(data):
            if key == 1:
                piece = dict(_fields(value))
                pieces.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0])
                kinds.append(piece.get(3, self.NORMAL))
            elif key == 2 and dict(_fields(value)).get(3, 1) != 2:
                raise ValueError("only BPE models can be read")
            elif key == 3:
                spec = dict(_fields(value))
                self.charmap = CharacterMap(spec.get(2, b""))
                self.dummy_prefix, self.trim = bool(spec.get(3, 1)), bool(spec.get(4, 1))
                self.escape = bool(spec.get(5, 1))
        self.pieces, self.kinds = pieces, kinds
        self.end_id = pieces.index("</s>")
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(pieces, kinds)) if k == self.BYTE}
        if len(self.bytes) < 256:
            raise ValueError("only models with a piece for every byte can be read")
        normal = {p: i for i, (p, k) in enumerate(zip(pieces, kinds)) if k == self.NORMAL}
        # Symbols are pieces, then single characters that are not pieces.
        self.symbols = dict(normal)
        for char in {c for p in normal for c in p}:
            self.symbols.setdefault(char, len(pieces) + len(self.symbols))
        self.first_free = len(pieces) + len(self.symbols) + 1
        merges = {(self.symbols[p[:k]] << 32 | self.symbols[p[k:]]): i
                  for p, i in normal.items() for k in range(1, len(p)) if p[:k] in self.symbols and p[k:] in self.symbols}
        self.merges: dict[int, int] = merges
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int64)
        # A higher score merges first; equal scores are equal here too.
        order = np.unique(-np.array(scores, np.float32), return_inverse=True)[1]
        self.rank = order.astype(np.int64)
        self.joined = {p[k:k + 2] for p in normal for k in range(len(p) - 1)}
        self.spaces_lead = not any(pair[1] == SPACE != pair[0] for pair in self.joined)
        self.surfaces = [bytes([int(p[3:5], 16)]) if k == self.BYTE else b"" if k == self.CONTROL
                         else " ⁇ ".encode() if k == self.UNKNOWN else p.replace(SPACE, " ").encode()
                         for p, k in zip(pieces, kinds)]

    # --- normalising --------------------------------------------------------

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its bytes (and its end) the source byte.

        The source is None where every byte of the text stands for itself, after
        the leading space that the model may add.
        """
        if not text:
            return "", None
        if not self.charmap.units and not self.trim and SPACE not in text:
            return (SPACE if self.dummy_prefix else "") + (text.replace(" ", SPACE) if self.escape else text), None
        data, out, source, at = text.encode(), [], [], 0
        while at < len(data):
            size, new = self.charmap.longest(data, at) or (0, b"")
            if not size:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at:at + size]
            out.append(new)
            source.append(np.full(len(new), at))
            at += size
        data, source = b"".join(out), np.concatenate([*source, [at]])
        if self.trim:
            bytes_ = np.frombuffer(data, np.uint8)
            keep = (bytes_ != 32) | (np.r_[np.uint8(32), bytes_[:-1]] != 32)
            if len(keep) and data.rstrip(b" ") != data and keep[len(data.rstrip(b" ")):].any():
                keep[len(data.rstrip(b" ")):] = False
            data, source = bytes_[keep].tobytes(), source[np.r_[keep, True]]
        if not data:
            return "", source
        if self.dummy_prefix:
            data, source = b" " + data, np.r_[source[0], source]
        if self.escape:
            source = np.repeat(source, np.r_[np.where(np.frombuffer(data, np.uint8) == 32, 3, 1), 1])
            return data.decode().replace(" ", SPACE), source
        return data.decode(), source

    # --- merging ------------------------------------------------------------

    @functools.cached_property
    def char_symbols(self) -> np.ndarray:
        """The symbol of every character; unknown ones get a number that never merges."""
        table = np.arange(0x110000, dtype=np.int64) + self.first_free
        for piece, symbol in self.symbols.items():
            if len(piece) == 1:
                table[ord(piece)] = symbol
        return table

    @functools.cached_property
    def _loose(self) -> dict[int, str]:
        """Characters inside pieces that are not pieces themselves."""
        return {s: c for c, s in self.symbols.items() if s >= len(self.pieces)}

    def _finish(self, symbols: list[int]) -> list[int]:
        """Ids of merged symbols, with byte pieces for characters outside the vocabulary."""
        ids = []
        for s in symbols:
            if s < len(self.pieces):
                ids.append(s)
            else:
                char = chr(s - self.first_free) if s >= self.first_free else self._loose[s]
                ids += [self.bytes[b] for b in char.encode()]
        return ids

    def merge_one(self, cut: str) -> list[int]:
        """Ids of one long cut: a heap of pairs over a linked list of symbols."""
        symbols = self.char_symbols[[ord(c) for c in cut]].tolist()
        before, after = list(range(-1, len(cut) - 1)), [*range(1, len(cut)), -1]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                piece = self.merges.get(symbols[left] << 32 | symbols[right])
                if piece is not None:
                    heapq.heappush(heap, (int(self.rank[piece]), left, symbols[left], symbols[right]))

        for i in range(len(cut) - 1):
            offer(i, i + 1)
        while heap:
            _, left, a, b = heapq.heappop(heap)
            right = after[left]
            if right < 0 or symbols[left] != a or symbols[right] != b:
                continue
            symbols[left], symbols[right] = self.merges[a << 32 | b], -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return self._finish([s for s in symbols if s >= 0])

    def _joint(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes, and its rank (``NEVER`` if none)."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        piece = self.merged[at]
        return piece, np.where(self.pairs[at] == pair, self.rank[piece], NEVER)

    def merge_many(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many cuts in a row, and their number per cut.

        Cuts of equal length are merged side by side: in each pass every cut
        merges its best pair, the leftmost of equals.
        """
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        starts = np.cumsum(lengths) - lengths
        chars = self.char_symbols[np.frombuffer("".join(cuts).encode("utf-32-le"), "<u4")]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for size in np.unique(lengths[lengths <= LONG]).tolist():
            rows = np.flatnonzero(lengths == size)
            symbols = chars[starts[rows][:, None] + np.arange(size)]
            piece, rank = self._joint(symbols[:, :-1], symbols[:, 1:])
            while len(rows):
                if symbols.shape[1] == 1:
                    done.append((rows, symbols))
                    break
                best = rank.argmin(axis=1)
                going = rank[np.arange(len(rows)), best] < NEVER
                if not going.all():
                    done.append((rows[~going], symbols[~going]))
                    rows, symbols, piece, rank, best = (x[going] for x in (rows, symbols, piece, rank, best))
                each, keep = np.arange(len(rows)), np.arange(symbols.shape[1] - 1) <= best[:, None]
                new = piece[each, best]
                symbols = np.where(keep, symbols[:, :-1], symbols[:, 1:])
                symbols[each, best] = new
                piece = np.where(keep[:, :-1], piece[:, :-1], piece[:, 1:])
                rank = np.where(keep[:, :-1], rank[:, :-1], rank[:, 1:])
                # Only the pairs on either side of the new piece have changed.
                for rows_, left in ((np.flatnonzero(best > 0), best - 1), (np.flatnonzero(best < piece.shape[1]), best)):
                    at = left[rows_]
                    piece[rows_, at], rank[rows_, at] = self._joint(symbols[rows_, at], symbols[rows_, at + 1])
        loose = [(i, self.merge_one(cuts[i])) for i in np.flatnonzero(lengths > LONG).tolist()]
        sizes = np.zeros(len(cuts), np.int64)
        whole = []
        for rows, symbols in done:
            known = (symbols < len(self.pieces)).all(axis=1)
            loose += [(i, self._finish(row)) for i, row in zip(rows[~known].tolist(), symbols[~known].tolist())]
            whole.append((rows[known], symbols[known]))
            sizes[rows] = symbols.shape[1]
        for i, ids in loose:
            sizes[i] = len(ids)
        starts, ids = np.cumsum(sizes) - sizes, np.zeros(int(sizes.sum()), np.int32)
        for rows, symbols in whole:
            ids[starts[rows][:, None] + np.arange(symbols.shape[1])] = symbols
        for i, some in loose:
            ids[starts[i]:starts[i] + len(some)] = some
        return ids, sizes


class _Flat:
    """Rows of varying length in one array, gathered by row number."""

    def __init__(self, dtype: type) -> None:
        self.data, self.starts = np.zeros(0, dtype), np.zeros(1, np.int64)

    def add(self, new: np.ndarray, sizes: np.ndarray) -> None:
        self.data = np.concatenate([self.data, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        return self.starts[rows + 1] - self.starts[rows]

    def gather(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes(rows)
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[rows] - (ends - sizes), sizes)
        return self.data[shift + np.arange(len(shift))]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values``, empty groups included."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Codec:
    """Encodes and decodes batches of texts with one model, keeping what it has merged."""

    def __init__(self, data: bytes) -> None:
        self.model = Model(data)
        self.surfaces = _Flat(np.uint8)
        surfaces = self.model.surfaces
        self.surfaces.add(np.frombuffer(b"".join(surfaces), np.uint8), np.array([len(s) for s in surfaces]))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.cut_ids = _Flat(np.int32)
        self.kept = 0

    def _cuts(self, text: str) -> list[str]:
        """The text cut before every space that follows another character, and inside long cuts
        wherever no piece joins the two characters."""
        cuts = _BY_SPACE.findall(text) if self.model.spaces_lead else [text] if text else []
        if max(map(len, cuts), default=0) <= LONG:
            return cuts
        joined, out = self.model.joined, []
        for cut in cuts:
            start = 0
            for i in range(1, len(cut)) if len(cut) > LONG else ():
                if cut[i - 1:i + 1] not in joined:
                    out.append(cut[start:i])
                    start = i
            out.append(cut[start:])
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first and end byte of every piece in its text, and the number of ids per text.

        The end id closes every text; its span is empty.
        """
        if self.kept > KEPT_BYTES:
            self.forget()
        normal = [self.model.normalise(t) for t in texts]
        cuts = [self._cuts(n) for n, _ in normal]
        known = self.known
        new = list(set(chain.from_iterable(cuts)) - known.keys())
        if new:
            self.cut_ids.add(*self.model.merge_many(new))
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.kept = 170 * len(known) + self.cut_ids.data.nbytes
        per_text = np.fromiter(map(len, cuts), np.int64, len(cuts))
        rows = np.fromiter(map(known.__getitem__, chain.from_iterable(cuts)), np.int64, int(per_text.sum()))
        ids = self.cut_ids.gather(rows)
        sizes = _sums(self.cut_ids.sizes(rows), per_text)
        firsts = np.cumsum(sizes) - sizes
        # Where every byte stands for itself, pieces are as wide as what they decode to.
        begins, ends = self._spans(self.surfaces.sizes(ids), firsts, sizes, int(self.model.dummy_prefix))
        for k, (text, source) in enumerate(normal):
            if source is not None and text:
                part = slice(firsts[k], firsts[k] + sizes[k])
                widths = np.array([1 if self.model.kinds[i] == self.model.BYTE else len(self.model.pieces[i].encode())
                                   for i in ids[part]])
                begin, end = self._spans(widths, np.zeros(1, np.int64), sizes[k:k + 1], 0)
                begins[part], ends[part] = source[begin], source[end]
        closing = np.cumsum(sizes)
        lengths = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
        return (np.insert(ids, closing, self.model.end_id), np.insert(begins, closing, lengths),
                np.insert(ends, closing, lengths), sizes + 1)

    @staticmethod
    def _spans(widths: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, lead: int) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends of consecutive pieces in each text, less ``lead`` added bytes in front."""
        running = np.concatenate([[0], np.cumsum(widths)])
        ends = running[1:] - np.repeat(running[firsts] + lead, sizes)
        return np.maximum(ends - widths, 0), ends

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts that ``sizes[k]`` consecutive ids stand for."""
        data = self.surfaces.gather(ids).tobytes()
        ends = np.cumsum(_sums(self.surfaces.sizes(ids), sizes)).tolist()
        lead = b" " if self.model.dummy_prefix or self.model.trim else b""
        return [data[start:end].removeprefix(lead).decode("utf-8", "replace") for start, end in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=2)
def codec(data: bytes) -> Codec:
    """One codec per model and worker, so later tasks find what earlier ones merged."""
    return Codec(data)


ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("begins", pa.list_(pa.int32())),
                     ("ends", pa.list_(pa.int32())), ("decoded", pa.string())])


def _encode_batches(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            # Only the texts encoded together become Python strings at one time.
            keys, texts, start = batch.column(0), batch.column(1), 0
            lengths = pc.utf8_length(texts).to_pylist()
            while start < len(lengths):
                end, chars = start, 0
                while end < len(lengths) and (end == start or chars + lengths[end] <= BATCH_CHARS):
                    chars, end = chars + lengths[end], end + 1
                ids, begins, ends, sizes = coder.encode(texts.slice(start, end - start).to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (ids, begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(start, end - start).cast(pa.int64()), *lists, pa.array(coder.decode(ids, sizes), pa.string())],
                    schema=ENCODED)
                start = end
    return encode


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the ``text`` of every document with a BPE model file.

    Returns ``doc_id``, ``ids`` (closed by the end id), ``begins`` and ``ends`` (the
    UTF-8 bytes of the text that each piece covers) and ``decoded``, the text that
    the ids decode to.  A null text is empty; repeated rows are encoded again; an
    empty table gives no rows; other columns are not read.
    """
    ship_package(documents.sparkSession)
    with open(model_path, "rb") as file:
        model = file.read()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_encode_batches(model),
                            "doc_id bigint, ids array<int>, begins array<int>, ends array<int>, decoded string")


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids and digests of ids and decoded text of encoded documents."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          F.element_at("ends", -1).cast("long").alias("covered_bytes"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents encoded with ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(encode_documents(read_columns(spark, data_dir, "documents", "doc_id", "text"), model))
