"""Text quality from a byte-level convolutional network, written in numpy.

A text is cut into chunks of 256 bytes that overlap by half a filter, so every
byte is seen.  Filters of eight bytes slide over embedded bytes; each keeps its
strongest response per chunk.  A document is described by the mean and the
maximum of these responses over all its chunks, which one logistic unit combines
into a probability.  The filters are learnt by gradient descent on a bounded
sample of labelled texts; scoring runs on all texts, wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import held_out, read_columns
from drawstats.llm.learning import labelled_sample
from drawstats.session import ship_package

DIMS = 8  # numbers that describe a byte
STEP = 4  # bytes between filter positions, half a filter
FILTERS = 32
CHUNK = 256  # bytes whose filter responses are pooled together
SAMPLE_ROWS = 6000  # labelled texts that the network learns from at most
PASSES = 6
THRESHOLD = 0.3
TEXTS_AT_ONCE = 500


def chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte rows of all chunks, padded with zeros, and the number of chunks per text (one at least)."""
    data = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(d) // CHUNK)) for d in data], np.int64)
    flat = np.zeros(int(counts.sum()) * CHUNK + STEP, np.uint8)
    for start, d in zip((np.cumsum(counts) - counts) * CHUNK, data):
        flat[start:start + len(d)] = np.frombuffer(d, np.uint8)
    rows = np.empty((int(counts.sum()), CHUNK + STEP), np.uint8)
    rows[:, :CHUNK] = flat[:-STEP].reshape(-1, CHUNK)
    rows[:, CHUNK:] = np.lib.stride_tricks.sliding_window_view(flat[CHUNK:], STEP)[::CHUNK]
    rows[np.cumsum(counts) - 1, CHUNK:] = 0  # behind a text's end lies the next text
    return rows, counts


class ByteNet:
    """The network: parameters, scoring and training."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.params = {"embed": normal(0.5, 256, DIMS), "left": normal(0.18, STEP * DIMS, FILTERS),
                       "right": normal(0.18, STEP * DIMS, FILTERS), "bias": np.zeros(FILTERS, np.float32),
                       "out": normal(0.1, 2 * FILTERS), "base": np.zeros(1, np.float32)}
        self.params["embed"][0] = 0  # padding

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter per chunk, and where it was."""
        p = self.params
        x = p["embed"][rows].reshape(len(rows), -1, STEP * DIMS)
        response = x[:, :-1] @ p["left"]
        response += x[:, 1:] @ p["right"]
        return np.maximum(response.max(axis=1) + p["bias"], 0), response

    def described(self, pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = np.cumsum(counts) - counts
        return np.hstack([np.add.reduceat(pooled, starts) / counts[:, None], np.maximum.reduceat(pooled, starts)])

    def score(self, texts: list[str], at_once: int = 128) -> np.ndarray:
        """The probability of label 1 for each text."""
        rows, counts = chunks(texts)
        pooled = np.concatenate([self.pooled(rows[i:i + at_once])[0] for i in range(0, len(rows), at_once)])
        logit = self.described(pooled, counts) @ self.params["out"] + self.params["base"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(float), -30, 30)))

    def gradients(self, texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; they pass only through the strongest responses."""
        p = self.params
        rows, counts = chunks(texts)
        pooled, response = self.pooled(rows)
        where = response.argmax(axis=1)
        x = self.described(pooled, counts)
        error = (1 / (1 + np.exp(-np.clip(x @ p["out"] + p["base"], -30, 30))) - labels) / len(labels)
        back = error[:, None] * p["out"]
        text = np.repeat(np.arange(len(texts)), counts)
        largest = (pooled == x[text, FILTERS:]).astype(np.float32)
        largest /= np.add.reduceat(largest, np.cumsum(counts) - counts)[text]  # equal chunks share the gradient
        grad = (back[text, :FILTERS] / counts[text, None] + back[text, FILTERS:] * largest) * (pooled > 0)
        # Bytes under each filter's strongest place, one row per chunk and filter.
        place = where[:, :, None] * STEP + np.arange(2 * STEP)
        bytes_ = rows[np.arange(len(rows))[:, None, None], place]
        seen = p["embed"][bytes_].reshape(len(rows), FILTERS, -1)
        weights = np.einsum("cf,cfk->kf", grad, seen)
        embed = np.zeros_like(p["embed"])
        both = np.vstack([p["left"], p["right"]]).T.reshape(FILTERS, 2 * STEP, DIMS)
        flow = grad[:, :, None, None] * both
        for d in range(DIMS):
            embed[:, d] = np.bincount(bytes_.ravel(), flow[..., d].ravel(), 256)
        embed[0] = 0
        return {"embed": embed, "left": weights[:STEP * DIMS], "right": weights[STEP * DIMS:], "bias": grad.sum(axis=0),
                "out": x.T @ error, "base": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, passes: int = PASSES, rate: float = 0.01,
            batch_chunks: int = 600) -> "ByteNet":
        """Learn by Adam, on batches of whole texts with about ``batch_chunks`` chunks."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        sizes, step = np.array([1 + len(t) // CHUNK for t in texts]), 0
        for turn in range(passes):
            order = rng.permutation(len(texts))
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes[order]) // batch_chunks)) + 1
            for batch in np.split(order, cuts):
                if not len(batch):
                    continue
                step += 1
                speed = rate * min(1, step / 20) * (1 - turn / passes)
                for k, g in self.gradients([texts[i] for i in batch], labels[batch]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.params[k] -= (speed * (mean[k] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self


def _score_batches(net: ByteNet):
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(net.score(part.column(1).to_pylist()))], schema=schema)
    return score


def trained_net(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNet:
    """A network taught by at most ``sample_rows`` labelled documents, none of them held out.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; null labels are passed over.
    """
    sample = labelled_sample(documents, labels.select("doc_id", F.col("quality").alias("label")), sample_rows)
    return ByteNet().fit(sample["text"].tolist(), sample["label"].to_numpy(float))


def quality_scores(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` quality of every document.

    The network sees nothing but the bytes of a text.  ``predicted`` is 1 from a
    score of 0.3.  A null text scores as an empty one; without labels the scores
    mean nothing; repeated rows score alike; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    net = trained_net(documents, labels, sample_rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_score_batches(net), "doc_id bigint, score double").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents whose predicted quality is 1, all columns unchanged.

    Rows are judged where they lie, so nothing is shuffled.
    """
    ship_package(documents.sparkSession)
    net, at = trained_net(documents, labels, sample_rows), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                scores = net.score([text or "" for text in part.column(at).to_pylist()])
                yield part.filter(pa.array(scores >= THRESHOLD))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the stored labels."""
    return quality_scores(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                          read_columns(spark, data_dir, "labels", "doc_id", "quality"))
