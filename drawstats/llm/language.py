"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character pairs and triples.  Document
frequencies come from all documents a model may learn from; the weights are
learnt on a bounded sample by the follow-the-regularised-leader rule with L1 and
L2 penalties, which leaves most of them exactly zero.  A temperature fitted on
texts kept aside turns scores into honest probabilities.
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

BITS = 16  # features are hashed to 2**BITS places
SAMPLE_ROWS = 8000  # labelled texts that the weights are learnt from at most
UNKNOWN = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pairs and triples of lower-case characters, and their number per text.

    Every text is read with a space on either side, so no text is without them.
    """
    padded = [f"  {t.lower()} " for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4")
    mixed = chars * np.uint32(2654435761)
    pairs = (mixed[1:] >> np.uint32(7)) + chars[:-1] * np.uint32(2246822519)
    triples = (pairs[1:] ^ (pairs[1:] >> np.uint32(15))) * np.uint32(3266489917) + mixed[:-2]
    codes = np.empty((len(chars) - 2, 2), np.uint32)
    codes[:, 0] = (pairs[1:] * np.uint32(668265263)) >> np.uint32(32 - BITS)
    codes[:, 1] = (triples * np.uint32(374761393)) >> np.uint32(32 - BITS)
    # Grams across the border of two texts belong to none.
    sizes = np.array([len(p) - 2 for p in padded])
    inside = np.ones(len(codes), bool)
    borders = np.cumsum(sizes + 2)[:-1]
    inside[borders - 2] = inside[borders - 1] = False
    return codes[inside].ravel().astype(np.int64), 2 * sizes


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, seen = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, bool)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen[grams([text])[0]] = True
            found = np.flatnonzero(seen)
            counts[found] += 1
            seen[found] = False
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], names=["gram", "docs"])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF weight of every hashed gram over all texts."""
    rows = (texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_document_frequencies, "gram long, docs long")
            .groupBy("gram").agg(F.sum("docs").alias("docs")).toPandas())
    docs = np.zeros(1 << BITS)
    docs[rows["gram"].to_numpy(int)] = rows["docs"].to_numpy(float)
    return np.log((1 + docs.max(initial=0)) / (1 + docs)) + 0.1


class LanguageModel:
    """Weights by gram and language, learnt online."""

    def __init__(self, languages: list[str], idf: np.ndarray) -> None:
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((1 << BITS, max(1, len(languages))), np.float32)

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        codes, _ = grams([text])
        places, counts = np.unique(codes, return_counts=True)
        values = counts * self.idf[places]
        return places, values / len(codes)

    def fit(self, texts: list[str], labels: np.ndarray, passes: int = 2, rate: float = 2.0, l1: float = 2e-4,
            l2: float = 1e-4) -> "LanguageModel":
        """One coordinate-wise step a text; every tenth text only sets the temperature."""
        if not len(texts) or len(self.languages) < 2:
            return self
        order = np.random.default_rng(5).permutation(len(texts))
        aside, rest = order[::10], order[np.arange(len(order)) % 10 > 0]
        pull, spread = np.zeros(self.weights.shape), np.zeros(self.weights.shape)
        hot = np.eye(len(self.languages))

        def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((0.01 + np.sqrt(n)) / rate + l2))

        for _ in range(passes):
            for i in rest:
                places, values = self.features(texts[i])
                z, n = pull[places], spread[places]
                w = weights(z, n)
                logit = values @ w
                chance = np.exp(logit - logit.max())
                gradient = values[:, None] * (chance / chance.sum() - hot[labels[i]])
                more = n + gradient ** 2
                pull[places] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * w
                spread[places] = more
        self.weights = weights(pull, spread).astype(np.float32)
        if len(aside):
            logits = self.logits([texts[i] for i in aside])
            self.temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=lambda t: self._loss(logits / t, labels[aside]))
        return self

    @staticmethod
    def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
        """Mean log loss, with one label in all taken as unsure so that no temperature is boundless."""
        top, doubt = logits.max(axis=1), 1 / (1 + len(labels))
        right = (1 - doubt) * logits[np.arange(len(labels)), labels] + doubt * logits.mean(axis=1)
        return float(np.mean(top + np.log(np.exp(logits - top[:, None]).sum(axis=1)) - right))

    def logits(self, texts: list[str]) -> np.ndarray:
        codes, sizes = grams(texts)
        table = self.weights * self.idf[:, None].astype(np.float32)
        return np.add.reduceat(table[codes], np.cumsum(sizes) - sizes, dtype=np.float64) / sizes[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        logits = self.logits(texts) / self.temperature
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        best = chance.argmax(axis=1)
        return [self.languages[k] for k in best], 1 / chance.sum(axis=1)


def _predict_batches(model: LanguageModel):
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                names, scores = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)], schema=schema)
    return predict


def document_languages(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Learns from ``text`` and non-null ``lang`` of documents that are not held out.
    A text that is null or has no letter is ``und`` with score 1; so is every text
    if there is no language to learn.  Repeated rows get the same answer.
    """
    ship_package(documents.sparkSession)
    learnable = documents.where(F.col("lang").isNotNull() & ~held_out("doc_id")).select("doc_id", "text", "lang")
    sample = labelled_sample(documents, learnable.select("doc_id", F.col("lang").alias("label")), sample_rows)
    languages = sorted(sample["label"].unique())
    known = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}") & F.lit(bool(languages))
    texts = documents.select("doc_id", F.when(known, F.col("text")).otherwise("").alias("text"))
    model = LanguageModel(languages or [UNKNOWN], inverse_frequencies(learnable))
    model.fit(sample["text"].tolist(), np.searchsorted(languages, sample["label"]) if languages else np.zeros(0, int))
    guessed = (texts.where("text <> ''").mapInArrow(_predict_batches(model), "doc_id bigint, lang_pred string, score double"))
    unknown = texts.where("text = ''").select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(1.0).alias("score"))
    return guessed.unionByName(unknown).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learnt from their own labels."""
    return document_languages(read_columns(spark, data_dir, "documents", "doc_id", "text", "lang"))
