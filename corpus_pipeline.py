"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept; its result is
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from drawstats.llm.common import read_columns
from drawstats.llm.exact_copies import without_copies
from drawstats.llm.mixing import mixed_documents
from drawstats.llm.near_copies import without_near_copies
from drawstats.llm.pieces import encode_documents
from drawstats.llm.quality import good_documents
from drawstats.session import run_folder


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good predicted quality."""
    return good_documents(docs, read_columns(spark, sf_dir, "labels", "doc_id", "quality"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their shares."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with the bytes each piece covers."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model).drop("decoded")


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        result, folder = stage(spark, docs, sf_dir), run_folder(spark, "corpus_pipeline")
        result.write.parquet(folder)
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
