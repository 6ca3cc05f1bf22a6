"""Bounded samples of labelled documents for the models trained here."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import held_out, stored


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """Up to ``rows`` texts with their ``label``, the same ones in every run.

    ``labels`` has ``doc_id`` and ``label``; rows without a label and held-out
    documents are never drawn.  Ids are chosen first, by their hash, so only the
    chosen texts are moved.  Of several texts under one id the smallest counts.
    """
    chosen = stored(labels.where(F.col("label").isNotNull() & ~held_out("doc_id"))
                    .select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows), "sample_ids")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "label"], ignore_index=True))
