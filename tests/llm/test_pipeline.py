"""The whole pipeline, each stage on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_act(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        result = stage(spark, docs, sf_dir).cache()
        assert result.columns == docs.columns, name
        docs = result
        counts.append(result.count())
    assert counts == sorted(counts, reverse=True) and len(set(counts)) == 4
    assert counts[1] > 0.8 * counts[0]


def test_run(spark, sf_dir):
    rows = corpus_pipeline.run(spark, sf_dir).select("doc_id", "ids").collect()
    assert len(rows) > 500 and all(r["ids"][-1] == 2 for r in rows)
