"""Continuous jobs: their final results equal the batch jobs, and restarts
neither lose nor repeat input."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drawstats.operators.messages import ingest_messages
from drawstats.plans import analysis as A
from drawstats.plans import messages as M
from drawstats.plans import pages as P
from drawstats.plans import streams as S
from drawstats.sources.tables import read_messages
from drawstats.streaming import jobs as J
from drawstats.streaming import store
from tests.conftest import rows_of


def test_ingest_stream_equals_batch(spark, sf_dir):
    assert rows_of(S.ingest_messages_stream(spark, sf_dir)) == rows_of(M.ingested_draws(spark, sf_dir))


def test_running_results_equal_batch(spark, sf_dir):
    batch = ingest_messages(read_messages(spark, sf_dir), keep=("partition", "offset", "timestamp"))
    from drawstats.operators.frequency import ending_frequency
    from drawstats.operators.parity import parity_counts, parity_share
    from drawstats.operators.ranking import latest_draws
    assert rows_of(S.stream_frequency_2(spark, sf_dir)) == rows_of(ending_frequency(batch, 2))
    assert rows_of(S.stream_frequency_3(spark, sf_dir)) == rows_of(ending_frequency(batch, 3))
    assert rows_of(S.stream_parity(spark, sf_dir)) == rows_of(parity_share(parity_counts(ending_frequency(batch, 2))))
    assert rows_of(S.stream_latest_100(spark, sf_dir)) == rows_of(latest_draws(batch, 100))
    assert rows_of(S.stream_series_counts(spark, sf_dir)) == rows_of(batch.groupBy("series").count())
    assert rows_of(S.arrival_lag(spark, sf_dir)) == rows_of(M.arrival_lag(spark, sf_dir))


def test_dedupe_keeps_each_series_day_once(spark, sf_dir):
    out = S.stream_dedupe_draws(spark, sf_dir)
    want = M.ingested_draws(spark, sf_dir).where(F.col("series").isNotNull()).select("series", "draw_date").distinct()
    assert out.count() == want.count()
    assert rows_of(out.select("series", "draw_date")) == rows_of(want)


def test_stream_pages_equal_batch(spark, sf_dir):
    assert rows_of(S.stream_extract_pages(spark, sf_dir)) == rows_of(P.extract_draws(spark, sf_dir))
    assert rows_of(S.daily_new_draw(spark, sf_dir)) == rows_of(P.daily_new_draw_batch(spark, sf_dir))


@pytest.fixture()
def landing(sf_dir):
    """A folder of message files split newest-arrival-last, as a broker would deliver them."""
    folder = tempfile.mkdtemp(prefix="drawstats-landing-")
    table = pq.read_table(os.path.join(sf_dir, "draw_messages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return folder, table, half


def test_restart_neither_loses_nor_repeats(spark, landing):
    folder, table, half = landing
    schema = spark.read.parquet(folder).schema
    work = tempfile.mkdtemp(prefix="drawstats-restart-")
    once = {"availableNow": True}

    def run():
        stream = spark.readStream.schema(schema).parquet(folder)
        J.start_ingest(stream, f"{work}/history", f"{work}/rejects", f"{work}/ck", once).awaitTermination()
        J.start_running(J.running_frequency(J.stream_draws(spark.readStream.schema(schema).parquet(folder)), 2),
                        f"{work}/freq", f"{work}/ck2", once).awaitTermination()

    run()
    first_version = store.committed_version(spark, f"{work}/freq")
    run()  # no new input: nothing is written
    assert store.committed_version(spark, f"{work}/freq") == first_version
    pq.write_table(table.slice(half), os.path.join(folder, "part-1.parquet"))
    run()
    everything = spark.read.parquet(folder)
    loaded = spark.read.parquet(f"{work}/history").drop("epoch")
    rejected = spark.read.parquet(f"{work}/rejects").drop("epoch")
    assert loaded.count() + rejected.count() == everything.count()
    assert rows_of(loaded.drop("timestamp")) == rows_of(ingest_messages(everything))
    from drawstats.operators.frequency import ending_frequency
    assert rows_of(J.read_running(spark, f"{work}/freq")) == rows_of(ending_frequency(ingest_messages(everything), 2))
