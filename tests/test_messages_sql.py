"""Message jobs equal their SQL statements over the stored tables."""

from __future__ import annotations

import pytest

from drawstats.plans import analysis as A
from drawstats.plans import messages as M
from tests.conftest import rows_of, sql_rows

CASES = [
    (M.decode_messages, M.DECODE_MESSAGES_SQL),
    (M.ingested_draws, M.INGESTED_DRAWS_SQL),
    (M.message_rejects, M.MESSAGE_REJECTS_SQL),
    (M.arrival_lag, M.ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf_dir, duck, job, sql):
    assert rows_of(job(spark, sf_dir)) == sql_rows(duck, sql)


def test_loaded_and_rejected_records_partition_the_topic(spark, sf_dir):
    loaded = M.ingested_draws(spark, sf_dir).select("partition", "offset")
    rejected = M.message_rejects(spark, sf_dir).select("partition", "offset")
    everything = spark.read.parquet(f"{sf_dir}/draw_messages.parquet").select("partition", "offset")
    assert loaded.unionByName(rejected).exceptAll(everything).count() == 0
    assert everything.exceptAll(loaded.unionByName(rejected)).count() == 0


def test_combine_keeps_every_row(spark, sf_dir):
    combined = M.combine_draws(spark, sf_dir)
    assert combined.count() == A.load_wire_history(spark, sf_dir).count() + M.ingested_draws(spark, sf_dir).count()


def test_published_messages_decode_back_to_the_draws(spark, sf_dir):
    from drawstats.operators.messages import ingest_messages
    from pyspark.sql import functions as F
    published = M.publish_draws_to_topic(spark, sf_dir).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    back = ingest_messages(published).drop("partition", "offset")
    assert rows_of(back) == rows_of(A.load_wire_history(spark, sf_dir))


def test_reconcile_has_one_row_per_series_day(spark, sf_dir):
    out = M.reconcile_history(spark, sf_dir)
    assert out.count() == out.select("series", "draw_date").distinct().count()
