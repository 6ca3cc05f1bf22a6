"""What jobs write can be read back whole, and a run that failed half-way can be repeated."""

from __future__ import annotations

import pytest

from drawstats.operators.load import load_wire_history
from drawstats.plans import analysis as A
from drawstats.plans import messages as M
from drawstats.schema import RAW_HISTORY_SCHEMA
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages, stream_table
from drawstats.streaming import jobs as J
from drawstats.streaming import store
from tests.conftest import rows_of

ONCE = {"availableNow": True}


def test_published_records_and_merged_history_are_stored(spark, sf_dir):
    published = M.publish_draws_to_topic(spark, sf_dir)
    assert published.inputFiles() and published.count() == A.draws(spark, sf_dir).count()
    assert M.reconcile_history(spark, sf_dir).inputFiles()


def test_a_backlog_is_worked_off_in_several_batches_and_rejects_keep_the_message(spark, sf_dir):
    messages, work = read_messages(spark, sf_dir), run_folder(spark, "test_writes")
    messages.repartition(5).write.parquet(f"{work}/draw_messages.parquet")
    stream = stream_table(spark, work, "draw_messages", messages.schema, files_per_trigger=2)
    J.start_ingest(stream, f"{work}/history", f"{work}/rejects", f"{work}/checkpoint", ONCE).awaitTermination()
    history, rejects = spark.read.parquet(f"{work}/history"), spark.read.parquet(f"{work}/rejects")
    assert history.select("epoch").distinct().count() == 3
    assert history.count() + rejects.count() == messages.count()
    key = ["partition", "offset", "timestamp", "key", "value"]
    assert rows_of(rejects.select(*key)) == rows_of(messages.select(*key).join(rejects.select(*key[:2]), key[:2], "left_semi"))


def test_a_new_checkpoint_does_not_write_behind_old_results(spark, sf_dir):
    work = run_folder(spark, "test_writes")
    for version in (0, 1):
        store.publish(spark.range(version + 1), f"{work}/result", version)
    draws = J.stream_draws(read_messages(spark, sf_dir, streaming=True))
    query = J.start_running(J.running_frequency(draws), f"{work}/result", f"{work}/checkpoint", ONCE)
    with pytest.raises(Exception, match="already holds versions"):
        query.awaitTermination()
    assert store.read_current(spark, f"{work}/result").count() == 2


def test_preview_shows_stored_rows(spark, sf_dir):
    rows = A.preview(spark, sf_dir)
    assert rows.count() == 10 and rows.columns == RAW_HISTORY_SCHEMA.fieldNames()
