"""Named jobs about time limits, each run over the stored tables as if time ran on after their last row.

The tables are read as streams in two runs with one checkpoint: the first takes
all rows, the second only learns from the clock that all limits have passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawstats.plans.streams import CATCH_UP
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages, read_pages, read_table
from drawstats.streaming import deadlines as D


def _to_the_end(spark: SparkSession, name: str, times: list[DataFrame], schema: str,
                start: Callable[[D.Clock, str, str, str], StreamingQuery]) -> DataFrame:
    """Run a job over stored rows in whatever order they are stored, until every limit has passed.

    ``times`` hold the rows' times in one column each; rows count as late only
    behind their whole span and the year that a limit may lie ahead, so none is.
    """
    spans = [t.agg(F.unix_date(F.min(F.to_date(t.columns[0]))), F.unix_date(F.max(F.to_date(t.columns[0])))).first()
             for t in times]
    days = [day for span in spans for day in span if day is not None] or [0]
    first, last = min(days), max(days)
    folder = run_folder(spark, name)
    clock = D.Clock(spark, f"{folder}/clock")
    run = lambda: start(clock, f"{folder}/result", f"{folder}/checkpoint", f"{last - first + 400} days").awaitTermination()
    epoch = dt.datetime(1970, 1, 1)
    clock.tell(epoch + dt.timedelta(days=first))
    run()
    clock.tell(epoch + dt.timedelta(days=2 * last - first + 900))
    run()
    return spark.read.schema(schema).parquet(f"{folder}/result")


def lost_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws that the daily job published but that never arrived on the draw topic."""
    series = read_table(spark, data_dir, "lottery_series")
    times = [read_pages(spark, data_dir).select("fetched_at"), read_messages(spark, data_dir).select("timestamp")]
    return _to_the_end(
        spark, "lost_publications", times, "page_id string, series string, draw_date date, published_at timestamp",
        lambda clock, path, checkpoint, lateness: D.start_lost_publications(
            read_pages(spark, data_dir, streaming=True), read_messages(spark, data_dir, streaming=True), series, clock,
            path, checkpoint, lateness=lateness, trigger=CATCH_UP))


def overdue_draw_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alarm for every watched draw day whose complete result was not fetched 30 minutes after the draw time."""
    series = read_table(spark, data_dir, "lottery_series")
    return _to_the_end(
        spark, "overdue_draw_alarm", [read_pages(spark, data_dir).select("fetched_at")],
        "series string, draw_date date, alarm_at timestamp_ntz, missing int",
        lambda clock, path, checkpoint, lateness: D.start_overdue_alarm(
            read_pages(spark, data_dir, streaming=True), series, clock, path, checkpoint, lateness=lateness, trigger=CATCH_UP))


def fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts in which one request was fetched again and again within minutes, with the failed fetches among them."""
    return _to_the_end(
        spark, "fetch_bursts", [read_pages(spark, data_dir).select("fetched_at")],
        "series string, request_date string, request_count int, dow int, first_fetch timestamp_ntz, "
        "last_fetch timestamp_ntz, pages long, failed long",
        lambda clock, path, checkpoint, lateness: D.start_fetch_bursts(
            read_pages(spark, data_dir, streaming=True), clock, path, checkpoint, lateness=lateness, trigger=CATCH_UP))
