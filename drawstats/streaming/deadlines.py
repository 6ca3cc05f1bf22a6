"""Continuous jobs about time limits: what had not happened by then, and what happened in quick succession.

Each job waits until the watermark has passed a limit and then writes its row
once; a restart neither repeats nor forgets it.  ``lateness`` says how far
behind the newest row others may still arrive; later ones can be missed.

A watermark moves only when rows arrive.  So that a limit also passes while
nothing does, every input is joined by a ``Clock``: a folder to which a
scheduler adds the time of day now and then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawstats.functions.columns import clock_micros, local_instant
from drawstats.operators.pages import draw_at, draw_lists
from drawstats.plans.pages import FETCH, daily_lists, first_draws
from drawstats.schema import PRIZE_COLUMNS, slot_ids
from drawstats.streaming.jobs import RECORD_COLUMNS, stream_draws

SLOTS_OF_A_DRAW = len(slot_ids())


class Clock:
    """Times that tell waiting jobs how late it is, one small file each."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def tell(self, at: dt.datetime) -> None:
        """Let jobs know that it is ``at`` (UTC)."""
        micros = int((at - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
        self.spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("at")).write.mode("append").parquet(self.folder)

    def joined(self, rows: DataFrame, time: str, lateness: str, **filled: Column) -> DataFrame:
        """``rows`` with the clock's times in column ``time`` and a watermark on it.

        Other columns of those rows are NULL unless ``filled``.  Filters that Spark moves
        in front of the watermark must let them pass, or time stands still.
        """
        times = self.spark.readStream.schema("at timestamp").parquet(self.folder).select(
            F.col("at").alias(time), *[value.alias(name) for name, value in filled.items()])
        return rows.unionByName(times, allowMissingColumns=True).withWatermark(time, lateness)


def _append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).outputMode("append").start()


def published_draws(pages: DataFrame, series: DataFrame) -> DataFrame:
    """Draws that the daily job publishes, with the instant of their fetch (UTC for a series not listed)."""
    first = first_draws(daily_lists(pages), keep=FETCH).where(F.col("draw_date") == F.to_date("fetched_at"))
    zoned = first.join(series.select("series", "time_zone"), "series", "left")
    return zoned.select("page_id", "series", "draw_date",
                        local_instant("fetched_at", F.coalesce("time_zone", F.lit("UTC"))).alias("published_at"))


def start_lost_publications(pages: DataFrame, messages: DataFrame, series: DataFrame, clock: Clock, path: str,
                            checkpoint: str, within: str = "7 days", lateness: str = "1 day",
                            trigger: dict | None = None) -> StreamingQuery:
    """Report published draws for which no message of the same series and day arrived ``within`` that time, before or after.

    The time limit is one of arrival: how old a draw is does not matter.
    """
    published = clock.joined(published_draws(pages, series), "published_at", lateness)
    arrived = stream_draws(messages).where(F.col("series").isNotNull()).select(
        F.col("series").alias("topic_series"), F.col("draw_date").alias("topic_date"), RECORD_COLUMNS[-1])
    # Join keys may not be NULL, so the clock has some that no draw has.
    arrived = clock.joined(arrived, "timestamp", lateness, topic_series=F.lit("(clock)"), topic_date=F.lit("1970-01-01").cast("date"))
    limit = F.expr(f"INTERVAL {within}")
    met = ((F.col("series") == F.col("topic_series")) & (F.col("draw_date") == F.col("topic_date"))
           & (F.col("timestamp") >= F.col("published_at") - limit) & (F.col("timestamp") <= F.col("published_at") + limit))
    # One condition on both sides stays behind the join.
    matched = F.coalesce("topic_series", F.when(F.col("page_id").isNull(), "(clock)"))
    lost = published.join(arrived, met, "left_outer").where(matched.isNull())
    return _append(lost.select("page_id", "series", "draw_date", "published_at"), path, checkpoint, trigger)


def _limit(day: str, minutes: int) -> Column:
    """The wall-clock time so many minutes after a day's draw time, held as if it were UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * 86_400_000_000 + clock_micros("draw_time")
                              + F.lit(minutes * 60_000_000))


def draw_day_events(pages: DataFrame, series: DataFrame, minutes: int) -> DataFrame:
    """What pages say about draw days: ``series``, ``draw_date``, ``alarm_at``, ``watched`` and ``shown``.

    A daily fetch, also a failed one, makes its own day watched.  ``shown`` has a bit
    for each slot that a page shows a number for by that day's limit.  A draw dated
    more than a year after its fetch is a misprint and left out.
    """
    ok = F.col("http_status") == 200
    # A failed fetch shows nothing, whatever its page holds.
    daily = pages.where(F.col("request_count") == 1).withColumn("html", F.when(ok, F.col("html"))).withColumn(
        "http_status", F.lit(200))
    parsed = draw_lists(daily, keep=("series", "fetched_at")).select(
        "series", "fetched_at", F.when(F.col("draws") > 0, draw_at(F.lit(0))).alias("draw"))
    numbers = [F.get(F.col(f"draw.{PRIZE_COLUMNS[tier - 1]}"), F.lit(s)) if tier else F.col("draw.special")
               for tier, s in slot_ids()]
    bits = sum((F.when(n.isNotNull(), F.lit(1 << k)).otherwise(F.lit(0)) for k, n in enumerate(numbers)), F.lit(0))
    own = F.struct(F.to_date("fetched_at").alias("draw_date"), F.lit(True).alias("watched"), F.lit(0).alias("bits"))
    seen = F.struct(F.col("draw.draw_date").alias("draw_date"), F.lit(False).alias("watched"), bits.alias("bits"))
    events = parsed.select("series", "fetched_at", F.inline(F.array(own, seen))).where(
        F.date_diff("draw_date", F.to_date("fetched_at")) <= 366)
    timed = events.join(series.select("series", "draw_time", "dow"), "series").where(
        (F.col("dow") == 7) | (F.weekday("draw_date") == F.col("dow"))).withColumn("alarm_at", _limit("draw_date", minutes))
    in_time = local_instant("fetched_at", F.lit("UTC")) <= F.col("alarm_at")
    return timed.select("series", "draw_date", "alarm_at", "watched", F.when(in_time, F.col("bits")).otherwise(0).alias("shown"))


def start_overdue_alarm(pages: DataFrame, series: DataFrame, clock: Clock, path: str, checkpoint: str,
                        minutes: int = 30, lateness: str = "1 day", trigger: dict | None = None) -> StreamingQuery:
    """Raise one alarm for every watched draw day whose complete draw no page showed ``minutes`` after its draw time.

    A series day keeps 27 bits of state until its limit has passed.  Times are wall-clock times of the series.
    """
    events = clock.joined(draw_day_events(pages, series, minutes), "alarm_at", lateness)
    days = events.groupBy("series", "draw_date", "alarm_at").agg(
        F.bool_or("watched").alias("watched"), F.bit_or("shown").alias("shown"))
    missing = F.lit(SLOTS_OF_A_DRAW) - F.bit_count("shown")
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("alarm_at").cast("timestamp_ntz"))
    late = days.where(F.col("watched") & (missing > 0)).select(
        "series", "draw_date", wall_clock.alias("alarm_at"), missing.cast("int").alias("missing"))
    return _append(late, path, checkpoint, trigger)


REQUEST = ("series", "request_date", "request_count", "dow")


def start_fetch_bursts(pages: DataFrame, clock: Clock, path: str, checkpoint: str, gap_minutes: int = 5,
                       lateness: str = "1 day", trigger: dict | None = None) -> StreamingQuery:
    """Report bursts of at least two fetches of one request, each at most ``gap_minutes`` after the one before."""
    fetches = pages.select(*REQUEST, "fetched_at", "http_status", local_instant("fetched_at", F.lit("UTC")).alias("at"))
    session = F.session_window("at", f"{gap_minutes} minutes")  # a fetch right at the end of the gap still belongs
    bursts = clock.joined(fetches, "at", lateness).groupBy(*REQUEST, session).agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        F.count("fetched_at").alias("pages"), F.count_if(F.col("http_status") != 200).alias("failed"))
    return _append(bursts.where(F.col("pages") > 1).drop("session_window"), path, checkpoint, trigger)
