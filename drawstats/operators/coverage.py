"""How many draw days of each backfill window the stored pages cover, whatever was requested.

A page spans the days from its oldest to its newest draw.  Spans are reduced to
different ones and merged, so the work is bounded by the calendar and not by how
often pages were fetched.  Days are the bits of words of 64 days, which keeps joins
of windows, draw days and spans small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.functions.columns import date_token, parse_wire_date
from drawstats.operators.pages import draw_lists

BIN_DAYS = 512  # days of one bin, in which spans and windows meet
WORD_DAYS = 64


def page_spans(pages: DataFrame) -> DataFrame:
    """``series``, ``first_day`` and ``last_day`` of the draws of successful pages, with the number of ``pages`` alike."""
    lists = draw_lists(pages.where(F.col("http_status") == 200), keep=("series",)).where("draws > 0")
    dates = F.transform(F.slice(F.get("lists", F.lit(0)), F.lit(1), F.col("draws")), lambda t: parse_wire_date(date_token(t)))
    spans = lists.select("series", dates.alias("dates")).select(
        "series", F.array_min("dates").alias("first_day"), F.array_max("dates").alias("last_day"))
    return spans.where(F.col("first_day").isNotNull()).groupBy("series", "first_day", "last_day").agg(F.count("*").alias("pages"))


def _word(day) -> Column:
    return F.floor(F.unix_date(day) / WORD_DAYS)


def _day_words(rows: DataFrame, start: str, end: str, *keep: str) -> DataFrame:
    """One row per ``word`` that the days from ``start`` to ``end`` touch, with these days as ``bits``."""
    words = rows.select(*keep, start, end, F.explode(F.sequence(_word(start), _word(end))).alias("word"))
    first = F.greatest(F.unix_date(start) - F.col("word") * WORD_DAYS, F.lit(0))
    last = F.least(F.unix_date(end) - F.col("word") * WORD_DAYS, F.lit(WORD_DAYS - 1))
    ones = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), (WORD_DAYS - 1 - last + first).cast("int"))
    return words.withColumn("bits", F.call_function("shiftleft", ones, first.cast("int")))


def draw_day_words(series: DataFrame) -> DataFrame:
    """The days of ``expected_draw_days`` as ``series``, ``word`` and ``bits``."""
    known = series.where(F.col("anchor_date").isNotNull() & (F.col("first_draw") <= F.col("anchor_date")))
    words = _day_words(known, "first_draw", "anchor_date", "series", "dow")
    # Day 0 was a Thursday, weekday 3.
    one = F.lit(1).cast("long")
    weekday = lambda day: F.pmod(F.col("word") * WORD_DAYS + day + 3, F.lit(7))
    drawn = F.aggregate(F.sequence(F.lit(0), F.lit(WORD_DAYS - 1)), F.lit(0).cast("long"), lambda bits, day: F.when(
        weekday(day) == F.col("dow"), bits.bitwiseOR(F.call_function("shiftleft", one, day))).otherwise(bits))
    return words.where(F.col("dow").between(0, 7)).select(
        "series", "word", F.when(F.col("dow") == 7, F.col("bits")).otherwise(F.col("bits").bitwiseAND(drawn)).alias("bits"))


def covered_words(spans: DataFrame) -> DataFrame:
    """The days that lie in at least one span: every ``series`` and ``word`` once, with its days as ``covered``."""
    longest = spans.groupBy("series", "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy("series").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    # What earlier spans reach already is cut off, so long spans are not repeated.
    reached = F.max("last_day").over(earlier)
    fresh = longest.withColumn("from", F.greatest("first_day", F.date_add(reached, 1))).where(F.col("from") <= F.col("last_day"))
    return _day_words(fresh, "from", "last_day", "series").groupBy("series", "word").agg(F.bit_or("bits").alias("covered"))


def _bins(start: str, end: str):
    number = lambda day: F.floor(F.unix_date(day) / BIN_DAYS)
    return F.explode(F.sequence(number(start), number(end))).alias("bin")


def window_coverage(windows: DataFrame, draw_days: DataFrame, spans: DataFrame) -> DataFrame:
    """Per window of ``series``, ``window``, ``start_date`` and ``end_date``: ``draw_days``, ``covered_days`` and ``pages``.

    ``draw_days`` lists the days on which series draw, by ``draw_date`` or as
    ``draw_day_words`` does.  A page counts once for each window with which it shares a day.
    """
    key = ["series", "window"]
    if "draw_date" in draw_days.columns:
        draw_days = _day_words(draw_days.withColumn("end", F.col("draw_date")), "draw_date", "end", "series")
    words = _day_words(windows, "start_date", "end_date", *key).withColumnRenamed("bits", "asked").join(
        draw_days.select("series", "word", "bits"), ["series", "word"])
    drawn = F.col("asked").bitwiseAND(F.col("bits"))
    counted = words.join(covered_words(spans), ["series", "word"], "left").groupBy(*key).agg(
        F.sum(F.bit_count(drawn)).alias("draw_days"), F.sum(F.bit_count(drawn.bitwiseAND(F.col("covered")))).alias("covered_days"))
    # Spans and windows meet in bins, and count in the first bin that both have.
    met = windows.select("*", _bins("start_date", "end_date")).join(
        spans.select("series", "first_day", "last_day", F.col("pages").alias("fetched"), _bins("first_day", "last_day")), ["series", "bin"])
    shared = F.floor(F.unix_date(F.greatest("start_date", "first_day")) / BIN_DAYS)
    pages = met.where((F.col("first_day") <= F.col("end_date")) & (F.col("last_day") >= F.col("start_date"))
                      & (F.col("bin") == shared)).groupBy(*key).agg(F.sum("fetched").alias("pages"))
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return windows.join(counted, key, "left").join(pages, key, "left").select(
        *key, "start_date", "end_date", none("draw_days"), none("covered_days"), none("pages"))
