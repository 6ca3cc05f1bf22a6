"""Backfill planning and fetch bookkeeping.

A backfill steps back from a series' anchor day in windows of ``page_days``
days until the horizon of ``years`` x 365 days is covered; each window is one
page request of ``page_days`` draws.  The last window is not clipped, so
windows may reach past the horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import last_draw_day as draw_day_at
from drawstats.functions.columns import parse_wire_date


def backfill_windows(series: DataFrame, years: int = 30, page_days: int = 300, dow: int = 7) -> DataFrame:
    """One row per planned request: series, window, start_date, end_date, count, dow.

    ``years``, ``page_days`` and ``dow`` apply to series whose table has no
    such column or a NULL in it.
    """
    for name, default in (("years", years), ("page_days", page_days), ("dow", dow)):
        value = F.coalesce(F.col(name), F.lit(default)) if name in series.columns else F.lit(default)
        series = series.withColumn(name, value)
    planned = series.where(F.col("anchor_date").isNotNull() & (F.col("page_days") > 0) & (F.col("years") > 0))
    n = F.ceil(F.col("years") * 365 / F.col("page_days")).cast("int")
    windows = planned.select("series", "anchor_date", "page_days", "dow",
                             F.explode(F.sequence(F.lit(0), n - 1)).alias("window"))
    end = F.date_sub("anchor_date", F.col("window") * F.col("page_days"))
    return windows.select(
        "series", F.col("window").cast("int"), F.date_sub(end, F.col("page_days") - 1).alias("start_date"),
        end.alias("end_date"), F.col("page_days").cast("int").alias("count"), F.col("dow").cast("int"))


def backfill_coverage(windows: DataFrame, pages: DataFrame) -> DataFrame:
    """Per planned window: how many successful backfill pages were stored for it (retries count)."""
    fetched = (pages.where((F.col("request_count") == 300) & (F.col("http_status") == 200))
               .select("series", parse_wire_date("request_date").alias("end_date"))
               .where(F.col("end_date").isNotNull())
               .groupBy("series", "end_date").agg(F.count(F.lit(1)).alias("pages")))
    joined = windows.join(fetched, on=["series", "end_date"], how="left")
    return joined.select("series", "window", "end_date", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"))


def last_draw_day(pages: DataFrame, series: DataFrame) -> DataFrame:
    """For each fetch, the newest draw day available then, from the series' publication time."""
    cutoffs = series.select("series", "draw_time")
    joined = pages.select("page_id", "series", "fetched_at").join(cutoffs, "series", "left")
    return joined.select("page_id", "series", "fetched_at", draw_day_at("fetched_at", "draw_time").alias("draw_day"))


def repeated_fetches(pages: DataFrame) -> DataFrame:
    """Responses stored more than once for the same request (same series, day, count and HTML).

    Pages are grouped on a SHA-256 digest and the length of their HTML, so
    the shuffle carries 40 bytes per page instead of the page itself.
    """
    keyed = pages.select("series", "request_date", "request_count", "page_id",
                         F.sha2("html", 256).alias("digest"), F.length("html").alias("size"))
    groups = keyed.groupBy("series", "request_date", "request_count", "digest", "size").agg(
        F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("first_page_id"))
    return groups.where(F.col("pages") > 1).select("series", "request_date", "request_count",
                                                   F.col("pages").cast("bigint"), "first_page_id")


def refetch_plan(windows: DataFrame, missing: DataFrame, coverage: DataFrame) -> DataFrame:
    """The planned windows in which draw days are missing, with their number and the pages already stored.

    Windows follow each other without gaps from the anchor day back, so a
    missing day gives its window's number directly.
    """
    anchors = windows.where(F.col("window") == 0).select("series", F.col("end_date").alias("anchor"), "count")
    number = F.floor(F.date_diff("anchor", "draw_date") / F.col("count")).cast("int")
    gaps = (missing.join(anchors, "series").groupBy("series", number.alias("window"))
            .agg(F.count(F.lit(1)).alias("missing_days")))
    stored = coverage.select("series", "window", F.col("pages").alias("stored_pages"))
    return windows.join(gaps, ["series", "window"]).join(stored, ["series", "window"]).select(
        *windows.columns, "missing_days", "stored_pages")
