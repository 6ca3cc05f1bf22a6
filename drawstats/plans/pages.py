"""Named jobs over stored result pages.

Extraction reads each page's HTML once; pages never move between tasks, so
these jobs have no shuffle.  Filters on page columns (status, request count)
reach the Parquet scan before any HTML is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawstats.operators.history import audit_against_pages
from drawstats.operators.pages import (
    draw_at,
    draw_counts,
    draw_lists,
    draws_from_lists,
    extract_elements as element_rows,
    extract_tier as tier_rows,
    misaligned,
)
from drawstats.operators.recovery import lists_by_heading, usable_lists
from drawstats.plans.analysis import draws as stored_draws
from drawstats.schema import DRAW_COLUMNS, DRAW_FIELDS
from drawstats.session import run_folder
from drawstats.sources.tables import read_pages
from drawstats.streaming import store


def extract_elements(spark: SparkSession, data_dir: str, tag: str = "div", attr: str = "id",
                     value: str = "rs_0_0") -> DataFrame:
    """Text of every element with the given tag and attribute value, per page, in document order."""
    return element_rows(read_pages(spark, data_dir), value, tag, attr)


def extract_tier(spark: SparkSession, data_dir: str, tier: int = 3) -> DataFrame:
    """One prize tier's cleaned numbers per page and draw position (tier 3: six slots)."""
    return tier_rows(read_pages(spark, data_dir), tier)


def extract_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every draw record of every stored page, any fetch status."""
    return draws_from_lists(draw_lists(read_pages(spark, data_dir)))


def page_draw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many draws each stored page yields, 0 included."""
    return draw_counts(read_pages(spark, data_dir)).select("page_id", F.col("draws").cast("int"))


def misaligned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose date and slot lists differ in length."""
    return misaligned(draw_counts(read_pages(spark, data_dir)))


def first_draws(lists: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The draw at position 0 of every page that has one; pages without draws are skipped."""
    first = lists.where(F.col("draws") > 0).select(*keep, draw_at(F.lit(0)).alias("d"))
    return first.select(*keep, *[F.col(f"d.{c}").alias(c) for c in DRAW_COLUMNS])


def first_draw_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first (newest) draw of each page, skipping pages without draws."""
    return first_draws(draw_lists(read_pages(spark, data_dir)))


FETCH = ("page_id", "series", "fetched_at")


def daily_lists(pages: DataFrame) -> DataFrame:
    """Element lists of every successful daily fetch."""
    return draw_lists(pages.where((F.col("request_count") == 1) & (F.col("http_status") == 200)), keep=FETCH)


def daily_candidates(pages: DataFrame) -> DataFrame:
    """Newest draw of each successful daily fetch, kept only when dated the fetch's own day."""
    return draws_of_the_day(first_draws(daily_lists(pages), keep=FETCH))


def draws_of_the_day(first: DataFrame) -> DataFrame:
    """Those newest draws of fetches that are dated the fetch's own day."""
    return first.where(F.col("draw_date") == F.to_date("fetched_at")).select("page_id", "series", *DRAW_COLUMNS)


def daily_new_draw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fetches whose newest draw is dated the day of the fetch, one row per page."""
    return daily_candidates(read_pages(spark, data_dir))


BACKFILL_SCHEMA = T.StructType([T.StructField("series", T.StringType()), *DRAW_FIELDS,
                                T.StructField("page_id", T.StringType()), T.StructField("pos", T.IntegerType())])


def load_backfill_pages(pages: DataFrame, root: str, load: str) -> None:
    """Add the well-formed draws of fetched pages to the typed history below ``root``.

    Successful pages only.  Every load has a name and its own folder in each of
    four tables, and repeating it under that name rewrites them, so a run that
    failed half-way neither loses nor doubles draws:

    * ``parsed``: each page once, with its 28 element lists
    * ``history``: dated draws of aligned pages
    * ``quarantine``: misaligned pages with all their lists, and undated draws
    * ``page_counts``: draws per page, 0 included
    """
    keep = ("page_id", "series")
    folder = lambda table: f"{root}/{table}/load={load}"
    lists = store.write_part(draw_lists(pages.where(F.col("http_status") == 200), keep=keep), folder("parsed"))
    draws = draws_from_lists(lists.where("aligned"), keep=keep).select(*BACKFILL_SCHEMA.fieldNames())
    draws.where(F.col("draw_date").isNotNull()).write.mode("overwrite").parquet(folder("history"))
    _set_aside(draws, lists, folder("quarantine"))
    lists.select(*keep, F.col("draws").cast("int")).write.mode("overwrite").parquet(folder("page_counts"))


def _set_aside(draws: DataFrame, lists: DataFrame, path: str) -> None:
    """Write undated draws, and misaligned pages with all their lists."""
    undated = draws.where(F.col("draw_date").isNull()).withColumn("reason", F.lit("undated_draw"))
    whole = lists.where("NOT aligned").select("page_id", "series", "lists", F.lit("misaligned_page").alias("reason"))
    undated.unionByName(whole, allowMissingColumns=True).write.mode("overwrite").parquet(path)


def load_daily_pages(pages: DataFrame, root: str, load: str) -> None:
    """Add the new draws of daily fetches to the typed history below ``root``, as ``load_backfill_pages`` does.

    A fetch gives its newest draw when that is dated the day of the fetch.
    Misaligned pages are also set aside, for inspection.
    """
    folder = lambda table: f"{root}/{table}/load={load}"
    lists = store.write_part(daily_lists(pages), folder("parsed"))
    first = first_draws(lists, keep=FETCH)
    draws_of_the_day(first).withColumn("pos", F.lit(0)).write.mode("overwrite").parquet(folder("history"))
    _set_aside(first.drop("fetched_at").withColumn("pos", F.lit(0)), lists, folder("quarantine"))


def read_page_history(spark: SparkSession, root: str) -> DataFrame:
    """The typed history that page loads have written below ``root``."""
    return spark.read.schema(BACKFILL_SCHEMA).parquet(f"{root}/history").select(*BACKFILL_SCHEMA.fieldNames())


def backfill_pages_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the draws of fetched pages into a new typed history and return what was appended."""
    folder = run_folder(spark, "backfill_pages_to_history")
    load_backfill_pages(read_pages(spark, data_dir), folder, "all")
    return read_page_history(spark, folder)


def load_all_pages(pages: DataFrame, root: str, load: str) -> None:
    """Add the draws of fetched pages to the typed history, also those of misaligned pages.

    Works as ``load_backfill_pages`` does, but gives each number of a misaligned
    page to the date heading that it stands under; such draws are marked
    ``recovered``.  Only pages on which that is ambiguous are set aside whole.
    """
    keep = ("page_id", "series")
    folder = lambda table: f"{root}/{table}/load={load}"
    parsed = store.write_part(lists_by_heading(pages.where(F.col("http_status") == 200), keep), folder("parsed"))
    draws = draws_from_lists(usable_lists(parsed, keep), (*keep, "recovered"))
    draws.where(F.col("draw_date").isNotNull()).write.mode("overwrite").parquet(folder("history"))
    undated = draws.where(F.col("draw_date").isNull()).withColumn("reason", F.lit("undated_draw"))
    ambiguous = parsed.where("NOT aligned AND placed IS NULL").select(*keep, "lists", F.lit("ambiguous_page").alias("reason"))
    undated.unionByName(ambiguous, allowMissingColumns=True).write.mode("overwrite").parquet(folder("quarantine"))


def recover_pages_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fetched pages, misaligned ones included, into a new typed history and return what was appended."""
    folder = run_folder(spark, "recover_pages_to_history")
    load_all_pages(read_pages(spark, data_dir), folder, "all")
    return spark.read.parquet(f"{folder}/history").select("page_id", "pos", "series", *DRAW_COLUMNS, "recovered")


def audit_history_against_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw days shown on well-formed pages that the stored history lacks or holds with another special prize."""
    pages = read_pages(spark, data_dir).where(F.col("http_status") == 200)
    shown = draws_from_lists(draw_lists(pages, keep=FETCH).where("aligned"), keep=FETCH)
    return audit_against_pages(shown.where(F.col("draw_date").isNotNull()), stored_draws(spark, data_dir))


def fetch_summary(pages: DataFrame) -> DataFrame:
    """Per series and request kind: pages stored, distinct requests, retries, failures, empty pages, draws.

    Retries are pages beyond the first for the same (series, day, count)
    request.  Empty pages are successful fetches that yield no draw.
    Counted per request first, then per series, both pre-aggregated.
    """
    counted = draw_counts(pages, keep=("series", "request_date", "request_count", "http_status"))
    ok = F.col("http_status") == 200
    per_request = counted.groupBy("series", "request_count", "request_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~ok).alias("failed"),
        F.count_if(ok & (F.col("draws") == 0)).alias("empty"), F.sum("draws").alias("draws"))
    return per_request.groupBy("series", "request_count").agg(
        F.sum("pages").cast("bigint").alias("pages"), F.count(F.lit(1)).cast("bigint").alias("requests"),
        (F.sum("pages") - F.count(F.lit(1))).cast("bigint").alias("retried"),
        F.sum("failed").cast("bigint").alias("failed"), F.sum("empty").cast("bigint").alias("empty"),
        F.sum("draws").cast("bigint").alias("draws"))


def page_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch bookkeeping per series and request kind: pages, requests, retries, failures, empty pages, draws."""
    return fetch_summary(read_pages(spark, data_dir))


def publish_latency(pages: DataFrame, series: DataFrame) -> DataFrame:
    """Per series and draw day: the first daily fetch that showed the complete draw, and its delay.

    Daily fetches fill in gradually after the draw time ('...' cells are
    NULL).  A draw is complete when the special and every slot are numbers.
    Only fetches showing the fetch day's own draw count.  ``latency_minutes``
    is the time from the series' draw time to that fetch, on the fetch
    clock.  Pages are parsed once, then one aggregate per series day.
    """
    from drawstats.functions.columns import clock_micros, time_of_day_micros
    keep = ("page_id", "series", "fetched_at")
    daily = pages.where((F.col("request_count") == 1) & (F.col("http_status") == 200))
    first = first_draws(draw_lists(daily, keep=keep), keep=keep)
    complete = F.col("special").isNotNull()
    for c in DRAW_COLUMNS[2:]:
        complete = complete & F.forall(c, lambda x: x.isNotNull())
    shown = first.where((F.col("draw_date") == F.to_date("fetched_at")) & complete)
    per_day = shown.groupBy("series", "draw_date").agg(F.min("fetched_at").alias("first_complete"))
    timed = per_day.join(series.select("series", "draw_time"), "series", "left")
    delay = (time_of_day_micros("first_complete") - clock_micros("draw_time")) / F.lit(60_000_000.0)
    return timed.select("series", "draw_date", "first_complete", delay.alias("latency_minutes"))


def daily_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the draw time each series' complete result first appeared in a daily fetch."""
    from drawstats.sources.tables import read_table
    return publish_latency(read_pages(spark, data_dir), read_table(spark, data_dir, "lottery_series"))


def draw_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month: days with a complete daily fetch and the median delay after the draw time.

    A month whose median grows flags a series whose publication slips.  The
    median is exact: a group holds at most one value per day of the month.
    """
    from drawstats.sources.tables import read_table
    latency = publish_latency(read_pages(spark, data_dir), read_table(spark, data_dir, "lottery_series"))
    monthly = latency.groupBy("series", F.date_trunc("month", "draw_date").cast("date").alias("month"))
    return monthly.agg(F.count(F.lit(1)).alias("days"),
                       F.median("latency_minutes").alias("median_latency_minutes"))
