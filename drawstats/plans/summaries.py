"""Named jobs that summarise the history, the topic and the stored pages in one table each."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.columns import ending
from drawstats.operators.backfill import backfill_windows
from drawstats.operators.coverage import draw_day_words, page_spans, window_coverage
from drawstats.operators.ending_sets import endings_of_days, frequent_sets
from drawstats.operators.lag_summaries import daily_lag_summaries, lag_percentiles
from drawstats.operators.messages import ingest_messages
from drawstats.plans.analysis import LOADED_HISTORY_SQL, draws
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages, read_pages, read_table
from drawstats.streaming import store


def frequency_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit ending frequencies by region, year and weekday, with every subtotal and the grand total.

    The history is counted once, to at most one row per series, year, weekday and
    ending; all eight groupings are summed from those.
    """
    counted = draws(spark, data_dir).where(F.col("special").isNotNull()).groupBy(
        "series", F.year("draw_date").alias("year"), F.weekday("draw_date").alias("weekday"),
        ending("special", 2).alias("number")).agg(F.count("*").alias("rows"))
    regions = read_table(spark, data_dir, "lottery_series").select("series", "region")
    by = ("region", "year", "weekday")
    selections = [[*some, "number"] for n in range(4) for some in combinations(by, n)]
    grouped = counted.join(regions, "series", "left").groupingSets(selections, *by, "number")
    return grouped.agg(*[(F.grouping(c) == 0).alias(f"by_{c}") for c in by], F.sum("rows").alias("count")).select(
        *[f"by_{c}" for c in by], *by, "number", "count")


FREQUENCY_SUBTOTALS_SQL = LOADED_HISTORY_SQL + """, placed AS (
  SELECT region, CAST(year(draw_date) AS INTEGER) AS year, CAST(isodow(draw_date) - 1 AS INTEGER) AS weekday, right(special, 2) AS number
  FROM draws LEFT JOIN lottery_series USING (series) WHERE special IS NOT NULL
)
SELECT grouping(region) = 0 AS by_region, grouping(year) = 0 AS by_year, grouping(weekday) = 0 AS by_weekday,
       region, year, weekday, number, CAST(count(*) AS BIGINT) AS count
FROM placed GROUP BY number, CUBE (region, year, weekday)"""


def window_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many draw days of each backfill window the stored pages really cover."""
    series = read_table(spark, data_dir, "lottery_series")
    spans = store.write_part(page_spans(read_pages(spark, data_dir)), f"{run_folder(spark, 'window_day_coverage')}/spans")
    return window_coverage(backfill_windows(series).select("series", "window", "start_date", "end_date"), draw_day_words(series), spans)


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of arrival lags per series and month and per series, from stored daily summaries."""
    messages = ingest_messages(read_messages(spark, data_dir), keep=("timestamp",))
    days = store.write_part(daily_lag_summaries(messages), f"{run_folder(spark, 'arrival_lag_percentiles')}/days")
    monthly = lag_percentiles(days, ("series", F.trunc("arrival_day", "month").alias("month")))
    return monthly.unionByName(lag_percentiles(days).withColumn("month", F.lit(None).cast("date"))).select(
        "series", "month", "messages", "p50", "p90", "p99")


def frequent_ending_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more two-digit endings that come up together on at least one day in a hundred."""
    return frequent_sets(endings_of_days(draws(spark, data_dir)))
