"""Percentiles of arrival lags over any span of days, from small stored summaries.

One quantile sketch per series and arrival day is stored; sketches of any days
merge into one, so a question about years reads kilobytes a day, no messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import utc_day_number

SKETCH_SIZE = 1600  # keeps ranks within half a percent
PERCENTS = (50, 90, 99)


def daily_lag_summaries(draws: DataFrame) -> DataFrame:
    """``series``, ``arrival_day`` (UTC), number of ``messages`` and ``lags``, the sketch of their lags in days."""
    day = utc_day_number("timestamp")
    lags = draws.where(F.col("series").isNotNull()).select(
        "series", F.date_from_unix_date(day).alias("arrival_day"), (day - F.unix_date("draw_date")).cast("long").alias("lag"))
    return lags.groupBy("series", "arrival_day").agg(
        F.count("*").alias("messages"), F.kll_sketch_agg_bigint("lag", SKETCH_SIZE).alias("lags"))


def lag_percentiles(summaries: DataFrame, by: Sequence[str | Column] = ("series",)) -> DataFrame:
    """Exact number of ``messages`` and percentiles ``p50``, ``p90``, ``p99`` of the lags of every group of summaries."""
    merged = summaries.groupBy(*by).agg(F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("lags", SKETCH_SIZE).alias("lags"))
    return merged.select("*", *[F.kll_sketch_get_quantile_bigint("lags", F.lit(p / 100)).cast("int").alias(f"p{p}")
                                for p in PERCENTS]).drop("lags")
