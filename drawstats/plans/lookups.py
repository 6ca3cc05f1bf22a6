"""Named jobs that answer from stored tables of their own: the number index and the draw versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.columns import local_instant
from drawstats.operators.messages import ingest_messages
from drawstats.operators.number_index import extend_index, look_up, newest_specials
from drawstats.operators.versions import draw_versions, known_at
from drawstats.plans.analysis import LOADED_HISTORY_SQL, draws
from drawstats.plans.pages import FETCH, daily_lists, first_draws
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages, read_pages, read_table
from drawstats.streaming import store


def number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and in which tier each series' newest special prize has come up in any series, from a stored index."""
    history, folder = draws(spark, data_dir), run_folder(spark, "number_lookup")
    extend_index(history, folder, "all")
    return look_up(spark, folder, newest_specials(history))


NUMBER_LOOKUP_SQL = LOADED_HISTORY_SQL + """, wanted AS (
  SELECT DISTINCT special AS number FROM (
    SELECT special, draw_date = max(draw_date) OVER (PARTITION BY series) AS newest FROM draws WHERE special IS NOT NULL)
  WHERE newest
), numbers AS (
  SELECT special AS number, series, draw_date, 0 AS tier FROM draws
""" + "".join(f"  UNION ALL SELECT unnest(prize{k}), series, draw_date, {k} FROM draws\n" for k in range(1, 8)) + """)
SELECT DISTINCT number, series, draw_date, tier FROM numbers JOIN wanted USING (number)"""


def history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every daily fetch, the version of its draw that the topic had delivered by that moment."""
    messages = ingest_messages(read_messages(spark, data_dir), keep=("partition", "offset", "timestamp"))
    versions = store.write_part(draw_versions(messages), f"{run_folder(spark, 'history_as_known')}/versions")
    shown = first_draws(daily_lists(read_pages(spark, data_dir)), keep=FETCH).where(F.col("draw_date").isNotNull())
    zones = read_table(spark, data_dir, "lottery_series").select("series", "time_zone")
    fetches = shown.join(zones, "series", "left").select(
        "page_id", "series", "draw_date", F.col("special").alias("page_special"),
        local_instant("fetched_at", F.coalesce("time_zone", F.lit("UTC"))).alias("at"))
    return known_at(fetches, versions).select(
        "page_id", "series", "draw_date", "page_special", "version.partition", "version.offset",
        F.col("version.special").alias("known_special"))
