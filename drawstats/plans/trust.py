"""Named jobs that weigh the sources of draws against each other, and a betting rule against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.wire import decode_messages
from drawstats.operators import backtest
from drawstats.operators.repair import repair_history
from drawstats.operators.trust import disputes, settled_draws, settled_slots, slot_votes, source_versions
from drawstats.plans.analysis import LOADED_HISTORY_SQL, draws
from drawstats.plans.pages import load_all_pages
from drawstats.schema import DRAW_COLUMNS, RAW_HISTORY_SCHEMA
from drawstats.session import run_folder
from drawstats.sources.files import with_year
from drawstats.sources.tables import read_messages, read_pages, read_raw_history, read_table
from drawstats.streaming import store

SOURCES = ("history", "messages", "pages")  # least trusted first


def publish_trusted_history(history: DataFrame, messages: DataFrame, pages: DataFrame, digits: dict[int, int], root: str) -> None:
    """Settle the stored history, the topic and the result pages into one draw per series and day.

    ``digits`` is the usual number of digits per tier.  Tables below ``root``:

    * ``trusted``: the settled draws, by year
    * ``disputes``: every number of the slots on which sources disagree, with its sources
    * ``history_rejects``, ``message_rejects``: records beyond repair, corrupt, or without a series, kept whole
    * ``pages``: tables of the page load, with its own quarantine
    * ``repaired_history``, ``decoded_messages``, ``repaired_messages``, ``versions``, ``slots``: what the others are made from
    """
    spark = history.sparkSession
    rows = store.write_part(repair_history(history, digits), f"{root}/repaired_history")
    rows.where("draw_date IS NULL").select(*RAW_HISTORY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/history_rejects")
    record = ("partition", "offset", "series", "key", "value", "corrupt")
    plain = store.write_part(decode_messages(messages, ("partition", "offset", "key", "value")), f"{root}/decoded_messages")
    decoded = store.write_part(repair_history(plain, digits, record), f"{root}/repaired_messages")
    reason = F.when(F.col("corrupt"), "corrupt").when(F.col("draw_date").isNull(), "bad_date").when(F.col("series").isNull(), "no_series")
    (decoded.select("partition", "offset", "key", "value", reason.alias("reason")).where("reason IS NOT NULL")
     .write.mode("overwrite").parquet(f"{root}/message_rejects"))
    load_all_pages(pages, f"{root}/pages", "all")
    shown = spark.read.parquet(f"{root}/pages/history")
    versions = store.write_part(source_versions([rows, decoded, shown]), f"{root}/versions")
    votes = slot_votes(versions)
    slots = store.write_part(settled_slots(votes), f"{root}/slots")
    with_year(settled_draws(versions, slots)).write.mode("overwrite").partitionBy("year").parquet(f"{root}/trusted")
    held_by = F.array_compact(F.array(*[F.when(F.col("held_by").bitwiseAND(1 << bit) > 0, name) for bit, name in enumerate(SOURCES)]))
    disputes(votes, slots).withColumn("held_by", held_by).write.mode("overwrite").parquet(f"{root}/disputes")


def trusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted draw per series and day, each number being the one that most sources hold."""
    folder = run_folder(spark, "trusted_history")
    # One row per prize tier of a draw: eight.
    digits = {r.tier: r.digits for r in read_table(spark, data_dir, "prize_tiers").select("tier", "digits").collect()}
    publish_trusted_history(read_raw_history(spark, data_dir), read_messages(spark, data_dir), read_pages(spark, data_dir), digits, folder)
    return spark.read.parquet(f"{folder}/trusted").select("series", *DRAW_COLUMNS, "sources", "disputed")


def hot_number_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, whether betting each day on its six most frequent endings so far would have beaten chance."""
    return backtest.hot_number_backtest(draws(spark, data_dir))


HOT_NUMBER_BACKTEST_SQL = LOADED_HISTORY_SQL + """, days AS (
  SELECT series, draw_date, CAST(right(min(special), 2) AS INTEGER) AS ending
  FROM draws WHERE special IS NOT NULL GROUP BY series, draw_date HAVING min(special) = max(special)
), so_far AS (
  SELECT series, draw_date, ending, n, count(*) FILTER (ending = n) OVER (
    PARTITION BY series, n ORDER BY draw_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS times
  FROM days, range(100) AS r(n)
), bets AS (
  SELECT series, draw_date, ending, n, times, row_number() OVER (
    PARTITION BY series, draw_date ORDER BY times DESC, CAST(n AS VARCHAR) DESC) AS place
  FROM so_far
), played AS (
  SELECT series, draw_date, count(*) FILTER (times > 0 AND place <= 6) AS bets,
         count(*) FILTER (times > 0 AND place <= 6 AND n = ending) AS hits
  FROM bets GROUP BY ALL
)
SELECT series, CAST(count(*) AS BIGINT) AS days, CAST(sum(hits) AS BIGINT) AS hits,
       sum(hits) / count(*) * 100 AS hit_pct, sum(bets) / count(*) AS chance_pct
FROM played WHERE bets > 0 GROUP BY series"""
