"""Named jobs over stored broker records of the draw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.wire import decode_messages as decode
from drawstats.functions.wire import encode_draws
from drawstats.operators.messages import (
    arrival_lag as lag_per_series,
    decoded_records,
    ingest_messages,
    newest_version,
    rejected_records,
)
from drawstats.operators.resends import duplicate_runs
from drawstats.plans.analysis import LOADED_HISTORY_SQL, draws
from drawstats.schema import DRAW_COLUMNS, TIER_FIELDS, WIRE_FIELDS
from drawstats.session import run_folder
from drawstats.sources.tables import read_messages
from drawstats.streaming import store


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded into the nine wire fields, flagged when not a JSON object."""
    return decode(read_messages(spark, data_dir))


def ingested_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed draws of all loadable records (the batch form of the ingest stream)."""
    return ingest_messages(read_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records ingestion cannot load, with the reason."""
    return rejected_records(decoded_records(read_messages(spark, data_dir)))


def publish_draws_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed draws to a topic (series as key, wire JSON as value) and return its records.

    The topic is a folder of records; ``sources.kafka.publish_draws`` sends the same ones to a broker.
    """
    return store.write_part(encode_draws(draws(spark, data_dir)), f"{run_folder(spark, 'publish_draws')}/topic")


def combine_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history and ingested message draws as one table, every row kept."""
    history = draws(spark, data_dir).select("series", *DRAW_COLUMNS, F.lit("history").alias("source"))
    messages = ingested_draws(spark, data_dir).select("series", *DRAW_COLUMNS, F.lit("messages").alias("source"))
    return history.unionByName(messages)


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History upserted with ingested draws: one draw per series and day, newest version winning.

    The merged history is published as a new committed version, which is returned.
    """
    new = ingest_messages(read_messages(spark, data_dir), keep=("partition", "offset", "timestamp"))
    folder = run_folder(spark, "reconcile_history")
    store.publish(newest_version(draws(spark, data_dir), new), folder, 0)
    return store.read_current(spark, folder)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how many days after the draw its messages arrived (batch form)."""
    return lag_per_series(ingest_messages(read_messages(spark, data_dir), keep=("partition", "offset", "timestamp")))


def message_duplicate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the topic that resend an earlier stretch unchanged, as restarted producers leave them."""
    return duplicate_runs(read_messages(spark, data_dir))


# --- SQL statements of the same results -------------------------------------

_CLEAN = "CASE WHEN regexp_full_match({x}, '[0-9]+') THEN {x} END"

# Records decoded: a value is loadable only when it is one JSON object.
DECODED_MESSAGES_CTE = """
WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS series, decode(value) AS v FROM draw_messages
), flagged AS (
  SELECT *, NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS corrupt FROM raw
), decoded AS (
  SELECT "partition", "offset", "timestamp", series,
""" + ",\n".join(f"         CASE WHEN NOT corrupt THEN v->>'$.{f}' END AS {f}" for f in WIRE_FIELDS) + """,
         corrupt
  FROM flagged
), typed AS (
  SELECT *,
         CASE WHEN NOT corrupt AND regexp_full_match(ngay, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(ngay, '%d-%m-%Y') AS DATE) END AS draw_date
  FROM decoded
), ingested AS (
  SELECT "partition", "offset", "timestamp", series, draw_date,
         """ + _CLEAN.format(x="dacbiet") + """ AS special,
""" + ",\n".join(f"         list_transform(string_split({t}, ' '), lambda x: {_CLEAN.format(x='x')}) AS prize{k}"
                 for k, t in enumerate(TIER_FIELDS, start=1)) + """
  FROM typed WHERE draw_date IS NOT NULL
)
"""

DECODE_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", series, ngay, dacbiet, giainhat, giainhi, giaiba, giaitu, giainam, giaisau, giaibay,
       corrupt
FROM decoded"""

INGESTED_DRAWS_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", series, draw_date, special, prize1, prize2, prize3, prize4, prize5, prize6, prize7
FROM ingested"""

MESSAGE_REJECTS_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", CASE WHEN corrupt THEN 'corrupt' ELSE 'bad_date' END AS reason
FROM typed WHERE draw_date IS NULL"""

ARRIVAL_LAG_SQL = DECODED_MESSAGES_CTE + """, lags AS (
  SELECT series, CAST(CAST(timezone('UTC', "timestamp") AS DATE) - draw_date AS INTEGER) AS lag
  FROM ingested WHERE series IS NOT NULL
)
SELECT series, CAST(count(*) AS BIGINT) AS messages, min(lag) AS min_lag_days, max(lag) AS max_lag_days
FROM lags GROUP BY series"""

COMBINE_DRAWS_SQL = LOADED_HISTORY_SQL.rstrip() + "," + DECODED_MESSAGES_CTE.replace("WITH raw AS", " raw AS", 1) + """
SELECT series, draw_date, special, prize1, prize2, prize3, prize4, prize5, prize6, prize7, 'history' AS source
FROM draws
UNION ALL
SELECT series, draw_date, special, prize1, prize2, prize3, prize4, prize5, prize6, prize7, 'messages' AS source
FROM ingested"""


MESSAGE_DUPLICATE_RUNS_SQL = """
WITH placed AS (
  SELECT "partition", "offset", key,
         lag("offset") OVER (PARTITION BY "partition", key, value ORDER BY "offset") AS original
  FROM (SELECT DISTINCT "partition", "offset", key, value FROM draw_messages)
), shifted AS (
  SELECT *, "offset" - original AS shift,
         "offset" - row_number() OVER (PARTITION BY "partition", key, "offset" - original ORDER BY "offset") AS run
  FROM placed WHERE original IS NOT NULL
)
SELECT decode(key) AS series, "partition", min("offset") AS first_offset, min(original) AS original_offset,
       CAST(count(*) AS BIGINT) AS length
FROM shifted GROUP BY key, "partition", shift, run"""
