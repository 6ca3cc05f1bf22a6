"""Named continuous jobs, each run over the stored tables as one catch-up run.

Each job reads a stored table as a stream (``availableNow``: every input
present now, in micro-batches, then stop), with a new checkpoint folder below
the session's ``spark.checkpoint.dir``, and returns its result as it stands
after the final batch.  In production the same ``start_*`` functions run with
a processing-time trigger against a broker or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawstats.plans.messages import DECODED_MESSAGES_CTE
from drawstats.schema import DRAW_COLUMNS, LATEST_SCHEMA, RESULTS_SCHEMA
from drawstats.session import run_folder
from drawstats.sources.files import read_result_csv, results_as_rows
from drawstats.sources.tables import read_history_stream, read_messages, read_pages
from drawstats.streaming import jobs as J
from drawstats.streaming import store

CATCH_UP = {"availableNow": True}


def _finish(query) -> None:
    query.awaitTermination()


def _empty_like(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """A batch DataFrame with no rows and the stream's columns."""
    return spark.createDataFrame([], stream.schema)


def _running(spark: SparkSession, data_dir: str, name: str, aggregate_of, finish=None) -> DataFrame:
    """A running aggregate of the message stream's draws."""
    return _running_over(J.stream_draws(read_messages(spark, data_dir, streaming=True)), name, aggregate_of, finish)


def _running_over(rows: DataFrame, name: str, aggregate_of, finish=None) -> DataFrame:
    """Run a running aggregate to the end of the input; with no input at all, the result over no rows."""
    spark = rows.sparkSession
    folder = run_folder(spark, name)
    _finish(J.start_running(aggregate_of(rows), f"{folder}/result", f"{folder}/checkpoint", CATCH_UP, finish))
    result = J.read_running(spark, f"{folder}/result")
    if result is None:
        empty = aggregate_of(_empty_like(spark, rows))
        result = finish(empty) if finish else empty
    return result


def ingest_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the draw topic into the typed history; rejects are quarantined."""
    folder = run_folder(spark, "ingest_messages_stream")
    query = J.start_ingest(read_messages(spark, data_dir, streaming=True), f"{folder}/history",
                           f"{folder}/rejects", f"{folder}/checkpoint", CATCH_UP)
    _finish(query)
    return spark.read.parquet(f"{folder}/history").select("partition", "offset", "series", *DRAW_COLUMNS)


def stream_dedupe_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series day of the message stream once, resends dropped."""
    folder = run_folder(spark, "stream_dedupe_draws")
    draws = J.stream_draws(read_messages(spark, data_dir, streaming=True))
    _finish(J.start_dedupe(draws.select("series", *DRAW_COLUMNS), f"{folder}/draws", f"{folder}/checkpoint",
                           CATCH_UP))
    return spark.read.parquet(f"{folder}/draws")


def stream_frequency_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit ending frequencies kept current while draws arrive."""
    return _running(spark, data_dir, "stream_frequency_2", lambda d: J.running_frequency(d, 2))


def stream_frequency_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit ending frequencies kept current while draws arrive."""
    return _running(spark, data_dir, "stream_frequency_3", lambda d: J.running_frequency(d, 3))


def stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd and even shares of special-prize endings kept current while draws arrive."""
    return _running(spark, data_dir, "stream_parity", J.running_parity, J.parity_from_counts)


def stream_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of ingested draws per series."""
    return _running(spark, data_dir, "stream_series_counts", J.running_series_counts)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how many days after their draw messages arrive, kept current."""
    from drawstats.operators.messages import arrival_lag as lag
    return _running(spark, data_dir, "arrival_lag", lag)


def stream_latest_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest draws kept current while draws arrive newest-first or late."""
    folder = run_folder(spark, "stream_latest_100")
    draws = J.stream_draws(read_messages(spark, data_dir, streaming=True))
    _finish(J.start_running_latest(draws, f"{folder}/result", f"{folder}/checkpoint", 100, trigger=CATCH_UP))
    result = J.read_running(spark, f"{folder}/result")
    return result if result is not None else spark.createDataFrame([], LATEST_SCHEMA)


def refresh_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-100, 2-digit and 3-digit tables kept current as the history grows."""
    folder = run_folder(spark, "refresh_results")
    query = J.start_refresh(read_history_stream(spark, data_dir), f"{folder}/results", f"{folder}/quarantine",
                            f"{folder}/checkpoint", trigger=CATCH_UP)
    _finish(query)
    version = store.committed_version(spark, f"{folder}/results")
    if version is None:
        return spark.createDataFrame([], RESULTS_SCHEMA)
    return results_as_rows(read_result_csv(spark, store.version_path(f"{folder}/results", version)))


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws of result pages extracted as pages land, each page once."""
    folder = run_folder(spark, "stream_extract_pages")
    _finish(J.start_page_extraction(read_pages(spark, data_dir, streaming=True), f"{folder}/draws",
                                    f"{folder}/checkpoint", CATCH_UP))
    return spark.read.parquet(f"{folder}/draws").drop("epoch")


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's draw kept current while its numbers come out, merged from repeated daily fetches."""
    return _running_over(read_pages(spark, data_dir, streaming=True), "stream_live_board", J.live_board)


def daily_new_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest draw of each daily fetch dated the day of the fetch, published keyed by series."""
    folder = run_folder(spark, "daily_new_draw")
    _finish(J.start_daily_publish(read_pages(spark, data_dir, streaming=True), f"{folder}/draws",
                                  f"{folder}/checkpoint", topic_path=f"{folder}/topic", trigger=CATCH_UP))
    return spark.read.parquet(f"{folder}/draws").select("page_id", "series", *DRAW_COLUMNS)




# --- SQL statements of the final results, over the stored records ------------

STREAM_FREQUENCY_2_SQL = DECODED_MESSAGES_CTE + """
SELECT right(special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM ingested WHERE special IS NOT NULL GROUP BY 1"""

STREAM_FREQUENCY_3_SQL = DECODED_MESSAGES_CTE + """
SELECT right(special, 3) AS number, CAST(count(*) AS BIGINT) AS count
FROM ingested WHERE special IS NOT NULL GROUP BY 1"""

STREAM_LATEST_100_SQL = DECODED_MESSAGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY draw_date DESC, special ASC NULLS LAST) AS INTEGER) AS rank,
       draw_date AS date, special AS number
FROM ingested QUALIFY rank <= 100"""

STREAM_PARITY_SQL = DECODED_MESSAGES_CTE + """, counts AS (
  SELECT CAST(count(*) FILTER (WHERE CAST(right(special, 2) AS HUGEINT) % 2 = 1) AS BIGINT) AS odd_count,
         CAST(count(*) FILTER (WHERE CAST(right(special, 2) AS HUGEINT) % 2 = 0) AS BIGINT) AS even_count
  FROM ingested WHERE special IS NOT NULL
)
SELECT odd_count + even_count AS total, odd_count, even_count,
       CASE WHEN odd_count + even_count > 0 THEN odd_count * 100.0 / (odd_count + even_count) END::DOUBLE AS odd_pct,
       100.0 - CASE WHEN odd_count + even_count > 0 THEN odd_count * 100.0 / (odd_count + even_count) END::DOUBLE
         AS even_pct
FROM counts"""

STREAM_SERIES_COUNTS_SQL = DECODED_MESSAGES_CTE + """
SELECT series, CAST(count(*) AS BIGINT) AS draws FROM ingested GROUP BY series"""
