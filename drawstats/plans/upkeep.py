"""Named jobs for history upkeep, backfill planning and fetch bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from drawstats.operators import backfill as B
from drawstats.operators import history as H
from drawstats.operators.repair import repair_history as repaired_rows
from drawstats.plans.analysis import LOADED_HISTORY_SQL, draws
from drawstats.schema import HISTORY_SCHEMA, RAW_HISTORY_SCHEMA
from drawstats.session import run_folder
from drawstats.sources.files import with_year
from drawstats.sources.tables import read_raw_history, read_table


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lottery_series")


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days stored with more than one differing version of the draw."""
    return H.conflicting_versions(draws(spark, data_dir))


CONFLICTING_VERSIONS_SQL = LOADED_HISTORY_SQL + """, per_version AS (
  SELECT series, draw_date, count(*) AS n FROM draws
  GROUP BY series, draw_date, special, prize1, prize2, prize3, prize4, prize5, prize6, prize7
)
SELECT series, draw_date, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM per_version GROUP BY series, draw_date HAVING count(*) > 1"""


def resend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, distinct rows and distinct draw days of the stored history."""
    return H.resend_counts(draws(spark, data_dir))


RESEND_COUNTS_SQL = LOADED_HISTORY_SQL + """
SELECT series, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM draws d2 WHERE d2.series = d.series)) AS BIGINT)
         AS distinct_rows,
       CAST(count(DISTINCT draw_date) AS BIGINT) AS draw_days
FROM draws d GROUP BY series"""


def missing_draw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each anchored series should have drawn but has no stored draw."""
    return H.missing_draw_days(_series(spark, data_dir), draws(spark, data_dir))


MISSING_DRAW_DAYS_SQL = LOADED_HISTORY_SQL + """, expected AS (
  SELECT series, CAST(d AS DATE) AS draw_date, dow
  FROM lottery_series, unnest(generate_series(CAST(first_draw AS TIMESTAMP), CAST(anchor_date AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS t(d)
  WHERE anchor_date IS NOT NULL
)
SELECT e.series, e.draw_date FROM expected e
WHERE (e.dow = 7 OR isodow(e.draw_date) - 1 = e.dow)
  AND NOT EXISTS (SELECT 1 FROM draws d WHERE d.series = e.series AND d.draw_date = e.draw_date)"""


def series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: name, stored rows, rejected rows, first and last valid draw day."""
    return H.series_overview(_series(spark, data_dir), read_raw_history(spark, data_dir))


SERIES_OVERVIEW_SQL = LOADED_HISTORY_SQL + """, ids AS (
  SELECT series FROM lottery_series UNION SELECT series FROM draw_history
)
SELECT i.series, s.name,
       CAST((SELECT count(*) FROM draws d WHERE d.series = i.series) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM parsed p WHERE p.series = i.series AND p.draw_date IS NULL) AS BIGINT) AS rejects,
       (SELECT min(draw_date) FROM draws d WHERE d.series = i.series) AS first_date,
       (SELECT max(draw_date) FROM draws d WHERE d.series = i.series) AS last_date
FROM ids i LEFT JOIN lottery_series s ON s.series = i.series"""


def backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned backfill requests of every anchored series."""
    return B.backfill_windows(_series(spark, data_dir))


BACKFILL_WINDOWS_SQL = """
SELECT series, CAST(w AS INTEGER) AS window,
       CAST(anchor_date - CAST(w * page_days + page_days - 1 AS INTEGER) AS DATE) AS start_date,
       CAST(anchor_date - CAST(w * page_days AS INTEGER) AS DATE) AS end_date,
       CAST(page_days AS INTEGER) AS count, CAST(dow AS INTEGER) AS dow
FROM lottery_series, unnest(range(0, CAST(ceil(years * 365 / page_days) AS BIGINT))) AS t(w)
WHERE anchor_date IS NOT NULL"""


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned backfill windows with the number of successful pages stored for each."""
    pages = read_table(spark, data_dir, "result_pages")
    return B.backfill_coverage(B.backfill_windows(_series(spark, data_dir)), pages)


BACKFILL_COVERAGE_SQL = """, fetched AS (
  SELECT series, CAST(try_strptime(request_date, '%d-%m-%Y') AS DATE) AS end_date, count(*) AS pages
  FROM result_pages
  WHERE request_count = 300 AND http_status = 200
    AND regexp_full_match(request_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
  GROUP BY ALL
)
SELECT w.series, w.window, w.end_date, CAST(coalesce(f.pages, 0) AS BIGINT) AS pages
FROM windows w LEFT JOIN fetched f ON f.series = w.series AND f.end_date = w.end_date"""
BACKFILL_COVERAGE_SQL = "WITH windows AS (" + BACKFILL_WINDOWS_SQL + ")" + BACKFILL_COVERAGE_SQL


def last_draw_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch, the newest draw day available at that moment."""
    return B.last_draw_day(read_table(spark, data_dir, "result_pages"), _series(spark, data_dir))


LAST_DRAW_DAY_SQL = """
SELECT p.page_id, p.series, p.fetched_at,
       CASE WHEN s.draw_time IS NULL THEN NULL
            WHEN CAST(p.fetched_at AS TIME) >= CAST(s.draw_time AS TIME) THEN CAST(p.fetched_at AS DATE)
            ELSE CAST(p.fetched_at AS DATE) - 1 END AS draw_day
FROM result_pages p LEFT JOIN lottery_series s ON s.series = p.series"""


def repeated_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses stored more than once for the same request."""
    return B.repeated_fetches(read_table(spark, data_dir, "result_pages"))


REPEATED_FETCHES_SQL = """
SELECT series, request_date, request_count, CAST(count(*) AS BIGINT) AS pages, min(page_id) AS first_page_id
FROM result_pages GROUP BY series, request_date, request_count, html HAVING count(*) > 1"""


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchored series: missing draw days and the longest run of them, to prioritise re-fetching."""
    return H.gap_report(_series(spark, data_dir), draws(spark, data_dir))


SERIES_GAP_REPORT_SQL = LOADED_HISTORY_SQL + """, expected AS (
  SELECT series, CAST(d AS DATE) AS draw_date
  FROM lottery_series, unnest(generate_series(CAST(first_draw AS TIMESTAMP), CAST(anchor_date AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS t(d)
  WHERE anchor_date IS NOT NULL AND (dow = 7 OR isodow(CAST(d AS DATE)) - 1 = dow)
), numbered AS (
  SELECT series, draw_date, row_number() OVER (PARTITION BY series ORDER BY draw_date) AS idx FROM expected
), missing AS (
  SELECT n.series, n.draw_date, n.idx - row_number() OVER (PARTITION BY n.series ORDER BY n.draw_date) AS run
  FROM numbered n
  WHERE NOT EXISTS (SELECT 1 FROM draws d WHERE d.series = n.series AND d.draw_date = n.draw_date)
), runs AS (
  SELECT series, run, count(*) AS days, min(draw_date) AS s, max(draw_date) AS e FROM missing GROUP BY ALL
), best AS (
  SELECT series, sum(days) OVER (PARTITION BY series) AS missing_days, days, s, e,
         row_number() OVER (PARTITION BY series ORDER BY days DESC, s ASC) AS rn
  FROM runs
)
SELECT l.series, CAST(coalesce(b.missing_days, 0) AS BIGINT) AS missing_days,
       CAST(coalesce(b.days, 0) AS BIGINT) AS longest_gap, b.s AS gap_start, b.e AS gap_end
FROM lottery_series l LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.series = l.series
WHERE l.anchor_date IS NOT NULL"""


def repeat_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how many draw days pass between repeats of the same two-digit special ending."""
    return H.repeat_gaps(draws(spark, data_dir), 2)


REPEAT_GAP_DISTRIBUTION_SQL = LOADED_HISTORY_SQL + """, numbered AS (
  SELECT series, draw_date, row_number() OVER (PARTITION BY series ORDER BY draw_date) AS idx
  FROM (SELECT DISTINCT series, draw_date FROM draws)
), seen AS (
  SELECT DISTINCT d.series, d.draw_date, right(d.special, 2) AS number, n.idx
  FROM draws d JOIN numbered n ON n.series = d.series AND n.draw_date = d.draw_date
  WHERE d.special IS NOT NULL
), gaps AS (
  SELECT series, idx - lag(idx) OVER (PARTITION BY series, number ORDER BY idx) AS gap FROM seen
)
SELECT series, CAST(gap AS INTEGER) AS gap, CAST(count(*) AS BIGINT) AS occurrences
FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2"""


def series_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored draw days of weekly series that fall on a weekday the series does not draw."""
    return H.off_schedule_draws(_series(spark, data_dir), draws(spark, data_dir))


SERIES_CALENDAR_CHECK_SQL = LOADED_HISTORY_SQL + """
SELECT d.series, d.draw_date, CAST(isodow(d.draw_date) - 1 AS INTEGER) AS weekday, s.dow AS draw_weekday,
       CAST(count(*) AS BIGINT) AS rows
FROM draws d JOIN lottery_series s ON s.series = d.series
WHERE s.dow <> 7 AND isodow(d.draw_date) - 1 <> s.dow
GROUP BY 1, 2, 3, 4"""


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill requests to send again: planned windows with missing draw days, and pages already stored for them."""
    windows = backfill_windows(spark, data_dir)
    return B.refetch_plan(windows, missing_draw_days(spark, data_dir), backfill_coverage(spark, data_dir))


REFETCH_PLAN_SQL = f"""
WITH windows AS ({BACKFILL_WINDOWS_SQL}), gaps AS ({MISSING_DRAW_DAYS_SQL}), coverage AS ({BACKFILL_COVERAGE_SQL})
SELECT w.series, w.window, w.start_date, w.end_date, w.count, w.dow, CAST(count(*) AS BIGINT) AS missing_days,
       any_value(c.pages) AS stored_pages
FROM windows w
JOIN gaps g ON g.series = w.series AND g.draw_date BETWEEN w.start_date AND w.end_date
JOIN coverage c ON c.series = w.series AND c.window = w.window
GROUP BY ALL"""


REPAIRED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored history into a new typed table and return it; rows beyond repair are set aside whole."""
    folder = run_folder(spark, "repair_history")
    # One row per prize tier of a draw: eight.
    digits = {r.tier: r.digits for r in read_table(spark, data_dir, "prize_tiers").select("tier", "digits").collect()}
    rows = repaired_rows(read_raw_history(spark, data_dir), digits)
    (with_year(rows.where("draw_date IS NOT NULL").select(*REPAIRED_SCHEMA.fieldNames()))
     .write.partitionBy("year").parquet(f"{folder}/history"))
    rows.where("draw_date IS NULL").select(*RAW_HISTORY_SCHEMA.fieldNames()).write.parquet(f"{folder}/rejects")
    return spark.read.schema(REPAIRED_SCHEMA).parquet(f"{folder}/history").select(*REPAIRED_SCHEMA.fieldNames())
