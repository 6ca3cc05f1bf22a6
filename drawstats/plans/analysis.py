"""Named analysis jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the raw tables (registered as views under their table names); the tests
compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.functions.columns import ending
from drawstats.operators.history import preview as first_rows
from drawstats.operators.frequency import ending_cooccurrence as count_pairs
from drawstats.operators.frequency import ending_fairness
from drawstats.operators.frequency import ending_frequency, slot_ending_frequency, slot_null_counts, with_endings
from drawstats.operators.load import history_rejects as reject_rows
from drawstats.operators.load import load_wire_history as load_rows
from drawstats.operators.parity import parity_counts as count_parity
from drawstats.operators.parity import parity_labels as label_parity
from drawstats.operators.parity import parity_share as share_parity
from drawstats.operators.ranking import latest_draws, least_frequent, most_frequent, recent_endings
from drawstats.schema import DRAW_COLUMNS
from drawstats.session import run_folder
from drawstats.sources.files import store_history
from drawstats.sources.tables import read_raw_history

N_RANKED = 6
N_LATEST = 100


def draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed draws of the stored wire history (rejected rows left out)."""
    return load_rows(read_raw_history(spark, data_dir))


def frequency_2_from_3(freq3: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Two-digit frequencies summed from three-digit ones.

    The last two characters of a number's last three are its last two, so
    this equals counting two-digit endings, from at most 1,000 rows per group.
    """
    return freq3.groupBy(*by, ending("number", 2).alias("number")).agg(F.sum("count").alias("count"))


# --- loading ---------------------------------------------------------------

# The loading rules in SQL, shared by the statements below.
LOADED_HISTORY_SQL = r"""
WITH parsed AS (
  SELECT series, ngay, dacbiet,
         CASE WHEN regexp_full_match(ngay, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(ngay, '%d-%m-%Y') AS DATE) END AS draw_date,
         CASE WHEN regexp_full_match(dacbiet, '[0-9]+') THEN dacbiet END AS special,
         list_transform(string_split(giainhat, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize1,
         list_transform(string_split(giainhi, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize2,
         list_transform(string_split(giaiba, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize3,
         list_transform(string_split(giaitu, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize4,
         list_transform(string_split(giainam, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize5,
         list_transform(string_split(giaisau, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize6,
         list_transform(string_split(giaibay, ' '), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN x END) AS prize7
  FROM draw_history
), draws AS (
  SELECT series, draw_date, special, prize1, prize2, prize3, prize4, prize5, prize6, prize7
  FROM parsed WHERE draw_date IS NOT NULL
)
"""


def load_wire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wire history into a new typed table, rejects set aside, and return the stored draws."""
    folder = run_folder(spark, "load_wire_history")
    return store_history(read_raw_history(spark, data_dir), f"{folder}/history", f"{folder}/rejects")


LOAD_WIRE_HISTORY_SQL = LOADED_HISTORY_SQL + "SELECT * FROM draws"


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history rows that loading rejects, for inspection and repair."""
    return reject_rows(read_raw_history(spark, data_dir)).select("series", "ngay", "dacbiet")


HISTORY_REJECTS_SQL = LOADED_HISTORY_SQL + "SELECT series, ngay, dacbiet FROM parsed WHERE draw_date IS NULL"


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored history rows as they are."""
    return first_rows(read_raw_history(spark, data_dir), n)


# --- projections and counts --------------------------------------------------

def draw_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each draw's date, special prize and the special's last two and three digits."""
    return with_endings(draws(spark, data_dir).select("series", "draw_date", "special"), (2, 3))


DRAW_ENDINGS_SQL = LOADED_HISTORY_SQL + """
SELECT series, draw_date, special, right(special, 2) AS end2, right(special, 3) AS end3 FROM draws"""


def draw_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored draw rows per series, repeats and missing specials included."""
    return draws(spark, data_dir).groupBy("series").agg(F.count(F.lit(1)).alias("draws"))


DRAW_COUNT_SQL = LOADED_HISTORY_SQL + "SELECT series, CAST(count(*) AS BIGINT) AS draws FROM draws GROUP BY series"


def draws_on_day(spark: SparkSession, data_dir: str, day: str = "2026-12-31") -> DataFrame:
    """Draws dated ``day``, in whichever of its text forms, which the Parquet reader looks for."""
    year, month, number = day.split("-")
    forms = {f"{d}-{m}-{year}" for d in (number, str(int(number))) for m in (month, str(int(month)))}
    return load_rows(read_raw_history(spark, data_dir).where(F.col("ngay").isin(sorted(forms))))


DRAWS_ON_DAY_SQL = LOADED_HISTORY_SQL + "SELECT * FROM draws WHERE draw_date = DATE '2026-12-31'"


# --- frequencies ----------------------------------------------------------------

def ending_frequency_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each two-digit ending of the special prize came up, all history."""
    return ending_frequency(draws(spark, data_dir), 2)


ENDING_FREQUENCY_2_SQL = LOADED_HISTORY_SQL + """
SELECT right(special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws WHERE special IS NOT NULL GROUP BY 1"""


def ending_frequency_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each three-digit ending of the special prize came up, all history."""
    return ending_frequency(draws(spark, data_dir), 3)


ENDING_FREQUENCY_3_SQL = LOADED_HISTORY_SQL + """
SELECT right(special, 3) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws WHERE special IS NOT NULL GROUP BY 1"""


def ending_frequency_2_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit frequencies with all 100 endings present, 0 when never seen."""
    return ending_frequency(draws(spark, data_dir), 2, dense=True)


ENDING_FREQUENCY_2_DENSE_SQL = LOADED_HISTORY_SQL + """, freq AS (
  SELECT right(special, 2) AS number, count(*) AS count FROM draws WHERE special IS NOT NULL GROUP BY 1
)
SELECT lpad(CAST(g.i AS VARCHAR), 2, '0') AS number, CAST(coalesce(f.count, 0) AS BIGINT) AS count
FROM range(100) AS g(i) LEFT JOIN freq f ON f.number = lpad(CAST(g.i AS VARCHAR), 2, '0')"""


def ending_frequency_3_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit frequencies with all 1,000 endings present, 0 when never seen."""
    return ending_frequency(draws(spark, data_dir), 3, dense=True)


ENDING_FREQUENCY_3_DENSE_SQL = LOADED_HISTORY_SQL + """, freq AS (
  SELECT right(special, 3) AS number, count(*) AS count FROM draws WHERE special IS NOT NULL GROUP BY 1
)
SELECT lpad(CAST(g.i AS VARCHAR), 3, '0') AS number, CAST(coalesce(f.count, 0) AS BIGINT) AS count
FROM range(1000) AS g(i) LEFT JOIN freq f ON f.number = lpad(CAST(g.i AS VARCHAR), 3, '0')"""


def ending_frequency_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit ending frequencies of every series separately."""
    return ending_frequency(draws(spark, data_dir), 2, by=("series",))


ENDING_FREQUENCY_BY_SERIES_SQL = LOADED_HISTORY_SQL + """
SELECT series, right(special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws WHERE special IS NOT NULL GROUP BY 1, 2"""


def ending_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit ending frequencies per calendar year of the draw, all series together."""
    by_year = draws(spark, data_dir).withColumn("year", F.year("draw_date"))
    return ending_frequency(by_year, 2, by=("year",))


ENDING_FREQUENCY_BY_YEAR_SQL = LOADED_HISTORY_SQL + """
SELECT CAST(year(draw_date) AS INTEGER) AS year, right(special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws WHERE special IS NOT NULL GROUP BY 1, 2"""


def slot_ending_frequency_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit endings over all 27 numbers of every draw, not only the special."""
    return slot_ending_frequency(draws(spark, data_dir), 2)


SLOT_ENDING_FREQUENCY_SQL = LOADED_HISTORY_SQL + """, numbers AS (
  SELECT special AS n FROM draws
  UNION ALL SELECT unnest(list_concat(coalesce(prize1, []), coalesce(prize2, []), coalesce(prize3, []),
      coalesce(prize4, []), coalesce(prize5, []), coalesce(prize6, []), coalesce(prize7, []))) FROM draws
)
SELECT right(n, 2) AS number, CAST(count(*) AS BIGINT) AS count FROM numbers WHERE n IS NOT NULL GROUP BY 1"""


def tier_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prize tier: slot values seen and how many are missing after cleaning."""
    return slot_null_counts(draws(spark, data_dir))


SLOT_NULL_COUNTS_SQL = LOADED_HISTORY_SQL + """, per_tier AS (
  SELECT 0 AS tier, count(*) AS slots, count(*) FILTER (WHERE special IS NULL) AS null_slots FROM draws
  UNION ALL SELECT 1, sum(len(prize1)), sum(len(list_filter(prize1, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 2, sum(len(prize2)), sum(len(list_filter(prize2, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 3, sum(len(prize3)), sum(len(list_filter(prize3, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 4, sum(len(prize4)), sum(len(list_filter(prize4, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 5, sum(len(prize5)), sum(len(list_filter(prize5, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 6, sum(len(prize6)), sum(len(list_filter(prize6, lambda x: x IS NULL))) FROM draws
  UNION ALL SELECT 7, sum(len(prize7)), sum(len(list_filter(prize7, lambda x: x IS NULL))) FROM draws
)
SELECT CAST(tier AS INTEGER) AS tier, CAST(coalesce(slots, 0) AS BIGINT) AS slots,
       CAST(coalesce(null_slots, 0) AS BIGINT) AS null_slots FROM per_tier"""


# --- rankings -----------------------------------------------------------------

def _ranked(spark: SparkSession, data_dir: str, width: int, order: str, ties: str = "text",
            dense: bool = False) -> DataFrame:
    freq = ending_frequency(draws(spark, data_dir), width, dense=dense)
    return (most_frequent if order == "most" else least_frequent)(freq, N_RANKED, ties)


def most_frequent_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six two-digit endings that came up most often (the dashboard's top list).

    Count descending; equal counts by the ending's value written without
    leading zeros, compared as text, descending ('9' before '80' before '100').
    """
    return _ranked(spark, data_dir, 2, "most")


def most_frequent_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six three-digit endings that came up most often; ties as in ``most_frequent_2``."""
    return _ranked(spark, data_dir, 3, "most")


def least_frequent_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six two-digit endings that came up least often among those seen.

    Count ascending; equal counts by the ending's value without leading zeros,
    compared as text, ascending ('100' before '80' before '9').
    """
    return _ranked(spark, data_dir, 2, "least")


def least_frequent_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six three-digit endings that came up least often among those seen; ties as in ``least_frequent_2``."""
    return _ranked(spark, data_dir, 3, "least")


def most_frequent_2_numeric_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two-digit endings, equal counts ordered by numeric value."""
    return _ranked(spark, data_dir, 2, "most", ties="numeric")


def least_frequent_3_numeric_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least frequent three-digit endings, equal counts ordered by numeric value."""
    return _ranked(spark, data_dir, 3, "least", ties="numeric")


def least_frequent_2_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least frequent two-digit endings, counting endings never seen as 0."""
    return _ranked(spark, data_dir, 2, "least", dense=True)


def _ranking_sql(width: int, direction: str, key: str, dense: bool = False) -> str:
    source = f"""freq AS (
  SELECT right(special, {width}) AS number, count(*) AS count FROM draws WHERE special IS NOT NULL GROUP BY 1
)"""
    if dense:
        source += f""", dense AS (
  SELECT lpad(CAST(g.i AS VARCHAR), {width}, '0') AS number, coalesce(f.count, 0) AS count
  FROM range({10 ** width}) AS g(i) LEFT JOIN freq f ON f.number = lpad(CAST(g.i AS VARCHAR), {width}, '0')
)"""
    table = "dense" if dense else "freq"
    return LOADED_HISTORY_SQL + f""", {source}
SELECT CAST(row_number() OVER (ORDER BY count {direction}, {key} {direction}) AS INTEGER) AS rank,
       number, CAST(count AS BIGINT) AS count
FROM {table} QUALIFY rank <= {N_RANKED}"""


_TEXT_KEY = "CAST(CAST(number AS HUGEINT) AS VARCHAR)"
_NUMERIC_KEY = "CAST(number AS HUGEINT)"
MOST_FREQUENT_2_SQL = _ranking_sql(2, "DESC", _TEXT_KEY)
MOST_FREQUENT_3_SQL = _ranking_sql(3, "DESC", _TEXT_KEY)
LEAST_FREQUENT_2_SQL = _ranking_sql(2, "ASC", _TEXT_KEY)
LEAST_FREQUENT_3_SQL = _ranking_sql(3, "ASC", _TEXT_KEY)
MOST_FREQUENT_2_NUMERIC_TIES_SQL = _ranking_sql(2, "DESC", _NUMERIC_KEY)
LEAST_FREQUENT_3_NUMERIC_TIES_SQL = _ranking_sql(3, "ASC", _NUMERIC_KEY)
LEAST_FREQUENT_2_DENSE_SQL = _ranking_sql(2, "ASC", _TEXT_KEY, dense=True)


def rank_endings_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every series, its six most frequent two-digit endings."""
    freq = ending_frequency(draws(spark, data_dir), 2, by=("series",))
    return most_frequent(freq, N_RANKED, by=("series",))


RANK_ENDINGS_BY_SERIES_SQL = LOADED_HISTORY_SQL + f""", freq AS (
  SELECT series, right(special, 2) AS number, count(*) AS count FROM draws WHERE special IS NOT NULL GROUP BY 1, 2
)
SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY count DESC, {_TEXT_KEY} DESC) AS INTEGER) AS rank,
       number, CAST(count AS BIGINT) AS count
FROM freq QUALIFY rank <= {N_RANKED}"""


# --- latest results --------------------------------------------------------------

def latest_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest draw rows with date and special prize."""
    return latest_draws(draws(spark, data_dir), N_LATEST)


LATEST_100_SQL = LOADED_HISTORY_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY draw_date DESC, special ASC NULLS LAST) AS INTEGER) AS rank,
       draw_date AS date, special AS number
FROM draws QUALIFY rank <= {N_LATEST}"""


def latest_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest draw rows of every series."""
    return latest_draws(draws(spark, data_dir), N_LATEST, by=("series",))


LATEST_BY_SERIES_SQL = LOADED_HISTORY_SQL + f"""
SELECT series,
       CAST(row_number() OVER (PARTITION BY series ORDER BY draw_date DESC, special ASC NULLS LAST) AS INTEGER) AS rank,
       draw_date AS date, special AS number
FROM draws QUALIFY rank <= {N_LATEST}"""


def recent_endings_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest six draws as display dates with padded two-digit endings."""
    return recent_endings(latest_draws(draws(spark, data_dir), N_RANKED), 2, N_RANKED)


def recent_endings_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest six draws as display dates with padded three-digit endings."""
    return recent_endings(latest_draws(draws(spark, data_dir), N_RANKED), 3, N_RANKED)


def _recent_sql(width: int) -> str:
    return LOADED_HISTORY_SQL + f""", latest AS (
  SELECT row_number() OVER (ORDER BY draw_date DESC, special ASC NULLS LAST) AS rank, draw_date, special
  FROM draws QUALIFY rank <= {N_RANKED}
)
SELECT CAST(rank AS INTEGER) AS rank, strftime(draw_date, '%d/%m/%Y') AS date_text,
       lpad(CAST(CAST(right(special, {width}) AS BIGINT) AS VARCHAR), {width}, '0') AS ending
FROM latest"""


RECENT_ENDINGS_2_SQL = _recent_sql(2)
RECENT_ENDINGS_3_SQL = _recent_sql(3)


# --- parity -----------------------------------------------------------------------

def parity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many special prizes ended odd and how many even."""
    return count_parity(ending_frequency(draws(spark, data_dir), 2))


def parity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd and even shares of special-prize endings as percentages."""
    return share_parity(count_parity(ending_frequency(draws(spark, data_dir), 2)))


def parity_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd and even counts and shares of every series."""
    by = ("series",)
    return share_parity(count_parity(ending_frequency(draws(spark, data_dir), 2, by=by), by=by), by=by)


def parity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd and even shares as display labels with two decimals and a percent sign."""
    return label_parity(parity_share(spark, data_dir))


_PARITY_BASE = """, freq AS (
  SELECT {by} right(special, 2) AS number, count(*) AS count FROM draws WHERE special IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT {by} CAST(coalesce(sum(count) FILTER (WHERE CAST(number AS HUGEINT) % 2 = 1), 0) AS BIGINT) AS odd_count,
         CAST(coalesce(sum(count) FILTER (WHERE CAST(number AS HUGEINT) % 2 = 0), 0) AS BIGINT) AS even_count
  FROM freq {group}
)
SELECT {by} odd_count + even_count AS total, odd_count, even_count{shares} FROM counts"""
_SHARES = """,
       CASE WHEN odd_count + even_count > 0 THEN odd_count * 100.0 / (odd_count + even_count) END::DOUBLE AS odd_pct,
       100.0 - CASE WHEN odd_count + even_count > 0 THEN odd_count * 100.0 / (odd_count + even_count) END::DOUBLE
         AS even_pct"""
PARITY_COUNTS_SQL = LOADED_HISTORY_SQL + _PARITY_BASE.format(by="", group="", shares="")
PARITY_SHARE_SQL = LOADED_HISTORY_SQL + _PARITY_BASE.format(by="", group="", shares=_SHARES)
PARITY_BY_SERIES_SQL = LOADED_HISTORY_SQL + _PARITY_BASE.format(by="series,", group="GROUP BY series", shares=_SHARES)


# --- dashboard --------------------------------------------------------------------

def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the results dashboard for one refresh, as one table.

    Three-digit frequencies are counted once; the two-digit table and the
    parity total are summed from them.
    """
    d = draws(spark, data_dir)
    freq3 = ending_frequency(d, 3)
    freq2 = frequency_2_from_3(freq3)
    latest = latest_draws(d, N_RANKED)

    def ranks(name: str, ranked: DataFrame) -> DataFrame:
        return ranked.select(F.lit(name).alias("section"), "rank", F.lit(None).cast("string").alias("date_text"),
                             "number", "count")

    def recent(name: str, width: int) -> DataFrame:
        return recent_endings(latest, width, N_RANKED).select(
            F.lit(name).alias("section"), "rank", "date_text", F.col("ending").alias("number"),
            F.lit(None).cast("bigint").alias("count"))

    parity = count_parity(freq2).select(F.lit("parity").alias("section"), F.lit(1).alias("rank"),
                                        F.lit(None).cast("string").alias("date_text"),
                                        F.lit(None).cast("string").alias("number"), F.col("total").alias("count"))
    parts = [recent("recent2", 2), recent("recent3", 3),
             ranks("top2", most_frequent(freq2, N_RANKED)), ranks("least2", least_frequent(freq2, N_RANKED)),
             ranks("top3", most_frequent(freq3, N_RANKED)), ranks("least3", least_frequent(freq3, N_RANKED)),
             parity]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", F.col("rank").cast("int"), "date_text", "number", F.col("count").cast("bigint"))


DASHBOARD_SUMMARY_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS section, rank, date_text, ending AS number, CAST(NULL AS BIGINT) AS count FROM ({sql})"
     for name, sql in (("recent2", RECENT_ENDINGS_2_SQL), ("recent3", RECENT_ENDINGS_3_SQL))]
    + [f"SELECT '{name}' AS section, rank, CAST(NULL AS VARCHAR) AS date_text, number, count FROM ({sql})"
       for name, sql in (("top2", MOST_FREQUENT_2_SQL), ("least2", LEAST_FREQUENT_2_SQL),
                         ("top3", MOST_FREQUENT_3_SQL), ("least3", LEAST_FREQUENT_3_SQL))]
    + [f"SELECT 'parity' AS section, 1 AS rank, CAST(NULL AS VARCHAR) AS date_text, CAST(NULL AS VARCHAR) AS number,"
       f" total AS count FROM ({PARITY_COUNTS_SQL})"])


# --- history upkeep ---------------------------------------------------------------

def distinct_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history without exact repeats; differing versions of a day both stay."""
    return draws(spark, data_dir).select("series", *DRAW_COLUMNS).distinct()


DISTINCT_DRAWS_SQL = LOADED_HISTORY_SQL + "SELECT DISTINCT * FROM draws"


# --- overdue endings --------------------------------------------------------------

def overdue_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and two-digit ending: the last day it came up and the draw days since."""
    from drawstats.operators.history import overdue_endings as overdue
    return overdue(draws(spark, data_dir), 2)


OVERDUE_ENDINGS_SQL = LOADED_HISTORY_SQL + """, days AS (
  SELECT DISTINCT series, draw_date FROM draws
), ranked AS (
  SELECT series, draw_date, row_number() OVER (PARTITION BY series ORDER BY draw_date DESC) - 1 AS newer FROM days
), totals AS (
  SELECT series, count(*) AS total FROM days GROUP BY series
), seen AS (
  SELECT series, right(special, 2) AS number, max(draw_date) AS last_date
  FROM draws WHERE special IS NOT NULL AND length(special) >= 2 GROUP BY ALL
), grid AS (
  SELECT t.series, t.total, lpad(CAST(r.i AS VARCHAR), 2, '0') AS number FROM totals t, range(100) AS r(i)
)
SELECT g.series, g.number, s.last_date, CAST(coalesce(k.newer, g.total) AS BIGINT) AS draws_since
FROM grid g
LEFT JOIN seen s ON s.series = g.series AND s.number = g.number
LEFT JOIN ranked k ON k.series = g.series AND k.draw_date = s.last_date"""


def recent_ending_frequency(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Two-digit ending frequencies of every series over its 30 newest draw days: the recent trend."""
    from drawstats.operators.history import recent_ending_frequency as recent
    return recent(draws(spark, data_dir), days, 2)


RECENT_ENDING_FREQUENCY_SQL = LOADED_HISTORY_SQL + """, recent AS (
  SELECT series, draw_date FROM (SELECT DISTINCT series, draw_date FROM draws)
  QUALIFY row_number() OVER (PARTITION BY series ORDER BY draw_date DESC) <= 30
)
SELECT d.series, right(d.special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws d SEMI JOIN recent r ON r.series = d.series AND r.draw_date = d.draw_date
WHERE d.special IS NOT NULL GROUP BY 1, 2"""


# --- all-number and cross-series views ------------------------------------------------

def tier_ending_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit endings over all 27 numbers of every draw, per series and calendar year."""
    by = ("series", "year")
    return slot_ending_frequency(draws(spark, data_dir).withColumn("year", F.year("draw_date")), 2, by)


TIER_ENDING_FREQUENCY_SQL = LOADED_HISTORY_SQL + """, numbers AS (
  SELECT series, CAST(year(draw_date) AS INTEGER) AS year, special AS n FROM draws
  UNION ALL
  SELECT series, CAST(year(draw_date) AS INTEGER), unnest(list_concat(coalesce(prize1, []), coalesce(prize2, []),
      coalesce(prize3, []), coalesce(prize4, []), coalesce(prize5, []), coalesce(prize6, []), coalesce(prize7, [])))
  FROM draws
)
SELECT series, year, right(n, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM numbers WHERE n IS NOT NULL GROUP BY 1, 2, 3"""


def shared_specials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which two or more series drew the same special prize: likely copied or mis-keyed results."""
    from drawstats.operators.history import shared_specials as shared
    return shared(draws(spark, data_dir))


SHARED_SPECIALS_SQL = LOADED_HISTORY_SQL + """
SELECT draw_date, special, CAST(count(DISTINCT series) AS BIGINT) AS series_count,
       min(series) AS first_series, max(series) AS last_series
FROM draws WHERE special IS NOT NULL GROUP BY draw_date, special HAVING count(DISTINCT series) > 1"""


def weekday_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit special-prize ending frequencies per weekday of the draw (0 Monday to 6 Sunday)."""
    by_weekday = draws(spark, data_dir).withColumn("weekday", F.weekday("draw_date"))
    return ending_frequency(by_weekday, 2, by=("weekday",))


WEEKDAY_FREQUENCY_SQL = LOADED_HISTORY_SQL + """
SELECT CAST(isodow(draw_date) - 1 AS INTEGER) AS weekday, right(special, 2) AS number, CAST(count(*) AS BIGINT) AS count
FROM draws WHERE special IS NOT NULL GROUP BY 1, 2"""


def ending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and two-digit ending, the longest run of consecutive draw days it came up (any of 27 numbers)."""
    from drawstats.operators.history import ending_streaks as streaks
    return streaks(draws(spark, data_dir), 2)


ENDING_STREAKS_SQL = LOADED_HISTORY_SQL + """, numbered AS (
  SELECT series, draw_date, row_number() OVER (PARTITION BY series ORDER BY draw_date) AS idx
  FROM (SELECT DISTINCT series, draw_date FROM draws)
), numbers AS (
  SELECT series, draw_date, special AS n FROM draws
  UNION ALL
  SELECT series, draw_date, unnest(list_concat(coalesce(prize1, []), coalesce(prize2, []), coalesce(prize3, []),
      coalesce(prize4, []), coalesce(prize5, []), coalesce(prize6, []), coalesce(prize7, []))) FROM draws
), seen AS (
  SELECT DISTINCT n.series, right(n.n, 2) AS number, n.draw_date, d.idx
  FROM numbers n JOIN numbered d ON d.series = n.series AND d.draw_date = n.draw_date
  WHERE n.n IS NOT NULL
), runs AS (
  SELECT series, number, idx - row_number() OVER (PARTITION BY series, number ORDER BY idx) AS island, draw_date
  FROM seen
), lengths AS (
  SELECT series, number, island, count(*) AS days, max(draw_date) AS streak_end FROM runs GROUP BY ALL
)
SELECT series, number, CAST(days AS BIGINT) AS longest_streak, streak_end FROM lengths
QUALIFY row_number() OVER (PARTITION BY series, number ORDER BY days DESC, streak_end DESC) = 1"""


def ending_pair_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the special's ending came up again among the other numbers, with monthly rates."""
    from drawstats.operators.history import ending_pair_days as pair_days
    return pair_days(draws(spark, data_dir))


ENDING_PAIR_DAYS_SQL = LOADED_HISTORY_SQL + """, days AS (
  SELECT series, draw_date, bool_or(coalesce(list_contains(list_transform(
      list_concat(coalesce(prize1, []), coalesce(prize2, []), coalesce(prize3, []), coalesce(prize4, []),
                  coalesce(prize5, []), coalesce(prize6, []), coalesce(prize7, [])), lambda x: right(x, 2)),
      right(special, 2)), false)) AS came_up
  FROM draws WHERE special IS NOT NULL GROUP BY series, draw_date
)
SELECT series, draw_date, came_up,
       CAST(count(*) FILTER (WHERE came_up) OVER month AS DOUBLE) / count(*) OVER month * 100 AS month_pct
FROM days WINDOW month AS (PARTITION BY series, date_trunc('month', draw_date))"""


def ending_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many draws each pair of two-digit endings came up together, over all 27 numbers."""
    return count_pairs(draws(spark, data_dir))


ENDING_COOCCURRENCE_SQL = LOADED_HISTORY_SQL + """, numbered AS (
  SELECT row_number() OVER () AS draw, list_concat([special], coalesce(prize1, []), coalesce(prize2, []),
         coalesce(prize3, []), coalesce(prize4, []), coalesce(prize5, []), coalesce(prize6, []), coalesce(prize7, [])) AS n
  FROM draws
), endings AS (
  SELECT DISTINCT draw, right(number, 2) AS number FROM (SELECT draw, unnest(n) AS number FROM numbered)
  WHERE number IS NOT NULL
)
SELECT a.number AS number1, b.number AS number2, CAST(count(*) AS BIGINT) AS count
FROM endings a JOIN endings b ON a.draw = b.draw AND a.number < b.number GROUP BY 1, 2"""


def ending_fairness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, whether the special's two-digit endings are as evenly spread as fair draws would have them."""
    return ending_fairness(draws(spark, data_dir))
