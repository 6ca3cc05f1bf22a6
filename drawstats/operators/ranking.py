"""Most and least frequent endings, and the newest draws.

Without grouping, a ranking is ``orderBy(...).limit(n)``, which Spark runs as
a per-task top-n merged once (no full sort).  With ``by`` it is a
``row_number`` window, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.functions.columns import ending, format_date, pad_number, tie_key


def top_n(df: DataFrame, order: list[Column], n: int, by: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (per ``by`` group), numbered 1 to n.

    Equal rows get different, consecutive numbers, as in a ranked list.
    """
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def rank_endings(freq: DataFrame, order: str = "most", n: int = 6, ties: str = "text",
                 by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most (or least) frequent endings of a frequency table.

    Count descending and tie key descending for ``most``; both ascending for
    ``least``.  See ``tie_key`` for the ``ties`` options.
    """
    key = tie_key("number", ties)
    if order == "most":
        sort = [F.col("count").desc(), key.desc()]
    elif order == "least":
        sort = [F.col("count").asc(), key.asc()]
    else:
        raise ValueError(f"order must be 'most' or 'least', not {order!r}")
    ranked = top_n(freq, sort, n, by)
    return ranked.select(*by, F.col("rank").cast("int"), "number", F.col("count").cast("bigint"))


def most_frequent(freq: DataFrame, n: int = 6, ties: str = "text", by: Sequence[str] = ()) -> DataFrame:
    return rank_endings(freq, "most", n, ties, by)


def least_frequent(freq: DataFrame, n: int = 6, ties: str = "text", by: Sequence[str] = ()) -> DataFrame:
    return rank_endings(freq, "least", n, ties, by)


def latest_order() -> list[Column]:
    """Newest first; equal days by special prize text, NULL last."""
    return [F.col("draw_date").desc(), F.col("special").asc_nulls_last()]


def special_days(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``rows`` per (``by``,) draw day and special prize: what the latest and frequency tables are made from."""
    return draws.groupBy(*by, "draw_date", "special").agg(F.count(F.lit(1)).alias("rows"))


def latest_of_days(days: DataFrame, n: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """The latest table from ``special_days``: the ``n`` newest of them hold the ``n`` newest rows."""
    newest = top_n(days, latest_order(), n, by)
    rows = newest.select(*by, "draw_date", "special", F.explode(F.sequence(F.lit(1), F.least("rows", F.lit(n)).cast("int"))))
    ranked = top_n(rows, latest_order(), n, by)
    return ranked.select(*by, F.col("rank").cast("int"), F.col("draw_date").alias("date"),
                         F.col("special").alias("number"))


def latest_draws(draws: DataFrame, n: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` newest draw rows as (rank, date, number); rows, not calendar days.

    Repeated rows are counted before anything is ranked, so what the last
    merge sees does not grow with the number of scan tasks.
    """
    return latest_of_days(special_days(draws, by), n, by)


def recent_endings(latest: DataFrame, width: int = 2, n: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows of a latest table (per ``by`` group) as display dates and padded endings."""
    return (latest.where(F.col("rank") <= n)
            .select(*by, "rank", format_date("date", "display").alias("date_text"),
                    pad_number(ending("number", width), width).alias("ending")))
