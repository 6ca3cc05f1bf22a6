"""Ending frequencies of the special prize and of all slots.

Counting is a hash aggregate: each task pre-aggregates its rows (at most
10**width endings per group key), so the shuffle carries partial counts, not
draws, and a series holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import ending
from drawstats.schema import PRIZE_COLUMNS
from drawstats.session import ship_package


def with_endings(draws: DataFrame, widths: Sequence[int] = (2, 3), column: str = "special") -> DataFrame:
    """Adds ``end2``, ``end3`` ...: the last characters of ``column`` for each width (shorter text whole)."""
    return draws.select("*", *[ending(column, w).alias(f"end{w}") for w in widths])


def ending_frequency(draws: DataFrame, width: int = 2, by: Sequence[str] = (), dense: bool = False,
                     column: str = "special") -> DataFrame:
    """How often each ``width``-digit ending of ``column`` came up.

    NULL numbers are left out; repeated rows count each time.  Sparse by
    default: endings that never occur are absent.  With ``dense=True`` every
    ending from ``0...0`` to ``9...9`` is present, 0 when it never came up, and
    shorter endings (from numbers shorter than ``width``) are left out.
    """
    by = list(by)
    freq = (draws.where(F.col(column).isNotNull())
            .groupBy(*by, ending(column, width).alias("number"))
            .agg(F.count(F.lit(1)).alias("count")))
    if not dense:
        return freq
    if by:
        grid = draws.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(0), F.lit(10 ** width - 1))).alias("id"))
    else:
        grid = draws.sparkSession.range(10 ** width)
    grid = grid.select(*by, F.format_string(f"%0{width}d", "id").alias("number"))
    joined = grid.join(freq, on=[*by, "number"], how="left")
    return joined.select(*by, "number", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def frequency_of_days(days: DataFrame, width: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Sparse ending frequencies from counts per day and special prize (``ranking.special_days``)."""
    return (days.where(F.col("special").isNotNull()).groupBy(*by, ending("special", width).alias("number"))
            .agg(F.sum("rows").alias("count")))


def _slots() -> Column:
    return F.concat(F.array("special"), *[F.coalesce(c, F.array().cast("array<string>")) for c in PRIZE_COLUMNS])


def all_numbers(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL number of every draw: the special and every tier slot."""
    return (draws.select(*by, F.explode(_slots()).alias("number"))
            .where(F.col("number").isNotNull()))


def slot_ending_frequency(draws: DataFrame, width: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Ending frequencies over all 27 numbers of every draw, NULLs left out."""
    return ending_frequency(all_numbers(draws, by), width, by, column="number")


def slot_null_counts(draws: DataFrame) -> DataFrame:
    """Per tier: slots seen and how many of them are NULL after cleaning.

    Tier 0 counts rows and NULL specials; tier K counts the elements of
    ``prizeK`` (a NULL array adds none).  One pass, one global aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("slots_0"), F.count_if(F.col("special").isNull()).alias("nulls_0")]
    for k, c in enumerate(PRIZE_COLUMNS, start=1):
        aggs.append(F.coalesce(F.sum(F.size(c)), F.lit(0)).alias(f"slots_{k}"))
        aggs.append(F.coalesce(F.sum(F.size(F.filter(c, lambda x: x.isNull()))), F.lit(0)).alias(f"nulls_{k}"))
    totals = draws.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(k).alias("tier"), F.col(f"slots_{k}").cast("bigint").alias("slots"),
                              F.col(f"nulls_{k}").cast("bigint").alias("null_slots")) for k in range(8)])
    return totals.select(F.inline(rows))


def sorted_frequency(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A frequency table in ending order (per group), as the bar chart shows it."""
    return freq.orderBy(*by, "number")


def ending_names(width: int) -> list[str]:
    """Every ending a number can have: those of full width first, then those of shorter numbers."""
    return [str(i).zfill(k) for k in range(width, 0, -1) for i in range(10 ** k)]


def ending_places(width: int) -> Column:
    """The endings of a draw's numbers as places in ``ending_names``, NULL numbers left out."""
    before = F.create_map(*[F.lit(x) for k in range(width, 0, -1) for x in (k, sum(10 ** j for j in range(k + 1, width + 1)))])
    return F.transform(F.array_compact(_slots()),
                       lambda x: ending(x, width).cast("int") + before[F.length(ending(x, width))])


def _pair_counts(width: int):
    names = ending_names(width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((len(names), len(names)), np.int64)
        for batch in batches:
            places = batch.column(0)
            seen = np.zeros((len(places), len(names)), np.float32)
            row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            seen[row, places.flatten().to_numpy()] = 1
            together += (seen.T @ seen).astype(np.int64)
        a, b = np.nonzero(together)
        yield pa.RecordBatch.from_pydict({"a": [names[i] for i in a], "b": [names[i] for i in b],
                                          "count": together[a, b]},
                                         pa.schema([("a", pa.string()), ("b", pa.string()), ("count", pa.int64())]))
    return count


def ending_cooccurrence(draws: DataFrame, width: int = 2) -> DataFrame:
    """In how many draws each pair of different endings came up together, over all 27 numbers.

    An ending counts once per draw.  Each task multiplies the draws-by-endings
    table of 0 and 1 with itself, batch by batch, and hands on one count per pair.
    """
    ship_package(draws.sparkSession)
    counts = draws.select(ending_places(width).alias("places")).mapInArrow(
        _pair_counts(width), "a string, b string, count bigint")
    return (counts.where("a < b").groupBy(F.col("a").alias("number1"), F.col("b").alias("number2"))
            .agg(F.sum("count").alias("count")))


def _chi_square_tail(freedom: int):
    """Pandas UDF: the probability that a chi-square variable with odd ``freedom`` reaches a value."""
    def tail(x: float) -> float:
        half = x / 2
        if half <= 0:
            return 1.0
        steps = (math.exp((j - 0.5) * math.log(half) - half - math.lgamma(j + 0.5)) for j in range(1, (freedom + 1) // 2))
        p = min(1.0, math.erfc(math.sqrt(half)) + math.fsum(steps))
        return p if p >= 1e-12 else 0.0

    @F.pandas_udf("double")
    def probability(values: pd.Series) -> pd.Series:
        return values.map(tail).astype("float64")

    return probability


def undisputed_endings(draws: DataFrame) -> DataFrame:
    """The special's two-digit ending (0 to 99) of every series day whose stored specials all agree, once each."""
    days = (draws.where(F.col("special").isNotNull()).groupBy("series", "draw_date")
            .agg(F.min("special").alias("special"), F.max("special").alias("other")).where("special = other"))
    return days.select("series", "draw_date", ending("special", 2).cast("int").alias("ending"))


def ending_fairness(draws: DataFrame) -> DataFrame:
    """Per series: Pearson's chi-square test of its special's two-digit endings against an even spread.

    A day counts once however often it is stored, and not at all when its
    stored specials differ.  ``p_value`` is the chance that fair draws stray
    at least as far; below 1e-12 it is 0.
    """
    ship_package(draws.sparkSession)
    counts = undisputed_endings(draws).groupBy("series", "ending").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("series").agg(F.sum("n").alias("days"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    # The sum of (n - days/100)^2 / (days/100) over all 100 endings, from whole numbers.
    chi = (F.col("squares") * 100 - F.col("days") * F.col("days")) / F.col("days")
    return totals.select("series", "days", chi.cast("double").alias("chi_square")).withColumn(
        "p_value", _chi_square_tail(99)("chi_square"))
