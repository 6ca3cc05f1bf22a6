"""Odd and even shares of special-prize endings.

Parity reads a frequency table, not the draws: at most 100 rows per group
feed it, whatever the size of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import is_odd, percent_label


def parity_counts(freq: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Odd and even totals of a frequency table; all 0 when it is empty."""
    odd = is_odd("number")
    counts = freq.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(odd, F.col("count"))), F.lit(0)).cast("bigint").alias("odd_count"),
        F.coalesce(F.sum(F.when(~odd, F.col("count"))), F.lit(0)).cast("bigint").alias("even_count"),
    )
    return counts.select(*by, (F.col("odd_count") + F.col("even_count")).alias("total"), "odd_count", "even_count")


def parity_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Odd and even percentages, unrounded; NULL when the total is 0."""
    odd_pct = F.try_divide(F.col("odd_count").cast("double"), F.nullif(F.col("total"), F.lit(0))) * 100.0
    return counts.select(*by, "total", "odd_count", "even_count", odd_pct.alias("odd_pct")).withColumn(
        "even_pct", F.lit(100.0) - F.col("odd_pct"))


def parity_labels(share: DataFrame) -> DataFrame:
    """Shares as display labels such as ``'49.75%'``; NULL when the total is 0."""
    return share.select(*[F.when(F.col(c).isNotNull(), percent_label(c)).alias(name)
                          for c, name in (("odd_pct", "odd_label"), ("even_pct", "even_label"))])
