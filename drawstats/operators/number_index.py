"""A stored index from every number to the draws and prize tiers in which it came up.

The index is dealt over ``PARTS`` folders by a hash of the number and sorted by
number in each, so a lookup reads the folders of its own numbers and skips most
of their rows.  Each load of draws adds files of its own; nothing is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.schema import PRIZE_COLUMNS

PARTS = 32
ENTRY = ("number", "series", "draw_date", "tier")
_SCHEMA = "number string, series string, draw_date date, tier int, load string, part int"


def _part(number: str | Column) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(PARTS)).cast("int")


def numbers_of_draws(draws: DataFrame) -> DataFrame:
    """One row for every different number, series, day and tier: NULL slots are left out, repeats reduced."""
    def entries(tier: int, numbers: Column) -> Column:
        return F.transform(F.coalesce(numbers, F.array().cast("array<string>")),
                           lambda number: F.struct(number.alias("number"), F.lit(tier).alias("tier")))

    slots = F.flatten(F.array(entries(0, F.array("special")),
                              *[entries(tier, F.col(c)) for tier, c in enumerate(PRIZE_COLUMNS, start=1)]))
    return (draws.select("series", "draw_date", F.inline(slots)).where(F.col("number").isNotNull())
            .select(*ENTRY).distinct())


def extend_index(draws: DataFrame, path: str, load: str) -> None:
    """Add the numbers of typed draws to the index at ``path``.

    Loads have names; repeating one rewrites its own files.  Files are dealt out
    by ranges, so a number that comes up in a third of all draws spreads over many.
    """
    entries = numbers_of_draws(draws).withColumn("part", _part("number"))
    order = ("part", "number", "draw_date", "series")
    (entries.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("part").parquet(f"{path}/load={load}"))


def look_up(spark: SparkSession, path: str, numbers: DataFrame) -> DataFrame:
    """When, in which series and in which tier each ``number`` came up, from its own part of the index.

    Numbers compare as whole text: ``'04093'`` is not ``'4093'``.  Each appearance
    is listed once, however many loads hold it.
    """
    wanted = numbers.select("number").where(F.col("number").isNotNull()).distinct()
    parts = [r[0] for r in wanted.select(_part("number")).distinct().collect()]  # at most PARTS
    index = spark.read.schema(_SCHEMA).parquet(path).where(F.col("part").isin(parts))
    return index.join(wanted, "number").select(*ENTRY).distinct()


def newest_specials(draws: DataFrame) -> DataFrame:
    """All different special prizes of each series' newest day that has any."""
    days = draws.where(F.col("special").isNotNull()).select("series", "draw_date", F.col("special").alias("number"))
    newest = days.groupBy("series").agg(F.max("draw_date").alias("draw_date"))
    return days.join(newest, ["series", "draw_date"]).select("series", "number").distinct()
