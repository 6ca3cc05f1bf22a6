"""Versions of a draw over time, and which of them was known at a given moment.

Rows of one series day are handled arrival day by arrival day, with the last
version carried over from earlier days.  So a draw that was sent again and again,
or asked for very often, never gathers in one sort, and nothing is paired up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawstats.functions.columns import utc_day_number

DRAW = ("series", "draw_date")
ORDER = ("timestamp", "partition", "offset")


def draw_versions(draws: DataFrame) -> DataFrame:
    """Every ingested draw of a known series with the time from which and until which it was the newest.

    A version is valid from its record's ``timestamp`` until the next one of the
    same series day arrives; ``valid_to`` is NULL for the newest.  Of records with
    equal timestamps the last by partition and offset holds.
    """
    day = utc_day_number("timestamp").alias("day")
    rows = draws.where(F.col("series").isNotNull()).select("*", day)
    firsts = rows.groupBy(*DRAW, "day").agg(F.min("timestamp").alias("first"))
    later = firsts.select(*DRAW, "day", F.lead("first").over(Window.partitionBy(*DRAW).orderBy("day")).alias("later"))
    following = F.lead("timestamp").over(Window.partitionBy(*DRAW, "day").orderBy(*ORDER))
    return (rows.withColumn("following", following).join(later, [*DRAW, "day"])
            .withColumn("valid_from", F.col("timestamp")).withColumn("valid_to", F.coalesce("following", "later"))
            .drop("day", "following", "later", "timestamp"))


def known_at(moments: DataFrame, versions: DataFrame) -> DataFrame:
    """``moments`` with the ``version`` of their draw that was valid ``at`` that time, NULL before the first.

    ``version`` holds partition, offset and special.  A version that arrived at
    exactly that moment is already valid.
    """
    kept = F.struct(*moments.columns)
    version = F.struct("partition", "offset", "special")
    events = moments.select(*DRAW, "at", F.lit(True).alias("asked"), kept.alias("moment")).unionByName(
        versions.select(*DRAW, F.col("valid_from").alias("at"), F.lit(False).alias("asked"), version.alias("version")),
        allowMissingColumns=True).withColumn("day", utc_day_number("at"))
    order = ("at", "asked", "version.partition", "version.offset")
    so_far = Window.partitionBy(*DRAW, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(~F.col("asked"), F.struct("at", "version"))).alias("newest")
    days = events.groupBy(*DRAW, "day").agg(newest)
    before = Window.partitionBy(*DRAW).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*DRAW, "day", F.last("newest.version", ignorenulls=True).over(before).alias("carried"))
    found = events.withColumn("found", F.last("version", ignorenulls=True).over(so_far)).where("asked")
    return found.join(carried, [*DRAW, "day"]).select("moment.*", F.coalesce("found", "carried").alias("version"))
