"""One trusted draw per series and day from several sources, slot by slot.

Every source has one vote for each number that it holds in a slot, however
often it repeats it.  Repeated draws are merged first, and only days of which
differing versions remain are split into slots, so a draw that was resent very
often costs one row a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.schema import DRAW_COLUMNS, TIERS, slot_ids

DAY = ("series", "draw_date")
PLACES = slot_ids()


def source_versions(sources: list[DataFrame]) -> DataFrame:
    """Every version of a draw once, with the sources that hold it.

    ``sources`` are typed draws, the least trusted first.  ``held_by`` has one bit
    per source, the first source's lowest.  ``drawn`` has a number or NULL for each
    of the 27 slots; numbers beyond a tier's slots are left out.
    """
    column = {tier: name for tier, _, name, _ in TIERS}
    drawn = F.array(*[F.get(column[tier], F.lit(slot)) if tier else F.col(column[0]) for tier, slot in PLACES])
    known = F.col("series").isNotNull() & F.col("draw_date").isNotNull()
    together = None
    for bit, draws in enumerate(sources):
        own = draws.where(known).select("series", *DRAW_COLUMNS).select(*DAY, drawn.alias("drawn"), F.lit(1 << bit).alias("held_by"))
        together = own if together is None else together.unionByName(own)
    return together.groupBy(*DAY, "drawn").agg(F.bit_or("held_by").alias("held_by"))


def slot_votes(versions: DataFrame) -> DataFrame:
    """Which sources hold which number in each slot, of days with differing versions; ``place`` counts slots from 0."""
    differing = versions.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*DAY)
    return (versions.join(differing, list(DAY), "left_semi")
            .select(*DAY, "held_by", F.posexplode("drawn").alias("place", "number"))
            .groupBy(*DAY, "place", "number").agg(F.bit_or("held_by").alias("held_by")))


def settled_slots(votes: DataFrame) -> DataFrame:
    """The number that most sources hold in each slot, and how many different ``numbers`` they hold.

    Of numbers with equally many votes, the one in the most trusted source wins,
    then the smallest as text.  NULL only where no source has a number.
    """
    best = F.struct(-F.bit_count("held_by"), -F.col("held_by"), "number")
    return votes.groupBy(*DAY, "place").agg(
        F.min(F.when(F.col("number").isNotNull(), best))["number"].alias("number"),
        F.count("number").alias("numbers"), F.bit_or("held_by").alias("held_by"))


def settled_draws(versions: DataFrame, slots: DataFrame) -> DataFrame:
    """One draw per series and day, with the number of ``sources`` of the day and of ``disputed`` slots.

    ``slots`` are the settled slots of days with differing versions.
    """
    agreed = versions.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n"), F.min("drawn").alias("drawn"), F.bit_or("held_by").alias("held_by"))
    # At most one entry per slot: 27.
    in_order = F.array_sort(F.collect_list(F.struct("place", "number")))
    settled = slots.groupBy(*DAY).agg(in_order["number"].alias("drawn"), F.bit_or("held_by").alias("held_by"),
                                      F.count_if(F.col("numbers") > 1).alias("disputed"))
    days = agreed.where("n = 1").select(*DAY, "drawn", "held_by", F.lit(0).alias("disputed")).unionByName(settled)
    number = lambda tier, slot: F.get("drawn", F.lit(PLACES.index((tier, slot))))
    prizes = [number(0, 0).alias("special"), *[F.array(*[number(tier, slot) for slot in range(count)]).alias(name)
                                               for tier, _, name, count in TIERS[1:]]]
    return days.select(*DAY, *prizes, F.bit_count("held_by").cast("int").alias("sources"), F.col("disputed").cast("int"))


def disputes(votes: DataFrame, slots: DataFrame) -> DataFrame:
    """Every number of the slots on which sources disagree, with its ``tier``, ``slot`` and ``held_by``."""
    key = [*DAY, "place"]
    tier, slot = (F.get(F.array(*[F.lit(p[i]) for p in PLACES]), F.col("place")) for i in (0, 1))
    return (votes.where(F.col("number").isNotNull()).join(slots.where("numbers > 1").select(*key), key, "left_semi")
            .select(*DAY, tier.alias("tier"), slot.alias("slot"), "number", "held_by"))
