"""Sets of endings that often come up on the same draw day, found level by level.

Days are packed into bitmaps: in each block of days, every ending has one bit a day.
A set's days are the bits that all its endings share.  Only sets that came up often
enough are extended by one more ending.  Candidates that share all but their last
endings are counted together, over only those days on which the shared ones came up.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import ending
from drawstats.schema import PRIZE_COLUMNS
from drawstats.session import run_folder, ship_package
from drawstats.streaming.store import write_part

BLOCK_DAYS = 262_144
GROUPS = 1000  # groups of candidates that one task counts in a block
_BLOCK = "block int, endings array<string>, bits binary, size int"


def endings_of_days(draws: DataFrame, width: int = 2) -> DataFrame:
    """The different endings of all 27 numbers of every series day, over all rows stored for it.

    Endings are gathered as bits, one for each text of up to ``width`` digits, so a
    day takes the same little space however many rows it has.
    """
    texts = [f"{value:0{digits}}" for digits in range(1, width + 1) for value in range(10 ** digits)]
    shorter = F.array(*[F.lit((10 ** digits - 10) // 9) for digits in range(1, width + 1)])  # texts with fewer digits

    def place(number: Column) -> Column:
        text = ending(number, width)
        return F.element_at(shorter, F.length(text)) + text.cast("int")

    def word(k: int) -> Column:
        one = F.lit(1).cast("bigint")
        return F.aggregate("places", F.lit(0).cast("bigint"), lambda bits, at: F.when(
            at.between(64 * k, 64 * k + 63), bits.bitwiseOR(F.call_function("shiftleft", one, at - 64 * k))).otherwise(bits))

    def seen(k: int) -> Column:
        return F.filter(F.array(*map(F.lit, texts[64 * k:64 * k + 64])), lambda _, at: F.getbit(f"word{k}", at) == 1)

    numbers = F.concat(F.array("special"), *[F.coalesce(c, F.array().cast("array<string>")) for c in PRIZE_COLUMNS])
    places = draws.select("series", "draw_date", F.transform(F.array_compact(numbers), place).alias("places"))
    words = range(-(-len(texts) // 64))
    days = places.groupBy("series", "draw_date").agg(*[F.bit_or(word(k)).alias(f"word{k}") for k in words])
    return days.select("series", "draw_date", F.concat(*map(seen, words)).alias("endings"))


def _packed(days: pa.Table) -> pa.Table:
    endings = days["endings"].combine_chunks()
    coded = endings.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    bits = np.zeros((len(names), -(-len(days) // 64) * 64), np.uint8)
    bits[coded.indices.to_numpy(), np.repeat(np.arange(len(days)), endings.value_lengths().to_numpy())] = 1
    return pa.table({"block": days["block"][:1], "endings": [names], "bits": [np.packbits(bits, axis=1).tobytes()], "size": [len(days)]},
                    schema=pa.schema({"block": pa.int32(), "endings": pa.list_(pa.string()), "bits": pa.binary(), "size": pa.int32()}))


def _within(bits: np.ndarray, family: list[int], used: list[int], candidates: int) -> np.ndarray:
    """Bitmaps of the ``used`` endings on those days on which all of ``family`` came up.

    For many candidates the other days are cut out, which makes the bitmaps short.
    """
    if not family:
        return bits[used]
    shared = np.bitwise_and.reduce(bits[family], axis=0)
    if candidates < 32 * len(used):
        return bits[used] & shared
    inside = np.flatnonzero(np.unpackbits(shared.view(np.uint8)))
    short = np.zeros((len(used), -(-len(inside) // 64) * 8), np.uint8)
    for k, e in enumerate(used):
        row = np.packbits(np.unpackbits(bits[e].view(np.uint8))[inside])
        short[k, :len(row)] = row
    return short.view(np.uint64)


def _counter(share: float):
    """Counts candidates in one block of days: a group's common endings and two of its last ones.

    Only those on at least ``share`` of the block's days are returned, and of a group
    with ``wanted`` sets only these.
    """
    def count(blocks: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        found = []
        asked = sorted(zip(map(tuple, groups["common"]), map(sorted, groups["last"]), groups["wanted"]), key=lambda g: g[0])
        for names, packed, size in zip(blocks["endings"], blocks["bits"], blocks["size"]):
            place, least = {e: k for k, e in enumerate(names)}, max(1, int(np.ceil(size * share - 1e-6)))
            bits = np.frombuffer(packed, np.uint64).reshape(len(names), -1) if len(names) else None
            present = [(common, [e for e in last if e in place], wanted) for common, last, wanted in asked if all(e in place for e in common)]
            for family, members in groupby([g for g in present if len(g[1]) > 1], lambda g: g[0][:-1]):
                members = list(members)
                used = sorted({e for common, last, _ in members for e in (*common[-1:], *last)})
                row = {e: k for k, e in enumerate(used)}
                candidates = sum(len(last) * (len(last) - 1) // 2 for _, last, _ in members)
                within = _within(bits, [place[e] for e in family], [place[e] for e in used], candidates)
                for common, last, wanted in members:
                    rows = within[[row[e] for e in last]]
                    for e in common[-1:]:
                        rows &= within[row[e]]
                    only = None if wanted is None else set(wanted)
                    for k in range(len(last) - 1):
                        days = np.bitwise_count(rows[k] & rows[k + 1:]).sum(axis=1, dtype=np.uint32)
                        for j in np.flatnonzero(days >= least):
                            endings = " ".join([*common, last[k], last[k + 1 + j]])
                            if only is None or endings in only:
                                found.append((endings, int(days[j])))
        return pd.DataFrame(found, columns=["endings", "days"])
    return count


def _counted(packed: DataFrame, blocks: int, groups: DataFrame, share: float) -> DataFrame:
    """``endings`` and ``days`` of candidates per block; groups are dealt over tiles, so no task holds all of them.

    Groups that differ in their last common ending alone stay together.
    """
    tiles = 1 + groups.count() // GROUPS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    family = F.slice("common", 1, F.greatest(F.size("common") - 1, F.lit(0)))
    tiled = groups.withColumn("tile", F.pmod(F.xxhash64(family), F.lit(tiles)).cast("int")).withColumn("block", every(blocks))
    return packed.withColumn("tile", every(tiles)).groupBy("block", "tile").cogroup(
        tiled.groupBy("block", "tile")).applyInPandas(_counter(share), "endings string, days long")


def frequent_sets(days: DataFrame, smallest: int = 3, percent: float = 1, at_least: int = 10) -> DataFrame:
    """Sets of ``smallest`` or more endings that come up on ``percent`` of all days, and on ``at_least`` days.

    ``days`` has an array of different ``endings`` per row.  Returns ``endings`` (in
    text order, joined by spaces), ``size`` and ``days``.  Sets may be of any size.
    """
    spark = days.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "frequent_sets")
    days = write_part(days.select(F.monotonically_increasing_id().alias("row"), "endings"), f"{folder}/days")
    total = days.count()
    least = max(at_least, -(-total * percent // 100))
    blocks = 1 + total // BLOCK_DAYS
    packed = write_part(days.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
                        .groupBy("block").applyInArrow(_packed, _BLOCK), f"{folder}/blocks")
    single = days.select(F.explode("endings").alias("endings")).groupBy("endings").agg(F.count("*").alias("days"))
    level, size, result = write_part(single.where(F.col("days") >= least), f"{folder}/size=1"), 1, None
    while level.limit(1).count():
        if size >= smallest:
            part = level.select("endings", F.lit(size).alias("size"), "days")
            result = part if result is None else result.unionByName(part)
        names = F.split("endings", " ")
        groups = write_part(level.groupBy(F.slice(names, 1, size - 1).alias("common")).agg(
            F.collect_list(F.element_at(names, -1)).alias("last")).where(F.size("last") > 1)
            .withColumn("wanted", F.lit(None).cast("array<string>")), f"{folder}/groups={size}")
        # A set that is frequent overall is so in one block at least.  Sets found in some blocks only are counted in all.
        counted = _counted(packed, blocks, groups, least / total).groupBy("endings").agg(F.sum("days").alias("days"), F.count("*").alias("blocks"))
        if blocks > 1:
            counted = write_part(counted, f"{folder}/counted={size}")
            split = F.split("endings", " ")
            again = write_part(counted.where(F.col("blocks") < blocks).groupBy(F.slice(split, 1, size - 1).alias("common")).agg(
                F.array_distinct(F.flatten(F.collect_list(F.slice(split, -2, 2)))).alias("last"),
                F.collect_list("endings").alias("wanted")), f"{folder}/again={size}")
            counted = counted.where(F.col("blocks") == blocks).select("endings", "days").unionByName(
                _counted(packed, blocks, again, 0.0).groupBy("endings").agg(F.sum("days").alias("days")))
        size += 1
        level = write_part(counted.select("endings", "days").where(F.col("days") >= least), f"{folder}/size={size}")
    return result if result is not None else spark.createDataFrame([], "endings string, size int, days long")
