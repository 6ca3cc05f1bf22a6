"""Stretches of a topic that repeat an earlier stretch unchanged.

A restarted producer sends again what it had sent before.  A topic partition
can hold any share of all records, and one value any share of a partition, so
every ordered step works on blocks of consecutive offsets.  What reaches a block's
edge is joined up afterwards, from at most two rows per block and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20  # consecutive offsets that one task orders at most

_SAME = ("partition", "key", "digest")
_SHIFTED = ("partition", "key", "shift")


def _block(offset: str, size: int) -> Column:
    return F.floor(F.col(offset) / size)


def resent_records(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Records whose key and value came before in their partition, with ``original``, the nearest such offset.

    Values are compared by digest and NULL keys are equal.  A record stored
    twice under one offset is one record.
    """
    records = messages.select("partition", "offset", "key", F.unhex(F.sha2("value", 256)).alias("digest"),
                              _block("offset", block).alias("block"))
    same = Window.partitionBy(*_SAME, "block")
    earlier = same.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    placed = records.select("*", F.max("offset").over(earlier).alias("original"))
    within = placed.where(F.col("original").isNotNull()).select("partition", "key", "offset", "original").distinct()
    # The first record of a value in a block repeats the last one in the block before that has it.
    edges = records.groupBy(*_SAME, "block").agg(F.min("offset").alias("offset"), F.max("offset").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*_SAME).orderBy("block"))
    across = edges.select("partition", "key", "offset", before.alias("original")).where(F.col("original").isNotNull())
    return within.unionByName(across)


def duplicate_runs(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per stretch of consecutive offsets that repeats an earlier stretch of the same key.

    Gives the series (the key as text), the partition, the first offset, the
    offset that it repeats and the number of records.
    """
    resent = resent_records(messages, block).withColumn("shift", F.col("offset") - F.col("original"))
    in_block = Window.partitionBy(*_SHIFTED, "block").orderBy("offset")
    pieces = (resent.withColumn("block", _block("offset", block))
              .withColumn("run", F.col("offset") - F.row_number().over(in_block))
              .groupBy(*_SHIFTED, "block", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    at_edge = (F.col("first") % block == 0) | ((F.col("last") + 1) % block == 0)
    whole = pieces.where(~at_edge).select(*_SHIFTED, "first", "last")
    in_order = Window.partitionBy(*_SHIFTED).orderBy("first")
    starts = F.coalesce(F.col("first") != F.lag("last").over(in_order) + 1, F.lit(True))
    joined = (pieces.where(at_edge).withColumn("starts", starts.cast("int"))
              .withColumn("run", F.sum("starts").over(in_order))
              .groupBy(*_SHIFTED, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return whole.unionByName(joined.drop("run")).select(
        F.decode("key", "UTF-8").alias("series"), "partition", F.col("first").alias("first_offset"),
        (F.col("first") - F.col("shift")).alias("original_offset"), (F.col("last") - F.col("first") + 1).alias("length"))
