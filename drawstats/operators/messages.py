"""Ingest of draw messages: decoding, loading, rejects, arrival lag.

The same functions serve a batch scan of stored records and a stream from the
broker, since they only add columns and filter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.functions.columns import utc_day_number
from drawstats.functions.wire import decode_messages
from drawstats.operators.load import typed_draw_columns, wire_date_is_valid
from drawstats.schema import DRAW_COLUMNS

RECORD_KEY = ("partition", "offset")


def decoded_records(messages: DataFrame, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Decoded records with a ``loaded`` flag: not corrupt and with a valid day."""
    decoded = decode_messages(messages, keep)
    return decoded.withColumn("loaded", ~F.col("corrupt") & F.coalesce(wire_date_is_valid(), F.lit(False)))


def loaded_draws(decoded: DataFrame, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Typed draws of the loadable records, built exactly as history loading builds them."""
    return decoded.where("loaded").select(*keep, "series", *typed_draw_columns())


def rejected_records(decoded: DataFrame, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """``keep`` columns of records ingestion cannot load, with the reason: ``corrupt`` or ``bad_date``."""
    reason = F.when(F.col("corrupt"), F.lit("corrupt")).otherwise(F.lit("bad_date"))
    return decoded.where(~F.col("loaded")).select(*keep, reason.alias("reason"))


def ingest_messages(messages: DataFrame, keep: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Typed draws of every loadable record (resent messages give one row each)."""
    return loaded_draws(decoded_records(messages, keep), keep)


def arrival_lag(stream_draws: DataFrame) -> DataFrame:
    """Per series: messages, and the least and greatest whole days from draw day to arrival (UTC)."""
    lag = utc_day_number("timestamp") - F.unix_date("draw_date")
    return (stream_draws.where(F.col("series").isNotNull())
            .groupBy("series")
            .agg(F.count(F.lit(1)).alias("messages"), F.min(lag).cast("int").alias("min_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def newest_version(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` draws into ``old`` so each (series, draw_date) holds one draw.

    Where new rows exist, the one whose record arrived last (timestamp, then
    partition, then offset) wins and ``source`` is ``new``; otherwise one of
    the old versions stays, with ``source`` ``old``.  ``max_by`` is combined
    map-side (by sorting, as whole draws are compared), so a day repeated many
    times sends one row per task.
    """
    payload = F.struct(*DRAW_COLUMNS[1:])
    old_rows = old.select("series", "draw_date", payload.alias("draw"),
                          F.struct(F.lit(0).alias("new"), F.lit(None).cast("timestamp").alias("ts"),
                                   F.lit(None).cast("int").alias("p"), F.lit(None).cast("bigint").alias("o"))
                          .alias("rank"))
    new_rows = new.where(F.col("series").isNotNull()).select(
        "series", "draw_date", payload.alias("draw"),
        F.struct(F.lit(1).alias("new"), F.col("timestamp").alias("ts"), F.col("partition").alias("p"),
                 F.col("offset").alias("o")).alias("rank"))
    best = (old_rows.unionByName(new_rows)
            .groupBy("series", "draw_date")
            .agg(F.max_by("draw", "rank").alias("draw"), F.max("rank.new").alias("new")))
    source = F.when(F.col("new") == 1, F.lit("new")).otherwise(F.lit("old"))
    return best.select("series", "draw_date", "draw.*", source.alias("source"))
