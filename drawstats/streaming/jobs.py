"""Continuous jobs: ingest, deduplication, running results and page extraction.

Every job takes a streaming DataFrame (a broker topic, or files landing in a
folder), a target and a checkpoint folder, and returns the started query.
Progress and state live in the checkpoint: a restart resumes where the last
committed micro-batch ended, neither losing nor repeating input, and starts
from the earliest input when no progress is stored.

No watermark is used.  History arrives newest window first, so nearly every
draw is far behind its arrival time; a lateness bound would drop it.  The
state that grows without one is bounded by the data's own keys: one entry per
series day for deduplication, one per ending for frequencies.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from drawstats.functions.columns import is_odd
from drawstats.functions.wire import encode_draws
from drawstats.operators.frequency import ending_frequency, frequency_of_days
from drawstats.operators.history import draws_on
from drawstats.operators.load import history_rejects, load_wire_history
from drawstats.operators.messages import decoded_records, loaded_draws, rejected_records
from drawstats.operators.pages import extract_draws
from drawstats.operators.parity import parity_share
from drawstats.operators.ranking import latest_draws, latest_of_days, special_days
from drawstats.plans.analysis import frequency_2_from_3
from drawstats.plans.pages import FETCH, daily_candidates, daily_lists, first_draws
from drawstats.schema import PRIZE_COLUMNS, SLOTS, slot_ids
from drawstats.sources.files import read_result_csv, write_result_csv
from drawstats.sources.kafka import write_kafka
from drawstats.streaming import store

RECORD_COLUMNS = ("partition", "offset", "timestamp")


def _start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def stream_draws(messages: DataFrame) -> DataFrame:
    """Typed draws of a message stream, with each record's partition, offset and timestamp."""
    return loaded_draws(decoded_records(messages, RECORD_COLUMNS), RECORD_COLUMNS)


def start_ingest(messages: DataFrame, history_path: str, rejects_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode each arriving record and append it to the typed history or the rejects.

    Corrupt values and bad days go to ``rejects_path`` with the reason and the
    whole message, so they can be repaired; the consumer never stops on them.
    Each micro-batch is written under its own epoch folder, so a replayed batch
    rewrites the same files instead of adding copies.  The source's rate limit
    bounds a batch; each of the two writes reads it anew and nothing is cached.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        decoded = decoded_records(batch, (*RECORD_COLUMNS, "key", "value"))
        loaded_draws(decoded, RECORD_COLUMNS).write.mode("overwrite").parquet(_epoch_path(history_path, epoch))
        rejected_records(decoded, (*RECORD_COLUMNS, "key", "value")).write.mode("overwrite").parquet(
            _epoch_path(rejects_path, epoch))

    return _start(messages.writeStream.foreachBatch(write), checkpoint, trigger)


def start_dedupe(draws: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each new (series, draw_date) once to a deduplicated table; resends are dropped.

    Draws without a series are left out.  The set of seen keys is state in
    the checkpoint, so no pair is appended twice, also across restarts.
    """
    first = draws.where(F.col("series").isNotNull()).dropDuplicates(["series", "draw_date"])
    return _start(first.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint,
                  trigger)


def start_running(aggregate: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Keep a streaming aggregate's full result current as versions under ``root``.

    The aggregate runs in complete mode; its result is bounded by its keys
    (endings, series), not by the input.  ``finish`` may reshape each
    complete result before it is published.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        store.refuse_old(batch.sparkSession, root, epoch)
        store.publish(finish(batch) if finish else batch, root, epoch)

    return _start(aggregate.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def running_frequency(draws: DataFrame, width: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Streaming ending frequencies (all history, late draws included)."""
    return ending_frequency(draws, width, by)


def running_parity(draws: DataFrame) -> DataFrame:
    """Streaming odd and even counts of special-prize endings."""
    odd = is_odd(F.right("special", F.lit(2)))
    return draws.where(F.col("special").isNotNull()).agg(
        F.count_if(odd).alias("odd_count"), F.count_if(~odd).alias("even_count"))


def parity_from_counts(counts: DataFrame) -> DataFrame:
    totals = counts.select((F.col("odd_count") + F.col("even_count")).alias("total"), "odd_count", "even_count")
    return parity_share(totals)


def running_series_counts(draws: DataFrame) -> DataFrame:
    """Streaming draw count per series; NULL series form their own group."""
    return draws.groupBy("series").agg(F.count(F.lit(1)).alias("draws"))


def live_board(pages: DataFrame) -> DataFrame:
    """Each series day's draw as all daily fetches together show it, complete or not.

    Every slot takes its number from the latest fetch that shows one there
    (then the greatest page id), so a later page with fewer numbers erases
    none and the order of arrival does not matter.
    """
    shown = first_draws(daily_lists(pages), keep=FETCH).where(F.col("draw_date").isNotNull())
    place = {(tier, s): F.get(F.col(PRIZE_COLUMNS[tier - 1]), s) if tier else F.col("special") for tier, s in slot_ids()}
    newest = [F.max(F.when(number.isNotNull(), F.struct("fetched_at", "page_id", number.alias("number"))))
              .alias(f"slot_{tier}_{s}") for (tier, s), number in place.items()]
    days = shown.groupBy("series", "draw_date").agg(*newest, F.max("fetched_at").alias("last_fetch"))
    number = {k: F.col(f"slot_{k[0]}_{k[1]}.number") for k in place}
    prizes = [F.array(*[number[tier, s] for s in range(SLOTS[tier])]).alias(c)
              for tier, c in enumerate(PRIZE_COLUMNS, start=1)]
    complete = reduce(Column.__and__, [n.isNotNull() for n in number.values()])
    return days.select("series", "draw_date", number[0, 0].alias("special"), *prizes, complete.alias("complete"),
                       "last_fetch")


def start_running_latest(draws: DataFrame, root: str, checkpoint: str, n: int = 100, by: Sequence[str] = (),
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``n`` newest draws current while draws arrive newest-first or late.

    Each micro-batch's rows are merged with the previous version's ``n`` rows
    and the top ``n`` published: the state is the result itself, at most
    ``n`` rows per group, whatever the input size.
    """
    by = list(by)
    candidates = draws.select(*by, "draw_date", "special")

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        store.refuse_old(spark, root, epoch)
        version = store.committed_version(spark, root, before=epoch)
        merged = batch
        if version is not None:
            previous = spark.read.parquet(store.version_path(root, version))
            merged = batch.unionByName(previous.select(*by, F.col("date").alias("draw_date"),
                                                       F.col("number").alias("special")))
        store.publish(latest_draws(merged, n, by), root, epoch)

    return _start(candidates.writeStream.foreachBatch(write), checkpoint, trigger)


def start_refresh(raw_history: DataFrame, out_root: str, quarantine_path: str, checkpoint: str,
                  n: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest, 2-digit and 3-digit result tables current as wire history is appended.

    A micro-batch runs only when new rows arrived.  Its rows are loaded
    (those with bad days go whole to the quarantine, never stopping the job),
    counted per day and special prize, merged with the
    previous refresh's tables (three-digit counts are added, the newest ``n``
    rows re-ranked) and written as a new version of three sorted CSV tables
    with headers.  Readers take the newest committed version.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        store.refuse_old(spark, out_root, epoch)
        folder = store.version_path(out_root, epoch)
        history_rejects(batch).write.mode("overwrite").parquet(_epoch_path(quarantine_path, epoch))
        days = store.write_part(special_days(load_wire_history(batch)), f"{folder}/days")
        freq3 = frequency_of_days(days, 3)
        version = store.committed_version(spark, out_root, before=epoch)
        if version is not None:
            previous = read_result_csv(spark, store.version_path(out_root, version))
            freq3 = freq3.unionByName(previous["3digit"]).groupBy("number").agg(F.sum("count").alias("count"))
            days = days.unionByName(previous["latest"].select(
                F.col("date").alias("draw_date"), F.col("number").alias("special"), F.lit(1).cast("bigint").alias("rows")))
        write_result_csv({"latest": latest_of_days(days, n), "2digit": frequency_2_from_3(freq3), "3digit": freq3}, folder)
        store.commit(spark, out_root, epoch)

    return _start(raw_history.writeStream.foreachBatch(write), checkpoint, trigger)


def start_page_extraction(pages: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Extract the draws of result pages as they land; each page is extracted once.

    Each micro-batch's draws are written under its epoch folder, so a replay
    rewrites them.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        extract_draws(batch).write.mode("overwrite").parquet(_epoch_path(path, epoch))

    return _start(pages.writeStream.foreachBatch(write), checkpoint, trigger)


def start_daily_publish(pages: DataFrame, draws_path: str, checkpoint: str, topic_path: str | None = None,
                        servers: str | None = None, topic: str | None = None,
                        trigger: dict | None = None, day: str | None = None) -> StreamingQuery:
    """Publish the newest draw of each daily fetch when it is dated the day of the fetch.

    Accepted draws are written to ``draws_path`` and published as one
    message keyed by series: to the broker when ``servers`` and ``topic`` are
    given, else as (key, value) records under ``topic_path``.  With ``day``
    (``yyyy-MM-dd``) only draws of that day are published.  Each page is
    processed once across restarts; a replayed batch may publish its
    messages to a broker again.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        accepted = daily_candidates(batch)
        if day:
            accepted = draws_on(accepted, day)
        # Pages are parsed once; the messages are made from the stored draws.
        records = encode_draws(store.write_part(accepted, _epoch_path(draws_path, epoch)))
        if servers and topic:
            write_kafka(records, servers, topic)
        elif topic_path:
            records.write.mode("overwrite").parquet(_epoch_path(topic_path, epoch))

    return _start(pages.writeStream.foreachBatch(write), checkpoint, trigger)


def read_running(spark, root: str) -> DataFrame | None:
    """The newest published version of a running result, or None before the first batch."""
    return store.read_current(spark, root)
