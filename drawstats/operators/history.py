"""History upkeep: repeats, conflicting versions, gaps and per-series summaries.

Every job here groups on (series, draw day) or finer before it groups on
series, and each level pre-aggregates map-side, so a series holding a third
of all rows never sends more than one partial row per task to its reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawstats.functions.columns import parse_wire_date
from drawstats.operators.frequency import ending_frequency, ending_names, ending_places
from drawstats.schema import DRAW_COLUMNS, PRIZE_COLUMNS
from drawstats.session import ship_package

DRAW_KEY = ("series", "draw_date")
MASK_BITS = 62  # endings that one 64-bit mask holds


def _versions_per_day(draws: DataFrame) -> DataFrame:
    """Per (series, draw_date): distinct versions and rows, NULL equal to NULL."""
    per_version = draws.groupBy("series", *DRAW_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return per_version.groupBy(*DRAW_KEY).agg(F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("rows"))


def conflicting_versions(draws: DataFrame) -> DataFrame:
    """Series days stored with more than one differing version."""
    return _versions_per_day(draws).where(F.col("versions") > 1).select(
        *DRAW_KEY, F.col("versions").cast("bigint"), F.col("rows").cast("bigint"))


def resend_counts(draws: DataFrame) -> DataFrame:
    """Per series: rows, distinct rows and distinct draw days."""
    return _versions_per_day(draws).groupBy("series").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("versions").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("draw_days"))


def expected_draw_days(series: DataFrame) -> DataFrame:
    """Every day each series should have drawn, first draw to anchor day.

    ``dow`` 7 means every day, 0 to 6 one weekday (0 = Monday).  Series
    without an anchor day give no rows.
    """
    days = series.where(F.col("anchor_date").isNotNull() & (F.col("first_draw") <= F.col("anchor_date"))).select(
        "series", "dow", F.explode(F.sequence("first_draw", "anchor_date")).alias("draw_date"))
    return days.where((F.col("dow") == 7) | (F.weekday("draw_date") == F.col("dow"))).select(*DRAW_KEY)


def missing_draw_days(series: DataFrame, draws: DataFrame) -> DataFrame:
    """Expected draw days with no stored draw (a draw with a NULL special counts as stored)."""
    present = draws.select(*DRAW_KEY).where(F.col("draw_date").isNotNull()).distinct()
    return expected_draw_days(series).join(present, on=list(DRAW_KEY), how="left_anti")


def series_overview(series: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Per series: display name, stored rows, rejected rows, first and last valid day.

    One pass over the raw history counts loaded and rejected rows together in
    a hash aggregate (partial per task, then final).  The series settings are
    then unioned in and a second aggregate over at most two rows per series
    attaches the name, so no join is needed and series missing from either
    side still appear.
    """
    day = parse_wire_date("ngay")
    counted = (raw_history.select("series", day.alias("draw_date"))
               .groupBy("series")
               .agg(F.count("draw_date").alias("rows"), F.count_if(F.col("draw_date").isNull()).alias("rejects"),
                    F.min("draw_date").alias("first_date"), F.max("draw_date").alias("last_date"))
               .select("series", F.lit(None).cast("string").alias("name"), "rows", "rejects", "first_date",
                       "last_date"))
    names = series.select("series", "name", F.lit(0).cast("bigint").alias("rows"),
                          F.lit(0).cast("bigint").alias("rejects"), F.lit(None).cast("date").alias("first_date"),
                          F.lit(None).cast("date").alias("last_date"))
    return (counted.unionByName(names).groupBy("series")
            .agg(F.max("name").alias("name"), F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("rejects").cast("bigint").alias("rejects"), F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date")))


def draw_count(draws: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (all rows when ``by`` is empty), repeats and NULL specials included."""
    return draws.groupBy(*by).agg(F.count(F.lit(1)).alias("draws"))


def draws_on(draws: DataFrame, day: str | dt.date | Column) -> DataFrame:
    """Draws dated ``day``, compared as dates, so every text form of the day matches.

    On a history table partitioned by ``year`` the year is matched too, so
    the scan reads one year's files.
    """
    target = day if isinstance(day, Column) else F.to_date(F.lit(str(day)))
    cond = F.col("draw_date") == target
    if "year" in draws.columns:
        cond = cond & (F.col("year") == F.year(target))
    return draws.where(cond)


def combine_draws(history: DataFrame, new: DataFrame, dedupe: bool = False) -> DataFrame:
    """History and newly ingested draws as one table.

    Every row is kept by default.  With ``dedupe=True`` each (series,
    draw_date) keeps one row, a row from ``new`` before one from ``history``.
    """
    columns = ["series", *DRAW_COLUMNS]
    both = history.select(*columns, F.lit(0).alias("_new")).unionByName(new.select(*columns, F.lit(1).alias("_new")))
    if not dedupe:
        return both.drop("_new")
    best = both.groupBy(*DRAW_KEY).agg(F.max_by(F.struct(*DRAW_COLUMNS[1:]), "_new").alias("d"))
    return best.select(*DRAW_KEY, "d.*")


def preview(draws: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable only when ``order_by`` is given."""
    return (draws.orderBy(*order_by) if order_by else draws).limit(n)


def overdue_endings(draws: DataFrame, width: int = 2) -> DataFrame:
    """Per series and ending: the last day it came up and the draw days since then.

    Every ending from ``0...0`` to ``9...9`` is listed for every series with
    draws; ``draws_since`` counts the series' distinct draw days after the
    ending last came up (0 when it came up on the newest day), and an ending
    that never came up has a NULL ``last_date`` and counts all draw days.
    Windows run over one series' distinct days, at most one row per calendar
    day, so a series holding most rows costs no more than its calendar.
    """
    days = draws.select("series", "draw_date").distinct()
    ranked = days.withColumn("newer_days", F.row_number().over(
        Window.partitionBy("series").orderBy(F.col("draw_date").desc())) - 1)
    totals = days.groupBy("series").agg(F.count(F.lit(1)).alias("total_days"))
    seen = (draws.where(F.col("special").isNotNull() & (F.length("special") >= width))
            .groupBy("series", F.right("special", F.lit(width)).alias("number"))
            .agg(F.max("draw_date").alias("last_date")))
    grid = totals.select("series", "total_days", F.explode(F.sequence(F.lit(0), F.lit(10 ** width - 1))).alias("i"))
    grid = grid.select("series", "total_days", F.format_string(f"%0{width}d", "i").alias("number"))
    joined = (grid.join(seen, ["series", "number"], "left")
              .join(ranked.withColumnRenamed("draw_date", "last_date"), ["series", "last_date"], "left"))
    return joined.select("series", "number", "last_date",
                         F.coalesce("newer_days", "total_days").cast("bigint").alias("draws_since"))


def gap_report(series: DataFrame, draws: DataFrame) -> DataFrame:
    """Per anchored series: expected draw days missing, and the longest run of them.

    A run is a stretch of consecutive expected days (consecutive weekdays of
    a weekly series) with no stored draw.  Gaps and islands: each expected
    day is numbered, missing days keep their number, and number minus rank
    among missing days is constant along a run.
    """
    expected = expected_draw_days(series)
    present = draws.select(*DRAW_KEY).where(F.col("draw_date").isNotNull()).distinct().withColumn("present", F.lit(1))
    by_series = Window.partitionBy("series").orderBy("draw_date")
    numbered = expected.withColumn("idx", F.row_number().over(by_series))
    missing = (numbered.join(present, list(DRAW_KEY), "left").where(F.col("present").isNull())
               .withColumn("run", F.col("idx") - F.row_number().over(by_series)))
    runs = missing.groupBy("series", "run").agg(F.count(F.lit(1)).alias("days"), F.min("draw_date").alias("start"),
                                                 F.max("draw_date").alias("end"))
    longest = runs.groupBy("series").agg(
        F.sum("days").cast("bigint").alias("missing_days"),
        F.max_by(F.struct(F.col("days").cast("bigint").alias("longest_gap"), F.col("start").alias("gap_start"),
                          F.col("end").alias("gap_end")),
                 # longest first; of equal runs, the earliest
                 F.struct(F.col("days"), -F.unix_date("start"))).alias("g"))
    anchored = series.where(F.col("anchor_date").isNotNull()).select("series")
    out = anchored.join(longest, "series", "left")
    return out.select("series", F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days"),
                      F.coalesce("g.longest_gap", F.lit(0)).cast("bigint").alias("longest_gap"),
                      F.col("g.gap_start").alias("gap_start"), F.col("g.gap_end").alias("gap_end"))


def recent_days(draws: DataFrame, days: int) -> DataFrame:
    """Each series' ``days`` newest distinct draw days (series, draw_date).

    Ranked over distinct days only, so a window partition holds at most one
    row per calendar day of a series, however many rows the day has.
    """
    distinct_days = draws.select(*DRAW_KEY).where(F.col("draw_date").isNotNull()).distinct()
    newest = Window.partitionBy("series").orderBy(F.col("draw_date").desc())
    return distinct_days.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= days).drop("_n")


def recent_ending_frequency(draws: DataFrame, days: int = 30, width: int = 2) -> DataFrame:
    """Ending frequencies per series over its ``days`` newest draw days (all rows of those days)."""
    recent = draws.join(recent_days(draws, days), list(DRAW_KEY), "left_semi")
    return ending_frequency(recent, width, by=("series",))


def shared_specials(draws: DataFrame) -> DataFrame:
    """Days on which more than one series drew the same special prize.

    Distinct series days first (resends collapse map-side), then one
    aggregate per (day, special); only the count and the first and last
    series code are kept, never the list of series.
    """
    keyed = draws.where(F.col("special").isNotNull()).select("draw_date", "special", "series").distinct()
    groups = keyed.groupBy("draw_date", "special").agg(
        F.count(F.lit(1)).alias("series_count"), F.min("series").alias("first_series"),
        F.max("series").alias("last_series"))
    return groups.where(F.col("series_count") > 1)


def _longest_streaks(width: int):
    names = ending_names(width)

    def longest(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("draw_date", ignore_index=True)
        masks = np.stack([days[c].to_numpy(np.int64) for c in days.columns if c.startswith("mask")], axis=1)
        seen = ((masks[:, :, None] >> np.arange(MASK_BITS)) & 1).astype(bool).reshape(len(days), -1)[:, :len(names)]
        # Days since the ending was last absent; the newest of the greatest values wins.
        place = np.arange(1, len(days) + 1)[:, None]
        run = place - np.maximum.accumulate(np.where(seen, 0, place), axis=0)
        last = len(days) - 1 - run[::-1].argmax(axis=0)
        found = np.flatnonzero(seen.any(axis=0))
        return pd.DataFrame({"series": days["series"].iloc[0], "number": [names[i] for i in found],
                             "longest_streak": run[last[found], found], "streak_end": days["draw_date"].to_numpy()[last[found]]})
    return longest


def ending_streaks(draws: DataFrame, width: int = 2) -> DataFrame:
    """Per series and ending: the longest run of consecutive draw days on which it came up.

    An ending comes up on a day when any of the day's 27 numbers ends with it.
    Each row sets a bit per ending it shows, so one aggregate leaves a few masks
    per series day, and a series' days (at most one row per calendar day) are
    worked through together.  Of equally long runs the most recent is reported.
    """
    ship_package(draws.sparkSession)
    total = len(ending_names(width))

    def mask(k: int) -> Column:
        own = F.filter("places", lambda p: F.floor(p / MASK_BITS) == k)
        bit = lambda p: F.call_function("shiftleft", F.lit(1).cast("bigint"), p % MASK_BITS)
        return F.bit_or(F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, p: bits.bitwiseOR(bit(p)))).alias(f"mask{k}")

    days = (draws.where(F.col("draw_date").isNotNull()).select(*DRAW_KEY, ending_places(width).alias("places"))
            .groupBy(*DRAW_KEY).agg(*[mask(k) for k in range(-(-total // MASK_BITS))]))
    return days.groupBy("series").applyInPandas(
        _longest_streaks(width), "series string, number string, longest_streak bigint, streak_end date")


def repeat_gaps(draws: DataFrame, width: int = 2) -> DataFrame:
    """Per series: how many draw days pass between consecutive appearances of the same special ending.

    Draw days are numbered per series; for each (series, ending) the gap is
    the difference to the previous day it came up (a window over one
    ending's days, bounded by the calendar).  Counted per gap length.
    """
    days = draws.select(*DRAW_KEY).where(F.col("draw_date").isNotNull()).distinct()
    numbered = days.withColumn("idx", F.row_number().over(Window.partitionBy("series").orderBy("draw_date")))
    seen = (draws.where(F.col("special").isNotNull() & F.col("draw_date").isNotNull())
            .select(*DRAW_KEY, F.right("special", F.lit(width)).alias("number")).distinct()
            .join(numbered, list(DRAW_KEY)))
    gaps = seen.withColumn("gap", F.col("idx") - F.lag("idx").over(
        Window.partitionBy("series", "number").orderBy("idx")))
    return (gaps.where(F.col("gap").isNotNull()).groupBy("series", F.col("gap").cast("int").alias("gap"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def off_schedule_draws(series: DataFrame, draws: DataFrame) -> DataFrame:
    """Stored draw days on weekdays a weekly series does not draw (0 Monday to 6 Sunday), with their rows."""
    weekly = series.where(F.col("dow") != 7).select("series", "dow")
    per_day = draws.where(F.col("draw_date").isNotNull()).groupBy(*DRAW_KEY).agg(F.count(F.lit(1)).alias("rows"))
    joined = per_day.join(weekly, "series")
    return joined.where(F.weekday("draw_date") != F.col("dow")).select(
        *DRAW_KEY, F.weekday("draw_date").alias("weekday"), F.col("dow").alias("draw_weekday"),
        F.col("rows").cast("bigint"))


def _ending(number: Column | str) -> Column:
    return F.right(number, F.lit(2))


def ending_pair_days(draws: DataFrame) -> DataFrame:
    """Per series day: whether the special's two-digit ending also came up among the draw's other numbers.

    ``month_pct`` is the share of such days in the series' month.  A day counts
    once however often it is stored; draws without a special are left out.
    """
    others = F.transform(F.flatten(F.array(*[F.coalesce(c, F.array().cast("array<string>")) for c in PRIZE_COLUMNS])), _ending)
    hit = F.coalesce(F.array_contains(F.array_compact(others), _ending("special")), F.lit(False))
    days = (draws.where(F.col("special").isNotNull()).select(*DRAW_KEY, hit.alias("hit"))
            .groupBy(*DRAW_KEY).agg(F.bool_or("hit").alias("came_up")))
    month = Window.partitionBy("series", F.trunc("draw_date", "month"))
    return days.select(*DRAW_KEY, "came_up", (F.count_if(F.col("came_up")).over(month) / F.count("*").over(month) * 100)
                       .alias("month_pct"))


def audit_against_pages(page_draws: DataFrame, stored: DataFrame) -> DataFrame:
    """Per series day shown on a page: whether the stored history has its special prize.

    The page fetched last counts (then the greatest page id, then the first
    position).  ``status`` is ``missing`` without a stored special, ``match``
    when the page's is the only one, ``mixed`` when it is one of several,
    ``differs`` when it is not among them.
    """
    newest = F.max(F.struct("fetched_at", "page_id", -F.col("pos"), "special"))
    shown = (page_draws.where(F.col("special").isNotNull()).groupBy(*DRAW_KEY).agg(newest.alias("newest"))
             .select(*DRAW_KEY, F.col("newest.special").alias("page_special")))
    specials = stored.where(F.col("special").isNotNull()).select(*DRAW_KEY, "special").distinct()
    found = (shown.join(specials, list(DRAW_KEY), "left").groupBy(*DRAW_KEY, "page_special")
             .agg(F.count("special").alias("stored_specials"),
                  F.coalesce(F.bool_or(F.col("special") == F.col("page_special")), F.lit(False)).alias("among")))
    status = (F.when(F.col("stored_specials") == 0, "missing").when(~F.col("among"), "differs")
              .when(F.col("stored_specials") == 1, "match").otherwise("mixed"))
    return found.select(*DRAW_KEY, "page_special", "stored_specials", status.alias("status"))
