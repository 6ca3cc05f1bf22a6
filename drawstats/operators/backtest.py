"""Replay of a history to see what a betting rule would have won."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.operators.frequency import undisputed_endings
from drawstats.session import ship_package

BETS = 6
DAYS_AT_ONCE = 4096


def _replay(days: pd.DataFrame) -> pd.DataFrame:
    """Days with a bet, hits and endings bet on in one series' history."""
    drawn = days.sort_values("draw_date")["ending"].to_numpy()
    # Equal counts are ordered by the ending as text, '9' before '80'.
    tie = np.empty(100, dtype=np.int64)
    tie[sorted(range(100), key=str)] = np.arange(100)
    counts, hits, bets = np.zeros(100, dtype=np.int64), 0, 0
    for at in range(0, len(drawn), DAYS_AT_ONCE):
        own = drawn[at:at + DAYS_AT_ONCE]
        came = np.eye(100, dtype=np.int64)[own]
        before = counts + np.cumsum(came, axis=0) - came
        counts = counts + came.sum(axis=0)
        rank = before * 100 + tie
        mine = rank[np.arange(len(own)), own]
        hits += int(((before[np.arange(len(own)), own] > 0) & ((rank > mine[:, None]).sum(axis=1) < BETS)).sum())
        bets += int(np.minimum((before > 0).sum(axis=1), BETS).sum())
    return pd.DataFrame({"series": days["series"].iloc[:1], "days": len(drawn) - 1, "hits": hits, "bets": bets})


def hot_number_backtest(draws: DataFrame) -> DataFrame:
    """Per series: how often the day's ending was among the six most frequent ones of all earlier days.

    Days count as in ``undisputed_endings``; the first has no bet.  ``chance_pct`` is the
    hit percentage of fair draws.  A series is replayed in one task, from one
    small row per calendar day, however many rows are stored.
    """
    ship_package(draws.sparkSession)
    replayed = undisputed_endings(draws).groupBy("series").applyInPandas(_replay, "series string, days long, hits long, bets long")
    return replayed.where("days > 0").select(
        "series", "days", "hits", (F.col("hits") / F.col("days") * 100).alias("hit_pct"),
        (F.col("bets") / F.col("days")).alias("chance_pct"))
