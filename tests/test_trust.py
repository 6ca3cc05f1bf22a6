"""Settled draws against plain Python, and the betting replay against SQL."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from drawstats.functions.wire import decode_messages
from drawstats.operators.backtest import hot_number_backtest
from drawstats.operators.repair import repair_history
from drawstats.operators.trust import disputes, settled_draws, settled_slots, slot_votes, source_versions
from drawstats.plans import pages, trust, upkeep
from drawstats.schema import DRAW_COLUMNS, HISTORY_SCHEMA, PRIZE_COLUMNS, SLOTS
from drawstats.sources.tables import read_messages
from drawstats.streaming.store import write_part
from tests.conftest import rows_of, sql_rows

DAY = dt.date(2026, 3, 10)


def settled_plainly(sources):
    """One row per series day from lists of (series, draw_date, special, prize1 ... prize7), least trusted first."""
    held, days = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for k, rows in enumerate(sources):
        for series, day, special, *tiers in rows:
            days[series, day].add(k)
            for tier, numbers in enumerate([[special], *tiers]):
                for slot, number in enumerate((numbers or [])[:SLOTS[tier]]):
                    if number is not None:
                        held[series, day, tier, slot][number].add(k)
    result = []
    for (series, day), seen in days.items():
        tiers, disputed = [], 0
        for tier in range(8):
            tiers.append([])
            for slot in range(SLOTS[tier]):
                votes = held.get((series, day, tier, slot), {})
                disputed += len(votes) > 1
                tiers[-1].append(min(votes, key=lambda n: (-len(votes[n]), 2 not in votes[n], 1 not in votes[n], n), default=None))
        result.append((series, day, tiers[0][0], *map(tuple, tiers[1:]), len(seen), disputed))
    return sorted(result, key=repr)


def test_stored_sources(spark, sf_dir, tmp_path):
    columns = ["series", *DRAW_COLUMNS]
    digits = {r.tier: r.digits for r in spark.read.parquet(f"{sf_dir}/prize_tiers.parquet").collect()}
    decoded = write_part(decode_messages(read_messages(spark, sf_dir)), str(tmp_path / "decoded"))
    sources = [upkeep.repair_history(spark, sf_dir), repair_history(decoded, digits),
               pages.recover_pages_to_history(spark, sf_dir)]
    plain = settled_plainly([df.where("series IS NOT NULL AND draw_date IS NOT NULL").select(columns).collect() for df in sources])
    found = rows_of(trust.trusted_history(spark, sf_dir))
    assert found == plain
    assert {row[-2] for row in found} == {1, 2, 3} and any(row[-1] for row in found)


def test_votes_and_ties(spark):
    def source(*specials, prize2=None):
        rows = [("s", DAY, special, None, prize2, *[None] * 5) for special in specials]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)

    def special(*sources):
        versions = source_versions(list(sources))
        votes = slot_votes(versions)
        slots = settled_slots(votes)
        (row,) = settled_draws(versions, slots).collect()
        return row["special"], row["sources"], row["disputed"], disputes(votes, slots).count()

    none = source()
    assert special(source("1", "1", "1"), source("2"), source("2")) == ("2", 3, 1, 2)
    assert special(source("1"), source("2"), source("3")) == ("3", 3, 1, 3)
    assert special(source("1"), source("2"), none) == ("2", 2, 1, 2)
    assert special(source("2", "10"), none, none) == ("10", 1, 1, 2)
    assert special(source("1"), none, source(None)) == ("1", 2, 0, 0)
    for sources in ([source("1", prize2=["1", None, "3"])], [source("1", prize2=["1", None, "3"]), source("1")]):
        versions = source_versions(sources)
        (row,) = settled_draws(versions, settled_slots(slot_votes(versions))).collect()
        assert row["prize2"] == ["1", None] and [len(row[c]) for c in PRIZE_COLUMNS] == [SLOTS[k] for k in range(1, 8)]
    versions = source_versions([none])
    assert settled_draws(versions, settled_slots(slot_votes(versions))).collect() == []


def test_rejects_are_kept_whole(spark, sf_dir, tmp_path):
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    messages = read("draw_messages")
    trust.publish_trusted_history(read("draw_history"), messages, read("result_pages").limit(1), {}, str(tmp_path))
    reasons = dict(spark.read.parquet(f"{tmp_path}/message_rejects").groupBy("reason").count().collect())
    decoded = decode_messages(messages)
    assert reasons["corrupt"] == decoded.where("corrupt").count()
    assert reasons["no_series"] <= decoded.where("series IS NULL").count()
    disputed = spark.read.parquet(f"{tmp_path}/trusted").agg(F.sum("disputed")).first()[0]
    table = spark.read.parquet(f"{tmp_path}/disputes")
    assert table.select("series", "draw_date", "tier", "slot").distinct().count() == disputed
    assert table.where("size(held_by) = 0").count() == 0


def test_stored_backtest(spark, sf_dir, duck):
    found = rows_of(trust.hot_number_backtest(spark, sf_dir))
    assert found == sql_rows(duck, trust.HOT_NUMBER_BACKTEST_SQL) and found


def test_backtest_by_hand(spark):
    specials = ["09", "80", "80", "09", "7", None, "80"]
    rows = [("s", DAY + dt.timedelta(days=k), special) for k, special in enumerate(specials)]
    draws = spark.createDataFrame(rows + rows[:3] + [("t", DAY, "11"), ("u", DAY, "1"), ("u", DAY, "2")],
                                  "series string, draw_date date, special string")
    # Bets on 1, 2, 2, 2 and 3 endings; 80, 09 and the last 80 are hits.
    assert rows_of(hot_number_backtest(draws)) == [("s", 5, 3, 60.0, 2.0)]
