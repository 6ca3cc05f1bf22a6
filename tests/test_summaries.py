"""Subtotals, coverage, lag percentiles and ending sets, against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from drawstats.operators import ending_sets
from drawstats.operators.coverage import WORD_DAYS, draw_day_words, window_coverage
from drawstats.operators.ending_sets import frequent_sets
from drawstats.operators.history import expected_draw_days
from drawstats.plans import analysis, messages, pages, summaries, upkeep
from tests.conftest import rows_of, sql_rows

DAY = dt.date(2026, 3, 10)


def test_subtotals(spark, sf_dir, duck):
    found = summaries.frequency_subtotals(spark, sf_dir)
    assert rows_of(found) == sql_rows(duck, summaries.FREQUENCY_SUBTOTALS_SQL)
    none = found.where("NOT (by_region OR by_year OR by_weekday)").select("number", "count")
    assert rows_of(none) == rows_of(analysis.ending_frequency_2(spark, sf_dir))
    year = found.where("by_year AND NOT (by_region OR by_weekday)").select("year", "number", "count")
    assert rows_of(year) == rows_of(analysis.ending_frequency_by_year(spark, sf_dir))


def test_stored_coverage(spark, sf_dir):
    spans = defaultdict(list)
    ids = {r[0]: r[1] for r in spark.read.parquet(f"{sf_dir}/result_pages.parquet").where("http_status = 200").select("page_id", "series").collect()}
    by_page = defaultdict(list)
    for r in pages.extract_draws(spark, sf_dir).where("draw_date IS NOT NULL").select("page_id", "draw_date").collect():
        by_page[r[0]].append(r[1])
    for page, days in by_page.items():
        if page in ids:
            spans[ids[page]].append((min(days), max(days)))
    expected_days = defaultdict(list)
    for s in spark.read.parquet(f"{sf_dir}/lottery_series.parquet").where("anchor_date IS NOT NULL").collect():
        for k in range((s["anchor_date"] - s["first_draw"]).days + 1):
            day = s["first_draw"] + dt.timedelta(days=k)
            if s["dow"] in (7, day.weekday()):
                expected_days[s["series"]].append(day)
    expected = []
    for w in upkeep.backfill_windows(spark, sf_dir).collect():
        inside = [d for d in expected_days[w["series"]] if w["start_date"] <= d <= w["end_date"]]
        own = spans[w["series"]]
        expected.append((w["series"], w["window"], w["start_date"], w["end_date"], len(inside),
                         sum(any(a <= d <= b for a, b in own) for d in inside),
                         sum(a <= w["end_date"] and b >= w["start_date"] for a, b in own)))
    assert rows_of(summaries.window_day_coverage(spark, sf_dir)) == sorted(expected, key=repr)


def test_draw_days_are_kept_as_bits(spark):
    series = spark.createDataFrame([("a", 7, dt.date(1969, 11, 3), dt.date(1970, 6, 1)), ("b", 2, dt.date(2020, 1, 1), DAY),
                                    ("c", 0, DAY, DAY), ("d", 7, DAY, None), ("e", 7, DAY, dt.date(2026, 3, 9)), ("f", None, DAY, DAY)],
                                   "series string, dow int, first_draw date, anchor_date date")
    words = draw_day_words(series).collect()
    days = [(w.series, dt.date(1970, 1, 1) + dt.timedelta(days=w.word * WORD_DAYS + k))
            for w in words for k in range(WORD_DAYS) if w.bits >> k & 1]
    assert sorted(days, key=repr) == rows_of(expected_draw_days(series))
    assert len(words) < 50 < len(days)


def test_spans_over_many_bins_count_once(spark):
    at = lambda k: DAY + dt.timedelta(days=k)
    windows = spark.createDataFrame([("s", 0, at(0), at(1999)), ("s", 1, at(-10), at(-1)), ("t", 0, at(0), at(9))],
                                    "series string, window int, start_date date, end_date date")
    spans = spark.createDataFrame([("s", at(-5), at(3000), 3), ("s", at(1999), at(1999), 1), ("s", at(10), at(20), 2), ("s", at(2000), at(2001), 9)],
                                  "series string, first_day date, last_day date, pages long")
    days = spark.createDataFrame([(s, at(k)) for s in "st" for k in range(-10, 2000, 2)], "series string, draw_date date")
    assert rows_of(window_coverage(windows, days, spans).drop("start_date", "end_date")) == [
        ("s", 0, 1000, 1000, 6), ("s", 1, 5, 2, 3), ("t", 0, 5, 0, 0)]


def test_lag_percentiles(spark, sf_dir):
    lags = defaultdict(list)
    arrived = messages.ingest_messages(messages.read_messages(spark, sf_dir), keep=("timestamp",)).where("series IS NOT NULL")
    for series, day, draw in arrived.select("series", F.to_date("timestamp"), "draw_date").collect():
        for month in (None, day.replace(day=1)):
            lags[series, month].append((day - draw).days)
    found = summaries.arrival_lag_percentiles(spark, sf_dir).collect()
    assert {(r["series"], r["month"]) for r in found} == set(lags)
    for r in found:
        group = sorted(lags[r["series"], r["month"]])
        assert r["messages"] == len(group)
        for q in (50, 90, 99):
            value = r[f"p{q}"]
            assert 100 * bisect_right(group, value) >= (q - 1) * len(group)
            assert 100 * bisect_left(group, value) <= (q + 1) * len(group)


def plain_sets(days, least, smallest=3):
    """Every set that comes up often enough, by extending those one smaller."""
    level = {(e,): n for e, n in Counter(e for d in days for e in d).items() if n >= least}
    out = []
    while level:
        out += [(" ".join(s), len(s), n) for s, n in level.items() if len(s) >= smallest]
        counts, size = Counter(), len(next(iter(level))) + 1
        names = {e for s in level for e in s}
        for day in days:
            counts.update(combinations(sorted(day & names), size))
        level = {s: n for s, n in counts.items() if n >= least}
    return sorted(out)


def test_ending_sets_of_any_size(spark, monkeypatch):
    """Made-up days on which some endings come up together on purpose."""
    monkeypatch.setattr(ending_sets, "BLOCK_DAYS", 300)
    monkeypatch.setattr(ending_sets, "GROUPS", 5)
    rng = random.Random(2)
    names = [f"{k:02}" for k in range(20)] + ["7"]
    days = [set(rng.sample(names, 4)) | (set(names[3:9]) if rng.random() < 0.05 else set()) for _ in range(1000)] + [set()]
    table = spark.createDataFrame([(sorted(d),) for d in days], "endings array<string>").repartition(4)
    found = sorted(map(tuple, frequent_sets(table, percent=2).collect()))
    assert found == plain_sets(days, 21) and max(s for _, s, _ in found) == 6
    assert frequent_sets(table.limit(0)).count() == 0


def test_endings_of_a_day_are_gathered_as_bits(spark):
    """Made-up draws: repeated and differing rows of a day, short numbers, and days without any."""
    empty = [None] * 6
    rows = [("a", DAY, "12307", ["7", None, "99"], *empty), ("a", DAY, "12307", ["7", None, "99"], *empty),
            ("a", DAY, None, ["00", "163", "0", "54"], *empty), ("b", DAY, None, None, *empty), (None, DAY, "53", [], *empty)]
    draws = spark.createDataFrame(rows, "series string, draw_date date, special string, " + ", ".join(f"prize{k} array<string>" for k in range(1, 8)))
    expected = {2: {"a": ["0", "00", "07", "54", "63", "7", "99"], "b": [], None: ["53"]},
                3: {"a": ["0", "00", "163", "307", "54", "7", "99"], "b": [], None: ["53"]}}
    for width, endings in expected.items():
        days = ending_sets.endings_of_days(draws, width)
        plan = days._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Generate" not in plan
        found = days.collect()
        assert len(found) == 3 and {r["series"]: sorted(r["endings"]) for r in found} == endings


def test_many_candidates_are_counted_on_shared_days_only():
    rng = np.random.default_rng(3)
    seen = (rng.random((40, 6400)) < 0.2).astype(np.uint8)
    bits = np.packbits(seen, axis=1).view(np.uint64)
    used = list(range(2, 40))
    shared = seen[0] & seen[1]
    for candidates in (10, 10_000):
        within = ending_sets._within(bits, [0, 1], used, candidates)
        assert np.bitwise_count(within[3] & within).sum(axis=1).tolist() == (seen[5] & seen[2:] & shared).sum(axis=1).tolist()
    assert within.shape == (38, -(-int(shared.sum()) // 64))


def test_stored_ending_sets(spark, small_dir):
    days = defaultdict(set)
    for r in analysis.draws(spark, small_dir).collect():
        numbers = [r["special"], *(n for k in range(1, 8) for n in r[f"prize{k}"] or [])]
        days[r["series"], r["draw_date"]] |= {n[-2:] for n in numbers if n is not None}
    found = {r["endings"]: (r["size"], r["days"]) for r in summaries.frequent_ending_sets(spark, small_dir).collect()}
    least = max(10, -(-len(days) // 100))
    triples = Counter(s for d in days.values() for s in combinations(sorted(d), 3))
    assert {k: v[1] for k, v in found.items() if v[0] == 3} == {" ".join(s): n for s, n in triples.items() if n >= least}
    for endings, (size, n) in list(found.items())[:200]:
        assert size == len(endings.split()) and n == sum(set(endings.split()) <= d for d in days.values()) >= least
