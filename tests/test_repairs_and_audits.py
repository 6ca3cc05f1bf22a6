"""Repair, audits, re-fetch planning, resent stretches, ending tests and the live board."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from drawstats.operators.frequency import ending_fairness
from drawstats.operators.repair import repair_history
from drawstats.operators.resends import duplicate_runs
from drawstats.plans import analysis as A
from drawstats.plans import messages as M
from drawstats.plans import pages as P
from drawstats.plans import streams as S
from drawstats.plans import upkeep as U
from drawstats.schema import PRIZE_COLUMNS, RAW_HISTORY_SCHEMA
from drawstats.sources.tables import read_pages, read_raw_history, read_table
from tests.conftest import rows_of, sql_rows


@pytest.mark.parametrize("job,sql", [(A.ending_cooccurrence, A.ENDING_COOCCURRENCE_SQL),
                                     (U.refetch_plan, U.REFETCH_PLAN_SQL),
                                     (M.message_duplicate_runs, M.MESSAGE_DUPLICATE_RUNS_SQL)],
                         ids=["ending_cooccurrence", "refetch_plan", "message_duplicate_runs"])
def test_job_equals_sql(spark, sf_dir, duck, job, sql):
    rows = sql_rows(duck, sql)
    assert rows and rows_of(job(spark, sf_dir)) == rows


def _runs(records):
    """Resent stretches record by record: (key, partition, first offset, original offset, length)."""
    seen, original = {}, {}
    for p, o, k, v in sorted(set(records), key=lambda r: r[:2]):
        if (p, k, v) in seen:
            original[p, o] = (k, seen[p, k, v])
        seen[p, k, v] = o
    runs = []
    for (p, o), (k, first) in original.items():
        if original.get((p, o - 1)) == (k, first - 1):
            runs[-1][4] += 1
        else:
            runs.append([k and k.decode(), p, o, first, 1])
    return sorted(map(tuple, runs), key=repr)


@pytest.mark.parametrize("block", [1, 3, 8, 1000])
def test_resent_stretches_do_not_depend_on_block_edges(spark, block):
    rng = random.Random(block)
    records, sent = [], []
    for o in range(300):  # made-up records: single repeats, whole stretches, one value all over
        if sent and rng.random() < 0.7:
            at = at + 1 if rng.random() < 0.8 and at + 1 < len(sent) else rng.randrange(len(sent))
            sent.append(sent[at])
        else:
            at = 0
            sent.append((rng.choice([b"a", b"b", None]), rng.choice([b"x", b"%d" % o])))
        records.append((rng.randrange(2) if o % 50 == 0 else 0, o, *sent[-1]))
    records += records[:20]
    df = spark.createDataFrame(records, "partition int, offset bigint, key binary, value binary")
    assert rows_of(duplicate_runs(df, block)) == _runs(records)


def test_fairness_counts_days_once_and_matches_known_tails(spark):
    day = dt.date(2020, 1, 1)
    even = [("even", day + dt.timedelta(i), f"123{i % 100:02d}") for i in range(200)]
    same = [("same", day + dt.timedelta(i), "7") for i in range(50)]
    odd = [("two", day, "00012"), ("two", day, "00012"), ("two", day, None),
           ("two", day + dt.timedelta(1), "1"), ("two", day + dt.timedelta(1), "2")]
    df = spark.createDataFrame(even + same + odd, "series string, draw_date date, special string")
    got = {r.series: r for r in ending_fairness(df.unionByName(df)).collect()}
    assert (got["even"].days, got["even"].chi_square, got["even"].p_value) == (200, 0.0, 1.0)
    assert (got["same"].days, got["same"].chi_square, got["same"].p_value) == (50, 4950.0, 0.0)
    assert (got["two"].days, got["two"].chi_square) == (1, 99.0)
    # The tail at 99 by integrating the density in small steps.
    density = lambda x: math.exp(48.5 * math.log(x) - x / 2 - 49.5 * math.log(2) - math.lgamma(49.5))
    assert got["two"].p_value == pytest.approx(sum(density(99 + (i + 0.5) / 100) for i in range(60000)) / 100, abs=1e-6)


def _repaired(raw, digits):
    """One raw record repaired field by field; None when its day is beyond repair."""
    series, day, *fields = (raw[0], *[f if f is None else f.strip(" \t\r\n") for f in raw[1:]])
    found = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", day or "")
    parts = found and found.groups()[::-1] or (re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", day or "") or [None] * 4)
    try:
        date = dt.date(*map(int, parts if found else parts.groups()))
    except (AttributeError, ValueError):
        return None

    def number(text, width):
        if not text or any(unicodedata.category(c) != "Nd" for c in text):
            return None
        return "".join(str(unicodedata.decimal(c)) for c in text).zfill(width)

    tiers = [None if f is None else tuple(number(x, digits[k]) for x in f.split(" ")) for k, f in enumerate(fields[1:], 1)]
    return (series, date, None if fields[0] is None else number(fields[0], digits[0]), *tiers)


def test_repaired_history_equals_field_by_field_repair(spark, sf_dir):
    digits = {r.tier: r.digits for r in read_table(spark, sf_dir, "prize_tiers").collect()}
    raw = read_raw_history(spark, sf_dir).collect()
    got = U.repair_history(spark, sf_dir)
    want = [r for r in (_repaired(tuple(r), digits) for r in raw) if r]
    assert rows_of(got.drop("repaired")) == sorted(want, key=repr)
    # Rows that loading takes as they are: the unrepaired ones are among them.
    loaded = Counter(rows_of(A.draws(spark, sf_dir)))
    assert not Counter(rows_of(got.where("NOT repaired").drop("repaired"))) - loaded
    assert got.where("repaired").count() > 0


def test_repair_of_odd_fields(spark):
    # Made-up damage: padding, Arabic and mathematical digits, gaps between numbers, impossible days.
    rows = [("a", " 2024-02-29\n", "١٢", "\U0001d7d9 ", "1  2", None, "", "null 5", "12345678", "...\t7"),
            ("b", "31-02-2024", *["1"] * 8), ("c", None, *[None] * 8), ("d", "1-2-2024", *["00001"] * 8)]
    got = {r.series: r for r in repair_history(spark.createDataFrame(rows, RAW_HISTORY_SCHEMA),
                                               {k: 5 for k in range(8)}).collect()}
    a = got["a"]
    assert (a.draw_date, a.special, a.repaired) == (dt.date(2024, 2, 29), "00012", True)
    assert [a[c] for c in PRIZE_COLUMNS] == [["00001"], ["00001", None, "00002"], None, [None], [None, "00005"],
                                             ["12345678"], [None]]
    assert got["b"].draw_date is None and got["c"].draw_date is None
    assert got["d"].repaired is False


def test_audit_compares_the_latest_page_with_all_stored_specials(spark, sf_dir):
    fetched = {r.page_id: r.fetched_at for r in read_pages(spark, sf_dir).select("page_id", "fetched_at").collect()}
    shown, stored = {}, defaultdict(set)
    for r in P.backfill_pages_to_history(spark, sf_dir).where("special IS NOT NULL").collect():
        rank = (fetched[r.page_id], r.page_id, -r.pos, r.special)
        shown[r.series, r.draw_date] = max(rank, shown.get((r.series, r.draw_date), rank))
    for r in A.draws(spark, sf_dir).where("special IS NOT NULL").collect():
        stored[r.series, r.draw_date].add(r.special)
    want = []
    for key, (*_, special) in shown.items():
        specials = stored[key]
        status = ("missing" if not specials else "differs" if special not in specials
                  else "match" if len(specials) == 1 else "mixed")
        want.append((*key, special, len(specials), status))
    assert rows_of(P.audit_history_against_pages(spark, sf_dir)) == sorted(want, key=repr)


def test_live_board_merges_slots_of_all_fetches(spark, sf_dir):
    pages = {r.page_id: r for r in read_pages(spark, sf_dir).drop("html").collect()}
    board = {}
    for d in P.first_draw_per_page(spark, sf_dir).where("draw_date IS NOT NULL").collect():
        page = pages[d.page_id]
        if page.request_count != 1 or page.http_status != 200:
            continue
        slots = [d.special, *[x for c in PRIZE_COLUMNS for x in d[c]]]
        day = board.setdefault((page.series, d.draw_date), [[None] * len(slots), page.fetched_at])
        day[0] = [max(filter(None, (old, x and (page.fetched_at, page.page_id, x))), default=None)
                  for old, x in zip(day[0], slots)]
        day[1] = max(day[1], page.fetched_at)
    want = []
    for key, (slots, last) in board.items():
        numbers = iter([s and s[2] for s in slots])
        draw = [next(numbers), *[tuple(next(numbers) for _ in range(n)) for n in (1, 2, 6, 4, 6, 3, 4)]]
        want.append((*key, *draw, all(slots), last))
    assert rows_of(S.stream_live_board(spark, sf_dir)) == sorted(want, key=repr)
