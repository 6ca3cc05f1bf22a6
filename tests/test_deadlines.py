"""Jobs about time limits, against plain Python over made-up and stored tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from drawstats.plans import deadlines, messages, pages, streams
from drawstats.schema import PRIZE_COLUMNS, WIRE_FIELDS, slot_ids
from drawstats.session import run_folder
from tests.conftest import rows_of

PAGE = ("page_id string, series string, request_date string, request_count int, dow int, fetched_at timestamp_ntz, "
        "http_status int, html string")
SERIES = "series string, draw_time string, time_zone string, dow int"
MESSAGE = "partition int, offset long, key binary, value binary, timestamp timestamp"
DAY = dt.date(2026, 3, 10)  # a Tuesday


def at(day, clock):
    return dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time.fromisoformat(clock))


def page_html(day, missing=()):
    """A made-up page with one draw, some of whose cells are not filled in yet."""
    cells = "".join(f'<div id="rs_{t}_{s}">{"..." if (t, s) in missing else "12345"}</div>' for t, s in slot_ids())
    return f'<span id="result_date">ngày {day:%d-%m-%Y}</span>{cells}'


@pytest.fixture
def made_up(spark):
    folder = run_folder(spark, "test_deadlines")
    late = [(7, 0), (7, 1)]
    show = lambda day, missing=(): page_html(DAY + dt.timedelta(days=day), missing)
    fetches = [  # series, fetch time, status, page
        ("hn", at(0, "18:45:00"), 200, show(0, late + [(0, 0)])), ("hn", at(0, "19:00:00"), 200, show(0, [(0, 0)] + late)),
        ("hn", at(0, "19:00:01"), 200, show(0)), ("hn", at(1, "19:00:00"), 200, show(1)), ("hn", at(2, "12:00:00"), 503, ""),
        ("hn", at(3, "23:58:00"), 200, show(2)), ("hn", at(4, "00:03:00"), 503, show(4)), ("hn", at(4, "00:08:00"), 200, show(3)),
        ("hn", at(4, "00:13:00.000001"), 200, show(3)), ("wk", at(0, "10:00:00"), 200, show(-7)),
        ("wk", at(1, "10:00:00"), 200, show(0)), ("night", at(0, "23:59:00"), 200, show(0, late)),
        ("night", at(1, "00:10:00"), 200, show(0, [(0, 0), (7, 1)])), ("ghost", at(0, "10:00:00"), 200, show(0))]
    rows = [(f"p{k:02}", s, "10-03-2026", 1, 7, t, status, html) for k, (s, t, status, html) in enumerate(fetches)]
    rows.append(("p99", "hn", "10-03-2026", 300, 7, at(0, "18:46:00"), 200, show(0)))
    value = lambda day: json.dumps({f: "1" for f in WIRE_FIELDS} | {"ngay": f"{DAY + dt.timedelta(days=day):%d-%m-%Y}"}).encode()
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    sent = [("hn", 0, at(7, "12:00:00")), ("hn", 1, at(8, "12:00:00.000001")), ("ghost", 0, at(-7, "09:59:59")), (None, 0, at(0, "12:00:00")),
            ("night", 0, at(0, "16:59:00"))]
    records = [(0, k, s and s.encode(), value(day), utc(t)) for k, (s, day, t) in enumerate(sent)]
    tables = {"result_pages": (rows, PAGE), "draw_messages": (records, MESSAGE), "lottery_series": ([
        ("hn", "18:30:00", "Asia/Ho_Chi_Minh", 7), ("wk", "18:00:00", "UTC", 1), ("night", "23:45:00", "Asia/Ho_Chi_Minh", 7)], SERIES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain_bursts(fetches):
    groups, out = defaultdict(list), []
    for p in fetches:
        groups[p["series"], p["request_date"], p["request_count"], p["dow"]].append((p["fetched_at"], p["http_status"] != 200))
    for key, times in groups.items():
        times.sort()
        burst = []
        for item in [*times, (dt.datetime.max, False)]:
            if burst and item[0] - burst[-1][0] > dt.timedelta(minutes=5):
                if len(burst) > 1:
                    out.append((*key, burst[0][0], burst[-1][0], len(burst), sum(f for _, f in burst)))
                burst = []
            burst.append(item)
    return sorted(out, key=repr)


def plain_alarms(fetches, shown, series):
    """Alarms from all pages: ``shown`` maps a page to its first draw."""
    settings, seen, watched = {s["series"]: s for s in series}, defaultdict(set), set()
    limit = lambda s, day: dt.datetime.combine(day, dt.time.fromisoformat(settings[s]["draw_time"])) + dt.timedelta(minutes=30)
    for p in fetches:
        if p["request_count"] != 1 or p["series"] not in settings:
            continue
        watched.add((p["series"], p["fetched_at"].date()))
        draw = shown.get(p["page_id"]) if p["http_status"] == 200 else None
        if draw and draw["draw_date"] and p["fetched_at"] <= limit(p["series"], draw["draw_date"]):
            numbers = [draw["special"], *(n for c in PRIZE_COLUMNS for n in draw[c])]
            seen[p["series"], draw["draw_date"]] |= {k for k, n in enumerate(numbers) if n is not None}
    return sorted(((s, day, limit(s, day), 27 - len(seen[s, day])) for s, day in watched
                   if settings[s]["dow"] in (7, day.weekday()) and len(seen[s, day]) < 27), key=repr)


def plain_lost(published, fetches, arrived, series):
    zones, times = {s["series"]: s["time_zone"] for s in series}, {p["page_id"]: p["fetched_at"] for p in fetches}
    topic = defaultdict(list)
    for r in arrived:
        topic[r["series"], r["draw_date"]].append(r["timestamp"])
    out = []
    for p in published:
        sent = times[p["page_id"]].replace(tzinfo=ZoneInfo(zones.get(p["series"], "UTC"))).astimezone(dt.timezone.utc).replace(tzinfo=None)
        if not any(abs(t - sent) <= dt.timedelta(days=7) for t in topic[p["series"], p["draw_date"]] if p["series"]):
            out.append((p["page_id"], p["series"], p["draw_date"], sent))
    return sorted(out, key=repr)


@pytest.mark.parametrize("table", ["made_up", "sf_dir"])
def test_deadline_jobs(spark, table, request, monkeypatch):
    folder = request.getfixturevalue(table)
    fetches = spark.read.parquet(f"{folder}/result_pages.parquet").drop("html").collect()
    series = spark.read.parquet(f"{folder}/lottery_series.parquet").collect()
    shown = {r["page_id"]: r for r in pages.first_draw_per_page(spark, folder).collect()}
    bursts, alarms, lost = (rows_of(job(spark, folder)) for job in
                            (deadlines.fetch_bursts, deadlines.overdue_draw_alarm, deadlines.lost_publications))
    assert bursts == plain_bursts(fetches)
    assert alarms == plain_alarms(fetches, shown, series)
    arrived = messages.ingest_messages(messages.read_messages(spark, folder), keep=("timestamp",))
    # The session's zone is UTC; Python would give the machine's.
    arrived = arrived.selectExpr("series", "draw_date", "cast(timestamp AS timestamp_ntz) AS timestamp").collect()
    published = pages.daily_new_draw_batch(spark, folder).collect()
    found = [(*r[:3], r[3].astimezone(dt.timezone.utc).replace(tzinfo=None)) for r in lost]
    assert sorted(found, key=repr) == plain_lost(published, fetches, arrived, series)
    if table == "made_up":
        assert [b[4:] for b in bursts] == [(at(0, "19:00:00"), at(0, "19:00:01"), 2, 0),
                                           (at(3, "23:58:00"), at(4, "00:08:00"), 3, 1)]
        assert ("hn", DAY, at(0, "19:00:00"), 3) in alarms and ("night", DAY, at(1, "00:15:00"), 1) in alarms
        assert {r[0] for r in found} == {"p00", "p03", "p13"}


def test_rows_in_many_batches_and_after_a_restart(spark, made_up, monkeypatch):
    """One file a batch changes nothing, and a job that goes on later repeats no alarm."""
    once = rows_of(deadlines.overdue_draw_alarm(spark, made_up))
    one_file = lambda spark, folder, streaming=False: pages.read_pages(spark, folder, streaming, files_per_trigger=1)
    monkeypatch.setattr(deadlines, "read_pages", one_file)
    assert rows_of(deadlines.overdue_draw_alarm(spark, made_up)) == once
    assert rows_of(deadlines.fetch_bursts(spark, made_up)) == plain_bursts(
        spark.read.parquet(f"{made_up}/result_pages.parquet").collect())
    folder = run_folder(spark, "test_restart")
    clock = deadlines.D.Clock(spark, f"{folder}/clock")
    series = spark.read.parquet(f"{made_up}/lottery_series.parquet")
    counts = []
    for day in (-1, 1, 1, 3, 90, 91):
        clock.tell(at(day, "23:50:00"))
        deadlines.D.start_overdue_alarm(one_file(spark, made_up, True), series, clock, f"{folder}/out", f"{folder}/checkpoint",
                                        lateness="40 days", trigger=streams.CATCH_UP).awaitTermination()
        counts.append(spark.read.schema("series string, draw_date date, alarm_at timestamp_ntz, missing int").parquet(f"{folder}/out").count())
    assert counts[0] == 0 and counts[-1] == len(once)
    assert rows_of(spark.read.parquet(f"{folder}/out")) == once
