"""Draws of misaligned pages, the number index and draw versions, against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from drawstats.operators.number_index import extend_index, look_up
from drawstats.operators.versions import draw_versions, known_at
from drawstats.plans import lookups, pages
from drawstats.schema import DRAW_COLUMNS, PRIZE_COLUMNS, slot_ids
from drawstats.session import run_folder
from tests.conftest import rows_of, sql_rows

CELL = re.compile(r'<div id="rs_(\d)_(\d)"[^>]*>.*?</div>')
PAGE = "page_id string, series string, http_status int, html string"
HISTORY = "series string, draw_date date, special string, " + ", ".join(f"{c} array<string>" for c in PRIZE_COLUMNS)
DAY = dt.date(2026, 3, 10)


def loaded(spark, rows):
    folder = run_folder(spark, "test_recovery")
    pages.load_all_pages(spark.createDataFrame(rows, PAGE), folder, "one")
    return spark.read.parquet(f"{folder}/history").drop("load"), spark.read.parquet(f"{folder}/quarantine")


def test_deleted_cells_leave_all_other_numbers_in_place(spark, sf_dir):
    stored = [r for r in spark.read.parquet(f"{sf_dir}/result_pages.parquet").where("http_status = 200").select(*PAGE.split()[::2]).collect()
              if r["html"].count("result_date") > 1][:12]
    whole, _ = loaded(spark, stored)
    expected = {(r["page_id"], r["pos"]): r.asDict() for r in whole.collect()}
    chooser, damaged = random.Random(3), []
    for page in stored:
        html, seen = page["html"], {}
        cells = [(m, seen.setdefault(m.groups(), []).append(m) or len(seen[m.groups()]) - 1) for m in CELL.finditer(html)]
        # Only cells that stand alone, not decoys inside comments or other cells, are counted by position.
        if any(len(found) != html.count('id="result_date"') for found in seen.values()):
            continue
        for m, pos in sorted(chooser.sample(cells, 7), key=lambda c: -c[0].start()):
            html = html[:m.start()] + html[m.end():]
            draw, (tier, slot) = expected.get((page["page_id"], pos)), map(int, m.groups())
            if draw and tier:
                draw[PRIZE_COLUMNS[tier - 1]][slot] = None
            elif draw:
                draw["special"] = None
        damaged.append((*page[:3], html))
    assert len(damaged) > 1
    found, aside = loaded(spark, damaged)
    ids = {d[0] for d in damaged}
    assert {(r["page_id"], r["pos"]): r.asDict() for r in found.collect()} == {
        k: v | {"recovered": True} for k, v in expected.items() if k[0] in ids}
    assert aside.where("reason = 'ambiguous_page'").count() == 0


def test_ambiguous_pages_are_set_aside(spark):
    head = lambda day: f'<span id="result_date">ngày {day}</span>'
    cells = "".join(f'<div id="rs_{t}_{s}">1{t}{s}</div>' for t, s in slot_ids())
    html = {"good": head("1-2-2024") + cells, "early": '<div id="rs_0_0">7</div>' + head("1-2-2024") + cells,
            "twice": head("1-2-2024") + cells + '<div id="rs_7_0">9</div>', "undated": head("soon") + cells + head("2-2-2024"),
            "empty": "", "failed": head("1-2-2024") + cells, "no_dates": cells, "dates": head("1-2-2024") + head("3-2-2024")}
    found, aside = loaded(spark, [(k, "hn", 503 if k == "failed" else 200, v) for k, v in html.items()])
    rows = {(r["page_id"], r["pos"]): r for r in found.collect()}
    assert set(rows) == {("good", 0), ("undated", 1), ("dates", 0), ("dates", 1)}
    assert not rows["good", 0]["recovered"] and rows["undated", 1]["recovered"]
    assert rows["dates", 0]["prize3"] == [None] * 6 and rows["good", 0]["prize7"] == ["170", "171", "172", "173"]
    assert {(r["page_id"], r["reason"]) for r in aside.collect()} == {
        ("early", "ambiguous_page"), ("twice", "ambiguous_page"), ("no_dates", "ambiguous_page"), ("undated", "undated_draw")}


def test_aligned_pages_load_as_before(spark, sf_dir):
    found = pages.recover_pages_to_history(spark, sf_dir).where("NOT recovered").select("page_id", "pos", "series", *DRAW_COLUMNS)
    assert rows_of(found) == rows_of(pages.backfill_pages_to_history(spark, sf_dir).select(*found.columns))


def test_stored_numbers(spark, sf_dir, duck):
    assert rows_of(lookups.number_lookup(spark, sf_dir)) == sql_rows(duck, lookups.NUMBER_LOOKUP_SQL)


def test_index_grows_by_loads(spark):
    folder = run_folder(spark, "test_index")
    row = lambda day, special, *last: ("hn", DAY + dt.timedelta(days=day), special, None, *[[]] * 5, list(last))
    extend_index(spark.createDataFrame([row(0, "04093", "93", "93"), row(1, None, "4093", None)], HISTORY), folder, "first")
    files = {r[0] for r in spark.read.parquet(folder).select("_metadata.file_path").distinct().collect()}
    second = spark.createDataFrame([row(2, "93", "04093"), row(0, "04093", "93", "93")], HISTORY)
    for _ in range(2):  # a repeated load adds nothing
        extend_index(second, folder, "second")
    assert files <= {r[0] for r in spark.read.parquet(folder).select("_metadata.file_path").distinct().collect()}
    ask = lambda *numbers: sorted(tuple(r) for r in look_up(spark, folder, spark.createDataFrame([(n,) for n in numbers], "number string")).collect())
    assert ask("04093", None) == [("04093", "hn", DAY, 0), ("04093", "hn", DAY + dt.timedelta(days=2), 7)]
    assert ask("4093", "93") == [("4093", "hn", DAY + dt.timedelta(days=1), 7), ("93", "hn", DAY, 7), ("93", "hn", DAY + dt.timedelta(days=2), 0)]
    assert ask("5") == []


def test_lookup_reads_its_own_part_only(spark):
    folder = run_folder(spark, "test_index")
    extend_index(spark.createDataFrame([("hn", DAY, f"{n:05}", *[[]] * 7) for n in range(500)], HISTORY), folder, "all")
    found = look_up(spark, folder, spark.createDataFrame([("00007",)], "number string"))
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", plan)


def test_versions_known_at_any_moment(spark):
    """Made-up versions on several days, with equal timestamps, asked for at and between all their times."""
    chooser, start = random.Random(1), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    draws = [("hn" if k % 3 else None if k % 2 else "x", DAY, str(k), start + dt.timedelta(hours=6 * chooser.randrange(40)), k % 4, k)
             for k in range(120)]
    asked = [(k, s, DAY, start + dt.timedelta(hours=3 * k)) for k in range(-2, 90) for s in ("hn", "x", "none")]
    versions = draw_versions(spark.createDataFrame(draws, "series string, draw_date date, special string, timestamp timestamp, partition int, offset long"))
    moments = spark.createDataFrame(asked, "id int, series string, draw_date date, at timestamp")
    found = {(r["id"], r["series"]): r["version"] and tuple(r["version"]) for r in known_at(moments, versions).collect()}
    by_interval = moments.alias("m").join(versions.alias("v"), (F.col("m.series") == F.col("v.series")) & (F.col("valid_from") <= F.col("at"))
                                          & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    held = {(r["id"], r["series"]): (r["partition"], r["offset"], r["special"]) for r in by_interval.select("m.id", "m.series", "partition", "offset", "special").collect()}
    for k, series, _, at in asked:
        before = [(t, p, o, s) for name, _, s, t, p, o in draws if name == series and t <= at]
        expected = max(before)[1:] if before else None
        assert found[k, series] == expected == held.get((k, series))


@pytest.mark.parametrize("column", ["partition", "known_special"])
def test_stored_fetches(spark, sf_dir, duck, column):
    from drawstats.plans.messages import DECODED_MESSAGES_CTE
    fetched = lookups.history_as_known(spark, sf_dir)
    shown = {r["page_id"]: r for r in pages.first_draw_per_page(spark, sf_dir).collect()}
    versions = duck.execute(DECODED_MESSAGES_CTE + """SELECT series, draw_date, epoch_us("timestamp"), "partition", "offset", special
        FROM ingested WHERE series IS NOT NULL""").fetchall()
    at = {r[0]: r[1] for r in duck.execute("""SELECT page_id, epoch_us(timezone(coalesce(time_zone, 'UTC'), fetched_at)) FROM result_pages
        LEFT JOIN lottery_series USING (series) WHERE request_count = 1 AND http_status = 200""").fetchall()}
    rows = {r["page_id"]: r for r in fetched.collect()}
    assert set(rows) == {p for p in at if p in shown and shown[p]["draw_date"]}
    for page, r in rows.items():
        before = [v[2:] for v in versions if v[:2] == (r["series"], r["draw_date"]) and v[2] <= at[page]]
        assert r[column] == (max(before)[1 if column == "partition" else 3] if before else None)
