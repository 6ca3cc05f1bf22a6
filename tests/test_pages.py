"""Page extraction: markup rules on small pages, and every stored page
against a brute-force extractor built on the standard library's HTML parser."""

from __future__ import annotations

import datetime as dt
import re
import time
from html.parser import HTMLParser

import duckdb
import pyarrow as pa
import pytest

from drawstats.operators import pages as parsing
from drawstats.operators.pages import draw_selectors, element_texts, extract_draws, misaligned, draw_lists
from drawstats.plans import pages as P
from drawstats.schema import TIERS
from drawstats.session import run_folder

SEL = [("div", "id", "rs_0_0")]

# The markup below is made up for the tests.


@pytest.mark.parametrize("html,want", [
    ('<div id="rs_0_0"><b>00</b>007</div>', ["00007"]),
    ('<!-- <div id="rs_0_0">1</div> --><div id="rs_0_0">2</div>', ["2"]),
    ("<script>var t = '<div id=\"rs_0_0\">1</div>';</script><div id=\"rs_0_0\">2</div>", ["2"]),
    ('<td id="rs_0_0">1</td><div id="rs_0_0">2</div>', ["2"]),
    ('<div title=\'<div id="rs_0_0">1</div>\' id="rs_0_0">2</div>', ["2"]),
    ('<DIV ID="rs_0_0">a&amp;b&#49;</DIV><div id="RS_0_0">x</div>', ["a&b1"]),
    ('<div id="rs_0_0"> 12 </div><div id="rs_0_0"></div><div id="rs_0_0">...</div>', [" 12 ", "", "..."]),
    ('<div id="rs_0_0">p<br>q<div id="rs_0_0">inner</div>tail</div>', ["pqinnertail", "inner"]),
    ('<div id="rs_0_0">open <span>to the end', ["open to the end"]),
    ('<table><tr><td><div id="rs_0_0">12</td></tr></table>3', ["12"]),
    ("no markup at all", []),
    # an unclosed empty cell inside another one: both hold equal text so far
    ('<div id="rs_0_0"><div id="rs_0_0"><b>2</b></div>\n</div>', ["2\n", "2"]),
    ('<div id="rs_0_0"><div id="rs_0_0"></div>3', ["3", ""]),
    ('<!--><div id="rs_0_0">1</div><!---><div id="rs_0_0">2</div>-->', ["1", "2"]),
    ('<title><div id="rs_0_0">1</div></title><textarea><div id="rs_0_0">2</textarea><div id="rs_0_0">3</div>', ["3"]),
    ('<div id="rs_0_0">1<textarea>&lt;<b>2</b></textarea>3</div>', ["1<<b>2</b>3"]),
    ('<div id="rs_0_0">1 < 2 <b', ["1 < 2 <b"]),
    ('<a title="never closed><div id="rs_0_0">5</div>', ["5"]),
    ("<a title='it is><div id=\"rs_0_0\">5</div>", ["5"]),
])
def test_element_rules(html, want):
    assert element_texts(html, SEL) == [want]


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b="x', "</a ", "<!-- ", "<script ", "<title>", "</script ", "<div id=\"rs_0_0\">", "< "])
def test_long_broken_pages_take_linear_time(piece):
    start = time.perf_counter()
    element_texts(piece * 40_000, SEL)
    element_texts(piece * 40_000 + ">", SEL)
    assert time.perf_counter() - start < 10


def test_equal_open_captures_are_told_apart():
    html = '<div id="rs_0_0"><div id="rs_0_1"><b>2</b></div>\n</div>'
    selectors = [("div", "id", "rs_0_0"), ("div", "id", "rs_0_1")]
    assert element_texts(html, selectors) == stdlib_lists(html, selectors) == [["2\n"], ["2"]]


class _StdlibExtractor(HTMLParser):
    """Straightforward extractor on the standard library's tokenizer."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors, self.found = selectors, [[] for _ in selectors]
        self.open, self.active, self.skip = [], [], 0

    def handle_starttag(self, tag, attrs):
        caps, values = [], dict(attrs)
        for i, (t, a, v) in enumerate(self.selectors):
            if t == tag and values.get(a) == v:
                self.found[i].append("")
                caps.append((i, len(self.found[i]) - 1, []))
        if tag in {"br", "img", "meta", "link", "hr", "input", "wbr", "area", "base", "col", "embed", "param",
                   "source", "track"}:
            return
        self.open.append((tag, caps))
        self.active.extend(b for _, _, b in caps)
        self.skip += tag in ("script", "style")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for d in range(len(self.open) - 1, -1, -1):
            if self.open[d][0] == tag:
                while len(self.open) > d:
                    self.pop()
                return

    def pop(self):
        tag, caps = self.open.pop()
        self.skip -= tag in ("script", "style")
        for i, j, b in caps:
            self.found[i][j] = "".join(b)
            self.active = [other for other in self.active if other is not b]

    def handle_data(self, data):
        if not self.skip:
            for b in self.active:
                b.append(data)


def stdlib_lists(html, selectors):
    p = _StdlibExtractor(selectors)
    p.feed(html)
    p.close()
    while p.open:
        p.pop()
    return p.found


def _clean(x):
    return x if x is not None and re.fullmatch(r"[0-9]+", x) else None


def _date(text):
    token = text.split(" ")[-1]
    if not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", token):
        return None
    d, m, y = map(int, token.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def brute_force_draws(page_id, html):
    lists = stdlib_lists(html, draw_selectors())
    n = min(len(x) for x in lists)
    out = []
    for k in range(n):
        row = [page_id, k, _date(lists[0][k]), _clean(lists[1][k])]
        i = 2
        for _, _, _, slots in TIERS[1:]:
            row.append(tuple(_clean(lists[i + s][k]) for s in range(slots)))
            i += slots
        out.append(tuple(row))
    return out, [len(x) for x in lists]


@pytest.fixture(scope="module")
def stored_pages(sf_dir):
    return duckdb.connect().execute(
        f"SELECT page_id, html FROM read_parquet('{sf_dir}/result_pages.parquet')").fetchall()


def test_extract_draws_matches_brute_force(spark, sf_dir, stored_pages):
    want = sorted(r for pid, html in stored_pages for r in brute_force_draws(pid, html)[0])
    got = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in
                 P.extract_draws(spark, sf_dir).collect())
    assert got == want


def test_page_counts_and_misaligned_match_brute_force(spark, sf_dir, stored_pages):
    sizes = {pid: brute_force_draws(pid, html)[1] for pid, html in stored_pages}
    counts = {r.page_id: r.draws for r in P.page_draw_counts(spark, sf_dir).collect()}
    assert counts == {pid: min(s) for pid, s in sizes.items()}
    flagged = {r.page_id: (r.shortest, r.longest) for r in P.misaligned_pages(spark, sf_dir).collect()}
    assert flagged == {pid: (min(s), max(s)) for pid, s in sizes.items() if min(s) != max(s)}


def test_elements_and_tier_match_brute_force(spark, sf_dir, stored_pages):
    want = sorted((pid, k, t) for pid, html in stored_pages
                  for k, t in enumerate(stdlib_lists(html, SEL)[0]))
    assert sorted(tuple(r) for r in P.extract_elements(spark, sf_dir).collect()) == want
    tier3 = [("div", "id", f"rs_3_{s}") for s in range(6)]
    want3 = []
    for pid, html in stored_pages:
        lists = stdlib_lists(html, tier3)
        for k in range(min(len(x) for x in lists)):
            want3.append((pid, k, tuple(_clean(lists[s][k]) for s in range(6))))
    got3 = sorted((r.page_id, r.pos, tuple(r.numbers)) for r in P.extract_tier(spark, sf_dir).collect())
    assert got3 == sorted(want3)


def test_first_draw_skips_pages_without_draws(spark):
    # made-up pages: one with two draws, one empty, one failed fetch
    cell = "".join(f'<div id="rs_{t}_{s}">{t}{s}</div>' for t, _, _, n in TIERS for s in range(n))
    page = (f'<span id="result_date">Thứ hai ngày 2-3-2026</span>{cell}'
            f'<span id="result_date">Chủ nhật ngày 01-03-2026</span>{cell}')
    pages = spark.createDataFrame([("a", page), ("b", "<html></html>"), ("c", "Service Unavailable")],
                                  "page_id string, html string")
    first = P.first_draws(draw_lists(pages)).collect()
    assert [(r.page_id, r.draw_date, r.special) for r in first] == [("a", dt.date(2026, 3, 2), "00")]
    assert extract_draws(pages).count() == 2
    assert misaligned(draw_lists(pages)).count() == 0


def test_backfill_and_first_draws_match_brute_force(spark, sf_dir, stored_pages):
    meta = {r[0]: r[1:] for r in duckdb.connect().execute(
        f"SELECT page_id, series, http_status FROM read_parquet('{sf_dir}/result_pages.parquet')").fetchall()}
    want_history, want_first = [], []
    for pid, html in stored_pages:
        draws, sizes = brute_force_draws(pid, html)
        if draws:
            want_first.append(tuple(v for i, v in enumerate(draws[0]) if i != 1))
        series, status = meta[pid]
        if status == 200 and min(sizes) == max(sizes):
            want_history += [(series, *d[2:], pid, d[1]) for d in draws if d[2] is not None]
    got_history = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r)
                          for r in P.backfill_pages_to_history(spark, sf_dir).collect()), key=repr)
    assert got_history == sorted(want_history, key=repr)
    got_first = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r)
                        for r in P.first_draw_per_page(spark, sf_dir).collect()), key=repr)
    assert got_first == sorted(want_first, key=repr)


def test_parity_labels_match_decimal_rounding(spark, sf_dir):
    from decimal import ROUND_HALF_EVEN, Decimal

    from drawstats.plans import analysis as A
    share = A.parity_share(spark, sf_dir).first()
    labels = A.parity_labels(spark, sf_dir).first()

    def label(x):
        return f"{Decimal(repr(x)).quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)}%"

    assert (labels.odd_label, labels.even_label) == (label(share.odd_pct), label(share.even_pct))


def test_reconcile_keeps_the_newest_message_version(spark, sf_dir):
    from drawstats.operators.messages import ingest_messages
    from drawstats.plans import analysis as A
    from drawstats.plans import messages as M
    from drawstats.sources.tables import read_messages
    new = ingest_messages(read_messages(spark, sf_dir), keep=("partition", "offset", "timestamp")).where(
        "series IS NOT NULL").collect()
    newest = {}
    for r in new:
        key = (r.series, r.draw_date)
        if key not in newest or (r.timestamp, r.partition, r.offset) > newest[key][0]:
            newest[key] = ((r.timestamp, r.partition, r.offset), r)
    old_keys = {(r.series, r.draw_date) for r in A.load_wire_history(spark, sf_dir).select(
        "series", "draw_date").distinct().collect()}
    out = {(r.series, r.draw_date): r for r in M.reconcile_history(spark, sf_dir).collect()}
    assert set(out) == old_keys | set(newest)
    for key, (_, r) in newest.items():
        assert out[key].source == "new" and out[key].special == r.special and out[key].prize3 == r.prize3
    assert all(out[k].source == "old" for k in old_keys - set(newest))


def test_missing_cell_shifts_values_and_flags_the_page(spark):
    # made-up page: three draws, the first lacks its rs_3_2 cell
    def block(day, k, skip=None):
        cells = "".join(f'<div id="rs_{t}_{s}">{k}{t}{s}</div>' for t, _, _, n in TIERS for s in range(n)
                        if (t, s) != skip)
        return f'<span id="result_date">Thứ hai ngày {day}</span>{cells}'
    html = block("03-03-2024", 1, skip=(3, 2)) + block("02-03-2024", 2) + block("01-03-2024", 3)
    pages = spark.createDataFrame([("p", html)], "page_id string, html string")
    draws = extract_draws(pages).orderBy("pos").collect()
    assert len(draws) == 2
    assert draws[0].prize3 == ["130", "131", "232", "133", "134", "135"]  # shifted from the second draw
    assert misaligned(draw_lists(pages)).collect()[0][1:] == (2, 3)


def test_publish_latency_matches_brute_force(spark, sf_dir, stored_pages):
    rows = duckdb.connect().execute(
        f"SELECT p.page_id, p.series, p.fetched_at, s.draw_time FROM read_parquet('{sf_dir}/result_pages.parquet') p "
        f"LEFT JOIN read_parquet('{sf_dir}/lottery_series.parquet') s ON s.series = p.series "
        f"WHERE p.request_count = 1 AND p.http_status = 200").fetchall()
    html = dict(stored_pages)
    best = {}
    for pid, series, fetched, draw_time in rows:
        draws, _ = brute_force_draws(pid, html[pid])
        if not draws:
            continue
        d = draws[0]
        numbers = [d[3]] + [n for tier in d[4:] for n in tier]
        if d[2] != fetched.date() or any(n is None for n in numbers):
            continue
        key = (series, d[2])
        if key not in best or fetched < best[key][0]:
            best[key] = (fetched, draw_time)
    want = []
    for (series, day), (fetched, draw_time) in best.items():
        h, m, s = map(int, draw_time.split(":"))
        cut = dt.datetime.combine(day, dt.time(h, m, s))
        want.append((series, day, fetched, round((fetched - cut).total_seconds() / 60, 6)))
    got = [(r.series, r.draw_date, r.first_complete, round(r.latency_minutes, 6))
           for r in P.daily_publish_latency(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_draw_time_drift_is_the_monthly_median(spark, sf_dir):
    import statistics
    latency = P.daily_publish_latency(spark, sf_dir).collect()
    groups = {}
    for r in latency:
        groups.setdefault((r.series, r.draw_date.replace(day=1)), []).append(r.latency_minutes)
    want = sorted((s, m, len(v), round(statistics.median(v), 6)) for (s, m), v in groups.items())
    got = sorted((r.series, r.month, r.days, round(r.median_latency_minutes, 6))
                 for r in P.draw_time_drift(spark, sf_dir).collect())
    assert got == want


def test_backfill_quarantines_whole_pages_and_can_be_repeated(spark):
    # made-up pages: one draw lacking a cell, one undated draw, one good draw, one failed fetch
    def page(day, skip=None):
        cells = "".join(f'<div id="rs_{t}_{s}">{t}{s}</div>' for t, _, _, n in TIERS for s in range(n) if (t, s) != skip)
        return f'<span id="result_date">Thứ hai ngày {day}</span>{cells}'
    pages = spark.createDataFrame(
        [("short", "hn", 200, page("01-03-2024", skip=(5, 2))), ("undated", "hn", 200, page("soon")),
         ("good", "hn", 200, page("02-03-2024")), ("failed", "hn", 503, "")],
        "page_id string, series string, http_status int, html string")
    root = run_folder(spark, "test_backfill")
    for _ in range(2):
        P.load_backfill_pages(pages, root, "march")
    read = lambda table: {r.page_id: r for r in spark.read.parquet(f"{root}/{table}").collect()}
    assert [r.page_id for r in spark.read.parquet(f"{root}/history").collect()] == ["good"]
    bad = read("quarantine")
    assert {k: r.reason for k, r in bad.items()} == {"short": "misaligned_page", "undated": "undated_draw"}
    assert sorted(map(len, bad["short"].lists)) == [0] + [1] * 27
    assert {k: r.draws for k, r in read("page_counts").items()} == {"short": 0, "undated": 1, "good": 1}


def test_backfill_without_any_good_page(spark):
    none = spark.createDataFrame([], "page_id string, series string, http_status int, html string")
    folder = run_folder(spark, "test_backfill")
    P.load_backfill_pages(none, folder, "all")
    assert spark.read.schema(P.BACKFILL_SCHEMA).parquet(f"{folder}/history").count() == 0


def test_element_texts_leave_in_parts(monkeypatch):
    monkeypatch.setattr(parsing, "PART_CHARS", 100)
    page = '<div id="a">1</div>' * 4
    parts = list(parsing.element_lists_udf([("div", "id", "a")]).func(iter([pa.array([page] * 5 + [None]), pa.array([], pa.string())])))
    assert [len(part) for part in parts] == [2, 2, 2]
    assert pa.concat_arrays(parts).to_pylist() == [[["1"] * 4]] * 5 + [[[]]]
