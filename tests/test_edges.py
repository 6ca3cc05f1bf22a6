"""Edge cases on small inputs built here: dirty history rows, ties, empty
input, day boundaries, JSON dirt, upserts and newest-first streams.

All rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from drawstats.functions.columns import last_draw_day, percent_label
from drawstats.functions.wire import decode_messages, encode_draws
from drawstats.operators.backfill import backfill_windows
from drawstats.operators.frequency import ending_frequency
from drawstats.operators.load import history_rejects, load_wire_history
from drawstats.operators.messages import ingest_messages, newest_version, rejected_records, decoded_records
from drawstats.operators.parity import parity_counts, parity_labels, parity_share
from drawstats.operators.ranking import latest_draws, least_frequent, most_frequent, recent_endings
from drawstats.schema import RAW_HISTORY_SCHEMA
from drawstats.streaming import jobs as J
from tests.conftest import rows_of

TIERS_TEXT = ("48213", "90417 03366", "11820 57034 null 66109 20475 83951", "0412 7785 3190 6628",
              "5501 0093 8476 2217 9340 1168", "072 915 448", "05 61 38 90")

DIRTY = [  # (ngay, dacbiet)
    ("01-03-2024", "00007"),    # leading zeros
    ("29-02-2024", "51207"),    # leap day
    ("2-3-2024", "88010"),      # unpadded date
    ("31-12-2023", "30009"),
    ("31-12-2023", "30009"),    # exact repeat
    ("28-02-2024", "null"),     # missing number
    ("31-02-2024", "64110"),    # impossible date
    ("27-02-2024", "70000"),    # ending 00 is even
    (None, "12345"),            # no date
    ("2024-03-05", "12345"),    # ISO date
    ("ngay", "dacbiet"),        # header line inside the data
    ("05-03-2024\n", "11111"),  # trailing newline
]


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [("mb", d, s, *TIERS_TEXT) for d, s in DIRTY]
    return spark.createDataFrame(rows, RAW_HISTORY_SCHEMA)


def test_dirty_history_loads_and_rejects(spark, dirty):
    loaded = load_wire_history(dirty)
    rejects = history_rejects(dirty)
    assert loaded.count() == 7 and rejects.count() == 5
    assert loaded.count() + rejects.count() == dirty.count()
    assert sorted(r.ngay or "" for r in rejects.collect()) == sorted(
        ["", "31-02-2024", "2024-03-05", "ngay", "05-03-2024\n"])
    row = loaded.where(F.col("draw_date") == dt.date(2024, 3, 1)).first()
    assert row.special == "00007"
    assert row.prize3 == ["11820", "57034", None, "66109", "20475", "83951"]
    assert row.prize7 == ["05", "61", "38", "90"]


def test_dirty_history_frequencies_and_parity(spark, dirty):
    draws = load_wire_history(dirty)
    assert rows_of(ending_frequency(draws, 2)) == [("00", 1), ("07", 2), ("09", 2), ("10", 1)]
    assert rows_of(ending_frequency(draws, 3)) == [("000", 1), ("007", 1), ("009", 2), ("010", 1), ("207", 1)]
    counts = parity_counts(ending_frequency(draws, 2)).first()
    assert (counts.total, counts.odd_count, counts.even_count) == (6, 4, 2)
    latest = latest_draws(draws, 4).orderBy("rank").collect()
    assert [(r.date, r.number) for r in latest] == [
        (dt.date(2024, 3, 2), "88010"), (dt.date(2024, 3, 1), "00007"), (dt.date(2024, 2, 29), "51207"),
        (dt.date(2024, 2, 28), None)]
    recent = recent_endings(latest_draws(draws, 6), 3).orderBy("rank").collect()
    assert [(r.date_text, r.ending) for r in recent][:4] == [
        ("02/03/2024", "010"), ("01/03/2024", "007"), ("29/02/2024", "207"), ("28/02/2024", None)]


def test_short_tables_give_fewer_rows_and_dense_fills_zeros(spark, dirty):
    draws = load_wire_history(dirty)
    assert most_frequent(ending_frequency(draws, 2), 6).count() == 4
    dense = ending_frequency(draws, 2, dense=True)
    assert dense.count() == 100 and dense.where("count = 0").count() == 96
    least = least_frequent(dense, 6).orderBy("rank").collect()
    # unseen endings tie at 0 and order by their value as text: '1' < '11' < '12'
    assert [r.number for r in least] == ["01", "11", "12", "13", "14", "15"]


def test_short_specials_keep_whole_text(spark):
    rows = [("mb", "01-01-2024", "7", *TIERS_TEXT)]
    draws = load_wire_history(spark.createDataFrame(rows, RAW_HISTORY_SCHEMA))
    assert rows_of(ending_frequency(draws, 2)) == [("7", 1)]
    assert ending_frequency(draws, 2, dense=True).where("count > 0").count() == 0


@pytest.fixture(scope="module")
def ties(spark):
    counts = {"500": 9, "009": 4, "010": 4, "080": 4, "100": 4, "777": 1}
    return spark.createDataFrame(list(counts.items()), "number string, count bigint")


@pytest.mark.parametrize("order,ties_kind,want", [
    ("most", "text", ["500", "009", "080", "100", "010", "777"]),
    ("most", "numeric", ["500", "100", "080", "010", "009", "777"]),
    ("least", "text", ["777", "010", "100", "080", "009", "500"]),
    ("least", "numeric", ["777", "009", "010", "080", "100", "500"]),
])
def test_tie_orders(ties, order, ties_kind, want):
    rank = most_frequent if order == "most" else least_frequent
    got = rank(ties, 6, ties_kind).orderBy("rank").collect()
    assert [r.number for r in got] == want
    assert [r.rank for r in got] == [1, 2, 3, 4, 5, 6]


def test_empty_history(spark):
    draws = load_wire_history(spark.createDataFrame([], RAW_HISTORY_SCHEMA))
    freq = ending_frequency(draws, 2)
    assert freq.count() == 0 and latest_draws(draws, 100).count() == 0
    share = parity_share(parity_counts(freq)).first()
    assert (share.total, share.odd_count, share.even_count, share.odd_pct, share.even_pct) == (0, 0, 0, None, None)
    labels = parity_labels(parity_share(parity_counts(freq))).first()
    assert (labels.odd_label, labels.even_label) == (None, None)


def test_percent_labels_round_half_even_on_shortest_text(spark):
    df = spark.createDataFrame([(2.675,), (3.125,), (49.75,), (100.0,), (0.005,)], "x double")
    assert [r[0] for r in df.select(percent_label("x")).collect()] == ["2.68%", "3.12%", "49.75%", "100.00%",
                                                                        "0.00%"]


def test_backfill_windows_are_not_clipped(spark):
    series = spark.createDataFrame([("mb", 7, 30, 300, dt.date(2022, 7, 24)), ("old", 7, 30, 300, None)],
                                   "series string, dow int, years int, page_days int, anchor_date date")
    windows = backfill_windows(series).orderBy("window").collect()
    assert len(windows) == 37 and all(w.series == "mb" for w in windows)
    assert (windows[0].start_date, windows[0].end_date) == (dt.date(2021, 9, 28), dt.date(2022, 7, 24))
    assert (windows[-1].start_date, windows[-1].end_date) == (dt.date(1992, 3, 4), dt.date(1992, 12, 28))


def test_cutoff_is_exact(spark):
    times = ["2024-03-01 18:59:59", "2024-03-01 18:59:59.999999", "2024-03-01 19:00:00", "2024-03-01 19:00:30"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp_ntz("t").alias("t"))
    got = [r[0] for r in df.select(last_draw_day("t", "19:00:00")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 1)]


def _messages(spark, values, keys=None, start=0):
    rows = [(0, start + i, (keys[i] if keys else "mb").encode() if (keys is None or keys[i]) else None,
             v.encode() if isinstance(v, str) else v, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=start + i))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary, timestamp timestamp")


def _wire(day, special="00007", **extra):
    record = {"ngay": day, "dacbiet": special, "giainhat": "48213", "giainhi": "90417 03366",
              "giaiba": "11820 57034 null 66109 20475 83951", "giaitu": "0412 7785 3190 6628",
              "giainam": "5501 0093 8476 2217 9340 1168", "giaisau": "072 915 448", "giaibay": "05 61 38 90"}
    record.update(extra)
    return json.dumps(record)


def test_decoding_dirty_messages(spark):
    values = ["{bad", "", "null", "[]", _wire("01-03-2024")[:40], "plain text",
              _wire("01-03-2024") + _wire("02-03-2024"), _wire("01-03-2024") + ", {}", _wire("01-03-2024") + " x",
              '{"ngay": "01-03-2024", "dacbiet": 4093, "series": "xx"}',
              '{"ngay": "01-03-2024", "dacbiet": null}', _wire("31-02-2024"), _wire("1-3-2024")]
    decoded = decode_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [r.corrupt for r in decoded] == [True] * 9 + [False] * 4
    assert all(r.ngay is None for r in decoded[:9])
    assert decoded[9].dacbiet == "4093" and decoded[9].giainhat is None
    assert decoded[10].dacbiet is None
    reasons = rejected_records(decoded_records(_messages(spark, values))).orderBy("offset").collect()
    assert [r.reason for r in reasons] == ["corrupt"] * 9 + ["bad_date"]
    loaded = ingest_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.draw_date, r.special) for r in loaded] == [
        (dt.date(2024, 3, 1), "4093"), (dt.date(2024, 3, 1), None), (dt.date(2024, 3, 1), "00007")]


def test_encoding_round_trip_keeps_zeros_and_nulls(spark):
    raw = spark.createDataFrame([("mb", "01-03-2024", "00007", *TIERS_TEXT),
                                 ("mb", "02-03-2024", "null", "48213", None, "", "0412 7785 3190 6628",
                                  "...", "072 915 448", "05 61 38 90")], RAW_HISTORY_SCHEMA)
    draws = load_wire_history(raw)
    records = encode_draws(draws)
    value = json.loads(records.where(F.col("value").cast("string").contains("02-03-2024")).first().value)
    assert value["dacbiet"] == "null" and value["giainhi"] is None and value["giaiba"] == "null"
    back = ingest_messages(records.withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())).drop("partition", "offset")
    assert rows_of(back) == rows_of(draws)


def test_newest_version_wins(spark):
    old = spark.createDataFrame([("mb", dt.date(2024, 3, 1), "11111", None, None, None, None, None, None, None),
                                 ("mb", dt.date(2024, 3, 2), "22222", None, None, None, None, None, None, None)],
                                "series string, draw_date date, special string, prize1 array<string>, "
                                "prize2 array<string>, prize3 array<string>, prize4 array<string>, "
                                "prize5 array<string>, prize6 array<string>, prize7 array<string>")
    new = ingest_messages(_messages(spark, [_wire("01-03-2024", "33333"), _wire("1-3-2024", "44444"),
                                            _wire("03-03-2024", "55555"), _wire("03-03-2024", "66666")],
                                    keys=["mb", "mb", "mb", None]),
                          keep=("partition", "offset", "timestamp"))
    out = {(r.draw_date, r.special, r.source) for r in newest_version(old, new).collect()}
    assert out == {(dt.date(2024, 3, 1), "44444", "new"), (dt.date(2024, 3, 2), "22222", "old"),
                   (dt.date(2024, 3, 3), "55555", "new")}


def test_newest_first_stream_with_replay_and_restart(spark):
    folder = tempfile.mkdtemp(prefix="drawstats-landing-")
    work = tempfile.mkdtemp(prefix="drawstats-stream-")
    batches = [["24-07-2022", "23-07-2022"], ["27-09-2021"], ["01-12-2020"], ["05-02-2020", "24-07-2022"]]
    offset = 0
    for i, days in enumerate(batches):
        df = _messages(spark, [_wire(d) for d in days] + (["{bad"] if i == 1 else []), start=offset)
        offset += df.count()
        df.toPandas().to_parquet(os.path.join(folder, f"part-{i}.parquet"), coerce_timestamps="us")
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    schema = spark.read.parquet(folder).schema
    once = {"availableNow": True}

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        J.start_ingest(stream, f"{work}/history", f"{work}/rejects", f"{work}/ck1", once).awaitTermination()
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        J.start_dedupe(J.stream_draws(stream), f"{work}/dedupe", f"{work}/ck2", once).awaitTermination()
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        J.start_running_latest(J.stream_draws(stream), f"{work}/latest", f"{work}/ck3", 3,
                               trigger=once).awaitTermination()

    run()
    run()  # restart with no new files: nothing is added
    assert spark.read.parquet(f"{work}/history").count() == 6
    assert spark.read.parquet(f"{work}/rejects").count() == 1
    assert spark.read.parquet(f"{work}/dedupe").count() == 5
    latest = J.read_running(spark, f"{work}/latest").orderBy("rank").collect()
    assert [r.date for r in latest] == [dt.date(2022, 7, 24), dt.date(2022, 7, 24), dt.date(2022, 7, 23)]


def test_cutoff_in_a_named_zone(spark):
    # 11:59:59 UTC is 18:59:59 in Ho Chi Minh City (UTC+7), 12:00:00 UTC is 19:00:00 there
    df = spark.createDataFrame([("2024-03-01 11:59:59",), ("2024-03-01 12:00:00",)], "t string").select(
        F.to_timestamp("t").alias("t"))
    got = [r[0] for r in df.select(last_draw_day("t", "19:00:00", tz="Asia/Ho_Chi_Minh")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 1)]


def test_combine_with_dedupe_prefers_new_rows(spark, dirty):
    from drawstats.operators.history import combine_draws, draws_on, preview
    history = load_wire_history(dirty)
    new = ingest_messages(_messages(spark, [_wire("01-03-2024", "99999")])).drop("partition", "offset")
    assert combine_draws(history, new).count() == history.count() + 1
    merged = combine_draws(history, new, dedupe=True)
    assert merged.count() == history.select("series", "draw_date").distinct().count()
    assert draws_on(merged, "2024-03-01").first().special == "99999"
    assert [r.draw_date for r in preview(history, 2, [F.col("draw_date").desc()]).collect()] == [
        dt.date(2024, 3, 2), dt.date(2024, 3, 1)]


def test_page_files_are_read_whole(spark):
    from drawstats.operators.pages import extract_draws
    from drawstats.sources.tables import read_page_files
    folder = tempfile.mkdtemp(prefix="drawstats-pages-")
    cells = "".join(f'<div id="rs_{t}_{s}">1{t}{s}</div>\n' for t, _, _, n in
                    __import__("drawstats.schema", fromlist=["TIERS"]).TIERS for s in range(n))
    with open(os.path.join(folder, "a.html"), "w") as f:
        f.write(f'<span id="result_date">Thứ sáu ngày 01-03-2024</span>\n{cells}')
    draws = extract_draws(read_page_files(spark, folder)).collect()
    assert len(draws) == 1 and draws[0].special == "100" and draws[0].draw_date == dt.date(2024, 3, 1)


def test_streams_over_no_input_give_empty_results(spark):
    from drawstats.plans import streams as S
    folder = tempfile.mkdtemp(prefix="drawstats-empty-")
    # made-up empty tables with the stored layouts
    _messages(spark, ["{}"]).limit(0).withColumn("topic", F.lit("t")).withColumn(
        "timestampType", F.lit(0)).write.parquet(os.path.join(folder, "draw_messages.parquet"))
    spark.createDataFrame([], RAW_HISTORY_SCHEMA).write.parquet(os.path.join(folder, "draw_history.parquet"))
    share = S.stream_parity(spark, folder).collect()
    assert [(r.total, r.odd_pct) for r in share] == [(0, None)]
    assert S.stream_frequency_2(spark, folder).count() == 0
    assert S.stream_latest_100(spark, folder).count() == 0
    assert S.refresh_results(spark, folder).count() == 0


def test_sorted_frequency_orders_by_ending(spark, dirty):
    from drawstats.operators.frequency import sorted_frequency
    ordered = sorted_frequency(ending_frequency(load_wire_history(dirty), 2)).collect()
    assert [r.number for r in ordered] == ["00", "07", "09", "10"]


def test_recent_endings_per_series(spark, dirty):
    history = load_wire_history(dirty).unionByName(load_wire_history(dirty).withColumn("series", F.lit("hn")))
    recent = recent_endings(latest_draws(history, 2, by=("series",)), 2, 2, by=("series",)).collect()
    assert sorted((r.series, r.rank, r.ending) for r in recent) == [
        ("hn", 1, "10"), ("hn", 2, "07"), ("mb", 1, "10"), ("mb", 2, "07")]


def test_backfill_defaults_fill_missing_settings(spark):
    series = spark.createDataFrame([("mb", dt.date(2022, 7, 24))], "series string, anchor_date date")
    windows = backfill_windows(series, years=1, page_days=100).orderBy("window").collect()
    assert len(windows) == 4 and (windows[-1].start_date, windows[-1].end_date) == (dt.date(2021, 6, 20), dt.date(2021, 9, 27))
    assert {w.dow for w in windows} == {7} and {w["count"] for w in windows} == {100}


def test_streaming_extraction_from_landed_page_files(spark):
    from drawstats.schema import TIERS
    from drawstats.sources.tables import read_page_files
    landing = tempfile.mkdtemp(prefix="drawstats-landing-")
    work = tempfile.mkdtemp(prefix="drawstats-pages-")

    def land(name, day, k):
        # a made-up saved page with one draw
        cells = "".join(f'<div id="rs_{t}_{s}">{k}{t}{s}</div>' for t, _, _, n in TIERS for s in range(n))
        with open(os.path.join(landing, name), "w") as f:
            f.write(f'<span id="result_date">Thứ hai ngày {day}</span>{cells}')

    def run():
        J.start_page_extraction(read_page_files(spark, landing, streaming=True), f"{work}/draws", f"{work}/ck",
                                trigger={"availableNow": True}).awaitTermination()

    land("a.html", "01-03-2024", 1)
    run()
    land("b.html", "02-03-2024", 2)
    run()
    run()  # nothing new: no page is extracted twice
    rows = spark.read.parquet(f"{work}/draws").collect()
    assert sorted((r.draw_date, r.special) for r in rows) == [(dt.date(2024, 3, 1), "100"), (dt.date(2024, 3, 2), "200")]


def test_store_finds_committed_versions(spark):
    from drawstats.streaming import store
    root = tempfile.mkdtemp(prefix="drawstats-store-")
    assert store.committed_version(spark, root) is None
    for v in (0, 1, 2, 5):
        store.publish(spark.createDataFrame([(v,)], "x int"), root, v)
    assert store.committed_version(spark, root) == 5
    assert store.committed_version(spark, root, before=3) == 2        # the direct lookup
    assert store.committed_version(spark, root, before=5) == 2        # a gap: all records are read
    assert store.read_current(spark, root).first().x == 5
    assert store.committed_version(spark, root, before=0) is None
