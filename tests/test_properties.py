"""Laws that hold for any history: generated wire rows, checked on Spark.

The rows are generated for the tests (random days, numbers and junk)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drawstats.functions.columns import pack_tier, unpack_tier
from drawstats.operators.frequency import ending_frequency
from drawstats.operators.load import history_rejects, load_wire_history
from drawstats.operators.parity import parity_counts, parity_share
from drawstats.operators.ranking import latest_draws, most_frequent
from drawstats.plans.analysis import frequency_2_from_3
from drawstats.schema import RAW_HISTORY_SCHEMA
from tests.conftest import rows_of

numbers = st.one_of(st.text("0123456789", min_size=1, max_size=6), st.sampled_from(["null", "", " 12", "..."]),
                    st.text("0123456789١٢", min_size=1, max_size=3))
days = st.one_of(st.dates(dt.date(1995, 1, 1), dt.date(2026, 12, 31)).map(lambda d: f"{d.day}-{d.month}-{d.year}"),
                 st.sampled_from(["31-02-2024", "2024-03-01", "ngay", None]))
tiers = st.lists(numbers, min_size=1, max_size=6).map(" ".join)
rows = st.lists(st.tuples(st.sampled_from(["hn", "mb", "xx"]), days, st.one_of(numbers, st.none()),
                          *[tiers] * 7), min_size=0, max_size=40)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(rows)
def test_frequency_laws(spark, data):
    raw = spark.createDataFrame(data, RAW_HISTORY_SCHEMA)
    draws = load_wire_history(raw)
    assert draws.count() + history_rejects(raw).count() == len(data)
    freq2, freq3 = ending_frequency(draws, 2), ending_frequency(draws, 3)
    non_null = draws.where(F.col("special").isNotNull()).count()
    assert (freq2.agg(F.sum("count")).first()[0] or 0) == non_null
    assert rows_of(frequency_2_from_3(freq3)) == rows_of(freq2)
    by_two = parity_share(parity_counts(freq2)).first()
    by_three = parity_share(parity_counts(freq3.withColumn("number", F.right("number", F.lit(2))))).first()
    assert (by_two.odd_count, by_two.even_count) == (by_three.odd_count, by_three.even_count)


@FAST
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    raw = spark.createDataFrame(data, RAW_HISTORY_SCHEMA)
    one, many = load_wire_history(raw.coalesce(1)), load_wire_history(raw.repartition(7))
    assert rows_of(ending_frequency(one, 3)) == rows_of(ending_frequency(many, 3))
    assert rows_of(latest_draws(one, 5)) == rows_of(latest_draws(many, 5))
    top_one = most_frequent(ending_frequency(one, 2, by=("series",)), 3, by=("series",))
    top_many = most_frequent(ending_frequency(many, 2, by=("series",)), 3, by=("series",))
    assert rows_of(top_one.select("series", "rank", "count")) == rows_of(top_many.select("series", "rank", "count"))


@FAST
@given(st.lists(st.lists(st.one_of(st.text("0123456789", min_size=1, max_size=5), st.none()), min_size=1,
                         max_size=6), min_size=1, max_size=10))
def test_tiers_round_trip_through_wire_text(spark, tiers_data):
    df = spark.createDataFrame([(t,) for t in tiers_data], "t array<string>")
    back = df.select(unpack_tier(pack_tier("t")).alias("t")).collect()
    assert [r.t for r in back] == tiers_data


def test_only_ascii_digits_are_numbers(spark):
    from drawstats.functions.columns import clean_number
    samples = ["00007", "½", "١٢٣", " 12", "12 ", "12\n", "", "null", "...", "1.5", "-3", "007"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(clean_number("s")).collect()]
    assert got == ["00007"] + [None] * 10 + ["007"]


draws_strategy = st.lists(st.tuples(
    st.dates(dt.date(1995, 1, 1), dt.date(2026, 12, 31)),
    st.lists(st.text("0123456789", min_size=1, max_size=5), min_size=27, max_size=27)), min_size=0, max_size=6)


def render_page(draws, decoys: bool) -> str:
    """A made-up result page: one table per draw, cells in tier order, with decoys when asked."""
    from drawstats.schema import slot_ids
    parts = ["<!DOCTYPE html><html><body>"]
    if decoys:
        parts.append('<!-- <span id="result_date">Thứ hai ngày 01-01-2000</span><div id="rs_0_0">1</div> -->')
        parts.append("<script>var t = '<div id=\"rs_1_0\">2</div>';</script>")
    for day, numbers in draws:
        parts.append(f'<table><tr><td><span id="result_date">Thứ hai ngày {day.day}-{day.month}-{day.year}</span>'
                     "</td></tr>")
        for (tier, slot), number in zip(slot_ids(), numbers):
            cell = f"<b>{number[:1]}</b>{number[1:]}" if decoys and slot == 0 else number
            parts.append(f'<tr><td id="rs_{tier}_{slot}">x</td><td><div id="rs_{tier}_{slot}" class="n">'
                         f"{cell}</div></td></tr>")
        parts.append("</table>")
    parts.append("</body></html>")
    return "".join(parts)


@FAST
@given(draws_strategy, st.booleans())
def test_draws_round_trip_through_html(spark, draws, decoys):
    from drawstats.operators.pages import extract_draws
    pages = spark.createDataFrame([("p", render_page(draws, decoys))], "page_id string, html string")
    got = extract_draws(pages).orderBy("pos").collect()
    assert len(got) == len(draws)
    for row, (day, numbers) in zip(got, draws):
        flat = [row.special] + [n for c in ("prize1", "prize2", "prize3", "prize4", "prize5", "prize6", "prize7")
                                for n in row[c]]
        assert row.draw_date == day and flat == numbers
