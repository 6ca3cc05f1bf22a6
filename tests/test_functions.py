"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt

from drawstats.functions import (
    date_token,
    days_before,
    ending,
    format_date,
    number_value,
    pad_number,
    parse_wire_date,
    slot_id,
    tie_key,
    utc_day_number,
)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr).first()[0]


def test_date_forms(spark):
    day = dt.date(2024, 3, 5)
    assert one(spark, format_date("v", "wire"), day, "date") == "05-03-2024"
    assert one(spark, format_date("v", "iso"), day, "date") == "2024-03-05"
    assert one(spark, format_date("v", "display"), day, "date") == "05/03/2024"
    assert one(spark, parse_wire_date("v"), "5-3-2024", "string") == day
    assert one(spark, parse_wire_date("v"), "29-02-2023", "string") is None
    assert one(spark, days_before("v", 365), day, "date") == dt.date(2023, 3, 6)


def test_heading_token_and_slot_ids(spark):
    assert one(spark, date_token("v"), "Thứ ba ngày 5-3-2024", "string") == "5-3-2024"
    assert one(spark, date_token("v"), "5-3-2024", "string") == "5-3-2024"
    assert one(spark, date_token("v"), "ngày ", "string") == ""
    assert slot_id(3, 5) == "rs_3_5"


def test_endings_padding_and_tie_keys(spark):
    assert one(spark, ending("v", 3), "04093", "string") == "093"
    assert one(spark, ending("v", 3), "93", "string") == "93"
    assert one(spark, pad_number("v", 3), "93", "string") == "093"
    assert one(spark, pad_number("v", 2), "1234", "string") == "1234"
    assert one(spark, tie_key("v"), "007", "string") == "7"
    assert one(spark, tie_key("v", "numeric"), "007", "string") == 7
    assert one(spark, number_value("v"), "x", "string") is None


def test_utc_day_number_ignores_the_session_zone(spark):
    ts = dt.datetime(2026, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "v timestamp")
    days = df.select(utc_day_number("v")).first()[0]
    assert days == (dt.date(2026, 1, 2) - dt.date(1970, 1, 1)).days
