"""Column rules on small literal rows, with ANSI mode on and off."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.functions import (
    blank_sentinel_date,
    cancelled_flag,
    channel_group,
    code_flag,
    collapse_whitespace,
    flag_text,
    full_name,
    local_time_text,
    no_show_flag,
    normalize_name,
    price_text,
    timestamp_text,
    walk_in_flag,
)


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_name(session):
    names = ["Mr. Bo", "Mr Bo", "Bo!", "a - b", "  Bo  ", "Zoë", "!!!", "é", "", "   ", None, "a !  b", "mr. BO"]
    assert column(session, names, "string", normalize_name) == [
        "MRBO", "MR BO", "BO!", "A B", "BO", "ZOË", "BLANK", "BLANK", "BLANK", "BLANK", "BLANK", "A  B", "MRBO",
    ]


def test_collapse_whitespace(session):
    values = ["a\t\nb", "Labrador  Retriever", "  Medical  Hold  ", "x\x0by\x0cz\r", None]
    out = column(session, values, "string", collapse_whitespace)
    assert out == ["a b", "Labrador Retriever", " Medical Hold ", "x y z ", ""]
    assert column(session, out, "string", collapse_whitespace) == out


def test_flag_text(session):
    df = session.createDataFrame(
        [(True, True), (False, None), (True, None), (None, None), (None, False)], "a boolean, b boolean"
    )
    assert [r[0] for r in df.select(flag_text("a", "b")).collect()] == ["true", "false", "", "", "false"]


def test_sentinel_birth_dates(session):
    values = [utc(2015, 3, 2), utc(2015, 3, 2, 0, 0, 0, 500000), utc(1, 1, 1), None]
    assert column(session, values, "timestamp", blank_sentinel_date) == [
        "2015-03-02 00:00:00", "2015-03-02 00:00:00.5", "", "",
    ]


def test_timestamp_text_drops_fraction_and_keeps_null(session):
    values = [utc(2020, 2, 3, 4, 5, 6, 999000), None]
    assert column(session, values, "timestamp", timestamp_text) == ["2020-02-03 04:05:06", None]


def test_local_time_text(session):
    values = [utc(2024, 7, 1, 3, 0), utc(2024, 1, 15, 12, 30, 59, 900000), None]
    assert column(session, values, "timestamp", local_time_text) == ["2024-06-30 20:00:00", "2024-01-15 05:30:59", ""]


def test_channel_group(session):
    values = ["store", "In-Store", "Online Mobile", "ONLINE", "src", "Phone", None, " Online"]
    assert column(session, values, "string", channel_group) == [
        "IN-STORE", "IN-STORE", "DIGITAL", "DIGITAL", "SRC", "OTHER", "OTHER", "OTHER",
    ]


def test_code_flag(session):
    assert column(session, [812, 813, 811, 810, None], "int", code_flag) == ["1", "1", "0", "", ""]


def test_status_flags(session):
    df = session.createDataFrame(
        [("Canceled", None), ("Completed", "No-Show"), ("Cancelled", None), (None, None), ("No Show", None),
         ("CANCELED", "no-show "), ("Completed", "no-show ")],
        "status string, reason string",
    )
    rows = df.select(cancelled_flag("status"), no_show_flag("status", "reason")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (0, 1), (0, 0), (0, 0), (0, 0), (1, 1), (0, 0)]


def test_walk_in_flag(session):
    start = utc(2020, 1, 1, 10, 0, 0)
    df = session.createDataFrame(
        [(start, utc(2020, 1, 1, 9, 55, 1)), (start, utc(2020, 1, 1, 9, 55, 0)), (start, utc(2020, 1, 1, 10, 1, 0)),
         (start, None), (utc(2020, 1, 1, 10, 0, 0, 900000), utc(2020, 1, 1, 9, 55, 0, 100000))],
        "s timestamp, c timestamp",
    )
    assert [r[0] for r in df.select(walk_in_flag("s", "c")).collect()] == [1, 0, 1, 0, 0]


def test_price_text(session):
    df = session.createDataFrame(
        [(Decimal("1234.50"), None, None), (None, 3, Decimal("2.50")), (None, None, None),
         (Decimal("-1234.50"), 1, Decimal("1.00")), (Decimal("1234567.89"), None, None)],
        "t decimal(18,2), q int, u decimal(18,2)",
    )
    assert [r[0] for r in df.select(price_text("t", "q", "u")).collect()] == [
        "1,234.50", "7.50", None, "-1,234.50", "1,234,567.89",
    ]
    half = session.createDataFrame([(Decimal("1234.565"),), (Decimal("0.125"),)], "t decimal(18,3)")
    assert [r[0] for r in half.select(F.format_number("t", 2)).collect()] == ["1,234.56", "0.12"]


def test_full_name(session):
    df = session.createDataFrame([("Avery", "Lee"), ("Avery", None), (None, "Lee")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Avery Lee", None, None]
