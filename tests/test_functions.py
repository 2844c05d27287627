"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from indexlens.functions import (
    has_visible_char,
    local_date,
    nan_to_null,
    parse_change_date,
    parse_iso_date,
    provider_symbol,
    round_half_up,
)


def test_local_date_uses_the_exchange_zone_not_the_session_zone(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2020, 12, 23, 5, 0, tzinfo=utc), "America/New_York"),
            (dt.datetime(2020, 7, 6, 4, 0, tzinfo=utc), "America/New_York"),
            (dt.datetime(2020, 7, 6, 3, 59, tzinfo=utc), "America/New_York"),
            (dt.datetime(2020, 7, 6, 23, 30, tzinfo=utc), "Asia/Tokyo"),
            (dt.datetime(1960, 1, 1, 3, 0, tzinfo=utc), "America/New_York")]
    df = spark.createDataFrame(rows, "ts timestamp, tz string")
    expected = [dt.date(2020, 12, 23), dt.date(2020, 7, 6), dt.date(2020, 7, 5),
                dt.date(2020, 7, 7), dt.date(1959, 12, 31)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in df.select(local_date("ts", F.col("tz")).alias("d")).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_change_dates_parse_only_the_exact_long_form(spark):
    texts = ["March 4, 1957", "March 04, 1957", "Mar 4, 1957", " March 4, 1957",
             "March 4, 1957[12]", "circa 1990", "February 30, 2001", "march 4, 1957", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_change_date("t").alias("d")).collect()]
    assert got == [dt.date(1957, 3, 4), dt.date(1957, 3, 4)] + [None] * 7


def test_strict_change_dates_fail_the_job(spark):
    df = spark.createDataFrame([("March 4, 1957",), ("Mar 4, 1957",)], "t string")
    try:
        df.select(parse_change_date("t", strict=True)).collect()
    except Exception as exc:
        assert "unparseable change date" in str(exc)
    else:
        raise AssertionError("strict parse accepted an abbreviated month")


def test_iso_dates_need_the_whole_text(spark):
    texts = ["2001-05-31", "2001", "2001-05-31 (1957-03-04)", "2001-5-31", "2001-02-30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2001, 5, 31), None, None, None, None, None]


def test_visible_char_treats_unicode_spaces_as_blank(spark):
    texts = ["A", " ", " ", "", "  \t", " B ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(has_visible_char("t").alias("v")).collect()]
    assert got == [True, False, False, False, False, True, None]


def test_nan_symbol_and_rounding(spark):
    df = spark.createDataFrame([(float("nan"), "ABC.B", 0.145), (1.5, "A.B.C", -0.145),
                                (None, None, 2.675)], "x double, s string, r double")
    rows = df.select(nan_to_null("x").alias("x"), provider_symbol("s").alias("s"),
                     round_half_up("r", 2).alias("r")).collect()
    assert [r.x for r in rows] == [None, 1.5, None]
    assert [r.s for r in rows] == ["ABC-B", "A-B-C", None]
    assert [r.r for r in rows] == [0.15, -0.15, 2.68]
