"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt


from kontor.functions.numbers import is_plain_decimal, parse_double
from kontor.functions.text import blank_as_null_text, fetch_action
from kontor.functions.times import month_start, ms_to_ts, parse_text_time, ts_to_ms


def test_plain_decimal_accepts_only_plain_numbers(spark):
    values = ["1", "-1.5", "+0.00000000", ".5", "1.", "1e3", "2.5E-4", "", "NaN", "-", "1,5",
              " 1", "1 ", "inf", "0x10", "1e", None]
    expected = [True, True, True, True, True, True, True, False, False, False, False,
                False, False, False, False, False, False]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_plain_decimal("v")).collect()]
    assert got == expected
    parsed = [r[0] for r in df.select(parse_double("v")).collect()]
    assert parsed[:7] == [1.0, -1.5, 0.0, 0.5, 1.0, 1000.0, 0.00025]
    assert all(p is None for p in parsed[7:])


def test_blank_text_becomes_null_marker(spark):
    df = spark.createDataFrame([("",), (None,), ("x",), (" ",)], "v string")
    assert [r[0] for r in df.select(blank_as_null_text("v")).collect()] == ["NULL", None, "x", " "]


def test_fetch_action_ignores_case_and_spaces(spark):
    # Error texts below are made up for the test.
    rows = [(None,), ("APIError(code=-1121): Invalid symbol.",),
            ("  apierror(code=-1121): invalid symbol.  ",), ("APIError(code=-1003): Too many",),
            ("  APIERROR(CODE=-1003): x",), ("APIError(code=-2015): Invalid API-key",),
            ("Read timed out",), ("",)]
    df = spark.createDataFrame(rows, "error string")
    got = [r[0] for r in df.select(fetch_action("error")).collect()]
    assert got == ["ok", "skip", "skip", "retry", "retry", "abort", "abort", "abort"]


def test_epoch_conversions_do_not_depend_on_session_zone(spark):
    # the last value is 2024-03-10 02:30 UTC wall time, inside a daylight-saving gap elsewhere
    df = spark.createDataFrame([(1693928368516,), (0,), (-1,), (1710037800000,)], "ms long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(ms_to_ts("ms").alias("t"))
                           .select("t", ts_to_ms("t").alias("back")).collect())
        assert results[0] == results[1] == results[2]
        assert results[0][0]["t"] == dt.datetime(2023, 9, 5, 15, 39, 28, 516000)
        assert [r["back"] for r in results[0]] == [1693928368516, 0, -1, 1710037800000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_time_and_month(spark):
    df = spark.createDataFrame([("2024-02-18 20:09:28",), ("2024-02-18",), ("bad",)], "s string")
    got = df.select(parse_text_time("s").alias("t")).collect()
    assert got[0]["t"] == dt.datetime(2024, 2, 18, 20, 9, 28)
    assert got[1]["t"] is None and got[2]["t"] is None
    m = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59),)], "t timestamp_ntz")
    assert m.select(month_start("t")).first()[0] == dt.date(2024, 2, 1)


def test_text_time_and_hour_do_not_depend_on_session_zone(spark):
    from kontor.functions.times import hour_start
    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-11-03 01:59:59",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(df.select(parse_text_time("s").alias("t"))
                        .select("t", hour_start("t").alias("h")).collect())
        assert seen[0] == seen[1] == seen[2]
        assert seen[0][0]["t"] == dt.datetime(2024, 3, 10, 2, 30)
        assert seen[0][0]["h"] == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
