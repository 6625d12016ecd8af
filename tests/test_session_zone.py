"""Day-based jobs use UTC calendar days whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from shelfline.functions.columns import utc_date


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 23, 30),)], "ts timestamp")
    before = df.select(utc_date("ts").alias("d")).collect()[0].d
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(utc_date("ts").alias("d")).collect()[0].d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.date(2026, 1, 5)
