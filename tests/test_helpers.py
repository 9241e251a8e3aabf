"""Small operators checked on made-up rows built in the tests."""

import datetime as dt

from pyspark.sql import functions as F

from quotaflow.functions.fiscal import fiscal_month, fiscal_year, period_label, upload_minute
from quotaflow.operators import audits, master_data


def test_fiscal_calendar(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 31),), (dt.date(2026, 4, 1),), (dt.date(2027, 1, 15),)], "d date")
    got = [tuple(r) for r in df.select(fiscal_year("d"), fiscal_month("d")).collect()]
    assert got == [(2025, 12), (2026, 1), (2026, 10)]
    labels = spark.range(1).select(period_label(F.lit(2025), F.lit(1)), period_label(F.lit(2025), F.lit(10)),
                                   period_label(F.lit(2025), F.lit(1), "fiscal")).first()
    assert tuple(labels) == ("Apr-25", "Jan-26", "FY2025 Apr")


def test_upload_minute_is_utc_whatever_the_session_zone(spark):
    stamp = dt.datetime(2026, 5, 1, 10, 0, 59, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert spark.range(1).select(upload_minute(F.lit(stamp))).first()[0] == "2026-05-01 10:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_filter_period_skips_bad_rows(spark):
    df = spark.createDataFrame(
        [("2026", "1", "10.5"), ("2026", "1", ""), ("2026", "x", "1"), ("2026", "1", "abc"), ("2025", "1", "3")],
        "period_year string, period_month string, amount string")
    got = sorted(float(r.amount) for r in audits.filter_period(df, 2026, 1).collect())
    assert got == [0.0, 10.5]


def test_upsert_rows(spark):
    current = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 5, 1), ("b", 7, 2), ("c", 9, 1)], "k string, v int, ts int")
    out = master_data.upsert_rows(current, changes, ("k",), ["ts"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 7), ("c", 9)]
    again = master_data.upsert_rows(out, changes, ("k",), ["ts"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())
