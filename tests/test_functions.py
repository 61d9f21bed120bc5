"""Column functions on edge inputs: file names, clock times, labels, floors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.functions import dates, pricing, text


def values(spark, column, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r.out for r in df.select(column(F.col("v")).alias("out")).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_file_moment_and_style(spark, ansi):
    names = [
        "sales_incremental_20261201_000459.parquet",
        "sales_incremental_20261130121144.parquet",
        "sales_incremental_20261131_000000.parquet",  # no such day
        "sales_incremental_20261201_246000.parquet",  # no such time
        "sales_incremental_2026120_000459.parquet",
        "other_20261201_000459.parquet",
        None,
    ]
    assert values(spark, dates.file_moment, names) == [
        dt.datetime(2026, 12, 1, 0, 4, 59),
        dt.datetime(2026, 11, 30, 12, 11, 44),
        None,
        None,
        None,
        None,
        None,
    ]
    assert values(spark, dates.file_style, names) == ["live", "manual", "live", "live", None, None, None]


def test_sale_hour_and_moments(spark, ansi):
    texts = [
        "2026-11-05 10:12:00",
        "2026-11-05T23:59:59",
        "2026-11-05 24:00:00",
        "2026-11-05 10:61:00",
        "2026-11-05",
        "2026-11-05 10:12",
        "2026-11-31 10:12:00",
        "05.11.2026 10:12",
    ]
    assert values(spark, dates.sale_hour, texts) == [10, 23, None, None, None, None, 10, None]
    assert values(spark, dates.sale_moment, texts) == [
        dt.datetime(2026, 11, 5, 10, 12),
        None,  # only the blank-separated form is a moment
        None,
        None,
        None,
        None,
        None,
        None,
    ]
    assert values(spark, dates.sale_hour_start, texts) == [
        dt.datetime(2026, 11, 5, 10),
        dt.datetime(2026, 11, 5, 23),
        None,
        None,
        dt.datetime(2026, 11, 5, 0),
        None,
        None,
        None,
    ]


def test_moments_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    got = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got.append(values(spark, dates.sale_moment, ["2026-03-08 02:30:00"]))
        got.append(values(spark, dates.sale_day, ["2026-03-08T02:30:00"]))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == got[2] == got[4] == [dt.datetime(2026, 3, 8, 2, 30)]
    assert got[1] == got[3] == got[5] == [dt.date(2026, 3, 8)]


def test_labels_and_floor(spark):
    assert values(spark, text.clean_label, ["  Home Office ", "CLOTHING", None]) == ["home office", "clothing", None]
    assert values(spark, text.clean_label_upper, [" uk ", None]) == ["UK", None]
    assert values(spark, lambda c: pricing.floor_at(c, 0), [-50, 0, 7, None], "bigint") == [0, 0, 7, None]


def test_week_start_is_monday(spark):
    days = [dt.date(2026, 11, 1), dt.date(2026, 11, 2), dt.date(2026, 11, 8)]
    assert values(spark, dates.week_start, days, "date") == [
        dt.date(2026, 10, 26),
        dt.date(2026, 11, 2),
        dt.date(2026, 11, 2),
    ]
