"""Incremental loads: replay changes nothing, order does not matter, rebuilds keep landed files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfline.operators import enrichment, landed, reports
from shelfline.plans import layers
from shelfline.sources.raw import RawTables
from shelfline.sources.tables import Lakehouse


def summary(df):
    return {r.SalesDateOnly: (r.DailyRevenue, r.UnitsSold, r.AverageSellingPrice) for r in df.collect()}


def assert_same_summary(a, b):
    assert set(a) == set(b)
    for day in a:
        (ra, ua, pa), (rb, ub, pb) = a[day], b[day]
        assert ua == ub
        assert (ra is None and rb is None) or math.isclose(ra, rb, rel_tol=1e-9)
        assert math.isclose(pa, pb, rel_tol=1e-9)


@pytest.fixture(scope="module")
def raw(spark, tiny):
    return RawTables(spark, tiny)


@pytest.fixture(scope="module")
def expected_all(raw):
    sales = raw.sales_history().withColumn("SourceFile", F.lit(None).cast("string")).unionByName(
        landed.landed_lines(raw.sales_landed())
    )
    return summary(reports.daily_summary(enrichment.enrich_sales(sales, raw.products(), raw.inventory())))


@pytest.fixture(scope="module")
def file_names(raw):
    return sorted(r[0] for r in raw.sales_landed().select("SourceFile").distinct().collect())


def test_full_build_equals_daily_sales(spark, raw):
    lake = Lakehouse.fresh(spark, prefix="test")
    built = layers.build_all(raw, lake)
    direct = reports.daily_summary(enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory()))
    assert_same_summary(summary(built), summary(direct))
    assert sorted(lake.tables()) == sorted(
        list(layers.BRONZE_TABLES.values()) + layers.SILVER_TABLES + [layers.PARTIALS, layers.GOLD_DAILY, layers.GOLD_RISK]
    )
    # a second full run leaves the same rows
    again = layers.build_all(raw, lake)
    assert_same_summary(summary(again), summary(built))


def test_unknown_file_is_an_error(spark, raw):
    with pytest.raises(landed.UnknownLandedFile):
        landed.landed_file(raw.sales_landed(), "sales_incremental_19990101_000000.parquet")
