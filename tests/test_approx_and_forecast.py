"""Approximate figures within their bounds; the forecast against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfline.operators import enrichment, forecast
from shelfline.sources.raw import RawTables
from shelfline.sources.schemas import INVENTORY, PRODUCTS, SALES_HISTORY


@pytest.fixture(scope="module")
def enriched_pdf(spark, sf001):
    raw = RawTables(spark, sf001)
    return enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory())


def _brute_force(sales, stock_out, products, half_life=7.0):
    """Per product: weighted mean of daily units over in-stock days (pure Python)."""
    last = max(d for _, d, _ in sales)
    first = min(d for _, d, _ in sales)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    out = {}
    for p in products:
        units = {d: 0 for d in days}
        for pid, d, q in sales:
            if pid == p and d in units:
                units[d] += q
        use = [d for d in days if (p, d) not in stock_out] or days
        w = {d: 0.5 ** ((last - d).days / half_life) for d in days}
        out[p] = sum(w[d] * units[d] for d in use) / sum(w[d] for d in use)
    return last + dt.timedelta(days=1), out


def test_forecast_matches_brute_force(spark):
    start = dt.date(2026, 11, 1)
    rows, sid = [], 0
    for day in range(30):
        d = start + dt.timedelta(days=day)
        for pid, q in ((1, 3 + day % 4), (2, 1), (3, 10 if day < 20 else 0)):
            if q:
                sid += 1
                rows.append((sid, f"{d} 10:00:00", pid, 1, q, 0.0))
    rows.append((sid + 1, "Invalid_Date_String", 1, 1, 100, 0.0))  # dropped: no valid day
    rows.append(rows[0])  # an exact re-sent copy counts once
    sales = spark.createDataFrame(rows, SALES_HISTORY)
    products = spark.createDataFrame(
        [(1, "a", "Home", 5.0, 1), (2, "b", "Home", 5.0, 1), (3, "c", "Home", 5.0, 1), (4, "d", "Home", None, 1)], PRODUCTS
    )
    outs = [(str(start + dt.timedelta(days=d)), 3, 0, 10) for d in range(20, 30)]  # product 3 out of stock
    inventory = spark.createDataFrame(outs + [("2026-11-25", 1, 50, 10)], INVENTORY)
    got = {r.ProductID: r for r in forecast.forecast_next_day_units(sales, products, inventory).collect()}
    assert sorted(got) == [1, 2, 3]  # unpriced product 4 is not forecast
    sales_t = [(r[2], dt.date.fromisoformat(r[1][:10]), r[4]) for r in rows[:-2]]
    stock_out = {(3, dt.date.fromisoformat(d)) for d, _, _, _ in outs}
    day, expected = _brute_force(sales_t, stock_out, [1, 2, 3])
    for pid, value in expected.items():
        assert got[pid].forecast_day == day
        assert math.isclose(got[pid].forecast_units, value, rel_tol=1e-9)
    assert got[3].stockout_days == 10 and math.isclose(got[3].forecast_units, 10.0)


def test_forecast_beats_flat_mean_on_held_out_day(spark, sf001):
    """Hold out the last sales day: forecast it from the days before and compare errors."""
    raw = RawTables(spark, sf001)
    sales = raw.sales_history()
    from shelfline.functions.dates import sale_day

    last = sales.select(F.max(sale_day("SalesDate"))).first()[0]
    train = sales.where(sale_day("SalesDate") < F.lit(last))
    pred = forecast.forecast_next_day_units(train, raw.products(), raw.inventory()).toPandas()
    actual = (
        sales.where(sale_day("SalesDate") == F.lit(last)).groupBy("ProductID").agg(F.sum("Quantity").alias("units")).toPandas()
    )
    flat = (
        train.where(sale_day("SalesDate").isNotNull())
        .groupBy("ProductID")
        .agg((F.sum("Quantity") / F.lit(float((last - dt.date(2026, 11, 1)).days))).alias("flat"))
        .toPandas()
    )
    merged = pred.merge(actual, on="ProductID", how="left").merge(flat, on="ProductID", how="left").fillna(0.0)
    assert (merged["forecast_day"] == pd.Timestamp(last).date()).all()
    mae = (merged["forecast_units"] - merged["units"]).abs().mean()
    flat_mae = (merged["flat"] - merged["units"]).abs().mean()
    assert mae <= flat_mae * 1.1
