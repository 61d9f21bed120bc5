"""Hand-computed expectations for every threshold and NULL branch, with ANSI mode on and off."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfline.operators import cleaning, enrichment, reports, stock
from shelfline.sources.schemas import INVENTORY, PRODUCTS, SALES_HISTORY

NAN = float("nan")

PRODUCT_ROWS = [
    (1, "Widget", "Home", 100.0, 1),
    (2, "Gadget", "Toys", 50.0, 2),
    (3, "No price", "Home", None, 1),
    (4, "NaN price", "Home", NAN, 1),
]

INVENTORY_ROWS = [
    # (InventoryDate, ProductID, StockLevel, ReorderLevel) -> floored stock, risk
    ("2024-01-01", 1, 99, 100),
    ("2024-01-02", 1, 100, 100),
    ("2024-01-03", 1, 200, 100),
    ("2024-01-04", 1, 201, 100),
    ("2024-01-01", 2, -50, 60),
    ("2024-01-02", 2, None, 60),
    ("2024-01-03", 2, 0, None),
    ("2024-01-01", 3, 10, 60),
]
EXPECTED_RISK = {
    ("2024-01-01", 1): (99, "HIGH RISK"),
    ("2024-01-02", 1): (100, "HEALTHY"),
    ("2024-01-03", 1): (200, "HEALTHY"),
    ("2024-01-04", 1): (201, "HEALTHY"),
    ("2024-01-01", 2): (0, "OUT OF STOCK"),
    ("2024-01-02", 2): (None, "HEALTHY"),
    ("2024-01-03", 2): (0, "OUT OF STOCK"),
    ("2024-01-01", 3): (10, "HIGH RISK"),
}

# (SalesID, SalesDate, ProductID, Quantity, Discount) -> price, amount (None: dropped)
HISTORY = [
    (1, "2024-01-01 09:00:00", 1, 2, 0.10, 120.0, 216.0),  # just below the reorder level
    (2, "2024-01-01 10:00:00", 2, 1, 0.00, 60.0, 60.0),  # floored stock
    (3, "2024-01-02 09:00:00", 1, 3, 0.00, 100.0, 300.0),  # at the reorder level
    (4, "2024-01-02 10:00:00", 2, 4, 0.05, 50.0, 190.0),  # NULL stock
    (5, "2024-01-03 09:00:00", 1, 1, 0.20, 100.0, 80.0),  # at twice the reorder level
    (6, "2024-01-03 10:00:00", 2, 2, 0.00, 50.0, 100.0),  # NULL reorder level
    (7, "2024-01-04 09:00:00", 1, 5, 0.00, 90.0, 450.0),  # just overstocked
    (8, "2024-01-05 09:00:00", 1, 1, 0.00, 100.0, 100.0),  # no snapshot
    (9, "Invalid_Date_String", 1, 1, 0.00, None, None),  # sentinel
    (10, None, 1, 1, 0.00, None, None),  # NULL date
    (11, "2024-02-30 00:00:00", 1, 1, 0.00, None, None),  # impossible date
    (12, "2024-01-01 09:00:00", 3, 1, 0.00, None, None),  # NULL price
    (13, "2024-01-01 09:00:00", 4, 1, 0.00, None, None),  # NaN price
    (14, "2024-01-01 09:00:00", 99, 1, 0.00, None, None),  # unknown product
]
LATE_BATCH = [
    (15, "2024-01-01 23:00:00", 1, 1, 0.00, 120.0, 120.0),  # late sale
    (16, "2024-01-06 09:00:00", 2, 2, 0.10, 50.0, 90.0),  # new day
    (17, "2024-01-06 10:00:00", 1, 3, None, 100.0, None),  # NULL discount
]

DAILY_AFTER_HISTORY = {
    "2024-01-05": (100.0, 1, 100.0),
    "2024-01-04": (450.0, 5, 90.0),
    "2024-01-03": (180.0, 3, 75.0),
    "2024-01-02": (490.0, 7, 75.0),
    "2024-01-01": (276.0, 3, 90.0),
}
DAILY_AFTER_LATE_BATCH = dict(DAILY_AFTER_HISTORY)
DAILY_AFTER_LATE_BATCH.update({"2024-01-06": (90.0, 5, 75.0), "2024-01-01": (396.0, 4, 100.0)})


def sales_df(spark, rows):
    return spark.createDataFrame([(r[0], r[1], r[2], 7, r[3], r[4]) for r in rows], SALES_HISTORY)


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture
def products(spark):
    return spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)


@pytest.fixture
def inventory(spark):
    return spark.createDataFrame(INVENTORY_ROWS, INVENTORY)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_clean_products_keeps_priced_rows(spark, ansi, products):
    kept = sorted(r.ProductID for r in cleaning.clean_products(products).collect())
    assert kept == [1, 2]
    assert sorted(r.ProductID for r in cleaning.clean_products(cleaning.clean_products(products)).collect()) == kept


def test_inventory_risk(spark, ansi, inventory):
    rows = stock.inventory_risk(inventory).collect()
    assert len(rows) == len(INVENTORY_ROWS)
    for r in rows:
        assert (r.StockLevel, r.RiskStatus) == EXPECTED_RISK[(r.InventoryDate, r.ProductID)]


def test_enriched_prices_and_amounts(spark, ansi, products, inventory):
    enriched = enrichment.enrich_sales(sales_df(spark, HISTORY), products, inventory).collect()
    expected = {r[0]: (r[5], r[6]) for r in HISTORY if r[5] is not None}
    assert sorted(r.SalesID for r in enriched) == sorted(expected)
    for r in enriched:
        price, amount = expected[r.SalesID]
        assert _close(r.DynamicUnitPrice, price), r
        assert _close(r.TotalSaleAmount, amount), r


def test_daily_summary(spark, ansi, products, inventory):
    daily = reports.daily_summary(enrichment.enrich_sales(sales_df(spark, HISTORY), products, inventory)).collect()
    assert [str(r.SalesDateOnly) for r in daily] == sorted(DAILY_AFTER_HISTORY, reverse=True)
    for r in daily:
        revenue, units, avg_price = DAILY_AFTER_HISTORY[str(r.SalesDateOnly)]
        assert _close(r.DailyRevenue, revenue) and r.UnitsSold == units and _close(r.AverageSellingPrice, avg_price)


def test_late_batch_summary_from_partials(spark, ansi, products, inventory):
    history = sales_df(spark, HISTORY).withColumn("SourceFile", F.lit(None).cast("string"))
    late = sales_df(spark, LATE_BATCH).withColumn("SourceFile", F.lit("sales_incremental_20240106_120000.parquet"))
    enriched = enrichment.enrich_sales(history.unionByName(late), products, inventory)
    partials = reports.daily_partials(enriched)
    daily = reports.summary_from_partials(partials).collect()
    assert {str(r.SalesDateOnly) for r in daily} == set(DAILY_AFTER_LATE_BATCH)
    for r in daily:
        revenue, units, avg_price = DAILY_AFTER_LATE_BATCH[str(r.SalesDateOnly)]
        assert _close(r.DailyRevenue, revenue) and r.UnitsSold == units and _close(r.AverageSellingPrice, avg_price)


def test_repeated_snapshot_multiplies_sale(spark, products):
    inventory = spark.createDataFrame(
        [("2024-01-01", 1, 99, 100), ("2024-01-01", 1, 300, 100), ("2024-1-1", 1, 5, 100)], INVENTORY
    )
    sales = sales_df(spark, [(1, "2024-01-01 09:00:00", 1, 1, 0.0, None, None)])
    prices = sorted(r.DynamicUnitPrice for r in enrichment.enrich_sales(sales, products, inventory).collect())
    assert prices == [90.0, 120.0]  # the unpadded date never matches


def test_date_forms(spark, ansi):
    texts = {
        "2026-11-05": "2026-11-05",
        "2026-11-05 10:12:00": "2026-11-05",
        "2026-11-05T10:12:00": "2026-11-05",
        "2026-11-05 10:12:00 ": "2026-11-05",
        "2026-11-05 ": "2026-11-05",
        "2024-02-29 00:00:00": "2024-02-29",
        "2026-11-31 10:00:00": None,
        "2026-02-29": None,
        "2026/11/05 10:12:00": None,
        "05.11.2026 10:12": None,
        "2026-11-05junk": None,
        "2026-1-05 10:00:00": None,
        " 2026-11-05": None,
        "+026-11-05": None,
        "2026-11": None,
        "Invalid_Date_String": None,
    }
    df = spark.createDataFrame([(k,) for k in texts], "SalesDate string")
    from shelfline.functions.dates import sale_day

    got = {r.SalesDate: (str(r.d) if r.d else None) for r in df.select("SalesDate", sale_day("SalesDate").alias("d")).collect()}
    assert got == texts
