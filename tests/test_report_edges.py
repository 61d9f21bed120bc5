"""Report rules that the regular tables never exercise: calendar gaps, NULL revenue days, ties."""

from __future__ import annotations

import datetime as dt

from shelfline.operators import reports, stock

D = dt.date


def daily(spark, rows):
    return spark.createDataFrame(rows, "SalesDateOnly date, DailyRevenue double")


def test_rolling_window_counts_calendar_days_not_rows(spark):
    rows = [
        (D(2026, 11, 1), 10.0),
        (D(2026, 11, 2), None),  # a day whose every amount was NULL
        (D(2026, 11, 5), 5.0),
        (D(2026, 11, 9), 1.0),  # 11-03, 11-04 and 11-06..08 have no row
    ]
    got = {r.SalesDateOnly: (r.revenue_7d, r.days_in_window) for r in reports.rolling_revenue(daily(spark, rows)).collect()}
    assert got == {
        D(2026, 11, 1): (10.0, 1),
        D(2026, 11, 2): (10.0, 2),
        D(2026, 11, 5): (15.0, 3),
        D(2026, 11, 9): (6.0, 2),  # 11-03..11-09: only 11-05 and 11-09
    }


def test_day_over_day_needs_the_previous_calendar_day(spark):
    rows = [(D(2026, 11, 1), 10.0), (D(2026, 11, 2), 15.0), (D(2026, 11, 4), 3.0), (D(2026, 11, 5), 0.0), (D(2026, 11, 6), 4.0)]
    got = {r.SalesDateOnly: tuple(r)[1:] for r in reports.day_over_day_change(daily(spark, rows)).collect()}
    assert got[D(2026, 11, 1)] == (10.0, None, None, None)
    assert got[D(2026, 11, 2)] == (15.0, 10.0, 5.0, 0.5)
    assert got[D(2026, 11, 4)] == (3.0, None, None, None)  # 11-03 has no row
    assert got[D(2026, 11, 6)] == (4.0, 0.0, 4.0, None)  # previous revenue 0: no percentage


def test_top_products_break_ties_by_smaller_product_and_skip_null_revenue(spark):
    rows = [(D(2026, 11, 1), pid, 1, 5.0) for pid in (30, 10, 20)]  # equal revenue
    rows += [(D(2026, 11, 1), 40, 1, None)]  # NULL revenue: left out
    rows += [(D(2026, 11, 1), 50 + i, 1, 1.0) for i in range(12)]
    enriched = spark.createDataFrame(rows, "SalesDateOnly date, ProductID long, Quantity long, TotalSaleAmount double")
    got = [(r.position, r.ProductID) for r in reports.top_products_daily(enriched, 10).orderBy("position").collect()]
    assert got[:4] == [(1, 10), (2, 20), (3, 30), (4, 50)]
    assert len(got) == 10 and 40 not in [p for _, p in got]


def test_category_rollup_levels_add_up(spark):
    rows = [
        (D(2026, 11, 1), " Home ", 2, 10.0),
        (D(2026, 11, 1), "home", 1, None),
        (D(2026, 11, 1), None, 3, 6.0),
        (D(2026, 11, 2), "TOYS", 1, 4.0),
    ]
    enriched = spark.createDataFrame(rows, "SalesDateOnly date, Category string, Quantity long, TotalSaleAmount double")
    got = {(r.grouping_level, r.SalesDateOnly, r.category): tuple(r)[3:] for r in reports.category_day_rollup(enriched).collect()}
    assert got[("day_category", D(2026, 11, 1), "home")] == (2, 3, 10.0)
    assert got[("day_category", D(2026, 11, 1), None)] == (1, 3, 6.0)
    assert got[("day", D(2026, 11, 1), None)] == (3, 6, 16.0)
    assert got[("total", None, None)] == (4, 7, 20.0)
    assert len(got) == 6


def inventory(spark, rows):
    return spark.createDataFrame(rows, "InventoryDate string, ProductID long, StockLevel long, ReorderLevel long")


def test_latest_snapshot_tie_break_and_unpadded_dates(spark):
    rows = [
        ("2026-11-02", 1, 50, 60),
        ("2026-11-03", 1, None, 60),  # latest day: NULL stock ranks last
        ("2026-11-03", 1, 70, 60),
        ("2026-11-03", 1, 70, 80),  # same stock: the larger reorder level wins
        ("2026-11-3", 2, 0, 60),  # unpadded: ignored
        ("2026-11-01", 2, -5, 60),
        ("2026-11-02", 3, 5, None),
        ("2026-11-02", 3, 5, 40),
    ]
    got = {r.ProductID: tuple(r)[1:] for r in stock.latest_inventory_risk(inventory(spark, rows)).collect()}
    assert got == {
        1: ("2026-11-03", 70, 80, "HIGH RISK"),
        2: ("2026-11-01", 0, 60, "OUT OF STOCK"),
        3: ("2026-11-02", 5, 40, "HIGH RISK"),
    }


def test_out_of_stock_streaks_break_on_gaps_and_stock(spark):
    rows = [
        ("2026-11-01", 1, 0, 50),
        ("2026-11-02", 1, -3, 50),  # floored to 0: still out
        ("2026-11-03", 1, 4, 50),
        ("2026-11-04", 1, 0, 50),
        ("2026-11-06", 1, 0, 50),  # 11-05 has no snapshot: a new streak
        ("2026-11-07", 1, None, 50),
        ("2026-11-07", 1, 0, 50),  # NULLs ignored: the day is out
    ]
    got = sorted(tuple(r) for r in stock.out_of_stock_streaks(inventory(spark, rows)).collect())
    assert got == [
        (1, D(2026, 11, 1), D(2026, 11, 2), 2),
        (1, D(2026, 11, 4), D(2026, 11, 4), 1),
        (1, D(2026, 11, 6), D(2026, 11, 7), 2),
    ]


def test_sell_through_with_nothing_available(spark):
    snaps = inventory(spark, [("2026-11-01", 1, 0, 50), ("2026-11-02", 1, 3, 50), ("2026-11-03", 1, None, 50)])
    sales = spark.createDataFrame(
        [(1, D(2026, 11, 2), 1), (1, D(2026, 11, 2), None)], "ProductID long, SalesDateOnly date, Quantity long"
    )
    got = {r.InventoryDate: (r.units_sold, r.sell_through) for r in stock.sell_through_daily(snaps, sales).collect()}
    assert got == {D(2026, 11, 1): (0, None), D(2026, 11, 2): (1, 0.25)}


def test_landed_audit_and_lateness_edges(spark):
    from shelfline.operators import landed

    live = "sales_incremental_20261201_120000.parquet"
    manual = "sales_incremental_20261130235959.parquet"
    rows = [
        (1, "2026-12-01 11:00:00", 1, 1, 1, 0.0, live),
        (2, "2026-11-29 12:00:00", 1, 1, 1, 0.0, live),  # two days late
        (3, "2026-12-01 13:00:00", 1, 1, 1, 0.0, live),  # after the upload moment
        (4, "2026-12-01T10:00:00", 1, 1, 1, 0.0, live),  # not the strict layout: not counted
        (5, "2026-11-30 23:00:00", 1, 1, 1, 0.0, manual),
        (5, "2026-11-30 23:00:00", 1, 1, 1, 0.0, manual),  # the file delivered twice
        (6, "2026-11-30 10:00:00", 1, 1, 1, 0.0, "upload.parquet"),  # a name without a moment
    ]
    df = spark.createDataFrame(rows, "SalesID long, SalesDate string, ProductID long, CustomerID long, Quantity long, Discount double, SourceFile string")
    late = {r.SourceFile: tuple(r)[1:] for r in landed.landed_late_arrivals(df).collect()}
    assert late[live] == (dt.datetime(2026, 12, 1, 12), 3, 1, 2 * 86400)
    assert late[manual] == (dt.datetime(2026, 11, 30, 23, 59, 59), 1, 0, 3599)
    assert late["upload.parquet"] == (None, 1, 0, 0)
    audit = {r.SourceFile: r for r in landed.landed_file_audit(df).collect()}
    assert (audit[live].style, audit[live].lines, audit[live].deliveries) == ("live", 4, 1)
    assert (audit[manual].style, audit[manual].lines, audit[manual].deliveries) == ("manual", 1, 2)
    assert (audit[live].first_day, audit[live].last_day) == (D(2026, 11, 29), D(2026, 12, 1))
    assert audit["upload.parquet"].style is None


INVENTORY = "InventoryDate string, ProductID long, StockLevel long, ReorderLevel long"
SALES = "SalesID long, SalesDate string, ProductID long, CustomerID long, Quantity long, Discount double"


def test_restock_compares_with_the_last_known_stock(spark):
    from shelfline.operators.stock import restock_episodes

    days = [f"2026-01-0{d}" for d in range(1, 8)]
    levels = {
        1: [20, 5, None, 4, None, 30, 25],  # one shortage from day 2; the delivery on day 6 follows an unknown day
        2: [5, 4, 30, 30, 3, 2, 1],  # low from the start, so only the shortage from day 5 counts
        3: [None] * 7,
    }
    rows = [(day, product, level, 10) for product, stock in levels.items() for day, level in zip(days, stock)]
    found = restock_episodes(spark.createDataFrame(rows, INVENTORY)).orderBy("ProductID").collect()
    assert [(r.ProductID, str(r.below_since), r.lead_days) for r in found] == [(1, "2026-01-02", 4), (2, "2026-01-05", None)]


def test_reconciliation_shows_a_loss_and_an_unbooked_delivery(spark):
    from shelfline.operators.cleaning import parse_sales_dates
    from shelfline.operators.stock import stock_sales_reconciliation
    from shelfline.sources.schemas import STOCK_COUNTS

    # two depots; the second count of day 3 is unknown, so its delivery of 20 counts for day 4
    counts = [("2026-01-01", 1, 1, 10, 0), ("2026-01-01", 2, 1, 5, 0), ("2026-01-02", 1, 1, 8, 0), ("2026-01-02", 2, 1, 4, 1)]
    counts += [("2026-01-03", 1, 1, 8, 0), ("2026-01-03", 2, 1, None, 20), ("2026-01-04", 1, 1, 7, 0), ("2026-01-04", 2, 1, 30, 0)]
    sales = spark.createDataFrame([(1, "2026-01-02", 1, 7, 2, 0.0)] * 2 + [(2, "2026-01-04", 1, 7, 3, 0.0)], SALES)
    found = stock_sales_reconciliation(spark.createDataFrame(counts + counts[:3], STOCK_COUNTS), parse_sales_dates(sales)).collect()
    assert sorted((r.CountedOn.day, r.prev_stock, r.units_received, r.units_sold, r.unexplained_change) for r in found) == [
        (2, 15, 1, 2, 2),
        (4, 12, 20, 3, -8),
    ]


def test_price_tiers_count_days_without_sales_and_each_sale_once(spark):
    from shelfline.operators.reports import price_tier_product_response

    products = spark.createDataFrame([(1, "p", "c", 2.0, 1)], "ProductID long, ProductName string, Category string, BasePrice double, SupplierID long")
    stock = [("2026-01-01", 1, 50, 10), ("2026-01-02", 1, 50, 10), ("2026-01-02", 1, 50, 10), ("2026-01-03", 1, 5, 10), ("2026-01-09", 1, 5, 10)]
    sales = spark.createDataFrame([(1, "2026-01-01", 1, 7, 9, 0.0)] * 2 + [(2, "2026-01-02", 1, 7, 1, 0.0), (3, "2026-01-03", 2, 7, 1, 0.0)], SALES)
    found = price_tier_product_response(sales, products, spark.createDataFrame(stock, INVENTORY)).collect()
    assert {(r.price_tier, r.days, r.sale_rows, r.units, r.units_per_day) for r in found} == {("markdown", 2, 2, 10, 5.0), ("markup", 1, 0, 0, 0.0)}
