"""Stock files and product catalogues that arrive after the build, on made-up sales with hand-computed prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfline.operators.catalogue import product_versions
from shelfline.plans import  layers
from shelfline.sources.raw import RawTables
from shelfline.sources.schemas import RAW_TABLES
from shelfline.sources.tables import Lakehouse

PRODUCTS = [(1, "a", "Toys", 10.0, 1), (2, "b", "Toys", 20.0, 1), (3, "c", "Toys", None, 1)]
SALES = [(k, f"2026-11-{day:02d} 09:00:00", product, 1, 1, 0.0) for k, (day, product) in enumerate([(1, 1), (2, 1), (2, 2), (3, 1), (3, 3)])]


@pytest.fixture
def lake(spark, tmp_path):
    tables = {
        "sales_history": SALES,
        "products": PRODUCTS,
        "inventory": [("2026-11-01", 1, 5, 10), ("2026-11-02", 2, 50, 10)],
        "customers": [(1, "x", "Consumer")],
        "suppliers": [(1, "s", "UK")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    lake = Lakehouse.fresh(spark, prefix="test")
    layers.build_all(RawTables(spark, str(tmp_path)), lake)
    return lake


def prices(lake) -> dict:
    return {(r.SalesID, r.SourceFile): r.DynamicUnitPrice for r in lake.read(layers.ENRICHED).collect()}


def test_versions_do_not_depend_on_the_order_of_delivery(spark):
    days = [None, dt.date(2026, 1, 5), dt.date(2026, 2, 5), dt.date(2026, 3, 5)]
    nan = float("nan")
    rows = [(1, 5.0, d) for d in days] + [(2, nan, days[0]), (2, nan, days[1]), (2, 7.0, days[2]), (2, nan, days[3]), (3, None, days[1]), (3, None, days[3])]
    rows += [(4, 1.0, days[2])] * 2
    found = product_versions(spark.createDataFrame(rows, "ProductID long, BasePrice double, ValidFrom date").orderBy(F.rand(1)))
    assert sorted((r[0], str(r[1]), str(r[2]), str(r[3])) for r in found.collect()) == [
        (1, "5.0", "None", "None"),
        (2, "7.0", "2026-02-05", "2026-03-05"),
        (2, "nan", "2026-03-05", "None"),
        (2, "nan", "None", "2026-02-05"),
        (3, "None", "2026-01-05", "2026-02-05"),
        (3, "None", "2026-03-05", "None"),
        (4, "1.0", "2026-02-05", "2026-03-05"),
        (4, "1.0", "2026-02-05", "2026-03-05"),
    ]
