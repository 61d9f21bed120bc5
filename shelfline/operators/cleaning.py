"""Cleaning rules for raw sales, products and stock snapshots.

Each function is a narrow ``DataFrame -> DataFrame`` transform (filter or
projection, no shuffle) and is idempotent: applying it to its own output
returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.functions.dates import SENTINEL_DATE, padded_day, sale_day
from shelfline.functions.pricing import floor_at, is_usable_price


def clean_products(products: DataFrame) -> DataFrame:
    """Catalogue rows whose ``BasePrice`` is neither NULL nor NaN; nothing else changes.

    Zero and negative prices, NULL categories and suppliers and odd names stay.
    """
    return products.where(is_usable_price("BasePrice"))


def clean_inventory(inventory: DataFrame) -> DataFrame:
    """Snapshots with negative ``StockLevel`` floored at 0; NULL stays NULL; every row kept."""
    return inventory.withColumn("StockLevel", floor_at("StockLevel", 0))


def drop_sentinel_dates(sales: DataFrame) -> DataFrame:
    """Sales whose ``SalesDate`` is neither NULL nor exactly the corrupt-date marker."""
    d = F.col("SalesDate")
    return sales.where(d.isNotNull() & (d != F.lit(SENTINEL_DATE)))


def parse_sales_dates(sales: DataFrame) -> DataFrame:
    """Sales with a valid calendar day, plus that day as ``SalesDateOnly``.

    The raw ``SalesDate`` text is kept. NULL, the marker, impossible days and
    other layouts have no valid day and are dropped (see ``sale_day``).
    """
    return sales.withColumn("SalesDateOnly", sale_day("SalesDate")).where(F.col("SalesDateOnly").isNotNull())


def dated_snapshots(inventory: DataFrame) -> DataFrame:
    """Cleaned snapshots whose ``InventoryDate`` is a zero-padded real date, with it as ``SnapshotDay``."""
    return (
        clean_inventory(inventory)
        .withColumn("SnapshotDay", padded_day("InventoryDate"))
        .where(F.col("SnapshotDay").isNotNull())
    )


def product_day_stock(inventory: DataFrame) -> DataFrame:
    """One row per product and dated snapshot day: the smallest floored stock that day.

    NULL stock values are ignored; NULL when all of the day's values are NULL.
    Columns: ProductID, SnapshotDay, StockLevel.
    """
    return (
        dated_snapshots(inventory)
        .groupBy("ProductID", "SnapshotDay")
        .agg(F.min("StockLevel").alias("StockLevel"))
    )
