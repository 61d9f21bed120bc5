"""What each product should sell at now."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.functions.pricing import dynamic_unit_price
from shelfline.operators.cleaning import clean_products, parse_sales_dates
from shelfline.operators.joins import dimension_join
from shelfline.operators.stock import latest_inventory_risk

PRICE_LIST_COLUMNS = [
    "ProductID",
    "BasePrice",
    "InventoryDate",
    "StockLevel",
    "ReorderLevel",
    "UnitsSince",
    "CurrentStock",
    "CurrentPrice",
]


def units_since_snapshot(history: DataFrame, landed: DataFrame, latest: DataFrame) -> DataFrame:
    """Units sold per product after the day of its latest snapshot, each sale once.

    Copies of a sale are history rows with the same ``SalesID``, or landed rows
    with the same ``SalesID`` and ``SourceFile``. Only the few sales after the
    snapshots are compared, so the history is not shuffled to find copies.
    """
    columns = ["SalesID", "SalesDate", "ProductID", "Quantity", "SourceFile"]
    lines = history.withColumn("SourceFile", F.lit(None).cast("string")).select(*columns).unionByName(landed.select(*columns))
    counted = latest.select("ProductID", F.col("InventoryDate").cast("date").alias("__counted"))
    recent = dimension_join(
        parse_sales_dates(lines),
        counted,
        on=[("ProductID", "ProductID")],
        how="left_semi",
        spread_by="SalesID",
        only=F.col("SalesDateOnly") > F.col("__counted"),
    )
    once = recent.select("SalesID", "SourceFile", "ProductID", "Quantity").dropDuplicates(["SalesID", "SourceFile"])
    return once.groupBy("ProductID").agg(F.coalesce(F.sum("Quantity"), F.lit(0)).alias("UnitsSince"))


def current_price_list(history: DataFrame, landed: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per priced product with its stock and price as of the last sale.

    The stock is that of the latest snapshot (see ``latest_inventory_risk``)
    less what has been sold on later days, and at least 0. The price rule is
    that of ``enrich_sales``, so unknown stock means the list price. Deliveries
    since the snapshot are unknown and not counted.
    """
    latest = latest_inventory_risk(inventory).drop("RiskStatus")
    sold = units_since_snapshot(history, landed, latest)
    rows = clean_products(products).select("ProductID", "BasePrice").join(latest, "ProductID", "left").join(sold, "ProductID", "left")
    since = F.when(F.col("InventoryDate").isNotNull(), F.coalesce("UnitsSince", F.lit(0)))
    left = F.col("StockLevel") - F.col("UnitsSince")
    return (
        rows.withColumn("UnitsSince", since)
        .withColumn("CurrentStock", F.when(left < 0, 0).otherwise(left))
        .withColumn("CurrentPrice", dynamic_unit_price(stock="CurrentStock"))
        .select(*PRICE_LIST_COLUMNS)
    )
