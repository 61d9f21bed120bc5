"""Stock snapshot analytics: risk labels, latest state, day-to-day change, streaks, cover.

Snapshots are a dimension (products × days). Windows here are partitioned
by product and ordered by day, so a window partition holds at most one row
per calendar day of one product; sales enter only as per product-day
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from shelfline.functions.dates import padded_day
from shelfline.functions.pricing import HEALTHY, HIGH_RISK, OUT_OF_STOCK, risk_status
from shelfline.operators.cleaning import (
    clean_inventory,
    clean_products,
    dated_snapshots,
    parse_sales_dates,
    product_day_stock,
)
from shelfline.operators.joins import dimension_join

_LONG_MIN = -(2**63)


def inventory_risk(inventory: DataFrame) -> DataFrame:
    """Every snapshot row with floored stock and its ``RiskStatus``."""
    return clean_inventory(inventory).withColumn("RiskStatus", risk_status())


def risk_status_daily_counts(inventory: DataFrame) -> DataFrame:
    """Snapshot rows per stored InventoryDate text and RiskStatus."""
    return inventory_risk(inventory).groupBy("InventoryDate", "RiskStatus").agg(
        F.count(F.lit(1)).alias("snapshot_rows")
    )


def latest_inventory_risk(inventory: DataFrame) -> DataFrame:
    """Each product's risk as of its latest dated snapshot day.

    When that day has several rows, the one with the smallest floored stock
    (NULL last), then the largest reorder level (NULL last) is taken. A single
    ``max`` over an ordering struct per product: a partial aggregate, no window.
    """
    snaps = dated_snapshots(inventory)
    stock, reorder = F.col("StockLevel"), F.col("ReorderLevel")
    rank = F.struct(
        F.col("SnapshotDay").alias("day"),
        stock.isNotNull().alias("has_stock"),
        F.coalesce(-stock, F.lit(0)).alias("neg_stock"),
        reorder.isNotNull().alias("has_reorder"),
        F.coalesce(reorder, F.lit(_LONG_MIN)).alias("reorder"),
        F.col("InventoryDate").alias("InventoryDate"),
        stock.alias("StockLevel"),
        reorder.alias("ReorderLevel"),
    )
    latest = snaps.groupBy("ProductID").agg(F.max(rank).alias("r"))
    return latest.select(
        "ProductID",
        F.col("r.InventoryDate").alias("InventoryDate"),
        F.col("r.StockLevel").alias("StockLevel"),
        F.col("r.ReorderLevel").alias("ReorderLevel"),
    ).withColumn("RiskStatus", risk_status())


def stock_day_over_day_change(inventory: DataFrame) -> DataFrame:
    """Each product's day stock against its previous snapshot day (gaps skipped, not filled)."""
    days = product_day_stock(inventory)
    w = Window.partitionBy("ProductID").orderBy("SnapshotDay")
    return days.select(
        "ProductID",
        F.col("SnapshotDay").alias("InventoryDate"),
        "StockLevel",
        F.lag("SnapshotDay").over(w).alias("prev_date"),
        F.lag("StockLevel").over(w).alias("prev_stock"),
    ).withColumn("stock_change", F.col("StockLevel") - F.col("prev_stock"))


def out_of_stock_streaks(inventory: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a product's stock was 0.

    Consecutive out days share ``day - (their rank among out days)``; a day
    without a snapshot, or with stock above 0 or NULL, breaks the run.
    """
    out = product_day_stock(inventory).where(F.col("StockLevel") == 0)
    w = Window.partitionBy("ProductID").orderBy("SnapshotDay")
    islands = out.withColumn("island", F.date_sub("SnapshotDay", F.row_number().over(w)))
    return islands.groupBy("ProductID", "island").agg(
        F.min("SnapshotDay").alias("streak_start"),
        F.max("SnapshotDay").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
    ).drop("island")


def duplicate_snapshot_keys(inventory: DataFrame) -> DataFrame:
    """Product-days (stored date text) with more than one snapshot row.

    ``distinct_stock`` counts distinct non-NULL raw stock values: 1 means plain
    repeats, more means conflicting re-counts.
    """
    return (
        inventory.groupBy("InventoryDate", "ProductID")
        .agg(F.count(F.lit(1)).alias("snapshot_rows"), F.count_distinct("StockLevel").alias("distinct_stock"))
        .where(F.col("snapshot_rows") > 1)
    )


def stock_value_daily(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Per dated snapshot day: distinct priced products, units on hand and their list-price value."""
    snaps = dated_snapshots(inventory).select("ProductID", "SnapshotDay", "StockLevel")
    prices = clean_products(products).select("ProductID", "BasePrice")
    priced = dimension_join(snaps, prices, on=[("ProductID", "ProductID")], how="inner")
    per_product = priced.groupBy("SnapshotDay", "ProductID").agg(
        F.sum("StockLevel").alias("units"),
        F.sum(F.col("StockLevel") * F.col("BasePrice")).alias("value"),
    )
    return per_product.groupBy(F.col("SnapshotDay").alias("InventoryDate")).agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").alias("units_on_hand"),
        F.sum("value").alias("stock_value"),
    )


def units_by_product_day(sales_rows: DataFrame) -> DataFrame:
    """Sum of Quantity per (ProductID, SalesDateOnly) over any dated sales rows."""
    return sales_rows.groupBy("ProductID", "SalesDateOnly").agg(F.sum("Quantity").alias("units"))


def recent_units(latest: DataFrame, units: DataFrame, days: int = 7) -> DataFrame:
    """``latest`` rows plus ``recent_units``: units over the ``days`` days ending on the snapshot day.

    ``latest`` has one row per product with a text ``InventoryDate``;
    ``units`` is ``units_by_product_day``. Each product's window is spelled
    out as ``days`` (product, day) keys and equi-joined to the daily units.
    NULL when the product sold nothing in the window.
    """
    keys = latest.select(
        "ProductID",
        F.explode(
            F.sequence(F.date_sub(F.to_date("InventoryDate"), days - 1), F.to_date("InventoryDate"))
        ).alias("SalesDateOnly"),
    )
    window_units = (
        keys.join(units, ["ProductID", "SalesDateOnly"], "inner")
        .groupBy("ProductID")
        .agg(F.sum("units").alias("recent_units"))
    )
    return latest.join(window_units, "ProductID", "left")


def recent_sales(latest: DataFrame, sales: DataFrame, days: int = 7) -> DataFrame:
    """The raw sales that ``recent_units`` can count, so that only these need pricing."""
    day = F.to_date("InventoryDate")
    keys = latest.select(
        F.col("ProductID").alias("__recent_product"), F.explode(F.sequence(F.date_sub(day, days - 1), day)).alias("__recent_day")
    )
    on = [("ProductID", "__recent_product"), ("SalesDateOnly", "__recent_day")]
    return dimension_join(parse_sales_dates(sales), keys, on=on, how="left_semi", spread_by="SalesID").drop("SalesDateOnly")


def days_of_cover(latest: DataFrame, enriched: DataFrame, days: int = 7) -> DataFrame:
    """Days each product's latest stock lasts at its selling rate over the last ``days`` days."""
    with_units = recent_units(latest, units_by_product_day(enriched), days)
    avg_daily = F.coalesce(F.col("recent_units"), F.lit(0)) / float(days)
    return with_units.select(
        "ProductID",
        "InventoryDate",
        "StockLevel",
        avg_daily.alias("avg_daily_units"),
    ).withColumn(
        "days_of_cover",
        F.when(F.col("StockLevel").isNotNull() & (F.col("avg_daily_units") > 0), F.col("StockLevel") / F.col("avg_daily_units")),
    )


def reorder_alerts(latest: DataFrame, enriched: DataFrame, days: int = 7) -> DataFrame:
    """Products whose latest snapshot is out of stock or at high risk, with units sold lately."""
    at_risk = latest.where(F.col("RiskStatus").isin(OUT_OF_STOCK, HIGH_RISK))
    with_units = recent_units(at_risk, units_by_product_day(enriched), days)
    return with_units.select(
        "ProductID",
        "InventoryDate",
        "StockLevel",
        "ReorderLevel",
        "RiskStatus",
        F.coalesce(F.col("recent_units"), F.lit(0)).cast("bigint").alias(f"units_last_{days}_days"),
    )


def sell_through_daily(inventory: DataFrame, dated_sales: DataFrame) -> DataFrame:
    """Share of available units sold per product and snapshot day with known stock.

    ``dated_sales`` are sales with a valid day (each sale once, any product).
    ``sell_through = units_sold / (units_sold + stock)``, NULL when that is 0 or less.
    """
    stock = product_day_stock(inventory).where(F.col("StockLevel").isNotNull())
    units = units_by_product_day(dated_sales).withColumnRenamed("SalesDateOnly", "SnapshotDay")
    joined = stock.join(units, ["ProductID", "SnapshotDay"], "left")
    sold = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    denom = sold + F.col("StockLevel")
    return joined.select(
        "ProductID",
        F.col("SnapshotDay").alias("InventoryDate"),
        "StockLevel",
        sold.alias("units_sold"),
        F.when(denom > 0, sold / denom).alias("sell_through"),
    )


def supplier_risk_exposure(latest: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: how many of its products are out of stock, at high risk or healthy."""
    with_supplier = latest.join(products.select("ProductID", "SupplierID"), "ProductID", "inner")
    named = with_supplier.join(suppliers.select("SupplierID", "SupplierName"), "SupplierID", "inner")
    status = F.col("RiskStatus")
    return named.groupBy("SupplierID", "SupplierName").agg(
        F.count_if(status == OUT_OF_STOCK).alias("out_of_stock"),
        F.count_if(status == HIGH_RISK).alias("high_risk"),
        F.count_if(status == HEALTHY).alias("healthy"),
    )


def counted_stock(counts: DataFrame) -> DataFrame:
    """Stock and deliveries per product and counted day, summed over depots.

    Repeated rows count once. The stock is unknown (NULL) if one depot's is.
    """
    days = counts.distinct().withColumn("CountedOn", padded_day("CountDate")).where(F.col("CountedOn").isNotNull())
    all_known = F.count("StockLevel") == F.count(F.lit(1))
    return days.groupBy("ProductID", "CountedOn").agg(
        F.when(all_known, F.sum("StockLevel")).alias("StockLevel"), F.sum("UnitsReceived").alias("UnitsReceived")
    )


def stock_sales_reconciliation(counts: DataFrame, dated_sales: DataFrame) -> DataFrame:
    """Units that went missing between a product's consecutive depot counts, or turned up.

    ``unexplained_change`` is ``prev_stock + units_received - units_sold -
    StockLevel``: positive means stock fell by more than was sold (shrinkage,
    unrecorded sales), negative means unbooked deliveries. Days of unknown stock
    are passed over. Sales are those after the earlier day up to and including
    the later one, exact copies once. Each gap is spelled out as (product, day)
    keys, so the match is an equi-join.
    """
    in_order = Window.partitionBy("ProductID").orderBy("CountedOn")
    received = F.sum("UnitsReceived").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = counted_stock(counts).withColumn("received", received).where(F.col("StockLevel").isNotNull())
    days = known.select(
        "ProductID",
        "CountedOn",
        "StockLevel",
        F.lag("CountedOn").over(in_order).alias("prev_date"),
        F.lag("StockLevel").over(in_order).alias("prev_stock"),
        (F.col("received") - F.lag("received").over(in_order)).alias("units_received"),
    ).where(F.col("prev_date").isNotNull())
    gap_days = days.select(
        "ProductID", "CountedOn", F.explode(F.sequence(F.date_add("prev_date", 1), F.col("CountedOn"))).alias("SalesDateOnly")
    )
    units = units_by_product_day(dated_sales.distinct())
    sold = gap_days.join(units, ["ProductID", "SalesDateOnly"], "inner").groupBy("ProductID", "CountedOn").agg(F.sum("units").alias("sold"))
    units_sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return days.join(sold, ["ProductID", "CountedOn"], "left").select(
        "ProductID",
        "CountedOn",
        "prev_date",
        "prev_stock",
        "StockLevel",
        "units_received",
        units_sold.alias("units_sold"),
        (F.col("prev_stock") + F.col("units_received") - units_sold - F.col("StockLevel")).alias("unexplained_change"),
    )


def restock_episodes(inventory: DataFrame) -> DataFrame:
    """Each time a product's stock falls below its reorder level, and when stock next rose.

    Per product and dated snapshot day, stock is the smallest floored
    non-NULL level and the reorder level the largest non-NULL one. Days of
    unknown stock are passed over, so each day is compared with the last
    known stock; an unknown reorder level is the last known one. An episode
    starts on a day below the reorder level after one that was not; a product
    already low when first seen has no known start and opens none. The
    delivery is the first later day whose stock exceeds the day before it;
    ``lead_days`` is the distance, NULL while no delivery is seen.
    Windows run per product over its snapshot days only.
    """
    days = dated_snapshots(inventory).groupBy("ProductID", "SnapshotDay").agg(
        F.min("StockLevel").alias("stock"), F.max("ReorderLevel").alias("reorder")
    )
    w = Window.partitionBy("ProductID").orderBy("SnapshotDay")
    known = days.where(F.col("stock").isNotNull()).withColumn("reorder", F.last("reorder", ignorenulls=True).over(w))
    compared = known.withColumn("below", F.col("stock") < F.col("reorder"))
    flagged = compared.select(
        "ProductID",
        "SnapshotDay",
        "below",
        F.lag("below").over(w).alias("was_below"),
        F.when(F.col("stock") > F.lag("stock").over(w), F.col("SnapshotDay")).alias("rise_day"),
    )
    later = w.rowsBetween(1, Window.unboundedFollowing)
    with_next = flagged.withColumn("delivery_day", F.min("rise_day").over(later))
    return with_next.where(F.col("below") & ~F.col("was_below")).select(
        "ProductID",
        F.col("SnapshotDay").alias("below_since"),
        "delivery_day",
        F.datediff("delivery_day", "SnapshotDay").cast("bigint").alias("lead_days"),
    )


def supplier_restock_lead_time(inventory: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: restock episodes of its products, how many saw a delivery, mean and worst lead days."""
    episodes = restock_episodes(inventory)
    with_supplier = episodes.join(products.select("ProductID", "SupplierID"), "ProductID", "inner").join(
        suppliers.select("SupplierID", "SupplierName"), "SupplierID", "inner"
    )
    return with_supplier.groupBy("SupplierID", "SupplierName").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("lead_days").alias("delivered"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
    )
