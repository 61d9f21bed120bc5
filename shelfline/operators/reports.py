"""Sales reports over enriched sales rows (the output of ``enrich_sales``).

Every report is a grouped aggregation that Spark computes partially on the
map side before shuffling, so a hot product or a busy day adds one partial
row per task rather than its raw rows. Reports that need a distinct count
or a second grouping level first aggregate at the finer key (for example
product and day) and then roll those partial rows up.

Measures follow one convention: ``sale_rows`` counts enriched rows, ``units``
sums ``Quantity`` and ``revenue`` sums ``TotalSaleAmount``, NULLs skipped
(NULL when every value is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from shelfline.functions.dates import sale_hour, week_start
from shelfline.functions.pricing import price_tier as price_tier_expr
from shelfline.functions.text import clean_label, clean_label_upper
from shelfline.operators.cleaning import clean_products, dated_snapshots, parse_sales_dates
from shelfline.operators.joins import dimension_join


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("Quantity").alias("units"),
        F.sum("TotalSaleAmount").alias("revenue"),
    ]


def _rollup_measures() -> list[Column]:
    """Measures over rows that are already ``_measures`` partial aggregates."""
    return [
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    ]


def daily_summary(enriched: DataFrame) -> DataFrame:
    """Revenue, units and mean unit price per sales day, newest day first.

    ``AverageSellingPrice`` is the plain mean of ``DynamicUnitPrice`` over the
    day's rows: before discount, not weighted by quantity.
    """
    return (
        enriched.groupBy("SalesDateOnly")
        .agg(
            F.sum("TotalSaleAmount").alias("DailyRevenue"),
            F.sum("Quantity").alias("UnitsSold"),
            F.avg("DynamicUnitPrice").alias("AverageSellingPrice"),
        )
        .orderBy(F.desc("SalesDateOnly"))
    )


def daily_partials(enriched: DataFrame, *batch_columns: str) -> DataFrame:
    """Per batch and day: revenue, units, price sum and price count.

    Sums add across batches, so the daily summary can be refreshed from these
    rows after each batch without rescanning enriched sales. Keeping the price
    sum and count (never a mean) keeps the daily mean exact.
    """
    return enriched.groupBy(*batch_columns, "SalesDateOnly").agg(
        F.sum("TotalSaleAmount").alias("revenue"),
        F.sum("Quantity").alias("units"),
        F.sum("DynamicUnitPrice").alias("price_sum"),
        F.count("DynamicUnitPrice").alias("price_count"),
    ).select("SalesDateOnly", "revenue", "units", "price_sum", "price_count", *batch_columns)


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The daily summary from per-batch partial sums, newest day first."""
    return (
        partials.groupBy("SalesDateOnly")
        .agg(
            F.sum("revenue").alias("DailyRevenue"),
            F.sum("units").alias("UnitsSold"),
            (F.sum("price_sum") / F.sum("price_count")).alias("AverageSellingPrice"),
        )
        .orderBy(F.desc("SalesDateOnly"))
    )


def product_sales_summary(enriched: DataFrame) -> DataFrame:
    """Lifetime figures per product: rows, units, revenue, mean unit price, first/last day, active days."""
    per_day = enriched.groupBy("ProductID", "SalesDateOnly").agg(
        *_measures(),
        F.sum("DynamicUnitPrice").alias("price_sum"),
        F.count("DynamicUnitPrice").alias("price_count"),
    )
    return per_day.groupBy("ProductID").agg(
        *_rollup_measures(),
        (F.sum("price_sum") / F.sum("price_count")).alias("avg_unit_price"),
        F.min("SalesDateOnly").alias("first_day"),
        F.max("SalesDateOnly").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
    )


def customer_spend_summary(enriched: DataFrame) -> DataFrame:
    """Purchases, units, spend, first/last day and active days per known CustomerID.

    Rows without a CustomerID are left out; IDs missing from the register still count.
    """
    per_day = (
        enriched.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "SalesDateOnly")
        .agg(*_measures())
    )
    return per_day.groupBy("CustomerID").agg(
        *_rollup_measures(),
        F.min("SalesDateOnly").alias("first_day"),
        F.max("SalesDateOnly").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
    )


def customer_first_purchase_cohorts(enriched: DataFrame) -> DataFrame:
    """Customers grouped by the day of their first purchase: size, returners and lifetime revenue."""
    per_customer = (
        enriched.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.min("SalesDateOnly").alias("cohort_day"),
            F.max("SalesDateOnly").alias("last_day"),
            F.sum("TotalSaleAmount").alias("revenue"),
        )
    )
    return per_customer.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("last_day") > F.col("cohort_day")).alias("returning"),
        F.sum("revenue").alias("revenue"),
    )


def discount_impact(enriched: DataFrame) -> DataFrame:
    """Per discount level (NULL its own group): rows, units, gross and net sales."""
    return enriched.groupBy("Discount").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.sum("Quantity").alias("units"),
        F.sum(F.col("Quantity") * F.col("DynamicUnitPrice")).alias("gross"),
        F.sum("TotalSaleAmount").alias("net"),
    )


def hourly_sales_profile(enriched: DataFrame) -> DataFrame:
    """Rows, units and revenue by hour of day; texts without a valid time form the NULL hour."""
    return enriched.groupBy(sale_hour("SalesDate").alias("sale_hour")).agg(*_measures())


def weekly_sales_rollup(enriched: DataFrame) -> DataFrame:
    """Rows, units, revenue and active days per calendar week starting Monday."""
    per_day = enriched.groupBy("SalesDateOnly").agg(*_measures())
    return (
        per_day.groupBy(week_start("SalesDateOnly").alias("week_start"))
        .agg(*_rollup_measures(), F.count(F.lit(1)).alias("active_days"))
    )


def category_day_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue by day and cleaned category, with per-day subtotals and a grand total.

    ``grouping_level`` is 'day_category', 'day' or 'total'. The day-and-category
    aggregate is computed first; the roll-up then runs over those few rows.
    """
    per_cat = enriched.groupBy("SalesDateOnly", clean_label("Category").alias("category")).agg(*_measures())
    level = (
        F.when(F.grouping_id() == 0, F.lit("day_category"))
        .when(F.grouping_id() == 1, F.lit("day"))
        .otherwise(F.lit("total"))
    )
    return per_cat.rollup("SalesDateOnly", "category").agg(level.alias("grouping_level"), *_rollup_measures()).select(
        "grouping_level", "SalesDateOnly", "category", "sale_rows", "units", "revenue"
    )


def rolling_revenue(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each day's revenue next to the revenue of the ``days`` calendar days ending that day.

    ``daily`` has one row per day (``SalesDateOnly``, ``DailyRevenue``). Every
    day contributes to the windows ending on it and the next ``days - 1``
    days; windows are then matched back to the days present, so no step needs
    all days in one task.
    """
    contributions = daily.select(
        F.explode(F.sequence(F.col("SalesDateOnly"), F.date_add("SalesDateOnly", days - 1))).alias("window_end"),
        "DailyRevenue",
    )
    windows = contributions.groupBy("window_end").agg(
        F.sum("DailyRevenue").alias(f"revenue_{days}d"),
        F.count(F.lit(1)).alias("days_in_window"),
    )
    return daily.select("SalesDateOnly", "DailyRevenue").join(
        windows, F.col("SalesDateOnly") == F.col("window_end"), "inner"
    ).select("SalesDateOnly", "DailyRevenue", f"revenue_{days}d", "days_in_window")


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each day's revenue against the previous calendar day's (NULL when that day has no row)."""
    prev = daily.select(
        F.date_add("SalesDateOnly", 1).alias("next_day"), F.col("DailyRevenue").alias("prev_revenue")
    )
    joined = daily.select("SalesDateOnly", "DailyRevenue").join(
        prev, F.col("SalesDateOnly") == F.col("next_day"), "left"
    )
    change = F.col("DailyRevenue") - F.col("prev_revenue")
    return joined.select(
        "SalesDateOnly",
        "DailyRevenue",
        "prev_revenue",
        change.alias("revenue_change"),
        F.when(F.col("prev_revenue") != 0, change / F.col("prev_revenue")).alias("pct_change"),
    )


def stockout_sales(enriched: DataFrame) -> DataFrame:
    """Sales on days when the product's snapshot showed zero stock, per day and product."""
    return (
        enriched.where(F.col("StockLevel") == 0)
        .groupBy("SalesDateOnly", "ProductID")
        .agg(*_measures())
    )


def price_tier_daily_mix(enriched: DataFrame) -> DataFrame:
    """Per day and price tier ('markup', 'markdown', 'base'): rows, units and revenue."""
    return enriched.groupBy("SalesDateOnly", price_tier_expr().alias("price_tier")).agg(*_measures())


def pricing_uplift_daily(enriched: DataFrame) -> DataFrame:
    """Per day, dynamic-price revenue against list-price revenue over the same rows."""
    list_amount = F.col("Quantity") * F.col("BasePrice") * (1 - F.col("Discount"))
    out = (
        enriched.where(F.col("TotalSaleAmount").isNotNull())
        .groupBy("SalesDateOnly")
        .agg(F.sum("TotalSaleAmount").alias("dynamic_revenue"), F.sum(list_amount).alias("list_revenue"))
    )
    return out.withColumn("uplift", F.col("dynamic_revenue") - F.col("list_revenue"))


def revenue_by_category_daily(enriched: DataFrame) -> DataFrame:
    """Rows, units and revenue per day and cleaned category (NULL its own group)."""
    return enriched.groupBy("SalesDateOnly", clean_label("Category").alias("category")).agg(*_measures())


def revenue_by_supplier_country(enriched: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rows, units and revenue per supplier country (trimmed, upper-cased; NULL when unknown).

    Sales are first reduced to one partial row per SupplierID, so the
    supplier join handles a few thousand rows however large the sales are.
    """
    per_supplier = enriched.groupBy("SupplierID").agg(*_measures())
    countries = suppliers.select("SupplierID", clean_label_upper("Country").alias("country"))
    joined = dimension_join(per_supplier, countries, on=[("SupplierID", "SupplierID")], how="left", hot_keys=False)
    return joined.groupBy("country").agg(*_rollup_measures())


def revenue_by_customer_segment(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows, units, revenue and distinct buyers per cleaned customer segment.

    Sales are reduced to one partial row per CustomerID first; the register
    lists each customer once, so counting non-NULL CustomerIDs after the join
    counts distinct buyers.
    """
    per_customer = enriched.groupBy("CustomerID").agg(*_measures())
    segments = customers.select("CustomerID", clean_label("Segment").alias("segment"))
    joined = dimension_join(per_customer, segments, on=[("CustomerID", "CustomerID")], how="left", hot_keys=False)
    return joined.groupBy("segment").agg(*_rollup_measures(), F.count("CustomerID").alias("customers"))


def top_products_daily(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue on each day (ties: smaller ProductID first).

    Products with NULL revenue are left out. Spark applies the rank limit per
    task before the window shuffle, so each day moves at most ``k`` rows per task.
    """
    per_product = (
        enriched.groupBy("SalesDateOnly", "ProductID")
        .agg(F.sum("TotalSaleAmount").alias("revenue"), F.sum("Quantity").alias("units"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("SalesDateOnly").orderBy(F.desc("revenue"), F.asc("ProductID"))
    return (
        per_product.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("SalesDateOnly", "position", "ProductID", "revenue", "units")
    )


def snapshot_coverage(enriched: DataFrame) -> DataFrame:
    """Per day: rows with and without a same-day snapshot, and products lacking one."""
    matched = F.col("InventoryDate").isNotNull()
    per_product = enriched.groupBy("SalesDateOnly", "ProductID").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(matched).alias("matched_rows"),
    )
    unmatched = F.col("sale_rows") - F.col("matched_rows")
    return per_product.groupBy("SalesDateOnly").agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("matched_rows").alias("matched_rows"),
        F.sum(unmatched).alias("unmatched_rows"),
        F.count_if(unmatched > 0).alias("products_unmatched"),
    )


def price_tier_product_response(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per priced product and price tier: days offered at that tier, sales, units and units per such day.

    Comparing a product's units per day at 'markdown' with 'base' shows
    whether the overstock discount moves stock; 'markup' shows how demand
    holds when stock runs low. A day's tier follows from its snapshot
    (smallest stock, largest reorder level), so days without a sale count
    too. Days without a snapshot, or outside the days that sales cover, are
    left out. Exact re-sent copies of a sale count once.
    """
    dated = parse_sales_dates(sales)
    covered = dated.agg(F.min("SalesDateOnly").alias("first"), F.max("SalesDateOnly").alias("last"))
    offered = (
        dated_snapshots(inventory)
        .where(F.col("SnapshotDay").between(covered.select("first").scalar(), covered.select("last").scalar()))
        .groupBy("ProductID", "SnapshotDay")
        .agg(F.min("StockLevel").alias("StockLevel"), F.max("ReorderLevel").alias("ReorderLevel"))
        .join(clean_products(products).select("ProductID"), "ProductID", "left_semi")
    )
    sold = dated.distinct().groupBy("ProductID", F.col("SalesDateOnly").alias("SnapshotDay")).agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("Quantity").alias("units")
    )
    out = offered.join(sold, ["ProductID", "SnapshotDay"], "left").groupBy("ProductID", price_tier_expr().alias("price_tier")).agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("sale_rows"), F.lit(0)).alias("sale_rows"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
    )
    return out.withColumn("units_per_day", F.col("units") / F.col("days"))
