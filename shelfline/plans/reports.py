"""Read-only report jobs: each takes ``(spark, raw_root)`` and returns a lazy DataFrame.

``raw_root`` is the folder (any Hadoop-compatible URI) holding the raw
``<table>.parquet`` inputs. Nothing is written; the caller decides when to
run the plan (``collect``, ``write``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfline.operators import approx, cleaning, enrichment, forecast, landed, quality, reports, stock
from shelfline.sources.raw import RawTables, read_raw, schema_report


def _enriched(raw: RawTables) -> DataFrame:
    return enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory())


def _enriched_recent(raw: RawTables, latest: DataFrame) -> DataFrame:
    """Enriched history of the week up to each product's latest snapshot."""
    return enrichment.enrich_sales(stock.recent_sales(latest, raw.sales_history()), raw.products(), raw.inventory())


def _landed_with_history_sales(raw: RawTables) -> DataFrame:
    """History sales (SourceFile NULL) plus each landed line once (tagged with its file)."""
    history = raw.sales_history().withColumn("SourceFile", F.lit(None).cast("string"))
    return history.unionByName(landed.landed_lines(raw.sales_landed()))


# -- raw reads and cleaning steps --------------------------------------------------


def raw_sales_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw sales history with its six declared columns, rows as delivered."""
    return read_raw(spark, root, "sales_history")


def raw_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns and types of every raw table, with whether each is as declared."""
    return schema_report(spark, root)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with a usable list price (neither NULL nor NaN), unchanged."""
    return cleaning.clean_products(RawTables(spark, root).products())


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with negative stock floored at 0; NULL stock stays NULL."""
    return cleaning.clean_inventory(RawTables(spark, root).inventory())


def drop_sentinel_dates(spark: SparkSession, root: str) -> DataFrame:
    """History sales whose date is neither NULL nor the corrupt-date marker."""
    return cleaning.drop_sentinel_dates(RawTables(spark, root).sales_history())


def parse_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """History sales with a valid calendar day, plus that day as ``SalesDateOnly``."""
    return cleaning.parse_sales_dates(RawTables(spark, root).sales_history())


def join_products(spark: SparkSession, root: str) -> DataFrame:
    """Dated sales with their priced product's catalogue columns; others vanish."""
    raw = RawTables(spark, root)
    return enrichment.join_products(cleaning.parse_sales_dates(raw.sales_history()), raw.products())


def join_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Priced sales with every same-day snapshot of their product, or NULL stock columns."""
    raw = RawTables(spark, root)
    priced = enrichment.join_products(cleaning.parse_sales_dates(raw.sales_history()), raw.products())
    return enrichment.join_inventory(priced, raw.inventory())


def dynamic_price(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched sale's unit price from same-day stock scarcity, with its inputs."""
    return _enriched(RawTables(spark, root)).select(
        "SalesID", "SalesDateOnly", "ProductID", "BasePrice", "StockLevel", "ReorderLevel", "DynamicUnitPrice"
    )


def sale_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched sale's net amount after its discount fraction, with its inputs."""
    return _enriched(RawTables(spark, root)).select(
        "SalesID", "SalesDateOnly", "ProductID", "Quantity", "Discount", "DynamicUnitPrice", "TotalSaleAmount"
    )


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """The enriched history: valid sales of priced products, joined to same-day stock and priced."""
    return _enriched(RawTables(spark, root))


def inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row labelled out of stock, high risk or healthy."""
    return stock.inventory_risk(RawTables(spark, root).inventory())


# -- sales reports -------------------------------------------------------------------


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean unit price per day under stock-based pricing, newest first."""
    return reports.daily_summary(_enriched(RawTables(spark, root)))


def daily_sales_with_landed(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary over history plus every landed file, each file counted once."""
    raw = RawTables(spark, root)
    enriched = enrichment.enrich_sales(_landed_with_history_sales(raw), raw.products(), raw.inventory())
    return reports.daily_summary(enriched)


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime rows, units, revenue, mean unit price and active days per product."""
    return reports.product_sales_summary(_enriched(RawTables(spark, root)))


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, units, spend and active days per known customer."""
    return reports.customer_spend_summary(_enriched(RawTables(spark, root)))


def customer_first_purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by first purchase day: size, returners, lifetime revenue."""
    return reports.customer_first_purchase_cohorts(_enriched(RawTables(spark, root)))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Gross against net sales per discount level: what discounts gave away."""
    return reports.discount_impact(_enriched(RawTables(spark, root)))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue by hour of day, to show when customers buy."""
    return reports.hourly_sales_profile(_enriched(RawTables(spark, root)))


def weekly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units, revenue and active days per Monday-based week."""
    return reports.weekly_sales_rollup(_enriched(RawTables(spark, root)))


def category_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by day and cleaned category with per-day subtotals and a grand total."""
    return reports.category_day_rollup(_enriched(RawTables(spark, root)))


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue next to the revenue of the seven calendar days ending that day."""
    daily = reports.daily_summary(_enriched(RawTables(spark, root)))
    return reports.rolling_revenue(daily, 7)


def day_over_day_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue against the previous calendar day's."""
    return reports.day_over_day_change(reports.daily_summary(_enriched(RawTables(spark, root))))


def stockout_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales recorded on days the product's snapshot showed zero stock."""
    return reports.stockout_sales(_enriched(RawTables(spark, root)))


def price_tier_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per day, rows, units and revenue sold at markup, markdown and list price."""
    return reports.price_tier_daily_mix(_enriched(RawTables(spark, root)))


def pricing_uplift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, revenue under dynamic prices against list prices over the same sales."""
    return reports.pricing_uplift_daily(_enriched(RawTables(spark, root)))


def revenue_by_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue per day and cleaned category."""
    return reports.revenue_by_category_daily(_enriched(RawTables(spark, root)))


def revenue_by_supplier_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue by the country of each sold product's supplier."""
    raw = RawTables(spark, root)
    return reports.revenue_by_supplier_country(_enriched(raw), raw.suppliers())


def revenue_by_customer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units, revenue and distinct buyers per cleaned customer segment."""
    raw = RawTables(spark, root)
    return reports.revenue_by_customer_segment(_enriched(raw), raw.customers())


def top_products_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue on each sales day."""
    return reports.top_products_daily(_enriched(RawTables(spark, root)), 10)


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many enriched sales found a same-day snapshot to price from."""
    return reports.snapshot_coverage(_enriched(RawTables(spark, root)))


def asof_dynamic_price(spark: SparkSession, root: str) -> DataFrame:
    """Every sale, landed lines included, priced from the latest snapshot on or before its day."""
    raw = RawTables(spark, root)
    priced = enrichment.asof_enrich_sales(_landed_with_history_sales(raw), raw.products(), raw.inventory())
    return priced.select(
        "SalesID", "SourceFile", "SalesDateOnly", "ProductID", "Quantity",
        "InventoryDate", "StockLevel", "ReorderLevel", "DynamicUnitPrice", "TotalSaleAmount",
    )


def daily_sales_asof(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary over history and landed files with as-of pricing.

    Every sale is priced from its product's latest snapshot on or before its
    day, so sales dated after the last snapshot day still get a stock-based
    price instead of the list price.
    """
    raw = RawTables(spark, root)
    return reports.daily_summary(
        enrichment.asof_enrich_sales(_landed_with_history_sales(raw), raw.products(), raw.inventory())
    )


# -- stock reports -------------------------------------------------------------------


def latest_inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock risk as of its latest snapshot day."""
    return stock.latest_inventory_risk(RawTables(spark, root).inventory())


def risk_status_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows per stored snapshot date and risk class."""
    return stock.risk_status_daily_counts(RawTables(spark, root).inventory())


def stock_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock against its previous snapshot day."""
    return stock.stock_day_over_day_change(RawTables(spark, root).inventory())


def out_of_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days on which a product was out of stock."""
    return stock.out_of_stock_streaks(RawTables(spark, root).inventory())


def duplicate_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product-days counted more than once, which would multiply the sales they price."""
    return stock.duplicate_snapshot_keys(RawTables(spark, root).inventory())


def stock_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand and their list-price value per snapshot day."""
    raw = RawTables(spark, root)
    return stock.stock_value_daily(raw.inventory(), raw.products())


def days_of_cover(spark: SparkSession, root: str) -> DataFrame:
    """How many days each product's latest stock lasts at its last week's selling rate."""
    raw = RawTables(spark, root)
    latest = stock.latest_inventory_risk(raw.inventory())
    return stock.days_of_cover(latest, _enriched_recent(raw, latest))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products out of stock or below reorder level at their latest snapshot, with recent units."""
    raw = RawTables(spark, root)
    latest = stock.latest_inventory_risk(raw.inventory())
    return stock.reorder_alerts(latest, _enriched_recent(raw, latest))


def sell_through_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of available units sold per product and snapshot day."""
    raw = RawTables(spark, root)
    return stock.sell_through_daily(raw.inventory(), cleaning.parse_sales_dates(raw.sales_history()))


def supplier_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier, its products out of stock, at high risk or healthy at their latest snapshot."""
    raw = RawTables(spark, root)
    return stock.supplier_risk_exposure(stock.latest_inventory_risk(raw.inventory()), raw.products(), raw.suppliers())


def stock_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stock drop between consecutive depot counts against the units sold and delivered in between."""
    raw = RawTables(spark, root)
    return stock.stock_sales_reconciliation(raw.stock_counts(), cleaning.parse_sales_dates(_landed_with_history_sales(raw)))


def price_tier_product_response(spark: SparkSession, root: str) -> DataFrame:
    """Units per day at each price tier per product: do markdowns move stock?"""
    raw = RawTables(spark, root)
    return reports.price_tier_product_response(raw.sales_history(), raw.products(), raw.inventory())


def supplier_restock_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: how long its products stayed below reorder level before stock rose again."""
    raw = RawTables(spark, root)
    return stock.supplier_restock_lead_time(raw.inventory(), raw.products(), raw.suppliers())


def demand_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Each priced product's expected units on the day after the last sales day."""
    raw = RawTables(spark, root)
    return forecast.forecast_next_day_units(raw.sales_history(), raw.products(), raw.inventory())


# -- approximate figures -------------------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per day (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_customers_daily(_enriched(RawTables(spark, root)))


def approx_sale_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amount per day."""
    return approx.approx_sale_amount_quantiles(_enriched(RawTables(spark, root)))


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1% of all enriched rows, with their share."""
    return approx.heavy_hitter_products(_enriched(RawTables(spark, root)))


# -- data quality --------------------------------------------------------------------


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts of every data check on the raw sales, product and stock tables."""
    raw = RawTables(spark, root)
    return quality.data_quality_report(raw.sales_history(), raw.products(), raw.inventory())


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and values for the six references between the raw tables."""
    raw = RawTables(spark, root)
    return quality.referential_integrity(
        raw.sales_history(), raw.sales_landed(), raw.inventory(), raw.products(), raw.customers(), raw.suppliers()
    )


def exact_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """History rows delivered more than once, with their copy count."""
    return quality.exact_duplicate_sales(RawTables(spark, root).sales_history())


def lost_sales_unpriced(spark: SparkSession, root: str) -> DataFrame:
    """Dated sales that cannot be priced: unknown product or no usable list price."""
    raw = RawTables(spark, root)
    return quality.lost_sales_unpriced(raw.sales_history(), raw.products())


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Products with a zero or negative list price and the revenue they produced."""
    raw = RawTables(spark, root)
    odd = quality.oddly_priced(raw.products())
    return quality.price_anomalies(odd, enrichment.enrich_sales(raw.sales_history(), odd, raw.inventory()))


def dimension_text_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each raw category, segment and country label with its cleaned form."""
    raw = RawTables(spark, root)
    return quality.dimension_text_normalization(raw.products(), raw.customers(), raw.suppliers())


# -- landed files --------------------------------------------------------------------


def landed_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line once: the second copy of a redelivered file removed."""
    return landed.landed_lines(RawTables(spark, root).sales_landed())


def landed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per landed file: deliveries, lines, sale number range, days, naming style."""
    return landed.landed_file_audit(RawTables(spark, root).sales_landed())


def landed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, lines from an earlier day and how late the latest of them was."""
    return landed.landed_late_arrivals(RawTables(spark, root).sales_landed())


def sales_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Sale numbers used by more than one different line across history and landed files."""
    raw = RawTables(spark, root)
    return landed.sales_id_collisions(raw.sales_history(), raw.sales_landed())


def first_landed_file(landed_df: DataFrame) -> str:
    """Name of the landed file that sorts first (one aggregate value)."""
    name = landed_df.agg(F.min("SourceFile")).first()[0]
    if name is None:
        raise landed.UnknownLandedFile("no landed files")
    return name


def landed_file_scan(spark: SparkSession, root: str, file_name: str | None = None) -> DataFrame:
    """The six sales columns of one landed file, each line once (the first file by name by default)."""
    lines = RawTables(spark, root).sales_landed()
    return landed.landed_file_sales(lines, file_name or first_landed_file(lines))
