"""Pricing each sale from its product and that day's stock snapshot.

``enrich_sales`` is the one definition of an enriched sale, used by the full
build, the single-file load, catch-up runs and the streaming ingest alike:

1. keep sales with a valid day (``parse_sales_dates``);
2. inner-join priced products on ``ProductID``: sales of unknown or unpriced
   products vanish;
3. left-join floored snapshots on product and same day: a repeated snapshot
   multiplies the sale, no snapshot leaves the stock columns NULL;
4. set ``DynamicUnitPrice`` from stock scarcity and ``TotalSaleAmount``.

Two optional sets of columns keep past prices as they were. Products with
``ValidFrom`` and ``ValidUntil`` are dated versions, and a sale takes the one of
its day. Snapshots with ``StockLoad`` arrived in that stock delivery, and a sale
with ``StockKnown`` only sees the deliveries up to that one.

Both joins go through ``dimension_join``, which broadcasts a dimension only
after measuring it and otherwise salts the shuffle against hot products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from shelfline.functions.pricing import dynamic_unit_price, sale_amount
from shelfline.operators.cleaning import clean_inventory, clean_products, dated_snapshots, parse_sales_dates
from shelfline.operators.joins import dimension_join

SALES_COLUMNS = ["SalesID", "SalesDate", "ProductID", "CustomerID", "Quantity", "Discount"]
PRODUCT_COLUMNS = ["ProductName", "Category", "BasePrice", "SupplierID"]
SNAPSHOT_COLUMNS = ["InventoryDate", "StockLevel", "ReorderLevel"]

PRODUCT_JOINED_COLUMNS = ["ProductID", "SalesID", "SalesDate", "CustomerID", "Quantity", "Discount", "SalesDateOnly"] + PRODUCT_COLUMNS
SNAPSHOT_JOINED_COLUMNS = PRODUCT_JOINED_COLUMNS + SNAPSHOT_COLUMNS
ENRICHED_COLUMNS = SNAPSHOT_JOINED_COLUMNS + ["DynamicUnitPrice", "TotalSaleAmount"]
VALIDITY_COLUMNS = ["ValidFrom", "ValidUntil"]
STOCK_LOAD, STOCK_KNOWN = "StockLoad", "StockKnown"


def _extra_columns(df: DataFrame, known: list[str]) -> list[str]:
    return [c for c in df.columns if c not in known]


def valid_on_sale_day() -> Column:
    """True when a dated product version counts on the day of a sale."""
    day = F.col("SalesDateOnly")
    started = F.col("ValidFrom").isNull() | (day >= F.col("ValidFrom"))
    return started & (F.col("ValidUntil").isNull() | (day < F.col("ValidUntil")))


def join_products(
    dated_sales: DataFrame,
    products: DataFrame,
    *,
    products_clean: bool = False,
    few_sales: bool = False,
    keys_in: DataFrame | None = None,
) -> DataFrame:
    """Attach catalogue data of priced products; sales of unknown or unpriced products vanish.

    ``dated_sales`` carries ``SalesDateOnly`` (see ``parse_sales_dates``). Of
    dated product versions, the one valid on that day counts.
    Output: ``ProductID`` first, the sale's columns, then the product's; extra
    sale columns (such as ``SourceFile``) follow at the end. ``few_sales`` and
    ``keys_in`` are passed on to ``dimension_join``.
    """
    priced = products if products_clean else clean_products(products)
    validity = [c for c in VALIDITY_COLUMNS if c in priced.columns]
    priced = priced.select("ProductID", *PRODUCT_COLUMNS, *validity)
    joined = dimension_join(
        dated_sales,
        priced,
        on=[("ProductID", "ProductID")],
        how="inner",
        spread_by="SalesID",
        only=valid_on_sale_day() if validity else None,
        few_rows=few_sales,
        keys_in=keys_in,
    )
    extras = _extra_columns(dated_sales, PRODUCT_JOINED_COLUMNS)
    return joined.select(*PRODUCT_JOINED_COLUMNS, *extras)


def join_inventory(priced_sales: DataFrame, inventory: DataFrame, *, inventory_clean: bool = False) -> DataFrame:
    """Attach every same-day snapshot of the sale's product, keeping sales without one.

    A snapshot matches when its ``InventoryDate`` text is the sale's day
    written ``yyyy-MM-dd``; unpadded dates never match. Negative stock reads 0.
    The match is made on the parsed day, which is equivalent and cheaper to
    shuffle than text. Where both sides number stock deliveries, a sale only
    meets snapshots that were known when it was first priced.
    """
    joined = attach_snapshots(priced_sales, inventory, inventory_clean=inventory_clean)
    extras = _extra_columns(priced_sales, [*SNAPSHOT_JOINED_COLUMNS, STOCK_KNOWN])
    return joined.select(*SNAPSHOT_JOINED_COLUMNS, *extras)


def attach_snapshots(
    dated_sales: DataFrame, inventory: DataFrame, *, inventory_clean: bool = False, few_sales: bool = False
) -> DataFrame:
    """The sales with the snapshot columns of ``join_inventory``, whether their products are known yet or not.

    For ``few_sales`` only the snapshots of their days are read. These are found by text, as checking every date is slow.
    """
    stock = inventory if inventory_clean else clean_inventory(inventory)
    if few_sales:
        days = dated_sales.select(F.col("SalesDateOnly").cast("string")).distinct().collect()
        of_days = clean_inventory(stock).where(F.col("InventoryDate").isin([row[0] for row in days]))
        stock = of_days.withColumn("SnapshotDay", F.col("InventoryDate").try_cast("date"))
    else:
        stock = dated_snapshots(stock)
    numbered = STOCK_LOAD in stock.columns and STOCK_KNOWN in dated_sales.columns
    levels = [c for c in SNAPSHOT_COLUMNS if c != "InventoryDate"]
    stock = stock.select(
        F.col("ProductID").alias("__snap_product"),
        "SnapshotDay",
        *levels,
        F.lit(True).alias("__counted"),
        *([STOCK_LOAD] if numbered else []),
    )
    joined = dimension_join(
        dated_sales,
        stock,
        on=[("ProductID", "__snap_product"), ("SalesDateOnly", "SnapshotDay")],
        how="left",
        spread_by="SalesID",
        only=F.col(STOCK_LOAD) <= F.col(STOCK_KNOWN) if numbered else None,
        few_rows=few_sales,
    )
    # A snapshot that matches has the sale's day as its text, so the text need not move with it.
    day = F.when(F.col("__counted"), F.col("SalesDateOnly").cast("string"))
    return joined.withColumn("InventoryDate", day).drop("__counted", *([STOCK_LOAD] if numbered else []))


def with_dynamic_price(df: DataFrame, **rates) -> DataFrame:
    """Add ``DynamicUnitPrice`` (see ``functions.pricing.dynamic_unit_price``)."""
    return df.withColumn("DynamicUnitPrice", dynamic_unit_price(**rates))


def with_sale_amount(df: DataFrame) -> DataFrame:
    """Add ``TotalSaleAmount = (Quantity × DynamicUnitPrice) × (1 − Discount)``, unrounded."""
    return df.withColumn("TotalSaleAmount", sale_amount())


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    *,
    dims_clean: bool = False,
    few_sales: bool = False,
) -> DataFrame:
    """Clean, join and price sales: the enriched rows behind every sales report.

    ``sales`` has the six raw sales columns and may carry extra columns (for
    example ``SourceFile``), which are kept after the sixteen enriched columns.
    With ``dims_clean`` the products and snapshots are taken as already
    cleaned (the stored silver tables). ``few_sales`` says that these are a
    small batch, such as one landed file.

    Snapshots are met first: where sales have to be shuffled for that, they
    don't carry the product's texts along.
    """
    dated = parse_sales_dates(sales)
    stocked = attach_snapshots(dated, inventory, inventory_clean=dims_clean, few_sales=few_sales)
    priced = join_products(stocked, products, products_clean=dims_clean, few_sales=few_sales, keys_in=dated)
    enriched = with_sale_amount(with_dynamic_price(priced))
    extras = _extra_columns(sales, [*ENRICHED_COLUMNS, STOCK_KNOWN])
    return enriched.select(*ENRICHED_COLUMNS, *extras)


def held_snapshots(inventory: DataFrame) -> DataFrame:
    """Each dated snapshot row once per day for which it is the product's latest, as ``StockDay``.

    It holds until the product's next snapshot, or else up to the newest
    snapshot day of all products: about one row per product and calendar day.
    A window per product orders its distinct snapshot days.
    """
    snaps = dated_snapshots(inventory)
    days = snaps.select("ProductID", "SnapshotDay").distinct()
    following = F.lead("SnapshotDay").over(Window.partitionBy("ProductID").orderBy("SnapshotDay"))
    spans = days.withColumn("__until", F.coalesce(F.date_sub(following, 1), days.agg(F.max("SnapshotDay")).scalar()))
    held = spans.select("ProductID", "SnapshotDay", F.explode(F.sequence("SnapshotDay", "__until")).alias("StockDay"))
    return snaps.join(held, ["ProductID", "SnapshotDay"], "inner")


def asof_enrich_sales(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich sales from the latest snapshot on or before the sale day (not only the same day).

    Day validity, priced products, stock flooring and the price and amount
    rules are those of ``enrich_sales``. Each sale meets every snapshot row of
    its product on that latest day; a product with no earlier snapshot leaves
    the stock columns NULL. Snapshots with unpadded dates are ignored.

    Snapshots are spread over the days they hold for, so a sale is compared
    only with the rows it takes. Sales after the newest snapshot day look that day up.
    """
    newest = dated_snapshots(inventory).agg(F.max("SnapshotDay")).scalar()
    priced = join_products(parse_sales_dates(sales), products).withColumn("__stock_day", F.least("SalesDateOnly", newest))
    held = held_snapshots(inventory).select(F.col("ProductID").alias("__snap_product"), "StockDay", *SNAPSHOT_COLUMNS)
    joined = dimension_join(
        priced, held, on=[("ProductID", "__snap_product"), ("__stock_day", "StockDay")], how="left", spread_by="SalesID"
    )
    priced_rows = with_sale_amount(with_dynamic_price(joined))
    extras = _extra_columns(sales, ENRICHED_COLUMNS)
    return priced_rows.select(*ENRICHED_COLUMNS, *extras)
