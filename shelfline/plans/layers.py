"""The layered build: raw files -> bronze -> silver -> gold tables.

* bronze: the five raw tables copied unchanged (``bronze_sales`` etc.);
* silver: cleaned products and snapshots, and every valid sale enriched with
  its same-day price (``silver_sales_enriched``), partitioned by ``LoadPart``
  (NULL for the history) so each landed file can be replaced on its own
  (see ``plans.compaction``);
* product catalogues and stock files delivered after the build are kept in
  bronze too (``plans.dimensions``) and take part in every later build;
* gold: the daily sales summary and the per-snapshot stock risk table, plus
  ``gold_daily_partials``, the per-batch sums the summary is refreshed from.

Each layer reads the stored tables of the layer before it, and every write
replaces its table, so a rerun leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, functions as F

from shelfline.operators import catalogue, cleaning, enrichment, reports, stock
from shelfline.operators.enrichment import STOCK_KNOWN, STOCK_LOAD
from shelfline.operators.joins import dimension_join
from shelfline.plans.compaction import BATCH, PART, finish_merge
from shelfline.sources.raw import RawTables
from shelfline.sources.tables import Lakehouse

# Raw table -> bronze table.
BRONZE_TABLES = {
    "sales_history": "bronze_sales",
    "products": "bronze_products",
    "customers": "bronze_customers",
    "suppliers": "bronze_suppliers",
    "inventory": "bronze_inventory",
}
BRONZE_LANDED = "bronze_sales_landed"
SILVER_TABLES = ["silver_products", "silver_inventory", "silver_sales_enriched"]
ENRICHED = "silver_sales_enriched"
PARTIALS = "gold_daily_partials"
GOLD_DAILY = "gold_sales_daily"
GOLD_RISK = "gold_inventory_risk"
# One row per applied landed file, with the stock deliveries known by then.
FILE_LOG = "landed_file_log"
# Tables with a part per landed file, in the order in which a load writes them.
LANDED_TABLES = [BRONZE_LANDED, ENRICHED, PARTIALS, FILE_LOG]
# Catalogues delivered after the first, and the dated product versions made from all of them.
BRONZE_CATALOGUES = "bronze_product_catalogues"
PRODUCT_VERSIONS = "silver_product_versions"
# Stock files delivered after the build, numbered in order of arrival.
BRONZE_STOCK = "bronze_inventory_landed"
STOCK_LOG = "stock_file_log"
STOCK_BATCH = "StockFile"
# IDs of customers whose data was erased on request.
ERASED = "erased_customers"


def run_concurrently(steps: list[Callable[[], None]]) -> None:
    """Run independent write steps as concurrent Spark jobs; the first failure is raised.

    Small independent writes (bronze copies, dimension tables) then share the
    cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def erased_customers(lake: Lakehouse) -> DataFrame:
    """IDs of the customers that must not be stored (see ``plans.erasure``)."""
    if not lake.has_table(ERASED):
        return lake.spark.createDataFrame([], "CustomerID long")
    return lake.read(ERASED)


def without_erased_buyers(lake: Lakehouse, sales: DataFrame) -> DataFrame:
    """The same sales with ``CustomerID`` NULL where that customer was erased."""
    if not lake.has_table(ERASED):
        return sales
    erased = erased_customers(lake).select("CustomerID", F.lit(True).alias("__erased"))
    marked = dimension_join(sales, erased, on=[("CustomerID", "CustomerID")], how="left", spread_by="SalesID")
    buyer = F.when(F.col("__erased").isNull(), F.col("CustomerID"))
    return marked.withColumn("CustomerID", buyer).select(*sales.columns)


def build_bronze(raw: RawTables, lake: Lakehouse) -> DataFrame:
    """Copy the five raw tables into bronze; returns (table_name, row_count).

    The copies are unchanged but for customers who were erased from this lakehouse.
    """
    lake.ensure_namespace()

    def source_rows(source: str) -> DataFrame:
        rows = raw.read(source)
        if source == "sales_history":
            return without_erased_buyers(lake, rows)
        if source == "customers" and lake.has_table(ERASED):
            return rows.join(erased_customers(lake), "CustomerID", "left_anti").select(*rows.columns)
        return rows

    run_concurrently(
        [lambda s=source, t=table: lake.overwrite(source_rows(s), t) for source, table in BRONZE_TABLES.items()]
    )
    return lake.row_counts(list(BRONZE_TABLES.values()))


def bronze_snapshots(lake: Lakehouse) -> DataFrame:
    """Raw snapshots of the build (delivery 0) and of every stock file loaded since."""
    built = lake.read("bronze_inventory").withColumns(
        {STOCK_LOAD: F.lit(0).cast("long"), STOCK_BATCH: F.lit(None).cast("string")}
    )
    return built.unionByName(lake.read(BRONZE_STOCK)) if lake.has_table(BRONZE_STOCK) else built


def build_silver_products(lake: Lakehouse) -> None:
    """Write ``silver_products``, the priced products valid now, and all dated versions if there are several catalogues."""
    products = lake.read("bronze_products")
    if lake.has_table(BRONZE_CATALOGUES):
        first = products.withColumn(catalogue.VALID_FROM, F.lit(None).cast("date"))
        versions = catalogue.product_versions(first.unionByName(lake.read(BRONZE_CATALOGUES)))
        lake.overwrite(versions, PRODUCT_VERSIONS, replace_schema=True)
        now = lake.read(PRODUCT_VERSIONS).where(F.col(catalogue.VALID_UNTIL).isNull())
        products = now.select(*products.columns)
    lake.overwrite(cleaning.clean_products(products), "silver_products")


def build_silver_dimensions(lake: Lakehouse) -> None:
    """Write ``silver_products`` and ``silver_inventory`` from what bronze holds.

    ``silver_inventory`` has one partition per stock file, so each can be replaced.
    """
    lake.ensure_namespace()

    def snapshots() -> None:
        lake.overwrite(
            cleaning.clean_inventory(bronze_snapshots(lake)), "silver_inventory", partition_by=STOCK_BATCH, replace_schema=True
        )

    run_concurrently([lambda: build_silver_products(lake), snapshots])


def priced_products(lake: Lakehouse) -> DataFrame:
    """What sales take their list prices from: the dated versions where there are any, else ``silver_products``."""
    if lake.has_table(PRODUCT_VERSIONS):
        return cleaning.clean_products(lake.read(PRODUCT_VERSIONS))
    return lake.read("silver_products")


def stored_sales(lake: Lakehouse, table: str) -> DataFrame:
    """The sales in ``bronze_sales_landed`` or ``silver_sales_enriched``, without the part that they are stored in."""
    return lake.read(table).drop(PART)


def finish_merges(lake: Lakehouse) -> None:
    """Complete what a stopped merge of stored files has left half done."""
    for table in LANDED_TABLES:
        finish_merge(lake, table)


def bronze_sales_with_landed(lake: Lakehouse) -> DataFrame:
    """Bronze history sales (SourceFile NULL) plus the raw lines of every applied landed file."""
    history = lake.read("bronze_sales").withColumns({c: F.lit(None).cast("string") for c in (BATCH, PART)})
    if lake.has_table(BRONZE_LANDED):
        return history.unionByName(lake.read(BRONZE_LANDED), allowMissingColumns=True)
    return history


def with_known_stock(lake: Lakehouse, sales: DataFrame) -> DataFrame:
    """Add the last stock delivery that was known when each sale was first priced, if any came after the build.

    A rebuild then gives every sale the price it had, also where stock files arrived later.
    """
    if not lake.has_table(STOCK_LOG):
        return sales
    if not lake.has_table(FILE_LOG):
        return sales.withColumn(STOCK_KNOWN, F.lit(0).cast("long"))
    log = lake.read(FILE_LOG).select(F.col(BATCH).alias("__logged"), STOCK_KNOWN)
    joined = dimension_join(sales, log, on=[(BATCH, "__logged")], how="left", spread_by="SalesID")
    return joined.withColumn(STOCK_KNOWN, F.coalesce(STOCK_KNOWN, F.lit(0).cast("long")))


def build_silver(lake: Lakehouse) -> DataFrame:
    """Clean the dimensions and enrich all bronze sales; returns (table_name, row_count).

    The enriched sales are joined to the stored silver dimensions, so the
    cleaning runs once. Landed files kept in bronze are enriched again too,
    so a rebuild never loses applied files; merged ones stay merged.
    """
    finish_merges(lake)
    build_silver_dimensions(lake)
    enriched = enrichment.enrich_sales(
        with_known_stock(lake, bronze_sales_with_landed(lake)), priced_products(lake), lake.read("silver_inventory"), dims_clean=True
    )
    lake.overwrite(enriched, ENRICHED, partition_by=PART, replace_schema=True)
    return lake.row_counts(SILVER_TABLES)


def refresh_daily_summary(lake: Lakehouse) -> None:
    """Rewrite ``gold_sales_daily`` (rows and shape) from the stored per-batch partial sums."""
    lake.overwrite(reports.summary_from_partials(lake.read(PARTIALS)), GOLD_DAILY, replace_schema=True)


def refresh_inventory_risk(lake: Lakehouse) -> None:
    """Rewrite ``gold_inventory_risk``, one row per stored snapshot."""
    snapshots = lake.read("silver_inventory").drop(STOCK_LOAD, STOCK_BATCH)
    lake.overwrite(stock.inventory_risk(snapshots), GOLD_RISK, replace_schema=True)


def build_gold(lake: Lakehouse) -> DataFrame:
    """Write the partial sums, the daily summary and the risk table; returns the summary, newest first."""
    def summary() -> None:
        partials = reports.daily_partials(lake.read(ENRICHED), BATCH, PART)
        lake.overwrite(partials, PARTIALS, partition_by=PART, replace_schema=True)
        refresh_daily_summary(lake)

    run_concurrently([summary, lambda: refresh_inventory_risk(lake)])
    return daily_summary_table(lake)


def daily_summary_table(lake: Lakehouse) -> DataFrame:
    """The stored daily summary, newest day first (a stored table itself promises no order)."""
    return lake.read(GOLD_DAILY).orderBy(F.desc("SalesDateOnly"))


def build_all(raw: RawTables, lake: Lakehouse) -> DataFrame:
    """Bronze, silver and gold in order, each from the stored layer before; returns the summary."""
    build_bronze(raw, lake)
    build_silver(lake)
    return build_gold(lake)
