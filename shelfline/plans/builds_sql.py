"""Reference SQL (DuckDB dialect) for what the build jobs store, over the raw-table views."""

from __future__ import annotations

from shelfline.plans.reports_sql import CLEAN_PRODUCTS_SQL, ENRICH_SALES_SQL, LATEST_INVENTORY_RISK_SQL, SALE_DAY, WITH_LANDED

# Row counts of the five bronze tables: equal to their sources'.
BRONZE_ROW_COUNTS_SQL = """SELECT 'bronze_sales' AS table_name, count(*) AS row_count FROM sales_history
UNION ALL SELECT 'bronze_products', count(*) FROM products
UNION ALL SELECT 'bronze_customers', count(*) FROM customers
UNION ALL SELECT 'bronze_suppliers', count(*) FROM suppliers
UNION ALL SELECT 'bronze_inventory', count(*) FROM inventory"""

# Row counts of the three silver tables after a full build.
SILVER_ROW_COUNTS_SQL = f"""SELECT 'silver_products' AS table_name, count(*) AS row_count FROM ({CLEAN_PRODUCTS_SQL})
UNION ALL SELECT 'silver_inventory', count(*) FROM inventory
UNION ALL SELECT 'silver_sales_enriched', count(*) FROM ({ENRICH_SALES_SQL})"""

# The snapshot table stored, overwritten and read back: exactly its rows, once.
INVENTORY_ROUNDTRIP_SQL = "SELECT InventoryDate, ProductID, StockLevel, ReorderLevel FROM inventory"

# Stock and price of each product now: the latest snapshot less the sales of later days, each sale once.
CURRENT_PRICE_LIST_SQL = f"""WITH latest AS ({LATEST_INVENTORY_RISK_SQL}),
lines AS (
  SELECT DISTINCT SalesID, NULL AS SourceFile, ProductID, Quantity, {SALE_DAY} AS SoldOn FROM sales_history
  UNION ALL SELECT DISTINCT SalesID, SourceFile, ProductID, Quantity, {SALE_DAY} FROM sales_landed),
since AS (
  SELECT l.ProductID, sum(s.Quantity) AS units FROM latest l JOIN lines s ON s.ProductID = l.ProductID
  WHERE s.SoldOn > CAST(l.InventoryDate AS DATE) GROUP BY l.ProductID),
now AS (
  SELECT p.ProductID, p.BasePrice, l.InventoryDate, l.StockLevel, l.ReorderLevel,
         CASE WHEN l.InventoryDate IS NOT NULL THEN CAST(coalesce(s.units, 0) AS BIGINT) END AS UnitsSince
  FROM ({CLEAN_PRODUCTS_SQL}) p LEFT JOIN latest l USING (ProductID) LEFT JOIN since s USING (ProductID)),
stocked AS (SELECT *, CASE WHEN StockLevel - UnitsSince < 0 THEN 0 ELSE StockLevel - UnitsSince END AS CurrentStock FROM now)
SELECT *, CASE WHEN CurrentStock < ReorderLevel THEN BasePrice * 1.2e0 WHEN CurrentStock > 2 * ReorderLevel THEN BasePrice * 0.9e0
       ELSE BasePrice END AS CurrentPrice FROM stocked"""

# After a correct load every delivered row of every source is accounted for.
LOAD_RECONCILIATION_SQL = f"""{WITH_LANDED},
raw AS (SELECT 'sales_history' AS Source, count(*) AS delivered, 0 AS repeated FROM sales_history HAVING count(*) > 0
        UNION ALL SELECT SourceFile, count(*), count(*) - count(DISTINCT SalesID) FROM sales_landed GROUP BY SourceFile),
fate AS (
  SELECT coalesce(d.SourceFile, 'sales_history') AS Source, d.SalesDateOnly IS NULL AS undated, p.ProductID IS NULL AS unpriced,
         (SELECT count(*) FROM inv i WHERE i.ProductID = d.ProductID AND i.InventoryDate = strftime(d.SalesDateOnly, '%Y-%m-%d')) AS snapshots
  FROM dated d LEFT JOIN priced p ON p.ProductID = d.ProductID),
counted AS (
  SELECT Source, count(*) FILTER (undated) AS UndatedRows, count(*) FILTER (NOT undated AND unpriced) AS UnpricedRows,
         CAST(coalesce(sum(greatest(snapshots - 1, 0)) FILTER (NOT undated AND NOT unpriced), 0) AS BIGINT) AS ExtraRows
  FROM fate GROUP BY Source),
stored AS (SELECT coalesce(SourceFile, 'sales_history') AS Source, count(*) AS StoredRows FROM enr GROUP BY ALL)
SELECT Source, delivered AS DeliveredRows, CAST(repeated AS BIGINT) AS RepeatedRows, UndatedRows, UnpricedRows, ExtraRows,
       coalesce(StoredRows, 0) AS StoredRows, CAST(0 AS BIGINT) AS MissingRows
FROM raw JOIN counted USING (Source) LEFT JOIN stored USING (Source)"""

# What the enriched sales table holds of each source, each landed line once.
STORED_SALES_BY_SOURCE_SQL = f"""{WITH_LANDED}
SELECT coalesce(SourceFile, 'sales_history') AS Source, count(*) AS StoredRows, CAST(sum(Quantity) AS BIGINT) AS Units,
       sum(TotalSaleAmount) AS Revenue
FROM enr GROUP BY ALL"""
