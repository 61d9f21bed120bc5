"""Reference SQL (DuckDB dialect) for the report jobs, used by the tests as an oracle.

Each constant states in plain SQL what the job of the same name returns,
over views named after the raw tables (``sales_history``, ``products``, ...).
They follow the rules literally (for example, snapshots match on date text)
and so check the Spark plans, which take cheaper but equivalent routes.
"""

from __future__ import annotations

# Valid sale day: first ten characters a real yyyy-MM-dd date, followed by nothing, a blank or 'T'.
_DAY = """CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              AND (length({c}) = 10 OR substr({c}, 11, 1) IN (' ', 'T'))
         THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"""

SALE_DAY = _DAY.format(c="SalesDate")

# Zero-padded snapshot date text as a date.
_SNAP_DAY = """CASE WHEN regexp_matches(InventoryDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(InventoryDate, '%Y-%m-%d') AS DATE) END"""


def _enriched_ctes(sales: str = "sales_history", extra: str = "") -> str:
    """CTEs ``dated``, ``priced``, ``inv`` and ``enr`` (the enriched rows) over ``sales``."""
    return f"""
dated AS (
  SELECT SalesID, SalesDate, ProductID, CustomerID, Quantity, Discount{extra},
         {_DAY.format(c="SalesDate")} AS SalesDateOnly
  FROM {sales}),
priced AS (SELECT * FROM products WHERE BasePrice IS NOT NULL AND NOT isnan(BasePrice)),
inv AS (SELECT InventoryDate, ProductID,
               CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel, ReorderLevel
        FROM inventory),
joined AS (
  SELECT s.ProductID, s.SalesID, s.SalesDate, s.CustomerID, s.Quantity, s.Discount, s.SalesDateOnly,
         p.ProductName, p.Category, p.BasePrice, p.SupplierID,
         i.InventoryDate, i.StockLevel, i.ReorderLevel{extra.replace(", ", ", s.")}
  FROM dated s
  JOIN priced p ON s.ProductID = p.ProductID
  LEFT JOIN inv i ON i.ProductID = s.ProductID AND i.InventoryDate = strftime(s.SalesDateOnly, '%Y-%m-%d')
  WHERE s.SalesDateOnly IS NOT NULL),
priced_rows AS (
  SELECT *, CASE WHEN StockLevel < ReorderLevel THEN BasePrice * 1.2e0
                 WHEN StockLevel > ReorderLevel * 2 THEN BasePrice * 0.9e0
                 ELSE BasePrice END AS DynamicUnitPrice
  FROM joined),
enr AS (SELECT *, (Quantity * DynamicUnitPrice) * (1 - Discount) AS TotalSaleAmount FROM priced_rows)"""


ENRICHED = "WITH" + _enriched_ctes()

# History plus each landed line once; SourceFile NULL for history.
WITH_LANDED = (
    "WITH all_sales AS (SELECT *, CAST(NULL AS VARCHAR) AS SourceFile FROM sales_history "
    "UNION ALL SELECT * FROM (SELECT DISTINCT * FROM sales_landed)),"
    + _enriched_ctes("all_sales", ", SourceFile")
)

_MEASURES = "count(*) AS sale_rows, sum(Quantity) AS units, sum(TotalSaleAmount) AS revenue"

_DAILY = """SELECT SalesDateOnly, sum(TotalSaleAmount) AS DailyRevenue, CAST(sum(Quantity) AS BIGINT) AS UnitsSold,
       avg(DynamicUnitPrice) AS AverageSellingPrice
FROM enr GROUP BY SalesDateOnly"""

CLEAN_PRODUCTS_SQL = "SELECT * FROM products WHERE BasePrice IS NOT NULL AND NOT isnan(BasePrice)"

CLEAN_INVENTORY_SQL = """SELECT InventoryDate, ProductID, CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel,
       ReorderLevel FROM inventory"""

DROP_SENTINEL_DATES_SQL = "SELECT * FROM sales_history WHERE SalesDate IS NOT NULL AND SalesDate <> 'Invalid_Date_String'"

PARSE_SALES_DATES_SQL = f"""SELECT * FROM (SELECT *, {_DAY.format(c="SalesDate")} AS SalesDateOnly FROM sales_history)
WHERE SalesDateOnly IS NOT NULL"""

JOIN_PRODUCTS_SQL = ENRICHED + """
SELECT s.ProductID, s.SalesID, s.SalesDate, s.CustomerID, s.Quantity, s.Discount, s.SalesDateOnly,
       p.ProductName, p.Category, p.BasePrice, p.SupplierID
FROM dated s JOIN priced p ON s.ProductID = p.ProductID WHERE s.SalesDateOnly IS NOT NULL"""

JOIN_INVENTORY_SQL = ENRICHED + "\nSELECT * FROM joined"

DYNAMIC_PRICE_SQL = ENRICHED + """
SELECT SalesID, SalesDateOnly, ProductID, BasePrice, StockLevel, ReorderLevel, DynamicUnitPrice FROM enr"""

SALE_AMOUNT_SQL = ENRICHED + """
SELECT SalesID, SalesDateOnly, ProductID, Quantity, Discount, DynamicUnitPrice, TotalSaleAmount FROM enr"""

ENRICH_SALES_SQL = ENRICHED + "\nSELECT * FROM enr"

INVENTORY_RISK_SQL = f"""SELECT *, CASE WHEN StockLevel <= 0 THEN 'OUT OF STOCK' WHEN StockLevel < ReorderLevel THEN 'HIGH RISK'
       ELSE 'HEALTHY' END AS RiskStatus FROM ({CLEAN_INVENTORY_SQL})"""

DAILY_SALES_SQL = ENRICHED + "\n" + _DAILY + "\nORDER BY SalesDateOnly DESC"

DAILY_SALES_WITH_LANDED_SQL = WITH_LANDED + "\n" + _DAILY + "\nORDER BY SalesDateOnly DESC"

PRODUCT_SALES_SUMMARY_SQL = ENRICHED + f"""
SELECT ProductID, {_MEASURES}, avg(DynamicUnitPrice) AS avg_unit_price, min(SalesDateOnly) AS first_day,
       max(SalesDateOnly) AS last_day, count(DISTINCT SalesDateOnly) AS active_days
FROM enr GROUP BY ProductID"""

CUSTOMER_SPEND_SUMMARY_SQL = ENRICHED + f"""
SELECT CustomerID, {_MEASURES}, min(SalesDateOnly) AS first_day, max(SalesDateOnly) AS last_day,
       count(DISTINCT SalesDateOnly) AS active_days
FROM enr WHERE CustomerID IS NOT NULL GROUP BY CustomerID"""

CUSTOMER_FIRST_PURCHASE_COHORTS_SQL = ENRICHED + """,
per_customer AS (SELECT CustomerID, min(SalesDateOnly) AS cohort_day, max(SalesDateOnly) AS last_day,
                        sum(TotalSaleAmount) AS revenue FROM enr WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT cohort_day, count(*) AS customers, count(*) FILTER (WHERE last_day > cohort_day) AS returning,
       sum(revenue) AS revenue
FROM per_customer GROUP BY cohort_day"""

DISCOUNT_IMPACT_SQL = ENRICHED + """
SELECT Discount, count(*) AS sale_rows, sum(Quantity) AS units, sum(Quantity * DynamicUnitPrice) AS gross,
       sum(TotalSaleAmount) AS net FROM enr GROUP BY Discount"""

_HOUR = """CASE WHEN substr(SalesDate, 11, 1) IN (' ', 'T')
              AND regexp_matches(substr(SalesDate, 12, 8), '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              AND CAST(substr(SalesDate, 12, 2) AS INT) BETWEEN 0 AND 23
              AND CAST(substr(SalesDate, 15, 2) AS INT) BETWEEN 0 AND 59
              AND CAST(substr(SalesDate, 18, 2) AS INT) BETWEEN 0 AND 59
         THEN CAST(substr(SalesDate, 12, 2) AS INT) END"""

HOURLY_SALES_PROFILE_SQL = ENRICHED + f"""
SELECT {_HOUR} AS sale_hour, {_MEASURES} FROM enr GROUP BY 1"""

WEEKLY_SALES_ROLLUP_SQL = ENRICHED + f"""
SELECT CAST(date_trunc('week', SalesDateOnly) AS DATE) AS week_start, {_MEASURES},
       count(DISTINCT SalesDateOnly) AS active_days
FROM enr GROUP BY 1"""

CATEGORY_DAY_ROLLUP_SQL = ENRICHED + f""",
per_cat AS (SELECT SalesDateOnly, lower(trim(Category)) AS category, {_MEASURES} FROM enr GROUP BY 1, 2)
SELECT CASE grouping(SalesDateOnly, category) WHEN 0 THEN 'day_category' WHEN 1 THEN 'day' ELSE 'total' END
         AS grouping_level,
       SalesDateOnly, category, sum(sale_rows) AS sale_rows, sum(units) AS units, sum(revenue) AS revenue
FROM per_cat GROUP BY ROLLUP (SalesDateOnly, category)"""

ROLLING_7DAY_REVENUE_SQL = ENRICHED + f""",
daily AS ({_DAILY})
SELECT d.SalesDateOnly, d.DailyRevenue, sum(w.DailyRevenue) AS revenue_7d, count(*) AS days_in_window
FROM daily d JOIN daily w ON w.SalesDateOnly BETWEEN d.SalesDateOnly - INTERVAL 6 DAY AND d.SalesDateOnly
GROUP BY d.SalesDateOnly, d.DailyRevenue"""

DAY_OVER_DAY_REVENUE_CHANGE_SQL = ENRICHED + f""",
daily AS ({_DAILY})
SELECT d.SalesDateOnly, d.DailyRevenue, p.DailyRevenue AS prev_revenue, d.DailyRevenue - p.DailyRevenue AS revenue_change,
       CASE WHEN p.DailyRevenue <> 0 THEN (d.DailyRevenue - p.DailyRevenue) / p.DailyRevenue END AS pct_change
FROM daily d LEFT JOIN daily p ON p.SalesDateOnly = d.SalesDateOnly - INTERVAL 1 DAY"""

STOCKOUT_SALES_SQL = ENRICHED + f"""
SELECT SalesDateOnly, ProductID, {_MEASURES} FROM enr WHERE StockLevel = 0 GROUP BY 1, 2"""

PRICE_TIER_DAILY_MIX_SQL = ENRICHED + f"""
SELECT SalesDateOnly, CASE WHEN StockLevel < ReorderLevel THEN 'markup' WHEN StockLevel > ReorderLevel * 2 THEN 'markdown'
       ELSE 'base' END AS price_tier, {_MEASURES}
FROM enr GROUP BY 1, 2"""

PRICING_UPLIFT_DAILY_SQL = ENRICHED + """
SELECT SalesDateOnly, sum(TotalSaleAmount) AS dynamic_revenue, sum(Quantity * BasePrice * (1 - Discount)) AS list_revenue,
       sum(TotalSaleAmount) - sum(Quantity * BasePrice * (1 - Discount)) AS uplift
FROM enr WHERE TotalSaleAmount IS NOT NULL GROUP BY 1"""

REVENUE_BY_CATEGORY_DAILY_SQL = ENRICHED + f"""
SELECT SalesDateOnly, lower(trim(Category)) AS category, {_MEASURES} FROM enr GROUP BY 1, 2"""

REVENUE_BY_SUPPLIER_COUNTRY_SQL = ENRICHED + f"""
SELECT upper(trim(s.Country)) AS country, count(*) AS sale_rows, sum(e.Quantity) AS units, sum(e.TotalSaleAmount) AS revenue
FROM enr e LEFT JOIN suppliers s ON s.SupplierID = e.SupplierID GROUP BY 1"""

REVENUE_BY_CUSTOMER_SEGMENT_SQL = ENRICHED + """
SELECT lower(trim(c.Segment)) AS segment, count(*) AS sale_rows, sum(e.Quantity) AS units,
       sum(e.TotalSaleAmount) AS revenue, count(DISTINCT e.CustomerID) AS customers
FROM enr e LEFT JOIN customers c ON c.CustomerID = e.CustomerID GROUP BY 1"""

TOP_PRODUCTS_DAILY_SQL = ENRICHED + """,
per_product AS (SELECT SalesDateOnly, ProductID, sum(TotalSaleAmount) AS revenue, sum(Quantity) AS units
                FROM enr GROUP BY 1, 2 HAVING sum(TotalSaleAmount) IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY SalesDateOnly ORDER BY revenue DESC, ProductID) AS INT)
                  AS position FROM per_product)
SELECT SalesDateOnly, position, ProductID, revenue, units FROM ranked WHERE position <= 10"""

SNAPSHOT_COVERAGE_SQL = ENRICHED + """
SELECT SalesDateOnly, count(*) AS sale_rows, count(InventoryDate) AS matched_rows,
       count(*) - count(InventoryDate) AS unmatched_rows,
       count(DISTINCT CASE WHEN InventoryDate IS NULL THEN ProductID END) AS products_unmatched
FROM enr GROUP BY 1"""

ASOF_DYNAMIC_PRICE_SQL = f"""WITH all_sales AS (SELECT *, CAST(NULL AS VARCHAR) AS SourceFile FROM sales_history
  UNION ALL SELECT * FROM (SELECT DISTINCT * FROM sales_landed)),
dated AS (SELECT *, {_DAY.format(c="SalesDate")} AS SalesDateOnly FROM all_sales),
priced AS (SELECT * FROM products WHERE BasePrice IS NOT NULL AND NOT isnan(BasePrice)),
snaps AS (SELECT InventoryDate, ProductID, CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel,
                 ReorderLevel, {_SNAP_DAY} AS SnapshotDay FROM inventory),
valid_snaps AS (SELECT * FROM snaps WHERE SnapshotDay IS NOT NULL),
sales AS (SELECT s.*, p.BasePrice FROM dated s JOIN priced p ON s.ProductID = p.ProductID WHERE s.SalesDateOnly IS NOT NULL),
as_of_day AS (SELECT s.*, (SELECT max(v.SnapshotDay) FROM valid_snaps v WHERE v.ProductID = s.ProductID
                      AND v.SnapshotDay <= s.SalesDateOnly) AS AsOfDay FROM sales s),
joined AS (SELECT a.*, v.InventoryDate, v.StockLevel, v.ReorderLevel FROM as_of_day a
           LEFT JOIN valid_snaps v ON v.ProductID = a.ProductID AND v.SnapshotDay = a.AsOfDay),
priced_rows AS (SELECT *, CASE WHEN StockLevel < ReorderLevel THEN BasePrice * 1.2e0
                 WHEN StockLevel > ReorderLevel * 2 THEN BasePrice * 0.9e0 ELSE BasePrice END AS DynamicUnitPrice FROM joined)
SELECT SalesID, SourceFile, SalesDateOnly, ProductID, Quantity, InventoryDate, StockLevel, ReorderLevel, DynamicUnitPrice,
       (Quantity * DynamicUnitPrice) * (1 - Discount) AS TotalSaleAmount
FROM priced_rows"""

DAILY_SALES_ASOF_SQL = f"""WITH priced_sales AS ({ASOF_DYNAMIC_PRICE_SQL})
SELECT SalesDateOnly, sum(TotalSaleAmount) AS DailyRevenue, CAST(sum(Quantity) AS BIGINT) AS UnitsSold,
       avg(DynamicUnitPrice) AS AverageSellingPrice
FROM priced_sales GROUP BY SalesDateOnly ORDER BY SalesDateOnly DESC"""

# -- stock ------------------------------------------------------------------------------

_DAY_STOCK = f"""day_stock AS (
  SELECT ProductID, SnapshotDay, min(CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END) AS StockLevel
  FROM (SELECT *, {_SNAP_DAY} AS SnapshotDay FROM inventory) WHERE SnapshotDay IS NOT NULL GROUP BY 1, 2)"""

_LATEST = f"""latest AS (
  SELECT ProductID, InventoryDate, StockLevel, ReorderLevel,
         CASE WHEN StockLevel <= 0 THEN 'OUT OF STOCK' WHEN StockLevel < ReorderLevel THEN 'HIGH RISK' ELSE 'HEALTHY' END
           AS RiskStatus
  FROM (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY SnapshotDay DESC, StockLevel ASC NULLS LAST,
                                     ReorderLevel DESC NULLS LAST) AS rn
        FROM (SELECT InventoryDate, ProductID, CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel,
                     ReorderLevel, {_SNAP_DAY} AS SnapshotDay FROM inventory) WHERE SnapshotDay IS NOT NULL)
  WHERE rn = 1)"""

LATEST_INVENTORY_RISK_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

RISK_STATUS_DAILY_COUNTS_SQL = f"""SELECT InventoryDate, RiskStatus, count(*) AS snapshot_rows FROM ({INVENTORY_RISK_SQL})
GROUP BY 1, 2"""

STOCK_DAY_OVER_DAY_CHANGE_SQL = f"""WITH {_DAY_STOCK}
SELECT ProductID, SnapshotDay AS InventoryDate, StockLevel,
       lag(SnapshotDay) OVER w AS prev_date, lag(StockLevel) OVER w AS prev_stock,
       StockLevel - lag(StockLevel) OVER w AS stock_change
FROM day_stock WINDOW w AS (PARTITION BY ProductID ORDER BY SnapshotDay)"""

OUT_OF_STOCK_STREAKS_SQL = f"""WITH {_DAY_STOCK},
out_days AS (SELECT ProductID, SnapshotDay,
                    SnapshotDay - CAST(row_number() OVER (PARTITION BY ProductID ORDER BY SnapshotDay) AS INTEGER) AS island
             FROM day_stock WHERE StockLevel = 0)
SELECT ProductID, min(SnapshotDay) AS streak_start, max(SnapshotDay) AS streak_end, count(*) AS days
FROM out_days GROUP BY ProductID, island"""

DUPLICATE_SNAPSHOT_KEYS_SQL = """SELECT InventoryDate, ProductID, count(*) AS snapshot_rows, count(DISTINCT StockLevel) AS distinct_stock
FROM inventory GROUP BY 1, 2 HAVING count(*) > 1"""

STOCK_VALUE_DAILY_SQL = f"""SELECT SnapshotDay AS InventoryDate, count(DISTINCT i.ProductID) AS products,
       sum(i.StockLevel) AS units_on_hand, sum(i.StockLevel * p.BasePrice) AS stock_value
FROM (SELECT ProductID, CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END AS StockLevel, {_SNAP_DAY} AS SnapshotDay
      FROM inventory) i
JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.ProductID = i.ProductID
WHERE SnapshotDay IS NOT NULL GROUP BY 1"""

DAYS_OF_COVER_SQL = ENRICHED + f""", {_LATEST},
recent AS (SELECT l.ProductID, sum(e.Quantity) AS recent_units FROM latest l JOIN enr e ON e.ProductID = l.ProductID
           AND e.SalesDateOnly BETWEEN CAST(l.InventoryDate AS DATE) - INTERVAL 6 DAY AND CAST(l.InventoryDate AS DATE)
           GROUP BY 1)
SELECT l.ProductID, l.InventoryDate, l.StockLevel, coalesce(r.recent_units, 0) / 7.0e0 AS avg_daily_units,
       CASE WHEN l.StockLevel IS NOT NULL AND coalesce(r.recent_units, 0) > 0
            THEN l.StockLevel / (coalesce(r.recent_units, 0) / 7.0e0) END AS days_of_cover
FROM latest l LEFT JOIN recent r ON r.ProductID = l.ProductID"""

REORDER_ALERTS_SQL = ENRICHED + f""", {_LATEST},
recent AS (SELECT l.ProductID, sum(e.Quantity) AS recent_units FROM latest l JOIN enr e ON e.ProductID = l.ProductID
           AND e.SalesDateOnly BETWEEN CAST(l.InventoryDate AS DATE) - INTERVAL 6 DAY AND CAST(l.InventoryDate AS DATE)
           GROUP BY 1)
SELECT l.ProductID, l.InventoryDate, l.StockLevel, l.ReorderLevel, l.RiskStatus,
       CAST(coalesce(r.recent_units, 0) AS BIGINT) AS units_last_7_days
FROM latest l LEFT JOIN recent r ON r.ProductID = l.ProductID
WHERE l.RiskStatus IN ('OUT OF STOCK', 'HIGH RISK')"""

SELL_THROUGH_DAILY_SQL = f"""WITH {_DAY_STOCK},
units AS (SELECT ProductID, SalesDateOnly, sum(Quantity) AS units FROM ({PARSE_SALES_DATES_SQL}) GROUP BY 1, 2)
SELECT d.ProductID, d.SnapshotDay AS InventoryDate, d.StockLevel, CAST(coalesce(u.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(u.units, 0) + d.StockLevel > 0
            THEN coalesce(u.units, 0) / (coalesce(u.units, 0) + d.StockLevel) END AS sell_through
FROM day_stock d LEFT JOIN units u ON u.ProductID = d.ProductID AND u.SalesDateOnly = d.SnapshotDay
WHERE d.StockLevel IS NOT NULL"""

STOCK_SALES_RECONCILIATION_SQL = f"""WITH counted AS (
  SELECT ProductID, {_SNAP_DAY.replace("InventoryDate", "CountDate")} AS CountedOn,
         CAST(CASE WHEN count(StockLevel) = count(*) THEN sum(StockLevel) END AS BIGINT) AS StockLevel, sum(UnitsReceived) AS received
  FROM (SELECT DISTINCT * FROM stock_counts) GROUP BY 1, 2),
changes AS (SELECT ProductID, CountedOn, StockLevel, lag(CountedOn) OVER w AS prev_date, lag(StockLevel) OVER w AS prev_stock
            FROM counted WHERE StockLevel IS NOT NULL AND CountedOn IS NOT NULL
            WINDOW w AS (PARTITION BY ProductID ORDER BY CountedOn)),
dated AS (SELECT DISTINCT SalesID, SalesDate, ProductID, CustomerID, Quantity, Discount, SourceFile, {SALE_DAY} AS SoldOn
          FROM (SELECT *, NULL AS SourceFile FROM sales_history UNION ALL SELECT * FROM sales_landed)),
gaps AS (
  SELECT *, (SELECT CAST(sum(received) AS BIGINT) FROM counted r
             WHERE r.ProductID = c.ProductID AND r.CountedOn > c.prev_date AND r.CountedOn <= c.CountedOn) AS units_received,
         CAST(coalesce((SELECT sum(Quantity) FROM dated s
             WHERE s.ProductID = c.ProductID AND s.SoldOn > c.prev_date AND s.SoldOn <= c.CountedOn), 0) AS BIGINT) AS units_sold
  FROM changes c WHERE prev_date IS NOT NULL)
SELECT ProductID, CountedOn, prev_date, prev_stock, StockLevel, units_received, units_sold,
       prev_stock + units_received - units_sold - StockLevel AS unexplained_change FROM gaps"""

PRICE_TIER_PRODUCT_RESPONSE_SQL = f"""WITH dated AS (SELECT DISTINCT * FROM ({PARSE_SALES_DATES_SQL})),
offered AS (
  SELECT ProductID, SnapshotDay, min(CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END) AS stock, max(ReorderLevel) AS reorder
  FROM (SELECT *, {_SNAP_DAY} AS SnapshotDay FROM inventory)
  WHERE SnapshotDay BETWEEN (SELECT min(SalesDateOnly) FROM dated) AND (SELECT max(SalesDateOnly) FROM dated)
    AND ProductID IN (SELECT ProductID FROM products WHERE BasePrice IS NOT NULL AND NOT isnan(BasePrice))
  GROUP BY 1, 2),
sold AS (SELECT ProductID, SalesDateOnly, count(*) AS sale_rows, sum(Quantity) AS units FROM dated GROUP BY 1, 2)
SELECT o.ProductID, CASE WHEN o.stock < o.reorder THEN 'markup' WHEN o.stock > o.reorder * 2 THEN 'markdown' ELSE 'base' END AS price_tier,
       count(*) AS days, CAST(coalesce(sum(s.sale_rows), 0) AS BIGINT) AS sale_rows, CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units,
       coalesce(sum(s.units), 0) / count(*) AS units_per_day
FROM offered o LEFT JOIN sold s ON s.ProductID = o.ProductID AND s.SalesDateOnly = o.SnapshotDay
GROUP BY 1, 2"""

SUPPLIER_RESTOCK_LEAD_TIME_SQL = f"""WITH days AS (
  SELECT ProductID, SnapshotDay, min(CASE WHEN StockLevel < 0 THEN 0 ELSE StockLevel END) AS stock,
         max(ReorderLevel) AS reorder
  FROM (SELECT *, {_SNAP_DAY} AS SnapshotDay FROM inventory) WHERE SnapshotDay IS NOT NULL GROUP BY 1, 2),
known AS (
  SELECT ProductID, SnapshotDay, stock,
         stock < last_value(reorder IGNORE NULLS) OVER (PARTITION BY ProductID ORDER BY SnapshotDay) AS below
  FROM days WHERE stock IS NOT NULL),
flagged AS (
  SELECT ProductID, SnapshotDay, below, lag(below) OVER w AS was_below,
         CASE WHEN stock > lag(stock) OVER w THEN SnapshotDay END AS rise_day
  FROM known WINDOW w AS (PARTITION BY ProductID ORDER BY SnapshotDay)),
episodes AS (
  SELECT f.ProductID, f.SnapshotDay AS below_since,
         (SELECT min(g.rise_day) FROM flagged g WHERE g.ProductID = f.ProductID AND g.SnapshotDay > f.SnapshotDay)
           AS delivery_day
  FROM flagged f WHERE f.below AND NOT f.was_below)
SELECT s.SupplierID, s.SupplierName, count(*) AS episodes, count(e.delivery_day) AS delivered,
       avg(date_diff('day', e.below_since, e.delivery_day)) AS avg_lead_days,
       CAST(max(date_diff('day', e.below_since, e.delivery_day)) AS BIGINT) AS max_lead_days
FROM episodes e JOIN products p ON p.ProductID = e.ProductID JOIN suppliers s ON s.SupplierID = p.SupplierID
GROUP BY 1, 2"""

SUPPLIER_RISK_EXPOSURE_SQL = f"""WITH {_LATEST}
SELECT s.SupplierID, s.SupplierName, count(*) FILTER (WHERE l.RiskStatus = 'OUT OF STOCK') AS out_of_stock,
       count(*) FILTER (WHERE l.RiskStatus = 'HIGH RISK') AS high_risk,
       count(*) FILTER (WHERE l.RiskStatus = 'HEALTHY') AS healthy
FROM latest l JOIN products p ON p.ProductID = l.ProductID JOIN suppliers s ON s.SupplierID = p.SupplierID
GROUP BY 1, 2"""

# -- quality -----------------------------------------------------------------------------

DATA_QUALITY_REPORT_SQL = f"""WITH s AS (
  SELECT count(*) FILTER (WHERE SalesDate IS NULL) AS null_date,
         count(*) FILTER (WHERE SalesDate = 'Invalid_Date_String') AS sentinel_date,
         count(*) FILTER (WHERE SalesDate IS NOT NULL AND SalesDate <> 'Invalid_Date_String'
                          AND ({_DAY.format(c="SalesDate")}) IS NULL) AS unparsable_date,
         count(*) FILTER (WHERE ProductID IS NULL OR ProductID NOT IN (SELECT ProductID FROM products
                                                                     WHERE ProductID IS NOT NULL)) AS unknown_product,
         count(*) FILTER (WHERE CustomerID IS NULL) AS null_customer,
         count(*) FILTER (WHERE Quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE Quantity <= 0) AS nonpositive_quantity,
         count(*) FILTER (WHERE Discount IS NULL) AS null_discount,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_history)) AS repeated_rows
  FROM sales_history),
p AS (
  SELECT count(*) FILTER (WHERE BasePrice IS NULL) AS null_price,
         count(*) FILTER (WHERE isnan(BasePrice)) AS nan_price,
         count(*) FILTER (WHERE NOT isnan(BasePrice) AND BasePrice <= 0) AS nonpositive_price,
         count(*) FILTER (WHERE Category IS NULL) AS null_category
  FROM products),
i AS (
  SELECT count(*) FILTER (WHERE StockLevel < 0) AS negative_stock,
         count(*) FILTER (WHERE StockLevel IS NULL) AS null_stock,
         count(*) FILTER (WHERE ReorderLevel IS NULL) AS null_reorder,
         count(*) FILTER (WHERE InventoryDate IS NULL
                          OR NOT regexp_matches(InventoryDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')) AS unpadded_date,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT InventoryDate, ProductID FROM inventory)) AS repeated_key_rows
  FROM inventory)
SELECT 'sales_history' AS table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows
FROM (UNPIVOT s ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)
UNION ALL SELECT 'products', check_name, CAST(failing_rows AS BIGINT)
FROM (UNPIVOT p ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)
UNION ALL SELECT 'inventory', check_name, CAST(failing_rows AS BIGINT)
FROM (UNPIVOT i ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)"""


def _orphans(name: str, child: str, key: str, parent: str, parent_key: str) -> str:
    return f"""SELECT '{name}' AS reference, count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_values
FROM {child} c WHERE {key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key})"""


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [
        _orphans("sales_history.ProductID", "sales_history", "ProductID", "products", "ProductID"),
        _orphans("sales_landed.ProductID", "sales_landed", "ProductID", "products", "ProductID"),
        _orphans("inventory.ProductID", "inventory", "ProductID", "products", "ProductID"),
        _orphans("sales_history.CustomerID", "sales_history", "CustomerID", "customers", "CustomerID"),
        _orphans("sales_landed.CustomerID", "sales_landed", "CustomerID", "customers", "CustomerID"),
        _orphans("products.SupplierID", "products", "SupplierID", "suppliers", "SupplierID"),
    ]
)

EXACT_DUPLICATE_SALES_SQL = """SELECT SalesID, SalesDate, ProductID, CustomerID, Quantity, Discount, count(*) AS copies
FROM sales_history GROUP BY ALL HAVING count(*) > 1"""

REJECTED_SALES_QUARANTINE_SQL = f"""SELECT s.*, CASE
    WHEN s.SalesDate IS NULL THEN 'missing_date'
    WHEN s.SalesDate = 'Invalid_Date_String' THEN 'sentinel_date'
    WHEN ({_DAY.format(c="s.SalesDate")}) IS NULL THEN 'unparsable_date'
    WHEN p.ProductID IS NULL THEN 'unknown_product'
    WHEN p.BasePrice IS NULL OR isnan(p.BasePrice) THEN 'unpriced_product' END AS reason
FROM sales_history s LEFT JOIN products p ON p.ProductID = s.ProductID
WHERE s.SalesDate IS NULL OR s.SalesDate = 'Invalid_Date_String' OR ({_DAY.format(c="s.SalesDate")}) IS NULL
   OR p.ProductID IS NULL OR p.BasePrice IS NULL OR isnan(p.BasePrice)"""

LOST_SALES_UNPRICED_SQL = f"""SELECT s.ProductID, CASE WHEN p.ProductID IS NULL THEN 'unknown' ELSE 'unpriced' END AS reason,
       count(*) AS sale_rows, sum(s.Quantity) AS units
FROM ({PARSE_SALES_DATES_SQL}) s LEFT JOIN products p ON p.ProductID = s.ProductID
WHERE p.ProductID IS NULL OR p.BasePrice IS NULL OR isnan(p.BasePrice)
GROUP BY 1, 2"""

PRICE_ANOMALIES_SQL = ENRICHED + """
SELECT p.ProductID, p.BasePrice, count(e.ProductID) AS sale_rows, sum(e.TotalSaleAmount) AS revenue
FROM products p LEFT JOIN enr e ON e.ProductID = p.ProductID
WHERE p.BasePrice IS NOT NULL AND NOT isnan(p.BasePrice) AND p.BasePrice <= 0
GROUP BY 1, 2"""

DIMENSION_TEXT_NORMALIZATION_SQL = """SELECT 'category' AS label_source, Category AS raw_label, lower(trim(Category)) AS clean_label,
       count(*) AS row_count FROM products GROUP BY Category
UNION ALL SELECT 'segment', Segment, lower(trim(Segment)), count(*) FROM customers GROUP BY Segment
UNION ALL SELECT 'country', Country, lower(trim(Country)), count(*) FROM suppliers GROUP BY Country"""

# -- landed files ---------------------------------------------------------------------------

_FILE_MOMENT = """CASE WHEN regexp_matches(SourceFile, '^sales_incremental_[0-9]{8}_[0-9]{6}\\.parquet$')
         THEN try_strptime(substr(SourceFile, 19, 15), '%Y%m%d_%H%M%S')
         WHEN regexp_matches(SourceFile, '^sales_incremental_[0-9]{14}\\.parquet$')
         THEN try_strptime(substr(SourceFile, 19, 14), '%Y%m%d%H%M%S') END"""

LANDED_REDELIVERY_DEDUP_SQL = "SELECT DISTINCT * FROM sales_landed"

LANDED_FILE_AUDIT_SQL = f"""WITH d AS (SELECT *, count(*) AS copies FROM sales_landed GROUP BY ALL)
SELECT SourceFile,
       CASE WHEN regexp_matches(SourceFile, '^sales_incremental_[0-9]{{8}}_[0-9]{{6}}\\.parquet$') THEN 'live'
            WHEN regexp_matches(SourceFile, '^sales_incremental_[0-9]{{14}}\\.parquet$') THEN 'manual' END AS style,
       {_FILE_MOMENT} AS file_moment,
       count(*) AS lines, CAST(floor(sum(copies) / count(*)) AS BIGINT) AS deliveries,
       min(SalesID) AS min_sales_id, max(SalesID) AS max_sales_id,
       min(CASE WHEN regexp_matches(substr(SalesDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS first_day,
       max(CASE WHEN regexp_matches(substr(SalesDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END) AS last_day
FROM d GROUP BY SourceFile"""

LANDED_LATE_ARRIVALS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM sales_landed),
m AS (SELECT SourceFile, {_FILE_MOMENT} AS file_moment,
             CASE WHEN regexp_matches(SalesDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                  THEN try_strptime(SalesDate, '%Y-%m-%d %H:%M:%S') END AS line_moment FROM d)
SELECT SourceFile, file_moment, count(line_moment) AS lines,
       count(*) FILTER (WHERE CAST(line_moment AS DATE) < CAST(file_moment AS DATE)) AS late_lines,
       CAST(coalesce(max(CASE WHEN file_moment > line_moment THEN date_diff('second', line_moment, file_moment) END), 0)
            AS BIGINT) AS max_lateness_seconds
FROM m GROUP BY 1, 2"""

SALES_ID_COLLISIONS_SQL = """WITH lines AS (
  SELECT DISTINCT * FROM (SELECT *, CAST(NULL AS VARCHAR) AS SourceFile FROM sales_history
                          UNION ALL SELECT * FROM sales_landed))
SELECT SalesID, count(*) AS lines, count(DISTINCT SourceFile) AS files, bool_or(SourceFile IS NULL) AS in_history
FROM lines GROUP BY SalesID HAVING count(*) >= 2"""

LANDED_FILE_SCAN_SQL = """SELECT DISTINCT SalesID, SalesDate, ProductID, CustomerID, Quantity, Discount
FROM sales_landed WHERE SourceFile = (SELECT min(SourceFile) FROM sales_landed)"""

RAW_SALES_SCAN_SQL = "SELECT SalesID, SalesDate, ProductID, CustomerID, Quantity, Discount FROM sales_history"

# Daily summary over the history plus the first landed file by name.
DAILY_SALES_WITH_FIRST_FILE_SQL = (
    "WITH all_sales AS (SELECT *, CAST(NULL AS VARCHAR) AS SourceFile FROM sales_history "
    "UNION ALL SELECT * FROM (SELECT DISTINCT * FROM sales_landed "
    "WHERE SourceFile = (SELECT min(SourceFile) FROM sales_landed))),"
    + _enriched_ctes("all_sales", ", SourceFile")
    + "\n" + _DAILY + "\nORDER BY SalesDateOnly DESC"
)

# Enriched rows of the landed lines only, each file once, with their file name.
ENRICHED_LANDED_SQL = (
    "WITH landed AS (SELECT DISTINCT * FROM sales_landed),"
    + _enriched_ctes("landed", ", SourceFile")
    + "\nSELECT * EXCLUDE (SourceFile), SourceFile FROM enr"
)

STREAM_HOURLY_REVENUE_SQL = (
    "WITH landed AS (SELECT DISTINCT * FROM sales_landed),"
    + _enriched_ctes("landed", ", SourceFile")
    + """
SELECT CAST(SalesDateOnly AS TIMESTAMP) + to_hours(CASE WHEN length(SalesDate) = 10 THEN 0 ELSE """
    + _HOUR
    + """ END) AS hour_start,
       count(*) AS sale_rows, sum(Quantity) AS units, sum(TotalSaleAmount) AS revenue
FROM enr GROUP BY 1"""
)

STREAM_FILE_AUDIT_SQL = (
    "WITH landed AS (SELECT DISTINCT * FROM sales_landed),"
    + _enriched_ctes("landed", ", SourceFile")
    + """,
files AS (SELECT SourceFile, count(*) AS lines FROM landed GROUP BY 1),
kept AS (SELECT SourceFile, count(*) AS priced_lines FROM (SELECT DISTINCT d.* FROM dated d
         JOIN priced p ON p.ProductID = d.ProductID WHERE d.SalesDateOnly IS NOT NULL) GROUP BY 1),
rev AS (SELECT SourceFile, sum(TotalSaleAmount) AS revenue FROM enr GROUP BY 1)
SELECT f.SourceFile, f.lines, coalesce(k.priced_lines, 0) AS priced_lines, r.revenue
FROM files f LEFT JOIN kept k ON k.SourceFile = f.SourceFile LEFT JOIN rev r ON r.SourceFile = f.SourceFile"""
)
