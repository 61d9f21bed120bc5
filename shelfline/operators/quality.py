"""Data-quality checks on the raw tables: defect counts, orphans, copies, rejects.

Each check is one pass of conditional counts over its table; joins to a
dimension first reduce the fact to one partial row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.functions.dates import PADDED_DAY, SENTINEL_DATE, sale_day
from shelfline.functions.pricing import is_usable_price
from shelfline.functions.text import clean_label
from shelfline.operators.cleaning import parse_sales_dates
from shelfline.operators.joins import dimension_join


def _checks_to_rows(table: str, counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into (table_name, check_name, failing_rows) rows."""
    return counts.unpivot([], names, "check_name", "failing_rows").select(
        F.lit(table).alias("table_name"), "check_name", F.col("failing_rows").cast("bigint")
    )


def _product_status(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("ProductID").alias("__pid"),
        is_usable_price("BasePrice").alias("__priced"),
    )


def sales_quality(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Failing-row counts of the sales checks; a row may fail several.

    All row checks and the unknown-product count come from one partial
    aggregation per ProductID, joined to the catalogue keys; only the count
    of distinct rows needs a second pass (a full de-duplication).
    """
    d = F.col("SalesDate")
    q = F.col("Quantity")
    checks: dict[str, Column] = {
        "null_date": d.isNull(),
        "sentinel_date": d == F.lit(SENTINEL_DATE),
        "unparsable_date": d.isNotNull() & (d != F.lit(SENTINEL_DATE)) & sale_day(d).isNull(),
        "null_customer": F.col("CustomerID").isNull(),
        "null_quantity": q.isNull(),
        "nonpositive_quantity": q <= 0,
        "null_discount": F.col("Discount").isNull(),
    }
    per_product = sales.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()],
    )
    catalogue = products.select(F.col("ProductID").alias("__pid"), F.lit(True).alias("__known")).distinct()
    marked = dimension_join(per_product, catalogue, on=[("ProductID", "__pid")], how="left", hot_keys=False)
    counts = marked.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("__rows"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in checks],
        F.coalesce(F.sum(F.when(F.col("__known").isNull(), F.col("__rows"))), F.lit(0)).alias("unknown_product"),
    )
    distinct_rows = sales.distinct().agg(F.count(F.lit(1))).scalar()
    combined = counts.withColumn("repeated_rows", F.col("__rows") - distinct_rows)
    names = list(checks)[:3] + ["unknown_product"] + list(checks)[3:] + ["repeated_rows"]
    return _checks_to_rows("sales_history", combined, names)


def product_quality(products: DataFrame) -> DataFrame:
    """Failing-row counts of the product checks."""
    p = F.col("BasePrice")
    checks = {
        "null_price": p.isNull(),
        "nan_price": F.isnan(p),
        "nonpositive_price": is_usable_price(p) & (p <= 0),
        "null_category": F.col("Category").isNull(),
    }
    counts = products.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    return _checks_to_rows("products", counts, list(checks))


def inventory_quality(inventory: DataFrame) -> DataFrame:
    """Failing-row counts of the snapshot checks."""
    s = F.col("StockLevel")
    checks = {
        "negative_stock": s < 0,
        "null_stock": s.isNull(),
        "null_reorder": F.col("ReorderLevel").isNull(),
        "unpadded_date": ~F.coalesce(F.col("InventoryDate").rlike(PADDED_DAY), F.lit(False)),
    }
    counts = inventory.agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()],
        F.count(F.lit(1)).alias("__rows"),
    )
    keys = inventory.select("InventoryDate", "ProductID").distinct().agg(F.count(F.lit(1))).scalar()
    combined = counts.withColumn("repeated_key_rows", F.col("__rows") - keys)
    return _checks_to_rows("inventory", combined, list(checks) + ["repeated_key_rows"])


def data_quality_report(sales: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """All checks of the three tables, zero counts included."""
    return sales_quality(sales, products).unionByName(product_quality(products)).unionByName(
        inventory_quality(inventory)
    )


def orphan_counts(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows and distinct values of ``child.key`` (non-NULL) with no ``parent.parent_key``.

    The child is first reduced to one row per key value, then anti-joined to
    the parent keys.
    """
    per_value = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__value")).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    parents = parent.select(F.col(parent_key).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    orphans = dimension_join(per_value, parents, on=[("__value", "__parent")], how="left_anti", hot_keys=False)
    return orphans.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def referential_integrity(
    sales_history: DataFrame,
    sales_landed: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Orphan rows and values for the six references between the raw tables."""
    refs = [
        orphan_counts("sales_history.ProductID", sales_history, "ProductID", products, "ProductID"),
        orphan_counts("sales_landed.ProductID", sales_landed, "ProductID", products, "ProductID"),
        orphan_counts("inventory.ProductID", inventory, "ProductID", products, "ProductID"),
        orphan_counts("sales_history.CustomerID", sales_history, "CustomerID", customers, "CustomerID"),
        orphan_counts("sales_landed.CustomerID", sales_landed, "CustomerID", customers, "CustomerID"),
        orphan_counts("products.SupplierID", products, "SupplierID", suppliers, "SupplierID"),
    ]
    out = refs[0]
    for r in refs[1:]:
        out = out.unionByName(r)
    return out


def exact_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Distinct sales rows that occur more than once (all columns compared, NULLs equal)."""
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def rejected_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale that enrichment drops, with the first reason that applies.

    Reasons in order: 'missing_date', 'sentinel_date', 'unparsable_date',
    'unknown_product', 'unpriced_product'. Kept rows and these rows together
    are exactly the input, each row once (products are unique by ProductID).
    """
    status = _product_status(products)
    joined = dimension_join(sales, status, on=[("ProductID", "__pid")], how="left", spread_by="SalesID")
    d = F.col("SalesDate")
    reason = (
        F.when(d.isNull(), F.lit("missing_date"))
        .when(d == F.lit(SENTINEL_DATE), F.lit("sentinel_date"))
        .when(sale_day(d).isNull(), F.lit("unparsable_date"))
        .when(F.col("__priced").isNull(), F.lit("unknown_product"))
        .when(~F.col("__priced"), F.lit("unpriced_product"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*sales.columns, "reason")


def lost_sales_unpriced(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Dated sales of unknown or unpriced products: rows and units per product."""
    dated = parse_sales_dates(sales)
    per_product = dated.groupBy("ProductID").agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("Quantity").alias("units"))
    joined = dimension_join(
        per_product, _product_status(products), on=[("ProductID", "__pid")], how="left", hot_keys=False
    )
    reason = F.when(F.col("__priced").isNull(), F.lit("unknown")).when(~F.col("__priced"), F.lit("unpriced"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "ProductID", "reason", "sale_rows", "units"
    )


def oddly_priced(products: DataFrame) -> DataFrame:
    """Products with a zero or negative list price."""
    return products.where(is_usable_price("BasePrice") & (F.col("BasePrice") <= 0))


def price_anomalies(products: DataFrame, enriched: DataFrame) -> DataFrame:
    """Products with a zero or negative list price and the enriched revenue they produced.

    ``enriched`` needs to hold the sales of those products only.
    """
    odd = oddly_priced(products).select("ProductID", "BasePrice")
    sold = enriched.groupBy(F.col("ProductID").alias("__pid")).agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("TotalSaleAmount").alias("revenue")
    )
    joined = odd.join(sold, F.col("ProductID") == F.col("__pid"), "left")
    return joined.select(
        "ProductID", "BasePrice", F.coalesce(F.col("sale_rows"), F.lit(0)).alias("sale_rows"), "revenue"
    )


def dimension_text_normalization(products: DataFrame, customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each distinct raw category, segment and country label with its cleaned form and row count."""

    def labels(df: DataFrame, column: str, source: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("raw_label")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(source).alias("label_source"), "raw_label", clean_label("raw_label").alias("clean_label"), "row_count"
        )

    return (
        labels(products, "Category", "category")
        .unionByName(labels(customers, "Segment", "segment"))
        .unionByName(labels(suppliers, "Country", "country"))
    )
