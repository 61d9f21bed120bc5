"""Next-day demand forecast per product.

The forecast for the day after the last sales day is an exponentially
weighted mean of each product's daily units over the whole history: a day ``a``
days before the last day weighs ``0.5 ** (a / half_life_days)``. Days on which
the product's snapshot showed zero stock are left out of the mean, because
sales on those days reflect missing stock, not demand. Days without sales
and with stock count as zero demand.

Everything is a grouped aggregation keyed by product: the numerator is a sum
of weighted units, and the denominator is the closed-form sum of the history's
weights minus the weights of the product's stock-out days, so no calendar of
product × day rows is ever built. Exact re-sent copies of a sale are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.operators.cleaning import clean_products, parse_sales_dates, product_day_stock

HALF_LIFE_DAYS = 7.0


def _weight(age_days: Column, half_life: float) -> Column:
    return F.pow(F.lit(0.5), age_days.cast("double") / F.lit(half_life))


def forecast_next_day_units(
    sales: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    *,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast units per priced product for the day after the last sales day.

    Columns: ProductID, forecast_day, forecast_units, observed_days (days
    with stock), stockout_days. A product out of stock on every
    day falls back to the weighted mean over all days.
    """
    dated = parse_sales_dates(sales)
    bounds = dated.agg(F.min("SalesDateOnly").alias("first"), F.max("SalesDateOnly").alias("last"))
    last_day = bounds.select("last").scalar()
    start_day = bounds.select("first").scalar()
    n_days = F.datediff(last_day, start_day) + 1
    ratio = 0.5 ** (1.0 / half_life_days)
    all_weights = (1 - F.pow(F.lit(ratio), n_days.cast("double"))) / (1 - ratio)

    in_history = F.col("SalesDateOnly").between(start_day, last_day)
    daily = (
        dated.where(in_history)
        .distinct()
        .groupBy("ProductID", "SalesDateOnly")
        .agg(F.sum("Quantity").alias("units"))
    )
    stockouts = (
        product_day_stock(inventory)
        .where((F.col("StockLevel") == 0) & F.col("SnapshotDay").between(start_day, last_day))
        .select("ProductID", F.col("SnapshotDay").alias("SalesDateOnly"), F.lit(True).alias("out"))
    )
    age = F.datediff(last_day, F.col("SalesDateOnly"))
    flagged = daily.join(stockouts, ["ProductID", "SalesDateOnly"], "left")
    demand = flagged.groupBy("ProductID").agg(
        F.sum(F.when(F.col("out").isNull(), F.col("units") * _weight(age, half_life_days))).alias("in_stock_units"),
        F.sum(F.col("units") * _weight(age, half_life_days)).alias("all_units"),
    )
    lost = stockouts.groupBy("ProductID").agg(
        F.sum(_weight(age, half_life_days)).alias("lost_weight"),
        F.count(F.lit(1)).alias("stockout_days"),
    )
    catalog = clean_products(products).select("ProductID").distinct()
    joined = catalog.join(demand, "ProductID", "left").join(lost, "ProductID", "left")
    lost_w = F.coalesce(F.col("lost_weight"), F.lit(0.0))
    stockout_days = F.coalesce(F.col("stockout_days"), F.lit(0)).cast("bigint")
    observed = n_days - stockout_days
    in_stock_mean = F.coalesce(F.col("in_stock_units"), F.lit(0.0)) / (all_weights - lost_w)
    all_mean = F.coalesce(F.col("all_units"), F.lit(0.0)) / all_weights
    return joined.select(
        "ProductID",
        F.date_add(last_day, 1).alias("forecast_day"),
        F.when(observed > 0, in_stock_mean).otherwise(all_mean).alias("forecast_units"),
        observed.cast("bigint").alias("observed_days"),
        stockout_days.alias("stockout_days"),
    )
