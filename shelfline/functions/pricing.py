"""Stock-based pricing and risk rules as column expressions.

All are plain ``CASE WHEN`` / arithmetic expressions, so they stay inside
whole-stage code generation. The first matching branch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Dynamic pricing: +20% below the reorder level, -10% above twice the reorder level.
MARKUP = 1.2
MARKDOWN = 0.9
OVERSTOCK_FACTOR = 2

# Stock risk labels.
OUT_OF_STOCK = "OUT OF STOCK"
HIGH_RISK = "HIGH RISK"
HEALTHY = "HEALTHY"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_at(c: str | Column, low: int = 0) -> Column:
    """``c`` raised to ``low`` when below it; NULL stays NULL."""
    c = _col(c)
    return F.when(c < low, F.lit(low).cast("bigint")).otherwise(c)


def is_usable_price(price: str | Column) -> Column:
    """True when a list price is neither NULL nor NaN (zero and negative count)."""
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p)


def dynamic_unit_price(
    base: str | Column = "BasePrice",
    stock: str | Column = "StockLevel",
    reorder: str | Column = "ReorderLevel",
    markup: float = MARKUP,
    markdown: float = MARKDOWN,
    overstock: int = OVERSTOCK_FACTOR,
) -> Column:
    """Unit price from stock scarcity.

    ``base × markup`` when stock < reorder level, else ``base × markdown`` when
    stock > overstock × reorder level, else ``base``. Both thresholds are
    strict; a NULL stock or reorder level (or no snapshot) gives ``base``.
    """
    b, s, r = _col(base), _col(stock), _col(reorder)
    return (
        F.when(s < r, b * float(markup))
        .when(s > r * overstock, b * float(markdown))
        .otherwise(b)
    )


def price_tier(
    stock: str | Column = "StockLevel",
    reorder: str | Column = "ReorderLevel",
    overstock: int = OVERSTOCK_FACTOR,
) -> Column:
    """'markup', 'markdown' or 'base': which branch of ``dynamic_unit_price`` applied."""
    s, r = _col(stock), _col(reorder)
    return F.when(s < r, F.lit("markup")).when(s > r * overstock, F.lit("markdown")).otherwise(F.lit("base"))


def sale_amount(
    quantity: str | Column = "Quantity",
    unit_price: str | Column = "DynamicUnitPrice",
    discount: str | Column = "Discount",
) -> Column:
    """Net amount ``(quantity × unit price) × (1 − discount)``; any NULL factor gives NULL."""
    return (_col(quantity) * _col(unit_price)) * (1 - _col(discount))


def risk_status(stock: str | Column = "StockLevel", reorder: str | Column = "ReorderLevel") -> Column:
    """'OUT OF STOCK' when stock ≤ 0, else 'HIGH RISK' below the reorder level, else 'HEALTHY'.

    NULL stock, and positive stock with a NULL reorder level, are 'HEALTHY'.
    """
    s, r = _col(stock), _col(reorder)
    return F.when(s <= 0, F.lit(OUT_OF_STOCK)).when(s < r, F.lit(HIGH_RISK)).otherwise(F.lit(HEALTHY))
