"""Column expressions used by the operators: date rules, pricing rules and labels."""

from shelfline.functions.dates import (
    SENTINEL_DATE,
    file_moment,
    file_style,
    padded_day,
    sale_day,
    sale_hour,
    sale_hour_start,
    sale_moment,
    week_start,
)
from shelfline.functions.pricing import (
    dynamic_unit_price,
    floor_at,
    is_usable_price,
    price_tier,
    risk_status,
    sale_amount,
)
from shelfline.functions.text import clean_label, clean_label_upper

__all__ = [
    "SENTINEL_DATE",
    "clean_label",
    "clean_label_upper",
    "dynamic_unit_price",
    "file_moment",
    "file_style",
    "floor_at",
    "is_usable_price",
    "padded_day",
    "price_tier",
    "risk_status",
    "sale_amount",
    "sale_day",
    "sale_hour",
    "sale_hour_start",
    "sale_moment",
    "week_start",
]
