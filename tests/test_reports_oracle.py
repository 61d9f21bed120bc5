"""Every read-only report job against its reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from shelfline.plans import reports as R
from shelfline.plans import reports_sql as Q
from tests.compare import assert_same_rows

CASES = [
    (R.raw_sales_scan, Q.RAW_SALES_SCAN_SQL),
    (R.clean_products, Q.CLEAN_PRODUCTS_SQL),
    (R.clean_inventory, Q.CLEAN_INVENTORY_SQL),
    (R.drop_sentinel_dates, Q.DROP_SENTINEL_DATES_SQL),
    (R.parse_sales_dates, Q.PARSE_SALES_DATES_SQL),
    (R.join_products, Q.JOIN_PRODUCTS_SQL),
    (R.join_inventory, Q.JOIN_INVENTORY_SQL),
    (R.dynamic_price, Q.DYNAMIC_PRICE_SQL),
    (R.sale_amount, Q.SALE_AMOUNT_SQL),
    (R.enrich_sales, Q.ENRICH_SALES_SQL),
    (R.inventory_risk, Q.INVENTORY_RISK_SQL),
    (R.daily_sales, Q.DAILY_SALES_SQL),
    (R.daily_sales_with_landed, Q.DAILY_SALES_WITH_LANDED_SQL),
    (R.product_sales_summary, Q.PRODUCT_SALES_SUMMARY_SQL),
    (R.customer_spend_summary, Q.CUSTOMER_SPEND_SUMMARY_SQL),
    (R.customer_first_purchase_cohorts, Q.CUSTOMER_FIRST_PURCHASE_COHORTS_SQL),
    (R.discount_impact, Q.DISCOUNT_IMPACT_SQL),
    (R.hourly_sales_profile, Q.HOURLY_SALES_PROFILE_SQL),
    (R.weekly_sales_rollup, Q.WEEKLY_SALES_ROLLUP_SQL),
    (R.category_day_rollup, Q.CATEGORY_DAY_ROLLUP_SQL),
    (R.rolling_7day_revenue, Q.ROLLING_7DAY_REVENUE_SQL),
    (R.day_over_day_revenue_change, Q.DAY_OVER_DAY_REVENUE_CHANGE_SQL),
    (R.stockout_sales, Q.STOCKOUT_SALES_SQL),
    (R.price_tier_daily_mix, Q.PRICE_TIER_DAILY_MIX_SQL),
    (R.pricing_uplift_daily, Q.PRICING_UPLIFT_DAILY_SQL),
    (R.revenue_by_category_daily, Q.REVENUE_BY_CATEGORY_DAILY_SQL),
    (R.revenue_by_supplier_country, Q.REVENUE_BY_SUPPLIER_COUNTRY_SQL),
    (R.revenue_by_customer_segment, Q.REVENUE_BY_CUSTOMER_SEGMENT_SQL),
    (R.top_products_daily, Q.TOP_PRODUCTS_DAILY_SQL),
    (R.snapshot_coverage, Q.SNAPSHOT_COVERAGE_SQL),
    (R.asof_dynamic_price, Q.ASOF_DYNAMIC_PRICE_SQL),
    (R.daily_sales_asof, Q.DAILY_SALES_ASOF_SQL),
    (R.stock_sales_reconciliation, Q.STOCK_SALES_RECONCILIATION_SQL),
    (R.price_tier_product_response, Q.PRICE_TIER_PRODUCT_RESPONSE_SQL),
    (R.supplier_restock_lead_time, Q.SUPPLIER_RESTOCK_LEAD_TIME_SQL),
    (R.latest_inventory_risk, Q.LATEST_INVENTORY_RISK_SQL),
    (R.risk_status_daily_counts, Q.RISK_STATUS_DAILY_COUNTS_SQL),
    (R.stock_day_over_day_change, Q.STOCK_DAY_OVER_DAY_CHANGE_SQL),
    (R.out_of_stock_streaks, Q.OUT_OF_STOCK_STREAKS_SQL),
    (R.duplicate_snapshot_keys, Q.DUPLICATE_SNAPSHOT_KEYS_SQL),
    (R.stock_value_daily, Q.STOCK_VALUE_DAILY_SQL),
    (R.days_of_cover, Q.DAYS_OF_COVER_SQL),
    (R.reorder_alerts, Q.REORDER_ALERTS_SQL),
    (R.sell_through_daily, Q.SELL_THROUGH_DAILY_SQL),
    (R.supplier_risk_exposure, Q.SUPPLIER_RISK_EXPOSURE_SQL),
    (R.data_quality_report, Q.DATA_QUALITY_REPORT_SQL),
    (R.referential_integrity, Q.REFERENTIAL_INTEGRITY_SQL),
    (R.exact_duplicate_sales, Q.EXACT_DUPLICATE_SALES_SQL),
    (R.lost_sales_unpriced, Q.LOST_SALES_UNPRICED_SQL),
    (R.price_anomalies, Q.PRICE_ANOMALIES_SQL),
    (R.dimension_text_normalization, Q.DIMENSION_TEXT_NORMALIZATION_SQL),
    (R.landed_redelivery_dedup, Q.LANDED_REDELIVERY_DEDUP_SQL),
    (R.landed_file_audit, Q.LANDED_FILE_AUDIT_SQL),
    (R.landed_late_arrivals, Q.LANDED_LATE_ARRIVALS_SQL),
    (R.sales_id_collisions, Q.SALES_ID_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_daily_sales_newest_first(spark, sf001):
    assert_same_rows(R.daily_sales(spark, sf001), sf001, Q.DAILY_SALES_SQL, ordered=True)


def test_landed_file_scan_first_file(spark, sf001):
    got = R.landed_file_scan(spark, sf001)
    assert_same_rows(got, sf001, Q.LANDED_FILE_SCAN_SQL)
