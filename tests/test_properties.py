"""Property tests: batch splits and order do not change the summary; cleaning is idempotent."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from shelfline.operators import cleaning, enrichment, reports
from shelfline.sources.schemas import INVENTORY, PRODUCTS, SALES_HISTORY, SALES_LANDED

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

days = st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-03"])
sale = st.tuples(
    days,
    st.sampled_from([" 09:00:00", "T10:00:00", "", " 23:59:59"]),
    st.integers(1, 3),  # product
    st.one_of(st.none(), st.integers(-2, 9)),  # quantity, returns and NULL included
    st.sampled_from([0.0, 0.05, 0.1, None]),
    st.integers(0, 3),  # batch
)
snapshot = st.tuples(days, st.integers(1, 3), st.one_of(st.none(), st.integers(-5, 300)), st.one_of(st.none(), st.integers(50, 120)))

PRODUCT_ROWS = [(1, "a", "Home", 10.0, 1), (2, "b", "Toys", 20.0, 1), (3, "c", "Toys", None, 2)]


def _summary(rows):
    return {r.SalesDateOnly: (r.DailyRevenue, r.UnitsSold, r.AverageSellingPrice) for r in rows}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(sales=st.lists(sale, min_size=1, max_size=25), snaps=st.lists(snapshot, max_size=10), order=st.permutations([0, 1, 2, 3]))
def test_any_batch_split_gives_the_full_summary(spark, sales, snaps, order):
    rows = [(i, f"{d}{t}", p, 1, q, disc, f"batch_{b}") for i, (d, t, p, q, disc, b) in enumerate(sales)]
    df = spark.createDataFrame(rows, SALES_LANDED)
    products = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    inventory = spark.createDataFrame(snaps, INVENTORY)
    enriched = enrichment.enrich_sales(df, products, inventory)
    full = _summary(reports.daily_summary(enriched).collect())
    # apply batches one at a time in a random order, summing their partials
    partials = None
    for b in order:
        part = reports.daily_partials(enriched.where(F.col("SourceFile") == f"batch_{b}"))
        partials = part if partials is None else partials.unionByName(part)
    by_batches = _summary(reports.summary_from_partials(partials).collect())
    assert set(full) == set(by_batches)
    for day in full:
        assert all(_close(a, b) for a, b in zip(full[day], by_batches[day]))


@SETTINGS
@given(snaps=st.lists(snapshot, max_size=12))
def test_cleaning_is_idempotent(spark, snaps):
    inventory = spark.createDataFrame(snaps, INVENTORY)
    once = cleaning.clean_inventory(inventory)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(
        map(tuple, cleaning.clean_inventory(once).collect()), key=repr
    )
    assert once.count() == inventory.count()
    products = spark.createDataFrame(PRODUCT_ROWS + [(4, "d", None, float("nan"), None)], PRODUCTS)
    assert cleaning.clean_products(cleaning.clean_products(products)).count() == cleaning.clean_products(products).count()


@SETTINGS
@given(sales=st.lists(sale, min_size=1, max_size=25), snaps=st.lists(snapshot, max_size=10))
def test_same_day_join_keeps_rows_when_snapshot_keys_unique(spark, sales, snaps):
    unique = list({(d, p): (d, p, s, r) for d, p, s, r in snaps}.values())
    rows = [(i, f"{d}{t}", p, 1, q, disc) for i, (d, t, p, q, disc, _) in enumerate(sales)]
    df = spark.createDataFrame(rows, SALES_HISTORY)
    products = spark.createDataFrame(PRODUCT_ROWS, PRODUCTS)
    priced = enrichment.join_products(cleaning.parse_sales_dates(df), products)
    joined = enrichment.join_inventory(priced, spark.createDataFrame(unique, INVENTORY))
    assert joined.count() == priced.count()


def test_quarantine_and_kept_rows_partition_the_history(spark, odd):
    from shelfline.operators import quality
    from shelfline.sources.raw import RawTables

    raw = RawTables(spark, odd)
    sales, products = raw.sales_history(), raw.products()
    rejected = quality.rejected_sales(sales, products)
    kept = enrichment.join_products(cleaning.parse_sales_dates(sales), products).select(*sales.columns)
    together = rejected.drop("reason").unionByName(kept)
    assert together.count() == sales.count()
    assert together.exceptAll(sales).count() == 0 and sales.exceptAll(together).count() == 0
