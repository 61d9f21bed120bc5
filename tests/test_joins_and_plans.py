"""The salted join gives the broadcast join's rows; plans stay in the JVM and prune their scans."""

from __future__ import annotations

import contextlib
import re

import pytest
from pyspark.sql import functions as F

from shelfline.operators import enrichment, joins, reports
from shelfline.plans import reports as jobs
from shelfline.plans.erasure import whole_partitions
from shelfline.sources.raw import RawTables, SchemaMismatch


@contextlib.contextmanager
def forced_shuffle_join(spark, buckets=7):
    spark.conf.set(joins.BROADCAST_LIMIT_CONF, "0")
    spark.conf.set(joins.SALT_BUCKETS_CONF, str(buckets))
    try:
        yield
    finally:
        spark.conf.unset(joins.BROADCAST_LIMIT_CONF)
        spark.conf.unset(joins.SALT_BUCKETS_CONF)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, how):
    # one hot key holding most fact rows, NULL keys, repeated dim keys, a key without a match
    fact = spark.createDataFrame(
        [(1, i) for i in range(40)] + [(2, 100), (None, 101), (3, 102), (3, 102)], "k long, v long"
    )
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (9, "z")], "dk long, label string")
    plain = joins.dimension_join(fact, dim, [("k", "dk")], how)
    with forced_shuffle_join(spark):
        salted = joins.dimension_join(fact, dim, [("k", "dk")], how)
        assert "BroadcastExchange" not in salted._jdf.queryExecution().executedPlan().toString()
        salted_rows = bag(salted)
    assert salted_rows == bag(plain)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_unsalted_shuffle_join_for_per_key_facts(spark, how):
    fact = spark.createDataFrame([(1, 10), (2, 20), (None, 30), (4, 40)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "dk long, label string")
    plain = joins.dimension_join(fact, dim, [("k", "dk")], how)
    with forced_shuffle_join(spark):
        unsalted = joins.dimension_join(fact, dim, [("k", "dk")], how, hot_keys=False)
        assert "__salt" not in unsalted._jdf.queryExecution().executedPlan().toString()
        rows = bag(unsalted)
    assert rows == bag(plain)


def test_enrichment_same_on_salted_path(spark, tiny):
    raw = RawTables(spark, tiny)
    plain = bag(enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory()))
    with forced_shuffle_join(spark):
        salted = bag(enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory()))
    assert salted == plain


def test_sales_move_without_product_texts(spark, tiny):
    raw = RawTables(spark, tiny)
    sizes = [joins.estimated_bytes(t) for t in (raw.products(), raw.inventory())]
    assert sizes[0] < sizes[1] / 2
    with forced_shuffle_join(spark):
        spark.conf.set(joins.BROADCAST_LIMIT_CONF, str(2 * sizes[0]))  # between the products and the snapshots
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            enriched = enrichment.enrich_sales(raw.sales_history(), raw.products(), raw.inventory())
            plan = enriched._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Exchange\b", block.strip())]
    assert any("SalesID" in block for block in moved)
    assert not any("ProductName" in block for block in moved)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_joins_only_the_rows_it_needs(spark, how):
    fact = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 30), (4, 40)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (None, "n"), (9, "z")], "dk long, label string")
    expected = bag(joins.dimension_join(fact, dim, [("k", "dk")], how))
    assert bag(joins.dimension_join(fact, dim, [("k", "dk")], how, few_rows=True)) == expected


def test_small_batch_is_enriched_like_any_other(spark, tiny):
    raw = RawTables(spark, tiny)
    tables = raw.sales_history(), raw.products(), raw.inventory()
    assert bag(enrichment.enrich_sales(*tables, few_sales=True)) == bag(enrichment.enrich_sales(*tables))


def test_history_is_not_sent_to_one_task_to_erase_customers(spark):
    sales = spark.createDataFrame([(i, None if i < 90 else f"file{i % 2}") for i in range(100)], "SalesID long, LoadPart string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        touched = whole_partitions(sales, sales.where("SalesID in (3, 91)"), "LoadPart")
        assert "SortMergeJoin" not in plan_text(touched)
        assert sorted(r[0] for r in touched.collect()) == [*range(90), *range(91, 100, 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_asof_enrichment_same_on_salted_path(spark, tiny):
    raw = RawTables(spark, tiny)
    plain = bag(enrichment.asof_enrich_sales(raw.sales_history(), raw.products(), raw.inventory()))
    with forced_shuffle_join(spark):
        salted = bag(enrichment.asof_enrich_sales(raw.sales_history(), raw.products(), raw.inventory()))
    assert salted == plain


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = sorted(
    (name, fn)
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "root")
)


@pytest.mark.parametrize("name,job", REPORT_JOBS, ids=[n for n, _ in REPORT_JOBS])
def test_plans_stay_in_jvm_without_cartesian_products(spark, sf001, name, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_daily_sales_scan_is_pruned(spark, sf001):
    text = jobs.daily_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<SalesDate:string,ProductID:bigint,Quantity:bigint,Discount:double>" in text
    assert "ReadSchema: struct<ProductID:bigint,BasePrice:double>" in text


def test_large_joins_read_needed_columns_only(spark, sf001):
    with forced_shuffle_join(spark):
        text = plan_text(jobs.daily_sales(spark, sf001))
    assert not any(column in text for column in ("CustomerID", "ProductName", "Category"))


def test_only_hot_keys_are_copied(spark):
    fact = spark.createDataFrame([(1, i) for i in range(500)] + [(k, 0) for k in range(2, 400)], "k long, v long")
    assert len(joins.hot_key_hashes(fact, ["k"])) == 1
    even = spark.createDataFrame([(k, 0) for k in range(400)], "k long, v long")
    assert joins.hot_key_hashes(even, ["k"]) == []
    with forced_shuffle_join(spark):
        assert "__salt" not in plan_text(joins.dimension_join(even, even.toDF("dk", "w"), [("k", "dk")]))


def test_hot_keys_are_found_without_shuffling_a_count_per_value(spark):
    key = F.when(F.col("id") % 5 == 0, -1).when(F.col("id") % 5 == 1, None).otherwise(F.col("id"))
    many = spark.range(0, 200_000, 1, 8).select(key.alias("k"))
    hot = many.where("k = -1 or k is null").select(F.xxhash64("k")).distinct().collect()
    assert sorted(joins.hot_key_hashes(many, ["k"])) == sorted(row[0] for row in hot)
    assert "hashpartitioning" not in plan_text(joins.frequent_keys(many, ["k"], tasks=8))


def test_daily_sales_aggregates_before_shuffle(spark, sf001):
    text = plan_text(reports.daily_summary(enrichment.enrich_sales(*[RawTables(spark, sf001).read(t) for t in ("sales_history", "products", "inventory")])))
    assert "partial_sum" in text


def test_size_and_schema_follow_a_file_replaced_under_its_own_name(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    products = pq.read_table(f"{sf001}/products.parquet")
    file = tmp_path / "products.parquet"
    pq.write_table(products.slice(0, 5), file)
    small = joins.estimated_bytes(RawTables(spark, str(tmp_path)).products())
    pq.write_table(products, file)
    assert joins.estimated_bytes(RawTables(spark, str(tmp_path)).products()) > 10 * small > 0
    pq.write_table(products.drop_columns(["BasePrice"]), file)
    with pytest.raises(SchemaMismatch):
        RawTables(spark, str(tmp_path)).products()


def test_salting_spreads_a_hot_key_over_tasks(spark):
    # one product holds a third of all rows, half of those as identical copies
    hot = [(7, i % 500) for i in range(3000)] + [(7, -1)] * 3000
    rest = [(k, k) for k in range(12000) if k != 7]
    fact = spark.createDataFrame(hot + rest, "k long, v long").repartition(16)
    dim = spark.createDataFrame([(k, f"p{k}") for k in range(12000)], "dk long, label string")

    def hot_rows_per_task(hot_keys: bool) -> list[int]:
        joined = joins.dimension_join(fact, dim, [("k", "dk")], "inner", hot_keys=hot_keys)
        rows = joined.where(F.col("k") == 7).groupBy(F.spark_partition_id().alias("task")).count().collect()
        return sorted((r["count"] for r in rows), reverse=True)

    with forced_shuffle_join(spark, buckets=16):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            salted = hot_rows_per_task(True)
            unsalted = hot_rows_per_task(False)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(salted) == sum(unsalted) == 6000
    assert unsalted == [6000]  # without salt the hot key is one task's work
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(salted) >= partitions - 2 and salted[0] <= 0.25 * 6000
