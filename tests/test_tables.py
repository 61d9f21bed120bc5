"""The table store: overwrite, schema checks, schema merge, partition replacement, reopening."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfline.sources.raw import SchemaMismatch, conform, read_raw, schema_report
from shelfline.sources.schemas import SALES_HISTORY
from shelfline.sources.tables import Lakehouse, SchemaConflict


@pytest.fixture
def lake(spark):
    return Lakehouse.fresh(spark, prefix="test")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_replaces_rows_and_reads_in_new_session(spark, lake):
    first = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    lake.overwrite(first, "t")
    lake.overwrite(first, "t")
    assert rows(lake.read("t")) == rows(first)
    later = Lakehouse(spark.newSession(), lake.location, lake.namespace)
    later.register("t")
    assert rows(later.read("t")) == rows(first)


def test_every_write_stores_small_files(spark, lake):
    import glob

    import pyarrow.parquet as pq

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, part string")
    lake.overwrite(df, "whole")
    lake.append(df, "whole")
    lake.replace_partitions(df, "parted", "part")
    lake.append(df, "parted")
    folder = lake.location.removeprefix("file:")
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    codecs = [m.row_group(0).column(0).compression for m in files if m.num_row_groups]
    assert len(codecs) >= 8 and set(codecs) == {"ZSTD"}


def test_overwrite_refuses_new_shape_unless_asked(spark, lake):
    lake.overwrite(spark.createDataFrame([("old",)], "note string"), "summary")
    new = spark.createDataFrame([(1, 2.5)], "day long, revenue double")
    with pytest.raises(SchemaConflict):
        lake.overwrite(new, "summary")
    assert rows(lake.read("summary")) == [("old",)]
    lake.overwrite(new, "summary", replace_schema=True)
    assert lake.read("summary").columns == ["day", "revenue"]
    assert rows(lake.read("summary")) == [(1, 2.5)]


def test_append_with_schema_merge(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "x")], "k long, v string"), "t")
    batch = spark.createDataFrame([(2, "y", "web")], "k long, v string, Channel string")
    with pytest.raises(SchemaConflict):
        lake.append(batch, "t")
    lake.append(batch, "t", merge_schema=True)
    assert lake.read("t").columns == ["k", "v", "Channel"]
    assert rows(lake.read("t")) == [(1, "x", None), (2, "y", "web")]


def test_append_type_conflict_writes_nothing(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "x")], "k long, v string"), "t")
    with pytest.raises(SchemaConflict):
        lake.append(spark.createDataFrame([("2", "y", 1)], "k string, v string, extra int"), "t", merge_schema=True)
    assert lake.read("t").columns == ["k", "v"]
    assert rows(lake.read("t")) == [(1, "x")]


def test_replace_partitions_replaces_only_given_batches(spark, lake):
    base = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "x long, SourceFile string")
    lake.replace_partitions(base, "t", "SourceFile")
    lake.replace_partitions(spark.createDataFrame([(20, "a"), (21, "a")], "x long, SourceFile string"), "t", "SourceFile")
    assert rows(lake.read("t")) == [(1, None), (3, "b"), (20, "a"), (21, "a")]
    lake.replace_partitions(spark.createDataFrame([(10, None)], "x long, SourceFile string"), "t", "SourceFile")
    assert rows(lake.read("t")) == [(3, "b"), (10, None), (20, "a"), (21, "a")]


def test_ensure_namespace_keeps_tables(spark, lake):
    lake.overwrite(spark.createDataFrame([(1,)], "k long"), "keep")
    lake.ensure_namespace()
    assert lake.tables() == ["keep"]
    assert lake.read("keep").count() == 1


def test_raw_read_rejects_missing_and_mistyped_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "2024-01-01", 1, 1, 1, 0.0)], SALES_HISTORY)
    assert conform(df, SALES_HISTORY).columns == [f.name for f in SALES_HISTORY.fields]
    with pytest.raises(SchemaMismatch):
        conform(df.drop("Discount"), SALES_HISTORY)
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("Quantity", F.col("Quantity").cast("int")), SALES_HISTORY)
    # column names match case-insensitively; extra columns are dropped
    renamed = df.withColumnRenamed("SalesID", "salesid").withColumn("Extra", F.lit(1))
    assert conform(renamed, SALES_HISTORY).columns == [f.name for f in SALES_HISTORY.fields]


def test_schema_report_flags_bad_table(spark, tmp_path, sf001):
    root = str(tmp_path)
    spark.read.parquet(f"{sf001}/products.parquet").withColumn("BasePrice", F.col("BasePrice").cast("string")).write.parquet(
        f"{root}/products.parquet"
    )
    report = {(r.table_name, r.column_name): r for r in schema_report(spark, root, ["products"]).collect()}
    assert report[("products", "BasePrice")].found_type == "string"
    assert report[("products", "BasePrice")].ok is False
    assert report[("products", "ProductID")].ok is True
    with pytest.raises(SchemaMismatch):
        read_raw(spark, root, "products")


def test_schema_report_all_ok_on_given_tables(spark, sf001):
    report = schema_report(spark, sf001).collect()
    assert len(report) == 28
    assert all(r.ok for r in report)


def test_cluster_settings_scale_with_input():
    from shelfline.session import GIB, cluster_settings

    small = cluster_settings(10 * GIB, total_cores=16)
    big = cluster_settings(100 * 1024 * GIB, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(big["spark.sql.shuffle.partitions"]) == 409_600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["shelfline.join.saltBuckets"]) == 2000


def test_full_overwrite_replaces_all_partitions_in_a_dynamic_session(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "x long, f string"), "p", partition_by="f")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.overwrite(spark.createDataFrame([(3, "a")], "x long, f string"), "p", partition_by="f")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows(lake.read("p")) == [(3, "a")]


def test_command_line_runs_a_report(spark, tiny, tmp_path, capsys):
    from shelfline.__main__ import main

    assert main(["--list"]) == 0
    assert "daily_sales" in capsys.readouterr().out
    out = str(tmp_path / "daily")
    assert main(["daily_sales", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 30


def test_append_widens_a_partitioned_table(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "a"), (2, None)], "x long, f string"), "p", partition_by="f")
    batch = spark.createDataFrame([("b", 3, "web"), ("a", 4, "app")], "f string, x long, Channel string")
    with pytest.raises(SchemaConflict):
        lake.append(batch, "p")
    lake.append(batch, "p", merge_schema=True)
    assert lake.read("p").columns == ["x", "Channel", "f"]
    assert sorted(lake.read("p").collect(), key=lambda r: r.x) == [(1, None, "a"), (2, None, None), (3, "web", "b"), (4, "app", "a")]
    # a replaced batch may lack the column again, and a conflicting one changes nothing
    lake.replace_partitions(spark.createDataFrame([(5, "a")], "x long, f string"), "p", "f")
    with pytest.raises(SchemaConflict):
        lake.replace_partitions(spark.createDataFrame([(6, 1, "a")], "x long, channel int, f string"), "p", "f", merge_schema=True)
    assert sorted(lake.read("p").collect(), key=lambda r: r.x) == [(2, None, None), (3, "web", "b"), (5, None, "a")]


def test_an_added_column_is_found_again_from_the_files(spark, lake):
    lake.overwrite(spark.createDataFrame([(1, "a")], "x long, f string"), "p", partition_by="f")
    lake.append(spark.createDataFrame([(2, "web", "b")], "x long, Channel string, f string"), "p", merge_schema=True)
    elsewhere = Lakehouse(spark, lake.location, f"{lake.namespace}_other")
    assert sorted(tuple(r) for r in elsewhere.read("p").select("x", "f", F.coalesce("Channel", F.lit("-"))).collect()) == [(1, "a", "-"), (2, "b", "web")]


def test_emptied_partitions_leave_no_files(spark):
    lake = Lakehouse.fresh(spark, prefix="test")
    days = ["2026-11-30T10:00:00.parquet", "a=b 50%", "kept"]
    lake.replace_partitions(spark.createDataFrame([(1, day) for day in days], "n long, day string"), "t", "day")
    lake.drop_partitions("t", "day", days[:2])
    later = Lakehouse(spark.newSession(), lake.location, lake.namespace)
    later.spark.catalog.recoverPartitions(f"{lake.namespace}.t")
    assert [tuple(r) for r in later.read("t").collect()] == [(1, "kept")]
    assert len(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(lake.path("t")).select("path").collect()) == 1
