"""Reading the raw Parquet inputs.

Raw inputs live under one root folder (any Hadoop-compatible URI), one Parquet
dataset per table named ``<table>.parquet``. ``read_raw`` reads a table with
the schema in its footers, checks the required columns and returns exactly
those columns, so Catalyst prunes every other column from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shelfline.sources.schemas import LANDED_FILE, RAW_TABLES, REPORT_TABLES


class SchemaMismatch(ValueError):
    """A raw table lacks a required column or stores it with another type."""


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _match_columns(found: T.StructType, required: T.StructType) -> list[tuple[str, str, str, str | None]]:
    """(required name, stored name, expected type, found type) per required column.

    Names match case-insensitively; the stored name is None when missing.
    """
    by_lower = {f.name.lower(): f for f in found.fields}
    rows = []
    for field in required.fields:
        hit = by_lower.get(field.name.lower())
        rows.append(
            (
                field.name,
                hit.name if hit else None,
                field.dataType.simpleString(),
                hit.dataType.simpleString() if hit else None,
            )
        )
    return rows


def conform(df: DataFrame, required: T.StructType, table: str = "table", *, keep_others: bool = False) -> DataFrame:
    """Select the required columns of ``df`` under their declared names, then all others if asked.

    Raises ``SchemaMismatch`` when a column is missing or has another type; a
    missing column is never replaced by NULLs.
    """
    problems = []
    cols = []
    for name, stored, expected, found in _match_columns(df.schema, required):
        if stored is None:
            problems.append(f"{table}.{name}: missing")
        elif found != expected:
            problems.append(f"{table}.{name}: expected {expected}, found {found}")
        else:
            cols.append(F.col(f"`{stored}`").alias(name))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    known = {f.name.lower() for f in required.fields}
    others = [F.col(f"`{c}`") for c in df.columns if c.lower() not in known] if keep_others else []
    return df.select(*cols, *others)


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema in the footers of the Parquet files at ``path``, read anew each time as files may be replaced."""
    return spark.read.parquet(path).schema


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its required columns only.

    The footer schema is checked against the declaration before any data is
    read; the reader is then given that schema, so no inference runs again.
    """
    tables = RAW_TABLES | REPORT_TABLES
    if name not in tables:
        raise KeyError(f"unknown raw table {name!r}")
    path = raw_path(root, name)
    found = stored_schema(spark, path)
    return conform(spark.read.schema(found).parquet(path), tables[name], name)


def read_landed_file(spark: SparkSession, landing_dir: str, file_name: str) -> DataFrame:
    """Read one uploaded sales file from a landing folder, tagged with its name as ``SourceFile``.

    Only that file is read; its six sales columns are checked like any raw
    table, and a missing file is an error. Further columns are kept.
    """
    path = f"{landing_dir.rstrip('/')}/{file_name}"
    lines = conform(spark.read.parquet(path), LANDED_FILE, file_name, keep_others=True)
    return lines.withColumn("SourceFile", F.lit(file_name))


def schema_report(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """One row per raw table and required column, saying whether its type is right.

    Only footers are read (no data rows). A table that cannot be read at all
    reports every required column as missing.
    """
    rows = []
    for name in tables or list(RAW_TABLES):
        try:
            found = spark.read.parquet(raw_path(root, name)).schema
        except Exception:  # an unreadable table reports all columns missing
            found = T.StructType([])
        for col, _, expected, found_type in _match_columns(found, RAW_TABLES[name]):
            rows.append((name, col, expected, found_type, found_type == expected))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return spark.createDataFrame(rows, schema)


class RawTables:
    """The six raw inputs under one root, each read on demand with its declared columns."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def sales_history(self) -> DataFrame:
        return self.read("sales_history")

    def sales_landed(self) -> DataFrame:
        return self.read("sales_landed")

    def products(self) -> DataFrame:
        return self.read("products")

    def inventory(self) -> DataFrame:
        return self.read("inventory")

    def customers(self) -> DataFrame:
        return self.read("customers")

    def suppliers(self) -> DataFrame:
        return self.read("suppliers")

    def stock_counts(self) -> DataFrame:
        return self.read("stock_counts")
