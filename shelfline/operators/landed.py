"""Landed sales files: selecting one file, removing redeliveries, auditing arrivals.

Landed lines carry ``SourceFile``, the name of the file they arrived in. A
file delivered twice under the same name repeats its lines exactly, so a
file's lines are its distinct rows. Lines of different files are never
merged, even when every other column agrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.functions.dates import file_moment, file_style, padded_day, sale_moment
from shelfline.operators.enrichment import SALES_COLUMNS


class UnknownLandedFile(LookupError):
    """No landed line carries the requested file name."""


def landed_lines(landed: DataFrame) -> DataFrame:
    """Each landed line once: one row per distinct landed row, all columns kept."""
    return landed.distinct()


def landed_file(landed: DataFrame, file_name: str, *, check: bool = True) -> DataFrame:
    """The lines of one landed file, each once, with ``SourceFile`` kept.

    The filter on ``SourceFile`` reaches the Parquet scan. With ``check``, a
    name that matches no line raises ``UnknownLandedFile`` (one small probe).
    """
    lines = landed.where(F.col("SourceFile") == F.lit(file_name))
    if check and lines.isEmpty():
        raise UnknownLandedFile(file_name)
    return lines.distinct()


def landed_file_sales(landed: DataFrame, file_name: str) -> DataFrame:
    """The six sales columns of one landed file's lines, each line once."""
    return landed_file(landed, file_name).select(*SALES_COLUMNS)


def landed_file_audit(landed: DataFrame) -> DataFrame:
    """One audit row per landed file: style, moment, lines, deliveries, ID range and days covered.

    ``deliveries`` is rows divided by distinct rows, rounded down. Lines are
    first reduced to distinct rows with their copy counts.
    """
    copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("__copies"))
    first_day = padded_day(F.substring("SalesDate", 1, 10))
    return copies.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("__copies").alias("__rows"),
        F.min("SalesID").alias("min_sales_id"),
        F.max("SalesID").alias("max_sales_id"),
        F.min(first_day).alias("first_day"),
        F.max(first_day).alias("last_day"),
    ).select(
        "SourceFile",
        file_style("SourceFile").alias("style"),
        file_moment("SourceFile").alias("file_moment"),
        "lines",
        F.floor(F.col("__rows") / F.col("lines")).cast("bigint").alias("deliveries"),
        "min_sales_id",
        "max_sales_id",
        "first_day",
        "last_day",
    )


def landed_late_arrivals(landed: DataFrame) -> DataFrame:
    """Per landed file: lines with a readable moment, lines from an earlier day, and the worst lateness."""
    lines = landed_lines(landed).select("SourceFile", sale_moment("SalesDate").alias("line_moment"))
    per_file = lines.withColumn("file_moment", file_moment("SourceFile"))
    lateness = F.timestamp_diff("SECOND", F.col("line_moment"), F.col("file_moment"))
    early_day = F.to_date("line_moment") < F.to_date("file_moment")
    return per_file.groupBy("SourceFile", "file_moment").agg(
        F.count("line_moment").alias("lines"),
        F.count_if(F.col("line_moment").isNotNull() & early_day).alias("late_lines"),
        F.coalesce(F.max(F.when(lateness > 0, lateness)), F.lit(0)).cast("bigint").alias("max_lateness_seconds"),
    )


def sales_id_collisions(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Sale numbers shared by two or more different lines across history and landed files.

    History lines have ``SourceFile`` NULL; lines are distinct rows (NULLs equal).
    """
    lines = history.select(*SALES_COLUMNS, F.lit(None).cast("string").alias("SourceFile")).unionByName(
        landed.select(*SALES_COLUMNS, "SourceFile")
    )
    # De-duplicate before grouping: the distinct combines copies map-side, so
    # even a group of copies holding a large share of all rows never reaches
    # one task whole; the grouping by SalesID then aggregates partially too.
    return (
        lines.distinct()
        .groupBy("SalesID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("SourceFile").alias("files"),
            F.max(F.col("SourceFile").isNull()).alias("in_history"),
        )
        .where(F.col("lines") >= 2)
    )
