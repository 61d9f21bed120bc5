"""Dated versions of products, from the catalogues that were delivered over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

VALID_FROM, VALID_UNTIL = "ValidFrom", "ValidUntil"


def product_versions(catalogues: DataFrame) -> DataFrame:
    """Each product row once per stretch of catalogues that hold it unchanged.

    ``catalogues`` holds the rows of all catalogues with ``ValidFrom``, the day
    from which each counts (NULL: since ever). A catalogue counts until the next
    one's day. A version has the first day of its stretch as ``ValidFrom`` and
    the first day after it as ``ValidUntil`` (NULL: still valid). A product that
    is missing from a catalogue has no version while that one counts. The order
    of delivery does not matter. A row that a catalogue repeats stays repeated.
    """
    row = [c for c in catalogues.columns if c != VALID_FROM]
    ever = F.lit("0001-01-01").cast("date")
    started = F.coalesce(VALID_FROM, ever)
    days = catalogues.agg(F.array_sort(F.collect_set(started)).alias("days")).scalar()
    numbered = catalogues.withColumns({"__days": days, "__number": F.array_position(days, started)})
    copies = Window.partitionBy(*row, "__number").orderBy("__number")
    numbered = numbered.withColumn("__copy", F.row_number().over(copies))
    in_order = Window.partitionBy(*row, "__copy").orderBy("__number")
    stretches = numbered.withColumn("__stretch", F.col("__number") - F.row_number().over(in_order))
    spans = stretches.groupBy(*row, "__copy", "__stretch").agg(
        F.min("__number").alias("__first"),
        F.max("__number").alias("__last"),
        F.first("__days").alias("__days"),
    )
    first_day = F.get("__days", (F.col("__first") - 1).cast("int"))
    return spans.select(
        *row,
        F.when(first_day != ever, first_day).alias(VALID_FROM),
        F.get("__days", F.col("__last").cast("int")).alias(VALID_UNTIL),
    )
