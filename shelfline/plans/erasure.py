"""Erasing customers on request, now and in everything that is loaded later.

The request list is a table of its own. Bronze loads, landed files and rebuilds
consult it, so no replay brings an erased customer back. Sales stay, without
their buyer, and so do all figures that don't name customers.

Stored rows are rewritten in two steps: a complete copy of the changed rows is
stored first and then replaces them. A run that stops in between leaves the
copy, and the next run goes on from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfline.plans.compaction import PART
from shelfline.plans.layers import BRONZE_LANDED, ENRICHED, ERASED, erased_customers, finish_merges, without_erased_buyers
from shelfline.plans.publishing import EDITIONS
from shelfline.sources.tables import Lakehouse


def _replace_rows(lake: Lakehouse, table: str, changed: DataFrame | None, partition_by: str | None) -> None:
    """Replace a table's rows, or those of the partitions in ``changed``, by way of a stored copy."""
    copy = f"{table}_being_rewritten"
    if changed is not None:
        lake.overwrite(changed, copy, replace_schema=True)
    rows = lake.read(copy)
    if partition_by is None:
        lake.overwrite(rows, table)
    else:
        lake.replace_partitions(rows, table, partition_by)
    lake.drop(copy)


def _finish_stopped(lake: Lakehouse, table: str, partition_by: str | None) -> None:
    if lake.exists(f"{table}_being_rewritten"):
        _replace_rows(lake, table, None, partition_by)


def erase_customers(lake: Lakehouse, customers: DataFrame) -> None:
    """Erase the customers with the given ``CustomerID`` from every stored table.

    Their rows leave ``bronze_customers`` and their ID leaves their sales in
    bronze and silver. Only partitions that hold such sales are rewritten. IDs
    that no table knows are remembered all the same. Asking twice changes
    nothing.
    """
    asked = customers.select(F.col("CustomerID").cast("long")).where("CustomerID is not null").distinct()
    new = asked.join(erased_customers(lake), "CustomerID", "left_anti")
    lake.append(new, ERASED)

    _finish_stopped(lake, "bronze_customers", None)
    register = lake.read("bronze_customers")
    _replace_rows(lake, "bronze_customers", register.join(erased_customers(lake), "CustomerID", "left_anti").select(*register.columns), None)

    _erase_buyers(lake, {"bronze_sales": None, BRONZE_LANDED: PART, ENRICHED: PART})
    for edition in set(EDITIONS) - {lake.edition}:
        other = Lakehouse(lake.spark, lake.location, lake.namespace, lake.fmt, edition)
        _erase_buyers(other, {ENRICHED: PART})


def whole_partitions(stored: DataFrame, some: DataFrame, partition_by: str) -> DataFrame:
    """All stored rows of the partitions that hold some of the given rows.

    The few partition values go to every task. A shuffle by them would send the
    whole history, which is one partition, to a single task.
    """
    touched = some.select(F.col(partition_by).alias("__touched")).distinct()
    return stored.join(F.broadcast(touched), F.col(partition_by).eqNullSafe(F.col("__touched")), "left_semi")


def _erase_buyers(lake: Lakehouse, tables: dict[str, str | None]) -> None:
    """Take erased customers out of the stored sales; ``tables`` names each table's partition column."""
    finish_merges(lake)
    for table, partition_by in tables.items():
        if not lake.has_table(table):
            continue
        _finish_stopped(lake, table, partition_by)
        sales = lake.read(table)
        theirs = sales.join(erased_customers(lake), "CustomerID", "left_semi")
        if theirs.isEmpty():
            continue
        if partition_by is not None:
            sales = whole_partitions(sales, theirs, partition_by)
        _replace_rows(lake, table, without_erased_buyers(lake, sales), partition_by)
