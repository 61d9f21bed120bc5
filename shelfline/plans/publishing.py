"""Rebuilding silver and gold while dashboards keep reading them.

Readers use views, one per silver and gold table, in a namespace of their own
(``<namespace>_published``). A rebuild writes a second edition of all tables
beside the one being read, and only then points each view at it. Replacing a
view is a single step of the catalog, so a reader gets all the old rows and
columns or all the new ones, and a rebuild that breaks off changes nothing.

There are two editions. A rebuild overwrites the one that is not being read, so
a query has until the next rebuild to finish on the rows it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.plans.layers import build_gold, build_silver
from shelfline.sources.tables import REBUILT_LAYERS, Lakehouse

EDITIONS = ("", "second")
_EDITION = "shelfline.edition"


def reading_namespace(lake: Lakehouse) -> str:
    return f"{lake.namespace}_published"


def _views(lake: Lakehouse) -> list[str]:
    catalog, namespace = lake.spark.catalog, reading_namespace(lake)
    return [t.name for t in catalog.listTables(namespace)] if catalog.databaseExists(namespace) else []


def current(lake: Lakehouse) -> Lakehouse:
    """The same lakehouse in the edition that readers see; loads go there."""
    views, edition = _views(lake), ""
    if views:
        properties = lake.spark.sql(f"SHOW TBLPROPERTIES `{reading_namespace(lake)}`.`{views[0]}`").collect()
        edition = next((r["value"] for r in properties if r["key"] == _EDITION), "")
    return Lakehouse(lake.spark, lake.location, lake.namespace, lake.fmt, edition)


def publish(lake: Lakehouse) -> None:
    """Let readers see this edition's silver and gold tables, each from one moment to the next."""
    namespace = reading_namespace(lake)
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    suffix = f"__{lake.edition}" if lake.edition else ""
    stored = [t for t in lake.tables() if t.startswith(REBUILT_LAYERS)]
    own = [t.removesuffix(suffix) for t in stored if (t.endswith(suffix) if suffix else "__" not in t)]
    for table in own:
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW `{namespace}`.`{table}` TBLPROPERTIES ('{_EDITION}' = '{lake.edition}') "
            f"AS SELECT * FROM {lake.qualified(table)}"
        )


def read_published(lake: Lakehouse, table: str) -> DataFrame:
    """A silver or gold table as readers see it."""
    return lake.spark.table(f"`{reading_namespace(lake)}`.`{table}`")


def prepare_rebuild(lake: Lakehouse) -> Lakehouse:
    """Rebuild silver and gold from bronze in the edition that nobody reads, and return it unpublished.

    It can simply be run again after it broke off.
    """
    now = current(lake)
    following = Lakehouse(lake.spark, lake.location, lake.namespace, lake.fmt, EDITIONS[now.edition == EDITIONS[0]])
    build_silver(following)
    build_gold(following)
    return following


def rebuild_published(lake: Lakehouse) -> Lakehouse:
    """Rebuild silver and gold from bronze beside the published tables, then switch readers over.

    Returns the lakehouse in its new edition, which later loads have to use (as
    ``current`` does).
    """
    following = prepare_rebuild(lake)
    publish(following)
    return following
