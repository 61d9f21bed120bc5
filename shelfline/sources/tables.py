"""Named tables of one namespace, stored as Parquet under one folder.

``Lakehouse`` wraps Spark's catalog and Parquet writers with the write modes
the layers need:

* ``overwrite``: replace all rows; the stored schema must not change unless
  ``replace_schema`` is given, in which case rows and shape are replaced;
* ``append``: add rows;
* ``replace_partitions``: dynamic partition overwrite on a batch column, so
  re-applying a batch replaces exactly that batch's rows;
* ``clear_partitions`` / ``drop_partitions``: replace given partitions with
  no rows, and optionally unregister them;
* ``read``: a table by name.

With ``merge_schema``, ``append`` and ``replace_partitions`` first add columns
that are new to the table (older rows read them as NULL). A column whose type
conflicts with the table's is rejected before anything is written.

Tables are external: each lives at ``<location>/<table>`` and is registered
again by name on first use, so a later session (or another process with a
fresh catalog) reads the same rows. One writer per table at a time is
assumed: a Parquet overwrite is not atomic.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, functions as F, types as T

#: Tables with these names have an edition of their own while they are rebuilt (see ``plans.publishing``).
REBUILT_LAYERS = ("silver_", "gold_")

#: Codec of the stored files: a third smaller than with Spark's default, and as quick to write.
CODEC = "zstd"

#: Partitions that are emptied at the same time.
CLEARED_AT_ONCE = 8

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote(value: str) -> str:
    """A string value escaped for a single-quoted SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


class SchemaConflict(ValueError):
    """A write would change a stored column's type or the table's shape unasked."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the session.

    On a local master without one, a private folder is made and set as the
    checkpoint folder; on a cluster, a missing setting is an error, since a
    machine-local folder would not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


class Lakehouse:
    """Parquet tables of one catalog namespace under ``location``."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = "retail", fmt: str = "parquet", edition: str = ""
    ):
        if not _NAME.match(namespace):
            raise ValueError(f"invalid namespace {namespace!r}")
        self.spark = spark
        self.location = location.rstrip("/")
        self.namespace = namespace
        self.fmt = fmt
        self.edition = edition
        # Tables this lakehouse found missing; forgotten as soon as it writes them.
        # Sound under the one-writer-per-table rule stated above.
        self._absent: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "retail") -> "Lakehouse":
        """A new, empty lakehouse in its own namespace under the shared folder."""
        tag = uuid.uuid4().hex[:12]
        namespace = f"{prefix}_{tag}"
        return cls(spark, f"{shared_folder(spark)}/shelfline/{namespace}", namespace)

    # -- names and registration -------------------------------------------------

    def qualified(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name {table!r}")
        return f"`{self.namespace}`.`{self._stored(table)}`"

    def _stored(self, table: str) -> str:
        """The name under which this edition stores a table."""
        rebuilt = self.edition and table.startswith(REBUILT_LAYERS)
        return f"{table}__{self.edition}" if rebuilt else table

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{self._stored(table)}"

    def path(self, table: str) -> str:
        return f"{self.location}/{self._stored(table)}"

    def ensure_namespace(self) -> None:
        """Create the namespace if missing; tables already in it are left untouched."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def _register(self, table: str, partition_column: str | None = None) -> None:
        self.ensure_namespace()
        if not self.exists(table):
            # Columns added later are only in the newer files.
            merged = ", mergeSchema 'true'" if self.fmt == "parquet" else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} USING {self.fmt} "
                f"OPTIONS (compression '{CODEC}'{merged}) LOCATION '{self.path(table)}'"
            )
        if partition_column is not None or self._partition_columns(table):
            self.spark.catalog.recoverPartitions(self._name(table))
        self.spark.catalog.refreshTable(self._name(table))

    def _partition_columns(self, table: str) -> list[str]:
        described = [row["col_name"] for row in self.spark.sql(f"DESCRIBE TABLE {self.qualified(table)}").collect()]
        # The partition columns are listed once more after a heading of two lines.
        return described[described.index("# col_name") + 1 :] if "# col_name" in described else []

    def register(self, table: str) -> None:
        """Register a table stored by an earlier session under ``location`` by its name."""
        self._register(table)

    def has_table(self, table: str) -> bool:
        """True when the table is registered or has files under ``location`` (it is then registered)."""
        if self.exists(table):
            return True
        if table in self._absent:
            return False
        try:
            self._register(table)
            return True
        except Exception:  # nothing stored under that name
            self._absent.add(table)
            return False

    def tables(self) -> list[str]:
        self.ensure_namespace()
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace) if not t.isTemporary)

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            self._register(table)
        return self.spark.table(self.qualified(table))

    def row_counts(self, tables: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for the given tables (all by default), computed lazily."""
        names = tables if tables is not None else self.tables()
        parts = [self.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in names]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes -----------------------------------------------------------------

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.fmt).option("compression", CODEC)

    def _stored_schema(self, table: str) -> T.StructType | None:
        if not self.exists(table):
            return None
        return self.spark.table(self.qualified(table)).schema

    def overwrite(
        self,
        df: DataFrame,
        table: str,
        *,
        replace_schema: bool = False,
        partition_by: str | None = None,
    ) -> None:
        """Replace all rows of ``table`` (created if missing).

        Without ``replace_schema``, a stored table whose column names or types
        differ from ``df``'s raises ``SchemaConflict`` and nothing is written.
        """
        self._absent.discard(table)
        stored = self._stored_schema(table)
        if stored is not None and not replace_schema:
            want = [(f.name, f.dataType) for f in stored.fields]
            have = [(f.name, f.dataType) for f in self._ordered(df, partition_by).schema.fields]
            if want != have:
                raise SchemaConflict(f"{table}: stored columns {want} differ from {have}")
        self.ensure_namespace()
        # A full overwrite replaces every partition, whatever the session's default overwrite mode.
        writer = (
            self._writer(self._ordered(df, partition_by))
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("path", self.path(table))
        )
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.qualified(table))
        if partition_by:
            self.spark.catalog.recoverPartitions(self._name(table))
        self.spark.catalog.refreshTable(self._name(table))

    @staticmethod
    def _ordered(df: DataFrame, partition_by: str | None) -> DataFrame:
        if not partition_by:
            return df
        return df.select(*[c for c in df.columns if c != partition_by], partition_by)

    def new_columns(self, df: DataFrame, table: str, *, merge_schema: bool = True) -> list[T.StructField]:
        """Columns of ``df`` that the stored table lacks; names match in any case.

        A column whose type differs from the stored one raises
        ``SchemaConflict``, and so do new columns without ``merge_schema``.
        Nothing is written. A table that does not exist lacks nothing.
        """
        stored = self._stored_schema(table)
        if stored is None:
            return []
        types = {f.name.lower(): f.dataType for f in stored.fields}
        conflicts = [
            f"{f.name}: stored {types[f.name.lower()].simpleString()}, batch {f.dataType.simpleString()}"
            for f in df.schema.fields
            if types.get(f.name.lower(), f.dataType) != f.dataType
        ]
        if conflicts:
            raise SchemaConflict(f"{table}: " + "; ".join(conflicts))
        new = [f for f in df.schema.fields if f.name.lower() not in types]
        if new and not merge_schema:
            raise SchemaConflict(f"{table}: new columns {[f.name for f in new]} need merge_schema")
        return new

    def _fit(self, df: DataFrame, table: str, merge_schema: bool) -> DataFrame:
        """``df`` with exactly the stored table's columns, after adding its new ones to the table."""
        new = self.new_columns(df, table, merge_schema=merge_schema)
        if new:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({columns})")
            self.spark.catalog.refreshTable(self._name(table))
        have = {c.lower(): F.col(f"`{c}`") for c in df.columns}
        fields = self._stored_schema(table).fields
        return df.select(*[have.get(f.name.lower(), F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])

    def append(self, df: DataFrame, table: str, *, merge_schema: bool = False) -> None:
        """Append ``df``'s rows by column name (see ``new_columns`` for what is rejected).

        With ``merge_schema`` new columns are added to the table first. Stored
        columns missing from ``df`` are written as NULL.
        """
        self._absent.discard(table)
        if self._stored_schema(table) is None:
            self.overwrite(df, table)
            return
        fitted = self._fit(df, table, merge_schema)
        writer = self._writer(fitted).mode("append")
        partitions = self._partition_columns(table)
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.saveAsTable(self.qualified(table))
        self.spark.catalog.refreshTable(self._name(table))

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: str, values: list[str] | None = None, *, merge_schema: bool = False
    ) -> None:
        """Write ``df`` so that each ``partition_by`` value it holds replaces that value's stored rows.

        Columns are matched by name as in ``append``.

        Other values' rows stay. A value for which ``df`` has no rows keeps its
        old rows (see ``clear_partitions``). When the caller knows the values
        written (``values``), only those partitions are added to the catalog;
        otherwise the table's folders are listed to find them.
        """
        self._absent.discard(table)
        self.ensure_namespace()
        ordered = self._ordered(df, partition_by)
        stored = self._stored_schema(table)
        if stored is not None:
            if partition_by not in self._partition_columns(table):
                raise SchemaConflict(f"{table}: stored table is not partitioned by {partition_by}")
            ordered = self._fit(df, table, merge_schema)
        (
            self._writer(ordered)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .save(self.path(table))
        )
        if values is not None and stored is not None:
            self.add_partitions(table, partition_by, values)
        else:
            self._register(table, partition_by)

    def drop(self, table: str) -> None:
        """Empty a table and take it out of the catalog."""
        self.overwrite(self.spark.createDataFrame([], self._stored_schema(table)), table, replace_schema=True)
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self._absent.add(table)

    def add_partitions(self, table: str, partition_by: str, values: list[str]) -> None:
        """Register the given partition values of a stored table (no folder listing)."""
        specs = " ".join(f"PARTITION (`{partition_by}` = '{_quote(v)}')" for v in values)
        if specs:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self._name(table))

    def clear_partitions(self, table: str, partition_by: str, values: list[str]) -> None:
        """Replace the rows of the given partition values with nothing.

        Used before re-writing a batch whose new output may lack some values,
        which a dynamic partition overwrite would otherwise leave in place.
        """
        if not values or not self.has_table(table):
            return
        stored = self._stored_schema(table)
        empty = self.spark.createDataFrame([], T.StructType([f for f in stored.fields if f.name != partition_by]))
        shown = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        folders = {unquote(r[0].split("=", 1)[1]): r[0] for r in shown}

        def clear(value: str) -> None:
            # A write to the partition's own folder can run beside others; partitioned, it leaves no empty file.
            writer = self._writer(empty.withColumn("__part", F.lit(0))).partitionBy("__part")
            writer.mode("overwrite").option("partitionOverwriteMode", "static").save(f"{self.path(table)}/{folders[value]}")

        with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
            list(pool.map(clear, [v for v in values if v in folders]))
        view = f"__empty_{uuid.uuid4().hex[:12]}"
        empty.createOrReplaceTempView(view)
        try:
            for value in [v for v in values if v not in folders]:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION (`{partition_by}` = '{_quote(value)}') "
                    f"SELECT * FROM {view}"
                )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self._name(table))

    def drop_partitions(self, table: str, partition_by: str, values: list[str]) -> None:
        """Empty the given partitions and remove them from the catalog."""
        self.clear_partitions(table, partition_by, values)
        specs = ", ".join(f"PARTITION (`{partition_by}` = '{_quote(v)}')" for v in values)
        if specs:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {specs}")
        self.spark.catalog.refreshTable(self._name(table))

