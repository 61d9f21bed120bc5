"""Fact-to-dimension joins that stay safe when a dimension grows or a key is hot.

Sales are the only table that grows without bound; products, snapshots,
customers and suppliers are dimensions. A dimension is broadcast only after
its size has been measured and found under a limit. Beyond the limit the join
is a shuffle join. Keys that hold more rows than an average shuffle task (a
product with a third of all sales, say) are found first; their rows get a
salt and their dimension rows a copy per salt, which spreads them over
``salt_buckets`` tasks. All other keys are joined as they are. The salt is a
hash of the row's identity and its input partition, so a retried task
computes the same salts and a lost executor never changes the result.

Both limits can be set per session:

* ``shelfline.join.broadcastLimitBytes`` (default 128 MiB)
* ``shelfline.join.saltBuckets`` (default 64)
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F, types as T

BROADCAST_LIMIT_CONF = "shelfline.join.broadcastLimitBytes"
SALT_BUCKETS_CONF = "shelfline.join.saltBuckets"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 64

#: Key values that the search for hot keys keeps count of, for each shuffle task, and in all (Spark's limit).
TRACKED_PER_TASK = 20
MOST_TRACKED = 1_000_000

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
}


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def estimated_bytes(df: DataFrame) -> int:
    """Measured in-memory size of ``df``: fixed widths plus actual string bytes, per row.

    Runs one aggregation over ``df`` (meant for dimensions, never for facts),
    each time, as a file may have been replaced under its own name.
    """
    widths: list[Column] = [F.lit(16)]  # per-row overhead in a hashed relation
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif isinstance(field.dataType, T.ArrayType):  # of numbers or dates
            widths.append(F.greatest(F.size(c), F.lit(0)) * 8 + 16)
        else:
            widths.append(F.lit(_FIXED_WIDTH.get(type(field.dataType), 8)))
    row_bytes = reduce(lambda a, b: a + b, widths)
    return int(df.agg(F.sum(row_bytes.cast("long")).alias("b")).first()["b"] or 0)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` measures at most ``limit`` bytes (session setting by default)."""
    limit = _conf_int(df, BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT) if limit is None else limit
    return estimated_bytes(df) <= limit


def frequent_keys(fact: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """One row: the hashes of the most frequent key values with their counts (``top``), and all rows (``total``).

    Each task of the one pass over the key columns sends on a short sketch, not a count per value.
    """
    tracked = min(max(1000, TRACKED_PER_TASK * tasks), MOST_TRACKED)
    key = F.xxhash64(*[F.col(f"`{key}`") for key in keys])
    top = F.call_function("approx_top_k", key, F.lit(min(2 * tasks, tracked)), F.lit(tracked))
    return fact.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))


def hot_key_hashes(fact: DataFrame, keys: list[str]) -> list[int]:
    """Hashes of the key values, NULL included, that hold more rows than an average shuffle task.

    None is missed. One with slightly fewer rows may be taken for hot, too,
    which does no harm. There are about as many as shuffle tasks at most, so
    they fit the driver.
    """
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = frequent_keys(fact, keys, tasks).first()
    return [value["item"] for value in found["top"] or [] if value["count"] > found["total"] / tasks]


def _salted_join(
    fact: DataFrame,
    dim: DataFrame,
    pairs: list[tuple[str, str]],
    how: str,
    hot: list[int],
    spread_by: list[str],
    buckets: int,
    only: Column | None = None,
) -> DataFrame:
    """Join with the rows of hot keys dealt over ``buckets`` salts."""
    kinds = [fact.schema[fk].dataType for fk, _ in pairs]
    fact_hot = F.xxhash64(*[F.col(f"`{fk}`") for fk, _ in pairs]).isin(hot)
    dim_hot = F.xxhash64(*[F.col(dk).cast(kind) for (_, dk), kind in zip(pairs, kinds)]).isin(hot)
    # Counting on from the hash by input partition deals out identical copies of a row evenly, too.
    own = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in spread_by]), F.lit(buckets))
    spread = F.pmod(own + F.spark_partition_id(), F.lit(buckets)).cast("int")
    salted = fact.withColumn("__salt", F.when(fact_hot, spread).otherwise(0).cast("long"))
    copies = dim.withColumn("__dim_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.when(dim_hot, buckets - 1).otherwise(0).cast("long"))))
    same = [F.col(f"`{fk}`") == F.col(dk) for fk, dk in [*pairs, ("__salt", "__dim_salt")]]
    same += [] if only is None else [only]
    return salted.join(copies, reduce(and_, same), how).drop("__salt", "__dim_salt")


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[tuple[str, str]],
    how: str = "inner",
    *,
    spread_by: str | None = None,
    hot_keys: bool = True,
    only: Column | None = None,
    few_rows: bool = False,
    keys_in: DataFrame | None = None,
    broadcast_limit: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``(fact column, dim column)`` pairs.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The dim's
    key columns are dropped from the result; all other dim columns must have
    names that differ from the fact's. NULL keys never match. ``only`` is a
    further condition for a match, on other columns of both sides.

    ``spread_by`` names a fact column that tells the rows of one key apart;
    without it all columns do, which makes the scan read them all where a key
    is hot. ``hot_keys=False`` says the fact holds at most one row per key (it
    was aggregated by that key), so no key can be hot. The rows of a stream
    come in batches of bounded size and are not searched for hot keys either.
    ``keys_in`` is a table with the fact's keys that is cheaper to search, say
    the fact before another join.

    ``few_rows=True`` says the fact is a small batch. Then only the dimension
    rows that it needs are moved, and nothing is measured.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    renamed = dim
    pairs = []
    for i, (fact_key, dim_key) in enumerate(on):
        tmp = f"__dim_key_{i}"
        renamed = renamed.withColumnRenamed(dim_key, tmp)
        pairs.append((fact_key, tmp))
    same = reduce(and_, [F.col(f"`{fk}`") == F.col(tk) for fk, tk in pairs] + ([] if only is None else [only]))

    searched = fact if keys_in is None else keys_in
    if few_rows:
        keys = searched.select(*[F.col(f"`{fk}`").alias(f"{tk}_needed") for fk, tk in pairs])
        needed = renamed.join(F.broadcast(keys), reduce(and_, [F.col(tk) == F.col(f"{tk}_needed") for _, tk in pairs]), "left_semi")
        joined = fact.join(F.broadcast(needed), same, how)
    elif fits_broadcast(renamed, broadcast_limit):
        joined = fact.join(F.broadcast(renamed), same, how)
    else:
        hot = hot_key_hashes(searched, [fk for fk, _ in pairs]) if hot_keys and not fact.isStreaming else []
        if not hot:
            joined = fact.join(renamed, same, how)
        else:
            n = _conf_int(fact, SALT_BUCKETS_CONF, DEFAULT_SALT_BUCKETS) if salt_buckets is None else salt_buckets
            joined = _salted_join(fact, renamed, pairs, how, hot, [spread_by] if spread_by else fact.columns, n, only)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[tk for _, tk in pairs])
