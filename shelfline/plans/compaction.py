"""Few large stored files instead of many small ones in the tables that hold landed sales.

Every landed file's rows are first written to a part (a partition) of their own,
so that loading the file again replaces exactly them. At one upload a minute this
leaves very many small files. ``merge_parts`` moves the rows of such parts into
one part per upload day, inside the same table. A merged file can still be loaded
again: ``take_out`` removes its rows from the merged part first.

Rows that move are stored as a complete copy before any part changes. A run that
stops leaves the copy, and every load, rebuild or merge first completes the move
from it (``finish_merge``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shelfline.functions.dates import file_moment
from shelfline.sources.tables import Lakehouse

BATCH = "SourceFile"
# The part that a row is stored in: its landed file, the upload day of merged files, or NULL for the history.
PART = "LoadPart"
_OLD_PART = "OldLoadPart"
_MERGED = "uploaded_"


def _merged_part() -> Column:
    """The part that a landed file's rows are merged into; NULL if its name holds no upload moment."""
    return F.concat(F.lit(_MERGED), F.to_date(file_moment(BATCH)).cast("string"))


def of_files(names: list[str]) -> Column:
    """Condition for the rows of some landed files, which skips the parts of all others."""
    return (F.col(PART).isin(names) | F.col(PART).startswith(_MERGED)) & F.col(BATCH).isin(names)


def _copy_of(table: str) -> str:
    return f"{table}_being_merged"


def finish_merge(lake: Lakehouse, table: str) -> list[str]:
    """Put copied rows into their new parts and empty their old ones; returns the parts written."""
    copy = _copy_of(table)
    if not lake.exists(copy):
        return []
    rows = lake.read(copy)
    moves = rows.select(_OLD_PART, PART).distinct().collect()
    filled = sorted({r[PART] for r in moves})
    # A small day becomes one stored file, a large one several of a good size.
    packed = rows.drop(_OLD_PART).hint("rebalance", PART).sortWithinPartitions(PART, BATCH)
    lake.replace_partitions(packed, table, PART, filled)
    lake.drop_partitions(table, PART, sorted({r[_OLD_PART] for r in moves} - set(filled)))
    lake.drop(copy)
    return filled


def _move(lake: Lakehouse, table: str, rows: DataFrame) -> list[str]:
    """Replace the parts that ``rows`` come from by those that they name."""
    lake.overwrite(rows, _copy_of(table), replace_schema=True)
    return finish_merge(lake, table)


def merge_parts(lake: Lakehouse, table: str, names: list[str]) -> None:
    """Move the rows of the given landed files from parts of their own into one part per upload day."""
    finish_merge(lake, table)
    stored = lake.read(table).withColumn(_OLD_PART, F.col(PART))
    moving = stored.where(F.col(PART).isin(names)).withColumn(PART, _merged_part())
    days = [r[0] for r in moving.select(PART).distinct().collect()]
    if days:
        _move(lake, table, moving.unionByName(stored.where(F.col(PART).isin(days))))


def take_out(lake: Lakehouse, table: str, names: list[str]) -> None:
    """Remove the rows of the given landed files from merged parts; parts of their own stay."""
    if not names or not lake.has_table(table):
        return
    files = lake.spark.createDataFrame([(name,) for name in names], f"{BATCH} string")
    days = [r[0] for r in files.select(_merged_part()).distinct().collect() if r[0] is not None]
    stored = lake.read(table).where(F.col(PART).isin(days))
    theirs = F.col(BATCH).isin(names)
    touched = [r[0] for r in stored.where(theirs).select(PART).distinct().collect()]
    if touched:
        others = stored.where(F.col(PART).isin(touched) & ~theirs)
        left = _move(lake, table, others.withColumn(_OLD_PART, F.col(PART)))
        lake.drop_partitions(table, PART, [part for part in touched if part not in left])
