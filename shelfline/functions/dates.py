"""Date and time rules for the text dates of the raw tables.

Sales dates are ``yyyy-MM-dd HH:mm:ss`` text and snapshot dates ``yyyy-MM-dd``
text, both without a zone. Everything here parses text straight to a date or a
zone-less timestamp, so the session time zone never moves a day, and uses the
``try_`` parsers, so results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A day written yyyy-MM-dd with ASCII digits, nothing else.
PADDED_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A time written HH:mm:ss.
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# The corrupt-date marker written by the upstream system.
SENTINEL_DATE = "Invalid_Date_String"
# Landed file names: the upload moment follows this prefix, as
# yyyyMMdd_HHmmss (live uploads) or yyyyMMddHHmmss (manual uploads).
LANDED_FILE_PREFIX = "sales_incremental_"
LIVE_FILE_MOMENT = r"^sales_incremental_([0-9]{8}_[0-9]{6})\.parquet$"
MANUAL_FILE_MOMENT = r"^sales_incremental_([0-9]{14})\.parquet$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_day(text: str | Column) -> Column:
    """The date of a zero-padded ``yyyy-MM-dd`` text, else NULL (impossible days too).

    Once the pattern holds, a plain cast reads the date: Spark's built-in date
    parser is several times cheaper per row than a pattern formatter, and it
    rejects impossible days such as 2026-11-31 just the same.
    """
    t = _col(text)
    return F.when(t.rlike(PADDED_DAY), t.try_cast("date"))


def sale_day(sales_date: str | Column) -> Column:
    """Calendar day of a sale, or NULL when the text gives none.

    Valid when the first ten characters are a real ``yyyy-MM-dd`` date and are
    followed by nothing, a blank or ``T``. So ``2026-11-05``,
    ``2026-11-05 10:12:00``, ``2026-11-05T10:12:00`` and a trailing blank are
    valid; ``2026-11-31``, ``2026/11/05`` and ``05.11.2026`` are not.
    """
    t = _col(sales_date)
    tail_ok = (F.length(t) == 10) | F.substring(t, 11, 1).isin(" ", "T")
    return F.when(tail_ok, padded_day(F.substring(t, 1, 10)))


def sale_hour(sales_date: str | Column) -> Column:
    """Hour of day (0-23) of a sale, NULL when the text carries no valid time.

    Character 11 must be a blank or ``T`` and characters 12-19 ``HH:mm:ss``.
    """
    t = _col(sales_date)
    hour, _, _, ok = _clock_parts(F.substring(t, 12, 8))
    return F.when(F.substring(t, 11, 1).isin(" ", "T") & ok, hour)


def _clock_parts(clock: Column) -> tuple[Column, Column, Column, Column]:
    """Hour, minute, second of an ``HH:mm:ss`` text and whether they form a real time."""
    hour = F.substring(clock, 1, 2).try_cast("int")
    minute = F.substring(clock, 4, 2).try_cast("int")
    second = F.substring(clock, 7, 2).try_cast("int")
    ok = clock.rlike(CLOCK_TIME) & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return hour, minute, second, ok


def _at(day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Zone-less timestamp of a date and a time of day; no time zone is consulted."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, second)


def sale_moment(sales_date: str | Column) -> Column:
    """A sale's moment when its text is exactly ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    t = _col(sales_date)
    hour, minute, second, ok = _clock_parts(F.substring(t, 12, 8))
    well_formed = (F.length(t) == 19) & (F.substring(t, 11, 1) == " ") & ok
    return F.when(well_formed, _at(padded_day(F.substring(t, 1, 10)), hour, minute, second))


def sale_hour_start(sales_date: str | Column) -> Column:
    """A sale's moment truncated to the hour, as a zone-less timestamp.

    The day follows ``sale_day``; the hour comes from ``sale_hour`` and a bare
    date counts as midnight. Other valid-day texts without a readable time give NULL.
    """
    t = _col(sales_date)
    day = sale_day(t)
    hour = F.when(F.length(t) == 10, F.lit(0)).otherwise(sale_hour(t))
    return F.when(day.isNotNull() & hour.isNotNull(), _at(day, hour, F.lit(0), F.lit(0)))


def file_moment(source_file: str | Column) -> Column:
    """Upload moment written in a landed file's name, as a zone-less timestamp."""
    s = _col(source_file)
    live = F.regexp_extract(s, LIVE_FILE_MOMENT, 1)
    manual = F.regexp_extract(s, MANUAL_FILE_MOMENT, 1)
    digits = F.when(live != "", F.regexp_replace(live, "_", "")).when(manual != "", manual)
    day = F.try_to_date(F.substring(digits, 1, 8), "yyyyMMdd")
    clock = F.concat_ws(":", F.substring(digits, 9, 2), F.substring(digits, 11, 2), F.substring(digits, 13, 2))
    hour, minute, second, ok = _clock_parts(clock)
    return F.when(day.isNotNull() & ok, _at(day, hour, minute, second))


def file_style(source_file: str | Column) -> Column:
    """'live' for yyyyMMdd_HHmmss names, 'manual' for yyyyMMddHHmmss names."""
    s = _col(source_file)
    return F.when(s.rlike(LIVE_FILE_MOMENT), F.lit("live")).when(s.rlike(MANUAL_FILE_MOMENT), F.lit("manual"))


def week_start(day: str | Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")
