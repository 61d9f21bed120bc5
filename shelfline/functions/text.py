"""Label clean-up for free-text dimension values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(label: str | Column) -> Column:
    """Surrounding blanks removed and letters lower-cased; inner spaces kept; NULL stays NULL."""
    return F.lower(F.trim(_col(label)))


def clean_label_upper(label: str | Column) -> Column:
    """Like ``clean_label`` but upper-cased, for codes such as country names."""
    return F.upper(F.trim(_col(label)))
