"""Text expressions of the cleaners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.schemas import SAVE_LOCATION_LABEL


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_location_label(location: Column | str, label: str = SAVE_LOCATION_LABEL, trim: bool = False) -> Column:
    """Remove every case-sensitive occurrence of ``label``: ``Local save in
    /data/art`` becomes `` /data/art``, or ``/data/art`` with ``trim=True``
    (surrounding spaces removed)."""
    stripped = F.replace(_col(location), F.lit(label), F.lit(""))
    return F.trim(stripped) if trim else stripped


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
