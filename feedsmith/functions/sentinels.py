"""Placeholder texts to NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_sentinel(column: Column | str, sentinels: Iterable[str]) -> Column:
    """``column`` with every value equal (whole and case-sensitive) to one of
    ``sentinels`` replaced by NULL; all other values, NULL included, kept."""
    c = F.col(column) if isinstance(column, str) else column
    values = list(sentinels)
    if not values:
        return c
    return F.when(~c.isin(values), c)
