"""Follower counts as displayed ("731", "48k", "1.5k", "2M") to numbers.

Two readings are offered:

* :func:`follower_count_to_int` - the cleaner's reading: ``k`` and ``M`` are
  replaced as text by ``000`` and ``000000`` and the result is read as an
  integer the lenient way (a fraction is cut off), so ``1.5k`` becomes
  ``1.5000`` and then 1.
* :func:`follower_count_scaled` - ``k`` and ``M`` are multipliers, so ``1.5k``
  is 1500.

Both are pure Column expressions; anything unreadable becomes NULL rather than
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Optional sign, digits, one '.', digits; at least one digit overall.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\s*$"
# Digits, optional '.' with digits, optional single k or M suffix.
_SCALED_TEXT = r"^\s*([0-9]+(\.[0-9]+)?)([kM]?)\s*$"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def lenient_int(text: Column | str) -> Column:
    """Read text as an int the lenient way: surrounding white space ignored,
    ``[+-]digits`` gives the number (NULL if it does not fit in int),
    ``[+-]digits.digits`` gives its integer part (``.5`` is 0), anything
    else gives NULL."""
    t = _col(text)
    trimmed = F.regexp_replace(t, r"^\s+|\s+$", "")
    sign = F.regexp_extract(trimmed, r"^([+-]?)", 1)
    int_part = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(int_part == "", F.lit("0")).otherwise(int_part))
    return (
        F.when(t.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))
        .when(t.rlike(_DECIMAL_TEXT), whole.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def follower_count_to_int(text: Column | str) -> Column:
    """The cleaner's reading: every ``k`` becomes ``000``, then every ``M``
    becomes ``000000`` (case-sensitive), then :func:`lenient_int`."""
    expanded = F.regexp_replace(F.regexp_replace(_col(text), "k", "000"), "M", "000000")
    return lenient_int(expanded)


def follower_count_scaled(text: Column | str) -> Column:
    """``k`` (thousand) and ``M`` (million) as multipliers, cut to a whole
    number as a bigint: ``1.5k`` is 1500, ``2.4M`` 2400000, ``731`` 731.
    Anything else (``12K``, ``1,200``, ``3.4 k``, ``1e3``, empty) is NULL."""
    t = _col(text)
    number, suffix = F.regexp_extract(t, _SCALED_TEXT, 1), F.regexp_extract(t, _SCALED_TEXT, 3)
    whole, fraction = F.substring_index(number, ".", 1), F.regexp_extract(number, r"\.([0-9]+)$", 1)
    shift = F.when(suffix == "k", F.lit(3)).when(suffix == "M", F.lit(6)).otherwise(F.lit(0))
    # Multiplying moves digits over the point; what stays behind it is cut.
    digits = F.concat(whole, F.rpad(F.substring(fraction, F.lit(1), shift), shift, F.lit("0")))
    return F.when(t.rlike(_SCALED_TEXT), digits.try_cast("bigint"))
