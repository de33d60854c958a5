"""Reading post times and join dates, and calendar years in UTC.

Times in the feeds are local date-times in UTC written as text.  They are
read so that the result does not depend on the session time zone: the text
is checked against a strict pattern and read with an explicit UTC offset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

# 'yyyy-mm-dd', then optionally 'T' or a space and 'hh:mm:ss' with an optional
# fraction.  Year 0000 does not exist.
_LOCAL_DATE_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_local_timestamp(text: Column | str) -> Column:
    """Text ``yyyy-mm-dd[( |T)hh:mm:ss[.f]]`` read as a UTC local date-time; a
    date alone means midnight.  Impossible dates, other text and empty text
    give NULL."""
    t = _col(text)
    with_time = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    return F.when(
        t.rlike(_LOCAL_DATE_TIME),
        F.concat(with_time, F.lit("Z")).try_cast("timestamp"),
    )


def to_utc_timestamp_of(column: Column | str, dtype) -> Column:
    """Timestamp of a column that is text, a date (midnight UTC) or already
    a timestamp."""
    c = _col(column)
    if isinstance(dtype, TimestampType):
        return c
    if isinstance(dtype, DateType):
        return parse_local_timestamp(c.cast("string"))
    return parse_local_timestamp(c)


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, computed from its epoch
    microseconds so that no session time zone takes part."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session zone."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(utc_date(ts))


def year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def in_years(ts: Column | str, lo: int, hi: int) -> Column:
    """``ts`` within calendar years ``lo`` to ``hi`` inclusive, in UTC.

    Written as a half-open range of instants so that Parquet scans can push
    it down and prune row groups; NULL is excluded."""
    c = _col(ts)
    return (c >= F.lit(year_start(lo))) & (c < F.lit(year_start(hi + 1)))
