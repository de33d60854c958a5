"""Column expressions.  Every function takes and returns a ``Column`` and is
built from Spark's own functions, so it runs inside whole-stage codegen."""

from feedsmith.functions.counts import follower_count_scaled, follower_count_to_int, lenient_int
from feedsmith.functions.sentinels import null_sentinel
from feedsmith.functions.text import full_name, strip_location_label
from feedsmith.functions.times import in_years, parse_local_timestamp, utc_date, utc_hour, utc_year

__all__ = [
    "follower_count_scaled",
    "follower_count_to_int",
    "full_name",
    "in_years",
    "lenient_int",
    "null_sentinel",
    "parse_local_timestamp",
    "strip_location_label",
    "utc_date",
    "utc_hour",
    "utc_year",
]
