"""DataFrame transforms: each takes and returns a DataFrame and can be used
with ``DataFrame.transform``."""

from feedsmith.operators.aggregates import count_non_null, exact_median, per_user_max
from feedsmith.operators.cleaning import (
    clean_geo,
    clean_geo_rows,
    clean_pin,
    clean_pin_rows,
    clean_user,
    clean_user_rows,
    dedup_rows,
    null_pin_sentinels,
)
from feedsmith.operators.joins import clean_and_join_colocated, join_posts
from feedsmith.operators.records import explode_records, line_problem, parse_records, split_malformed

__all__ = [
    "clean_and_join_colocated",
    "clean_geo",
    "clean_geo_rows",
    "clean_pin",
    "clean_pin_rows",
    "clean_user",
    "clean_user_rows",
    "count_non_null",
    "dedup_rows",
    "exact_median",
    "explode_records",
    "join_posts",
    "line_problem",
    "null_pin_sentinels",
    "parse_records",
    "per_user_max",
    "split_malformed",
]
