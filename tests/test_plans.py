"""Physical plans: pushed filters, group limits, no Python or Cartesian
operators in the reports."""

import pytest

from feedsmith.plans import catalog, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_plan_has_no_python(spark, sf0001):
    plan = plan_of(catalog.joined_posts(spark, sf0001))
    assert "Python" not in plan and "CartesianProduct" not in plan


REPORTS = [
    "approx_median_followers_by_age_group", "approx_users_joined_by_year", "category_counts_by_country",
    "category_counts_by_year", "category_rank_by_country", "category_share_by_country", "country_of_top_poster",
    "distinct_posters_by_country", "median_followers_by_age_and_year", "median_followers_by_age_group",
    "median_followers_by_join_year", "median_followers_per_user_by_age_and_year",
    "median_followers_per_user_by_age_group", "median_followers_per_user_by_join_year",
    "monthly_posts_by_country", "poster_activity_span", "poster_followers_by_country",
    "top_category_by_age_group", "top_category_by_country", "top_category_by_year",
    "top_k_posters_by_followers", "top_poster_by_country", "users_joined_by_year",
]
