"""Aligned sampling, key numbering and offset pages against brute force."""

from collections import Counter
from random import Random

import pandas as pd
import pytest
from feedsmith.plans import catalog


def test_publish_sample_rows(spark, sf0001):
    lines = catalog.publish_tables_to_topics(spark, sf0001, draws=20, seed=1)
    topics = Counter(r.topic.split(".")[-1] for r in lines.collect())
    assert 20 <= topics["pin"] and topics["geo"] > 0 and topics["user"] > 0


def test_posts_at_offset_against_reference_sql(spark, sf001):
    from tests.conftest import as_bag, duck_over

    got = catalog.posts_at_offset(spark, sf001).collect()
    want = duck_over(sf001).execute(catalog.RAW_TABLE_SQL["posts_at_offset"]).fetchall()
    assert len(got) == 1 and as_bag(got) == as_bag(want)
