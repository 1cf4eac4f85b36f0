"""The approximate commenter counts stay within their error bounds of the exact counts."""

import os

import pytest
from pyspark.sql import functions as F

from emolens.plans import stored
from emolens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_commenters_per_post_within_ten_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {
        r.postUrl: (r.n, r.rows)
        for r in read_table(spark, d, "comments")
        .groupBy("postUrl")
        .agg(F.count_distinct("ownerUsername").alias("n"), F.count("*").alias("rows"))
        .collect()
    }
    got = stored.approx_distinct_commenters_per_post(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[r.postUrl]
        assert r.rows == rows
        assert abs(r.commenters - n) <= 0.1 * n, (r.postUrl, r.commenters, n)
        if n == 1:
            assert r.commenters == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_commenters_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = {
        r.day: (r.n, r.rows)
        for r in read_table(spark, d, "comments")
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count_distinct("ownerUsername").alias("n"), F.count("*").alias("rows"))
        .collect()
    }
    got = stored.approx_daily_active_commenters(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[r.day]
        assert r.comment_rows == rows
        assert abs(r.commenters - n) <= 0.05 * n, (r.day, r.commenters, n)
