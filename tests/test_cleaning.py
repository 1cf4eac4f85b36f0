"""The clean copy of the store: every comment id in exactly one table."""

from pyspark.sql import functions as F

from emolens.operators.cleaning import with_post_url
from emolens.plans import stored
from emolens.sources.tables import read_table


def test_every_comment_is_clean_or_stray(spark, store, sf001):
    clean = stored.clean_store_build(spark, sf001, store)
    strays, posts = store.read("stray_comments"), store.read("clean_posts")
    ids = read_table(spark, sf001, "comments", ["id"]).distinct()
    assert strays.count() and not clean.join(strays, "id").count()
    kept = clean.count()
    assert kept + strays.select("id").distinct().count() == ids.count()
    assert not clean.join(posts, clean.postUrl == posts.url, "left_anti").count()
    assert stored.clean_store_build(spark, sf001, store).count() == kept  # replaces the tables


def test_comments_of_a_popular_post_stay_spread_over_tasks(spark, store):
    urls = F.element_at(F.array(*map(F.lit, ["hot", "hot", "hot", "gone", "gone", "quiet"])), (F.col("id") % 6 + 1).cast("int"))
    comments = spark.range(0, 600, 1, 4).select(F.when(F.col("id") < 588, urls).otherwise("rare").alias("postUrl"), "id")
    posts = spark.createDataFrame([("hot", "hot/"), ("quiet", "quiet"), ("rare", "rare")], ["postUrl", "url"])
    expected = {("hot/", 294), ("quiet", 98), ("rare", 12)}
    for per_task in (1000, 150, 50):
        tied = with_post_url(comments, posts, per_task)
        assert {(r[0], r[1]) for r in tied.groupBy("postUrl").count().collect()} == expected
    tied.write.parquet(store.path("tied"))
    tasks = spark.read.parquet(store.path("tied")).where("postUrl = 'hot/'").groupBy(F.input_file_name()).count()
    assert tasks.agg(F.max("count")).first()[0] < 100
