"""Audits of the stored posts and comments.

Comments are heavily skewed: one giveaway post can draw a tenth of them and one bot writes a
few percent.  Every audit therefore aggregates comments by their own keys first (partial
aggregation absorbs the hot keys) and only then joins the much smaller per-url results to the
posts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions import text as T
from emolens.sources.schemas import POST_COLUMNS
from emolens.sources.tables import spread


def post_owners(posts: DataFrame) -> DataFrame:
    """Distinct (url, ownerUsername) pairs: who owns the post at a url."""
    return posts.select("url", "ownerUsername").distinct()


def account_activity_summary(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per account: stored posts, rows, time span, best like count and collected comments."""
    per_owner = posts.groupBy("ownerUsername").agg(
        F.count_distinct("id").alias("post_count"),
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("first_post"),
        F.max("timestamp").alias("last_post"),
        F.max("likesCount").alias("max_likes"),
    )
    per_url = comments.groupBy("postUrl").agg(F.count("*").alias("n"))
    stored = (
        post_owners(posts)
        .join(per_url, F.col("url") == F.col("postUrl"))
        .groupBy("ownerUsername")
        .agg(F.sum("n").alias("stored_comments"))
    )
    return per_owner.join(stored, "ownerUsername", "left").select(
        "ownerUsername", "post_count", "row_count", "first_post", "last_post", "max_likes",
        F.coalesce("stored_comments", F.lit(0)).cast("long").alias("stored_comments"),
    )


def comment_coverage(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post url: reported comment count against comments actually stored."""
    reported = posts.groupBy("url").agg(F.max("commentsCount").alias("reported"))
    stored = comments.groupBy("postUrl").agg(
        F.count("*").alias("stored_rows"), F.count_distinct("id").alias("stored_ids")
    )
    j = reported.join(stored, F.col("url") == F.col("postUrl"), "left")
    return j.select(
        "url",
        "reported",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("stored_ids", F.lit(0)).cast("long").alias("stored_ids"),
        F.when(F.col("reported").isNull() | (F.col("reported") == 0), F.lit(None).cast("double"))
        .otherwise(F.coalesce("stored_ids", F.lit(0)) / F.col("reported"))
        .alias("coverage"),
    )


def orphan_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comment urls that match no stored post, flagged when only the final '/' is missing."""
    urls = posts.select("url").distinct()
    per_url = comments.groupBy("postUrl").agg(F.count("*").alias("comments"))
    orphans = per_url.join(urls, F.col("postUrl") == F.col("url"), "left_anti")
    slash = urls.select(F.col("url").alias("__u"))
    return orphans.join(slash, F.concat(F.col("postUrl"), F.lit("/")) == F.col("__u"), "left").select(
        "postUrl", "comments", F.col("__u").isNotNull().alias("slash_match")
    )


def duplicate_posts_audit(posts: DataFrame) -> DataFrame:
    """Post ids stored more than once: rows, distinct versions, like and comment ranges."""
    return (
        posts.groupBy("id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in POST_COLUMNS])).alias("versions"),
            F.min("likesCount").alias("min_likes"),
            F.max("likesCount").alias("max_likes"),
            F.max("commentsCount").alias("max_comments"),
        )
        .where(F.col("rows") > 1)
    )


#: Columns that break ties between snapshots, in order, each greatest first with nulls last:
#: the counts (which only grow), then displayUrl and caption, then all other columns,
#: so that the choice never depends on row order.
SNAPSHOT_ORDER = [
    "commentsCount", "likesCount", "displayUrl", "caption",
    "type", "url", "firstComment", "timestamp", "ownerFullName", "ownerUsername", "ownerId",
    "hashtags", "latestComments",
]


def latest_post_snapshots(posts: DataFrame) -> DataFrame:
    """One current row per post id, chosen by :data:`SNAPSHOT_ORDER`.  The arg-max combines
    map-side, so a post stored many times never gathers its copies in one place."""

    def desc_nulls_last(c):
        return [F.col(c).isNotNull(), F.col(c)]

    key = F.struct(*[part for c in SNAPSHOT_ORDER for part in desc_nulls_last(c)])
    best = posts.groupBy("id").agg(F.max_by(F.struct(*[F.col(c) for c in POST_COLUMNS]), key).alias("r"))
    return best.select("r.*")


def top_commenters(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most stored comments: rows, posts, and emoji-only comments."""
    emoji_only = (F.size(T.emoji_array("text")) > 0) & (T.han_only("text") == "")
    per = spread(comments).groupBy("ownerUsername").agg(
        F.count("*").alias("rows"),
        F.count_distinct("postUrl").alias("posts"),
        F.sum(F.when(emoji_only, 1).otherwise(0)).cast("long").alias("emoji_only"),
    )
    order = [F.desc("rows"), F.asc("ownerUsername")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ownerUsername", "rows", "posts", "emoji_only")


def repeated_comment_texts(comments: DataFrame, min_posts: int = 3) -> DataFrame:
    """Texts one account posted on at least ``min_posts`` different posts."""
    return (
        comments.where(~T.is_blank("text"))
        .groupBy("ownerUsername", "text")
        .agg(F.count_distinct("postUrl").alias("posts"), F.count("*").alias("rows"))
        .where(F.col("posts") >= min_posts)
    )


#: HLL sketch size (log2 of the number of buckets): relative error about 1.04 / sqrt(2^14), 0.8%.
#: Small groups stay in the sketch's exact coupon list, so a few commenters are counted exactly.
HLL_LG_K = 14


def _distinct_estimate(c: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), HLL_LG_K)).cast("double")


def approx_distinct_commenters_per_post(comments: DataFrame) -> DataFrame:
    """Estimated distinct commenters per post url (an HLL sketch per url, combined map-side),
    with exact row counts."""
    return comments.groupBy("postUrl").agg(
        _distinct_estimate("ownerUsername").alias("commenters"),
        F.count("*").alias("rows"),
    )


def approx_daily_active_commenters(comments: DataFrame) -> DataFrame:
    """Estimated distinct commenters per UTC day (an HLL sketch per day), with exact row counts."""
    return comments.groupBy(F.to_date("timestamp").alias("day")).agg(
        _distinct_estimate("ownerUsername").alias("commenters"),
        F.count("*").alias("comment_rows"),
    )


def comment_likes_percentiles(posts: DataFrame, comments: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per post owner: p50, p90 and p99 of comment likes, from a likes histogram.

    Comments are first reduced to (postUrl, likesCount, rows); the histogram per owner has one
    row per distinct like count, so the exact percentile (the value at position ceil(q*n)) is
    a running sum over a small group, whatever the number of comments.
    """
    hist = (
        comments.where(F.col("likesCount").isNotNull())
        .groupBy("postUrl", "likesCount")
        .agg(F.count("*").alias("cnt"))
    )
    owned = (
        hist.join(post_owners(posts), F.col("postUrl") == F.col("url"))
        .groupBy("ownerUsername", "likesCount")
        .agg(F.sum("cnt").alias("cnt"))
    )
    w_run = Window.partitionBy("ownerUsername").orderBy("likesCount").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy("ownerUsername")
    run = owned.select(
        "ownerUsername", "likesCount", F.sum("cnt").over(w_run).alias("cum"), F.sum("cnt").over(w_all).alias("n")
    )
    aggs = [F.first("n").alias("n")]
    for q in quantiles:
        # ceil(q * n) in exact decimal arithmetic: a double 0.99 * n can round up past an integer.
        pos = F.ceil(F.lit(Decimal(repr(q))) * F.col("n"))
        name = "p" + format(q * 100, "g").replace(".", "_")
        aggs.append(F.min(F.when(F.col("cum") >= pos, F.col("likesCount"))).alias(name))
    return run.groupBy("ownerUsername").agg(*aggs)
