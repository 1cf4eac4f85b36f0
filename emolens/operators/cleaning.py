"""A clean copy of the stored comments: each once, tied to its post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emolens.sources.schemas import COMMENTS

#: Which row of a comment is kept, each greatest first with nulls last: the like count only grows.
COMMENT_ORDER = ["likesCount", "timestamp", "text", "postUrl", "ownerUsername"]

#: More comments than this under one url are not gathered to look up their post.
COMMENTS_PER_TASK = 100_000


def with_post_url(comments: DataFrame, by_url: DataFrame, per_task: int = COMMENTS_PER_TASK) -> DataFrame:
    """The comments that have a post, with its ``url`` as ``postUrl``; ``by_url`` has one row per ``postUrl``.

    One post can draw a tenth of all comments, which would land in one task of a join.  Urls with more than ``per_task``
    comments are few, so they are broadcast and looked up where the comments are read.
    """
    many = comments.groupBy("postUrl").agg(F.count("*").alias("n")).where(F.col("n") > per_task).select("postUrl")
    popular = F.broadcast(many.join(by_url, "postUrl", "left").checkpoint())
    looked_up = comments.join(popular, "postUrl").where(F.col("url").isNotNull())
    # The urls are the small side: hashed, they spare a sort of the comments.
    joined = comments.join(popular, "postUrl", "left_anti").join(by_url.hint("shuffle_hash"), "postUrl")
    return looked_up.unionByName(joined).withColumn("postUrl", F.col("url")).select(*comments.columns)


def clean_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per comment id that has a post, with ``postUrl`` as the post's own ``url``.

    A comment belongs to the post at its ``postUrl``, or else to the one whose url only ends in a further ``/``.
    """
    urls = posts.select("url", F.col("url").alias("postUrl"), F.lit(0).alias("way"))
    shorter = F.expr("left(url, length(url) - 1)")
    slashed = posts.where(F.col("url").endswith("/")).select("url", shorter.alias("postUrl"), F.lit(1).alias("way"))
    by_url = urls.unionByName(slashed).groupBy("postUrl").agg(F.min_by("url", "way").alias("url"))
    tied = with_post_url(comments, by_url)
    order = F.struct(*(part for c in COMMENT_ORDER for part in (F.col(c).isNotNull(), F.col(c))))
    return tied.groupBy("id").agg(F.max_by(F.struct(*COMMENTS.names), order).alias("kept")).select("kept.*")


def stray_comments(comments: DataFrame, clean: DataFrame) -> DataFrame:
    """All rows, unchanged, of the comments of which :func:`clean_comments` found no post."""
    return comments.join(clean.select("id"), "id", "left_anti").select(COMMENTS.names)
