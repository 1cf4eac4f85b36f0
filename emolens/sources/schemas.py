"""Declared schemas of the stored and landed tables.  Column names keep the collection
service's camelCase."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LATEST_COMMENT = StructType(
    [
        StructField("id", StringType()),
        StructField("text", StringType()),
        StructField("ownerUsername", StringType()),
        StructField("timestamp", StringType()),
        StructField("likesCount", LongType()),
    ]
)

POSTS = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("caption", StringType()),
        StructField("hashtags", ArrayType(StringType())),
        StructField("url", StringType()),
        StructField("commentsCount", LongType()),
        StructField("firstComment", StringType()),
        StructField("latestComments", ArrayType(LATEST_COMMENT)),
        StructField("displayUrl", StringType()),
        StructField("likesCount", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("ownerFullName", StringType()),
        StructField("ownerUsername", StringType()),
        StructField("ownerId", StringType()),
    ]
)
POST_COLUMNS = [f.name for f in POSTS.fields]

COMMENTS = StructType(
    [
        StructField("postUrl", StringType()),
        StructField("id", StringType()),
        StructField("text", StringType()),
        StructField("ownerUsername", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("likesCount", LongType()),
    ]
)
COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]

LANDED = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("record", StringType()),
    ]
)

WEB_PAGES = StructType(
    [StructField("url", StringType()), StructField("fetched_at", TimestampType()), StructField("html", StringType())]
)

LABELLED_TEXTS = StructType(
    [StructField("text_id", LongType()), StructField("text", StringType()), StructField("label", IntegerType())]
)

EMOJI_NAMES = StructType([StructField("emoji", StringType()), StructField("name", StringType())])

TRANSLATIONS = StructType(
    [StructField("text", StringType()), StructField("to_lang", StringType()), StructField("translated", StringType())]
)

# Ingested rows carry their landing batch.
INGESTED_POSTS = StructType(POSTS.fields + [StructField("batch_id", LongType()), StructField("fetched_at", TimestampType())])
INGESTED_COMMENTS = StructType(
    COMMENTS.fields + [StructField("batch_id", LongType()), StructField("fetched_at", TimestampType())]
)

STAGED_POSTS = StructType(INGESTED_POSTS.fields + [StructField("scheduledDatetime", TimestampType())])
STAGED_COMMENTS = StructType(INGESTED_COMMENTS.fields + [StructField("scheduledDatetime", TimestampType())])

INGEST_LOG = StructType(
    [
        StructField("type", StringType()),
        StructField("batch_id", LongType()),
        StructField("beforeCount", LongType()),
        StructField("newRows", LongType()),
        StructField("afterCount", LongType()),
        StructField("scheduleTime", TimestampType()),
    ]
)

CATEGORIES = StructType(
    [StructField("Category", StringType()), StructField("Path", StringType()), StructField("Link", StringType())]
)

ACCOUNT_RANK = StructType(
    [
        StructField("Category", StringType()),
        StructField("Rank", IntegerType()),
        StructField("Influencer", StringType()),
        StructField("Account_ID", StringType()),
        StructField("Followers", StringType()),
        StructField("Country", StringType()),
        StructField("Followers_num", DoubleType()),
    ]
)

RULES = StructType(
    [
        StructField("antecedents", StringType()),
        StructField("consequents", StringType()),
        StructField("antecedent_support", DoubleType()),
        StructField("consequent_support", DoubleType()),
        StructField("support", DoubleType()),
        StructField("confidence", DoubleType()),
        StructField("lift", DoubleType()),
        StructField("leverage", DoubleType()),
        StructField("conviction", DoubleType()),
        StructField("zhangs_metric", DoubleType()),
    ]
)

RAW_TEXT = StructType(
    [
        StructField("text_id", StringType()),
        StructField("text", StringType()),
        StructField("postUrl", StringType()),
        StructField("is_post", BooleanType()),
    ]
)

#: Input tables read with a declared schema (types are enforced at the scan boundary).
SCHEMAS = {
    "posts": POSTS,
    "comments": COMMENTS,
    "post_batches": LANDED,
    "comment_batches": LANDED,
    "web_pages": WEB_PAGES,
    "labelled_texts": LABELLED_TEXTS,
    "emoji_names": EMOJI_NAMES,
    "translations": TRANSLATIONS,
}
