"""Jobs over the stored posts and comments: activity, choice of posts, audits, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.functions.emoji_set import EMOJI_CLASS_RE2, NOT_HAN_CLASS
from emolens.operators import accounts as A
from emolens.operators import audiences as W
from emolens.operators import audits as U
from emolens.operators import cleaning as K
from emolens.operators import corpus as C
from emolens.operators import sentiment as S
from emolens.plans import common, pages
from emolens.sources.tables import read_table


def _posts(spark, data_dir, cols=None):
    common.prepare(spark)
    return read_table(spark, data_dir, "posts", cols)


def _comments(spark, data_dir, cols=None):
    common.prepare(spark)
    return read_table(spark, data_dir, "comments", cols)


def account_latest_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_latest_post(_posts(spark, data_dir, ["ownerUsername", "timestamp"]))


def recent_accounts(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return A.recent_accounts(_posts(spark, data_dir, ["ownerUsername", "timestamp"]), k)


def top_posts_per_owner(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return A.top_posts_per_owner(_posts(spark, data_dir, ["ownerId", "url", "id", "commentsCount"]), k)


def target_posts(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return A.target_posts(_posts(spark, data_dir, ["ownerId", "url", "id", "commentsCount"]), k)


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.account_activity_summary(_posts(spark, data_dir), _comments(spark, data_dir, ["postUrl"]))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.comment_coverage(_posts(spark, data_dir, ["url", "commentsCount"]), _comments(spark, data_dir, ["postUrl", "id"]))


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.orphan_comments(_posts(spark, data_dir, ["url"]), _comments(spark, data_dir, ["postUrl"]))


def duplicate_posts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.duplicate_posts_audit(_posts(spark, data_dir))


def latest_post_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.latest_post_snapshots(_posts(spark, data_dir))


def top_commenters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return U.top_commenters(_comments(spark, data_dir, ["ownerUsername", "postUrl", "text"]), k)


def repeated_comment_texts(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    return U.repeated_comment_texts(_comments(spark, data_dir, ["ownerUsername", "postUrl", "text"]), min_posts)


def approx_distinct_commenters_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_distinct_commenters_per_post(_comments(spark, data_dir, ["postUrl", "ownerUsername"]))


def approx_daily_active_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_daily_active_commenters(_comments(spark, data_dir, ["timestamp", "ownerUsername"]))


def approx_comment_likes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.comment_likes_percentiles(
        _posts(spark, data_dir, ["url", "ownerUsername"]), _comments(spark, data_dir, ["postUrl", "likesCount"])
    )


def similar_audiences(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each account the ``k`` others whose commenters are most nearly the same people."""
    posts, comments = _posts(spark, data_dir, ["url", "ownerUsername"]), _comments(spark, data_dir, ["postUrl", "ownerUsername"])
    return W.similar_audiences(W.audiences(posts, comments), k)


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an account's commenters come back in later months."""
    comments = _comments(spark, data_dir, ["postUrl", "ownerUsername", "timestamp"])
    return W.retention(_posts(spark, data_dir, ["url", "ownerUsername"]), comments)


def clean_store_build(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Write every post and comment once, as tables ``clean_posts`` and ``clean_comments``, and return the comments.

    Comments without a post go to ``stray_comments``."""
    comments = _comments(spark, data_dir)
    store = common.store_for(spark, "clean_store_build", store)
    posts = store.overwrite(U.latest_post_snapshots(_posts(spark, data_dir)), "clean_posts")
    clean = store.overwrite(K.clean_comments(comments, posts), "clean_comments")
    store.overwrite(K.stray_comments(comments, clean), "stray_comments")
    return clean


def emoji_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emoji usage and mean sentiment by the ranking category of the text's post owner."""
    common.prepare(spark)
    model = S.sentiment_model(common.labelled(spark, data_dir))
    scored = S.sentiment_scores(C.scorable_texts(common.texts(spark, data_dir)), model)
    return S.emoji_sentiment_by_category(
        scored,
        U.post_owners(_posts(spark, data_dir, ["url", "ownerUsername"])),
        pages.ranks(spark, data_dir).select(F.col("Account_ID").alias("owner"), "Category").distinct(),
    )


# Plain SQL statements of the same results over tables registered under their own names
# (posts, comments), used by the tests as an independent check of the jobs above.

LATEST_POST_PER_ACCOUNT_SQL = """
SELECT ownerUsername, max(timestamp) AS Latest_date
FROM posts
GROUP BY ownerUsername
"""

MOST_RECENT_ACCOUNTS_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY Latest_date DESC, ownerUsername ASC) AS INTEGER) AS rank,
           ownerUsername, Latest_date
    FROM (SELECT ownerUsername, max(timestamp) AS Latest_date FROM posts GROUP BY ownerUsername)
) WHERE rank <= 30
"""

MOST_COMMENTED_POSTS_PER_OWNER_SQL = """
SELECT * FROM (
    SELECT ownerId,
           CAST(row_number() OVER (PARTITION BY ownerId
                                   ORDER BY commentsCount DESC NULLS LAST, url ASC, id ASC) AS INTEGER) AS rank,
           url, id, commentsCount
    FROM posts
    WHERE ownerId IS NOT NULL
) WHERE rank <= 15
"""

TARGET_POST_URLS_SQL = f"""
SELECT DISTINCT url FROM ({MOST_COMMENTED_POSTS_PER_OWNER_SQL})
"""

ACCOUNT_ACTIVITY_SQL = """
WITH per_owner AS (
    SELECT ownerUsername, count(DISTINCT id) AS post_count, count(*) AS row_count,
           min(timestamp) AS first_post, max(timestamp) AS last_post, max(likesCount) AS max_likes
    FROM posts GROUP BY ownerUsername
), owned AS (
    SELECT DISTINCT url, ownerUsername FROM posts
), collected AS (
    SELECT o.ownerUsername, count(*) AS stored_comments
    FROM comments c JOIN owned o ON c.postUrl = o.url
    GROUP BY o.ownerUsername
)
SELECT p.ownerUsername, p.post_count, p.row_count, p.first_post, p.last_post, p.max_likes,
       CAST(coalesce(c.stored_comments, 0) AS BIGINT) AS stored_comments
FROM per_owner p LEFT JOIN collected c ON c.ownerUsername = p.ownerUsername
"""

COMMENT_COVERAGE_SQL = """
WITH reported AS (
    SELECT url, max(commentsCount) AS reported FROM posts GROUP BY url
), collected AS (
    SELECT postUrl, count(*) AS stored_rows, count(DISTINCT id) AS stored_ids FROM comments GROUP BY postUrl
)
SELECT r.url, r.reported,
       CAST(coalesce(c.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(c.stored_ids, 0) AS BIGINT) AS stored_ids,
       CASE WHEN r.reported IS NULL OR r.reported = 0 THEN NULL
            ELSE CAST(coalesce(c.stored_ids, 0) AS DOUBLE) / r.reported END AS coverage
FROM reported r LEFT JOIN collected c ON c.postUrl = r.url
"""

ORPHAN_COMMENT_URLS_SQL = """
WITH per_url AS (
    SELECT postUrl, count(*) AS comments FROM comments GROUP BY postUrl
)
SELECT postUrl, comments,
       EXISTS (SELECT 1 FROM posts p WHERE p.url = per_url.postUrl || '/') AS slash_match
FROM per_url
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.url = per_url.postUrl)
"""

DUPLICATE_POSTS_SQL = """
SELECT id, count(*) AS "rows",
       count(DISTINCT (id, type, caption, hashtags, url, commentsCount, firstComment, latestComments,
                       displayUrl, likesCount, timestamp, ownerFullName, ownerUsername, ownerId)) AS versions,
       min(likesCount) AS min_likes, max(likesCount) AS max_likes, max(commentsCount) AS max_comments
FROM posts
GROUP BY id
HAVING count(*) > 1
"""

CURRENT_POST_SNAPSHOT_SQL = """
SELECT id, type, caption, hashtags, url, commentsCount, firstComment, latestComments, displayUrl,
       likesCount, timestamp, ownerFullName, ownerUsername, ownerId
FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY commentsCount DESC NULLS LAST, likesCount DESC NULLS LAST,
                                          displayUrl DESC NULLS LAST, caption DESC NULLS LAST,
                                          type DESC NULLS LAST, url DESC NULLS LAST,
                                          firstComment DESC NULLS LAST, timestamp DESC NULLS LAST,
                                          ownerFullName DESC NULLS LAST, ownerUsername DESC NULLS LAST,
                                          ownerId DESC NULLS LAST) AS pick
    FROM posts
) WHERE pick = 1
"""

MOST_ACTIVE_COMMENTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "rows" DESC, ownerUsername ASC) AS INTEGER) AS rank,
       ownerUsername, "rows", posts, emoji_only
FROM (
    SELECT ownerUsername, count(*) AS "rows", count(DISTINCT postUrl) AS posts,
           CAST(sum(CASE WHEN len(regexp_extract_all(text, '%EMOJI%')) > 0
                          AND regexp_replace(text, '%NOT_HAN%', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT)
               AS emoji_only
    FROM comments
    GROUP BY ownerUsername
    ORDER BY "rows" DESC, ownerUsername ASC
    LIMIT 20
)
""".replace("%EMOJI%", EMOJI_CLASS_RE2).replace("%NOT_HAN%", NOT_HAN_CLASS)

REPEATED_TEXTS_ACROSS_POSTS_SQL = """
SELECT ownerUsername, text, count(DISTINCT postUrl) AS posts, count(*) AS "rows"
FROM comments
WHERE text IS NOT NULL AND text <> ''
GROUP BY ownerUsername, text
HAVING count(DISTINCT postUrl) >= 3
"""

COMMENT_LIKES_PERCENTILES_SQL = """
WITH owned AS (
    SELECT DISTINCT url, ownerUsername FROM posts
), likes AS (
    SELECT o.ownerUsername, c.likesCount
    FROM comments c JOIN owned o ON c.postUrl = o.url
    WHERE c.likesCount IS NOT NULL
), ranked AS (
    SELECT ownerUsername, likesCount,
           row_number() OVER (PARTITION BY ownerUsername ORDER BY likesCount) AS pos,
           count(*) OVER (PARTITION BY ownerUsername) AS n
    FROM likes
)
SELECT ownerUsername, n,
       min(likesCount) FILTER (WHERE pos >= ceil(0.5 * n)) AS p50,
       min(likesCount) FILTER (WHERE pos >= ceil(0.9 * n)) AS p90,
       min(likesCount) FILTER (WHERE pos >= ceil(0.99 * n)) AS p99
FROM ranked
GROUP BY ownerUsername, n
"""

AUDIENCES_CTE = """
members AS (
    SELECT DISTINCT p.ownerUsername AS account, c.ownerUsername AS person
    FROM (SELECT DISTINCT url, ownerUsername FROM posts) p JOIN (SELECT DISTINCT postUrl, ownerUsername FROM comments) c
        ON c.postUrl = p.url
)
"""

SIMILAR_AUDIENCES_SQL = f"""
WITH {AUDIENCES_CTE}, sizes AS (
    SELECT account, count(*) AS size FROM members GROUP BY account
), pairs AS (
    SELECT a.account, b.account AS similar_account, count(*) AS shared
    FROM members a JOIN members b ON a.person = b.person AND a.account <> b.account
    GROUP BY a.account, b.account
), compared AS (
    SELECT p.*, p.shared / (a.size + b.size - p.shared) AS similarity
    FROM pairs p JOIN sizes a ON a.account = p.account JOIN sizes b ON b.account = p.similar_account
)
SELECT * FROM (
    SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY similarity DESC, similar_account) AS INTEGER) AS rank,
           similar_account, shared, similarity
    FROM compared
) WHERE rank <= 10
"""

AUDIENCE_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT p.ownerUsername AS account, c.ownerUsername AS person, CAST(date_trunc('month', c.timestamp) AS DATE) AS month
    FROM comments c JOIN posts p ON c.postUrl = p.url
), cohorts AS (
    SELECT account, person, min(month) AS cohort FROM active GROUP BY account, person
), sizes AS (
    SELECT account, cohort, count(*) AS size FROM cohorts GROUP BY account, cohort
)
SELECT a.account, c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_later,
       count(*) AS people, count(*) / any_value(s.size) AS share
FROM active a JOIN cohorts c ON c.account = a.account AND c.person = a.person
    JOIN sizes s ON s.account = c.account AND s.cohort = c.cohort
GROUP BY a.account, c.cohort, a.month
"""

CLEAN_COMMENTS_SQL = f"""
WITH urls AS (
    SELECT DISTINCT url FROM ({CURRENT_POST_SNAPSHOT_SQL})
), tied AS (
    SELECT coalesce(e.url, s.url) AS postUrl, c.id, c.text, c.ownerUsername, c.timestamp, c.likesCount
    FROM comments c LEFT JOIN urls e ON e.url = c.postUrl LEFT JOIN urls s ON s.url = c.postUrl || '/'
    WHERE coalesce(e.url, s.url) IS NOT NULL
)
SELECT postUrl, id, text, ownerUsername, timestamp, likesCount FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY likesCount DESC NULLS LAST, timestamp DESC NULLS LAST, text DESC NULLS LAST,
                                                          postUrl DESC, ownerUsername DESC NULLS LAST) AS pick
    FROM tied
) WHERE pick = 1
"""
