"""Streaming jobs over a data folder used as the landing folder.

Each job runs its stream to the end of the available files (``availableNow``), then returns the
maintained result.  Given a store, it keeps its checkpoint there, and the next run reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emolens.functions.emoji_set import EMOJI_CLASS_RE2, HAN_CLASS
from emolens.operators import sentiment as S
from emolens.plans import common, loads
from emolens.plans.analysis import NAIVE_BAYES_CTE
from emolens.streaming import landing as L


def landing_stream_ingest(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """The scheduled refresh as a stream over the landed records; returns the audit log."""
    wh = loads.warehouse(spark, data_dir, "landing_stream_ingest", store)
    L.ingest_stream(spark, data_dir, wh, f"{wh.store.root}/_checkpoint")
    return wh.log().select("type", "batch_id", "beforeCount", "newRows", "afterCount", "scheduleTime")


def _maintained(spark, data_dir, job, aggregate, store, inputs=()):
    common.prepare(spark)
    root = common.store_for(spark, job, store).root
    return L.maintained(spark, data_dir, aggregate, f"{root}/{job}", f"{root}/_checkpoint_{job}", inputs=inputs)


def comment_emoji_count_stream(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Running emoji counts over the landed comment records."""
    return _maintained(spark, data_dir, "comment_emoji_count_stream", "comment_emoji_counts", store)


def hourly_emoji_trend_stream(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Hourly emoji usage by comment time, maintained from the landed comment records."""
    return _maintained(spark, data_dir, "hourly_emoji_trend_stream", "hourly_emoji_counts", store)


def comment_sentiment_stream(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """The mood under each post while comments arrive: scored comments and their mean sentiment.

    The model is fitted on the labelled texts at the start of each run, and scores the comments that the run reads."""
    model = S.sentiment_model(common.labelled(spark, data_dir))
    return _maintained(spark, data_dir, "comment_sentiment_stream", "comment_sentiment", store, (model,))


def comment_bursts(spark: SparkSession, data_dir: str, store=None, gap_minutes: int = 30) -> DataFrame:
    """When each post draws a rush of comments, kept up to date while they arrive in any order."""
    return L.comment_bursts(_maintained(spark, data_dir, "comment_bursts", "comment_times", store), gap_minutes)


def post_first_seen_stream(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """When each landed post was first seen and how often it was fetched."""
    return _maintained(spark, data_dir, "post_first_seen_stream", "post_first_seen", store)


# Plain SQL statements of the streams' final results over tables registered under their own
# names (posts, comments, post_batches, comment_batches), used by the tests as a check.

COMMENT_EMOJI_COUNTS_SQL = f"""
WITH comment_records AS ({loads.COMMENT_RECORDS_SQL}), texts AS (
    SELECT row_number() OVER () AS record_no, regexp_extract_all(text, '{EMOJI_CLASS_RE2}') AS emoji_arr
    FROM comment_records WHERE text IS NOT NULL
)
SELECT emoji, count(*) AS occurrences, count(DISTINCT record_no) AS records
FROM (SELECT record_no, unnest(emoji_arr) AS emoji FROM texts)
GROUP BY emoji
"""

HOURLY_EMOJI_TREND_SQL = f"""
WITH comment_records AS ({loads.COMMENT_RECORDS_SQL}), texts AS (
    SELECT row_number() OVER () AS record_no, date_trunc('hour', timezone('UTC', timestamp)) AS window_start,
           regexp_extract_all(text, '{EMOJI_CLASS_RE2}') AS emoji_arr
    FROM comment_records WHERE text IS NOT NULL AND timestamp IS NOT NULL
)
SELECT window_start, emoji, count(*) AS occurrences, count(DISTINCT record_no) AS records
FROM (SELECT record_no, window_start, unnest(emoji_arr) AS emoji FROM texts)
GROUP BY window_start, emoji
"""

POST_FIRST_SEEN_SQL = f"""
WITH post_records AS ({loads.POST_RECORDS_SQL})
SELECT id, min(batch_id) AS first_batch_id, arg_min(fetched_at, batch_id) AS first_fetched_at,
       count(DISTINCT batch_id) AS fetches, count(*) AS records
FROM post_records WHERE id IS NOT NULL
GROUP BY id
"""

COMMENT_BURSTS_SQL = f"""
WITH comment_records AS ({loads.COMMENT_RECORDS_SQL}), steps AS (
    SELECT postUrl, id, ownerUsername, timestamp,
           coalesce(timestamp - lag(timestamp) OVER (PARTITION BY postUrl ORDER BY timestamp) <= INTERVAL 30 MINUTE, false) AS joins
    FROM comment_records WHERE postUrl IS NOT NULL AND id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY postUrl ORDER BY timestamp, joins
                                                           ROWS UNBOUNDED PRECEDING) AS burst
    FROM steps
)
SELECT postUrl, min(timestamp) AS burst_start, max(timestamp) AS burst_end,
       count(DISTINCT id) AS comments, count(DISTINCT ownerUsername) AS commenters
FROM numbered GROUP BY postUrl, burst
"""

COMMENT_SENTIMENT_SQL = f"""
WITH comment_records AS ({loads.COMMENT_RECORDS_SQL}), train AS (
    SELECT label, text FROM labelled_texts WHERE text IS NOT NULL AND label IN (0, 1)
), {NAIVE_BAYES_CTE}, texts AS (
    SELECT row_number() OVER () AS record_no, postUrl, regexp_extract_all(text, '{HAN_CLASS}') AS tokens
    FROM comment_records
    WHERE postUrl IS NOT NULL AND regexp_matches(text, '{EMOJI_CLASS_RE2}') AND regexp_matches(text, '{HAN_CLASS}')
), scored AS (
    SELECT t.record_no, any_value(t.postUrl) AS postUrl,
           1.0 / (1.0 + exp(-((SELECT weight FROM model WHERE token IS NULL) + sum(coalesce(m.weight, 0.0))))) AS score
    FROM (SELECT record_no, postUrl, unnest(tokens) AS token FROM texts) t LEFT JOIN model m ON m.token = t.token
    GROUP BY t.record_no
)
SELECT postUrl, count(*) AS records, avg(score) AS mean_score FROM scored GROUP BY postUrl
"""
