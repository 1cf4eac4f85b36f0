"""Load jobs: record ingest, first loads, scheduled refreshes, recovery and audits of loads.

Every job starts a :class:`Warehouse` seeded with the stored ``posts`` and ``comments`` of the
data folder (unless one is passed in) and reads the landed ``post_batches`` and
``comment_batches`` of that folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.operators import accounts as A
from emolens.operators import incremental as I
from emolens.plans import common, pages, stored
from emolens.sources import records as RC
from emolens.sources.schemas import COMMENT_COLUMNS, POST_COLUMNS
from emolens.sources.tables import TableStore, read_table


def _landed(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def post_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated post records (invalid ones are left out; see :func:`quarantine`)."""
    common.prepare(spark)
    return RC.ingest_posts(_landed(spark, data_dir, "post_batches"))[0]


def comment_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated comment records."""
    common.prepare(spark)
    return RC.ingest_comments(_landed(spark, data_dir, "comment_batches"))[0]


def quarantine(spark: SparkSession, data_dir: str, kind: str = "post") -> DataFrame:
    """The landed records of ``kind`` that fail validation, unchanged."""
    common.prepare(spark)
    name = "post_batches" if kind == "post" else "comment_batches"
    f = RC.ingest_posts if kind == "post" else RC.ingest_comments
    return f(_landed(spark, data_dir, name))[1]


def warehouse(spark: SparkSession, data_dir: str, job: str, store: TableStore | None = None) -> I.Warehouse:
    """A warehouse over the data folder's stored posts and comments (attached, not copied)."""
    common.prepare(spark)
    wh = I.Warehouse(common.store_for(spark, job, store))
    if not wh.store.exists("seed_summary"):
        wh.attach(data_dir)
    return wh


def stage_batches(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stage every landed record by batch and report what each batch held."""
    wh = I.Warehouse(common.store_for(spark, "stage_batches", store)) if store else warehouse(spark, data_dir, "stage_batches")
    wh.stage_posts(_landed(spark, data_dir, "post_batches"))
    wh.stage_comments(_landed(spark, data_dir, "comment_batches"))
    return I.stage_report(wh)


def _first_batch(spark, data_dir) -> int:
    return I.first_batch(_landed(spark, data_dir, "post_batches"), _landed(spark, data_dir, "comment_batches"))


def _fetch_time(spark, data_dir, batch_id):
    return I.batch_time(_landed(spark, data_dir, "post_batches"), _landed(spark, data_dir, "comment_batches"), batch_id)


def post_refresh(spark: SparkSession, data_dir: str, batch_id: int | None = None, store=None) -> DataFrame:
    """Refresh posts from one batch by high-water mark (default: the first landed batch)."""
    wh = warehouse(spark, data_dir, "post_refresh", store)
    b = _first_batch(spark, data_dir) if batch_id is None else batch_id
    wh.stage_posts(_landed(spark, data_dir, "post_batches").where(F.col("batch_id") == b))
    return I.post_refresh(wh, b, "high_water", _fetch_time(spark, data_dir, b))


def post_refresh_by_key(spark: SparkSession, data_dir: str, batch_id: int | None = None, store=None) -> DataFrame:
    """Refresh posts from one batch by id: every landed post not stored yet."""
    wh = warehouse(spark, data_dir, "post_refresh_by_key", store)
    b = _first_batch(spark, data_dir) if batch_id is None else batch_id
    wh.stage_posts(_landed(spark, data_dir, "post_batches").where(F.col("batch_id") == b))
    return I.post_refresh(wh, b, "key", _fetch_time(spark, data_dir, b))


def _comment_refresh(spark, data_dir, batch_id, store, dedupe, job):
    wh = warehouse(spark, data_dir, job, store)
    b = _first_batch(spark, data_dir) if batch_id is None else batch_id
    wh.stage_posts(_landed(spark, data_dir, "post_batches").where(F.col("batch_id") == b))
    wh.ingest_comments(_landed(spark, data_dir, "comment_batches").where(F.col("batch_id") == b))
    I.post_refresh(wh, b, "high_water", _fetch_time(spark, data_dir, b))
    return I.comment_refresh(wh, b, dedupe=dedupe)


def comment_refresh(spark: SparkSession, data_dir: str, batch_id: int | None = None, store=None) -> DataFrame:
    """Refresh batch B's posts, then append the landed comments of the posts it loaded."""
    return _comment_refresh(spark, data_dir, batch_id, store, False, "comment_refresh")


def comment_refresh_dedupe(spark: SparkSession, data_dir: str, batch_id: int | None = None, store=None) -> DataFrame:
    """As :func:`comment_refresh`, appending only comment ids not stored yet, once each."""
    return _comment_refresh(spark, data_dir, batch_id, store, True, "comment_refresh_dedupe")


def refresh_all_batches(spark: SparkSession, data_dir: str, store=None, stop_after: int | None = None) -> DataFrame:
    """Run the scheduled refresh over every landed batch in order; returns the audit log."""
    wh = warehouse(spark, data_dir, "refresh_all_batches", store)
    log = I.refresh_all(wh, _landed(spark, data_dir, "post_batches"), _landed(spark, data_dir, "comment_batches"),
                        stop_after=stop_after)
    return log.select(*[f.name for f in I.INGEST_LOG.fields])


def late_post_loss(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Landed posts the time-based refresh never loads (late and tied posts)."""
    wh = warehouse(spark, data_dir, "late_post_loss", store)
    I.refresh_all(wh, _landed(spark, data_dir, "post_batches"), _landed(spark, data_dir, "comment_batches"))
    ingested = wh.staged_posts().where(F.col("id").isNotNull())
    lost = ingested.join(wh.posts().select("id"), "id", "left_anti")
    return lost.groupBy("id").agg(F.min("batch_id").alias("first_batch_id"), F.min("timestamp").alias("min_timestamp"))


def pending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts newer than everything stored; nothing is written."""
    common.prepare(spark)
    return I.pending_posts(post_records_ingest(spark, data_dir), read_table(spark, data_dir, "posts", ["timestamp"]))


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and likes that each post gained between two runs that fetched it."""
    return I.engagement_growth(post_records_ingest(spark, data_dir))


def comment_post_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed comment with the caption and counts that its post had when the comment was written."""
    return I.with_post_versions(comment_records_ingest(spark, data_dir), post_records_ingest(spark, data_dir))


def replay_last_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None, urls: DataFrame | None = None,
                      store=None, run_time=None) -> DataFrame:
    """Recover an interrupted post load of batch B (default: the last landed batch).

    ``urls`` defaults to the urls a time-based refresh of B would have loaded against the
    stored posts: the state after B was staged but before its append finished.
    """
    wh = warehouse(spark, data_dir, "replay_last_batch", store)
    landed = _landed(spark, data_dir, "post_batches")
    b = landed.agg(F.max("batch_id")).first()[0] if batch_id is None else batch_id
    wh.stage_posts(landed.where(F.col("batch_id") <= b))
    if urls is None:
        urls = I.chosen_urls(wh.staged_posts(b), wh.posts())
    urls = urls.checkpoint(eager=True)
    run_time = run_time or _dt.datetime.now(_dt.timezone.utc)
    return I.replay_batch(wh, b, urls, run_time)


def recover_and_refresh(spark: SparkSession, data_dir: str, batch_id: int | None = None, urls: DataFrame | None = None,
                        store=None, stop_after: int | None = None) -> DataFrame:
    """Finish a refresh that stopped within a batch, then load every later batch; returns the log of both.

    The posts that the stopped run had chosen (``urls``, by default those that the refresh of this batch, by default the
    first one with posts, would load) are replayed from staging, and their comments and all later batches follow.  The choice
    is stored before anything is loaded, so that this job can itself be stopped and started again with the same store.
    """
    wh = warehouse(spark, data_dir, "recover_and_refresh", store)
    posts, comments = (_landed(spark, data_dir, name) for name in ("post_batches", "comment_batches"))
    b = posts.agg(F.min("batch_id")).first()[0] if batch_id is None else batch_id
    chosen = f"recovered_urls_{b}"
    replayed = not wh.log().where(F.col("load_id").startswith(I.replay_load_prefix(b))).isEmpty()
    if not replayed:
        wh.stage_posts(posts.where(F.col("batch_id") <= b))
        if not wh.store.exists(f"{chosen}/_SUCCESS"):
            wh.store.overwrite((I.chosen_urls(wh.staged_posts(b), wh.posts()) if urls is None else urls).select("url"), chosen)
        I.replay_batch(wh, b, wh.store.read(chosen, I.REPLAYED_URLS), _dt.datetime.now(_dt.timezone.utc))
    log = I.refresh_all(wh, *(df.where(F.col("batch_id") >= b) for df in (posts, comments)), stop_after=stop_after)
    return log.where(F.col("batch_id") >= b).select("type", "batch_id", "beforeCount", "newRows", "afterCount")


def _landed_up_to(spark, data_dir, name, batch_id: int | None) -> DataFrame:
    """The landed records of batches up to ``batch_id``, or all.  Later ones are left out before any is parsed."""
    landed = _landed(spark, data_dir, name)
    return landed if batch_id is None else landed.where(F.col("batch_id") <= batch_id)


def _first_posts(spark, data_dir, per_account: int = 50, up_to: int | None = None) -> DataFrame:
    accounts = pages.target_accounts(spark, data_dir).select(F.col("Account_ID").alias("ownerUsername"))
    return I.newest_posts_of_accounts(RC.ingest_posts(_landed_up_to(spark, data_dir, "post_batches", up_to))[0], accounts, per_account)


def _first_comments(spark, data_dir, posts: DataFrame, per_post: int = 100, up_to: int | None = None) -> DataFrame:
    comments = RC.ingest_comments(_landed_up_to(spark, data_dir, "comment_batches", up_to))[0]
    return I.newest_comments_of_posts(comments, A.target_posts(posts), per_post)


def initial_post_load(spark: SparkSession, data_dir: str, store=None, per_account: int = 50, table: str = "posts") -> DataFrame:
    """First load: each target account's ``per_account`` newest landed posts, written as the posts ``table``.

    Later loads into the same store start from these posts."""
    common.prepare(spark)
    wh = I.Warehouse(common.store_for(spark, "initial_post_load", store), posts=table)
    wh.replace(posts=_first_posts(spark, data_dir, per_account))
    return wh.posts()


def initial_comment_load(spark: SparkSession, data_dir: str, store=None, per_post: int = 100, table: str = "comments",
                         posts_table: str = "posts") -> DataFrame:
    """First load of comments: up to ``per_post`` newest landed comments of every target post,
    written as the comments ``table``.  The targets are chosen from the store's posts; a store
    without posts gets the first post load before."""
    common.prepare(spark)
    wh = I.Warehouse(common.store_for(spark, "initial_comment_load", store), posts_table, table)
    if not wh.store.exists(posts_table):
        wh.replace(posts=_first_posts(spark, data_dir))
    wh.replace(comments=_first_comments(spark, data_dir, wh.posts(), per_post))
    return wh.comments()


def first_load_and_refresh(spark: SparkSession, data_dir: str, store=None, batch_id: int | None = None,
                           stop_after: int | None = None) -> DataFrame:
    """Build the post and comment store from nothing and keep it current; returns the audit log.

    The first load takes batches up to ``batch_id`` (default: the first one), for the target accounts; every
    later batch is then refreshed for all accounts.  A stopped run goes on where it was stopped."""
    common.prepare(spark)
    wh = I.Warehouse(common.store_for(spark, "first_load_and_refresh", store))
    landed = [_landed(spark, data_dir, name) for name in ("post_batches", "comment_batches")]
    first = _first_batch(spark, data_dir) if batch_id is None else batch_id
    I.first_load(
        wh,
        first,
        _first_posts(spark, data_dir, up_to=first),
        lambda posts: _first_comments(spark, data_dir, posts, up_to=first),
        _fetch_time(spark, data_dir, first),
    )
    log = I.refresh_all(wh, *(df.where(F.col("batch_id") > first) for df in landed), stop_after=stop_after)
    return log.select(*[f.name for f in I.INGEST_LOG.fields])


# Plain SQL statements of the typed record ingests over tables registered under their own names
# (post_batches, comment_batches), used by the tests as an independent check of the validation.

_JSON_STRING = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('VARCHAR', 'NULL')"
_JSON_INTEGER = "coalesce(json_type(j, '$.{f}'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')"


def _json_type_checks(fields: dict) -> str:
    out = []
    for f, kind in fields.items():
        if kind == "integer":
            out.append(_JSON_INTEGER.format(f=f))
        elif kind == "string":
            out.append(_JSON_STRING.format(f=f))
    return "\n      AND ".join(out)


COMMENT_RECORDS_SQL = f"""
WITH parsed AS (
    SELECT batch_id, fetched_at, record, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j
    FROM comment_batches
)
SELECT json_extract_string(j, '$.postUrl') AS postUrl, json_extract_string(j, '$.id') AS id,
       json_extract_string(j, '$.text') AS text, json_extract_string(j, '$.ownerUsername') AS ownerUsername,
       try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS timestamp,
       CAST(json_extract(j, '$.likesCount') AS BIGINT) AS likesCount, batch_id, fetched_at
FROM parsed
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND {_json_type_checks(RC.COMMENT_FIELDS)}
"""

POST_RECORDS_SQL = f"""
WITH parsed AS (
    SELECT batch_id, fetched_at, record, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j
    FROM post_batches
), checked AS (
    SELECT * FROM parsed
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND {_json_type_checks(RC.POST_FIELDS)}
      AND (coalesce(json_type(j, '$.hashtags'), 'NULL') = 'NULL'
           OR (json_type(j, '$.hashtags') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(j, '$.hashtags[*]'),
                                                         lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)))
      AND (coalesce(json_type(j, '$.latestComments'), 'NULL') = 'NULL'
           OR (json_type(j, '$.latestComments') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(json_extract(j, '$.latestComments[*]'),
                   lambda x: json_type(x) = 'NULL'
                        OR (json_type(x) = 'OBJECT'
                            AND coalesce(json_type(x, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
                            AND coalesce(json_type(x, '$.text'), 'NULL') IN ('VARCHAR', 'NULL')
                            AND coalesce(json_type(x, '$.ownerUsername'), 'NULL') IN ('VARCHAR', 'NULL')
                            AND coalesce(json_type(x, '$.timestamp'), 'NULL') IN ('VARCHAR', 'NULL')
                            AND coalesce(json_type(x, '$.likesCount'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')))),
                   true)))
)
SELECT json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.caption') AS caption,
       CAST(json_extract(j, '$.hashtags') AS VARCHAR[]) AS hashtags,
       json_extract_string(j, '$.url') AS url, CAST(json_extract(j, '$.commentsCount') AS BIGINT) AS commentsCount,
       json_extract_string(j, '$.firstComment') AS firstComment,
       CAST(json_extract(j, '$.latestComments')
            AS STRUCT(id VARCHAR, text VARCHAR, ownerUsername VARCHAR, timestamp VARCHAR, likesCount BIGINT)[])
           AS latestComments,
       json_extract_string(j, '$.displayUrl') AS displayUrl, CAST(json_extract(j, '$.likesCount') AS BIGINT) AS likesCount,
       try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS timestamp,
       json_extract_string(j, '$.ownerFullName') AS ownerFullName,
       json_extract_string(j, '$.ownerUsername') AS ownerUsername, json_extract_string(j, '$.ownerId') AS ownerId,
       batch_id, fetched_at
FROM checked
"""

PENDING_POSTS_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL})
SELECT DISTINCT * FROM post_records
WHERE timestamp IS NOT NULL
  AND ((SELECT max(timestamp) FROM posts) IS NULL OR timestamp > (SELECT max(timestamp) FROM posts))
"""

STAGE_REPORT_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}), comment_records AS ({COMMENT_RECORDS_SQL}),
landed AS (
    SELECT batch_id, 'post' AS kind, count(*) AS n FROM post_batches GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'comment' AS kind, count(*) AS n FROM comment_batches GROUP BY batch_id
), valid AS (
    SELECT batch_id, 'post' AS kind, count(*) AS staged, count(DISTINCT id) AS ids FROM post_records GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'comment' AS kind, count(*) AS staged, count(DISTINCT id) AS ids FROM comment_records GROUP BY batch_id
)
SELECT l.batch_id, l.kind, CAST(coalesce(v.staged, 0) AS BIGINT) AS staged,
       CAST(l.n - coalesce(v.staged, 0) AS BIGINT) AS quarantined, CAST(coalesce(v.ids, 0) AS BIGINT) AS distinct_ids
FROM landed l LEFT JOIN valid v ON v.batch_id = l.batch_id AND v.kind = l.kind
"""

#: The time-based refresh of every landed batch in closed form: batch B loads its distinct rows
#: later than the stored mark and every earlier batch's latest timestamp.
REFRESH_CTE = f"""
post_records AS ({POST_RECORDS_SQL}), comment_records AS ({COMMENT_RECORDS_SQL}),
batches AS (
    SELECT batch_id FROM post_batches UNION SELECT batch_id FROM comment_batches
), candidate AS (
    SELECT DISTINCT * EXCLUDE (fetched_at) FROM post_records WHERE timestamp IS NOT NULL
), latest AS (
    SELECT b.batch_id, max(c.timestamp) AS latest FROM batches b LEFT JOIN candidate c ON c.batch_id = b.batch_id
    GROUP BY b.batch_id
), marks AS (
    SELECT batch_id,
           max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
           (SELECT max(timestamp) FROM posts) AS stored
    FROM latest
), new_posts AS (
    SELECT c.* FROM candidate c JOIN marks m ON m.batch_id = c.batch_id
    WHERE (m.stored IS NULL OR c.timestamp > m.stored) AND (m.earlier IS NULL OR c.timestamp > m.earlier)
), new_comments AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.batch_id, c.postUrl
                                       ORDER BY c.timestamp DESC NULLS LAST, c.id ASC NULLS LAST) AS pick
        FROM comment_records c
        WHERE EXISTS (SELECT 1 FROM new_posts p WHERE p.batch_id = c.batch_id AND p.url = c.postUrl)
    ) WHERE pick <= 30
)
"""

REFRESH_LOG_SQL = f"""
WITH {REFRESH_CTE}, post_counts AS (
    SELECT b.batch_id, count(p.batch_id) AS n FROM batches b LEFT JOIN new_posts p ON p.batch_id = b.batch_id
    GROUP BY b.batch_id
), comment_counts AS (
    SELECT batch_id, count(*) AS n FROM new_comments GROUP BY batch_id
), post_times AS (
    SELECT batch_id, min(fetched_at) AS t FROM post_batches GROUP BY batch_id
), comment_times AS (
    SELECT batch_id, min(fetched_at) AS t FROM comment_batches GROUP BY batch_id
), valid_comment_times AS (
    SELECT batch_id, min(fetched_at) AS t FROM comment_records GROUP BY batch_id
), log AS (
    SELECT 'post' AS type, c.batch_id,
           (SELECT count(*) FROM posts)
               + coalesce(sum(c.n) OVER (ORDER BY c.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS beforeCount,
           c.n AS newRows, coalesce(pt.t, ct.t) AS scheduleTime
    FROM post_counts c LEFT JOIN post_times pt ON pt.batch_id = c.batch_id LEFT JOIN comment_times ct ON ct.batch_id = c.batch_id
    UNION ALL
    SELECT 'comment' AS type, c.batch_id,
           (SELECT count(*) FROM comments)
               + coalesce(sum(c.n) OVER (ORDER BY c.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS beforeCount,
           c.n AS newRows, vt.t AS scheduleTime
    FROM comment_counts c JOIN valid_comment_times vt ON vt.batch_id = c.batch_id
)
SELECT type, batch_id, CAST(beforeCount AS BIGINT) AS beforeCount, CAST(newRows AS BIGINT) AS newRows,
       CAST(beforeCount + newRows AS BIGINT) AS afterCount, scheduleTime
FROM log
"""

LATE_POST_LOSS_SQL = f"""
WITH {REFRESH_CTE}
SELECT id, min(batch_id) AS first_batch_id, min(timestamp) AS min_timestamp
FROM post_records
WHERE id IS NOT NULL
  AND id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL)
  AND id NOT IN (SELECT id FROM new_posts WHERE id IS NOT NULL)
GROUP BY id
"""

_POST_COLS_SQL = ", ".join(POST_COLUMNS)
_COMMENT_COLS_SQL = ", ".join(COMMENT_COLUMNS)

FIRST_BATCH_POST_REFRESH_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}),
first_batch AS (SELECT min(batch_id) AS b FROM (SELECT batch_id FROM post_batches UNION SELECT batch_id FROM comment_batches))
SELECT DISTINCT {_POST_COLS_SQL} FROM post_records
WHERE batch_id = (SELECT b FROM first_batch) AND timestamp IS NOT NULL
  AND ((SELECT max(timestamp) FROM posts) IS NULL OR timestamp > (SELECT max(timestamp) FROM posts))
"""

FIRST_BATCH_POST_REFRESH_BY_KEY_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}),
first_batch AS (SELECT min(batch_id) AS b FROM (SELECT batch_id FROM post_batches UNION SELECT batch_id FROM comment_batches))
SELECT DISTINCT {_POST_COLS_SQL} FROM post_records
WHERE batch_id = (SELECT b FROM first_batch) AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL)
"""

FIRST_BATCH_COMMENT_REFRESH_SQL = f"""
WITH {REFRESH_CTE}
SELECT {_COMMENT_COLS_SQL} FROM new_comments WHERE batch_id = (SELECT min(batch_id) FROM batches)
"""

FIRST_BATCH_COMMENT_REFRESH_DEDUPE_SQL = f"""
WITH {REFRESH_CTE}, first_batch AS (
    SELECT min(batch_id) AS b FROM batches
), fresh AS (
    SELECT c.* FROM comment_records c
    WHERE c.batch_id = (SELECT b FROM first_batch) AND c.id IS NOT NULL
      AND EXISTS (SELECT 1 FROM new_posts p WHERE p.batch_id = c.batch_id AND p.url = c.postUrl)
      AND c.id NOT IN (SELECT id FROM comments WHERE id IS NOT NULL)
), one_per_id AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST, likesCount DESC NULLS LAST,
                                                          text ASC NULLS LAST) AS pick_id
        FROM fresh
    ) WHERE pick_id = 1
)
SELECT {_COMMENT_COLS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY postUrl ORDER BY timestamp DESC NULLS LAST, id ASC NULLS LAST) AS pick
    FROM one_per_id
) WHERE pick <= 30
"""

ENGAGEMENT_GROWTH_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}), fetches AS (
    SELECT id, batch_id, max(fetched_at) AS fetched_at, max(commentsCount) AS comments, max(likesCount) AS likes
    FROM post_records WHERE id IS NOT NULL GROUP BY id, batch_id
), pairs AS (
    SELECT *, comments - lag(comments) OVER w AS comments_gained, likes - lag(likes) OVER w AS likes_gained,
           (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9 AS hours
    FROM fetches WINDOW w AS (PARTITION BY id ORDER BY batch_id)
)
SELECT * EXCLUDE (hours), CASE WHEN hours > 0 THEN comments_gained / hours END AS comments_per_hour FROM pairs
"""

COMMENT_POST_VERSION_SQL = f"""
WITH post_records AS ({POST_RECORDS_SQL}), comment_records AS ({COMMENT_RECORDS_SQL}), versions AS (
    SELECT * FROM (
        SELECT url, fetched_at, caption, commentsCount, likesCount,
               row_number() OVER (PARTITION BY url, fetched_at ORDER BY commentsCount DESC NULLS LAST, likesCount DESC NULLS LAST,
                                                                        caption DESC NULLS LAST) AS pick
        FROM post_records
    ) WHERE pick = 1
), comments_in AS (
    SELECT row_number() OVER () AS comment_no, * EXCLUDE (fetched_at) FROM comment_records
), paired AS (
    SELECT c.comment_no, v.*, v.fetched_at <= c.timestamp AS known_then,
           row_number() OVER (PARTITION BY c.comment_no ORDER BY v.fetched_at <= c.timestamp DESC,
                              CASE WHEN v.fetched_at <= c.timestamp THEN -epoch_us(v.fetched_at) ELSE epoch_us(v.fetched_at) END) AS best
    FROM comments_in c JOIN versions v ON v.url = c.postUrl WHERE c.timestamp IS NOT NULL
)
SELECT c.postUrl, c.id, c.text, c.timestamp, p.fetched_at AS version_at, p.caption, p.commentsCount AS post_comments,
       p.likesCount AS post_likes, p.known_then
FROM comments_in c LEFT JOIN paired p ON p.comment_no = c.comment_no AND p.best = 1
"""
