"""Recurring jobs on the refreshed store: the whole analysis again, or only what new loads add to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.functions.emoji_set import EMOJI_CLASS_RE2, HAN_CLASS
from emolens.operators import corpus as C
from emolens.operators import reports as R
from emolens.operators import sentiment as S
from emolens.operators import totals as A
from emolens.plans import analysis, common, loads, reports
from emolens.sources.tables import ResultTables


def refresh_and_report(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Load all landed batches, redo the emoji analysis on the store, and report usage, sentiment and spam per emoji.

    The tables ``raw_text``, ``sentiment_analysis``, ``onehot`` and ``basket_analysis`` are replaced together; read them from
    ``ResultTables(store).current()``.
    """
    wh = loads.warehouse(spark, data_dir, "refresh_and_report", store)
    loads.refresh_all_batches(spark, data_dir, wh.store)
    results = ResultTables(wh.store)
    new = results.new()
    corpus, rows = analysis.write_sentiment_tables(C.text_corpus(wh.posts(), wh.comments()), common.labelled(spark, data_dir), new)
    texts = C.emoji_texts(corpus, stored=True)
    reports.write_basket_tables(texts, new)
    results.publish()

    used = R.emoji_max_repeat(R.emoji_term_counts(texts)).withColumn("support", F.col("texts") / texts.agg(F.count("*")).scalar())
    return R.with_names(used.join(S.emoji_sentiment(rows), "emoji", "left"), common.names(spark, data_dir)).select(
        "emoji", "name", F.coalesce("text_count", F.lit(0)).alias("text_count"), "mean_score", "support", "max_repeat"
    )


def emoji_totals_by_load(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Keep ``emoji_totals`` current with every load, and show what each batch changed.

    Only texts of loads that were not counted yet are read.  They are scored by the model of that run.
    """
    wh = loads.warehouse(spark, data_dir, "emoji_totals_by_load", store)
    loads.refresh_all_batches(spark, data_dir, wh.store)
    A.count_new_loads(wh, S.sentiment_model(common.labelled(spark, data_dir)))
    counted = A.counted_loads(wh)
    wh.store.overwrite(A.merged_totals(counted.groupBy("emoji")), "emoji_totals")
    return A.totals_by_batch(counted)


# Plain SQL statements of the same results over tables registered under their own names.

_REFRESHED_CTE = loads.REFRESH_CTE + """, refreshed_posts AS (
    SELECT id, caption, url, timestamp, ownerUsername, 0 AS batch_id FROM posts
    UNION ALL SELECT id, caption, url, timestamp, ownerUsername, batch_id FROM new_posts
), refreshed_comments AS (
    SELECT id, text, postUrl, timestamp, 0 AS batch_id FROM comments
    UNION ALL SELECT id, text, postUrl, timestamp, batch_id FROM new_comments
)"""
_SCORED = analysis.SCORED_TEXTS_CTE.replace("FROM posts", "FROM refreshed_posts").replace("FROM comments", "FROM refreshed_comments")

REFRESHED_EMOJI_REPORT_SQL = f"""
WITH {_REFRESHED_CTE}, {_SCORED}, used AS (
    SELECT emoji, count(*) AS texts, max(n) AS max_repeat
    FROM (SELECT text_id, emoji, count(*) AS n FROM (SELECT text_id, unnest(emoji_arr) AS emoji FROM emoji_texts) GROUP BY text_id, emoji)
    GROUP BY emoji
), liked AS (
    SELECT emoji, count(*) AS text_count, avg(sentiment_score) AS mean_score FROM sentiment_rows GROUP BY emoji
)
SELECT u.emoji, coalesce(n.name, u.emoji) AS name, coalesce(l.text_count, 0) AS text_count, l.mean_score,
       u.texts / (SELECT count(*) FROM emoji_texts) AS support, u.max_repeat
FROM used u LEFT JOIN liked l ON l.emoji = u.emoji LEFT JOIN emoji_names n ON n.emoji = u.emoji
"""

#: Every text stored once a batch was loaded, counted anew for each batch.
EMOJI_TOTALS_BY_LOAD_SQL = f"""
WITH {_REFRESHED_CTE}, train AS (
    SELECT label, text FROM labelled_texts WHERE text IS NOT NULL AND label IN (0, 1)
), {analysis.NAIVE_BAYES_CTE}, texts AS (
    SELECT row_number() OVER () AS text_no, * FROM (
        SELECT batch_id, caption AS text FROM refreshed_posts UNION ALL SELECT batch_id, text FROM refreshed_comments
    ) WHERE regexp_matches(text, '{EMOJI_CLASS_RE2}')
), scores AS (
    SELECT text_no, 1.0 / (1.0 + exp(-((SELECT weight FROM model WHERE token IS NULL) + sum(coalesce(m.weight, 0.0))))) AS score
    FROM (SELECT text_no, unnest(regexp_extract_all(text, '{HAN_CLASS}')) AS token FROM texts) t LEFT JOIN model m ON m.token = t.token
    GROUP BY text_no
), used AS (
    SELECT batch_id, text_no, emoji, count(*) AS n
    FROM (SELECT batch_id, text_no, unnest(regexp_extract_all(text, '{EMOJI_CLASS_RE2}')) AS emoji FROM texts)
    GROUP BY batch_id, text_no, emoji
)
SELECT b.batch_id, u.emoji, count(*) FILTER (u.batch_id = b.batch_id) AS new_texts, count(*) AS texts,
       count(s.score) AS text_count, avg(s.score) AS mean_score, max(u.n) AS max_repeat
FROM batches b JOIN used u ON u.batch_id <= b.batch_id LEFT JOIN scores s ON s.text_no = u.text_no
GROUP BY b.batch_id, u.emoji
HAVING new_texts > 0
"""
