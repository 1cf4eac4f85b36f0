"""Text analysis jobs: corpus, sentiment model and scores, per-emoji sentiment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.functions.emoji_set import EMOJI_CLASS_RE2, HAN_CLASS, NOT_EMOJI_OR_HAN_RE2, NOT_HAN_CLASS
from emolens.operators import corpus as C
from emolens.operators import reports as R
from emolens.operators import sentiment as S
from emolens.plans import common
from emolens.sources.tables import TableStore, read_table


def text_corpus_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the corpus and write it as table ``raw_text``; returns the stored corpus."""
    common.prepare(spark)
    st = common.store_for(spark, "text_corpus_build", store)
    stored = st.overwrite(common.corpus(spark, data_dir), "raw_text")
    return stored.select(*C.CORPUS_COLUMNS)


def scorable_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with both emoji and Chinese text."""
    common.prepare(spark)
    return C.scorable_texts(common.corpus(spark, data_dir)).select("text_id", "emojis", "text_cleaned", "text_only")


def sentiment_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character-level Naive Bayes model fitted on ``labelled_texts``."""
    common.prepare(spark)
    return S.sentiment_model(common.labelled(spark, data_dir))


def _scored(spark: SparkSession, corpus: DataFrame, data_dir: str) -> DataFrame:
    model = S.sentiment_model(common.labelled(spark, data_dir))
    return S.sentiment_scores(C.scorable_texts(corpus), model)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scorable text with its sentiment score, highest first (ties by text_id)."""
    common.prepare(spark)
    scored = _scored(spark, common.corpus(spark, data_dir), data_dir)
    return scored.select("text_id", "text_cleaned", "emojis", "sentiment_score").orderBy(
        F.desc("sentiment_score"), F.asc("text_id")
    )


def write_sentiment_tables(corpus: DataFrame, labelled: DataFrame, st: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write ``raw_text``, score it and write ``sentiment_analysis``; returns both as stored."""
    stored_corpus = st.overwrite(corpus, "raw_text")
    scored = S.sentiment_scores(C.scorable_texts(stored_corpus, stored=True), S.sentiment_model(labelled))
    return stored_corpus, st.overwrite(S.sentiment_by_emoji(scored), "sentiment_analysis")


def _sentiment_table(spark: SparkSession, data_dir: str, st: TableStore) -> DataFrame:
    return write_sentiment_tables(common.corpus(spark, data_dir), common.labelled(spark, data_dir), st)[1]


def sentiment_analysis_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the sentiment table: one row per scored text and distinct emoji."""
    common.prepare(spark)
    st = common.store_for(spark, "sentiment_analysis_table", store)
    return _sentiment_table(spark, data_dir, st)


def emoji_sentiment(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Flagship: per emoji, the number of scored texts using it and their mean sentiment."""
    common.prepare(spark)
    st = common.store_for(spark, "emoji_sentiment", store)
    return S.emoji_sentiment(_sentiment_table(spark, data_dir, st))


def _scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the scorable texts without text ids."""
    common.prepare(spark)
    return _scored(spark, common.texts(spark, data_dir), data_dir)


def _sentiment_rows_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sentiment_by_emoji(_scored(spark, common.corpus(spark, data_dir), data_dir))


def significant_emojis(spark: SparkSession, data_dir: str, min_count: int = 100, exclude=("\U0001F3FB",)) -> DataFrame:
    """Emoji in at least ``min_count`` scored texts, without the excluded ones."""
    common.prepare(spark)
    rows = C.scorable_texts(common.texts(spark, data_dir)).select(F.explode(F.array_distinct("emoji_arr")).alias("emoji"))
    return S.significant_emojis(rows, min_count, exclude)


def significant_emoji_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment rows of significant emoji."""
    common.prepare(spark)
    rows = _sentiment_rows_lazy(spark, data_dir)
    return S.significant_emoji_rows(rows, S.significant_emojis(rows))


def emoji_context_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What people write about when they use an emoji: the terms most strongly tied to each significant one."""
    texts = C.scorable_texts(common.texts(spark, data_dir))
    return S.emoji_context_terms(texts, significant_emojis(spark, data_dir).checkpoint(), k)


def emoji_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of different significant emoji."""
    return S.emoji_candidate_pairs(significant_emojis(spark, data_dir))


def sentiment_model_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the model on held-out labelled texts."""
    common.prepare(spark)
    return S.holdout_accuracy(common.labelled(spark, data_dir))


def emoji_sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoji and source (caption or comment): scored texts and mean sentiment."""
    scored = _scored_texts(spark, data_dir)
    rows = scored.select("is_post", "sentiment_score", F.explode(F.array_distinct("emoji_arr")).alias("emoji"))
    return rows.groupBy("emoji", "is_post").agg(
        F.count("*").alias("text_count"), F.avg("sentiment_score").alias("mean_score")
    )


def hashtag_emoji_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: scored texts of the posts carrying it, and their mean sentiment."""
    return S.sentiment_by_hashtag(_scored_texts(spark, data_dir), read_table(spark, data_dir, "posts", ["url", "hashtags"]))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: scored texts, mean score and share scoring at least 0.5."""
    scored = _scored_texts(spark, data_dir)
    return (
        scored.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("texts"),
            F.avg("sentiment_score").alias("mean_score"),
            F.avg((F.col("sentiment_score") >= 0.5).cast("double")).alias("positive_share"),
        )
    )


def top_emoji_usage_report(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The data behind the usage chart: top ``k`` emoji, names, counts and top-k share."""
    rows = _scored_texts(spark, data_dir).select(F.explode(F.array_distinct("emoji_arr")).alias("emoji"), "sentiment_score")
    es = S.emoji_sentiment(rows)
    return R.top_emoji_usage(es, common.names(spark, data_dir), k)


# Plain SQL statements of the same results over tables registered under their own names
# (posts, comments, labelled_texts, emoji_names), used by the tests as an independent check.
# TEXT_CORPUS_CTE defines ``corpus`` with the list column ``emoji_arr``; the rest build on it.

TEXT_CORPUS_CTE = """
corpus_rows AS (
    SELECT 'p:' || id AS base_id, caption AS text, url AS postUrl, true AS is_post, timestamp,
           ownerUsername AS postOwner FROM posts
    UNION ALL
    SELECT 'c:' || id AS base_id, text, postUrl, false AS is_post, timestamp, NULL AS postOwner FROM comments
), corpus_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY base_id ORDER BY timestamp ASC NULLS FIRST,
                                 text ASC NULLS FIRST, postUrl ASC NULLS FIRST) AS copy_no
    FROM corpus_rows
), corpus AS (
    SELECT CASE WHEN copy_no = 1 THEN base_id ELSE base_id || '#' || copy_no END AS text_id,
           text, postUrl, is_post, timestamp, postOwner,
           regexp_extract_all(text, '%EMOJI%') AS emoji_arr,
           array_to_string(regexp_extract_all(text, '%EMOJI%'), '') AS emojis,
           regexp_replace(text, '%NOT_EMOJI_OR_HAN%', '', 'g') AS text_cleaned,
           regexp_replace(text, '%NOT_HAN%', '', 'g') AS text_only
    FROM corpus_numbered
), emoji_texts AS (
    SELECT * FROM corpus WHERE len(emoji_arr) > 0
), scorable AS (
    SELECT * FROM emoji_texts WHERE text_only <> ''
)
""".replace("%EMOJI%", EMOJI_CLASS_RE2).replace("%NOT_EMOJI_OR_HAN%", NOT_EMOJI_OR_HAN_RE2).replace(
    "%NOT_HAN%", NOT_HAN_CLASS
)

TEXT_CORPUS_SQL = f"""
WITH {TEXT_CORPUS_CTE}
SELECT text_id, text, postUrl, is_post, emojis, text_cleaned, text_only FROM corpus
"""

SCORABLE_TEXTS_SQL = f"""
WITH {TEXT_CORPUS_CTE}
SELECT text_id, emojis, text_cleaned, text_only FROM scorable
"""

#: ``model`` from training rows ``train`` (label, text); ``bias`` is the row with a null token.
NAIVE_BAYES_CTE = """
train_tokens AS (
    SELECT label, regexp_extract_all(text, '%HAN%') AS tokens FROM train
), token_counts AS (
    SELECT token, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM (SELECT label, unnest(tokens) AS token FROM train_tokens)
    GROUP BY token
), totals AS (
    SELECT sum(CASE WHEN label = 1 THEN len(tokens) ELSE 0 END) AS tp,
           sum(CASE WHEN label = 0 THEN len(tokens) ELSE 0 END) AS tn,
           sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS dp,
           sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS dn,
           (SELECT count(*) FROM token_counts) AS v
    FROM train_tokens
), model AS (
    SELECT token, ln((pos + 1.0) / (tp + v)) - ln((neg + 1.0) / (tn + v)) AS weight FROM token_counts, totals
    UNION ALL
    SELECT NULL AS token, ln((dp + 1.0) / (dn + 1.0)) AS weight FROM totals
)
""".replace("%HAN%", HAN_CLASS)

NAIVE_BAYES_MODEL_SQL = f"""
WITH train AS (
    SELECT label, text FROM labelled_texts WHERE text IS NOT NULL AND label IN (0, 1)
), {NAIVE_BAYES_CTE}
SELECT token, weight FROM model
"""

SCORED_TEXTS_CTE = f"""
{TEXT_CORPUS_CTE}, train AS (
    SELECT label, text FROM labelled_texts WHERE text IS NOT NULL AND label IN (0, 1)
), {NAIVE_BAYES_CTE}, text_tokens AS (
    SELECT text_id, unnest(regexp_extract_all(text_only, '{HAN_CLASS}')) AS token FROM scorable
), text_sums AS (
    SELECT t.text_id, sum(coalesce(m.weight, 0.0)) AS s FROM text_tokens t LEFT JOIN model m ON m.token = t.token
    GROUP BY t.text_id
), scored AS (
    SELECT sc.*, 1.0 / (1.0 + exp(-((SELECT weight FROM model WHERE token IS NULL) + ts.s))) AS sentiment_score
    FROM scorable sc JOIN text_sums ts ON ts.text_id = sc.text_id
), sentiment_rows AS (
    SELECT text_id, unnest(list_distinct(emoji_arr)) AS emoji, sentiment_score, text_cleaned, emojis, is_post
    FROM scored
)
"""

SENTIMENT_SCORES_SQL = f"""
WITH {SCORED_TEXTS_CTE}
SELECT text_id, text_cleaned, emojis, sentiment_score FROM scored
ORDER BY sentiment_score DESC, text_id ASC
"""

SENTIMENT_ROWS_SQL = f"""
WITH {SCORED_TEXTS_CTE}
SELECT text_id, emoji, sentiment_score, text_cleaned, emojis FROM sentiment_rows
"""

EMOJI_SENTIMENT_SQL = f"""
WITH {SCORED_TEXTS_CTE}
SELECT emoji, count(*) AS text_count, avg(sentiment_score) AS mean_score FROM sentiment_rows
GROUP BY emoji
ORDER BY text_count DESC, mean_score DESC, emoji ASC
"""

SIGNIFICANT_EMOJIS_SQL = f"""
WITH {TEXT_CORPUS_CTE}
SELECT emoji, count(*) AS text_count
FROM (SELECT text_id, unnest(list_distinct(emoji_arr)) AS emoji FROM scorable)
WHERE emoji <> '\U0001F3FB'
GROUP BY emoji
HAVING count(*) >= 100
"""

SIGNIFICANT_EMOJI_ROWS_SQL = f"""
WITH {SCORED_TEXTS_CTE}, significant AS (
    SELECT emoji FROM sentiment_rows WHERE emoji <> '\U0001F3FB' GROUP BY emoji HAVING count(*) >= 100
)
SELECT text_id, emoji, sentiment_score FROM sentiment_rows WHERE emoji IN (SELECT emoji FROM significant)
"""

EMOJI_PAIRS_SQL = f"""
WITH significant AS ({SIGNIFICANT_EMOJIS_SQL})
SELECT a.emoji AS antecedent, c.emoji AS consequent FROM significant a JOIN significant c ON a.emoji <> c.emoji
"""

HOLDOUT_ACCURACY_SQL = f"""
WITH valid AS (
    SELECT text_id, label, text FROM labelled_texts WHERE text IS NOT NULL AND label IN (0, 1)
), train AS (
    SELECT label, text FROM valid WHERE text_id % 5 <> 0
), {NAIVE_BAYES_CTE}, test AS (
    SELECT text_id, label, text FROM valid WHERE text_id % 5 = 0
), test_sums AS (
    SELECT t.text_id, t.label,
           coalesce(sum(m.weight), 0.0) AS s
    FROM test t
    LEFT JOIN (SELECT text_id, unnest(regexp_extract_all(text, '{HAN_CLASS}')) AS token FROM test) k
           ON k.text_id = t.text_id
    LEFT JOIN model m ON m.token = k.token
    GROUP BY t.text_id, t.label
), predicted AS (
    SELECT label,
           CASE WHEN 1.0 / (1.0 + exp(-((SELECT weight FROM model WHERE token IS NULL) + s))) >= 0.5
                THEN 1 ELSE 0 END AS pred
    FROM test_sums
)
SELECT count(*) AS n_test,
       CAST(sum(CASE WHEN pred = label THEN 1 ELSE 0 END) AS DOUBLE) / nullif(count(*), 0) AS accuracy,
       CAST(sum(CASE WHEN pred = 1 AND label = 1 THEN 1 ELSE 0 END) AS DOUBLE)
           / nullif(sum(CASE WHEN pred = 1 THEN 1 ELSE 0 END), 0) AS precision,
       CAST(sum(CASE WHEN pred = 1 AND label = 1 THEN 1 ELSE 0 END) AS DOUBLE)
           / nullif(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0) AS recall
FROM predicted
"""

EMOJI_SENTIMENT_BY_SOURCE_SQL = f"""
WITH {SCORED_TEXTS_CTE}
SELECT emoji, is_post, count(*) AS text_count, avg(sentiment_score) AS mean_score FROM sentiment_rows
GROUP BY emoji, is_post
"""

DAILY_SENTIMENT_SQL = f"""
WITH {SCORED_TEXTS_CTE}
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS texts, avg(sentiment_score) AS mean_score,
       avg(CASE WHEN sentiment_score >= 0.5 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM scored
WHERE timestamp IS NOT NULL
GROUP BY day
"""

TOP_EMOJI_USAGE_SQL = f"""
WITH {SCORED_TEXTS_CTE}, usage AS (
    SELECT emoji, count(*) AS text_count, avg(sentiment_score) AS mean_score FROM sentiment_rows GROUP BY emoji
), kept AS (
    SELECT CAST(row_number() OVER (ORDER BY text_count DESC, round(mean_score, 9) DESC, emoji ASC) AS INTEGER) AS rank,
           emoji, text_count
    FROM usage
    ORDER BY rank
    LIMIT 30
)
SELECT k.rank, k.emoji, coalesce(n.name, k.emoji) AS name, k.text_count,
       100.0 * k.text_count / sum(k.text_count) OVER () AS share
FROM kept k LEFT JOIN emoji_names n ON n.emoji = k.emoji
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {SCORED_TEXTS_CTE}, tags AS (
    SELECT DISTINCT url, hashtag FROM (SELECT url, unnest(hashtags) AS hashtag FROM posts) WHERE hashtag <> ''
)
SELECT hashtag, count(*) AS texts, avg(sentiment_score) AS mean_score
FROM scored JOIN tags ON url = postUrl
GROUP BY hashtag
"""

EMOJI_CONTEXT_TERMS_SQL = f"""
WITH {TEXT_CORPUS_CTE}, significant AS ({SIGNIFICANT_EMOJIS_SQL}), terms AS (
    SELECT DISTINCT text_id, substr(text, i, 2) AS term
    FROM (SELECT text_id, text, unnest(range(1, length(text))) AS i FROM scorable)
    WHERE regexp_full_match(substr(text, i, 2), '{HAN_CLASS}{{2}}')
), emojis AS (
    SELECT text_id, emoji FROM (SELECT text_id, unnest(list_distinct(emoji_arr)) AS emoji FROM scorable)
    WHERE emoji IN (SELECT emoji FROM significant)
), cells AS (
    SELECT p.*, s.text_count AS a, t.c, (SELECT count(*) FROM scorable) AS n
    FROM (SELECT emoji, term, count(*) AS x FROM emojis JOIN terms USING (text_id) GROUP BY emoji, term) p
    JOIN significant s ON s.emoji = p.emoji JOIN (SELECT term, count(*) AS c FROM terms GROUP BY term) t ON t.term = p.term
), scored AS (
    SELECT emoji, term, x AS texts,
           2 * (x * ln(x * n / (a * c))
                + CASE WHEN a > x THEN (a - x) * ln((a - x) * n / (a * (n - c))) ELSE 0 END
                + CASE WHEN c > x THEN (c - x) * ln((c - x) * n / ((n - a) * c)) ELSE 0 END
                + CASE WHEN n - a - c + x > 0 THEN (n - a - c + x) * ln((n - a - c + x) * n / ((n - a) * (n - c))) ELSE 0 END) AS score
    FROM cells WHERE x * n > a * c
)
SELECT * FROM (
    SELECT emoji, CAST(row_number() OVER (PARTITION BY emoji ORDER BY round(score, 6) DESC, term) AS INTEGER) AS rank, term, texts, score
    FROM scored
) WHERE rank <= 10
"""
