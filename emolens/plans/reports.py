"""Usage, spam, support and basket-analysis jobs over the emoji texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.functions.emoji_set import EMOJI_CLASS_RE2, TONED_EMOJI_RE2
from emolens.operators import baskets as B
from emolens.operators import corpus as C
from emolens.operators import reports as R
from emolens.plans import common
from emolens.plans.analysis import TEXT_CORPUS_CTE
from emolens.sources.tables import TableStore, read_table


def _emoji_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    common.prepare(spark)
    return C.emoji_texts(common.texts(spark, data_dir))


def _numbered_emoji_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    common.prepare(spark)
    return C.emoji_texts(common.corpus(spark, data_dir))


def emoji_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each emoji in each emoji text."""
    return R.emoji_term_counts(_numbered_emoji_texts(spark, data_dir), ["text_id"])


def emoji_max_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoji, the most times it is repeated within one text."""
    return R.emoji_max_repeat(R.emoji_term_counts(_emoji_texts(spark, data_dir)))


def top_spammed_emojis(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` emoji repeated most within one text, with display names."""
    return R.top_spammed_emojis(emoji_max_repeat(spark, data_dir), common.names(spark, data_dir), k)


def emoji_spam_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoji, the text that repeats it most."""
    return R.emoji_spam_source(_numbered_emoji_texts(spark, data_dir))


def emoji_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of emoji texts containing each emoji."""
    return R.emoji_support(_emoji_texts(spark, data_dir))


def emoji_usage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emoji use in captions versus comments."""
    return R.emoji_usage_by_source(_emoji_texts(spark, data_dir))


def emoji_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and emoji: occurrences and texts, over every caption and comment row."""
    common.prepare(spark)
    posts = read_table(spark, data_dir, "posts", ["caption", "timestamp"]).withColumnRenamed("caption", "text")
    comments = read_table(spark, data_dir, "comments", ["text", "timestamp"])
    return R.emoji_usage_daily(posts.unionByName(comments))


def emoji_skin_tone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emoji and skin tone: occurrences of the toned emoji, texts and share of its tones."""
    return R.skin_tone_usage(_emoji_texts(spark, data_dir))


def account_emoji_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per account: its ``k`` most used emoji over its captions and the comments on its posts."""
    owners = read_table(spark, data_dir, "posts", ["url", "ownerUsername"]).distinct()
    return R.account_emoji_profile(_emoji_texts(spark, data_dir), owners, k)


def emoji_names_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emoji occurring in the texts without a display name."""
    return R.emoji_names_coverage(_emoji_texts(spark, data_dir), common.names(spark, data_dir))


def translated_texts(spark: SparkSession, data_dir: str, to_lang: str = "zh-TW") -> DataFrame:
    """Every emoji text with a translation from the user-supplied table, else the original."""
    texts = _numbered_emoji_texts(spark, data_dir).select("text_id", "text")
    return R.translate_texts(texts, read_table(spark, data_dir, "translations"), to_lang).select(
        "text_id", "text", "translated"
    )


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.baskets(_numbered_emoji_texts(spark, data_dir))


def _unnumbered_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    # Itemsets count baskets and never look at their id.
    return B.baskets(_emoji_texts(spark, data_dir).withColumn("text_id", F.lit(None).cast("string")))


def frequent_emoji_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.001, max_len: int = 2):
    """Single emoji and pairs in at least ``min_support`` of the emoji texts."""
    return B.frequent_itemsets(_unnumbered_baskets(spark, data_dir), min_support, max_len)


def emoji_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basket matrix: one row per emoji text, one boolean column per emoji seen."""
    return B.onehot_matrix(_baskets(spark, data_dir))


def basket_analysis_job(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        min_support: float = 0.001, min_lift: float = 0.8) -> DataFrame:
    """Write the basket matrix (``onehot``) and the rules (``basket_analysis``); return the rules."""
    return write_basket_tables(
        _numbered_emoji_texts(spark, data_dir), common.store_for(spark, "basket_analysis_job", store), min_support, min_lift
    )


def write_basket_tables(emoji_texts: DataFrame, st: TableStore, min_support: float = 0.001, min_lift: float = 0.8) -> DataFrame:
    """Write ``baskets``, ``onehot`` and ``basket_analysis`` from texts with emoji; returns the last as stored."""
    stored = st.overwrite(B.baskets(emoji_texts), "baskets")
    st.overwrite(B.onehot_matrix(stored), "onehot")
    n = stored.agg(F.count("*")).scalar()
    itemsets = B.frequent_itemsets(stored, min_support, 2).checkpoint()  # small, and read three times for the rules
    return st.overwrite(B.association_rules(itemsets, n, min_lift), "basket_analysis")


def frequent_emoji_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """The order in which people combine emoji, and how fixed it is."""
    return B.frequent_sequences(_emoji_texts(spark, data_dir), min_support)


def emoji_itemsets_any_length(spark: SparkSession, data_dir: str, min_support: float = 0.001) -> DataFrame:
    """Frequent emoji sets of any size."""
    return B.frequent_itemsets_any_length(_unnumbered_baskets(spark, data_dir), min_support)


def emoji_rules_any_length(spark: SparkSession, data_dir: str, min_support: float = 0.001, min_lift: float = 0.8):
    """Association rules between emoji sets of any size."""
    bk = _unnumbered_baskets(spark, data_dir)
    n = bk.agg(F.count("*")).scalar()
    return B.association_rules_any_length(B.frequent_itemsets_any_length(bk, min_support), n, min_lift)


# Plain SQL statements of the same results over tables registered under their own names
# (posts, comments, emoji_names, translations), used by the tests as an independent check.

TERM_COUNTS_CTE = f"""
{TEXT_CORPUS_CTE}, term_counts AS (
    SELECT text_id, emoji, count(*) AS n
    FROM (SELECT text_id, unnest(emoji_arr) AS emoji FROM emoji_texts)
    GROUP BY text_id, emoji
), max_repeat AS (
    SELECT emoji, max(n) AS max_repeat, count(*) AS texts FROM term_counts GROUP BY emoji
)
"""

EMOJI_TERM_COUNTS_SQL = f"""
WITH {TERM_COUNTS_CTE}
SELECT text_id, emoji, n FROM term_counts
"""

EMOJI_MAX_REPEAT_SQL = f"""
WITH {TERM_COUNTS_CTE}
SELECT emoji, max_repeat, texts FROM max_repeat
"""

TOP_SPAMMED_EMOJIS_SQL = f"""
WITH {TERM_COUNTS_CTE}, kept AS (
    SELECT CAST(row_number() OVER (ORDER BY max_repeat DESC, emoji ASC) AS INTEGER) AS rank, emoji, max_repeat
    FROM max_repeat ORDER BY rank LIMIT 30
)
SELECT k.rank, k.emoji, coalesce(n.name, k.emoji) AS name, k.max_repeat
FROM kept k LEFT JOIN emoji_names n ON n.emoji = k.emoji
"""

EMOJI_SPAM_SOURCE_SQL = f"""
WITH {TERM_COUNTS_CTE}, best AS (
    SELECT emoji, text_id, n FROM (
        SELECT *, row_number() OVER (PARTITION BY emoji ORDER BY n DESC, text_id ASC) AS pick FROM term_counts
    ) WHERE pick = 1
)
SELECT b.emoji, b.text_id, b.n, c.text, c.postUrl, c.is_post
FROM best b JOIN corpus c ON c.text_id = b.text_id
"""

EMOJI_SUPPORT_SQL = f"""
WITH {TERM_COUNTS_CTE}
SELECT emoji, texts, CAST(texts AS DOUBLE) / (SELECT count(*) FROM emoji_texts) AS support FROM max_repeat
"""

EMOJI_USAGE_BY_SOURCE_SQL = f"""
WITH {TEXT_CORPUS_CTE}, occurrences AS (
    SELECT text_id, is_post, unnest(emoji_arr) AS emoji FROM emoji_texts
), per_source AS (
    SELECT is_post, count(*) AS n FROM emoji_texts GROUP BY is_post
)
SELECT o.emoji, o.is_post, count(DISTINCT o.text_id) AS texts, count(*) AS occurrences,
       CAST(count(DISTINCT o.text_id) AS DOUBLE) / any_value(p.n) AS share
FROM occurrences o JOIN per_source p ON p.is_post = o.is_post
GROUP BY o.emoji, o.is_post
"""

EMOJI_USAGE_DAILY_SQL = """
WITH texts AS (
    SELECT caption AS text, timestamp FROM posts
    UNION ALL
    SELECT text, timestamp FROM comments
), dated AS (
    SELECT row_number() OVER () AS row_no, CAST(timezone('UTC', timestamp) AS DATE) AS day,
           regexp_extract_all(text, '%EMOJI%') AS emoji_arr
    FROM texts WHERE text IS NOT NULL AND timestamp IS NOT NULL
)
SELECT day, emoji, count(*) AS occurrences, count(DISTINCT row_no) AS texts
FROM (SELECT row_no, day, unnest(emoji_arr) AS emoji FROM dated)
GROUP BY day, emoji
""".replace("%EMOJI%", EMOJI_CLASS_RE2)

UNNAMED_EMOJIS_SQL = f"""
WITH {TERM_COUNTS_CTE}
SELECT emoji, count(*) AS texts, CAST(sum(n) AS BIGINT) AS occurrences FROM term_counts
WHERE emoji NOT IN (SELECT emoji FROM emoji_names)
GROUP BY emoji
"""

TRANSLATED_TEXTS_SQL = f"""
WITH {TEXT_CORPUS_CTE}, wanted AS (
    SELECT DISTINCT text, translated FROM translations WHERE to_lang = 'zh-TW'
)
SELECT e.text_id, e.text, coalesce(w.translated, e.text) AS translated
FROM emoji_texts e LEFT JOIN wanted w ON w.text = e.text
"""

BASKET_COUNTS_CTE = f"""
{TEXT_CORPUS_CTE}, baskets AS (
    SELECT text_id, list_sort(list_distinct(emoji_arr)) AS items FROM emoji_texts
), basket_total AS (
    SELECT count(*) AS n FROM baskets
), singles AS (
    SELECT emoji, count(*) AS x FROM (SELECT unnest(items) AS emoji FROM baskets) GROUP BY emoji
), frequent_singles AS (
    SELECT * FROM singles WHERE 1000 * x >= (SELECT n FROM basket_total)
), members AS (
    SELECT text_id, emoji FROM (SELECT text_id, unnest(items) AS emoji FROM baskets)
    WHERE emoji IN (SELECT emoji FROM frequent_singles)
), frequent_pairs AS (
    SELECT a.emoji AS first, c.emoji AS second, count(*) AS x
    FROM members a JOIN members c ON a.text_id = c.text_id AND a.emoji < c.emoji
    GROUP BY a.emoji, c.emoji
    HAVING 1000 * count(*) >= (SELECT n FROM basket_total)
)
"""

FREQUENT_EMOJI_SETS_SQL = f"""
WITH {BASKET_COUNTS_CTE}
SELECT emoji AS items, 1 AS length, x AS count, CAST(x AS DOUBLE) / (SELECT n FROM basket_total) AS support
FROM frequent_singles
UNION ALL
SELECT first || ', ' || second AS items, 2 AS length, x AS count,
       CAST(x AS DOUBLE) / (SELECT n FROM basket_total) AS support
FROM frequent_pairs
"""

EMOJI_PAIR_RULES_SQL = f"""
WITH {BASKET_COUNTS_CTE}, directed AS (
    SELECT first AS ante, second AS cons, x FROM frequent_pairs
    UNION ALL
    SELECT second AS ante, first AS cons, x FROM frequent_pairs
), counted AS (
    SELECT d.ante, d.cons, CAST(d.x AS DOUBLE) AS x, CAST(sa.x AS DOUBLE) AS a, CAST(sc.x AS DOUBLE) AS c,
           CAST((SELECT n FROM basket_total) AS DOUBLE) AS n
    FROM directed d JOIN singles sa ON sa.emoji = d.ante JOIN singles sc ON sc.emoji = d.cons
    WHERE 5 * CAST(d.x AS HUGEINT) * (SELECT n FROM basket_total) >= 4 * CAST(sa.x AS HUGEINT) * sc.x
)
SELECT ante AS antecedents, cons AS consequents, a / n AS antecedent_support, c / n AS consequent_support,
       x / n AS support, x / a AS confidence, x * n / (a * c) AS lift, (x * n - a * c) / (n * n) AS leverage,
       CASE WHEN x = a THEN CAST('Infinity' AS DOUBLE) ELSE a * (n - c) / (n * (a - x)) END AS conviction,
       CASE WHEN greatest(x * (n - a), a * (c - x)) = 0 THEN 0.0
            ELSE (x * n - a * c) / greatest(x * (n - a), a * (c - x)) END AS zhangs_metric
FROM counted
"""

SKIN_TONE_USAGE_SQL = f"""
WITH {TEXT_CORPUS_CTE}, pairs AS (
    SELECT pair, count(*) AS occurrences, count(DISTINCT text_id) AS texts
    FROM (SELECT text_id, unnest(regexp_extract_all(text, '%TONED%')) AS pair FROM emoji_texts)
    GROUP BY pair
)
SELECT substring(pair, 1, 1) AS emoji, substring(pair, 2, 1) AS tone, occurrences, texts,
       CAST(occurrences AS DOUBLE) / sum(occurrences) OVER (PARTITION BY substring(pair, 1, 1)) AS share
FROM pairs
""".replace("%TONED%", TONED_EMOJI_RE2)

ACCOUNT_EMOJI_PROFILE_SQL = f"""
WITH {TEXT_CORPUS_CTE}, owners AS (
    SELECT DISTINCT url, ownerUsername FROM posts
), account_texts AS (
    SELECT c.ownerUsername, c.text_id, c.emoji_arr FROM (
        SELECT o.ownerUsername, e.text_id, e.emoji_arr FROM emoji_texts e JOIN owners o ON o.url = e.postUrl
        WHERE NOT e.is_post
        UNION ALL
        SELECT e.postOwner AS ownerUsername, e.text_id, e.emoji_arr FROM emoji_texts e WHERE e.is_post
    ) c WHERE c.ownerUsername IS NOT NULL
), per AS (
    SELECT ownerUsername, emoji, count(DISTINCT text_id) AS texts, count(*) AS occurrences
    FROM (SELECT ownerUsername, text_id, unnest(emoji_arr) AS emoji FROM account_texts)
    GROUP BY ownerUsername, emoji
), totals AS (
    SELECT ownerUsername, count(*) AS n FROM account_texts GROUP BY ownerUsername
)
SELECT * FROM (
    SELECT p.ownerUsername,
           CAST(row_number() OVER (PARTITION BY p.ownerUsername ORDER BY p.occurrences DESC, p.texts DESC, p.emoji ASC)
                AS INTEGER) AS rank,
           p.emoji, p.texts, p.occurrences, CAST(p.texts AS DOUBLE) / t.n AS share
    FROM per p JOIN totals t ON t.ownerUsername = p.ownerUsername
) WHERE rank <= 10
"""
