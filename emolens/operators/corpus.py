"""The text corpus: post captions and comments in one table with stable ids and the
emoji / emoji-plus-Han / Han-only forms of every text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions import text as T
from emolens.functions.emoji_set import EMOJI_CLASS, HAN_CLASS


def text_projection(df: DataFrame, text: str, url: str, is_post: bool, id_prefix: str) -> DataFrame:
    """Rename a posts or comments table to the corpus columns."""
    return df.select(
        F.concat(F.lit(id_prefix), F.col("id")).alias("base_id"),
        F.col(text).alias("text"),
        F.col(url).alias("postUrl"),
        F.lit(is_post).alias("is_post"),
        F.col("timestamp"),
        (F.col("ownerUsername") if is_post else F.lit(None).cast("string")).alias("postOwner"),
    )


#: Copies of one row beyond this many are expanded by several tasks (see :func:`text_corpus`).
COPIES_PER_TASK = 100_000

_ROW_COLS = ["base_id", "text", "postUrl", "is_post", "timestamp", "postOwner"]


def text_corpus(posts: DataFrame, comments: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Captions (``p:<id>``) and comments (``c:<id>``) together, repeated rows kept.

    Rows sharing a base id are numbered by timestamp, text, postUrl (nulls first); the second
    gets ``#2``, the third ``#3``.  Columns: text_id, text, postUrl, is_post, timestamp,
    postOwner (caption owner, null for comments), emoji_arr, emojis, text_cleaned, text_only.

    A post stored many times must not land in one task, so copies are collapsed first: equal
    rows become one row with a multiplicity (combined map-side), numbering is a running sum of
    multiplicities over the distinct rows of an id, and the text forms are computed once per
    distinct row.  Rows are then expanded back; a row with more than ``copies_per_task`` copies
    is cut into chunks that are spread over tasks before they are expanded.
    """
    u = text_projection(posts, "caption", "url", True, "p:").unionByName(
        text_projection(comments, "text", "postUrl", False, "c:")
    )
    distinct = u.groupBy(*_ROW_COLS).agg(F.count("*").alias("__m"))
    w = Window.partitionBy("base_id").orderBy(
        F.col("timestamp").asc_nulls_first(), F.col("text").asc_nulls_first(), F.col("postUrl").asc_nulls_first(),
        F.col("postOwner").asc_nulls_first(),
    )
    before = F.sum("__m").over(w.rowsBetween(Window.unboundedPreceding, -1))
    numbered = _with_text_forms(distinct.withColumn("__first", F.coalesce(before, F.lit(0)) + 1))
    cols = [c for c in numbered.columns if c not in ("__m", "__first")]
    last = F.col("__first") + F.col("__m") - 1
    few = numbered.where(F.col("__m") <= copies_per_task).select(*cols, F.explode(F.sequence("__first", last)).alias("__n"))
    chunk = F.col("__first") + F.col("__chunk") * copies_per_task
    many = (
        numbered.where(F.col("__m") > copies_per_task)
        .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__m") - 1) / copies_per_task).cast("int"))).alias("__chunk"))
        .repartition(numbered.sparkSession.sparkContext.defaultParallelism)
        .select(*cols, F.explode(F.sequence(chunk, F.least(last, chunk + copies_per_task - 1))).alias("__n"))
    )
    n = F.col("__n")
    return few.unionByName(many).select(
        F.when(n == 1, F.col("base_id")).otherwise(F.concat(F.col("base_id"), F.lit("#"), n.cast("string"))).alias("text_id"),
        "text", "postUrl", "is_post", "timestamp", "postOwner", "emoji_arr", "emojis", "text_cleaned", "text_only",
    )


def unnumbered_texts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """The rows of :func:`text_corpus` without ``text_id``, for reports that only count texts: nothing
    is shuffled for them."""
    rows = text_projection(posts, "caption", "url", True, "p:").unionByName(
        text_projection(comments, "text", "postUrl", False, "c:")
    )
    return _with_text_forms(rows.select(*_ROW_COLS[1:]))


def _with_text_forms(rows: DataFrame) -> DataFrame:
    # The last two are made from the first two, so that each text is searched for emoji only twice.
    found = rows.withColumns({"emoji_arr": T.emoji_array("text"), "text_cleaned": T.clean_text("text")})
    return found.withColumns({"emojis": F.array_join("emoji_arr", ""), "text_only": T.han_only("text_cleaned")})


CORPUS_COLUMNS = ["text_id", "text", "postUrl", "is_post", "emojis", "text_cleaned", "text_only"]


def emoji_texts(corpus: DataFrame, stored: bool = False) -> DataFrame:
    """Texts with at least one emoji.  Tested with ``rlike`` on the text, which stops at the
    first emoji; the extraction then runs only on the kept rows.  A ``stored`` corpus has the
    emoji already, so its texts are neither read nor searched again."""
    return corpus.where(F.col("emojis") != "" if stored else F.col("text").rlike(EMOJI_CLASS))


def scorable_texts(corpus: DataFrame, stored: bool = False) -> DataFrame:
    """Texts with emoji and with Chinese text (a non-empty ``text_only``): the population of
    sentiment and usage counts."""
    return emoji_texts(corpus, stored).where(F.col("text_only") != "" if stored else F.col("text").rlike(HAN_CLASS))
