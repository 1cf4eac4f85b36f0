"""Usage and spam reports over emoji texts.

Per-text counts are computed inside each row (``term_counts``), so a text with hundreds of
repeated emoji is reduced to a handful of (emoji, n) pairs before anything is shuffled; the
group-bys that follow are keyed by emoji and combine partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions import text as T
from emolens.functions.emoji_set import TONED_EMOJI
from emolens.sources.tables import spread


def emoji_term_counts(emoji_texts: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per text and emoji it contains: ``n`` occurrences (no case folding), with ``columns`` of
    the text."""
    return emoji_texts.select(*columns, F.explode(T.term_counts("emoji_arr")).alias("tc")).select(*columns, "tc.emoji", "tc.n")


def emoji_max_repeat(term_counts: DataFrame) -> DataFrame:
    """Per emoji: the most times it occurs in one text, and the number of texts with it."""
    return term_counts.groupBy("emoji").agg(F.max("n").alias("max_repeat"), F.count("*").alias("texts"))


def emoji_spam_source(emoji_texts: DataFrame) -> DataFrame:
    """Per emoji, the text repeating it most (ties: smallest text_id), with that text.

    The arg-min carries the text along and combines map-side: one text per emoji and task.
    """
    source = ["text_id", "text", "postUrl", "is_post"]
    counts = emoji_term_counts(emoji_texts, source)
    best = counts.groupBy("emoji").agg(F.min(F.struct((-F.col("n")).alias("less"), *source)).alias("b"))
    return best.select("emoji", "b.text_id", (-F.col("b.less")).alias("n"), "b.text", "b.postUrl", "b.is_post")


def with_names(df: DataFrame, names: DataFrame, out: str = "name") -> DataFrame:
    """Add the display name of ``emoji``; an emoji without a name keeps the bare symbol."""
    names = names.select(F.col("emoji").alias("__e"), F.col("name").alias("__n"))
    joined = df.join(names, F.col("__e") == F.col("emoji"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__n"), F.col("emoji"))).drop("__e", "__n")


def top_spammed_emojis(max_repeat: DataFrame, names: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` emoji repeated most within one text, ranked, with display names."""
    top = max_repeat.orderBy(F.desc("max_repeat"), F.asc("emoji")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("max_repeat"), F.asc("emoji"))))
    return with_names(ranked, names).select("rank", "emoji", "name", "max_repeat").orderBy("rank")


def top_emoji_usage(emoji_sentiment: DataFrame, names: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most used emoji with names, counts and share of the top-k total (sums to 100)."""
    order = [F.desc("text_count"), F.desc(F.round("mean_score", 9)), F.asc("emoji")]
    top = emoji_sentiment.orderBy(*order).limit(k)
    w_all = Window.partitionBy()  # at most k rows
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "emoji",
        "text_count",
        (100.0 * F.col("text_count") / F.sum("text_count").over(w_all)).alias("share"),
    )
    return with_names(ranked, names).select("rank", "emoji", "name", "text_count", "share").orderBy("rank")


def emoji_support(emoji_texts: DataFrame) -> DataFrame:
    """Share of emoji texts containing each emoji at least once (no threshold)."""
    n_texts = emoji_texts.agg(F.count("*").cast("double")).scalar()
    return (
        emoji_texts.select(F.explode(F.array_distinct("emoji_arr")).alias("emoji"))
        .groupBy("emoji")
        .agg(F.count("*").alias("texts"))
        .withColumn("support", F.col("texts") / n_texts)
    )


def emoji_usage_by_source(emoji_texts: DataFrame) -> DataFrame:
    """Per emoji and source (caption or comment): texts, occurrences, share of that source."""
    per = (
        emoji_texts.select("is_post", F.explode(T.term_counts("emoji_arr")).alias("tc"))
        .groupBy("tc.emoji", "is_post")
        .agg(F.count("*").alias("texts"), F.sum("tc.n").alias("occurrences"))
    )
    totals = emoji_texts.groupBy("is_post").agg(F.count("*").alias("__src_texts"))  # two rows
    return per.join(F.broadcast(totals), "is_post").select(
        "emoji", "is_post", "texts", "occurrences", (F.col("texts") / F.col("__src_texts")).alias("share")
    )


def emoji_usage_daily(texts: DataFrame) -> DataFrame:
    """Per UTC day and emoji: occurrences and texts containing it.  ``texts`` has columns
    ``text`` and ``timestamp``; rows with either null are skipped."""
    t = spread(texts).where(F.col("text").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("day"), F.explode(T.term_counts(T.emoji_array("text"))).alias("tc")
    )
    return t.groupBy("day", "tc.emoji").agg(F.sum("tc.n").alias("occurrences"), F.count("*").alias("texts"))


def skin_tone_usage(emoji_texts: DataFrame) -> DataFrame:
    """Per emoji and skin tone: how often the tone directly follows the emoji, in how many
    texts, and its share among the toned occurrences of that emoji.

    The pairs are counted inside each text first; the per-emoji share is a window over the
    aggregated pairs, at most five rows per emoji of the vocabulary.
    """
    pairs = emoji_texts.select(F.explode(T.term_counts(F.regexp_extract_all("text", F.lit(TONED_EMOJI), 0))).alias("tc"))
    per = pairs.groupBy(F.col("tc.emoji").alias("pair")).agg(
        F.sum("tc.n").alias("occurrences"), F.count("*").alias("texts")
    )
    split = per.select(
        F.substring("pair", 1, 1).alias("emoji"), F.substring("pair", 2, 1).alias("tone"), "occurrences", "texts"
    )
    return split.withColumn(
        "share", F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("emoji"))
    )


def account_emoji_profile(emoji_texts: DataFrame, owners: DataFrame, k: int = 10) -> DataFrame:
    """Per account: its ``k`` most used emoji over its captions and the comments on its posts.

    ``owners`` maps a post url to the account owning it (distinct ``url, ownerUsername``); a
    caption belongs to its own post's owner.  Emoji are counted inside each text first and the
    per-account counts are aggregated before the top-k, so an account with a large share of the
    texts never gathers its rows in one task.  Columns: ownerUsername, rank, emoji, texts,
    occurrences, share (texts with the emoji / the account's emoji texts).
    """
    # Counted per owner or url before any join, so that a much discussed post is one row per emoji.
    key = F.when(F.col("is_post"), F.col("postOwner")).otherwise(F.col("postUrl")).alias("key")
    per_key = (
        emoji_texts.select("is_post", key, F.explode(T.term_counts("emoji_arr")).alias("tc"))
        .groupBy("is_post", "key", "tc.emoji")
        .agg(F.count("*").alias("texts"), F.sum("tc.n").alias("occurrences"))
    )
    texts_per_key = emoji_texts.groupBy("is_post", key).agg(F.count("*").alias("texts"))

    def by_owner(counts: DataFrame) -> DataFrame:
        own = counts.where("is_post and key is not null").withColumnRenamed("key", "ownerUsername")
        others = counts.where("not is_post").join(owners, F.col("key") == F.col("url")).drop("key", "url")
        return own.unionByName(others).where("ownerUsername is not null")

    per = by_owner(per_key).groupBy("ownerUsername", "emoji").agg(
        F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences")
    )
    totals = by_owner(texts_per_key).groupBy("ownerUsername").agg(F.sum("texts").alias("__n"))
    w = Window.partitionBy("ownerUsername").orderBy(F.desc("occurrences"), F.desc("texts"), F.asc("emoji"))
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(totals, "ownerUsername").select(
        "ownerUsername", "rank", "emoji", "texts", F.col("occurrences").cast("long").alias("occurrences"),
        (F.col("texts") / F.col("__n")).alias("share"),
    )


def emoji_names_coverage(emoji_texts: DataFrame, names: DataFrame) -> DataFrame:
    """Emoji occurring in the texts without a display name (exact match)."""
    per = (
        emoji_texts.select(F.explode(T.term_counts("emoji_arr")).alias("tc"))
        .groupBy("tc.emoji")
        .agg(F.count("*").alias("texts"), F.sum("tc.n").alias("occurrences"))
    )
    return per.join(names.select("emoji"), "emoji", "left_anti")


def translate_texts(texts: DataFrame, translations: DataFrame, to_lang: str = "zh-TW") -> DataFrame:
    """Add ``translated`` from a user-supplied table matched on the whole text; the original
    text when nothing matches.  Equal (text, to_lang) rows of the table are copies."""
    t = (
        translations.where(F.col("to_lang") == to_lang)
        .dropDuplicates(["text"])
        .select(F.col("text").alias("__t"), F.col("translated").alias("__tr"))
    )
    return (
        texts.join(t, F.col("text") == F.col("__t"), "left")
        .withColumn("translated", F.coalesce(F.col("__tr"), F.col("text")))
        .drop("__t", "__tr")
    )
