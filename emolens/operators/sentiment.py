"""Character-level multinomial Naive Bayes sentiment, trained and applied on Spark.

Model (add-one smoothing; tokens are U+4E00..U+9FA5 characters, repeats kept)::

    weight(w) = ln((pos(w) + 1) / (Tp + V)) - ln((neg(w) + 1) / (Tn + V))
    bias      = ln((Dp + 1) / (Dn + 1))
    score     = 1 / (1 + exp(-(bias + sum of weight(w) over the text's characters)))

Training is one exploded group-by.  The model has at most one row per Han character of the
range (20,902), so scoring reads the weights from one dense array computed once as a scalar
subquery, by code point: every text is scored inside its own row, without exploding characters
or shuffling texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions import text as T
from emolens.functions.emoji_set import HAN_FIRST, HAN_LAST
from emolens.sources.tables import spread

#: Upper bound of the model size: one weight per character of U+4E00..U+9FA5.
MAX_MODEL_TOKENS = HAN_LAST - HAN_FIRST + 1


def training_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows that train the model: non-null text and label 0 or 1."""
    return spread(labelled).where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select(
        F.col("label").cast("int").alias("label"), T.han_chars("text").alias("tokens")
    )


def sentiment_model(labelled: DataFrame) -> DataFrame:
    """Fit the model: one ``(token, weight)`` row per distinct token, plus ``(null, bias)``."""
    rows = training_rows(labelled)
    counts = (
        rows.select("label", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("double").alias("pos"),
            F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("double").alias("neg"),
        )
    )
    totals = rows.agg(
        F.sum(F.when(F.col("label") == 1, F.size("tokens")).otherwise(0)).cast("double").alias("Tp"),
        F.sum(F.when(F.col("label") == 0, F.size("tokens")).otherwise(0)).cast("double").alias("Tn"),
        F.count_if(F.col("label") == 1).cast("double").alias("Dp"),
        F.count_if(F.col("label") == 0).cast("double").alias("Dn"),
    )
    v = counts.agg(F.count("*").cast("double")).scalar()
    tp = totals.select("Tp").scalar()
    tn = totals.select("Tn").scalar()
    weights = counts.select(
        "token",
        (F.ln((F.col("pos") + 1) / (tp + v)) - F.ln((F.col("neg") + 1) / (tn + v))).alias("weight"),
    )
    bias = totals.select(
        F.lit(None).cast("string").alias("token"), F.ln((F.col("Dp") + 1) / (F.col("Dn") + 1)).alias("weight")
    )
    return weights.unionByName(bias)


def _weights_array(model: DataFrame):
    """The model's weights as one dense array (a scalar subquery): element i is the weight of
    the character U+4E00 + i, 0 for characters without a row.  Its size is fixed by the Han
    range, and a character's weight is read by position, in constant time."""
    spark = model.sparkSession
    positions = spark.range(MAX_MODEL_TOKENS).select(F.col("id").cast("int").alias("i"))
    cp = F.ascii("token")
    weights = model.where(F.col("token").isNotNull() & (F.length("token") == 1) & cp.between(HAN_FIRST, HAN_LAST)).select(
        (cp - HAN_FIRST).alias("i"), "weight"
    )
    dense = positions.join(weights, "i", "left").select("i", F.coalesce("weight", F.lit(0.0)).alias("w"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "w"))), lambda e: e["w"])).scalar()


def _bias(model: DataFrame):
    return model.where(F.col("token").isNull()).agg(F.coalesce(F.first("weight"), F.lit(0.0))).scalar()


def score_column(texts: DataFrame, model: DataFrame, han_text: str, out: str = "sentiment_score") -> DataFrame:
    """Add ``out``: the model's probability that ``han_text`` is positive (per row, no shuffle).

    Characters without a weight count 0; a text without Han characters gets the bias alone.
    """
    tmp_w, tmp_b = "__weights", "__bias"
    # The weights and the bias are two scalar subqueries over the model; materialise the model
    # (at most one row per Han character) once so that neither recomputes the training.
    model = model.checkpoint(eager=True)
    scored = texts.withColumn(tmp_w, _weights_array(model)).withColumn(tmp_b, _bias(model))

    def weight(c):
        return F.coalesce(F.get(F.col(tmp_w), F.ascii(c) - HAN_FIRST), F.lit(0.0))  # null for characters outside of the range

    s = F.aggregate(F.split(F.coalesce(F.col(han_text), F.lit("")), ""), F.lit(0.0), lambda acc, c: acc + weight(c))
    return scored.withColumn(out, 1.0 / (1.0 + F.exp(-(F.col(tmp_b) + s)))).drop(tmp_w, tmp_b)


def sentiment_scores(scorable: DataFrame, model: DataFrame) -> DataFrame:
    """Score every scorable text (columns of the corpus plus ``sentiment_score``)."""
    return score_column(scorable, model, "text_only")


def sentiment_by_emoji(scored: DataFrame) -> DataFrame:
    """One row per scored text and distinct emoji, each with the text's whole score."""
    return scored.select(
        "text_id",
        F.explode(F.array_distinct("emoji_arr")).alias("emoji"),
        "sentiment_score",
        "text_cleaned",
        "emojis",
    )


def emoji_sentiment(sentiment_rows: DataFrame) -> DataFrame:
    """Per emoji: number of scored texts using it and their mean score, most used first."""
    return (
        sentiment_rows.groupBy("emoji")
        .agg(F.count("*").alias("text_count"), F.avg("sentiment_score").alias("mean_score"))
        .orderBy(F.desc("text_count"), F.desc("mean_score"), F.asc("emoji"))
    )


def emoji_sentiment_by_category(scored: DataFrame, owners: DataFrame, categories: DataFrame) -> DataFrame:
    """Per ranking category and emoji: number of scored texts and their mean score.

    A caption belongs to the categories of its ``postOwner``, a comment to those of every owner of a post at its
    url (``owners``: ``url, ownerUsername``), each counted once; texts without one have a null category.
    ``categories`` has distinct ``owner, Category``.  Scores are summed per owner or url before they are joined, so
    that a much discussed post is one row per emoji.
    """
    sums = (
        scored.select(
            "is_post",
            F.when(F.col("is_post"), F.col("postOwner")).otherwise(F.col("postUrl")).alias("key"),
            F.explode(F.array_distinct("emoji_arr")).alias("emoji"),
            "sentiment_score",
        )
        .groupBy("is_post", "key", "emoji")
        .agg(F.count("*").alias("n"), F.sum("sentiment_score").alias("total"))
    )
    of_url = owners.join(categories, F.col("ownerUsername") == F.col("owner")).select(F.col("url").alias("key"), "Category").distinct()
    of_owner = categories.select(F.col("owner").alias("key"), "Category")
    captions = sums.where("is_post").join(of_owner, "key", "left")
    comments = sums.where("not is_post").join(of_url, "key", "left")
    return captions.unionByName(comments).groupBy("Category", "emoji").agg(
        F.sum("n").alias("text_count"), (F.sum("total") / F.sum("n")).alias("mean_score")
    )


def sentiment_by_hashtag(scored: DataFrame, posts: DataFrame) -> DataFrame:
    """Per hashtag of the post that a text belongs to: number of scored texts and their mean score.

    ``posts`` has ``url, hashtags``; a hashtag counts once per url, whichever snapshots carry it.
    """
    tags = posts.select(F.col("url").alias("postUrl"), F.explode("hashtags").alias("hashtag")).where("hashtag != ''").distinct()
    per_url = scored.groupBy("postUrl").agg(F.count("*").alias("n"), F.sum("sentiment_score").alias("total"))
    return (
        per_url.join(tags, "postUrl")
        .groupBy("hashtag")
        .agg(F.sum("n").alias("texts"), (F.sum("total") / F.sum("n")).alias("mean_score"))
    )


def significant_emojis(sentiment_rows: DataFrame, min_count: int = 100, exclude=("\U0001F3FB",)) -> DataFrame:
    """Emoji used in at least ``min_count`` scored texts, minus an exclusion list."""
    return (
        sentiment_rows.groupBy("emoji")
        .agg(F.count("*").alias("text_count"))
        .where((F.col("text_count") >= min_count) & ~F.col("emoji").isin(list(exclude)))
    )


def emoji_context_terms(scorable: DataFrame, significant: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` two-character Chinese terms most strongly tied to each significant emoji.

    Emoji and terms count once per text.  Their tie is the log-likelihood ratio of the four counts of texts with and without
    either; only terms that are more frequent with the emoji than without it are ranked.  Terms are paired with emoji
    inside each text, so counting shuffles sums by (emoji, term) and never gathers the texts of one emoji.

    Returns ``emoji, rank, term, texts, score``.
    """
    texts = scorable.select(F.array_distinct("emoji_arr").alias("emojis"), F.array_distinct(T.han_pairs("text")).alias("terms"))
    chosen = significant.agg(F.collect_list("emoji")).scalar()  # at most one per emoji code point
    pairs = (
        texts.select(F.explode(F.array_intersect("emojis", chosen)).alias("emoji"), "terms")
        .select("emoji", F.explode("terms").alias("term"))
        .groupBy("emoji", "term")
        .agg(F.count("*").alias("x"))
    )
    with_term = texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("c"))
    n, x, a, c = scorable.agg(F.count("*")).scalar(), F.col("x"), F.col("a"), F.col("c")

    def cell(both, row, column):
        return F.when(both > 0, both * F.ln(both * F.col("n") / (row * column))).otherwise(0.0)

    rest = F.col("n") - a, F.col("n") - c
    score = 2 * (cell(x, a, c) + cell(a - x, a, rest[1]) + cell(c - x, rest[0], c) + cell(rest[0] - c + x, *rest))
    strongest = Window.partitionBy("emoji").orderBy(F.round("score", 6).desc(), "term")
    return (
        pairs.join(with_term, "term")
        .join(F.broadcast(significant.select("emoji", F.col("text_count").alias("a"))), "emoji")
        .withColumn("n", n)
        .where(x * F.col("n") > a * c)
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(strongest))
        .where(F.col("rank") <= k)
        .select("emoji", "rank", "term", x.alias("texts"), "score")
    )


def significant_emoji_rows(sentiment_rows: DataFrame, significant: DataFrame) -> DataFrame:
    """Sentiment rows whose emoji is significant.  The significant set is at most the emoji
    vocabulary (1,386 code points), so it is broadcast."""
    return sentiment_rows.join(F.broadcast(significant.select("emoji")), "emoji", "left_semi").select(
        "text_id", "emoji", "sentiment_score"
    )


def emoji_candidate_pairs(significant: DataFrame) -> DataFrame:
    """Every ordered pair of two different significant emoji (k*(k-1) rows).

    The input is bounded by the emoji vocabulary, so this is a small theta join; pairs are
    built inside one row of the collected set rather than by a join of the table with itself.
    """
    s = significant.agg(F.array_sort(F.collect_set("emoji")).alias("e"))
    return (
        s.select(F.explode("e").alias("antecedent"), "e")
        .select("antecedent", F.explode(F.filter("e", lambda x: x != F.col("antecedent"))).alias("consequent"))
    )


def holdout_accuracy(labelled: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Train on rows whose text_id is not divisible by ``test_modulus``, test on the rest.

    Returns one row: n_test, accuracy, precision and recall for label 1 (null on a zero
    denominator); a prediction is 1 when the score is at least 0.5.
    """
    valid = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    is_test = (F.col("text_id") % test_modulus) == 0
    model = sentiment_model(valid.where(~is_test))
    test = score_column(valid.where(is_test).select("label", T.han_only("text").alias("han")), model, "han", "score")
    pred = (F.col("score") >= 0.5).cast("int")
    m = test.agg(
        F.count("*").alias("n_test"),
        F.sum((pred == F.col("label")).cast("int")).alias("correct"),
        F.sum(((pred == 1) & (F.col("label") == 1)).cast("int")).alias("tp"),
        F.sum((pred == 1).cast("int")).alias("pp"),
        F.sum((F.col("label") == 1).cast("int")).alias("ap"),
    )
    return m.select(
        "n_test",
        F.try_divide(F.col("correct").cast("double"), F.col("n_test")).alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), F.col("pp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("ap")).alias("recall"),
    )
