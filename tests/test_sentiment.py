"""Naive Bayes sentiment: the hand case and a cross-check against MLlib's NaiveBayes."""

import math

import pytest
from pyspark.sql import functions as F

from emolens.functions import text as T
from emolens.operators import corpus as C
from emolens.operators import sentiment as S
from emolens.sources.tables import read_table


def _corpus(spark, texts):
    posts = spark.createDataFrame([], "id string, caption string, url string, timestamp timestamp, ownerUsername string")
    comments = spark.createDataFrame([(str(i), t, "u", None) for i, t in enumerate(texts)],
                                     "id string, text string, postUrl string, timestamp timestamp")
    return C.text_corpus(posts, comments)


def test_hand_model_and_scores(spark):
    labelled = spark.createDataFrame([(1, "好好", 1), (2, "差", 0), (3, None, 1), (4, "好", None)],
                                     "text_id long, text string, label int")
    model = {r.token: r.weight for r in S.sentiment_model(labelled).collect()}
    assert model[None] == pytest.approx(0.0)
    assert model["好"] == pytest.approx(math.log(9 / 4))
    assert model["差"] == pytest.approx(math.log(3 / 8))
    corpus = _corpus(spark, ["好😍😍", "差😍😡", "天🔥", "😍"])
    scored = {r.text_id: r.sentiment_score for r in S.sentiment_scores(C.scorable_texts(corpus), S.sentiment_model(labelled)).collect()}
    assert scored == pytest.approx({"c:0": 9 / 13, "c:1": 3 / 11, "c:2": 0.5})
    rows = S.sentiment_by_emoji(S.sentiment_scores(C.scorable_texts(corpus), S.sentiment_model(labelled)))
    es = S.emoji_sentiment(rows).collect()
    assert [r.emoji for r in es] == ["😍", "🔥", "😡"]
    assert [r.text_count for r in es] == [2, 1, 1]
    assert es[0].mean_score == pytest.approx((9 / 13 + 3 / 11) / 2)


def test_matches_mllib_naive_bayes(spark, sf001):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer

    labelled = read_table(spark, sf001, "labelled_texts")
    train = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select(
        "text_id", F.col("label").cast("double").alias("label"), T.han_chars("text").alias("tokens"))
    cv = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0).fit(train)
    nb = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(cv.transform(train))
    probs = {r.text_id: float(r.probability[1]) for r in nb.transform(cv.transform(train)).select("text_id", "probability").collect()}
    ours = S.score_column(train.select("text_id", F.array_join("tokens", "").alias("han")), S.sentiment_model(labelled), "han", "p")
    mine = {r.text_id: r.p for r in ours.collect()}
    assert mine.keys() == probs.keys()
    for k in mine:
        assert mine[k] == pytest.approx(probs[k], abs=1e-9)


def test_holdout_metrics_are_ratios(spark, sf001):
    r = S.holdout_accuracy(read_table(spark, sf001, "labelled_texts")).first()
    assert r.n_test > 0 and 0 <= r.accuracy <= 1


def test_candidate_pairs(spark):
    sig = spark.createDataFrame([("a", 5), ("b", 4), ("c", 3)], "emoji string, text_count long")
    got = {(r.antecedent, r.consequent) for r in S.emoji_candidate_pairs(sig).collect()}
    assert len(got) == 6 and ("a", "a") not in got and ("a", "b") in got and ("b", "a") in got
