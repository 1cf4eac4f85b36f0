"""Frequent emoji sets and rules: the hand case, FP-Growth and a brute-force count."""

import itertools
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from emolens.operators import baskets as B
from emolens.operators import corpus as C
from emolens.plans import common

TEXTS = ["😂😍", "😂😂😍", "😂", "😂🔥", "🔥", "🔥", "hello", None]


def _baskets(spark, texts):
    posts = spark.createDataFrame([], "id string, caption string, url string, timestamp timestamp, ownerUsername string")
    comments = spark.createDataFrame([(str(i), t, "u", None) for i, t in enumerate(texts)],
                                     "id string, text string, postUrl string, timestamp timestamp")
    return B.baskets(C.emoji_texts(C.text_corpus(posts, comments)))


def test_hand_rules(spark):
    bk = _baskets(spark, TEXTS)
    n = bk.count()
    assert n == 6
    items = {r["items"]: r["count"] for r in B.frequent_itemsets(bk).collect()}
    assert items == {"😂": 4, "🔥": 3, "😍": 2, "😂, 😍": 2, "🔥, 😂": 1}  # code point order: 🔥 U+1F525 < 😂 U+1F602
    rules = {(r.antecedents, r.consequents): r for r in B.association_rules(B.frequent_itemsets(bk), n).collect()}
    assert set(rules) == {("😂", "😍"), ("😍", "😂")}
    r = rules[("😂", "😍")]
    assert (r.support, r.confidence, r.lift, r.leverage, r.conviction, r.zhangs_metric) == pytest.approx(
        (1 / 3, 1 / 2, 3 / 2, 1 / 9, 4 / 3, 1.0))
    r = rules[("😍", "😂")]
    assert r.conviction == float("inf") and r.zhangs_metric == pytest.approx(0.5) and r.confidence == 1.0


def test_pairs_match_brute_force_and_fpgrowth(spark, sf01):
    bk = B.baskets(C.emoji_texts(common.corpus(spark, sf01))).cache()
    baskets = [set(r["items"]) for r in bk.collect()]
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for k in (1, 2):
            for s in itertools.combinations(sorted(b), k):
                counts[s] += 1
    expected = {", ".join(s): c for s, c in counts.items() if 1000 * c >= n}
    got = {r["items"]: r["count"] for r in B.frequent_itemsets(bk).collect()}
    assert got == expected
    fp = {r["items"]: r["count"] for r in B.frequent_itemsets_any_length(bk).where("length <= 2").collect()}
    assert fp == expected
    # Rules: lift threshold exact on counts, lift symmetric, pair support below item support.
    rules = B.association_rules(B.frequent_itemsets(bk), n).collect()
    single = {k: v for k, v in expected.items() if ", " not in k}
    for r in rules:
        x = expected[", ".join(sorted([r.antecedents, r.consequents]))]
        a, c = single[r.antecedents], single[r.consequents]
        assert Fraction(x * n, a * c) >= Fraction(4, 5)
        assert r.support <= min(r.antecedent_support, r.consequent_support)
    lifts = {(r.antecedents, r.consequents): r.lift for r in rules}
    for (a, c), lift in lifts.items():
        assert lifts[(c, a)] == pytest.approx(lift)
    bk.unpersist()


def test_any_length_rules_contain_pair_rules(spark, sf001):
    bk = B.baskets(C.emoji_texts(common.corpus(spark, sf001)))
    n = bk.count()
    pair_rules = {(r.antecedents, r.consequents) for r in B.association_rules(B.frequent_itemsets(bk), n).collect()}
    any_rules = B.association_rules_any_length(B.frequent_itemsets_any_length(bk), n)
    got = {(r.antecedents, r.consequents) for r in any_rules.where(~F.col("antecedents").contains(", ") & ~F.col("consequents").contains(", ")).collect()}
    assert got == pair_rules


def test_equal_baskets_are_counted_by_their_number(spark):
    sets = spark.createDataFrame([(["a", "b"], 5), (["b"], 2)], "items array<string>, number long")
    assert {r["item"]: r["count"] for r in B.item_counts(sets).collect()} == {"a": 5, "b": 7}


def test_onehot(spark):
    bk = _baskets(spark, TEXTS)
    m = B.onehot_matrix(bk)
    assert m.columns == ["text_id", "🔥", "😂", "😍"]
    assert m.count() == 6
    row = m.where(F.col("text_id") == "c:1").first()
    assert row["😂"] and row["😍"] and not row["🔥"]
