"""Emoji and Han extraction, on hand-made texts and on every code point."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from emolens.functions import parsing as P
from emolens.functions import text as T
from emolens.functions.emoji_set import emoji_code_points
from emolens.operators import corpus as C

CASES = [
    # text, emojis, text_only, in emoji texts, scorable
    ("好靚😍😍🔥", "😍😍🔥", "好靚", True, True),
    ("好差。失望😡😡😡", "😡😡😡", "好差失望", True, True),
    ("\U0001F44D\U0001F3FB", "\U0001F44D\U0001F3FB", "", True, False),
    ("❤️", "❤", "", True, False),
    ("\U0001F468‍\U0001F469‍\U0001F467", "\U0001F468\U0001F469\U0001F467", "", True, False),
    ("\U0001F1ED\U0001F1F0", "", "", False, False),
    ("1️⃣ #2", "", "", False, False),
    ("© 2023", "©", "", True, False),
    ("㗎𠝹😂", "😂", "", True, False),
    ("Ⓜ", "Ⓜ", "", True, False),
    ("", "", "", False, False),
    (None, None, None, False, False),
]


def test_text_forms(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    got = df.select("i", T.emojis_string("text").alias("e"), T.han_only("text").alias("h"), T.clean_text("text").alias("c"),
                    F.size(T.emoji_array("text")).alias("n")).orderBy("i").collect()
    for row, case in zip(got, CASES):
        assert row.e == case[1], case
        assert row.h == case[2], case
    assert got[1].c == "好差失望😡😡😡"


def test_emoji_and_scorable_membership(spark):
    posts = spark.createDataFrame([], "id string, caption string, url string, timestamp timestamp, ownerUsername string")
    comments = spark.createDataFrame(
        [(str(i), c[0], "u", None) for i, c in enumerate(CASES)], "id string, text string, postUrl string, timestamp timestamp"
    )
    corpus = C.text_corpus(posts, comments)
    emoji_ids = {r.text_id for r in C.emoji_texts(corpus).collect()}
    scorable_ids = {r.text_id for r in C.scorable_texts(corpus).collect()}
    for i, c in enumerate(CASES):
        assert (f"c:{i}" in emoji_ids) == c[3], c
        assert (f"c:{i}" in scorable_ids) == c[4], c


def test_stored_corpus_is_not_searched_again(spark):
    stored = spark.createDataFrame([(1, "😂", "好"), (2, "😂", ""), (3, "", "好"), (4, None, None)], "i int, emojis string, text_only string")
    assert [r.i for r in C.emoji_texts(stored, stored=True).collect()] == [1, 2]
    assert [r.i for r in C.scorable_texts(stored, stored=True).collect()] == [1]


def test_long_runs_are_removed(spark):
    df = spark.createDataFrame([("ab→ " * 50_000 + "好😂" + "㗎𠝹" * 50_000,)], "text string")
    assert tuple(df.select(T.clean_text("text"), T.han_only("text")).first()) == ("好😂", "好")


def test_emoji_class_matches_the_code_point_set_exactly(spark):
    cps = spark.range(0, 0x110000).where(~F.col("id").between(0xD800, 0xDFFF))
    chars = cps.select("id", F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c"))
    got = {r.id for r in chars.where(F.size(T.emoji_array("c")) == 1).select("id").collect()}
    assert got == set(emoji_code_points())
    assert len(got) == 1386
    # Independent sanity: skin tones and (c), but not digits, '#' or regional indicators.
    assert 0x1F3FB in got and 0xA9 in got and 0x2122 in got
    assert not ({ord(c) for c in "0123456789#*"} & got)
    assert not (set(range(0x1F1E6, 0x1F200)) & got)


def test_repeated_ids_are_numbered(spark):
    posts = spark.createDataFrame(
        [("1", "a😂", "u1", "2024-01-01 00:00:00", "o"), ("1", "b😂", "u1", "2024-01-02 00:00:00", "o"),
         ("1", "b😂", "u1", None, "o"), ("2", None, "u2", None, None)],
        "id string, caption string, url string, timestamp string, ownerUsername string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    comments = spark.createDataFrame([("1", "x", "u1", None)], "id string, text string, postUrl string, timestamp timestamp")
    got = {(r.text_id, r.text) for r in C.text_corpus(posts, comments).collect()}
    assert got == {("p:1", "b😂"), ("p:1#2", "a😂"), ("p:1#3", "b😂"), ("p:2", None), ("c:1", "x")}


@pytest.mark.parametrize("copies_per_task", [1, 2, 3, C.COPIES_PER_TASK])
def test_many_copies_of_one_row_are_numbered_once_each(spark, copies_per_task):
    # One caption stored seven times, plus a later and an undated snapshot of the same post.
    rows = [("9", "同一😂", "u9", "2024-01-05 00:00:00", "o")] * 7 + [
        ("9", "後來😂", "u9", "2024-01-09 00:00:00", "o"), ("9", "無時間😂", "u9", None, "o")]
    posts = spark.createDataFrame(rows, "id string, caption string, url string, timestamp string, ownerUsername string")
    posts = posts.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    comments = spark.createDataFrame([], "id string, text string, postUrl string, timestamp timestamp")
    got = sorted((r.text_id, r.text, r.emojis) for r in C.text_corpus(posts, comments, copies_per_task).collect())
    expected = sorted(
        [("p:9", "無時間😂", "😂")]
        + [(f"p:9#{n}", "同一😂", "😂") for n in range(2, 9)]
        + [("p:9#9", "後來😂", "😂")]
    )
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("950", 950.0), ("32.3K", 32300.0), ("1.2M", 1200000.0), ("\n 12.5K \n", 12500.0), (None, None), ("", None),
     ("1,234", None), ("12k", None), ("NaN", None), ("5d", None), ("N/A", None)],
)
def test_follower_count(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(P.follower_count("t")).first()[0]
    assert got == expected


def test_follower_count_reproducible_multiplier(spark):
    assert spark.createDataFrame([("1.2M",)], "t string").select(P.follower_count("t", 1e7)).first()[0] == 12000000.0


@pytest.mark.parametrize("text,expected", [("7", 7), (" 7 ", 7), ("\n7\n", 7), ("x", None), ("1.5", None), ("—", None), (None, None)])
def test_rank_number(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(P.rank_number("t")).first()[0] == expected


@pytest.mark.parametrize(
    "name,slug",
    [("All Categories", "all"), ("Art/Artists & X", "art-artists-x"), ("A& B", "a--b"), ("Food & Dining", "food-dining"),
     ("Coffee/Tea & Cafés", "coffee-tea-cafés")],
)
def test_category_slug(spark, name, slug):
    assert spark.createDataFrame([(name,)], "n string").select(P.category_slug("n")).first()[0] == slug


@pytest.mark.parametrize(
    "text,expected",
    [("2023-07-01T12:34:56.000Z", "2023-07-01 12:34:56"), ("2024-01-02T11:04:05.000+08:00", "2024-01-02 03:04:05"),
     ("2024-01-01T12:00Z", "2024-01-01 12:00:00"), ("2024-01-01T12:00:30+0800", "2024-01-01 04:00:30"),
     ("soon", None), ("", None), ("1 day ago", None), ("2024-01-02", None), (None, None)],
)
def test_iso_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(P.iso_instant("t").cast("string")).first()[0]
    assert got == expected


def test_term_counts_sum_to_emoji_length(spark):
    df = spark.createDataFrame([("😂😂x😍Ⓜ😂",), ("👍🏻👍🏻",)], "t string")
    rows = df.select(T.term_counts(T.emoji_array("t")).alias("tc")).collect()
    assert {(e.emoji, e.n) for e in rows[0].tc} == {("😂", 3), ("😍", 1), ("Ⓜ", 1)}
    assert sum(e.n for e in rows[1].tc) == 4
    assert unicodedata.name("Ⓜ")  # no case folding: the emoji stays as it is


def test_skin_tone_usage_counts_adjacent_tones_only(spark):
    from emolens.operators import reports as R

    light, dark = "\U0001F3FB", "\U0001F3FF"
    texts = spark.createDataFrame(
        [
            ("t1", f"👍{light}👍{light}👍{dark}"),   # two light, one dark
            ("t2", f"👍 {light}"),                  # a tone after a space colours nothing
            ("t3", f"{light}{dark}"),               # a tone does not colour a tone
            ("t4", f"👋{dark}好"),
            ("t5", "👍"),
        ],
        "text_id string, text string",
    )
    got = {(r.emoji, r.tone): (r.occurrences, r.texts, round(r.share, 6)) for r in R.skin_tone_usage(texts).collect()}
    assert got == {
        ("👍", light): (2, 1, round(2 / 3, 6)),
        ("👍", dark): (1, 1, round(1 / 3, 6)),
        ("👋", dark): (1, 1, 1.0),
    }


def test_account_emoji_profile_joins_comments_to_post_owners(spark):
    from emolens.operators import reports as R

    # Accounts, posts and comments are made up for the test.
    posts = spark.createDataFrame(
        [("1", "好😂😂", "u1", None, "alice"), ("2", "👍", "u2", None, "bob")],
        "id string, caption string, url string, timestamp timestamp, ownerUsername string",
    )
    comments = spark.createDataFrame(
        [("10", "😂", "u1", None), ("11", "🔥🔥🔥", "u1", None), ("12", "👍", "u9", None), ("13", "冇emoji", "u2", None)],
        "id string, text string, postUrl string, timestamp timestamp",
    )
    texts = C.emoji_texts(C.text_corpus(posts, comments))
    owners = posts.select("url", "ownerUsername").distinct()
    got = {(r.ownerUsername, r.rank, r.emoji, r.texts, r.occurrences, r.share) for r in R.account_emoji_profile(texts, owners).collect()}
    assert got == {
        # Tied on occurrences: more texts first.
        ("alice", 1, "😂", 2, 3, 2 / 3),
        ("alice", 2, "🔥", 1, 3, 1 / 3),
        ("bob", 1, "👍", 1, 1, 1.0),
    }
