"""Who comments where: audiences of accounts and how much they overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: People with more accounts than this are compared by group (see :func:`similar_audiences`).
BUSY = 200


def audiences(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """The distinct people who commented on each account's posts: ``account, person``.

    Comments are reduced to distinct people per post first, so that a post with very many comments is
    joined with few rows.
    """
    owners = posts.select("url", F.col("ownerUsername").alias("account")).distinct()
    people = comments.select(F.col("postUrl").alias("url"), F.col("ownerUsername").alias("person")).distinct()
    return people.join(owners, "url").select("account", "person").distinct()


def retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How many of the people who first commented on an account in one month comment on it in later months.

    Returns ``account, cohort, months_later, people, share``; ``share`` is of all people of the cohort.  Comments are reduced to
    distinct people per post and month before they are joined.
    """
    owners = posts.select("url", F.col("ownerUsername").alias("account")).distinct()
    people = comments.select(
        F.col("postUrl").alias("url"), F.col("ownerUsername").alias("person"), F.trunc("timestamp", "month").alias("month")
    ).distinct()
    active = people.join(owners, "url").select("account", "person", "month").distinct()
    first = F.min("month").over(Window.partitionBy("account", "person"))
    counted = active.withColumn("cohort", first).groupBy("account", "cohort", "month").agg(F.count("*").alias("people"))
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("people"))).over(Window.partitionBy("account", "cohort"))
    return counted.select(
        "account", "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "people",
        (F.col("people") / everyone).alias("share"),
    )


def similar_audiences(members: DataFrame, k: int = 10, busy: int = BUSY) -> DataFrame:
    """For each account the ``k`` others whose audiences are most alike, by people shared over people in either.

    ``members`` is a result of :func:`audiences`.  Equal similarities are ordered by name.

    Most people comment on few accounts, and the pairs they connect are counted one by one.  Someone who comments
    nearly everywhere, like an advertising bot, would connect all accounts with each other.  People with more than ``busy``
    accounts are therefore left out of that count, and each account keeps the list of those among its audience.  Of the accounts
    with equal lists, another account that shares only such people with them can only have the ``k`` smallest among its
    results, or one more if it is one of them, so these are enough to complete the candidates.  Shared people are then counted
    exactly, busy ones included.

    Returns ``account, rank, similar_account, shared, similarity``.
    """
    members = members.checkpoint()
    everywhere = members.groupBy("person").count().where(F.col("count") > busy).select("person").checkpoint()
    few = members.join(everywhere, "person", "left_anti")
    other = few.withColumnRenamed("account", "b")
    counted = (
        few.withColumnRenamed("account", "a").join(other, "person").where("a < b").groupBy("a", "b").agg(F.count("*").alias("few"))
    )

    busy_people = members.join(everywhere, "person").groupBy("account").agg(F.array_sort(F.collect_list("person")).alias("busy"))
    accounts = members.groupBy("account").agg(F.count("*").alias("size")).join(busy_people, "account", "left").checkpoint()
    listed = accounts.where("busy is not null")
    smallest = Window.partitionBy("busy").orderBy("size", "account")
    first = listed.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    lists = listed.select("busy").distinct().select("busy", F.explode("busy").alias("person"))
    meeting = lists.join(lists.withColumnRenamed("busy", "other"), "person").select("busy", "other").distinct()
    through_busy = (
        listed.join(meeting, "busy")
        .select("account", F.col("other").alias("busy"))
        .join(first.select("busy", F.col("account").alias("similar")), "busy")
        .where("account != similar")
        .select(F.least("account", "similar").alias("a"), F.greatest("account", "similar").alias("b"), F.lit(0).alias("few"))
    )

    def side(name: str) -> DataFrame:
        return accounts.select(F.col("account").alias(name), F.col("size").alias(f"size_{name}"), F.col("busy").alias(f"busy_{name}"))

    shared = F.col("few") + F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    pairs = (
        counted.unionByName(through_busy)
        .groupBy("a", "b")
        .agg(F.max("few").alias("few"))
        .join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("shared", shared.cast("long"))
        .withColumn("similarity", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    )
    both = F.array(*(F.struct(F.col(x).alias("account"), F.col(y).alias("similar_account")) for x, y in ("ab", "ba")))
    best = Window.partitionBy("account").orderBy(F.desc("similarity"), "similar_account")
    return (
        pairs.select(F.inline(both), "shared", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("account", "rank", "similar_account", "shared", "similarity")
    )
