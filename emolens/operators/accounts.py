"""Ranking tables and the choice of accounts and posts to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emolens.functions import parsing as P

ALL_CATEGORIES = "All Categories"


def categories_from_menu(menu_items: DataFrame, link_prefix: str, link_suffix: str) -> DataFrame:
    """``Category, Path, Link`` from menu entries (``item_index, Category``), in menu order."""
    path = P.category_slug("Category")
    return menu_items.orderBy("item_index").select(
        "Category", path.alias("Path"), P.category_link(path, link_prefix, link_suffix).alias("Link")
    )


def _link(url: str = "url"):
    """A page's url without the query string."""
    return F.regexp_replace(url, r"\?.*$", "")


def of_category(pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Pages that belong to a category."""
    links = F.broadcast(categories.select(F.col("Link").alias("__link")))
    return pages.join(links, _link() == F.col("__link"), "left_semi")


def account_rank(extracted: DataFrame, categories: DataFrame, million: float = 1e6) -> DataFrame:
    """Typed ranking rows carrying the category of their page.

    A page belongs to the category whose ``Link`` equals its url without the query string.
    The category table comes from one menu page, so it is small and broadcast.
    """
    rows = extracted.where(F.col("row_index").isNotNull()).withColumn("__link", _link())
    cats = categories.select("Category", F.col("Link").alias("__link"))
    joined = rows.join(F.broadcast(cats), "__link")
    return joined.select(
        "Category",
        P.rank_number("rank_text").alias("Rank"),
        "Influencer",
        "Account_ID",
        "Followers",
        "Country",
        P.follower_count("Followers", million).alias("Followers_num"),
    )


def ranking_page_audit(extracted: DataFrame, million: float = 1e6) -> DataFrame:
    """Per page fetch: whether it held a ranking card and how many rows lack each field."""
    has_row = F.col("row_index").isNotNull()
    followers_num = P.follower_count("Followers", million)

    def count_if(cond):
        return F.sum(F.when(has_row & cond, 1).otherwise(0)).cast("long")

    return extracted.groupBy("page_key").agg(
        F.first("url").alias("url"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("has_card").alias("has_card"),
        F.count(F.col("row_index")).alias("rows"),
        count_if(P.rank_number("rank_text").isNull()).alias("no_rank"),
        count_if(F.col("Account_ID").isNull()).alias("no_account"),
        count_if(F.col("Followers").isNull()).alias("no_followers"),
        count_if(F.col("Followers").isNotNull() & followers_num.isNull()).alias("bad_followers"),
        count_if(F.col("Country").isNull()).alias("no_country"),
    ).drop("page_key")


def follower_count_audit(ranks: DataFrame) -> DataFrame:
    """Ranking rows whose follower text is present but unreadable."""
    return ranks.where(F.col("Followers").isNotNull() & F.col("Followers_num").isNull()).select(
        "Category", "Account_ID", "Followers"
    )


def _follower_order():
    return [
        F.col("Followers_num").desc_nulls_last(),
        F.col("Account_ID").asc_nulls_last(),
        F.col("Rank").asc_nulls_last(),
    ]


def top_accounts_per_category(ranks: DataFrame, country: str = "Hong Kong", k: int = 3) -> DataFrame:
    """The ``k`` accounts of ``country`` with the most followers in every category."""
    w = Window.partitionBy("Category").orderBy(*_follower_order())
    return (
        ranks.where(F.col("Country") == country)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("Category", F.col("rank").cast("int"), "Account_ID", "Influencer", "Followers_num")
    )


def top_accounts_overall(ranks: DataFrame, country: str = "Hong Kong", k: int = 10) -> DataFrame:
    """The ``k`` accounts of ``country`` with the most followers in the overall ranking."""
    return top_accounts_per_category(ranks.where(F.col("Category") == ALL_CATEGORIES), country, k).select(
        "rank", "Account_ID", "Influencer", "Followers_num"
    )


def target_accounts(ranks: DataFrame, country: str = "Hong Kong", overall_k: int = 10, category_k: int = 3):
    """Distinct accounts of the overall top ``overall_k`` and every category's top ``category_k``.

    One ranking serves both, so the pages behind ``ranks`` are parsed once."""
    top = top_accounts_per_category(ranks, country, max(overall_k, category_k))
    chosen = (F.col("rank") <= category_k) | ((F.col("Category") == ALL_CATEGORIES) & (F.col("rank") <= overall_k))
    return top.where(chosen & F.col("Account_ID").isNotNull()).select("Account_ID").distinct()


def account_latest_post(posts: DataFrame) -> DataFrame:
    """Newest stored post time per account."""
    return posts.groupBy("ownerUsername").agg(F.max("timestamp").alias("Latest_date"))


def recent_accounts(posts: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most recently active accounts, ranked."""
    order = [F.col("Latest_date").desc(), F.col("ownerUsername").asc()]
    top = account_latest_post(posts).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ownerUsername", "Latest_date")


def top_posts_per_owner(posts: DataFrame, k: int = 15) -> DataFrame:
    """Each owner's ``k`` most commented stored posts (rows with a null ownerId drop out).

    A filter on ``row_number`` lets Spark apply the limit per group before the shuffle too, so
    an owner with a huge number of posts does not flood one task.
    """
    w = Window.partitionBy("ownerId").orderBy(
        F.col("commentsCount").desc_nulls_last(), F.col("url").asc(), F.col("id").asc()
    )
    return (
        posts.where(F.col("ownerId").isNotNull())
        .select("ownerId", "url", "id", "commentsCount", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("ownerId", F.col("rank").cast("int"), "url", "id", "commentsCount")
    )


def target_posts(posts: DataFrame, k: int = 15) -> DataFrame:
    """Distinct urls of every owner's top ``k`` posts: the posts whose comments are fetched."""
    return top_posts_per_owner(posts, k).select("url").distinct()
