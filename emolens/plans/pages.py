"""Jobs over the saved ranking pages: categories, account ranks, audits and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emolens.operators import accounts as A
from emolens.plans import common
from emolens.sources import html_pages as H
from emolens.sources.tables import TableStore, read_table

#: Where the ranking site keeps its pages; every category page is prefix + slug + suffix.
MENU_PAGE_URL = "https://ranks.example/top-all-hong-kong/"
LINK_PREFIX = "https://ranks.example/top-"
LINK_SUFFIX = "-hong-kong/"
#: The attribute that scopes the real category menu (a decoy menu lacks it).
MENU_SCOPE_ATTR = "data-v-5e1f0c3a"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def categories(spark: SparkSession, data_dir: str, menu_url: str = MENU_PAGE_URL) -> DataFrame:
    """The category table from the latest fetch of the menu page (lazy)."""
    common.prepare(spark)
    page = H.latest_fetch(_pages(spark, data_dir).where((F.col("url") == menu_url) & F.col("html").isNotNull()))
    return A.categories_from_menu(H.extract_menu_items(page, MENU_SCOPE_ATTR), LINK_PREFIX, LINK_SUFFIX)


def category_menu_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and write the ``categories`` table."""
    st = common.store_for(spark, "category_menu_load", store)
    return st.overwrite(categories(spark, data_dir), "categories")




def ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ranking rows of every category page (lazy)."""
    cats = categories(spark, data_dir)
    # Only pages of a category are worth parsing; the categories come from one menu page.
    own = A.of_category(_pages(spark, data_dir), cats)
    latest = H.latest_fetch(own).withColumn("page_key", F.monotonically_increasing_id())
    return A.account_rank(H.extract_ranking_rows(latest), cats)


def account_rank_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parse every category's latest ranking pages and write the ``account_rank`` table."""
    st = common.store_for(spark, "account_rank_load", store)
    return st.overwrite(ranks(spark, data_dir), "account_rank")


def ranking_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page fetch (every row): ranking card present, and rows lacking each field."""
    common.prepare(spark)
    pages = _pages(spark, data_dir).withColumn("page_key", F.monotonically_increasing_id())
    return A.ranking_page_audit(H.extract_ranking_rows(pages))


def follower_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking rows whose follower text cannot be read as a number."""
    return A.follower_count_audit(ranks(spark, data_dir))


def top_accounts_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return A.top_accounts_per_category(ranks(spark, data_dir), k=k)


def top_accounts_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return A.top_accounts_overall(ranks(spark, data_dir), k=k)


def target_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts to follow."""
    return A.target_accounts(ranks(spark, data_dir))
