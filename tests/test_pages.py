"""Ranking page and menu extraction on hand-written pages (accounts and pages are made up for the test)."""

from pyspark.sql import functions as F

from emolens.operators import accounts as A
from emolens.sources import html_pages as H

SCOPE = "data-v-5e1f0c3a"

PAGE = """<html><body>
<div class="menu"><a class="menu__item" {s}><span>Decoy</span></a></div>
<div class="menu" {s}><div class="menu__title">Categories</div>
<a class="menu__item" {s}><span>All Categories</span></a>
<a class="menu__item" {s}><span>Food &amp; Dining</span><i></i></a>
<a class="menu__item"><span>No scope attribute</span></a>
<div class="menu__item menu__item--more" {s}>More</div>
<a class="menu__item" {s}><span> Travel/Outdoors </span></a>
</div>
<div class="ranking-card"><div class="row__top"><div>Rank</div></div>
<div class="row"><div class="rank"><span>1</span></div><div class="contributor__name-content">acc1</div>
<div class="contributor__title"><b>Amy &amp; Co</b></div><div class="row-cell subscribers">
 32.3K </div><div class="audience">Hong Kong</div><br></div>
<div class="row"><div class="rank"><div><span>2</span></div></div><div class="contributor__name-content">acc2</div>
<div class="audience">Macau</div><br></div>
<div class="row"></div>
</div>
<div class="ranking-card"><div class="row"><div class="rank"><span>9</span></div></div></div>
</body></html>""".replace("{s}", SCOPE)


def test_menu_items():
    assert H.menu_items_of(PAGE, SCOPE) == ["All Categories", "Food & Dining", " Travel/Outdoors "]
    assert H.menu_items_of("<div class='menu'></div>", SCOPE) == []
    assert H.menu_items_of(None, SCOPE) == []


def test_ranking_rows():
    has_card, rows = H.ranking_rows_of(PAGE)
    assert has_card
    assert rows[0] == ("1", "acc1", "Amy & Co", "\n 32.3K ", "Hong Kong")
    assert rows[1] == (None, "acc2", None, None, "Macau")  # rank span nested too deep, no follower cell
    assert rows[2] == (None, None, None, None, None)  # a row with no fields stays
    assert len(rows) == 3  # the second ranking card is ignored; row__top is not a row
    assert H.ranking_rows_of("<html><p>error</p></html>") == (False, [])
    assert H.ranking_rows_of(None) == (False, [])


def test_account_rank_and_audit(spark):
    pages = spark.createDataFrame(
        [(1, "https://r.example/top-food-dining-hk/?page=2", None, PAGE), (2, "https://r.example/top-x-hk/", None, None)],
        "page_key long, url string, fetched_at timestamp, html string",
    )
    extracted = H.extract_ranking_rows(pages)
    cats = spark.createDataFrame([("Food & Dining", "food-dining", "https://r.example/top-food-dining-hk/")], "Category string, Path string, Link string")
    ranks = A.account_rank(extracted, cats).orderBy(F.col("Rank").asc_nulls_last(), F.col("Account_ID").asc_nulls_last()).collect()
    assert [(r.Category, r.Rank, r.Account_ID, r.Followers_num) for r in ranks] == [
        ("Food & Dining", 1, "acc1", 32300.0), ("Food & Dining", None, "acc2", None), ("Food & Dining", None, None, None)]
    audit = {r.url: r for r in A.ranking_page_audit(extracted).collect()}
    a = audit["https://r.example/top-food-dining-hk/?page=2"]
    assert (a.has_card, a.rows, a.no_rank, a.no_account, a.no_followers, a.bad_followers, a.no_country) == (True, 3, 2, 1, 2, 0, 1)
    b = audit["https://r.example/top-x-hk/"]
    assert (b.has_card, b.rows) == (False, 0)


def test_top_accounts(spark):
    rows = [
        ("All Categories", 1, "A", "a", "1K", "Hong Kong", 1000.0),
        ("All Categories", 2, "B", "b", "2K", "Hong Kong", 2000.0),
        ("All Categories", 3, "C", "c", None, "Hong Kong", None),
        ("All Categories", 4, "D", "d", "2K", "Hong Kong", 2000.0),
        ("All Categories", 5, "E", "e", "9M", "Macau", 9e6),
        ("Food", 1, "B", "b", "2K", "Hong Kong", 2000.0),
        ("Food", 2, "F", "f", "5K", None, 5000.0),
    ]
    ranks = spark.createDataFrame(rows, "Category string, Rank int, Influencer string, Account_ID string, Followers string, Country string, Followers_num double")
    top = A.top_accounts_per_category(ranks, k=3).orderBy("Category", "rank").collect()
    assert [(r.Category, r.rank, r.Account_ID) for r in top] == [
        ("All Categories", 1, "b"), ("All Categories", 2, "d"), ("All Categories", 3, "a"), ("Food", 1, "b")]
    assert sorted(r.Account_ID for r in A.target_accounts(ranks, overall_k=10, category_k=3).collect()) == ["a", "b", "c", "d"]
