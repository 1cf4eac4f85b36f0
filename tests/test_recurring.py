"""Recurring jobs: a second run changes nothing, and a stopped one counts nothing twice."""

import itertools
from collections import Counter

import pytest

from emolens.operators import incremental as I
from emolens.operators.baskets import frequent_sequences
from emolens.plans import loads, recurring
from emolens.sources.tables import ResultTables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_second_run_without_batches_changes_nothing(spark, store, sf001):
    first = _rows(recurring.refresh_and_report(spark, sf001, store))
    names = ["raw_text", "sentiment_analysis", "onehot", "basket_analysis"]
    results = ResultTables(store).current()
    tables, log = {n: _rows(results.read(n)) for n in names}, _rows(I.Warehouse(store).log())
    assert all(tables.values())
    assert _rows(recurring.refresh_and_report(spark, sf001, store)) == first
    again = ResultTables(store).current()
    assert again.root != results.root and {n: _rows(again.read(n)) for n in names} == tables
    assert _rows(I.Warehouse(store).log()) == log
    # A set that was written but not published is not seen.
    ResultTables(store).new().overwrite(spark.range(1), "raw_text")
    assert _rows(ResultTables(store).current().read("raw_text")) == tables["raw_text"]


def test_totals_go_on_after_a_stop(spark, store, sf01):
    whole = _rows(recurring.emoji_totals_by_load(spark, sf01).drop("mean_score"))
    loads.refresh_all_batches(spark, sf01, store=store, stop_after=2)
    for _ in range(2):
        assert _rows(recurring.emoji_totals_by_load(spark, sf01, store).drop("mean_score")) == whole
    totals = {r.emoji: (r.text_count, r.max_repeat) for r in store.read("emoji_totals").collect()}
    report = recurring.refresh_and_report(spark, sf01).collect()
    assert totals == {r.emoji: (r.text_count, r.max_repeat) for r in report}


@pytest.mark.parametrize("min_support", [0.2, 0.01])
def test_sequences_equal_brute_force(spark, min_support):
    texts = ["abca", "ab", "ba", "acb", "a", "cabd", "bbda", "", "c", "dc", "abcd", "ab"]
    rows = [(list(t),) for t in texts if t]
    counts, sets = Counter(), Counter()
    for (items,) in rows:
        order = list(dict.fromkeys(items))
        for size in range(2, len(order) + 1):
            counts.update(itertools.combinations(order, size))
            sets.update(map(frozenset, itertools.combinations(order, size)))
    want = {(", ".join(s), len(s), c, c / len(rows), c / sets[frozenset(s)]) for s, c in counts.items() if c >= min_support * len(rows)}
    got = frequent_sequences(spark.createDataFrame(rows, "emoji_arr array<string>"), min_support)
    assert {tuple(r) for r in got.collect()} == want
    assert frequent_sequences(spark.createDataFrame([], "emoji_arr array<string>")).count() == 0
