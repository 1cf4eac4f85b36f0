"""Similar audiences against brute force, with people who comment nearly everywhere (names are made up for the test)."""

import random
from collections import defaultdict

import pytest

from emolens.operators.audiences import similar_audiences


@pytest.mark.parametrize("busy", [1, 6, 100])
@pytest.mark.parametrize("k", [1, 3])
def test_busy_people_change_nothing(spark, busy, k):
    r = random.Random(5)
    accounts = [f"a{n:02}" for n in range(30)]
    rows = {(a, f"p{r.randrange(40)}") for a in accounts for _ in range(r.choice([1, 2, 5]))}
    rows |= {(a, "bot") for a in accounts[3:]} | {(a, "second bot") for a in accounts if r.random() < 0.5} | {("alone", "nobody else")}
    audience = defaultdict(set)
    for account, person in rows:
        audience[account].add(person)
    want = set()
    for a, own in audience.items():
        others = sorted((-len(own & o) / len(own | o), b, len(own & o)) for b, o in audience.items() if b != a and own & o)
        want |= {(a, rank, b, shared, -s) for rank, (s, b, shared) in enumerate(others[:k], 1)}
    got = similar_audiences(spark.createDataFrame(sorted(rows), "account string, person string"), k, busy).collect()
    assert {tuple(x) for x in got} == want and len(got) == len(want)
