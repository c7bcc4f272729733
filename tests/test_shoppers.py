"""Persons, ad credit and baskets against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from cartwheel.plans import shoppers
from cartwheel.sources import load
from cartwheel.sources.schemas import schema_of
from tests.crosscheck import sorted_rows

T = dt.datetime(2023, 1, 1)


def rows_of(spark, tables, name):
    return [tuple(r) for r in load(spark, tables, name).collect()]


def persons(users) -> list[tuple]:
    person = {u: u for u, _, _ in users}
    changed = True
    while changed:
        changed = False
        of_cookie = defaultdict(set)
        for user, cookie, _ in users:
            of_cookie[cookie].add(person[user])
        for user, cookie, _ in users:
            if min(of_cookie[cookie]) < person[user]:
                person[user], changed = min(of_cookie[cookie]), True
    accounts, cookies = defaultdict(set), defaultdict(set)
    for user, cookie, _ in users:
        accounts[person[user]].add(user)
        cookies[person[user]].add(cookie)
    return sorted((u, p, len(accounts[p]), len(cookies[p])) for u, p in person.items())


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_identities_of_the_tables(spark, tables):
    assert sorted_rows(shoppers.run_user_identities(spark, tables)) == persons(rows_of(spark, tables, "users"))


def test_long_chains_and_shared_cookies(spark):
    chain = [(i + d, f"c{i}", None) for i in range(100, 160) for d in (0, 1)]
    crowd = [(i, "shared", T) for i in range(1000, 3000)] + [(1500, "own", None), (5, "alone", None), (5, "alone", T)]
    random.Random(1).shuffle(chain)
    found = sorted_rows(shoppers.user_identities(spark.createDataFrame(chain + crowd, schema_of("users"))))
    assert found == persons(chain + crowd)
    assert (160, 100, 61, 60) in found and (1500, 1000, 2000, 2) in found and (5, 5, 1, 1) in found


def credit(events, pages) -> list[tuple]:
    names, clicks, purchases = {p[0]: p[1] for p in pages}, defaultdict(int), defaultdict(int)
    of_cookie = defaultdict(lambda: ([], []))
    for _, cookie, page, kind, number, time in set(events):
        if cookie is not None and kind == 3:
            of_cookie[cookie][0].append(time)
        elif cookie is not None and kind == 5 and page is not None:
            of_cookie[cookie][1].append((time, number, page))
            clicks[page] += 1
    for bought, clicked in of_cookie.values():
        for time in bought:
            purchases[max((c for c in clicked if c[0] < time), default=(0, 0, None))[2]] += 1
    return sorted(((p, names.get(p), clicks[p], purchases[p]) for p in {*clicks, *purchases}),
                  key=lambda r: (r[0] is not None, r[0] or 0))


def test_ad_credit_of_the_tables(spark, tables):
    found = shoppers.run_ad_attribution(spark, tables)
    assert sorted_rows(found) == credit(rows_of(spark, tables, "web_events"), rows_of(spark, tables, "page_hierarchy"))


def test_ad_credit_at_equal_times_and_over_hours(spark):
    def at(minutes):
        return T + dt.timedelta(minutes=minutes)

    rng = random.Random(2)
    pages = [(3, "Ad", None, None)]
    fixed = [("a", "x", 3, 5, 1, at(0)), ("a", "x", 4, 5, 2, at(0)), ("b", "x", 13, 3, 1, at(0)), ("b", "x", None, 3, 2, at(500)),
             ("b", "x", 3, 5, 2, at(500)), ("c", "y", 13, 3, 1, at(9)), ("c", None, 3, 5, 1, at(1)), ("c", "y", None, 5, 1, at(1))]
    busy = [("v", "robot", rng.choice([3, 4, 5]), rng.choice([3, 5]), rng.randrange(5), at(rng.randrange(3000))) for _ in range(800)]
    for events in (fixed + fixed[:3], fixed + busy):
        found = shoppers.ad_attribution(spark.createDataFrame(events, schema_of("web_events")),
                                        spark.createDataFrame(pages, schema_of("page_hierarchy")))
        assert sorted_rows(found) == credit(events, pages)
    assert credit(fixed, pages) == [(None, None, 0, 2), (3, "Ad", 2, 0), (4, None, 1, 1)]


def baskets(events, pages) -> list[tuple]:
    names = {p[0]: p[1] for p in pages if p[3] is not None}
    items, buying = defaultdict(set), set()
    for visit, _, page, kind, _, _ in events:
        if visit is not None and kind == 2 and page in names:
            items[visit].add(page)
        if visit is not None and kind == 3:
            buying.add(visit)
    bought = [s for v, s in items.items() if v in buying]
    out = []
    for a, b in combinations(sorted(names), 2):
        with_a, with_b, both = (sum(x <= s for s in bought) for x in ({a}, {b}, {a, b}))
        if both:
            out.append((a, b, names[a], names[b], with_a, with_b, both, pytest.approx(both * len(bought) / (with_a * with_b))))
    return out


def test_baskets_of_the_tables(spark, tables):
    found = sorted_rows(shoppers.run_bought_together(spark, tables))
    assert found == baskets(rows_of(spark, tables, "web_events"), rows_of(spark, tables, "page_hierarchy")) and found


def test_baskets_without_sales(spark):
    events = spark.createDataFrame([("v", "c", 3, 2, 1, T), ("v", "c", 4, 2, 2, T)], schema_of("web_events"))
    pages = spark.createDataFrame([(3, "A", None, 1), (4, "B", None, 2)], schema_of("page_hierarchy"))
    assert shoppers.bought_together(events, pages).collect() == []
