"""Places behind spelled addresses, against all pairs of spellings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from marketlens import jobs
from marketlens.plans.places import linked_groups, plain_name, similar_names
from marketlens.sources.raw import RawInputs


def one_apart(a, b):
    """True if at most one character is inserted, removed or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :] or a == b


def grouped(names):
    first = {n: n for n in names}
    links = [p for p in combinations(names, 2) if one_apart(*p)]
    while True:
        moved = False
        for a, b in links:
            low = min(first[a], first[b])
            moved |= first[a] != low or first[b] != low
            first[a] = first[b] = low
        if not moved:
            return first


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    names = [(z, "".join(rng.choices("abé😀", k=rng.randrange(7)))) for z in range(4) for _ in range((6, 12, 25, 70)[z])]
    names = sorted(set(names)) + [(9, "")]
    df = spark.createDataFrame(names, "zip int, name string")
    found = {(r.zip, r.name): r.first for r in linked_groups(df, similar_names(df, ["zip"]), ["zip"]).toDF("zip", "name", "first").collect()}
    want = {(z, n): first for z in {z for z, _ in names} for n, first in grouped([n for y, n in names if y == z]).items()}
    assert found == want


def test_plain_names():
    assert plain_name(" São  Paulo\n") == plain_name("SAO PAULO") == "saopaulo"


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_sales_by_matched_place(spark, data, request):
    folder = request.getfixturevalue(data)
    customers = RawInputs.from_root(spark, folder).customers.collect()
    spent, seen = defaultdict(Decimal), set()
    for r in jobs.fact_order_items(spark, folder).select("customer_unique_id", "price", "freight_value").collect():
        seen.add(r[0])
        spent[r[0]] += r[1] + r[2] if None not in r[1:] else 0
    by_area = defaultdict(lambda: defaultdict(list))
    for c in customers:
        area = (c.customer_zip_code_prefix, "".join(c.customer_state.split()).upper())
        by_area[area][plain_name(c.customer_city)].append(c)
    want, states = [], defaultdict(Decimal)
    for (zip_code, state), cities in by_area.items():
        places = defaultdict(list)
        for city, first in grouped(sorted(cities)).items():
            places[first] += cities[city]
        for rows in places.values():
            people = {c.customer_unique_id for c in rows} & seen
            if people:
                spellings = Counter(c.customer_city for c in rows)
                name = min(spellings, key=lambda n: (-spellings[n], n.encode()))
                revenue = sum((spent[p] for p in people), Decimal(0))
                states[state] += revenue
                want.append((state, zip_code, name, len(spellings), revenue))
    found = jobs.sales_by_matched_place(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted((*row, states[row[0]]) for row in want)
