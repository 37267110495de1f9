"""Stages at any moment, exact quartiles by selection, and returning buyers within their error."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from marketlens import jobs
from marketlens.operators import selection
from marketlens.plans import stages, summaries
from marketlens.sources.raw import FILE_ORDER
from tests.compare import duckdb_over


def test_stage_at_any_moment_matches_a_plain_lookup(spark):
    rng, start = random.Random(2), dt.datetime(2018, 1, 1)
    times = [None, "not available", *((start + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S") for h in range(8))]
    rows = [(f"o{i % 60}", rng.choice(["created", "canceled", "delivered"]), *rng.choices(times, k=5), (i,)) for i in range(100)]
    columns = ["order_id", "order_status", *stages.STAGES.values(), "order_estimated_delivery_date"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + f", {FILE_ORDER} struct<row: int>")
    asked = [(f"o{i}", start + dt.timedelta(minutes=30 * m)) for i in range(62) for m in range(-1, 16)]
    moments = spark.createDataFrame(asked, "order_id string, moment timestamp_ntz")
    last = {r[0]: r for r in rows}

    def plainly(order, moment):
        if order not in last or (last[order][1] != "created" and not (last[order][5] or "n").startswith("2")):
            return None
        reached = [s for s, t in zip(stages.STAGES, last[order][2:6]) if t and t[0] == "2" and dt.datetime.fromisoformat(t) <= moment]
        return reached[-1] if reached else None

    found = stages.stages_at(stages.order_stages(df), moments).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((o, m, plainly(o, m)) for o, m in asked), key=repr)


@pytest.mark.parametrize("step", [1, 7, 1 << 16])
def test_quartiles_by_selection(spark, monkeypatch, step):
    monkeypatch.setattr(selection, "STEP", step)
    rng = random.Random(step)
    groups = {g: [rng.choice([rng.randrange(-50, 50), rng.randrange(-(10**9), 10**9)]) for _ in range(n)] for g, n in enumerate((1, 2, 3, 4, 5, 90, 801))}
    groups[7] = [5] * 1000
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g int, v long")
    found = {r.g: r for r in selection.grouped_box(df, ["g"], "v").collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        q = np.quantile(values, [0.25, 0.5, 0.75])
        reach = 1.5 * (q[2] - q[0])
        inside = [v for v in values if q[0] - reach <= v <= q[2] + reach]
        r = found[g]
        assert (r["count"], r.outlier_count) == (len(values), len(values) - len(inside))
        assert np.allclose([r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker], [*q, min(inside), max(inside)])


def test_returning_buyers_stay_within_their_error(spark, sf001):
    key = ["customer_state", "first_quarter", "second_quarter"]
    exact = {r[:3]: r[3:] for r in duckdb_over(sf001).execute(summaries.EXACT_RETURNING_BUYERS_SQL).fetchall()}
    found = {tuple(r[k] for k in key): tuple(r)[3:] for r in jobs.returning_buyers_by_quarter(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * exact[k][2] for k in exact for a, b in zip(found[k], exact[k]))


def test_sketches_of_many_buyers(spark):
    months = [("2018-01-15", 0, 60_000), ("2018-02-15", 30_000, 90_000), ("2018-05-15", 80_000, 140_000)]
    fact = None
    for day, low, high in months:
        part = spark.range(low, high).selectExpr("cast(id as string) customer_unique_id", f"timestamp_ntz'{day}' order_purchase_timestamp")
        fact = part if fact is None else fact.union(part)
    homes = spark.range(140_000).selectExpr("cast(id as string) customer_unique_id", "'SP' customer_state")
    (row,) = summaries.returning_buyers_by_quarter(summaries.monthly_buyers(fact, homes)).collect()
    for found, exact in zip(tuple(row)[3:], (90_000, 10_000, 140_000)):
        assert abs(found - exact) <= 0.05 * 140_000
