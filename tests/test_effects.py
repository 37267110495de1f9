"""The effect of lateness on reviews against a plain least-squares fit over all orders."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens import jobs
from marketlens.plans import effects

OBSERVED = "late double, delay_days double, review_mean double, customer_state string, category string"


def plain_fit(rows, predictor):
    """Fits every order with one column for each constant."""
    x, y = np.array([r[predictor] for r in rows], dtype=float), np.array([r["review_mean"] for r in rows], dtype=float)
    constants = [[r[d] == m for r in rows] for d in ("customer_state", "category") for m in {r[d] for r in rows}]
    design = np.column_stack([x, *np.array(constants, dtype=float)])
    solved, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    left = y - design @ solved
    spread = np.linalg.pinv(design.T @ design)[0, 0]
    return [np.corrcoef(x, y)[0, 1], np.polyfit(x, y, 1)[0], solved[0], np.sqrt(left @ left / (len(rows) - rank) * spread)]


def check(found, rows):
    assert [r.predictor for r in found] == list(effects.PREDICTORS)
    for r in found:
        assert r.order_count == len(rows)
        assert np.allclose(tuple(r)[2:], plain_fit(rows, r.predictor), rtol=1e-6, atol=1e-9)


def test_matches_a_plain_solver(spark):
    rng, rows = random.Random(4), []
    for _ in range(400):
        state, category, delay = rng.choice(["SP", "RJ", "", None]), rng.choice(["toys", "auto", None]), rng.randrange(-20, 9)
        score = 4 - 0.1 * delay - (state == "RJ") + rng.choice([0, 0.5, 1])
        rows.append((float(delay >= 0), float(delay), score, state, category))
    df = spark.createDataFrame(rows, OBSERVED)
    check(effects.delivery_review_effect(df).collect(), df.collect())


def test_given_orders(spark, sf001, monkeypatch):
    seen = []
    fit = effects.delivery_review_effect
    monkeypatch.setattr(effects, "delivery_review_effect", lambda df: seen.append(df) or fit(df))
    found = jobs.delivery_review_effect(spark, sf001).collect()
    check(found, seen[0].collect())


@pytest.mark.parametrize(
    "rows, late",
    [
        ([], (0, None, None, None, None)),
        ([(1.0, 2.0, 3.0, "SP", "toys")], (1, None, None, None, None)),
        # Every late order is from one state, so its constant can't be told from lateness.
        ([(1.0, 2.0, 1.0, "SP", "toys"), (0.0, -1.0, 5.0, "RJ", "toys")] * 2, (4, -1.0, -4.0, None, None)),
        ([(1.0, 2.0, 4.0, "SP", "toys"), (0.0, -1.0, 4.0, "SP", "toys")] * 2, (4, None, 0.0, 0.0, 0.0)),
    ],
)
def test_values_that_are_not_determined(spark, rows, late):
    found = effects.delivery_review_effect(spark.createDataFrame(rows, OBSERVED)).first()
    assert tuple(found)[1:] == pytest.approx(late)
