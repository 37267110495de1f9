"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import star
from marketlens.sources.raw import RawInputs


def test_buyers_and_orders_within_five_percent(spark, sf001):
    approx = {r.customer_state: r for r in jobs.approx_buyers_by_state(spark, sf001).collect()}
    raw = RawInputs.from_root(spark, sf001)
    joined = star.fact_from_inputs(raw).join(star.dim_customers(raw.customers), "customer_unique_id")
    exact = joined.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("b"), F.count_distinct("order_id").alias("o")
    ).collect()
    assert len(exact) == len(approx)
    for e in exact:
        a = approx[e.customer_state]
        assert abs(a.buyers - e.b) <= 0.05 * e.b
        assert abs(a.orders - e.o) <= 0.05 * e.o
