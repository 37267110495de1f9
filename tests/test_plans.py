"""Plan shape: no Python in the hot path, no single-partition window, no cartesian product."""

from __future__ import annotations

import re

import pytest

from marketlens import jobs

LAZY_JOBS = [
    "dim_customers", "dim_products", "dim_sellers", "dim_geolocation", "dim_orders", "fact_order_items",
    "summarize_payments", "summarize_reviews", "orders_without_items", "sales_kpis", "sales_by_state",
    "rfm_metrics", "rfm_scores", "top_rfm_customers", "customer_rfm", "customer_rfm_one_address",
    "rfm_segment_detail", "order_status_distribution", "review_score_distribution", "top_product_categories",
    "top_customer_states", "top_category_revenue", "category_review_scores", "profile_schema", "null_counts", "describe_columns",
    "distinct_counts", "delivery_delay_days", "delivery_class_counts", "review_box_by_timeliness",
    "review_score_by_delivery", "review_mean_by_delivery", "approx_delay_quantiles", "seller_delivery_performance", "measures_by_dimensions",
    "dashboard_revenue_by_state", "seller_sales", "sales_map", "kpi_labels", "approx_buyers_by_state",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [" in line and "Window [" in line, line
            spec = line.split("], [", 1)[1]
            assert not spec.startswith("]"), f"{name} has an unpartitioned window: {line}"


def test_scans_prune_columns(spark, sf001):
    plan = plan_of(jobs.sales_kpis(spark, sf001))
    assert "ReadSchema: struct<order_id:string,order_item_id" not in plan
    assert "payment" not in plan and "review" not in plan


@pytest.fixture()
def static_plans(spark):
    """Plans as planned before run time: no adaptive re-planning and no size-based broadcasts."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def shuffle_keys(plan: str) -> list[str]:
    """The columns of each hash-partitioning exchange, as 'a,b', without expression ids."""
    keys = []
    for cols in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan):
        keys.append(",".join(re.sub(r"#\d+L?", "", c).strip() for c in cols.split(",")))
    return keys


def test_fact_rollups_reuse_the_order_partitioning(spark, sf001, static_plans):
    names = sorted(shuffle_keys(plan_of(jobs.fact_order_items(spark, sf001))))
    # Customer join (both sides), item join (both sides), payments (two levels), reviews; the two
    # rollup joins add no exchange of their own.
    assert names == ["customer_id", "customer_id", "order_id", "order_id", "order_id", "order_id", "order_id,payment_type"]


@pytest.mark.parametrize("name", ["seller_sales", "sales_by_state", "top_category_revenue", "dim_geolocation"])
def test_hot_keys_are_combined_before_the_shuffle(spark, sf001, static_plans, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "partial_" in plan, f"{name} shuffles rows without a map-side combine"
