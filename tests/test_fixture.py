"""Known answers on the eight-order fixture, one check per documented behaviour."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest

from marketlens import jobs

from .fixture import write_dataset


@pytest.fixture(scope="module")
def root(spark):
    return write_dataset(spark, tempfile.mkdtemp(prefix="fixture-") + "/data")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dim_customers_keeps_two_addresses_per_person(spark, root):
    dim = jobs.dim_customers(spark, root)
    assert dim.count() == 7
    assert dim.select("customer_unique_id").distinct().count() == 6


def test_dim_products_translates_and_zero_fills(spark, root):
    got = {r.product_id: r for r in jobs.dim_products(spark, root).collect()}
    assert got["p1"].product_category_name == "health_beauty"
    assert got["p2"].product_category_name == "auto"
    assert got["p3"].product_category_name == "sem_traducao"
    assert got["p4"].product_category_name is None
    assert (got["p2"].product_weight_g, got["p2"].product_width_cm) == (0, 0)


def test_sellers_and_first_geolocation_point(spark, root):
    assert jobs.dim_sellers(spark, root).count() == 2
    geo = {r[0]: (r[1], r[2]) for r in jobs.dim_geolocation(spark, root).collect()}
    assert geo == {1037: (-23.54, -46.63), 20010: (-22.90, -43.17)}


def test_fact_rollups(spark, root):
    fact = jobs.fact_order_items(spark, root)
    assert fact.count() == 8
    assert fact.where("order_id = 'o7'").count() == 0
    o1 = fact.where("order_id = 'o1'").collect()
    assert {(r.payment_value, r.payment_installments, r.payment_type, r.review_score) for r in o1} == {
        (D("165.00"), 3, "credit_card", 4)
    }
    (o3,) = fact.where("order_id = 'o3'").collect()
    assert (o3.payment_value, o3.payment_installments, o3.payment_type) == (D("33.00"), 2, "voucher")
    (o5,) = fact.where("order_id = 'o5'").collect()
    assert (o5.payment_value, o5.payment_installments, o5.payment_type, o5.review_score) == (D("0.00"), 0, None, 0)


def test_sales_kpis_count_canceled_orders(spark, root):
    (k,) = jobs.sales_kpis(spark, root).collect()
    assert (k.total_revenue, k.total_orders, round(k.average_order_value, 2)) == (D("639.50"), 7, 91.36)


def test_sales_by_state_counts_every_address(spark, root):
    got = rows(jobs.sales_by_state(spark, root), "customer_state", "total_revenue")
    assert got == [("MG", D("11.50")), ("RJ", D("351.00")), ("SP", D("562.00"))]


def test_top_rfm_report_lists_weakest_first(spark, root):
    got = [(r.customer_unique_id, r.recency, r.frequency, r.monetary,
            f"{r.recency_score}{r.frequency_score}{r.monetary_score}")
           for r in jobs.top_rfm_customers(spark, root).collect()]
    assert got == [
        ("u4", 91, 1, D("11.50"), "545"), ("u5", 46, 1, D("66.00"), "454"), ("u2", 10, 2, D("77.00"), "323"),
        ("u3", 0, 1, D("200.00"), "132"), ("u1", 1, 2, D("285.00"), "211"),
    ]


def test_customer_rfm_repeats_a_person_per_address(spark, root):
    rfm = jobs.customer_rfm(spark, root)
    assert rfm.count() == 6
    assert rfm.where("customer_unique_id = 'u1'").count() == 2
    assert jobs.customer_rfm_one_address(spark, root).count() == 5


def test_sales_map(spark, root):
    got = {(r.customer_state, r.zip_label): (r.total_revenue, r.customer_city, r.geolocation_lat)
           for r in jobs.sales_map(spark, root).collect()}
    assert got[("SP", "01037")] == (D("562.00"), "*", -23.54)
    assert got[("RJ", "20010")][0] == D("351.00")
    assert got[("MG", "30110")] == (D("11.50"), "belo horizonte", None)


def test_segment_detail_doubles_for_two_addresses(spark, root):
    from marketlens.plans import rfm

    assert jobs.rfm_segment_detail(spark, root).count() == 0
    (u1,) = rfm.rfm_segment_detail(jobs.customer_rfm(spark, root), ("211",)).collect()
    assert (u1.customer_unique_id, u1.frequency, u1.monetary, u1.recency_score) == ("u1", 4, D("570.00"), 4)


def test_delivery_delays_and_classes(spark, root):
    got = {r.order_id: (r.delay_days, r.delivery_timeliness, r.delivery_timeline)
           for r in jobs.delivery_delay_days(spark, root).collect()}
    assert [got[f"o{i}"][0] for i in range(1, 9)] == [-2, 0, 5, None, None, 0, None, -1]
    counts = {(r.rule, r.delivery_class): r.order_count for r in jobs.delivery_class_counts(spark, root).collect()}
    assert counts == {
        ("timeliness", "Delayed"): 1, ("timeliness", "On-Time or Early"): 7,
        ("timeline", "Delayed"): 2, ("timeline", "In Transit"): 3, ("timeline", "On-Time or Early"): 3,
    }


def test_review_score_by_delivery_sums_item_scores(spark, root):
    got = rows(jobs.review_score_by_delivery(spark, root), "delivery_timeline", "review_score_sum")
    assert got == [("Delayed", 4), ("On-Time or Early", 13)]


def test_category_revenue_excludes_freight_and_untranslated(spark, root):
    got = rows(jobs.top_category_revenue(spark, root), "product_category_name_english", "revenue")
    assert got == [("auto", D("120.00")), ("health_beauty", D("240.00"))]


def test_review_box_quartiles(spark, root):
    got = {r.delivery_timeliness: (r.q1, r.median, r.q3, r.review_count)
           for r in jobs.review_box_by_timeliness(spark, root).collect()}
    assert got["On-Time or Early"][:3] == (2.25, 3.5, 4.75)
    assert got["Delayed"][:3] == (1.0, 1.0, 1.0)


def test_orders_without_items(spark, root):
    got = rows(jobs.orders_without_items(spark, root), "order_id", "reason")
    assert got == [("o7", "no_items")]


def test_one_address_per_customer(spark, root):
    from marketlens.plans import star
    from marketlens.sources.raw import RawInputs

    raw = RawInputs.from_root(spark, root)
    dim = star.dim_customers(raw.table("customers", with_file_order=True), one_per_customer=True)
    got = {r.customer_unique_id: r.customer_state for r in dim.collect()}
    assert len(got) == 6 and got["u1"] == "SP"


def test_seller_delivery_performance(spark, root):
    got = {r.seller_id: (r.total_orders, r.late_orders_full_day, r.late_orders_any, r.in_transit_orders,
                         round(r.late_share, 6), r.mean_review)
           for r in jobs.seller_delivery_performance(spark, root).collect()}
    assert got == {"s1": (4, 0, 0, 2, 0.0, 3.25), "s2": (3, 1, 2, 0, round(2 / 3, 6), 3.0)}


def test_category_review_scores(spark, root):
    got = {r.product_category_name: (r.order_count, r.reviewed_orders, r.mean_review)
           for r in jobs.category_review_scores(spark, root).collect()}
    assert got == {"health_beauty": (3, 2, 3.75), "auto": (3, 2, 4.75), "sem_traducao": (1, 1, 1.0), None: (1, 1, 2.0)}


def test_measures_by_delivery_class(spark, root):
    from marketlens.plans import dashboard, star
    from marketlens.sources.raw import RawInputs

    raw = RawInputs.from_root(spark, root)
    orders = dashboard.order_relation(star.dim_orders(raw.table("orders", with_file_order=True)))
    out = dashboard.measures_by(star.fact_from_inputs(raw), ["delivery_timeline"], [(orders, "order_id")])
    got = {r.delivery_timeline: (r.total_revenue, r.total_orders) for r in out.collect()}
    assert got == {"On-Time or Early": (D("275.00"), 3), "Delayed": (D("153.00"), 2), "In Transit": (D("211.50"), 2)}


def test_measures_by_zip_through_the_customer_relation(spark, root):
    from marketlens.plans import dashboard, star
    from marketlens.sources.raw import RawInputs

    raw = RawInputs.from_root(spark, root)
    customers = dashboard.customer_relation(
        star.dim_customers(raw.customers), star.dim_geolocation(raw.table("geolocation", with_file_order=True))
    )
    out = dashboard.measures_by(star.fact_from_inputs(raw), ["zip_label", "geolocation_lat"], [(customers, "customer_unique_id")])
    got = {(r.zip_label, r.geolocation_lat): (r.total_revenue, r.total_orders) for r in out.collect()}
    assert got == {("01037", -23.54): (D("562.00"), 5), ("20010", -22.9): (D("351.00"), 3), ("30110", None): (D("11.50"), 1)}
