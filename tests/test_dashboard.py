"""Dashboard slicing counts each fact row once per group."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from marketlens.plans import dashboard


@pytest.fixture()
def star(spark):
    # Made-up rows: buyer b1 has two addresses in SP and one in RJ; b2 one in RJ.
    fact = spark.createDataFrame(
        [("o1", "b1", "s1", D("10.00"), D("1.00")), ("o1", "b1", "s2", D("5.00"), None),
         ("o2", "b2", "s1", D("20.00"), D("2.00"))],
        "order_id string, customer_unique_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)",
    )
    customers = spark.createDataFrame(
        [("b1", 1037, "sao paulo", "SP"), ("b1", 1038, "osasco", "SP"), ("b1", 20010, "rio", "RJ"),
         ("b2", 20010, "rio", "RJ")],
        "customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string",
    )
    orders = spark.createDataFrame([("o1", "delivered"), ("o2", "canceled")], "order_id string, order_status string")
    return fact, customers, orders


def test_each_fact_row_counts_once_per_state(spark, star):
    fact, customers, _ = star
    got = {r.customer_state: (r.total_revenue, r.total_orders)
           for r in dashboard.dashboard_revenue_by_state(fact, customers).collect()}
    assert got == {"SP": (D("16.00"), 1), "RJ": (D("38.00"), 2)}


def test_dimensions_from_fact_and_several_tables(spark, star):
    fact, customers, orders = star
    out = dashboard.measures_by(
        fact, ["customer_state", "order_status", "seller_id"],
        [(customers, "customer_unique_id"), (orders, "order_id")],
    )
    got = {(r.customer_state, r.order_status, r.seller_id): r.total_revenue for r in out.collect()}
    assert got == {
        ("SP", "delivered", "s1"): D("11.00"), ("SP", "delivered", "s2"): D("5.00"),
        ("RJ", "delivered", "s1"): D("11.00"), ("RJ", "delivered", "s2"): D("5.00"),
        ("RJ", "canceled", "s1"): D("22.00"),
    }


def test_unknown_dimension_is_an_error(spark, star):
    fact, customers, _ = star
    with pytest.raises(ValueError):
        dashboard.measures_by(fact, ["no_such_column"], [(customers, "customer_unique_id")])


def test_sales_map_city_label(spark, star):
    fact, customers, _ = star
    geo = spark.createDataFrame([(1037, -23.5, -46.6)], "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    got = {(r.customer_state, r.zip_label): (r.customer_city, r.total_revenue, r.geolocation_lat)
           for r in dashboard.sales_map(fact, customers, geo).collect()}
    assert got == {
        ("SP", "01037"): ("sao paulo", D("16.00"), -23.5), ("SP", "01038"): ("osasco", D("16.00"), None),
        ("RJ", "20010"): ("rio", D("38.00"), None),
    }
