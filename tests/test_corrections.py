"""Worked examples of edge cases: time zones, line breaks, rounding, failed loads, filters, months."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.measures import delay_days, money_label
from marketlens.functions.timestamps import parse_timestamp
from marketlens.plans import dashboard, reports, star, warehouse
from marketlens.sources.store import TableStore


def test_delay_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # a day of 23 hours on 2018-11-04
    try:
        times = [("2018-11-05 00:00:00", 1), ("2018-11-04 12:00:00", 0), ("2018-11-03 12:00:00", -1), ("2018-11-03 00:00:00", -1)]
        rows = spark.createDataFrame(times, "delivered string, days int")
        estimated = F.lit("2018-11-04").cast("timestamp_ntz")
        found = rows.select("days", delay_days(F.col("delivered").cast("timestamp_ntz"), estimated)).collect()
        assert all(a == b for a, b in found)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_final_line_break_is_no_timestamp(spark):
    row = spark.range(1).select(parse_timestamp(F.lit("2018-01-02\n")), parse_timestamp(F.lit("2018-01-02"))).first()
    assert row[0] is None and row[1] is not None


def test_labels_round_once(spark):
    amount = F.lit("15844999.99").cast("decimal(38,2)")
    row = spark.range(1).select(money_label(amount, 1_000_000, "M"), money_label(-amount)).first()
    assert list(row) == ["$15.84M", "($15,844,999.99)"]


def test_payment_type_of_column(spark):
    rows = spark.createDataFrame([("a", "x", 1, Decimal("2.50"))], "order_id string, payment_type string, payment_installments smallint, payment_value decimal(10,2)")
    assert star.summarize_payments(rows).schema["payment_value"].dataType.simpleString() == "decimal(20,2)"


def test_a_failed_load_keeps_tables_and_reports_their_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    good = spark.range(3).toDF("a")
    bad = good.select(F.raise_error(F.lit("broken on purpose")).alias("a"))
    warehouse.load_warehouse(store, {"x": good, "y": good}, ["x", "y"])
    outcomes = warehouse.load_warehouse(store, {"x": bad, "y": good}, ["x", "y"])
    assert [(o.action, o.row_count) for o in outcomes] == [("failed", 3), ("skipped", 3)]
    assert store.read("x").count() == 3
    assert "x failed (holds 3 rows)" in str(warehouse.LoadFailedError(outcomes))


def test_stream_follows_replaced_items(spark, sf001, tmp_path):
    root = str(tmp_path / "data")
    for name in ("raw_orders", "raw_customers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    items = spark.read.parquet(f"{sf001}/raw_order_items.parquet")
    for part in (items.where("order_item_id = 1"), items, items.where("order_item_id > 1")):
        part.write.mode("overwrite").parquet(f"{root}/raw_order_items.parquet")
        spark.catalog.refreshByPath(root)
        orders, customers = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("raw_orders", "raw_customers"))
        sold = part.join(orders, "order_id").join(customers, "customer_id").agg(F.sum(F.expr("price + freight_value")))
        for _ in range(2):  # a rerun counts nothing twice
            assert jobs.streaming_sales_kpis(spark, root).first().total_revenue == sold.first()[0]


FACT = "customer_unique_id string, order_id string, price decimal(10,2), freight_value decimal(10,2)"


def test_measures_keep_unrelated_rows_and_filters_never_multiply(spark):
    fact = spark.createDataFrame(
        [("p1", "o1", Decimal(10), Decimal(1)), ("p1", "o2", Decimal(20), Decimal(2)), ("p2", "o3", Decimal(5), Decimal(0))], FACT
    )
    people = spark.createDataFrame([("p1", "SP"), ("p1", "SP"), ("p1", "RJ")], "customer_unique_id string, customer_state string")
    found = dashboard.measures_by(fact, ["customer_state"], [(people, "customer_unique_id")]).collect()
    assert {r.customer_state: r.total_revenue for r in found} == {"SP": 33, "RJ": 33, None: 5}
    orders = spark.createDataFrame([("o1", "Delayed"), ("o2", "In Transit")], "order_id string, delivery_timeline string")
    relations = [(people, "customer_unique_id"), (orders, "order_id")]
    members = {"delivery_timeline": ["Delayed", "Delayed"], "customer_state": ["SP"]}
    (row,) = dashboard.measures_by(fact, ["customer_state"], relations, ["total_orders"], members).collect()
    assert row.asDict() == {"customer_state": "SP", "total_orders": 1}


def test_monthly_trend_fills_gaps(spark):
    rows = [("o1", "2018-01-05", 10), ("o1", "2018-01-05", None), ("o2", "2018-03-31", 30), ("o3", "2018-03-01", 10), ("o4", None, 7)]
    fact = spark.createDataFrame(rows, "order_id string, t string, price int").select(
        "order_id", F.col("t").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.col("price").cast("decimal(10,2)").alias("price"), F.lit(0).cast("decimal(10,2)").alias("freight_value"),
    )
    found = {r.purchase_month: tuple(r)[1:] for r in reports.monthly_sales_trend(fact).collect()}
    assert found == {
        date(2018, 1, 1): (10, 1, 10.0, None, None, None, None),
        date(2018, 2, 1): (0, 0, None, -10, -1, None, -1.0),
        date(2018, 3, 1): (40, 2, 20.0, 40, 2, None, None),
        None: (7, 1, 7.0, None, None, None, None),
    }
