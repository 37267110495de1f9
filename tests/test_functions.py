"""Column functions and cleaning operators on small, odd inputs."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from marketlens.functions import (
    count_label, delay_days, delivery_timeline, delivery_timeliness, money_label, normalize_name,
    parse_timestamp, truncate_utf8, zip_label,
)
from marketlens.functions.text import normalize_header
from marketlens.operators.aggregates import group_mode
from marketlens.operators.cleaning import keep_first, normalize_columns
from marketlens.plans import reports


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_timestamp_accepts_only_the_three_layouts(spark):
    # Made-up timestamp texts, several deliberately malformed.
    texts = ["2018-01-02 03:04:05", "2018-01-02T03:04:05", "2018-01-02", "2018-02-30 10:00:00",
             "0000-00-00 00:00:00", "01/02/2018 10:00", "2018/01/02 03:04:05", "not available", "",
             " 2018-01-02", "2018-01-02 24:00:00", "2018-1-2", None, "2016-02-29 23:59:59"]
    got = [r[0] for r in one_col(spark, texts).select(parse_timestamp("s").cast("string")).collect()]
    assert got == ["2018-01-02 03:04:05", "2018-01-02 03:04:05", "2018-01-02 00:00:00", None, None, None,
                   None, None, None, None, None, None, None, "2016-02-29 23:59:59"]


def test_strict_parse_raises_on_bad_text(spark):
    with pytest.raises(Exception):
        one_col(spark, ["bad"]).select(parse_timestamp("s", strict=True)).collect()
    (row,) = one_col(spark, [""]).select(parse_timestamp("s", strict=True).alias("t")).collect()
    assert row.t is None


def test_truncate_utf8_never_splits_a_character(spark):
    values = ["são", "SP ", "ok", None, "aé😀b", "x" * 300]
    df = one_col(spark, values)
    got = [r[0] for r in df.select(truncate_utf8("s", 2)).collect()]
    assert got == ["s", "SP", "ok", None, "a", "xx"]
    got6 = [r[0] for r in df.select(truncate_utf8("s", 7)).collect()]
    assert got6[4] == "aé😀"
    assert len(df.select(truncate_utf8("s", 256)).collect()[5][0]) == 256


def test_normalize_names():
    assert normalize_header(" Order  ID ") == "order__id"


def test_normalize_name_column_and_frame(spark):
    (row,) = one_col(spark, [" Order  ID "]).select(normalize_name("s")).collect()
    assert row[0] == "order__id"
    df = spark.createDataFrame([(1,)], "`Customer City ` int")
    assert normalize_columns(df).columns == ["customer_city"]


def test_zip_label_restores_zeros(spark):
    got = [r[0] for r in one_col(spark, [1037, 20010, 123456, None], "z int").select(zip_label("z")).collect()]
    assert got == ["01037", "20010", "123456", None]


def test_money_and_count_labels(spark):
    df = spark.createDataFrame(
        [(D("15843210.50"), 98666, 160.575), (D("-1204000.00"), 0, -1.2), (None, None, None)],
        "r decimal(38,2), n bigint, a double",
    )
    got = df.select(money_label("r", 1_000_000, "M"), count_label("n"), money_label("a")).collect()
    assert [tuple(r) for r in got] == [("$15.84M", "98,666", "$160.58"), ("($1.20M)", "0", "($1.20)"), (None, None, None)]


def test_delay_days_floors(spark):
    df = spark.createDataFrame(
        [("2018-03-10 12:00:00", "2018-03-10 00:00:00"), ("2018-03-09 12:00:00", "2018-03-10 00:00:00"),
         ("2018-03-12 00:00:00", "2018-03-10 00:00:00"), (None, "2018-03-10 00:00:00")],
        "d string, e string",
    ).select(parse_timestamp("d").alias("d"), parse_timestamp("e").alias("e"))
    got = df.select(delay_days("d", "e").alias("x"), delivery_timeliness(delay_days("d", "e")).alias("t"),
                    delivery_timeline("d", "e").alias("l")).collect()
    assert [tuple(r) for r in got] == [
        (0, "On-Time or Early", "Delayed"), (-1, "On-Time or Early", "On-Time or Early"),
        (2, "Delayed", "Delayed"), (None, "On-Time or Early", "In Transit"),
    ]


def test_mode_ties_to_smallest_and_null_when_all_null(spark):
    df = spark.createDataFrame([("a", "y"), ("a", "x"), ("a", "x"), ("a", "y"), ("b", None)], "k string, v string")
    got = dict(df.groupBy("k").agg(group_mode("v")).collect())
    assert got == {"a": "x", "b": None}


def test_revenue_forms_differ_on_null_freight(spark):
    from marketlens.plans.dashboard import seller_sales

    fact = spark.createDataFrame(
        [("o1", "s", D("10.00"), None), ("o1", "s", D("5.00"), D("1.00"))],
        "order_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)",
    )
    (kpi,) = reports.sales_kpis(fact).collect()
    (dash,) = seller_sales(fact).collect()
    assert kpi.total_revenue == D("6.00") and dash.total_revenue == D("16.00")


def test_kpis_of_an_empty_fact(spark):
    fact = spark.createDataFrame([], "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    (k,) = reports.sales_kpis(fact).collect()
    assert (k.total_revenue, k.total_orders, k.average_order_value) == (None, 0, None)


def test_keep_first_follows_the_given_order(spark):
    df = spark.createDataFrame(
        [("z", 3, "late"), ("z", 1, "first"), ("y", 2, "only"), (None, 0, "no key")], "k string, o int, v string"
    ).repartition(3)
    got = dict(keep_first(df, ["k"], "o", ["k", "v"]).collect())
    assert got == {"z": "first", "y": "only"}


def test_single_value_label(spark):
    from marketlens.operators.aggregates import single_value

    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", None), ("d", None), ("d", "z")], "g string, v string"
    )
    got = dict(df.groupBy("g").agg(single_value("v")).collect())
    assert got == {"a": "x", "b": "*", "c": None, "d": "z"}


def test_describe_numeric_exact_and_sketched(spark):
    from marketlens.operators.profile import describe_numeric

    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(None,)], "x double")
    (exact,) = describe_numeric(df, ["x"]).collect()
    assert (exact["count"], exact.min, exact.p25, exact.p50, exact.p75, exact.max) == (100, 1.0, 25.75, 50.5, 75.25, 100.0)
    (approx,) = describe_numeric(df, ["x"], exact=False).collect()
    assert (approx.p25, approx.p50, approx.p75) == (25.0, 50.0, 75.0)
