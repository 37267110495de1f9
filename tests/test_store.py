"""Stored tables are replaced whole; failed writes keep the old content; reruns resume."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import star, warehouse
from marketlens.schemas import STAR_TABLES
from marketlens.sources.raw import MissingInputError, RawInputs, load_dataset, dataset_manifest
from marketlens.sources.store import TableStore

from .fixture import write_dataset


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


@pytest.fixture(scope="module")
def fixture_root(spark):
    return write_dataset(spark, tempfile.mkdtemp(prefix="fixture-") + "/data")


def failing_frame(spark):
    return spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))


def test_replace_and_keep_on_failure(spark, store):
    v1 = store.write("t", spark.range(5))
    assert (v1.row_count, store.read("t").count()) == (5, 5)
    with pytest.raises(Exception):
        store.write("t", failing_frame(spark))
    assert store.current("t").version == v1.version
    assert store.read("t").count() == 5
    versions = [d for d in os.listdir(store.table_path("t")) if d.startswith("v-")]
    assert versions == [v1.version]
    v2 = store.write("t", spark.range(2))
    assert store.current("t").version == v2.version > v1.version
    assert store.read("t").count() == 2


def test_uncommitted_version_is_invisible(spark, store):
    store.write("t", spark.range(4))
    os.makedirs(os.path.join(store.table_path("t"), "v-999999999999999-deadbeef"))
    assert store.read("t").count() == 4


def test_missing_input_fails_before_writing(spark, store, fixture_root):
    manifest = dataset_manifest(fixture_root)
    manifest["payments"] = fixture_root + "/absent.parquet"
    with pytest.raises(MissingInputError):
        load_dataset(spark, manifest)
    with pytest.raises(MissingInputError):
        warehouse.run_star_schema(RawInputs(spark, manifest), store)
    assert not os.path.exists(store.root) or os.listdir(store.root) == []


def test_whole_load_twice_and_restart(spark, store, fixture_root):
    raw = RawInputs.from_root(spark, fixture_root)
    first = {o.table: o for o in warehouse.run_star_schema(raw, store)}
    assert [t for t in first] == [*STAR_TABLES, "customer_rfm"]
    assert all(o.action == "replaced" for o in first.values())
    snapshot = {t: sorted(store.read(t).collect()) for t in first}
    resumed = {o.table: o for o in warehouse.run_star_schema(raw, store, resume=True)}
    assert all(o.action == "kept" for o in resumed.values())
    again = {o.table: o for o in warehouse.run_star_schema(raw, store)}
    assert all(o.action == "replaced" for o in again.values())
    assert {t: sorted(store.read(t).collect()) for t in again} == snapshot
    assert {t: o.row_count for t, o in again.items()} == {t: o.row_count for t, o in first.items()}


def test_restart_after_a_stop_redoes_only_missing_tables(spark, store, fixture_root):
    raw = RawInputs.from_root(spark, fixture_root)
    warehouse.run_star_schema(raw, store)
    clean = {t: sorted(store.read(t).collect()) for t in [*STAR_TABLES, "customer_rfm"]}
    # A stop in the middle of the fact's next write leaves a folder without a commit marker.
    os.makedirs(os.path.join(store.table_path("fact_order_items"), "v-999999999999999-00000000"))
    outcomes = {o.table: o.action for o in warehouse.run_star_schema(raw, store, resume=True)}
    assert set(outcomes.values()) == {"kept"}
    assert {t: sorted(store.read(t).collect()) for t in clean} == clean


def test_load_stops_at_first_failure_and_keeps_old_content(spark, store, fixture_root):
    raw = RawInputs.from_root(spark, fixture_root)
    tables = star.build_star_schema(raw)
    ok = warehouse.load_warehouse(store, tables)
    assert [o.action for o in ok] == ["replaced"] * 6
    before = store.read("dim_geolocation").count()
    broken = dict(tables)
    broken["dim_geolocation"] = tables["dim_geolocation"].withColumn(
        "geolocation_lat", F.raise_error(F.lit("bad row")).cast("double")
    )
    outcomes = warehouse.load_warehouse(store, broken)
    assert [o.action for o in outcomes] == ["replaced", "replaced", "replaced", "failed", "skipped", "skipped"]
    report = warehouse.warehouse_report(spark, outcomes).collect()
    assert [(r.position, r.status, r.row_count) for r in report][3:] == [(4, "failed", None), (5, "skipped", None), (6, "skipped", None)]
    assert store.read("dim_geolocation").count() == before


def test_reports_isolate_failures(spark, store):
    result = warehouse.run_reports(store, {
        "good": lambda: spark.range(3),
        "bad": lambda: failing_frame(spark),
        "after": lambda: spark.range(1),
    }).collect()
    assert [(r.report_name, r.status, r.row_count) for r in result] == [
        ("good", "ok", 3), ("bad", "failed", None), ("after", "ok", 1)
    ]


def test_staging_round_trip_keeps_awkward_text(spark, store):
    from marketlens.schemas import STORED_SCHEMAS

    # Made-up customer rows with delimiters, quotes, line breaks and edge spaces in the text.
    rows = [("u|1", 1037, ' "quoted" city ', "SP"), ("u2", None, "", None), ("u3", 5, "são\npaulo", "RJ"),
            ("u4", 7, "NULL-ish", " x")]
    df = spark.createDataFrame(rows, STORED_SCHEMAS["dim_customers"])
    out = warehouse.staging_round_trip(spark, {"dim_customers": df}, store.root + "/staging").collect()
    assert [(r.table_name, r.row_count, r.changed_rows) for r in out] == [("dim_customers", 4, 0)]


def test_empty_typed_tables(spark, store):
    from marketlens.schemas import STORED_SCHEMAS

    outcomes = warehouse.create_empty_tables(store)
    assert all(o.row_count == 0 for o in outcomes)
    fact = store.read("fact_order_items")
    assert fact.count() == 0 and fact.schema == STORED_SCHEMAS["fact_order_items"]


def test_bucketed_tables_join_without_a_shuffle(spark):
    left = spark.range(200).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 7).alias("a"))
    right = spark.range(200).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 5).alias("b"))
    warehouse.write_bucketed_table(left, "bucketed_left", "order_id", ["a"], 4)
    warehouse.write_bucketed_table(right, "bucketed_right", "order_id", ["b"], 4)
    try:
        joined = spark.table("bucketed_left").join(spark.table("bucketed_right"), "order_id")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 200
        assert "Exchange" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS bucketed_left")
        spark.sql("DROP TABLE IF EXISTS bucketed_right")


def test_stored_tables_as_sql_views(spark, store, fixture_root):
    raw = RawInputs.from_root(spark, fixture_root)
    warehouse.run_star_schema(raw, store)
    views = store.register_views()
    assert {"fact_order_items", "dim_customers", "customer_rfm"} <= set(views)
    (row,) = spark.sql(
        "SELECT c.customer_state, SUM(f.price + f.freight_value) AS revenue FROM fact_order_items f "
        "JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id "
        "WHERE c.customer_state = 'MG' GROUP BY c.customer_state"
    ).collect()
    assert str(row.revenue) == "11.50"
