"""CSV inputs, rejects and the manifest load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.csv import read_csv
from marketlens.sources.raw import load_dataset, dataset_manifest
from marketlens.sources.rejects import latest_load_error, timestamp_rejects


def test_read_csv_with_bom_quotes_newlines_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "reviews.csv")
    # Made-up review rows for the test, written the way the raw files arrive.
    text = (
        "﻿review_score,order_id,review_id,review_comment_message\n"
        '5,o1,r1,"line one\nline ""two"" | pipe  spaced"\n'
        "NA,o2,r2,N/A\n"
        "3,o3,r3,\n"
        '4,o4,r4,"null"\n'
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_csv(spark, path, RAW_SCHEMAS["reviews"])
    assert df.columns == [f.name for f in RAW_SCHEMAS["reviews"].fields]
    got = {r.review_id: r for r in df.collect()}
    assert len(got) == 4
    assert got["r1"].review_comment_message == 'line one\nline "two" | pipe  spaced'
    assert got["r1"].review_score == 5 and got["r1"].order_id == "o1"
    assert got["r2"].review_score is None and got["r2"].review_comment_message is None
    assert got["r3"].review_comment_message is None and got["r4"].review_comment_message is None
    assert got["r1"].review_creation_date is None


def test_rejects_list_invalid_non_blank_text(spark):
    df = spark.createDataFrame(
        [("o1", "2018-01-01 00:00:00", "bad"), ("o2", "", "2018-02-30 10:00:00"), ("o2", "", "2018-02-30 10:00:00"),
         ("o3", None, "  ")],
        "order_id string, a string, b string",
    )
    start = dt.datetime(2027, 1, 1, 12, 0, 0)
    rej = timestamp_rejects({"raw_orders": (df, "order_id", ("a", "b"))}, start)
    got = sorted((r.record_id, r.colname, r.raw_field_value) for r in rej.collect())
    assert got == [("o1", "b", "bad"), ("o2", "b", "2018-02-30 10:00:00"), ("o2", "b", "2018-02-30 10:00:00")]
    (latest,) = latest_load_error(rej).collect()
    assert (latest.record_id, latest.starttime) == ("o1", start)


def test_manifest_counts_repeated_rows(spark, sf001):
    got = dict(load_dataset(spark, dataset_manifest(sf001)).collect())
    assert got["orders"] == spark.read.parquet(sf001 + "/raw_orders.parquet").count()
    assert len(got) == 9


def test_delimited_load_lists_bad_fields_and_bad_lines(spark):
    from marketlens.schemas import STORED_SCHEMAS
    from marketlens.sources.delimited import load_delimited_checked

    folder = tempfile.mkdtemp(prefix="pipe-")
    # Made-up staging lines: one good row, one with text in an integer column, one with an extra field.
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("s1|1037|sao paulo|SP\ns2|x|rio|RJ\ns3|20010|rio|RJ|extra\n")
    clean, rejects = load_delimited_checked(
        spark, folder, STORED_SCHEMAS["dim_sellers"], "dim_sellers", dt.datetime(2027, 1, 1)
    )
    assert sorted((r.seller_id, r.seller_zip_code_prefix) for r in clean.collect()) == [("s1", 1037), ("s2", None)]
    got = sorted((r.colname or "", r.raw_field_value or "", r.err_reason) for r in rejects.collect())
    assert got == [("", "", "Wrong number of fields"), ("seller_zip_code_prefix", "x", "Invalid value for declared type")]


def test_mean_coordinates_counts_each_zip_once(spark):
    from marketlens.operators.aggregates import mean_coordinates

    rows = spark.createDataFrame([("SP", 1037), ("SP", 1037), ("SP", 2000), ("RJ", 3000)], "state string, zip int")
    pts = spark.createDataFrame(
        [(1037, -23.0, -46.0), (1037, -24.0, -47.0), (2000, -20.0, -40.0)],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double",
    )
    found = mean_coordinates(rows, ["state"], "zip", pts, "geolocation_zip_code_prefix").collect()
    got = {r.state: (round(r.geolocation_lat, 6), round(r.geolocation_lng, 6)) for r in found if r.zip_count}
    assert got == {"SP": (-22.333333, -44.333333)}
    assert [tuple(r) for r in found if not r.zip_count] == [("RJ", 0, None, None)]


def test_file_order_spans_files(spark):
    import glob

    import pyarrow.parquet as pq

    from marketlens.operators.cleaning import keep_first
    from marketlens.sources.raw import FILE_ORDER, read_parquet

    folder = tempfile.mkdtemp(prefix="multi-") + "/t"
    spark.range(0, 300, 1, 5).select((F.col("id") % 7).alias("k"), F.col("id")).write.parquet(folder)
    expect = []
    for f in sorted(glob.glob(folder + "/*.parquet")):
        expect += pq.read_table(f).to_pylist()
    first = {}
    for r in expect:
        first.setdefault(r["k"], r["id"])
    df = read_parquet(spark, folder, with_file_order=True)
    assert [r.id for r in df.orderBy(FILE_ORDER).collect()] == [r["id"] for r in expect]
    assert dict(keep_first(df, ["k"], FILE_ORDER, ["k", "id"]).collect()) == first


def test_load_rejects_job_quarantines_and_loads_clean_rows(spark):
    import copy

    from marketlens import jobs

    from .fixture import ROWS, write_dataset

    rows = copy.deepcopy(ROWS)
    # Made-up bad timestamp texts for the test: an impossible date and a day-first layout.
    rows["orders"][0]["order_approved_at"] = "2018-02-30 10:00:00"
    rows["reviews"][2]["review_answer_timestamp"] = "01/03/2018 10:00"
    root = write_dataset(spark, tempfile.mkdtemp(prefix="rejects-") + "/data", rows)
    rejects = jobs.load_rejects(spark, root).collect()
    assert sorted((r.table_name, r.record_id, r.colname, r.raw_field_value) for r in rejects) == [
        ("raw_orders", "o1", "order_approved_at", "2018-02-30 10:00:00"),
        ("raw_reviews", "r3", "review_answer_timestamp", "01/03/2018 10:00"),
    ]
    assert len({r.starttime for r in rejects}) == 1
    clean = jobs.store_for(spark, root).read("clean/raw_orders")
    (o1,) = clean.where("order_id = 'o1'").collect()
    assert o1.order_approved_at is None and str(o1.order_purchase_timestamp) == "2018-01-01 10:00:00"
