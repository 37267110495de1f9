"""Properties that hold whatever the data: totals agree and partitioning does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs


def test_rfm_monetary_adds_up_to_total_revenue(spark, sf001):
    total = jobs.sales_kpis(spark, sf001).first().total_revenue
    monetary = jobs.rfm_metrics(spark, sf001).agg(F.sum("monetary")).first()[0]
    assert monetary == total


def test_every_buyer_gets_each_score_once(spark, sf001):
    scores = jobs.rfm_scores(spark, sf001)
    n = scores.count()
    assert scores.select("customer_unique_id").distinct().count() == n
    for col in ("recency_score", "frequency_score", "monetary_score"):
        sizes = sorted(r[1] for r in scores.groupBy(col).count().collect())
        assert sum(sizes) == n and sizes[-1] - sizes[0] <= 1


@pytest.mark.parametrize("name", ["sales_by_state", "dim_orders", "sales_map", "rfm_scores", "describe_columns"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from marketlens.__main__ import job_names, main

    assert "sales_kpis" in job_names() and "store_for" not in job_names()
    out = str(tmp_path / "kpis")
    main(["sales_kpis", sf001, out])
    assert spark.read.parquet(out).count() == 1
