"""Streaming KPIs end equal to the batch KPIs, across batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from marketlens.plans import reports, star
from marketlens.sources.raw import RawInputs
from marketlens.streaming import kpis


@pytest.fixture(scope="module")
def split_items(spark, sf001):
    """The item table split into six files, rows in another order than stored."""
    folder = tempfile.mkdtemp(prefix="items-")
    items = spark.read.parquet(sf001 + "/raw_order_items.parquet")
    parts = items.randomSplit([1.0] * 6, seed=7)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    files = []
    for i in range(6):
        sub = os.path.join(folder, f"part{i}")
        (name,) = [f for f in os.listdir(sub) if f.endswith(".parquet")]
        files.append(os.path.join(sub, name))
    return files


def batch_kpis(spark, sf001):
    return tuple(reports.sales_kpis(star.fact_from_inputs(RawInputs.from_root(spark, sf001))).first())


def _feed(files, upto, folder):
    for src in files[:upto]:
        dst = os.path.join(folder, os.path.basename(os.path.dirname(src)) + ".parquet")
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)


def test_stream_with_restart_matches_batch(spark, sf001, split_items):
    raw = RawInputs.from_root(spark, sf001)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    _feed(split_items, 2, incoming)
    q = kpis.start(spark, incoming, raw.orders, raw.customers, run, max_files_per_trigger=1)
    q.awaitTermination()
    partial = kpis.current_kpis(spark, run, raw.orders, raw.customers).first()
    assert partial.total_orders > 0
    # More files arrive; the job is started again from its saved progress.
    _feed(split_items, 6, incoming)
    q = kpis.start(spark, incoming, raw.orders, raw.customers, run, max_files_per_trigger=2)
    q.awaitTermination()
    assert tuple(kpis.current_kpis(spark, run, raw.orders, raw.customers).first()) == batch_kpis(spark, sf001)
    # A replayed batch (its commit marker written twice) still counts once.
    q = kpis.start(spark, incoming, raw.orders, raw.customers, run)
    q.awaitTermination()
    assert tuple(kpis.current_kpis(spark, run, raw.orders, raw.customers).first()) == batch_kpis(spark, sf001)


def test_replayed_batch_is_counted_once(spark, sf001, split_items):
    raw = RawInputs.from_root(spark, sf001)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    _feed(split_items, 6, incoming)
    q = kpis.start(spark, incoming, raw.orders, raw.customers, run, max_files_per_trigger=3)
    q.awaitTermination()
    # Simulate a stop after a batch's partial was committed but before the
    # stream recorded the batch as done: drop the last commit of the log.
    commits = os.path.join(run, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(run, f"held-{name}"))
    q = kpis.start(spark, incoming, raw.orders, raw.customers, run, max_files_per_trigger=3)
    q.awaitTermination()
    batch_dir = os.path.join(run, "partials", f"batch-{last:012d}")
    assert len([v for v in os.listdir(batch_dir) if v.startswith("v-")]) == 2
    assert tuple(kpis.current_kpis(spark, run, raw.orders, raw.customers).first()) == batch_kpis(spark, sf001)
