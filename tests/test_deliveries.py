"""Merged deliveries leave the stored tables as one whole load does."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import rfm, star, warehouse
from marketlens.plans.deliveries import TABLE_KEYS, DeliveredInputs, merge_delivery, row_changes
from marketlens.sources import store as stores
from marketlens.sources.raw import FILE_ORDER, RawInputs
from marketlens.sources.store import TableStore


class Share(RawInputs):
    """Every third row of each input: deliveries in which late rows touch rows of all earlier ones."""

    def __init__(self, spark, folder, number):
        super().__init__(spark, RawInputs.from_root(spark, folder).manifest)
        self.number = number

    def table(self, name, with_file_order=False):
        df = super().table(name, True).where(F.pmod(F.col(f"{FILE_ORDER}.row"), F.lit(3)) == self.number)
        return df if with_file_order else df.drop(FILE_ORDER)


def whole(deliveries):
    tables = {name: warehouse.conform(df, name) for name, df in star.build_star_schema(DeliveredInputs(deliveries)).items()}
    scores = rfm.rfm_scores(rfm.rfm_metrics(tables["fact_order_items"]))
    return tables | {"customer_rfm": rfm.customer_rfm(scores, tables["dim_customers"])}


def test_a_merge_equals_a_whole_load(spark, odd, tmp_path):
    shares = [Share(spark, odd, n) for n in range(2)]
    store = TableStore(spark, os.path.join(tmp_path, "store"))
    warehouse.load_warehouse(store, star.build_star_schema(shares[0]))
    warehouse.refresh_rfm(store)
    before = {name: store.current(name) for name in (*TABLE_KEYS, "customer_rfm")}
    change = TableStore.change

    def stop_at_fact(self, table, *args, **kwargs):
        if table == "fact_order_items":
            raise OSError("made up for the test: the cluster went away")
        return change(self, table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as broken:
        broken.setattr(TableStore, "change", stop_at_fact)
        with pytest.raises(OSError):
            merge_delivery(store, shares[:1], shares[1], "second")
    merge_delivery(store, shares[:1], shares[1], "second")
    expected = whole(shares)
    assert {name: row_changes(store.read(name), df) for name, df in expected.items()} == dict.fromkeys(before, (0, 0))
    # A merged delivery is recognised, and readers of an earlier version still see that.
    versions = {name: store.current(name) for name in expected}
    again = merge_delivery(store, shares[:1], shares[1], "second").collect()
    assert [(r.row_count, r.rows_added, r.rows_removed) for r in again] == [(v.row_count, 0, 0) for v in versions.values()]
    assert versions == {name: store.current(name) for name in expected}
    assert store.rows_of(before["fact_order_items"]).count() == before["fact_order_items"].row_count


def test_changes_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MOST_CHANGES", 2)
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string"))
    rows = {1: ["a", "a"], 2: ["b"], None: ["c"]}
    for step, key in enumerate((2, None, 3, 1)):
        count = sum(map(len, rows.values())) - len(rows.get(key, [])) + 1
        rows[key] = [str(step)]
        new = spark.createDataFrame([(key, str(step))], "k int, v string")
        stored = store.change("t", "k", new.select("k"), new, count, merged=f"step {step}")
        assert sorted(map(tuple, store.read("t").collect()), key=repr) == sorted(((k, v) for k, vs in rows.items() for v in vs), key=repr)
        assert (stored.row_count, len(stored.merged)) == (count, step + 1)
        assert len(stored.layers) <= 3  # the third change finds two before it and writes the table whole


def test_changed_keys_are_sent_to_the_rows(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    keys = spark.createDataFrame([(3,), (None,), (2000,)], "k long").checkpoint()
    new = spark.createDataFrame([(3, "new"), (None, "new")], "k long, v string")
    store.change("t", "k", keys, new, 1001)
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for keys that the planner takes for many: they alone move, not the table they are looked up in.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for bound, shuffled in ((10, False), (0, True)):
            monkeypatch.setattr(stores, "MOST_COPIED_KEYS", bound)
            monkeypatch.setattr(stores, "MOST_COPIED_BYTES", bound * 1000)
            held = store.read("t")
            found = stores.matching(held, "k", stores.copied_if_few(keys))
            assert ("hashpartitioning" in found._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert held.count() == 1001
            assert sorted(map(tuple, found.collect()), key=repr) == [(3, "new"), (None, "new")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
