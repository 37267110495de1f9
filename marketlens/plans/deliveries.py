"""Merging a delivery of new raw rows into the stored star schema.

A new row can change rows stored long ago: a late payment changes its order's fact
rows, a new translation the products of its category. So each table is merged by key:
the keys that the delivery touches are looked up, their rows are built again from all raw
rows of those keys, and only they are written. Earlier raw rows are scanned for the keys,
but no others are shuffled, joined, aggregated or stored: the keys travel to the rows.

RFM scores rank all buyers, so any new order can move every score. What a buyer
did is kept per buyer instead, and recomputed only for buyers whose fact rows changed; the
ranking then starts from that small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import truncate_utf8
from marketlens.plans import rfm, star
from marketlens.plans.warehouse import CLUSTERING, RFM_TABLE, conform, store_table
from marketlens.schemas import INPUT_NAMES, STAR_TABLES, TEXT_WIDTHS
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.raw import FILE_ORDER, RawInputs
from marketlens.sources.store import TableStore, copied_if_few, matching

ACTIVITY_TABLE = "state/buyer_activity"

#: Per stored table: its key, and the raw inputs that hold the key with their column for it.
TABLE_KEYS: dict[str, tuple[str, dict[str, str]]] = {
    "dim_customers": ("customer_unique_id", {"customers": "customer_unique_id"}),
    "dim_products": ("product_id", {"products": "product_id"}),
    "dim_sellers": ("seller_id", {"sellers": "seller_id"}),
    "dim_geolocation": ("geolocation_zip_code_prefix", {"geolocation": "geolocation_zip_code_prefix"}),
    "dim_orders": ("order_id", {"orders": "order_id"}),
    "fact_order_items": ("order_id", dict.fromkeys(("orders", "order_items", "payments", "reviews"), "order_id")),
}


class DeliveredInputs:
    """The raw inputs of several deliveries as one, in the order of their arrival.

    ``only`` narrows inputs to some keys: it maps an input's name to (column, width, keys),
    where the column's text, cut to the width, must be among the keys.
    """

    def __init__(self, deliveries: Sequence[RawInputs], only: Mapping[str, tuple[str, int | None, DataFrame]] | None = None):
        self.deliveries = list(deliveries)
        self.only = dict(only or {})

    def table(self, name: str, with_file_order: bool = False) -> DataFrame:
        out = None
        for number, inputs in enumerate(self.deliveries):
            part = inputs.table(name, with_file_order)
            if with_file_order:
                part = part.withColumn(FILE_ORDER, F.struct(F.lit(number).alias("delivery"), F.col(FILE_ORDER).alias("place")))
            out = part if out is None else out.unionByName(part)
        if name in self.only:
            column, width, keys = self.only[name]
            out = matching(out.withColumn("_own", _cut(column, width)), "_own", keys).drop("_own")
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_NAMES:
            return self.table(name)
        raise AttributeError(name)


def _cut(column: str, width: int | None):
    return F.col(column) if width is None else truncate_utf8(column, width)


def touched_keys(table: str, earlier: DeliveredInputs, new: RawInputs) -> DataFrame:
    """Distinct keys, as stored, of the rows of ``table`` that the new rows may change."""
    key, inputs = TABLE_KEYS[table]
    width = TEXT_WIDTHS.get(table, {}).get(key)
    everything = DeliveredInputs([*earlier.deliveries, new])
    parts = [new.table(name).select(column) for name, column in inputs.items()]
    if table == "dim_products":
        translated = copied_if_few(new.category_translation.select("product_category_name").distinct())
        parts.append(matching(everything.products, "product_category_name", translated).select(key))
    if table == "fact_order_items":
        buyers = copied_if_few(new.customers.select("customer_id").distinct())
        parts.append(matching(everything.orders, "customer_id", buyers).select(key))
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.union(part)
    return keys.select(_cut(key, width).alias(key)).distinct()


def rebuilt_rows(table: str, keys: DataFrame, deliveries: Sequence[RawInputs]) -> DataFrame:
    """The rows of ``table`` that have these keys, built from the raw rows of the keys alone."""
    key, inputs = TABLE_KEYS[table]
    width = TEXT_WIDTHS.get(table, {}).get(key)
    only = {name: (column, width, keys) for name, column in inputs.items()}
    if table == "fact_order_items":
        buyers = copied_if_few(DeliveredInputs(deliveries, only).orders.select("customer_id").distinct().checkpoint())
        only["customers"] = ("customer_id", None, buyers)
    return conform(star.TABLE_BUILDERS[table](DeliveredInputs(deliveries, only)), table)


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows gained and lost between two states of a table, equal rows counted as often as they occur."""
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    change = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n"))
    added, removed = change.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return added or 0, removed or 0


def _current_activity(store: TableStore) -> None:
    """Store every buyer's activity, unless that of the fact as it is now is stored already."""
    fact, held = store.current("fact_order_items"), store.current(ACTIVITY_TABLE)
    if held is None or held.fingerprint != fact.version:
        store.write(ACTIVITY_TABLE, rfm.buyer_activity(store.rows_of(fact)), fact.version)


def merge_delivery(store: TableStore, earlier: Sequence[RawInputs], new: RawInputs, name: str) -> DataFrame:
    """Merge a delivery into the stored tables, the customer RFM table last.

    ``earlier`` are the deliveries that the tables were built from, in order of
    arrival, and ``name`` identifies the new one. Each table changes in one step, and
    afterwards holds what a whole load of all deliveries gives. A table that has the delivery
    already is left alone, so a merge can be repeated, also after it stopped half-way.
    Returns table_name, row_count, rows_added and rows_removed.
    """
    ensure_checkpoint_dir(store.spark)
    history, report = DeliveredInputs(earlier), []
    _current_activity(store)
    for table in STAR_TABLES:
        old = store.current(table)
        if name in old.merged:
            report.append((table, old.row_count, 0, 0))
            continue
        key = TABLE_KEYS[table][0]
        keys = copied_if_few(touched_keys(table, history, new).checkpoint())
        before = matching(store.rows_of(old), key, keys).checkpoint()
        after = rebuilt_rows(table, keys, [*earlier, new]).checkpoint()
        added, removed = row_changes(before, after)
        rows = old.row_count + added - removed
        part, sort = CLUSTERING.get(table, (None, None))
        now = store.change(table, key, keys, after, rows, merged=name, partition_by=part, sort_within=sort)
        report.append((table, rows, added, removed))
        if table == "fact_order_items":
            buyers = copied_if_few(before.select(rfm.KEY).union(after.select(rfm.KEY)).distinct().checkpoint())
            activity = rfm.buyer_activity(matching(store.rows_of(now), rfm.KEY, buyers)).checkpoint()
            held = store.current(ACTIVITY_TABLE)
            added, removed = row_changes(matching(store.rows_of(held), rfm.KEY, buyers), activity)
            store.change(ACTIVITY_TABLE, rfm.KEY, buyers, activity, held.row_count + added - removed, now.version)
    report.append((RFM_TABLE, *_refresh_rfm(store)))
    return store.spark.createDataFrame(report, "table_name string, row_count bigint, rows_added bigint, rows_removed bigint")


def _refresh_rfm(store: TableStore) -> tuple[int, int, int]:
    """Rank all buyers anew from their stored activity, unless neither fact nor customers changed."""
    _current_activity(store)
    old = store.current(RFM_TABLE)
    source = f"rfm:{store.current('fact_order_items').version}:{store.current('dim_customers').version}"
    if old is not None and old.fingerprint == source:
        return old.row_count, 0, 0
    scores = rfm.rfm_scores(rfm.activity_metrics(store.read(ACTIVITY_TABLE)))
    outcome = store_table(store, RFM_TABLE, rfm.customer_rfm(scores, store.read("dim_customers")), source)
    now = store.read(RFM_TABLE)
    return outcome.row_count, *row_changes(now.limit(0) if old is None else store.rows_of(old), now)
