"""Stored star schema: the whole load, restarts, reports and extracts.

Every stored table is replaced whole through ``TableStore``. A run reads
and checks all nine inputs before writing anything, stores the dimensions
before the fact, and recomputes the customer RFM table from the stored fact
and customer dimension last. Each table's marker records a fingerprint of
what it was built from, so a rerun after a stop skips tables already stored
from the same inputs and redoes the rest; no table ever holds rows twice.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import __version__
from marketlens.plans import dashboard, delivery, reports, rfm, star
from marketlens.plans.expected_sql import with_fact
from marketlens.schemas import STAR_TABLES, STORED_SCHEMAS, TEXT_WIDTHS
from marketlens.operators.cleaning import truncate_strings
from marketlens.sources.delimited import load_delimited, write_delimited
from marketlens.sources.raw import RawInputs
from marketlens.sources.store import StoredVersion, TableStore, input_fingerprint

log = logging.getLogger(__name__)

RFM_TABLE = "customer_rfm"
RFM_SORT = ["monetary_score", "frequency_score", "recency_score"]

# Physical layout of stored tables: (hash-partition column, sort within files).
CLUSTERING: dict[str, tuple[str, list[str]]] = {
    "fact_order_items": ("order_id", ["order_purchase_timestamp"]),
    "dim_orders": ("order_id", ["order_purchase_timestamp"]),
    RFM_TABLE: ("customer_unique_id", RFM_SORT),
}


@dataclass(frozen=True)
class Outcome:
    """What a run did with one table: ``replaced``, ``kept``, ``failed`` or ``skipped``."""

    table: str
    action: str
    row_count: int | None
    version: str | None = None
    error: str | None = None


def conform(df: DataFrame, table: str) -> DataFrame:
    """Declared column order and types, with text cut to the declared byte widths."""
    schema = STORED_SCHEMAS[table]
    cut = truncate_strings(df, TEXT_WIDTHS.get(table, {}))
    return cut.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _kept(store: TableStore, table: str, fingerprint: str | None) -> Outcome | None:
    """The current version as ``kept`` when it was stored from the same fingerprint."""
    if fingerprint is None:
        return None
    cur = store.current(table)
    if cur is not None and cur.fingerprint == fingerprint:
        return Outcome(table, "kept", cur.row_count, cur.version)
    return None


def store_table(
    store: TableStore, table: str, df: DataFrame, fingerprint: str | None = None, resume: bool = False
) -> Outcome:
    """Replace one stored table, or keep it when ``resume`` and it is already current."""
    kept = _kept(store, table, fingerprint) if resume else None
    if kept is not None:
        return kept
    part, sort = CLUSTERING.get(table, (None, None))
    out = conform(df, table) if table in STORED_SCHEMAS else df
    v: StoredVersion = store.write(table, out, fingerprint, partition_by=part, sort_within=sort)
    return Outcome(table, "replaced", v.row_count, v.version)


#: Raised whenever stored tables change for the same inputs, so that a restart never keeps tables of older code.
TABLES_VERSION = "2"


class LoadFailedError(RuntimeError):
    """A load left some table as it was before; ``outcomes`` tells which."""

    def __init__(self, outcomes: Sequence[Outcome]):
        self.outcomes = list(outcomes)
        broken = [f"{o.table} {o.action} (holds {o.row_count} rows)" for o in outcomes if o.action not in ("replaced", "kept")]
        super().__init__("the load did not finish: " + ", ".join(broken))


def _inputs_fingerprint(raw: RawInputs) -> str:
    return input_fingerprint(raw.spark, [raw.manifest[n] for n in sorted(raw.manifest)], salt=TABLES_VERSION)


def load_warehouse(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    order: Sequence[str] = STAR_TABLES,
    fingerprint: str | None = None,
    resume: bool = False,
) -> list[Outcome]:
    """Store tables in a fixed order, stopping at the first failure.

    A failed table keeps its previous content; the tables after it are skipped.
    """
    def held(name: str) -> int | None:
        current = store.current(name)
        return current.row_count if current else None

    outcomes: list[Outcome] = []
    failed = False
    for name in order:
        if failed:
            outcomes.append(Outcome(name, "skipped", held(name)))
            continue
        try:
            fp = f"{fingerprint}:{name}" if fingerprint else None
            outcomes.append(store_table(store, name, tables[name], fp, resume))
        except Exception as exc:  # a failed table must not stop the report of the others
            log.error("storing %s failed: %s", name, exc)
            outcomes.append(Outcome(name, "failed", held(name), error=str(exc)))
            failed = True
    return outcomes


def refresh_rfm(store: TableStore, resume: bool = False) -> Outcome:
    """Recompute the customer RFM table from the stored fact and customer dimension."""
    fact_v, cust_v = store.current("fact_order_items"), store.current("dim_customers")
    if fact_v is None or cust_v is None:
        raise FileNotFoundError("the fact and customer dimension must be stored before the RFM table")
    fp = f"rfm:{fact_v.version}:{cust_v.version}"
    kept = _kept(store, RFM_TABLE, fp) if resume else None
    if kept is not None:
        return kept
    fact, dim_c = store.rows_of(fact_v), store.rows_of(cust_v)
    profile = rfm.customer_rfm(rfm.rfm_scores(rfm.rfm_metrics(fact)), dim_c)
    return store_table(store, RFM_TABLE, profile, fp)


def run_star_schema(raw: RawInputs, store: TableStore, resume: bool = False) -> list[Outcome]:
    """The whole load: check inputs, store six tables in order, then the RFM table.

    Raises LoadFailedError when a table can't be stored, so that nothing
    reports on tables that an earlier load left behind.
    """
    raw.check()
    fingerprint = _inputs_fingerprint(raw)
    outcomes = load_warehouse(store, star.build_star_schema(raw), STAR_TABLES, fingerprint, resume)
    done = all(o.action in ("replaced", "kept") for o in outcomes)
    if done:
        outcomes.append(refresh_rfm(store, resume))
    for o in outcomes:
        log.info("table %s: %s (%s rows)", o.table, o.action, o.row_count)
    if not done:
        raise LoadFailedError(outcomes)
    return outcomes


def outcomes_frame(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """(table_name, row_count) of the stored tables after a run."""
    return spark.createDataFrame(
        [(o.table, o.row_count) for o in outcomes], "table_name string, row_count bigint"
    )


def warehouse_report(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """(table_name, position, status, row_count) of a warehouse load."""
    status = {"replaced": "loaded", "kept": "loaded", "failed": "failed", "skipped": "skipped"}
    return spark.createDataFrame(
        [(o.table, i + 1, status[o.action], o.row_count if o.action in ("replaced", "kept") else None)
         for i, o in enumerate(outcomes)],
        "table_name string, position int, status string, row_count bigint",
    )


def run_reports(
    store: TableStore,
    builders: Mapping[str, Callable[[], DataFrame]],
    prefix: str = "reports",
) -> DataFrame:
    """Run reports in order, store each result whole, and report status and rows.

    A failing report is logged and reported as ``failed``; the rest still run.
    """
    rows = []
    for name, build in builders.items():
        try:
            v = store.write(f"{prefix}/{name}", build())
            rows.append((name, "ok", v.row_count))
        except Exception as exc:  # isolate failures per report
            log.error("report %s failed: %s", name, exc)
            rows.append((name, "failed", None))
    return store.spark.createDataFrame(rows, "report_name string, status string, row_count bigint")


def saved_reports(store: TableStore) -> dict[str, Callable[[], DataFrame]]:
    """The three saved reports over the stored star schema."""
    def fact() -> DataFrame:
        return store.read("fact_order_items")

    return {
        "sales_kpis": lambda: reports.sales_kpis(fact()),
        "sales_by_state": lambda: reports.sales_by_state(fact(), store.read("dim_customers")),
        "top_rfm_customers": lambda: rfm.top_rfm_customers(rfm.rfm_scores(rfm.rfm_metrics(fact()))),
    }


def dashboard_extracts(store: TableStore, segments: tuple[str, ...] = rfm.DEFAULT_SEGMENTS) -> dict[str, Callable[[], DataFrame]]:
    """The four dashboard extracts over the stored star schema and RFM table."""
    def fact() -> DataFrame:
        return store.read("fact_order_items")

    return {
        "kpi_labels": lambda: dashboard.kpi_labels(reports.sales_kpis(fact())),
        "sales_map": lambda: dashboard.sales_map(fact(), store.read("dim_customers"), store.read("dim_geolocation")),
        "rfm_segment_detail": lambda: rfm.rfm_segment_detail(store.read(RFM_TABLE), segments),
        "review_score_by_delivery": lambda: delivery.review_score_by_delivery(fact(), store.read("dim_orders")),
    }


def refresh_extracts(store: TableStore) -> DataFrame:
    """Replace the four extracts whole; (extract_name, row_count) per extract."""
    rows = []
    for name, build in dashboard_extracts(store).items():
        v = store.write(f"extracts/{name}", build())
        rows.append((name, v.row_count))
    return store.spark.createDataFrame(rows, "extract_name string, row_count bigint")


def staging_round_trip(
    spark: SparkSession, tables: Mapping[str, DataFrame], staging_root: str
) -> DataFrame:
    """Export tables as pipe-delimited text, load them back by position, count changes.

    ``changed_rows`` counts read-back rows with no identical original row,
    with multiplicity (``exceptAll``, a distributed set difference).
    """
    rows = []
    for name, df in tables.items():
        original = conform(df, name)
        path = f"{staging_root.rstrip('/')}/{name}"
        write_delimited(original, path)
        back = load_delimited(spark, path, STORED_SCHEMAS[name])
        rows.append((name, back.count(), back.exceptAll(original).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, changed_rows bigint")


def create_empty_tables(store: TableStore, tables: Sequence[str] = (*STAR_TABLES, RFM_TABLE)) -> list[Outcome]:
    """Give each stored table a new, empty version with its declared columns and types.

    Readers then see empty typed tables; earlier versions are left in place.
    """
    spark = store.spark
    return [
        Outcome(t, "replaced", store.write(t, spark.createDataFrame([], STORED_SCHEMAS[t])).row_count)
        for t in tables
    ]


def create_star_schema(store: TableStore) -> DataFrame:
    """Start the warehouse afresh: all seven tables empty and typed, whatever the store held.

    Returns the columns of the tables as the store then holds them.
    """
    rows = []
    for outcome in create_empty_tables(store):
        held = store.read(outcome.table)
        n = held.count()
        rows += [(outcome.table, i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(held.schema.fields)]
    return store.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, row_count bigint"
    )


def null_values(store: TableStore, outcomes: Sequence[Outcome]) -> DataFrame:
    """(table_name, row_count, null_values) of the stored tables, NULLs counted over all columns."""
    out = None
    for o in outcomes:
        held = store.read(o.table)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in held.columns), F.lit(0)).cast("bigint")
        part = held.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_values"))
        part = part.select(F.lit(o.table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Expected results as DuckDB SQL, stating what the load jobs report, for the tests.

def _counts_sql(names: Sequence[str], extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name{extra.format(pos=i + 1)}, (SELECT count(*) FROM {n}) AS row_count"
        for i, n in enumerate(names)
    )


STAR_SCHEMA_ETL_SQL = with_fact(
    """, dim_products AS (""" + star.DIM_PRODUCTS_SQL + """),
dim_sellers AS (""" + star.DIM_SELLERS_SQL + """),
dim_geolocation AS (""" + star.DIM_GEOLOCATION_SQL + """),
fact_order_items AS (SELECT * FROM fact)
""" + _counts_sql([*STAR_TABLES, RFM_TABLE])
)

LOAD_WAREHOUSE_TABLES_SQL = with_fact(
    """, dim_products AS (""" + star.DIM_PRODUCTS_SQL + """),
dim_sellers AS (""" + star.DIM_SELLERS_SQL + """),
dim_geolocation AS (""" + star.DIM_GEOLOCATION_SQL + """),
fact_order_items AS (SELECT * FROM fact)
SELECT table_name, position, status, row_count FROM (
""" + _counts_sql(STAR_TABLES, ", {pos} AS position, 'loaded' AS status") + ")"
)

WRITE_CLUSTERED_TABLES_SQL = with_fact(
    """
SELECT 'fact_order_items' AS table_name, 'order_id' AS cluster_column, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_orders', 'order_id', (SELECT count(*) FROM dim_orders)
UNION ALL SELECT 'customer_rfm', 'customer_unique_id', (SELECT count(*) FROM customer_rfm)
"""
)

STAGING_ROUND_TRIP_SQL = (
    "SELECT table_name, row_count, 0::BIGINT AS changed_rows FROM ("
    + LOAD_WAREHOUSE_TABLES_SQL.replace("SELECT table_name, position, status, row_count FROM (", "SELECT table_name, row_count FROM (", 1)
    + ")"
)

REPORT_BATCH_SQL = with_fact(
    """
SELECT 'sales_kpis' AS report_name, 'ok' AS status, 1::BIGINT AS row_count
UNION ALL SELECT 'sales_by_state', 'ok',
  least(10, (SELECT count(DISTINCT c.customer_state) + max(CASE WHEN c.customer_state IS NULL THEN 1 ELSE 0 END)
             FROM fact f JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id))
UNION ALL SELECT 'top_rfm_customers', 'ok', least(10, (SELECT count(*) FROM rfm_base))
"""
)

RFM_VIEW_REFRESH_SQL = rfm.CUSTOMER_RFM_SQL

OVERWRITE_TABLE_SQL = star.DIM_PRODUCTS_SQL

STAR_SCHEMA_RESTART_SQL = STAR_SCHEMA_ETL_SQL

DASHBOARD_REFRESH_SQL = (
    "SELECT 'kpi_labels' AS extract_name, 1::BIGINT AS row_count"
    f" UNION ALL SELECT 'sales_map', (SELECT count(*) FROM ({dashboard.SALES_MAP_SQL}))"
    f" UNION ALL SELECT 'rfm_segment_detail', (SELECT count(*) FROM ({rfm.RFM_SEGMENT_DETAIL_SQL}))"
    f" UNION ALL SELECT 'review_score_by_delivery', (SELECT count(*) FROM ({delivery.REVIEW_SCORE_BY_DELIVERY_SQL}))"
)


def write_bucketed_table(
    df: DataFrame, name: str, key: str, sort_by: Sequence[str], buckets: int, mode: str = "errorifexists"
) -> None:
    """Save ``df`` as a catalog table bucketed by ``key`` and sorted within buckets.

    Two tables bucketed on the same key into the same number of buckets join
    without a shuffle. This needs a persistent catalog (for example a Hive
    metastore); path-based stores use ``TableStore.write(partition_by=...)``.
    An existing table is an error unless the caller passes another ``mode``.
    """
    df.write.mode(mode).bucketBy(buckets, key).sortBy(*sort_by).saveAsTable(name)
