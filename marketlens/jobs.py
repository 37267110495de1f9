"""One job per named query: each takes a session and a dataset folder.

A dataset folder holds the nine raw inputs as Parquet tables (see
``marketlens.sources.raw.DATASET_TABLES``). Jobs that only compute return
a lazy DataFrame; jobs that store tables write under the session's
warehouse root (``marketlens.session.warehouse_root``) and return their
report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import profile
from marketlens.operators.cleaning import parse_timestamps, truncate_strings
from marketlens.plans import (
    dashboard, delivery, effects, keys, payments, places, regions, reports, rfm, sellers, stages, star, summaries, warehouse,
)
from marketlens.schemas import CUSTOMER_WIDTHS, TIMESTAMP_COLUMNS
from marketlens.session import warehouse_root
from marketlens.sources import rejects
from marketlens.sources.raw import DATASET_TABLES, RawInputs, dataset_manifest, inferred_schemas, load_dataset
from marketlens.sources.store import TableStore, input_fingerprint
from marketlens.streaming import kpis

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, root: str) -> RawInputs:
    return RawInputs.from_root(spark, root)


def _fact(raw: RawInputs) -> DataFrame:
    return star.fact_from_inputs(raw)


def _dim_orders(raw: RawInputs) -> DataFrame:
    return star.dim_orders(raw.table("orders", with_file_order=True))


def _scores(raw: RawInputs) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(_fact(raw)))


# Star schema -----------------------------------------------------------------

def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: distinct (person, zip prefix, city, state)."""
    return star.dim_customers(_raw(spark, root).customers)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: first listing per product, English category, int measures."""
    raw = _raw(spark, root)
    return star.dim_products(raw.table("products", with_file_order=True), raw.category_translation)


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: distinct (seller, zip prefix, city, state)."""
    return star.dim_sellers(_raw(spark, root).sellers)


def dim_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Zip dimension: first observed point per zip prefix."""
    return star.dim_geolocation(_raw(spark, root).table("geolocation", with_file_order=True))


def dim_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order dimension: first row per order with parsed lifecycle times."""
    return _dim_orders(_raw(spark, root))


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Item-grain fact with buyer, money and the order's payment and review rollups."""
    return _fact(_raw(spark, root))


def summarize_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per-order payment rollup."""
    return star.summarize_payments(_raw(spark, root).payments)


def summarize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per-order review rollup."""
    return star.summarize_reviews(_raw(spark, root).reviews)


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders that the item-grain fact drops, with the reason."""
    raw = _raw(spark, root)
    return star.orders_without_items(raw.table("orders", with_file_order=True), raw.customers, raw.order_items)


def parse_order_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders with the five timestamp texts parsed leniently."""
    parsed = star.parse_order_times(_raw(spark, root).orders)
    return parsed.select("order_id", *TIMESTAMP_COLUMNS["orders"])


def parse_review_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw reviews with the two timestamp texts parsed leniently."""
    parsed = star.parse_review_times(_raw(spark, root).reviews)
    return parsed.select("review_id", "order_id", "review_creation_date", "review_answer_timestamp")


def truncate_declared_widths(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows with texts cut to their declared byte widths."""
    return truncate_strings(_raw(spark, root).customers, CUSTOMER_WIDTHS)


# Reports ---------------------------------------------------------------------

def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs: revenue, distinct orders, average order value."""
    return reports.sales_kpis(_fact(_raw(spark, root)))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and average order value per month, with the change from the month before."""
    return reports.monthly_sales_trend(_fact(_raw(spark, root)))


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Top ten buyer states by revenue, every address of a buyer counting."""
    raw = _raw(spark, root)
    return reports.sales_by_state(_fact(raw), star.dim_customers(raw.customers))


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer recency, frequency and monetary value."""
    return rfm.rfm_metrics(_fact(_raw(spark, root)))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM metrics with the three quintile scores (1 is best)."""
    return _scores(_raw(spark, root))


def top_rfm_customers(spark: SparkSession, root: str) -> DataFrame:
    """The saved report's ten 'top' buyers, scores sorted descending."""
    return rfm.top_rfm_customers(_scores(_raw(spark, root)))


def top_rfm_customers_best_first(spark: SparkSession, root: str) -> DataFrame:
    """The ten most valuable buyers, scores sorted ascending."""
    return rfm.top_rfm_customers(_scores(_raw(spark, root)), best_first=True)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """RFM profile per buyer and distinct address, with segment code."""
    raw = _raw(spark, root)
    return rfm.customer_rfm(_scores(raw), star.dim_customers(raw.customers))


def customer_rfm_one_address(spark: SparkSession, root: str) -> DataFrame:
    """RFM profile per buyer at their first address in file order."""
    raw = _raw(spark, root)
    return rfm.customer_rfm_one_address(_scores(raw), raw.table("customers", with_file_order=True))


def rfm_segment_detail(spark: SparkSession, root: str) -> DataFrame:
    """Summed RFM values per buyer and segment for segments 114 and 555."""
    return rfm.rfm_segment_detail(customer_rfm(spark, root))


def segment_filter_domain(spark: SparkSession, root: str) -> DataFrame:
    """Members of the RFM segment filter with their row counts."""
    return rfm.segment_filter_domain(customer_rfm(spark, root))


# Exploration -----------------------------------------------------------------

def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows per status."""
    return reports.order_status_distribution(_raw(spark, root).orders)


def review_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw review rows per score."""
    return reports.review_score_distribution(_raw(spark, root).reviews)


def top_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten raw category names with the most product rows."""
    return reports.top_product_categories(_raw(spark, root).products)


def top_customer_states(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen states with the most raw customer rows."""
    return reports.top_customer_states(_raw(spark, root).customers)


def top_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten English categories with the highest item price totals."""
    raw = _raw(spark, root)
    return reports.top_category_revenue(raw.order_items, raw.products, raw.category_translation)


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Orders, reviewed orders and mean review per product category."""
    raw = _raw(spark, root)
    products = star.dim_products(raw.table("products", with_file_order=True), raw.category_translation)
    return reports.category_review_scores(_fact(raw), products, star.summarize_reviews(raw.reviews))


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    """Schema profile of the raw orders."""
    return profile.profile_schema(_raw(spark, root).orders)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the raw orders."""
    return profile.null_counts(_raw(spark, root).orders)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct, most frequent value and its frequency per raw order column."""
    return profile.describe_text(_raw(spark, root).orders)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct non-NULL values per raw order column."""
    return profile.distinct_counts(_raw(spark, root).orders)


def preview_orders(spark: SparkSession, root: str) -> DataFrame:
    """The first five raw order rows in file order."""
    return profile.preview(_raw(spark, root).table("orders", with_file_order=True), 5)


# Delivery --------------------------------------------------------------------

def delivery_delay_days(spark: SparkSession, root: str) -> DataFrame:
    """Per order floored delay days and both lateness classes."""
    return delivery.delivery_delay_days(_dim_orders(_raw(spark, root)))


def delivery_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per delivery class under both lateness rules."""
    return delivery.delivery_class_counts(delivery_delay_days(spark, root))


def review_box_by_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of review scores for late versus on-time orders."""
    raw = _raw(spark, root)
    return delivery.review_box_by_timeliness(raw.orders, raw.reviews)


def review_score_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Sum of item-level review scores per delivery class, in-transit dropped."""
    raw = _raw(spark, root)
    return delivery.review_score_by_delivery(_fact(raw), _dim_orders(raw))


def review_mean_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-order review score per delivery class, reviewed orders only."""
    raw = _raw(spark, root)
    return delivery.review_mean_by_delivery(_fact(raw), _dim_orders(raw), star.summarize_reviews(raw.reviews))


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: orders, late orders under both rules, late share and mean review."""
    raw = _raw(spark, root)
    return delivery.seller_delivery_performance(_fact(raw), _dim_orders(raw), star.summarize_reviews(raw.reviews))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quartiles per buyer state."""
    raw = _raw(spark, root)
    return delivery.approx_delay_quantiles(_dim_orders(raw), raw.table("customers", with_file_order=True))


def order_backlog_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders waiting in each stage at the end of every day, from the stored history of stages.

    Stores ``order_stages``, in which ``stages.stages_at`` looks up any order at any moment.
    """
    store = store_for(spark, root)
    history = stages.order_stages(_raw(spark, root).table("orders", with_file_order=True))
    store.write("order_stages", history, partition_by="order_id", sort_within=["order_id", "started_at"])
    return stages.order_backlog_by_day(store.read("order_stages"))


def fulfilment_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot numbers of each fulfilment stage's duration per buyer state."""
    raw = _raw(spark, root)
    return stages.fulfilment_stage_times(_dim_orders(raw), raw.customers)


# Dashboard -------------------------------------------------------------------

def measures_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and average order value by buyer state and order status."""
    raw = _raw(spark, root)
    fact = _fact(raw)
    relations = [
        (dashboard.customer_relation(star.dim_customers(raw.customers)), "customer_unique_id"),
        (dashboard.order_relation(_dim_orders(raw)), "order_id"),
    ]
    return dashboard.measures_by(fact, ["customer_state", "order_status"], relations)


def dashboard_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard revenue per buyer state, each fact row once per state."""
    raw = _raw(spark, root)
    return dashboard.dashboard_revenue_by_state(_fact(raw), star.dim_customers(raw.customers))


def filtered_dashboard_measures(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's measures per buyer state for its default segments and delivery classes."""
    raw = _raw(spark, root)
    return dashboard.filtered_dashboard_measures(
        _fact(raw), star.dim_customers(raw.customers), _dim_orders(raw), customer_rfm(spark, root)
    )


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, items and average order value per seller."""
    return dashboard.seller_sales(_fact(_raw(spark, root)))


def seller_dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and market share per seller by category, buyer state and delivery class."""
    raw = _raw(spark, root)
    return sellers.seller_dashboard_extract(
        _fact(raw), dim_products(spark, root), star.dim_customers(raw.customers), _dim_orders(raw)
    )


def state_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer state's revenue per quarter against the same quarter a year earlier."""
    raw = _raw(spark, root)
    return regions.state_sales_growth(_fact(raw), star.dim_customers(raw.customers))


def state_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Map point of each buyer state: the mean point of the zips where its buyers live."""
    return regions.state_coordinates(star.dim_customers(_raw(spark, root).customers), dim_geolocation(spark, root))


def sales_map(spark: SparkSession, root: str) -> DataFrame:
    """Map extract: revenue per state and zip with the zip's point and city label."""
    raw = _raw(spark, root)
    return dashboard.sales_map(
        _fact(raw), star.dim_customers(raw.customers),
        star.dim_geolocation(raw.table("geolocation", with_file_order=True)),
    )


def sales_by_matched_place(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per real place and state, spelling variants of a city taken together.

    Stores ``address_places``: which place each spelled address belongs to.
    """
    raw, store = _raw(spark, root), store_for(spark, root)
    store.write("address_places", places.address_places(raw.customers))
    return places.sales_by_matched_place(_fact(raw), raw.customers, store.read("address_places"))


def returning_buyers_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Estimated buyers per state who return in a later quarter, from stored monthly sketches alone."""
    raw, store = _raw(spark, root), store_for(spark, root)
    store.write("summaries/monthly_buyers", summaries.monthly_buyers(_fact(raw), star.dim_customers(raw.customers)))
    return summaries.returning_buyers_by_quarter(store.read("summaries/monthly_buyers"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by product category, buyer state and delivery class, with every subtotal and the total."""
    raw = _raw(spark, root)
    return summaries.sales_cube(
        _fact(raw), dim_products(spark, root), star.dim_customers(raw.customers), _dim_orders(raw)
    )


def sales_map_zoom(spark: SparkSession, root: str) -> DataFrame:
    """The sales map rolled up to map cells of every zoom."""
    return dashboard.sales_map_zoom(sales_map(spark, root))


def late_shipment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, items handed to the carrier after their shipping limit."""
    raw = _raw(spark, root)
    return sellers.late_shipment_audit(raw.order_items, raw.table("orders", with_file_order=True))


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """KPI tile labels."""
    return dashboard.kpi_labels(sales_kpis(spark, root))


def state_filter_domain(spark: SparkSession, root: str) -> DataFrame:
    """Members of the buyer-state filter."""
    return dashboard.state_filter_domain(star.dim_customers(_raw(spark, root).customers))


def approx_buyers_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers and orders per buyer state."""
    raw = _raw(spark, root)
    return dashboard.approx_buyers_by_state(_fact(raw), star.dim_customers(raw.customers))


# Loads, stored tables and extracts --------------------------------------------

def store_for(spark: SparkSession, root: str) -> TableStore:
    """The table store of a dataset: a folder under the session's warehouse root.

    Each source dataset gets its own folder (named after the dataset folder
    and a digest of its full path), so loads of different datasets never
    replace each other's tables.
    """
    name = root.rstrip("/").rsplit("/", 1)[-1] or "dataset"
    digest = hashlib.sha256(root.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return TableStore(spark, f"{warehouse_root(spark).rstrip('/')}/{name}-{digest}")


def _ensure_star(spark: SparkSession, root: str):
    store = store_for(spark, root)
    warehouse.run_star_schema(_raw(spark, root), store, resume=True)
    return store


def load_dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows read per input of the dataset's manifest; fails if any input is missing."""
    return load_dataset(spark, dataset_manifest(root))


def star_schema_etl(spark: SparkSession, root: str) -> DataFrame:
    """Whole load into the dataset's store; rows held per stored table."""
    outcomes = warehouse.run_star_schema(_raw(spark, root), store_for(spark, root), resume=False)
    return warehouse.outcomes_frame(spark, outcomes)


def star_schema_restart(spark: SparkSession, root: str) -> DataFrame:
    """Rerun of the whole load that keeps tables already stored from the same inputs.

    What happened to each table (replaced or kept) is stored as the run log
    table ``runs/star_schema`` next to the tables.
    """
    store = store_for(spark, root)
    outcomes = warehouse.run_star_schema(_raw(spark, root), store, resume=True)
    store.write(
        "runs/star_schema",
        spark.createDataFrame(
            [(o.table, o.action, o.row_count, o.version) for o in outcomes],
            "table_name string, action string, row_count bigint, version string",
        ),
    )
    return warehouse.outcomes_frame(spark, outcomes)


def star_schema_from_csv(spark: SparkSession, root: str) -> DataFrame:
    """Whole load from a folder of nine comma-separated inputs; rows and NULLs per stored table."""
    store = store_for(spark, root)
    return warehouse.null_values(store, warehouse.run_star_schema(RawInputs.from_root(spark, root, "csv"), store))


def infer_csv_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Column types that fit the content of a folder's nine comma-separated inputs."""
    return inferred_schemas(RawInputs.from_root(spark, root, "csv"))


def create_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Start the dataset's store afresh with seven empty, typed tables; their columns as stored."""
    return warehouse.create_star_schema(store_for(spark, root))


def declared_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break each declared key of the star schema."""
    return keys.declared_key_audit(star.build_star_schema(_raw(spark, root)))


def load_warehouse_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the six star-schema tables in order, stopping at the first failure."""
    raw = _raw(spark, root).check()
    outcomes = warehouse.load_warehouse(store_for(spark, root), star.build_star_schema(raw))
    return warehouse.warehouse_report(spark, outcomes)


def report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run and store the three saved reports over the stored star schema."""
    store = _ensure_star(spark, root)
    return warehouse.run_reports(store, warehouse.saved_reports(store))


def rfm_view_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and replace the stored customer RFM table; returns it as stored."""
    store = _ensure_star(spark, root)
    warehouse.refresh_rfm(store, resume=False)
    return store.read(warehouse.RFM_TABLE)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four dashboard extracts; rows written per extract."""
    return warehouse.refresh_extracts(_ensure_star(spark, root))


def write_clustered_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store fact and orders clustered by order, and the RFM table by buyer."""
    store = _ensure_star(spark, root)  # stores each table once, clustered
    tables = ("fact_order_items", "dim_orders", warehouse.RFM_TABLE)
    rows = [(t, warehouse.CLUSTERING[t][0], store.current(t).row_count) for t in tables]
    return spark.createDataFrame(rows, "table_name string, cluster_column string, row_count bigint")


def overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored product dimension and return it as stored."""
    store = store_for(spark, root)
    outcome = warehouse.store_table(store, "dim_products", dim_products(spark, root))
    log.info("dim_products stored with %s rows", outcome.row_count)
    return store.read("dim_products")


def staging_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the six star tables as pipe-delimited text and load them back."""
    raw = _raw(spark, root).check()
    staging = f"{store_for(spark, root).root}/staging/{uuid.uuid4().hex}"
    return warehouse.staging_round_trip(spark, star.build_star_schema(raw), staging)


def _reject_inputs(raw: RawInputs) -> dict:
    return {
        "raw_orders": (raw.orders, "order_id", TIMESTAMP_COLUMNS["orders"]),
        "raw_reviews": (raw.reviews, "review_id", TIMESTAMP_COLUMNS["reviews"]),
        "raw_order_items": (raw.order_items, "order_id", TIMESTAMP_COLUMNS["order_items"]),
    }


def _run_start():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid timestamp fields and load the clean rows.

    The rejects are stored as the table ``load_rejects``; the three checked
    inputs are stored under ``clean/`` with the rejected fields set to NULL.
    Returns the stored rejects.
    """
    raw = _raw(spark, root).check()
    store = store_for(spark, root)
    store.write("load_rejects", rejects.timestamp_rejects(_reject_inputs(raw), _run_start()))
    for table, name in (("raw_orders", "orders"), ("raw_reviews", "reviews"), ("raw_order_items", "order_items")):
        store.write(f"clean/{table}", parse_timestamps(raw.table(name), TIMESTAMP_COLUMNS[name]))
    return store.read("load_rejects")


def latest_load_error(spark: SparkSession, root: str) -> DataFrame:
    """The most recent load reject of a fresh check of the dataset."""
    return rejects.latest_load_error(rejects.timestamp_rejects(_reject_inputs(_raw(spark, root)), _run_start()))


def streaming_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs kept current while order items arrive as a stream.

    Streams the dataset's item table into per-batch partial results in the
    dataset's store and returns the KPIs over everything processed. Progress
    belongs to the item files as they are: a rerun over the same files resumes,
    and after a file was added or replaced the job counts all of them anew.
    """
    raw = _raw(spark, root)
    items = dataset_manifest(root)["order_items"]
    run = f"{store_for(spark, root).root}/streams/sales_kpis-{input_fingerprint(spark, [items])[:16]}"
    return kpis.run_to_completion(spark, items, raw.orders, raw.customers, run)


def orders_exploration(spark: SparkSession, root: str) -> DataFrame:
    """The exploratory analyses as one job: each output stored whole, rows per output.

    Profiles the raw orders, then the status, score, category, state,
    category-revenue and delivery-versus-review outputs, in that order. One
    failing output does not stop the others.
    """
    steps = {
        "profile_schema": profile_schema, "null_counts": null_counts, "describe_columns": describe_columns,
        "distinct_counts": distinct_counts, "preview_orders": preview_orders,
        "order_status_distribution": order_status_distribution,
        "review_score_distribution": review_score_distribution,
        "top_product_categories": top_product_categories, "top_customer_states": top_customer_states,
        "top_category_revenue": top_category_revenue, "review_box_by_timeliness": review_box_by_timeliness,
    }
    builders = {name: (lambda job=job: job(spark, root)) for name, job in steps.items()}
    report = warehouse.run_reports(store_for(spark, root), builders, prefix="exploration")
    return report.withColumnRenamed("report_name", "output_name")


def describe_item_measures(spark: SparkSession, root: str) -> DataFrame:
    """Numeric describe of the raw item price and freight: count, mean, deviation, quartiles."""
    return profile.describe_numeric(_raw(spark, root).order_items, ["price", "freight_value"])


def frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent values of every text column of the nine raw inputs."""
    raw = _raw(spark, root)
    return profile.frequent_values({table: raw.table(name) for name, table in DATASET_TABLES.items()})


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each order's payments against the price and freight of its items."""
    raw = _raw(spark, root)
    return payments.payment_reconciliation(raw.table("orders", with_file_order=True), raw.order_items, raw.payments)


def delivery_review_effect(spark: SparkSession, root: str) -> DataFrame:
    """How strongly late delivery lowers review scores, also adjusted for buyer state and product category."""
    raw = _raw(spark, root)
    observed = effects.reviewed_deliveries(
        _dim_orders(raw), raw.reviews, raw.customers, raw.order_items, dim_products(spark, root)
    )
    return effects.delivery_review_effect(observed)
