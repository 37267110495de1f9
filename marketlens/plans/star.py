"""Star-schema builders: five dimensions, the order rollups and the item-grain fact.

Plans are lazy DataFrames. Joins on ``order_id`` share one hash
partitioning, so the payment and review rollups (each aggregated map-side
first) join the items without further exchanges. Whether a lookup is broadcast
is the planner's choice, from its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import (
    cast_integers,
    distinct_rows,
    fill_missing,
    keep_first,
    parse_timestamps,
    truncate_strings,
)
from marketlens.schemas import STORED_SCHEMAS, TEXT_WIDTHS, TIMESTAMP_COLUMNS
from marketlens.sources.raw import FILE_ORDER, RawInputs
from marketlens.plans.expected_sql import cut as _cut, ordered as _ordered, ts as _ts, with_fact as _with_fact

PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def _declared(df: DataFrame, table: str) -> DataFrame:
    schema = STORED_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dim_customers(customers: DataFrame, one_per_customer: bool = False) -> DataFrame:
    """Distinct (person, zip prefix, city, state), compared exactly, after width cuts.

    A person with two addresses keeps two rows. With ``one_per_customer``
    (``customers`` must then carry the scan's file-order column) each person
    keeps only the address of their first row in file order.
    """
    cut = truncate_strings(customers, TEXT_WIDTHS["dim_customers"])
    cols = list(STORED_SCHEMAS["dim_customers"].names)
    if one_per_customer:
        return _declared(keep_first(cut, ["customer_unique_id"], FILE_ORDER, cols), "dim_customers")
    return _declared(distinct_rows(cut, cols), "dim_customers")


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category where the raw name has an exact translation, else the raw name."""
    lookup = translation.select(
        F.col("product_category_name").alias("_raw_name"),
        F.col("product_category_name_english").alias("_english"),
    )
    joined = products.join(lookup, products["product_category_name"] == lookup["_raw_name"], "left")
    return joined.withColumn(
        "product_category_name", F.coalesce(F.col("_english"), F.col("product_category_name"))
    ).drop("_raw_name", "_english")


def dim_products(products_ordered: DataFrame, translation: DataFrame) -> DataFrame:
    """First listing per product in file order, English category, zero-filled int measures.

    ``products_ordered`` must carry the scan's file-order column.
    """
    first = keep_first(
        products_ordered, ["product_id"], FILE_ORDER,
        ["product_id", "product_category_name", *PRODUCT_MEASURES],
    )
    translated = translate_categories(first, translation)
    filled = cast_integers(fill_missing(translated, {c: 0.0 for c in PRODUCT_MEASURES}), PRODUCT_MEASURES)
    return _declared(truncate_strings(filled, TEXT_WIDTHS["dim_products"]), "dim_products")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct (seller, zip prefix, city, state), compared exactly, after width cuts."""
    cut = truncate_strings(sellers, TEXT_WIDTHS["dim_sellers"])
    return _declared(distinct_rows(cut, list(STORED_SCHEMAS["dim_sellers"].names)), "dim_sellers")


def dim_geolocation(geolocation_ordered: DataFrame) -> DataFrame:
    """The first observed point of each zip prefix in file order, not a centroid."""
    first = keep_first(
        geolocation_ordered, ["geolocation_zip_code_prefix"], FILE_ORDER,
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
    )
    return _declared(first, "dim_geolocation")


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Raw orders with their five timestamp texts parsed leniently."""
    return parse_timestamps(orders, TIMESTAMP_COLUMNS["orders"])


def parse_review_times(reviews: DataFrame) -> DataFrame:
    """Raw reviews with their two timestamp texts parsed leniently."""
    return parse_timestamps(reviews, TIMESTAMP_COLUMNS["reviews"])


def dim_orders(orders_ordered: DataFrame) -> DataFrame:
    """First row per order in file order with customer, status and parsed times.

    Orders without items are included; a later row with another status is ignored.
    """
    cols = list(STORED_SCHEMAS["dim_orders"].names)
    first = keep_first(orders_ordered, ["order_id"], FILE_ORDER, cols)
    parsed = parse_order_times(first)
    return _declared(truncate_strings(parsed, TEXT_WIDTHS["dim_orders"]), "dim_orders")


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Per order: total value, most installments, most frequent payment type.

    Ties of the most frequent type go to the smallest text; NULL when all
    types are NULL. Every row counts, repeated rows included. Rows are first
    counted per (order, type) with a map-side combine; per order, the type
    with the smallest (-count, type) pair is the mode. Both levels
    combine map-side, so a hot order collapses before the shuffle.
    """
    per_type = payments.where(F.col("order_id").isNotNull()).groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("payment_value").alias("_value"),
        F.max("payment_installments").alias("_installments"),
    )
    ranked = F.when(
        F.col("payment_type").isNotNull(),
        F.struct((-F.col("_n")).alias("neg_count"), F.col("payment_type").alias("type")),
    )
    return per_type.groupBy("order_id").agg(
        F.coalesce(F.sum("_value"), F.lit(0)).cast("decimal(20,2)").alias("payment_value"),
        F.max("_installments").alias("payment_installments"),
        F.min(ranked)["type"].alias("payment_type"),
    )


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score over all its rows and that mean truncated to an integer."""
    return reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg("review_score").alias("review_mean")
    ).withColumn("review_score", F.col("review_mean").cast("smallint"))


def join_order_items(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Raw orders to their customer rows, then to their items; every match counts."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    c = customers.select("customer_id", "customer_unique_id")
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    return o.join(c, "customer_id").join(i, "order_id")


def fact_order_items(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Fact at order-item grain with buyer, purchase time, money and order rollups.

    Joins the raw orders, so a repeated order row repeats its items. The
    order's payment rollup and truncated mean review repeat on each item;
    orders without payments get 0.00, 0 installments and a NULL type, and
    orders without reviews get score 0. No status filter is applied.
    """
    base = join_order_items(parse_order_times(orders), customers, items)
    pay = summarize_payments(payments)
    rev = summarize_reviews(reviews).select("order_id", "review_score")
    fact = base.join(pay, "order_id", "left").join(rev, "order_id", "left")
    fact = fill_missing(
        fact.withColumn("payment_value", F.col("payment_value").cast("decimal(10,2)")),
        {"payment_value": 0, "payment_installments": 0, "review_score": 0},
    )
    return _declared(fact, "fact_order_items")


def fact_from_inputs(raw: RawInputs) -> DataFrame:
    """The fact built from a run's raw inputs."""
    return fact_order_items(raw.orders, raw.customers, raw.order_items, raw.payments, raw.reviews)


#: What builds each star-schema table from a run's raw inputs, in load order.
TABLE_BUILDERS: dict[str, Callable[[RawInputs], DataFrame]] = {
    "dim_customers": lambda raw: dim_customers(raw.customers),
    "dim_products": lambda raw: dim_products(raw.table("products", with_file_order=True), raw.category_translation),
    "dim_sellers": lambda raw: dim_sellers(raw.sellers),
    "dim_geolocation": lambda raw: dim_geolocation(raw.table("geolocation", with_file_order=True)),
    "dim_orders": lambda raw: dim_orders(raw.table("orders", with_file_order=True)),
    "fact_order_items": fact_from_inputs,
}


def build_star_schema(raw: RawInputs) -> dict[str, DataFrame]:
    """The six star-schema tables of one run as lazy DataFrames, in load order."""
    return {name: build(raw) for name, build in TABLE_BUILDERS.items()}


def orders_without_items(orders_ordered: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders the item-grain fact drops, with the reason and first-row status.

    ``no_items`` when no item row has the order id, else ``no_customer`` when
    none of the order's customer ids has a customer row. Both checks are
    semi/anti joins, so nothing fans out.
    """
    first = keep_first(orders_ordered, ["order_id"], FILE_ORDER, ["order_id", "order_status"])
    item_ids = items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    with_customer = (
        orders_ordered.select("order_id", "customer_id")
        .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
        .select("order_id").distinct()
    )
    no_items = first.join(item_ids, "order_id", "left_anti").withColumn("reason", F.lit("no_items"))
    has_items = first.join(item_ids, "order_id", "left_semi")
    no_customer = has_items.join(with_customer, "order_id", "left_anti").withColumn(
        "reason", F.lit("no_customer")
    )
    return no_items.unionByName(no_customer).select("order_id", "order_status", "reason")


# Expected results as DuckDB SQL, stating what the builders return, for the tests.

DIM_CUSTOMERS_SQL = _with_fact("SELECT * FROM dim_customers")

DIM_PRODUCTS_SQL = f"""
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rn) AS k FROM {_ordered('raw_products')})
  WHERE k = 1 AND product_id IS NOT NULL
), named AS (
  SELECT f.*, coalesce(t.product_category_name_english, f.product_category_name) AS category
  FROM first f LEFT JOIN category_translation t ON f.product_category_name = t.product_category_name
)
SELECT product_id, {_cut('category', 256)} AS product_category_name,
       trunc(coalesce(product_weight_g, 0))::INT AS product_weight_g,
       trunc(coalesce(product_length_cm, 0))::INT AS product_length_cm,
       trunc(coalesce(product_height_cm, 0))::INT AS product_height_cm,
       trunc(coalesce(product_width_cm, 0))::INT AS product_width_cm
FROM named
"""

DIM_SELLERS_SQL = f"""
SELECT DISTINCT {_cut('seller_id', 32)} AS seller_id, seller_zip_code_prefix,
       {_cut('seller_city', 256)} AS seller_city, {_cut('seller_state', 2)} AS seller_state
FROM raw_sellers
"""

DIM_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY rn) AS k
  FROM {_ordered('raw_geolocation')}
) WHERE k = 1 AND geolocation_zip_code_prefix IS NOT NULL
"""

DIM_ORDERS_SQL = _with_fact("SELECT * FROM dim_orders")

FACT_ORDER_ITEMS_SQL = _with_fact("SELECT * FROM fact")

SUMMARIZE_PAYMENTS_SQL = _with_fact(
    "SELECT pay.order_id, pay.payment_value, pay.payment_installments, pay_mode.payment_type "
    "FROM pay LEFT JOIN pay_mode ON pay.order_id = pay_mode.order_id"
)

SUMMARIZE_REVIEWS_SQL = _with_fact("SELECT order_id, review_mean, review_score FROM rev")

ORDERS_WITHOUT_ITEMS_SQL = f"""
WITH first AS (
  SELECT order_id, order_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rn) AS k FROM {_ordered('raw_orders')}
  ) WHERE k = 1 AND order_id IS NOT NULL
)
SELECT f.order_id, f.order_status,
       CASE WHEN NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = f.order_id) THEN 'no_items'
            ELSE 'no_customer' END AS reason
FROM first f
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = f.order_id)
   OR NOT EXISTS (SELECT 1 FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
                  WHERE o.order_id = f.order_id)
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id, {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_ts('order_approved_at')} AS order_approved_at,
       {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM raw_orders
"""

PARSE_REVIEW_TIMESTAMPS_SQL = f"""
SELECT review_id, order_id, {_ts('review_creation_date')} AS review_creation_date,
       {_ts('review_answer_timestamp')} AS review_answer_timestamp
FROM raw_reviews
"""

TRUNCATE_DECLARED_WIDTHS_SQL = f"""
SELECT {_cut('customer_id', 32)} AS customer_id, {_cut('customer_unique_id', 32)} AS customer_unique_id,
       customer_zip_code_prefix, {_cut('customer_city', 256)} AS customer_city,
       {_cut('customer_state', 2)} AS customer_state
FROM raw_customers
"""
