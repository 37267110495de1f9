"""The saved SQL reports and the exploratory analyses, as DataFrame plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import line_revenue
from marketlens.operators.aggregates import value_counts
from marketlens.operators.ranking import top_k
from marketlens.session import ensure_checkpoint_dir
from marketlens.plans.expected_sql import ordered, ts, with_fact

KPI_LABEL = "KPIs"
STATE_LABEL = "Sales by State"


def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: revenue (price plus freight per row), distinct orders, average order value.

    A row with NULL price or freight adds nothing to revenue; canceled orders
    count; the average is revenue over distinct orders, NULL with no orders.
    """
    agg = fact.agg(
        F.sum(line_revenue()).cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
    )
    return agg.select(
        F.lit(KPI_LABEL).alias("analysis_type"),
        "total_revenue",
        "total_orders",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double"))
        .alias("average_order_value"),
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per purchase month, and their change from the month before.

    Every month from the first to the last purchase has a row, those without
    sales included. Items without a purchase time have a row of their own, with
    NULL month and no changes. A row with NULL price or freight adds no revenue.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    # One row a month, stored, since the months before and the calendar read it again.
    sold = fact.groupBy(month.alias("purchase_month")).agg(
        F.sum(line_revenue()).alias("_revenue"), F.count_distinct("order_id").alias("_orders")
    ).checkpoint(eager=True)
    span = sold.agg(F.min("purchase_month").alias("first"), F.max("purchase_month").alias("last"))
    calendar = span.where("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("purchase_month")
    ).union(sold.where("purchase_month is null").select("purchase_month"))
    matches = calendar["purchase_month"].eqNullSafe(sold["purchase_month"])
    months = calendar.join(sold, matches, "left").select(
        calendar["purchase_month"],
        F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
    ).withColumn("average_order_value", F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")))
    before = months.where("purchase_month is not null").select(
        F.add_months("purchase_month", 1).alias("purchase_month"),
        *(F.col(c).alias(f"_{c}") for c in ("total_revenue", "total_orders", "average_order_value")),
    )
    change = (F.col("total_revenue") - F.col("_total_revenue")).cast("decimal(38,2)")
    return months.join(before, "purchase_month", "left").select(
        "purchase_month", "total_revenue", "total_orders", "average_order_value",
        change.alias("revenue_change"),
        (F.col("total_orders") - F.col("_total_orders")).alias("orders_change"),
        (F.col("average_order_value") - F.col("_average_order_value")).alias("average_order_value_change"),
        F.try_divide(change.cast("double"), F.col("_total_revenue").cast("double")).alias("revenue_growth"),
    )


def sales_by_state(fact: DataFrame, dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """Top states by revenue, each fact row counted once per address of its buyer.

    Revenue is summed per buyer before the address join, so the fan-out join
    runs at buyer grain instead of item grain; sums distribute, so the
    totals are the same as joining every item row.
    """
    per_buyer = fact.groupBy("customer_unique_id").agg(F.sum(line_revenue()).alias("_rev"))
    joined = per_buyer.join(dim_customers.select("customer_unique_id", "customer_state"), "customer_unique_id")
    per_state = joined.groupBy("customer_state").agg(
        F.sum("_rev").cast("decimal(38,2)").alias("total_revenue")
    )
    top = top_k(per_state, [F.col("total_revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()], k)
    return top.select(F.lit(STATE_LABEL).alias("analysis_type"), "customer_state", "total_revenue")


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Raw order rows per status; repeated rows and later versions each count."""
    return value_counts(orders, "order_status", "order_count")


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Raw review rows per score."""
    return value_counts(reviews, "review_score", "review_count")


def top_product_categories(products: DataFrame, k: int = 10) -> DataFrame:
    """Raw (untranslated) category names with the most product rows."""
    counts = value_counts(products, "product_category_name", "product_count")
    return top_k(counts, [F.col("product_count").desc(), F.col("product_category_name").asc()], k)


def top_customer_states(customers: DataFrame, k: int = 15) -> DataFrame:
    """States with the most raw customer rows (rows, not people)."""
    counts = value_counts(customers, "customer_state", "customer_count")
    return top_k(counts, [F.col("customer_count").desc(), F.col("customer_state").asc()], k)


def top_category_revenue(items: DataFrame, products: DataFrame, translation: DataFrame, k: int = 10) -> DataFrame:
    """English categories with the highest item price totals, freight excluded.

    Prices are summed per product first (map-side combine, so hot products do
    not skew the join), then joined to every listing of the product and to
    the translation; untranslated and NULL categories drop out.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("price").alias("_price")
    )
    listed = per_product.join(products.select("product_id", "product_category_name"), "product_id")
    lookup = translation.select("product_category_name", "product_category_name_english")
    named = listed.join(lookup, "product_category_name")
    per_cat = named.groupBy("product_category_name_english").agg(
        F.sum("_price").cast("decimal(38,2)").alias("revenue")
    )
    return top_k(
        per_cat, [F.col("revenue").desc_nulls_last(), F.col("product_category_name_english").asc()], k
    )


def category_review_scores(fact: DataFrame, dim_products: DataFrame, review_rollup: DataFrame) -> DataFrame:
    """Per product category: orders containing it, reviewed orders and their mean review.

    Categories are those of the product dimension (English where a
    translation exists, NULL as its own group). An order counts once per
    category however many of its items fall in it; ``mean_review`` is the
    mean of the per-order review means over the reviewed orders. The fact is
    reduced to distinct (product, order) pairs before the product join, so
    hot products combine map-side.
    """
    pairs = fact.select("product_id", "order_id").distinct()
    named = pairs.join(dim_products.select("product_id", "product_category_name"), "product_id")
    per_order = named.select("product_category_name", "order_id").distinct()
    rated = per_order.join(review_rollup.select("order_id", "review_mean"), "order_id", "left")
    return rated.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("review_mean").alias("reviewed_orders"),
        F.avg("review_mean").alias("mean_review"),
    )


# Expected results as DuckDB SQL, stating what the reports return, for the tests.

SALES_KPIS_SQL = with_fact("""
SELECT 'KPIs' AS analysis_type, sum(price + freight_value)::DECIMAL(38,2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       sum(price + freight_value)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM fact
""")

SALES_BY_STATE_SQL = with_fact("""
SELECT 'Sales by State' AS analysis_type, c.customer_state,
       sum(f.price + f.freight_value)::DECIMAL(38,2) AS total_revenue
FROM fact f JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id
GROUP BY c.customer_state ORDER BY total_revenue DESC NULLS LAST, c.customer_state NULLS LAST LIMIT 10
""")

ORDER_STATUS_DISTRIBUTION_SQL = (
    "SELECT order_status, count(*) AS order_count FROM raw_orders "
    "WHERE order_status IS NOT NULL GROUP BY order_status"
)

REVIEW_SCORE_DISTRIBUTION_SQL = (
    "SELECT review_score, count(*) AS review_count FROM raw_reviews "
    "WHERE review_score IS NOT NULL GROUP BY review_score"
)

TOP_PRODUCT_CATEGORIES_SQL = (
    "SELECT product_category_name, count(*) AS product_count FROM raw_products "
    "WHERE product_category_name IS NOT NULL GROUP BY product_category_name "
    "ORDER BY product_count DESC, product_category_name LIMIT 10"
)

TOP_CUSTOMER_STATES_SQL = (
    "SELECT customer_state, count(*) AS customer_count FROM raw_customers "
    "WHERE customer_state IS NOT NULL GROUP BY customer_state "
    "ORDER BY customer_count DESC, customer_state LIMIT 15"
)

TOP_CATEGORY_REVENUE_SQL = """
SELECT t.product_category_name_english, sum(i.price)::DECIMAL(38,2) AS revenue
FROM raw_order_items i
JOIN raw_products p ON i.product_id = p.product_id
JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY t.product_category_name_english
ORDER BY revenue DESC NULLS LAST, t.product_category_name_english LIMIT 10
"""

_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
)

PROFILE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count({c}) AS non_null_count, count(*) AS row_count FROM raw_orders"
    for i, c in enumerate(_ORDER_COLUMNS)
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM raw_orders"
    for c in _ORDER_COLUMNS
)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM raw_orders" for c in _ORDER_COLUMNS
)

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT count({c}) FROM raw_orders) AS count,
       (SELECT count(DISTINCT {c}) FROM raw_orders) AS unique,
       (SELECT {c} FROM raw_orders WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM raw_orders WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in _ORDER_COLUMNS
)

PREVIEW_ORDERS_SQL = f"""
SELECT rn::INT AS row_number, {", ".join(_ORDER_COLUMNS)} FROM {ordered('raw_orders')} ORDER BY rn LIMIT 5
"""

DESCRIBE_ITEM_MEASURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM raw_order_items"""
    for c in ("price", "freight_value")
)

ORDERS_EXPLORATION_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, 'ok' AS status, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in (
        ("profile_schema", PROFILE_SCHEMA_SQL), ("null_counts", NULL_COUNTS_SQL),
        ("describe_columns", DESCRIBE_COLUMNS_SQL), ("distinct_counts", DISTINCT_COUNTS_SQL),
        ("preview_orders", PREVIEW_ORDERS_SQL), ("order_status_distribution", ORDER_STATUS_DISTRIBUTION_SQL),
        ("review_score_distribution", REVIEW_SCORE_DISTRIBUTION_SQL),
        ("top_product_categories", TOP_PRODUCT_CATEGORIES_SQL), ("top_customer_states", TOP_CUSTOMER_STATES_SQL),
        ("top_category_revenue", TOP_CATEGORY_REVENUE_SQL),
        ("review_box_by_timeliness",
         "SELECT DISTINCT CASE WHEN (CASE WHEN d IS NULL OR e IS NULL THEN NULL ELSE "
         "floor(date_diff('microsecond', e, d) / 86400000000) END) > 0 THEN 'Delayed' ELSE 'On-Time or Early' END "
         "FROM (SELECT o.order_id, " + ts("o.order_delivered_customer_date") + " AS d, "
         + ts("o.order_estimated_delivery_date") + " AS e FROM raw_orders o JOIN raw_reviews r "
         "ON o.order_id = r.order_id WHERE r.review_score IS NOT NULL)"),
    )
)

CATEGORY_REVIEW_SCORES_SQL = with_fact("""
, first_product AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rn) AS k
                 FROM (SELECT *, row_number() OVER () AS rn FROM raw_products))
  WHERE k = 1 AND product_id IS NOT NULL
), dim_products AS (
  SELECT f.product_id, coalesce(t.product_category_name_english, f.product_category_name) AS product_category_name
  FROM first_product f LEFT JOIN category_translation t ON f.product_category_name = t.product_category_name
), per_order AS (
  SELECT DISTINCT d.product_category_name, f.order_id
  FROM fact f JOIN dim_products d ON f.product_id = d.product_id
)
SELECT p.product_category_name, count(*) AS order_count, count(r.review_mean) AS reviewed_orders,
       avg(r.review_mean) AS mean_review
FROM per_order p LEFT JOIN rev r ON r.order_id = p.order_id
GROUP BY p.product_category_name
""")
