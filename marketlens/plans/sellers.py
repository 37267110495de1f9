"""The seller portal's extract: what each seller sells, where to, and their share of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import delivery_timeline, seconds_between
from marketlens.operators.cleaning import keep_first, parse_timestamps
from marketlens.plans.delivery import DELIVERY_DELAY_DAYS_SQL
from marketlens.plans.expected_sql import ordered, ts, with_fact
from marketlens.plans.star import DIM_PRODUCTS_SQL
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.raw import FILE_ORDER

PERSON = "customer_unique_id"


def seller_dashboard_extract(
    fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, dim_orders: DataFrame
) -> DataFrame:
    """Revenue, orders and market share per seller and product category, buyer state and delivery class.

    The fact is read once: each (seller, order, product) gets its members of
    all three dimensions, then one row per member. An item counts once in each
    state where its buyer has an address. The share is the seller's part of all
    sellers' revenue for the same member, NULL where that is 0.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    spent = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    sold = fact.groupBy("order_id", "seller_id", "product_id", PERSON).agg(F.sum(spent).alias("_spent"))
    classes = dim_orders.select(
        "order_id",
        delivery_timeline("order_delivered_customer_date", "order_estimated_delivery_date").alias("_class"),
    )
    # A set of structs keeps an address without a state as a member of its own.
    homes = dim_customers.groupBy(PERSON).agg(F.collect_set(F.struct("customer_state")).alias("_homes"))
    categories = dim_products.select("product_id", F.col("product_category_name").alias("_category"))

    def member(dimension: str, value) -> F.Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("member"))

    members = F.concat(
        F.array(member("product_category", F.col("_category")), member("delivery_timeline", F.col("_class"))),
        F.transform(F.coalesce("_homes", F.array()), lambda home: member("customer_state", home["customer_state"])),
    )
    per_seller = (
        sold.join(classes, "order_id", "left").join(homes, PERSON, "left").join(categories, "product_id", "left")
        .select("seller_id", "order_id", "_spent", F.explode(members).alias("_of"))
        .groupBy("seller_id", "_of.dimension", "_of.member")
        .agg(F.sum("_spent").cast("decimal(38,2)").alias("total_revenue"),
             F.count_distinct("order_id").alias("total_orders"))
        .checkpoint(eager=True)  # read again for the members' totals
    )
    totals = per_seller.groupBy(F.col("dimension").alias("_dimension"), F.col("member").alias("_member")).agg(
        F.sum("total_revenue").cast("double").alias("_all")
    )
    same = (F.col("dimension") == F.col("_dimension")) & F.col("member").eqNullSafe(F.col("_member"))
    return per_seller.join(totals, same).select(
        "seller_id", "dimension", "member", "total_revenue", "total_orders",
        F.try_divide(F.col("total_revenue").cast("double"), "_all").alias("market_share"),
    )


def late_shipment_audit(items: DataFrame, orders_ordered: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit, and by how many days on average.

    Copies of an item count once. The order's first row in file order tells when it was handed over; items
    without both times are neither shipped nor late.
    """
    handed = parse_timestamps(
        keep_first(orders_ordered, ["order_id"], FILE_ORDER, ["order_id", "order_delivered_carrier_date"]),
        ["order_delivered_carrier_date"],
    )
    own = parse_timestamps(items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date").distinct(), ["shipping_limit_date"])
    timed = own.join(handed, "order_id", "left").withColumn(
        "_past", seconds_between("shipping_limit_date", "order_delivered_carrier_date")
    )
    late = F.col("_past") > 0
    return timed.groupBy("seller_id").agg(
        F.count("*").alias("item_count"), F.count("_past").alias("shipped_items"), F.count_if(late).alias("late_items"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("late_orders"),
        F.try_divide(F.count_if(late).cast("double"), F.count("_past")).alias("late_share"),
        F.avg(F.when(late, F.col("_past") / 86400)).alias("mean_days_late"),
    )


# Expected results as DuckDB SQL, for the tests.

LATE_SHIPMENT_AUDIT_SQL = f"""
WITH handed AS (
  SELECT order_id, {ts('order_delivered_carrier_date')} AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rn) AS k FROM {ordered('raw_orders')}) WHERE k = 1
), items AS (
  SELECT i.order_id, i.order_item_id, any_value(seller_id) AS seller_id,
         date_diff('second', any_value({ts('shipping_limit_date')}), any_value(t)) AS past
  FROM raw_order_items i LEFT JOIN handed USING (order_id) GROUP BY i.order_id, i.order_item_id
)
SELECT seller_id, count(*) AS item_count, count(past) AS shipped_items, count(*) FILTER (past > 0) AS late_items,
       count(DISTINCT order_id) FILTER (past > 0) AS late_orders,
       count(*) FILTER (past > 0) / nullif(count(past), 0)::DOUBLE AS late_share, avg(past / 86400.0) FILTER (past > 0) AS mean_days_late
FROM items GROUP BY seller_id
"""

SELLER_DASHBOARD_EXTRACT_SQL = with_fact(f"""
, products AS ({DIM_PRODUCTS_SQL}), classes AS ({DELIVERY_DELAY_DAYS_SQL}),
homes AS (SELECT DISTINCT customer_unique_id, customer_state FROM dim_customers),
members AS (
  SELECT fact.*, 'product_category' AS dimension, product_category_name AS member
  FROM fact LEFT JOIN products USING (product_id)
  UNION ALL SELECT fact.*, 'customer_state', customer_state FROM fact JOIN homes USING (customer_unique_id)
  UNION ALL SELECT fact.*, 'delivery_timeline', delivery_timeline FROM fact LEFT JOIN classes USING (order_id)
), sums AS (
  SELECT seller_id, dimension, member, count(DISTINCT order_id) AS total_orders,
         sum(coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(38,2) AS total_revenue
  FROM members GROUP BY ALL
)
SELECT seller_id, dimension, member, total_revenue, total_orders,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY dimension, member)::DOUBLE, 0) AS market_share
FROM sums
""")
