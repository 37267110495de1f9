"""Answers from summaries: returning buyers from monthly sketches, and a cube of sales with its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import delivery_timeline
from marketlens.plans.delivery import DELIVERY_DELAY_DAYS_SQL
from marketlens.plans.expected_sql import with_fact
from marketlens.plans.star import DIM_PRODUCTS_SQL
from marketlens.session import ensure_checkpoint_dir

PERSON = "customer_unique_id"
#: Binary logarithm of the entries that a sketch keeps: estimates are about 1% off, at 128 kB a sketch at most.
SKETCH_SIZE = 14
DIMENSIONS = ("product_category", "customer_state", "delivery_timeline")


def monthly_buyers(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One sketch of distinct buyers per customer_state and month; a buyer counts in each state of theirs."""
    homes = dim_customers.select(PERSON, "customer_state").distinct()
    active = fact.select(PERSON, F.trunc("order_purchase_timestamp", "month").alias("month")).where("month is not null").distinct()
    return active.join(homes, PERSON).groupBy("customer_state", "month").agg(F.theta_sketch_agg(PERSON, SKETCH_SIZE).alias("buyers"))


def returning_buyers_by_quarter(monthly: DataFrame) -> DataFrame:
    """Estimated buyers of a quarter who also buy in a later one, per state, from ``monthly_buyers`` alone."""
    quarters = monthly.groupBy("customer_state", F.trunc("month", "quarter").alias("quarter")).agg(
        F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers")
    )
    first = quarters.select("customer_state", F.col("quarter").alias("first_quarter"), F.col("buyers").alias("_a"))
    second = quarters.select("customer_state", F.col("quarter").alias("second_quarter"), F.col("buyers").alias("_b"))
    return first.join(second, "customer_state").where("first_quarter < second_quarter").select(
        "customer_state", "first_quarter", "second_quarter",
        F.theta_sketch_estimate("_a").alias("first_buyers"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("returning_buyers"),
        F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_SIZE)).alias("either_buyers"),
    )


def sales_cube(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, dim_orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders for every subset of DIMENSIONS, subtotals and total included.

    The fact is read once and reduced to (order, buyer, category). A buyer with addresses in two
    states counts in both, so only subsets with a state are computed from rows repeated per
    state; ``grouped_by`` tells a subtotal from a NULL member.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    spent = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    timeline = delivery_timeline("order_delivered_customer_date", "order_estimated_delivery_date")
    sold = (
        fact.groupBy("order_id", "product_id", PERSON).agg(F.sum(spent).alias("_spent"))
        .join(dim_products.select("product_id", F.col("product_category_name").alias("product_category")), "product_id", "left")
        .groupBy("order_id", PERSON, "product_category").agg(F.sum("_spent").alias("_spent"))
        .join(dim_orders.select("order_id", timeline.alias("delivery_timeline")), "order_id", "left")
        .checkpoint(eager=True)
    )
    homes = dim_customers.select(PERSON, "customer_state").distinct()

    def sums(rows: DataFrame, dimensions: list[str], always: list[str]) -> DataFrame:
        chosen = [[*always, *(d for i, d in enumerate(dimensions) if bits >> i & 1)] for bits in range(2 ** len(dimensions))]
        names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS if d in (*always, *dimensions)])
        return rows.groupingSets([[F.col(c) for c in s] for s in chosen], *[F.col(c) for c in (*always, *dimensions)]).agg(
            names.alias("grouped_by"),
            F.sum("_spent").cast("decimal(38,2)").alias("total_revenue"), F.count_distinct("order_id").alias("total_orders"),
        )

    others = ["product_category", "delivery_timeline"]
    stateless = sums(sold, others, []).withColumn("customer_state", F.lit(None).cast("string")).where("total_orders > 0")
    return sums(sold.join(homes, PERSON), others, ["customer_state"]).unionByName(stateless).select(
        F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by"), *DIMENSIONS,
        "total_revenue", "total_orders", (F.col("total_revenue").cast("double") / F.col("total_orders")).alias("average_order_value"),
    )


# Expected results as DuckDB SQL, for the tests.

EXACT_RETURNING_BUYERS_SQL = with_fact("""
, active AS (
  SELECT DISTINCT customer_state, customer_unique_id AS buyer, date_trunc('quarter', order_purchase_timestamp)::DATE AS quarter
  FROM fact JOIN dim_customers USING (customer_unique_id) WHERE order_purchase_timestamp IS NOT NULL
), sizes AS (SELECT customer_state, quarter, count(*) AS n FROM active GROUP BY ALL
), shared AS (
  SELECT a.customer_state, a.quarter AS q1, b.quarter AS q2, count(*) AS n
  FROM active a JOIN active b ON a.customer_state = b.customer_state AND a.buyer = b.buyer AND a.quarter < b.quarter GROUP BY ALL
)
SELECT a.customer_state, a.quarter AS first_quarter, b.quarter AS second_quarter, a.n AS first_buyers,
       coalesce(s.n, 0) AS returning_buyers, a.n + b.n - coalesce(s.n, 0) AS either_buyers
FROM sizes a JOIN sizes b ON a.customer_state = b.customer_state AND a.quarter < b.quarter
LEFT JOIN shared s ON s.customer_state = a.customer_state AND s.q1 = a.quarter AND s.q2 = b.quarter
""")


def _subset_sql(dimensions: tuple[str, ...]) -> str:
    source = "sold JOIN homes USING (customer_unique_id)" if "customer_state" in dimensions else "sold"
    columns = ", ".join(d if d in dimensions else f"NULL::VARCHAR AS {d}" for d in DIMENSIONS)
    return f"""
SELECT '{",".join(dimensions) or "total"}' AS grouped_by, {columns}, sum(spent)::DECIMAL(38,2) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, sum(spent)::DOUBLE / count(DISTINCT order_id) AS average_order_value
FROM {source} GROUP BY ALL HAVING count(*) > 0"""


SALES_CUBE_SQL = with_fact(
    f""", products AS ({DIM_PRODUCTS_SQL}), classes AS ({DELIVERY_DELAY_DAYS_SQL}),
homes AS (SELECT DISTINCT customer_unique_id, customer_state FROM dim_customers),
sold AS (
  SELECT order_id, customer_unique_id, product_category_name AS product_category, delivery_timeline,
         coalesce(price, 0) + coalesce(freight_value, 0) AS spent
  FROM fact LEFT JOIN products USING (product_id) LEFT JOIN classes USING (order_id)
)"""
    + " UNION ALL ".join(_subset_sql(tuple(d for i, d in enumerate(DIMENSIONS) if bits >> i & 1)) for bits in range(8))
)
