"""Customer states: where their buyers live and how their revenue grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.aggregates import mean_coordinates
from marketlens.plans.expected_sql import ordered, with_fact
from marketlens.session import ensure_checkpoint_dir

PERSON = "customer_unique_id"


def state_coordinates(dim_customers: DataFrame, dim_geolocation: DataFrame) -> DataFrame:
    """Map point of each state: the mean point of the zips where its buyers live.

    Each zip weighs the same however many buyers it has. Zips without a point
    don't count; a state that has only such zips keeps NULL coordinates.
    """
    return mean_coordinates(
        dim_customers, ["customer_state"], "customer_zip_code_prefix", dim_geolocation, "geolocation_zip_code_prefix"
    )


def state_sales_growth(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Each state's revenue per quarter against the same quarter a year earlier.

    Every state has a row for every quarter from the first to the last
    purchase, 0.00 where it sold nothing. A buyer with addresses in two states
    counts in both, once each. Items without a purchase time are left out.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    quarter = F.to_date(F.date_trunc("quarter", "order_purchase_timestamp"))
    spent = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    per_buyer = fact.where("order_purchase_timestamp is not null").groupBy(PERSON, quarter.alias("quarter_start")).agg(
        F.sum(spent).alias("_spent")
    )
    # One row per state and quarter, stored, since the calendar reads it again.
    sold = (
        per_buyer.join(dim_customers.select(PERSON, "customer_state").distinct(), PERSON)
        .groupBy("customer_state", "quarter_start").agg(F.sum("_spent").alias("_revenue"))
        .checkpoint(eager=True)
    )
    first, last = (sold.agg(edge("quarter_start")).scalar() for edge in (F.min, F.max))
    calendar = sold.select("customer_state").distinct().select(
        "customer_state", F.explode(F.sequence(first, last, F.expr("interval 3 months"))).alias("quarter_start")
    )
    matches = calendar["customer_state"].eqNullSafe(sold["customer_state"]) & (
        calendar["quarter_start"] == sold["quarter_start"]
    )
    revenue = F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)")
    a_year_before = F.lag("total_revenue", 4).over(Window.partitionBy("customer_state").orderBy("quarter_start"))
    quarters = calendar.join(sold, matches, "left").select(
        calendar["customer_state"], calendar["quarter_start"], revenue.alias("total_revenue")
    ).withColumn("previous_year_revenue", a_year_before)
    change = (F.col("total_revenue") - F.col("previous_year_revenue")).cast("double")
    return quarters.withColumn("revenue_growth", F.try_divide(change, F.col("previous_year_revenue").cast("double")))


# Expected results as DuckDB SQL, for the tests.

STATE_COORDINATES_SQL = with_fact(f"""
, points AS (
  SELECT geolocation_zip_code_prefix AS zip, arg_min(geolocation_lat, rn) AS lat, arg_min(geolocation_lng, rn) AS lng
  FROM {ordered('raw_geolocation')} WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY ALL
)
SELECT customer_state, count(zip) AS zip_count, avg(lat) AS geolocation_lat, avg(lng) AS geolocation_lng
FROM (SELECT DISTINCT customer_state, customer_zip_code_prefix FROM dim_customers)
LEFT JOIN points ON zip = customer_zip_code_prefix GROUP BY customer_state
""")

STATE_SALES_GROWTH_SQL = with_fact("""
, dated AS (
  SELECT date_trunc('quarter', order_purchase_timestamp)::DATE AS q, customer_unique_id,
         coalesce(price, 0) + coalesce(freight_value, 0) AS spent
  FROM fact WHERE order_purchase_timestamp IS NOT NULL
), homes AS (SELECT DISTINCT customer_unique_id, customer_state FROM dim_customers),
sold AS (SELECT customer_state, q, sum(spent) AS revenue FROM dated JOIN homes USING (customer_unique_id) GROUP BY ALL),
quarters AS (SELECT unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH))::DATE AS q FROM dated),
filled AS (
  SELECT s.customer_state, quarters.q, coalesce(sold.revenue, 0)::DECIMAL(38,2) AS revenue
  FROM (SELECT DISTINCT customer_state FROM sold) s CROSS JOIN quarters
  LEFT JOIN sold ON sold.customer_state IS NOT DISTINCT FROM s.customer_state AND sold.q = quarters.q
)
SELECT now.customer_state, now.q AS quarter_start, now.revenue AS total_revenue, old.revenue AS previous_year_revenue,
       (now.revenue - old.revenue)::DOUBLE / nullif(old.revenue::DOUBLE, 0) AS revenue_growth
FROM filled now LEFT JOIN filled old
  ON old.customer_state IS NOT DISTINCT FROM now.customer_state AND old.q = now.q - INTERVAL 1 YEAR
""")
