"""Whether customers paid what their orders cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.cleaning import keep_first
from marketlens.plans.expected_sql import ordered
from marketlens.sources.raw import FILE_ORDER


def payment_reconciliation(orders_ordered: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with items or payments: both totals, their difference and what it means.

    Copies of an item or a payment count once. One item without price or freight leaves the order unpriced.
    """
    cost = F.col("price") + F.col("freight_value")
    owed = (
        items.select("order_id", "order_item_id", "price", "freight_value").dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id")
        .agg(F.when(F.count(cost) == F.count("*"), F.sum(cost)).cast("decimal(38,2)").alias("item_total"), F.lit(True).alias("_items"))
    )
    paid = (
        payments.select("order_id", "payment_sequential", "payment_value").dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(F.sum("payment_value").cast("decimal(38,2)").alias("payment_total"), F.lit(True).alias("_payments"))
    )
    status = keep_first(orders_ordered, ["order_id"], FILE_ORDER, ["order_id", "order_status"])
    difference = F.col("difference")
    return (
        owed.join(paid, "order_id", "full").join(status, "order_id", "left")
        .withColumn("difference", (F.col("payment_total") - F.col("item_total")).cast("decimal(38,2)"))
        .select(
            "order_id", "order_status", "item_total", "payment_total", "difference",
            F.when(F.col("_items").isNull(), "no_items").when(F.col("_payments").isNull(), "no_payments")
            .when(F.col("item_total").isNull(), "unpriced").when(difference == 0, "matched")
            .when(difference > 0, "overpaid").otherwise("underpaid").alias("result"),
        )
    )


# Expected result as DuckDB SQL, for the tests.

PAYMENT_RECONCILIATION_SQL = f"""
WITH owed AS (
  SELECT order_id, CASE WHEN bool_and(price IS NOT NULL AND freight_value IS NOT NULL) THEN sum(price + freight_value) END AS item_total
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM raw_order_items) GROUP BY order_id
), paid AS (
  SELECT order_id, sum(payment_value) AS payment_total
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM raw_payments) GROUP BY order_id
), ids AS (SELECT order_id FROM owed UNION SELECT order_id FROM paid
), status AS (SELECT order_id, arg_min(coalesce(order_status, ''), rn) AS order_status FROM {ordered('raw_orders')} GROUP BY order_id)
SELECT order_id, order_status, item_total, payment_total, payment_total - item_total AS difference,
       CASE WHEN order_id NOT IN (SELECT order_id FROM owed) THEN 'no_items'
            WHEN order_id NOT IN (SELECT order_id FROM paid) THEN 'no_payments' WHEN item_total IS NULL THEN 'unpriced'
            WHEN payment_total = item_total THEN 'matched' WHEN payment_total > item_total THEN 'overpaid' ELSE 'underpaid' END AS result
FROM ids LEFT JOIN owed USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN status USING (order_id)
"""
