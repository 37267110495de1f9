"""Fulfilment stages of orders: when each began and ended, where an order stood at any moment, and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.measures import seconds_between
from marketlens.operators.selection import grouped_box
from marketlens.plans.expected_sql import ordered, ts, with_fact
from marketlens.plans.star import parse_order_times
from marketlens.sources.raw import FILE_ORDER

#: Stages in order of progress, with the timestamp at which each begins.
STAGES = {
    "created": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}
#: Statuses of orders that are over; without a delivery time nobody knows since when.
FINISHED = ("canceled", "unavailable", "delivered")


def order_stages(orders_ordered: DataFrame) -> DataFrame:
    """One row per order and stage it was in: order_id, stage, started_at, ended_at (NULL for the last).

    The order's last row in file order counts. An order is in the furthest stage whose
    timestamp has been reached, so a stage ends when any later one begins; stages
    without a valid timestamp, or overtaken before they began, have no row. Finished
    orders without a valid delivery time are left out.
    """
    values = [F.col(c) for c in ("order_status", *STAGES.values())]
    last = (
        orders_ordered.where("order_id is not null").groupBy("order_id")
        .agg(F.max_by(F.struct(*values), FILE_ORDER).alias("_last")).select("order_id", "_last.*")
    )
    known = parse_order_times(last).where(
        ~F.coalesce(F.col("order_status").isin(*FINISHED), F.lit(False)) | F.col(STAGES["delivered"]).isNotNull()
    )
    times, rows = list(STAGES.values()), []
    for i, (stage, column) in enumerate(STAGES.items()):
        later = [F.col(c) for c in times[i + 1 :]]
        end = F.array_min(F.array(*later)) if later else F.lit(None).cast("timestamp_ntz")
        rows.append(F.struct(F.lit(stage).alias("stage"), F.col(column).alias("started_at"), end.alias("ended_at")))
    stages = known.select("order_id", F.inline(F.array(*rows)))
    return stages.where("started_at is not null and (ended_at is null or started_at < ended_at)")


def stages_at(stages: DataFrame, moments: DataFrame) -> DataFrame:
    """The stage of orders as of given moments; ``moments`` has order_id and moment, and keeps its other columns.

    NULL where the order had no stage yet. Joins by order, so no moment meets another order's stages.
    """
    spans = stages.select(F.col("order_id").alias("_order"), "stage", "started_at", "ended_at")
    during = (F.col("started_at") <= F.col("moment")) & (F.col("ended_at").isNull() | (F.col("moment") < F.col("ended_at")))
    return moments.join(spans, (F.col("order_id") == F.col("_order")) & during, "left").select(*moments.columns, "stage")


def order_backlog_by_day(stages: DataFrame) -> DataFrame:
    """Orders in each open stage at the end of every day, from the first to the last day with a stage change.

    Each stage adds one on the day it starts and takes it away on the day it ends, so
    only one number per day and stage is left to add up.
    """
    change = F.array(
        F.struct(F.to_date("started_at").alias("day"), F.lit(1).alias("change")),
        F.struct(F.to_date("ended_at").alias("day"), F.lit(-1).alias("change")),
    )
    changes = stages.select("stage", F.inline(change)).where("day is not null").groupBy("stage", "day").agg(F.sum("change").alias("change"))
    span = stages.agg(F.min(F.to_date("started_at")).alias("a"), F.max(F.to_date("started_at")).alias("b")).where("a is not null")
    open_stages = F.array(*[F.lit(s) for s in list(STAGES)[:-1]])
    days = span.select(F.explode(F.sequence("a", "b")).alias("day")).select("day", F.explode(open_stages).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("day")
    return days.join(changes, ["day", "stage"], "left").select(
        F.col("day").alias("backlog_date"), "stage", F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("bigint").alias("open_orders")
    )


#: What each duration runs from and to.
DURATIONS = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transport": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "delay": ("order_estimated_delivery_date", "order_delivered_customer_date"),
}


def fulfilment_stage_times(dim_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact box-plot numbers of each fulfilment stage's duration in seconds, per buyer state.

    Durations may be negative. Orders without a customer record are left out.
    """
    rows = [
        F.struct(F.lit(name).alias("stage"), seconds_between(start, end).alias("seconds"))
        for name, (start, end) in DURATIONS.items()
    ]
    homes = customers.select("customer_id", "customer_state").distinct()
    times = dim_orders.join(homes, "customer_id").select("customer_state", F.inline(F.array(*rows)))
    return grouped_box(times, ["customer_state", "stage"], "seconds").select(
        "customer_state", "stage", F.col("count").cast("bigint").alias("order_count"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count",
    )


# Expected results as DuckDB SQL, for the tests.

FULFILMENT_STAGE_TIMES_SQL = with_fact(f"""
, times AS (
  SELECT c.customer_state, s.stage, s.seconds
  FROM dim_orders o JOIN (SELECT DISTINCT customer_id, customer_state FROM raw_customers) c USING (customer_id), LATERAL (
    {" UNION ALL ".join(f"SELECT '{n}' AS stage, date_diff('second', o.{a}, o.{b}) AS seconds" for n, (a, b) in DURATIONS.items())}
  ) s WHERE s.seconds IS NOT NULL
), boxes AS (
  SELECT customer_state, stage, count(*) AS order_count, quantile_cont(seconds::DOUBLE, 0.25) AS q1,
         quantile_cont(seconds::DOUBLE, 0.5) AS median, quantile_cont(seconds::DOUBLE, 0.75) AS q3
  FROM times GROUP BY ALL
)
SELECT b.*, min(seconds::DOUBLE) FILTER (seconds BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(seconds::DOUBLE) FILTER (seconds BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (seconds < q1 - 1.5 * (q3 - q1) OR seconds > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM boxes b JOIN times t ON b.customer_state = t.customer_state AND b.stage = t.stage GROUP BY ALL
""")

# This one looks up every order on every day.
ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH last AS (
  SELECT order_id, order_status, {ts('order_purchase_timestamp')} AS t1, {ts('order_approved_at')} AS t2,
         {ts('order_delivered_carrier_date')} AS t3, {ts('order_delivered_customer_date')} AS t4
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rn DESC) AS k FROM {ordered('raw_orders')})
  WHERE k = 1 AND order_id IS NOT NULL
), kept AS (
  SELECT * FROM last WHERE t4 IS NOT NULL OR order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable', 'delivered')
), days AS (
  SELECT unnest(generate_series(min(least(t1, t2, t3, t4))::DATE, max(greatest(t1, t2, t3, t4))::DATE, INTERVAL 1 DAY))::DATE AS d FROM kept
), at_end AS (
  SELECT d, CASE WHEN t4 < d + 1 THEN 'delivered' WHEN t3 < d + 1 THEN 'shipped'
                 WHEN t2 < d + 1 THEN 'approved' WHEN t1 < d + 1 THEN 'created' END AS stage
  FROM days, kept
)
SELECT d AS backlog_date, s.stage, count(a.stage) AS open_orders
FROM days CROSS JOIN (VALUES ('created'), ('approved'), ('shipped')) s(stage) LEFT JOIN at_end a USING (d, stage)
GROUP BY d, s.stage
"""
