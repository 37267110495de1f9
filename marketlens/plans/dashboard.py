"""Dashboard extracts: measures sliced by related dimensions, map, KPI tiles.

The dashboard relates tables instead of flattening them: a fact row counts
once per group even when several rows of a related table match it. Each
related table is therefore reduced to distinct (key, dimensions) before the
join, and the fact is first reduced to (buyer, order) grain, so revenue is
never counted twice within a group and the joins run far below item grain.
Revenue here is the sum of prices plus the sum of freights, each skipping
NULLs on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import count_label, delivery_timeline, money_label
from marketlens.functions.text import zip_label
from marketlens.plans.expected_sql import with_fact

PERSON = "customer_unique_id"


def _revenue(price_sum: Column, freight_sum: Column) -> Column:
    """Sum of prices plus sum of freights; NULL only when both are NULL."""
    return F.when(price_sum.isNull() & freight_sum.isNull(), F.lit(None)).otherwise(
        F.coalesce(price_sum, F.lit(0)) + F.coalesce(freight_sum, F.lit(0))
    ).cast("decimal(38,2)")


def _aov(revenue: Column, orders: Column) -> Column:
    return F.try_divide(revenue.cast("double"), orders.cast("double"))


def customer_relation(dim_customers: DataFrame, dim_geolocation: DataFrame | None = None) -> DataFrame:
    """Buyer addresses with their zip label and, when given, the zip's point."""
    rel = dim_customers.withColumn("zip_label", zip_label("customer_zip_code_prefix"))
    if dim_geolocation is not None:
        geo = dim_geolocation.withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
        rel = rel.join(geo, "customer_zip_code_prefix", "left")
    return rel


def order_relation(dim_orders: DataFrame) -> DataFrame:
    """Orders with their status, times and any-lateness delivery class."""
    return dim_orders.withColumn(
        "delivery_timeline",
        delivery_timeline("order_delivered_customer_date", "order_estimated_delivery_date"),
    )


#: Measures of the dashboard, in display order.
MEASURES = ("total_revenue", "total_orders", "average_order_value")


def measures_by(
    fact: DataFrame,
    dims: Sequence[str],
    relations: Sequence[tuple[DataFrame, str]] = (),
    measures: Sequence[str] = MEASURES,
    members: Mapping[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """Revenue, distinct orders and average order value by any related dimensions.

    ``relations`` lists (table, join key) pairs, such as the buyer addresses
    keyed by ``customer_unique_id`` or the orders keyed by ``order_id``. A
    dimension is taken from the fact when the fact has it, otherwise from the
    first relation that has it; fact rows without a related row count under NULL.

    ``members`` filters by listed values of any column of the fact or a
    relation; None lists all. A fact row counts if some related row has a listed
    value, and a filter never multiplies rows. A filtered dimension shows only
    its listed values. ``measures`` picks the result's measures.
    """
    dims = list(dims)
    filters = {c: list(values) for c, values in (members or {}).items() if values is not None}
    for column, values in filters.items():
        if column in fact.columns:
            fact = fact.where(F.col(column).isin(values))
            continue
        table, key = next(((t, k) for t, k in relations if column in t.columns), (None, None))
        if table is None:
            raise ValueError(f"no related table has the filter column {column!r}")
        fact = fact.join(table.where(F.col(column).isin(values)).select(key).distinct(), key, "left_semi")
    fact_dims = [d for d in dims if d in fact.columns]
    used: list[tuple[DataFrame, str, list[str]]] = []
    taken = set(fact_dims)
    for table, key in relations:
        mine = [d for d in dims if d not in taken and d in table.columns and d != key]
        if mine:
            used.append((table, key, mine))
            taken.update(mine)
    missing = [d for d in dims if d not in taken]
    if missing:
        raise ValueError(f"no related table has dimensions {missing}")
    keys = sorted({key for _, key, _ in used} | {"order_id"})
    grain = list(dict.fromkeys([*keys, *fact_dims]))
    base = fact.groupBy(*grain).agg(F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"))
    for table, key, mine in used:
        listed = table.select(key, *mine).distinct()
        for column in filters.keys() & set(mine):
            listed = listed.where(F.col(column).isin(filters[column]))
        base = base.join(listed, key, "inner" if filters.keys() & set(mine) else "left")
    out = base.groupBy(*dims).agg(
        F.sum("_p").alias("_p"), F.sum("_f").alias("_f"), F.count_distinct("order_id").alias("total_orders")
    )
    rev = _revenue(F.col("_p"), F.col("_f"))
    return out.select(
        *dims, rev.alias("total_revenue"), F.col("total_orders").cast("bigint"),
        _aov(rev, F.col("total_orders")).alias("average_order_value"),
    ).select(*dims, *measures)


def dashboard_revenue_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per buyer state, no limit."""
    return measures_by(fact, ["customer_state"], [(dim_customers, PERSON)])


def filtered_dashboard_measures(
    fact: DataFrame,
    dim_customers: DataFrame,
    dim_orders: DataFrame,
    customer_rfm: DataFrame,
    segments: Sequence[str] | None = ("114", "555"),
    timelines: Sequence[str] | None = ("Delayed", "On-Time or Early"),
    states: Sequence[str] | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """The dashboard's measures per buyer state under its three filters; None lists all members.

    Segments come from the whole fact, before any filter.
    """
    relations = [(dim_customers, PERSON), (order_relation(dim_orders), "order_id"), (customer_rfm, PERSON)]
    members = {"rfm_segment": segments, "delivery_timeline": timelines, "customer_state": states}
    return measures_by(fact, ["customer_state"], relations, measures, members)


def seller_sales(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders, items and average order value per seller.

    A busy seller's rows are combined map-side; the distinct order count is
    planned as an aggregation on (seller, order) first, which spreads a hot
    seller over many tasks.
    """
    out = fact.groupBy("seller_id").agg(
        F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"),
        F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("item_count"),
    )
    rev = _revenue(F.col("_p"), F.col("_f"))
    return out.select(
        "seller_id", rev.alias("total_revenue"), F.col("total_orders").cast("bigint"),
        F.col("item_count").cast("bigint"), _aov(rev, F.col("total_orders")).alias("average_order_value"),
    )


def sales_map(fact: DataFrame, dim_customers: DataFrame, dim_geolocation: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Revenue per (state, zip prefix) with the zip's point and a single-valued city.

    Groups come from the addresses of buyers that have fact rows. The city is
    the group's only city, ``'*'`` when several differ. Zips without a point
    keep NULL coordinates.
    """
    per_buyer = fact.groupBy(PERSON).agg(F.sum("price").alias("_p"), F.sum("freight_value").alias("_f"))
    addresses = dim_customers if states is None else dim_customers.where(F.col("customer_state").isin(list(states)))
    rows = addresses.join(per_buyer, PERSON)
    per_address = rows.groupBy(PERSON, "customer_state", "customer_zip_code_prefix").agg(
        F.first("_p").alias("_p"), F.first("_f").alias("_f"),
        F.min("customer_city").alias("_cmin"), F.max("customer_city").alias("_cmax"),
    )
    groups = per_address.groupBy("customer_state", "customer_zip_code_prefix").agg(
        F.sum("_p").alias("_p"), F.sum("_f").alias("_f"),
        F.min("_cmin").alias("_cmin"), F.max("_cmax").alias("_cmax"),
    )
    geo = dim_geolocation.withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
    city = F.when(F.col("_cmin").isNull(), F.lit(None).cast("string")).when(
        F.col("_cmin") == F.col("_cmax"), F.col("_cmin")
    ).otherwise(F.lit("*"))
    return groups.join(geo, "customer_zip_code_prefix", "left").select(
        "customer_state", "customer_zip_code_prefix",
        zip_label("customer_zip_code_prefix").alias("zip_label"),
        city.alias("customer_city"),
        _revenue(F.col("_p"), F.col("_f")).alias("total_revenue"),
        "geolocation_lat", "geolocation_lng",
    )


def sales_map_zoom(sales: DataFrame, deepest: int = 12) -> DataFrame:
    """The rows of ``sales_map`` rolled up to map cells, from the whole world at zoom 0 to ``deepest``.

    Each zoom halves cells in both directions. A point on a border belongs to the cell north or
    east of it. Rows without a valid point share a row without cell per zoom. A zip has one
    point, so it lies in one of the finest cells, and all larger cells add up those.
    """
    cells = 1 << deepest

    def cell(coordinate: str, half: int):
        place = F.floor((F.col(coordinate) + half) * cells / (2 * half))
        return F.when(F.col(coordinate).between(-half, half), F.least(place, F.lit(cells - 1)))

    row, column = cell("geolocation_lat", 90), cell("geolocation_lng", 180)
    placed = sales.withColumns({"_row": F.when(column.isNotNull(), row), "_column": F.when(row.isNotNull(), column)})
    finest = placed.groupBy("_row", "_column").agg(
        F.count_distinct("customer_zip_code_prefix").alias("_zips"), F.sum("total_revenue").alias("_revenue")
    )
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = f"shiftright({{}}, {deepest} - zoom)"
    return zooms.groupBy(
        "zoom", F.expr(up.format("_row")).alias("cell_row"), F.expr(up.format("_column")).alias("cell_column")
    ).agg(F.sum("_zips").alias("zip_count"), F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display labels of the three KPI tiles ('$15.84M', '98,666', '$160.58')."""
    return kpis.select(
        money_label("total_revenue", 1_000_000, "M").alias("revenue_label"),
        count_label("total_orders").alias("orders_label"),
        money_label("average_order_value").alias("aov_label"),
    )


def state_filter_domain(dim_customers: DataFrame) -> DataFrame:
    """Members of the customer-state filter, NULL included as one member."""
    return dim_customers.select("customer_state").distinct()


def approx_buyers_by_state(fact: DataFrame, dim_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers and orders per buyer state.

    HyperLogLog++ sketches of fixed size per state replace the exact distinct
    counts' second shuffle: repeated (buyer, order) pairs fold into the
    sketches map-side, so no exact de-duplication runs first.
    """
    pairs = fact.select(PERSON, "order_id")
    joined = pairs.join(dim_customers.select(PERSON, "customer_state").distinct(), PERSON)
    return joined.groupBy("customer_state").agg(
        F.approx_count_distinct(PERSON, rsd).cast("bigint").alias("buyers"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders"),
    )


# Expected results as DuckDB SQL, stating what the extracts return, for the tests.

_REV = (
    "(CASE WHEN sum(price) IS NULL AND sum(freight_value) IS NULL THEN NULL "
    "ELSE coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) END)::DECIMAL(38,2)"
)

DASHBOARD_REVENUE_BY_STATE_SQL = with_fact(f"""
SELECT customer_state, {_REV} AS total_revenue, count(DISTINCT order_id) AS total_orders,
       ({_REV})::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM (SELECT DISTINCT customer_unique_id, customer_state FROM dim_customers) c
JOIN fact f ON f.customer_unique_id = c.customer_unique_id
GROUP BY customer_state
""")

SELLER_SALES_SQL = with_fact(f"""
SELECT seller_id, {_REV} AS total_revenue, count(DISTINCT order_id) AS total_orders, count(*) AS item_count,
       ({_REV})::DOUBLE / nullif(count(DISTINCT order_id), 0) AS average_order_value
FROM fact GROUP BY seller_id
""")

SALES_MAP_SQL = with_fact(f"""
, geo AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY rn) AS k
    FROM (SELECT *, row_number() OVER () AS rn FROM raw_geolocation)
  ) WHERE k = 1
), buyers AS (SELECT DISTINCT customer_unique_id FROM fact),
addr AS (SELECT c.* FROM dim_customers c JOIN buyers b ON c.customer_unique_id = b.customer_unique_id),
zip_rev AS (
  SELECT a.customer_state, a.customer_zip_code_prefix, {_REV} AS total_revenue
  FROM (SELECT DISTINCT customer_unique_id, customer_state, customer_zip_code_prefix FROM addr) a
  JOIN fact f ON f.customer_unique_id = a.customer_unique_id
  GROUP BY a.customer_state, a.customer_zip_code_prefix
), city AS (
  SELECT customer_state, customer_zip_code_prefix,
         CASE WHEN count(DISTINCT customer_city) = 0 THEN NULL
              WHEN count(DISTINCT customer_city) = 1 THEN min(customer_city) ELSE '*' END AS customer_city
  FROM addr GROUP BY customer_state, customer_zip_code_prefix
)
SELECT r.customer_state, r.customer_zip_code_prefix,
       CASE WHEN length(r.customer_zip_code_prefix::VARCHAR) >= 5 THEN r.customer_zip_code_prefix::VARCHAR
            ELSE lpad(r.customer_zip_code_prefix::VARCHAR, 5, '0') END AS zip_label,
       c.customer_city, r.total_revenue, g.geolocation_lat, g.geolocation_lng
FROM zip_rev r
JOIN city c ON r.customer_state IS NOT DISTINCT FROM c.customer_state
           AND r.customer_zip_code_prefix IS NOT DISTINCT FROM c.customer_zip_code_prefix
LEFT JOIN geo g ON g.geolocation_zip_code_prefix = r.customer_zip_code_prefix
""")

MEASURES_BY_DIMENSIONS_SQL = with_fact(f"""
SELECT c.customer_state, o.order_status, {_REV} AS total_revenue, count(DISTINCT f.order_id) AS total_orders,
       ({_REV})::DOUBLE / nullif(count(DISTINCT f.order_id), 0) AS average_order_value
FROM fact f
JOIN (SELECT DISTINCT customer_unique_id, customer_state FROM dim_customers) c
  ON f.customer_unique_id = c.customer_unique_id
JOIN (SELECT DISTINCT order_id, order_status FROM dim_orders) o ON f.order_id = o.order_id
GROUP BY c.customer_state, o.order_status
""")

STATE_FILTER_DOMAIN_SQL = with_fact("SELECT DISTINCT customer_state FROM dim_customers")

_KPI = """
SELECT sum(price + freight_value)::DECIMAL(38,2) AS r, count(DISTINCT order_id) AS n,
       sum(price + freight_value)::DOUBLE / nullif(count(DISTINCT order_id), 0) AS a FROM fact
"""

SALES_MAP_ZOOM_SQL = f"""
WITH placed AS (
  SELECT *, geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180 AS known FROM ({SALES_MAP_SQL})
)
SELECT z::INT AS zoom,
       CASE WHEN known THEN least(floor((geolocation_lat + 90) * 2 ** z / 180), 2 ** z - 1)::BIGINT END AS cell_row,
       CASE WHEN known THEN least(floor((geolocation_lng + 180) * 2 ** z / 360), 2 ** z - 1)::BIGINT END AS cell_column,
       count(DISTINCT customer_zip_code_prefix) AS zip_count, coalesce(sum(total_revenue), 0)::DECIMAL(38,2) AS total_revenue
FROM placed, range(13) AS r(z) GROUP BY 1, 2, 3
"""

KPI_LABELS_SQL = with_fact(f"""
, k AS ({_KPI}), rr AS (SELECT round(r / 1000000, 2) AS rm, n, round(a, 2) AS ar FROM k)
SELECT CASE WHEN rm IS NULL THEN NULL WHEN rm < 0 THEN '($' || format('{{:,.2f}}', abs(rm)) || 'M)'
            ELSE '$' || format('{{:,.2f}}', rm) || 'M' END AS revenue_label,
       CASE WHEN n IS NULL THEN NULL ELSE format('{{:,}}', n) END AS orders_label,
       CASE WHEN ar IS NULL THEN NULL WHEN ar < 0 THEN '($' || format('{{:,.2f}}', abs(ar)) || ')'
            ELSE '$' || format('{{:,.2f}}', ar) END AS aov_label
FROM rr
""")
