"""RFM (recency, frequency, monetary) customer analysis.

Metrics are one aggregation of the fact per person. The three quintile
scores are exact ``NTILE(5)`` results computed with ``global_ntiles``, which
never gathers all buyers into one task. Score 1 is best: most recent, most
frequent, highest spending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import line_revenue, recency_days, rfm_segment
from marketlens.operators.cleaning import keep_first
from marketlens.operators.ranking import global_ntiles, top_k
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.raw import FILE_ORDER
from marketlens.plans.expected_sql import ordered as _ordered, with_fact as _with_fact

KEY = "customer_unique_id"
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")
DEFAULT_SEGMENTS = ("114", "555")
TOP_RFM_LABEL = "Top RFM Customers"


def buyer_activity(fact: DataFrame) -> DataFrame:
    """Per buyer: latest purchase time, distinct orders and revenue (one aggregation)."""
    return fact.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max("order_purchase_timestamp").alias("_latest"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("monetary"),
    )


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Per buyer: recency in days to the fact's latest purchase date, distinct orders, revenue.

    The buyer-grain aggregate is checkpointed once to reliable storage; the
    fact's latest purchase is then a scalar subquery over that checkpoint, so
    the item-grain joins behind the fact run only once.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    return activity_metrics(buyer_activity(fact).checkpoint(eager=True))


def activity_metrics(per: DataFrame) -> DataFrame:
    """The metrics of buyers whose activity is stored; ``per`` is read twice."""
    as_of = per.agg(F.max("_latest")).scalar()
    return per.select(
        KEY,
        recency_days(as_of, F.col("_latest")).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
    )


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Three independent quintiles over all buyers; ties broken by buyer id.

    Recency sorts ascending with NULLs last; frequency and monetary sort
    descending with NULLs first.
    """
    value = "decimal(38,2)"
    orders = {
        # Above any recency in days, so that buyers without one come last.
        "recency_score": F.coalesce(F.col("recency"), F.lit(2**31)).cast(value),
        "frequency_score": (-F.col("frequency")).cast(value),
        "monetary_score": (-F.col("monetary")).cast(value),
    }
    return global_ntiles(metrics, 5, KEY, orders).select(KEY, "recency", "frequency", "monetary", *SCORE_COLUMNS)


def top_rfm_customers(scores: DataFrame, k: int = 10, best_first: bool = False) -> DataFrame:
    """Ten buyers by monetary, frequency, then recency score.

    By default the scores sort descending, as the saved report does, which
    lists the weakest quintiles first; ``best_first=True`` sorts ascending.
    """
    direction = (lambda c: F.col(c).asc()) if best_first else (lambda c: F.col(c).desc())
    order = [direction("monetary_score"), direction("frequency_score"), direction("recency_score"), F.col(KEY).asc()]
    return top_k(scores, order, k).select(
        F.lit(TOP_RFM_LABEL).alias("analysis_type"), KEY, "recency", "frequency", "monetary", *SCORE_COLUMNS
    )


def _with_segment(df: DataFrame) -> DataFrame:
    return df.select(
        KEY, "customer_city", "customer_state", "recency", "frequency", "monetary", *SCORE_COLUMNS,
        rfm_segment(*SCORE_COLUMNS).alias("rfm_segment"),
    )


def customer_rfm(scores: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every buyer once per distinct address, with the three-digit segment code.

    Scores are assigned before the address join, so a buyer's scores are the
    same on each of their addresses.
    """
    addresses = dim_customers.select(KEY, "customer_city", "customer_state")
    return _with_segment(scores.join(addresses, KEY))


def customer_rfm_one_address(scores: DataFrame, customers_ordered: DataFrame) -> DataFrame:
    """Every buyer once, at the address of their first raw customer row in file order."""
    first = keep_first(customers_ordered, [KEY], FILE_ORDER, [KEY, "customer_city", "customer_state"])
    return _with_segment(scores.join(first, KEY))


def rfm_segment_detail(rfm: DataFrame, segments: tuple[str, ...] | None = DEFAULT_SEGMENTS) -> DataFrame:
    """Sums of the RFM values per (buyer, segment) for the chosen segments.

    A buyer with two addresses has two profile rows, so the sums double.
    """
    chosen = rfm if segments is None else rfm.where(F.col("rfm_segment").isin(list(segments)))
    return chosen.groupBy(KEY, "rfm_segment").agg(
        F.sum("recency").cast("bigint").alias("recency"),
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.sum("monetary").cast("decimal(38,2)").alias("monetary"),
        *[F.sum(c).cast("bigint").alias(c) for c in SCORE_COLUMNS],
    )


def segment_filter_domain(rfm: DataFrame) -> DataFrame:
    """Members of the segment filter with the number of profile rows in each."""
    return rfm.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("buyer_rows"))


# Expected results as DuckDB SQL, stating what the plans return, for the tests.

RFM_METRICS_SQL = _with_fact("SELECT * FROM rfm_base")

RFM_SCORES_SQL = _with_fact("SELECT * FROM rfm_scores")

TOP_RFM_CUSTOMERS_SQL = _with_fact(
    "SELECT 'Top RFM Customers' AS analysis_type, * FROM rfm_scores "
    "ORDER BY monetary_score DESC, frequency_score DESC, recency_score DESC, customer_unique_id LIMIT 10"
)

TOP_RFM_CUSTOMERS_BEST_FIRST_SQL = _with_fact(
    "SELECT 'Top RFM Customers' AS analysis_type, * FROM rfm_scores "
    "ORDER BY monetary_score, frequency_score, recency_score, customer_unique_id LIMIT 10"
)

CUSTOMER_RFM_SQL = _with_fact("SELECT * FROM customer_rfm")

CUSTOMER_RFM_ONE_ADDRESS_SQL = _with_fact(f"""
, first_address AS (
  SELECT customer_unique_id, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY rn) AS k FROM {_ordered('raw_customers')}
  ) WHERE k = 1
)
SELECT s.customer_unique_id, a.customer_city, a.customer_state, s.recency, s.frequency, s.monetary,
       s.recency_score, s.frequency_score, s.monetary_score,
       s.recency_score::VARCHAR || s.frequency_score::VARCHAR || s.monetary_score::VARCHAR AS rfm_segment
FROM rfm_scores s JOIN first_address a ON s.customer_unique_id = a.customer_unique_id
""")

RFM_SEGMENT_DETAIL_SQL = _with_fact("""
SELECT customer_unique_id, rfm_segment, sum(recency)::BIGINT AS recency, sum(frequency)::BIGINT AS frequency,
       sum(monetary)::DECIMAL(38,2) AS monetary, sum(recency_score)::BIGINT AS recency_score,
       sum(frequency_score)::BIGINT AS frequency_score, sum(monetary_score)::BIGINT AS monetary_score
FROM customer_rfm WHERE rfm_segment IN ('114', '555') GROUP BY customer_unique_id, rfm_segment
""")

SEGMENT_FILTER_DOMAIN_SQL = _with_fact(
    "SELECT rfm_segment, count(*) AS buyer_rows FROM customer_rfm GROUP BY rfm_segment"
)
