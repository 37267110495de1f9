"""Live KPI tiles over order items that arrive as a stream.

Items stream in; the orders and customers are static. Each micro-batch only
touches its own items: they are reduced to per-order partial revenue and
committed as their own table version under ``<run>/partials/batch-<id>``.
The streaming checkpoint records which batches are done; a batch replayed
after a restart commits another version of the same batch, and readers take
exactly one committed version per batch, so no item counts twice.

The KPIs are read from the committed partials. A fact row exists for every
(order row, customer row, item) match, so an order's revenue counts once
per matching (order, customer) pair: the partials are summed per order and
joined once to that multiplicity, an order-grain join, instead of joining
the static tables inside every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.measures import line_revenue
from marketlens.plans.reports import KPI_LABEL, SALES_KPIS_SQL
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.store import TableStore


def order_multiplicity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order id, the number of (order row, customer row) matches."""
    return (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id"), "customer_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_matches"))
    )


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file source streams folders: a single file is read as its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def start(
    spark: SparkSession,
    items_path: str,
    orders: DataFrame,
    customers: DataFrame,
    run_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume, from ``run_root``'s checkpoint) the streaming KPI job.

    ``max_files_per_trigger`` caps the files per micro-batch (no cap by
    default); with ``available_now`` the query processes what is there and
    stops, otherwise it keeps polling for new files.
    """
    store = TableStore(spark, f"{run_root.rstrip('/')}/partials")
    reader = spark.readStream.schema(RAW_SCHEMAS["order_items"])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, only = _stream_location(spark, items_path)
    if only is not None:
        reader = reader.option("pathGlobFilter", only)
    items = reader.parquet(folder)
    revenue = items.where(F.col("order_id").isNotNull()).select("order_id", line_revenue().alias("revenue"))

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
        store.write(f"batch-{batch_id:012d}", partial)

    writer = (
        revenue.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{run_root.rstrip('/')}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def committed_partials(spark: SparkSession, run_root: str) -> DataFrame | None:
    """All committed per-batch partials of a run, one version per batch."""
    store = TableStore(spark, f"{run_root.rstrip('/')}/partials")
    paths = []
    for name in store.tables():
        if name.startswith("batch-"):
            cur = store.current(name)
            if cur is not None:
                paths.append(cur.path)
    if not paths:
        return None
    return spark.read.parquet(*paths)


def current_kpis(spark: SparkSession, run_root: str, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The KPI row over every batch committed so far."""
    partials = committed_partials(spark, run_root)
    if partials is None:
        partials = spark.createDataFrame([], "order_id string, revenue decimal(20,2)")
    per_order = partials.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    matched = per_order.join(order_multiplicity(orders, customers), "order_id")
    agg = matched.agg(
        F.sum(F.col("revenue") * F.col("_matches")).cast("decimal(38,2)").alias("total_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
    )
    return agg.select(
        F.lit(KPI_LABEL).alias("analysis_type"), "total_revenue", "total_orders",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double"))
        .alias("average_order_value"),
    )


def run_to_completion(
    spark: SparkSession, items_path: str, orders: DataFrame, customers: DataFrame, run_root: str
) -> DataFrame:
    """Process every item available now, then return the KPIs."""
    query = start(spark, items_path, orders, customers, run_root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_kpis(spark, run_root, orders, customers)


# The stream must end at exactly the batch KPIs over the same tables.
STREAMING_SALES_KPIS_SQL = SALES_KPIS_SQL
