"""How late delivery moves review scores, alone and adjusted for where buyers live and what they bought."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.measures import DELAYED, IN_TRANSIT
from marketlens.plans.delivery import delivery_delay_days
from marketlens.plans.star import summarize_reviews

PREDICTORS = ("late", "delay_days")
#: Share of a predictor's variation that must be left beside the constants for its coefficient to count as determined.
DETERMINED = 1e-10

EFFECT_SCHEMA = (
    "predictor string, order_count bigint, correlation double, effect double, adjusted_effect double, standard_error double"
)


def reviewed_deliveries(
    dim_orders: DataFrame, reviews: DataFrame, customers: DataFrame, items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """One row per delivered and reviewed order: late, delay_days, review_mean, customer_state and category.

    The category is that of the order's first item. Orders without a customer record or an item stay, with NULL.
    """
    delays = delivery_delay_days(dim_orders).where(F.col("delivery_timeline") != IN_TRANSIT)
    first = items.groupBy("order_id").agg(F.min_by("product_id", "order_item_id").alias("product_id"))
    return (
        delays.join(summarize_reviews(reviews).where("review_mean is not null"), "order_id")
        .join(dim_orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_state").distinct(), "customer_id", "left")
        .join(first, "order_id", "left")
        .join(dim_products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
        .select(
            (F.col("delivery_timeline") == DELAYED).cast("double").alias("late"),
            F.col("delay_days").cast("double").alias("delay_days"),
            "review_mean", "customer_state", "category",
        )
    )


def _fit(cells: list, predictor: str) -> tuple:
    """Least squares from each cell's count, means and variation; None where the data determine no value."""
    total = sum(c.n for c in cells)
    if not total:
        return predictor, 0, None, None, None, None
    n, x, y, xx, xy, yy = (
        np.array([c[k] for c in cells], dtype=float)
        for k in ("n", f"{predictor}_mean", "y_mean", f"{predictor}_var", f"{predictor}_cov", "y_var")
    )
    within = (n * xx).sum(), (n * xy).sum(), (n * yy).sum()
    x, y = x - (n * x).sum() / total, y - (n * y).sum() / total
    sxx, sxy, syy = within[0] + (n * x * x).sum(), within[1] + (n * x * y).sum(), within[2] + (n * y * y).sum()
    if min(c[f"{predictor}_min"] for c in cells) == max(c[f"{predictor}_max"] for c in cells):
        return predictor, total, None, None, None, None
    steady = min(c.y_min for c in cells) == max(c.y_max for c in cells)
    correlation, effect = None if steady else float(sxy / np.sqrt(sxx * syy)), float(sxy / sxx)

    # Take the constants of states and categories out of both sides; variation within a cell is free of them already.
    members = [sorted({c[d] for c in cells}, key=repr) for d in ("customer_state", "category")]
    constants = np.hstack([
        np.array([[c[d] == m for m in names] for c in cells], dtype=float)
        for d, names in zip(("customer_state", "category"), members, strict=True)
    ]) * np.sqrt(n)[:, None]
    sides = np.column_stack([x, y]) * np.sqrt(n)[:, None]
    solved, _, rank, _ = np.linalg.lstsq(constants, sides, rcond=None)
    left = sides - constants @ solved
    rxx, rxy, ryy = within[0] + left[:, 0] @ left[:, 0], within[1] + left[:, 0] @ left[:, 1], within[2] + left[:, 1] @ left[:, 1]
    if rxx <= DETERMINED * sxx:
        return predictor, total, correlation, effect, None, None
    freedom = total - int(rank) - 1
    error = float(np.sqrt(max(ryy - rxy * rxy / rxx, 0.0) / freedom / rxx)) if freedom > 0 else None
    return predictor, total, correlation, effect, float(rxy / rxx), error


def delivery_review_effect(observed: DataFrame) -> DataFrame:
    """Correlation and least-squares effect of lateness on an order's mean review, one row per predictor.

    ``observed`` comes from ``reviewed_deliveries``. The adjusted effect has a constant
    for each state and each category beside the predictor. One pass reduces the orders to counts, means
    and variation per state and category; only those cells, never orders, reach the driver. Their number
    is that of the states times the categories.
    """
    measures = [F.count("*").alias("n"), F.avg("review_mean").alias("y_mean"), F.var_pop("review_mean").alias("y_var"),
                F.min("review_mean").alias("y_min"), F.max("review_mean").alias("y_max")]
    for p in PREDICTORS:
        measures += [F.avg(p).alias(f"{p}_mean"), F.var_pop(p).alias(f"{p}_var"), F.covar_pop(p, "review_mean").alias(f"{p}_cov"),
                     F.min(p).alias(f"{p}_min"), F.max(p).alias(f"{p}_max")]
    cells = observed.groupBy("customer_state", "category").agg(*measures).collect()
    return observed.sparkSession.createDataFrame([_fit(cells, p) for p in PREDICTORS], EFFECT_SCHEMA)
