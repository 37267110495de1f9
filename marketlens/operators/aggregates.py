"""Aggregation operators beyond plain sums and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_mode(c: Column | str) -> Column:
    """Most frequent non-NULL value of a group; ties go to the smallest value.

    NULL when every value is NULL.
    """
    return F.mode(F.col(c) if isinstance(c, str) else c, deterministic=True)


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def single_value(c: Column | str, several: str = "*") -> Column:
    """The group's value if it has exactly one distinct non-NULL value, else ``'*'``.

    NULL when every value is NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.min(c).isNull(), F.lit(None).cast("string")).when(
        F.min(c) == F.max(c), F.min(c)
    ).otherwise(F.lit(several))


def box_stats(df: DataFrame, by: Sequence[str], col: str, weight: str | None = None) -> DataFrame:
    """Box-plot numbers of ``col`` per group, from a value histogram.

    Quartiles interpolate linearly at ``p * (n - 1)`` of the sorted values.
    Whiskers are the smallest and largest values within 1.5 IQR of the
    quartiles; values beyond them are counted as outliers. The data is first
    reduced to (group, value, count) with a map-side combine, so the quartile
    and whisker passes only touch distinct values. ``weight`` names a column
    holding how many times each row counts.
    """
    by = list(by)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    hist = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(n.alias("_n"))
    quart = hist.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n")).alias("_q"),
    ).select(
        *by, "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    v = F.col(col).cast("double")
    iqr = F.col("q3") - F.col("q1")
    inside = (v >= F.col("q1") - 1.5 * iqr) & (v <= F.col("q3") + 1.5 * iqr)
    whiskers = hist.join(quart, by).groupBy(*by).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_n"))), F.lit(0)).cast("bigint").alias("outlier_count"),
    )
    return quart.join(whiskers, by).select(
        *by, F.col("n").cast("bigint").alias("count"), "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outlier_count",
    )


def mean_coordinates(
    df: DataFrame, by: Sequence[str], zip_col: str, points: DataFrame, points_zip: str,
    lat: str = "geolocation_lat", lng: str = "geolocation_lng",
) -> DataFrame:
    """Average latitude and longitude per group over the points of its zips.

    The groups are first reduced to distinct (group, zip), so a zip shared by
    many rows of a group contributes its points once. ``zip_count`` counts the
    points found; a group without any keeps NULL coordinates.
    """
    zips = df.select(*by, F.col(zip_col).alias("_zip")).distinct()
    pts = points.select(F.col(points_zip).alias("_zip"), lat, lng, F.lit(1).alias("_found"))
    return zips.join(pts, "_zip", "left").groupBy(*by).agg(
        F.count("_found").alias("zip_count"), F.avg(lat).alias(lat), F.avg(lng).alias(lng)
    )
