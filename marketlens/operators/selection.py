"""Exact box-plot numbers of groups of any size, by selecting ranks instead of sorting groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Neighbouring values counted together in the first pass.
STEP = 1 << 16
QUARTILES = {"q1": 1, "median": 2, "q3": 3}


def grouped_box(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, exact quartiles, whiskers and outliers of an integer column per group; NULL values don't count.

    Quartiles interpolate linearly at ``p * (n - 1)`` of the sorted values, so each needs the
    values at two ranks. A first pass counts rows per range of ``STEP`` values and tells in
    which ranges those ranks lie; a second counts single values, in these ranges alone. No task
    holds a group: at most the group's ranges, or one range's values.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("long").alias("_v")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_range", F.floor(F.col("_v") / STEP))
    totals = counts.groupBy(*by).agg(F.sum("_n").alias("count"))
    # The position of quartile k is k * (n - 1) / 4; a second rank is needed where that isn't whole.
    positions = F.expr("transform(array(1, 2, 3), k -> k * (count - 1))")
    ranks = F.array_distinct(F.flatten(F.transform(positions, lambda p: F.array(F.floor(p / 4), F.ceil(p / 4)))))

    def hit(before, n):
        return F.filter("_ranks", lambda r: (r >= before) & (r < before + n))

    def earlier(*keys: str, order: str):
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(window), F.lit(0))

    ranges = (
        counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_n"))
        .join(totals.withColumn("_ranks", ranks), by)
        .withColumn("_before", earlier(*by, order="_range"))
        .withColumn("_ranks", hit(F.col("_before"), F.col("_n")))
        .where(F.size("_ranks") > 0).select(*by, "_range", "_before", "_ranks")
    )
    found = (
        counts.join(ranges, [*by, "_range"])
        .withColumn("_first", F.col("_before") + earlier(*by, "_range", order="_v"))
        .select(*by, "_v", F.explode(hit(F.col("_first"), F.col("_n"))).alias("_rank"))
        .groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    )
    quartiles = totals.join(found, by)
    for name, k in QUARTILES.items():
        place = F.lit(k) * (F.col("count") - 1)
        low, high = (F.element_at("_at", f(place / 4)).cast("double") for f in (F.floor, F.ceil))
        quartiles = quartiles.withColumn(name, low + (high - low) * ((place % 4) / 4))
    quartiles = quartiles.drop("_at")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("_v").between(F.col("q1") - reach, F.col("q3") + reach)
    ends = counts.join(quartiles, by).groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).cast("double").alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).cast("double").alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(F.col("_n"))).cast("bigint").alias("outlier_count"),
    )
    return quartiles.join(ends, by)
