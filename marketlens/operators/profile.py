"""Profiling operators: schema, missing values, describe, distinct counts, preview.

Every profile is one or two distributed aggregations; per-column results are
turned into rows with ``unpivot`` (a narrow operation) rather than by looping
on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.raw import DATASET_TABLES, FILE_ORDER


def _stack(df: DataFrame, prefix: str, cols: list[str], value_name: str) -> DataFrame:
    """Turn ``prefix+col`` columns of a one-row frame into (column_name, value) rows."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(prefix + c).alias(value_name)) for c in cols])
        ).alias("_kv")
    ).select("_kv.*")


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type name, non-NULL count, and row count."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias("_nn" + c) for c in cols],
    )
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    stacked = counts.select(
        F.col("_rows").alias("row_count"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_nn" + c).alias("non_null_count")) for c in cols])
        ).alias("_kv"),
    ).select("_kv.*", "row_count")
    return F.broadcast(meta).join(stacked, "column_name").select(
        "position", "column_name", "data_type", "non_null_count", "row_count"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where it is NULL (empty text is not NULL)."""
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias("_nc" + c) for c in cols])
    return _stack(counts, "_nc", cols, "null_count")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: exact number of distinct non-NULL values."""
    cols = df.columns
    counts = df.agg(*[F.count_distinct(F.col(c)).alias("_dc" + c) for c in cols])
    return _stack(counts, "_dc", cols, "distinct_count")


def describe_text(df: DataFrame) -> DataFrame:
    """Per column: count, distinct values, most frequent value and its frequency.

    Values are compared as text; ties for the most frequent value go to the
    smallest. The table is unpivoted to (column, value) and counted per value
    with a map-side combine, then reduced per column.
    """
    cols = df.columns
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.*").where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return F.broadcast(names).join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.value").alias("top"),
        (-F.col("_top.neg")).cast("bigint").alias("freq"),
    )


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, quartiles, max.

    Exact quartiles interpolate like ``describe`` and keep one count per
    distinct value of a column while merging, which suits measures with a
    bounded number of distinct values (prices, scores). ``exact=False``
    uses ``percentile_approx`` sketches of fixed size instead, for columns
    whose distinct values grow with the data.
    """
    cols = cols or [f.name for f in df.schema.fields if f.dataType.typeName() in (
        "byte", "short", "integer", "long", "float", "double", "decimal")]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_kv")
    ).select("_kv.*")
    probs = [0.25, 0.5, 0.75]
    quartiles = (
        F.percentile("v", F.array(*[F.lit(p) for p in probs])) if exact else F.percentile_approx("v", probs, 10_000)
    )
    return long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), quartiles.alias("_q"), F.max("v").alias("max"),
    ).select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def preview(df: DataFrame, n: int = 5, order_by: str = FILE_ORDER) -> DataFrame:
    """First ``n`` rows in stored order, numbered from 1.

    Planned as a per-partition top-n on the scan's file-order column, so only
    ``n`` rows per partition move. The surviving ``n`` rows are numbered by
    sorting them as one small array.
    """
    rest = [c for c in df.columns if c != order_by]
    firsts = df.orderBy(F.col(order_by)).limit(n)
    packed = firsts.agg(F.sort_array(F.collect_list(F.struct(F.col(order_by).alias("_o"), *rest))).alias("_rows"))
    return packed.select(F.posexplode("_rows").alias("_i", "_r")).select(
        (F.col("_i") + 1).cast("int").alias("row_number"), *[F.col(f"_r.{c}").alias(c) for c in rest]
    )


def frequent_values(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of every text column, with exact counts; ties by value.

    Equal values are counted before the shuffle, so a very frequent one costs no more than others.
    Each partition then passes on its first ``k`` values of a column only.
    """
    counts = None
    for name, df in tables.items():
        texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
        if not texts:
            continue
        cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts]
        one = df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))).where("value is not null")
        counts = one if counts is None else counts.union(one)
    column = ["table_name", "column_name"]
    counts = counts.groupBy(*column, "value").agg(F.count("*").alias("value_count"))
    rows = counts.groupBy(*column).agg(F.sum("value_count").alias("_rows"))
    place = F.row_number().over(Window.partitionBy(*column).orderBy(F.desc("value_count"), "value"))
    return counts.withColumn("value_rank", place).where(F.col("value_rank") <= k).join(rows, column).select(
        *column, "value_rank", "value", "value_count", (F.col("value_count") / F.col("_rows")).alias("value_share")
    )


# Expected result over the nine raw inputs as DuckDB SQL, for the tests.

FREQUENT_VALUES_SQL = "WITH texts AS (" + " UNION ALL ".join(
    f"SELECT '{DATASET_TABLES[name]}' AS table_name, '{f.name}' AS column_name, {f.name} AS value FROM {DATASET_TABLES[name]}"
    for name, schema in RAW_SCHEMAS.items() for f in schema.fields if f.dataType.simpleString() == "string"
) + """), counts AS (SELECT table_name, column_name, value, count(*) AS value_count FROM texts WHERE value IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, row_number() OVER (PARTITION BY table_name, column_name ORDER BY value_count DESC, value) AS value_rank,
       value, value_count, value_count / sum(value_count) OVER (PARTITION BY table_name, column_name) AS value_share
FROM counts QUALIFY value_rank <= 10
"""
