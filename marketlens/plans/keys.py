"""Checks of the keys that the star schema declares but that no load enforces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.expected_sql import with_fact
from marketlens.plans.star import DIM_GEOLOCATION_SQL, DIM_PRODUCTS_SQL, DIM_SELLERS_SQL
from marketlens.schemas import PRIMARY_KEYS, REFERENCES

KEY = ["table_name", "column_name"]


def _values(tables: Mapping[str, DataFrame], table: str, columns: list[str]) -> DataFrame:
    """Rows per value of each column, all columns of a table in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        tables[table].select(F.lit(table).alias("table_name"), F.explode(pairs).alias("_of"))
        .groupBy("table_name", "_of.column_name", "_of.value").agg(F.count(F.lit(1)).alias("rows"))
    )


def declared_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that break each declared primary key and reference of the star schema.

    A primary key is broken by rows without a value and by all rows that share
    one; a reference by rows whose value the referenced table lacks. Keys
    without violations show 0. ``violating_values`` counts distinct values, so
    rows without one add nothing to it.
    """
    spark = tables["fact_order_items"].sparkSession
    primary = [_values(tables, table, [column]) for table, column in PRIMARY_KEYS.items()]
    unique = primary[0]
    for part in primary[1:]:
        unique = unique.unionByName(part)
    unique = unique.withColumn("broken", F.col("value").isNull() | (F.col("rows") > 1))

    known = None
    for column, table in REFERENCES.items():
        part = tables[table].select(
            F.lit(column).alias("column_name"), F.col(PRIMARY_KEYS[table]).alias("value"), F.lit(True).alias("_known")
        ).distinct()
        known = part if known is None else known.unionByName(part)
    referring = _values(tables, "fact_order_items", list(REFERENCES)).join(known, ["column_name", "value"], "left")
    referring = referring.withColumn("broken", F.col("value").isNotNull() & F.col("_known").isNull()).drop("_known")

    found = unique.unionByName(referring).groupBy(*KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("broken"), F.col("rows"))).alias("violating_rows"),
        F.count(F.when(F.col("broken"), F.col("value"))).alias("violating_values"),
    )
    declared = spark.createDataFrame(
        [(table, column, "primary") for table, column in PRIMARY_KEYS.items()]
        + [("fact_order_items", column, "reference") for column in REFERENCES],
        "table_name string, column_name string, key_type string",
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "violating_rows", "violating_values")]
    return declared.join(found, KEY, "left").select(*KEY, "key_type", *counts)


# Expected result as DuckDB SQL, for the tests.

_PRIMARY_SQL = """
SELECT '{table}' AS table_name, '{column}' AS column_name, 'primary' AS key_type,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE v IS NULL OR n > 1), 0)::BIGINT AS violating_rows,
       count(v) FILTER (WHERE n > 1) AS violating_values
FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1)
"""
_REFERENCE_SQL = """
SELECT 'fact_order_items', '{column}', 'reference', count(*),
       count({column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)),
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL))
FROM fact
"""

DECLARED_KEY_AUDIT_SQL = with_fact(
    f", dim_products AS ({DIM_PRODUCTS_SQL}), dim_sellers AS ({DIM_SELLERS_SQL}), dim_geolocation AS ({DIM_GEOLOCATION_SQL})"
    + " UNION ALL ".join(
        [_PRIMARY_SQL.format(table=table, column=column) for table, column in PRIMARY_KEYS.items()]
        + [_REFERENCE_SQL.format(column=c, table=t, key=PRIMARY_KEYS[t]) for c, t in REFERENCES.items()]
    )
)
