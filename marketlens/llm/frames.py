"""Shared DataFrame steps: stored intermediates, bitmap filters, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

#: Bits of a key bitmap: at most 2 ** 18 rows of 64 bits, whatever the number of keys.
BITMAP_BITS = 24


def stored(df: DataFrame) -> DataFrame:
    """Write a frame under the session's shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of earlier steps.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_bitmap(keys: DataFrame, hashed) -> DataFrame:
    """Fold the keys' 64-bit hashes into words of a fixed-size bitmap: (word, bits)."""
    slot = F.shiftrightunsigned(hashed, 64 - BITMAP_BITS)
    return (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    )


def _flagged(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Add _maybe: whether the row's value may be among the keys. Only a bitmap of at most 4 MB is broadcast."""
    bitmap = key_bitmap(keys, F.xxhash64(F.col(key).cast("long")))
    slot = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("long")), 64 - BITMAP_BITS)
    hit = F.expr("coalesce((shiftrightunsigned(_bits, cast(_slot & 63 as int)) & 1) = 1, false)")
    return (
        df.withColumn("_slot", slot)
        .join(F.broadcast(bitmap.toDF("_word", "_bits")), F.shiftright("_slot", 6) == F.col("_word"), "left")
        .select(*df.columns, hit.alias("_maybe"))
    )


def maybe_among(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose value may be among the keys; none that is there gets lost.

    Wide rows that cannot match never reach the shuffle of the exact join that follows.
    """
    return _flagged(df, column, keys, key).where("_maybe").drop("_maybe")


def without(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose value is not among the keys (a column of the same name); nulls stay.

    Only rows that may match are shuffled.
    """
    flagged = _flagged(df, column, keys, column)
    return flagged.where("not _maybe").drop("_maybe").union(
        flagged.where("_maybe").drop("_maybe").join(keys.select(column), column, "left_anti").select(*df.columns)
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): one row (id, component) per linked id.

    ``component`` is the smallest id reachable. Alternates large-star and
    small-star steps until the links stop changing; the number of links never
    grows. Each step is one shuffle and a running pass over sorted neighbours,
    which also drops repeated links. Self-links and nulls are ignored.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    while True:
        near = Window.partitionBy("a").orderBy("b")
        large = (
            links.select("a", "b").union(links.select("b", "a"))
            .select("a", "b", F.first("b").over(near).alias("low"), F.lag("b").over(near).alias("last"))
            .where("b > a and not b <=> last")
            .select(F.least("a", "low").alias("a"), "b", F.expr("low < a").alias("moved"))
        )
        near = Window.partitionBy("b").orderBy("a")
        # Every id keeps one link to its lowest neighbour; the others' links go to that one as well.
        links = stored(
            large.select("a", "b", "moved", F.first("a").over(near).alias("low"), F.lag("a").over(near).alias("last"))
            .where("not a <=> last")
            .select(F.least("a", "low").alias("a"), F.expr("if(low < a, a, b)").alias("b"), F.expr("moved or low < a").alias("moved"))
        )
        if links.where("moved").isEmpty():
            break
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        links.select("a", F.col("a").alias("component")).distinct()
    )
