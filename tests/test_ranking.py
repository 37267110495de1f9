"""The parallel tile operator equals SQL NTILE, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import global_ntiles


def tiles(df, n, parts):
    out = global_ntiles(df, n, "id", {"up": F.col("v"), "t": -F.col("v")}, num_partitions=parts).collect()
    assert {r.id: r.up for r in out} == builtin(df, n, F.col("v").asc_nulls_first())
    return dict((r.id, r.t) for r in out)


def builtin(df, n, order=None):
    w = Window.orderBy(F.col("v").desc_nulls_first() if order is None else order, F.col("id").asc())
    return dict((r.id, r.t) for r in df.withColumn("t", F.ntile(n).over(w)).collect())


def test_seven_and_three_rows(spark):
    seven = spark.createDataFrame([(i, 0) for i in range(7)], "id int, v int")
    assert [t for _, t in sorted(tiles(seven, 5, 3).items())] == [1, 1, 2, 2, 3, 4, 5]
    three = spark.createDataFrame([(i, 0) for i in range(3)], "id int, v int")
    assert [t for _, t in sorted(tiles(three, 5, 4).items())] == [1, 2, 3]


@settings(max_examples=12, deadline=None)
@given(
    values=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=0, max_size=60),
    n=st.integers(1, 7),
    parts=st.integers(1, 9),
)
def test_matches_builtin_ntile(spark, values, n, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    assert tiles(df, n, parts) == builtin(df, n)
