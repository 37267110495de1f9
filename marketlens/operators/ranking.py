"""Ranking operators: exact global tiles without a single-partition window, and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _tile_starts(rows: int, n: int) -> list[int]:
    """Zero-based ranks at which the second and later tiles of ``rows`` rows begin.

    The first ``rows mod n`` tiles hold one row more than the others, as SQL
    ``NTILE`` does. Tiles beyond the last row don't begin.
    """
    q, r = divmod(rows, n)
    return [start for k in range(1, n) if (start := k * q + min(k, r)) < rows]


def global_ntiles(
    df: DataFrame, n: int, key: str, orders: Mapping[str, Column], num_partitions: int | None = None
) -> DataFrame:
    """Add, per entry of ``orders``, exactly ``NTILE(n) OVER (ORDER BY value, key)`` across all rows.

    ``orders`` maps each new column to the value it sorts by, ascending with
    NULLs first; all values have one type. ``key`` is unique and never NULL,
    and breaks ties. No task sees all rows: the (value, key) pairs of all new
    columns are range-partitioned and sorted together, and that slim layout is
    checkpointed, so that it stays as it was counted when executors are lost.
    One row count per partition then tells where each tile begins. Only those
    ``n - 1`` pairs per column reach the driver, and every row finds its tiles
    by comparing itself with them.

    ``df`` is read twice, so it should be cheap to read, such as a checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    pairs = F.array(*[F.struct(F.lit(i).alias("which"), v.alias("value")) for i, v in enumerate(orders.values())])
    order = ["which", "value", key]
    long = df.select(key, F.inline(pairs))
    ranged = long.repartitionByRange(*([num_partitions] if num_partitions else []), *order)
    laid_out = (
        ranged.sortWithinPartitions(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    )
    counts = sorted(laid_out.groupBy(F.shiftright("_rid", _LOCAL_BITS).alias("part")).count().collect())
    rows = sum(n_rows for _, n_rows in counts) // len(orders)

    def rid(rank: int) -> int:
        """Record id of the row at a rank of the whole layout."""
        for part, n_rows in counts:
            if rank < n_rows:
                return (part << _LOCAL_BITS) + rank
            rank -= n_rows
        raise IndexError("rank beyond the last row")

    wanted = [rid(i * rows + start) for i in range(len(orders)) for start in _tile_starts(rows, n)]
    starts = laid_out.where(F.col("_rid").isin(wanted)).collect()
    types = {c: laid_out.schema[c].dataType for c in ("value", key)}

    def tile(i: int, value: Column) -> Column:
        own = F.struct(value.alias("value"), F.col(key).alias("key"))
        begun = [
            own >= F.struct(F.lit(s["value"]).cast(types["value"]).alias("value"), F.lit(s[key]).cast(types[key]).alias("key"))
            for s in starts if s["which"] == i
        ]
        return sum((b.cast("bigint") for b in begun), F.lit(1).cast("bigint"))

    return df.withColumns({name: tile(i, value) for i, (name, value) in enumerate(orders.items())})


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order_by``; planned as a per-partition top-k, not a full sort."""
    return df.orderBy(*order_by).limit(k)
