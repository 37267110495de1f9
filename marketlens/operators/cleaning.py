"""Cleaning operators: names, timestamps, null filling, casts, widths, duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import normalize_header, truncate_utf8
from marketlens.functions.timestamps import parse_timestamp


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: lower case, trimmed ends, each space turned into ``_``."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def parse_timestamps(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Parse the listed timestamp text columns in place; absent columns are skipped."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: parse_timestamp(c, strict=strict) for c in present})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the given columns by their defaults, keeping column types."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def cast_integers(df: DataFrame, cols: Iterable[str], to: str = "int") -> DataFrame:
    """Cast to an integer type by truncation toward zero (4.5 gives 4)."""
    return df.withColumns({c: F.col(c).cast(to) for c in cols})


def truncate_strings(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Cut over-long text to its declared UTF-8 byte width instead of failing."""
    present = {c: w for c, w in widths.items() if c in df.columns}
    return df.withColumns({c: truncate_utf8(c, w) for c, w in present.items()})


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows distinct on every selected column; NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per non-NULL key, the whole row that comes first by ``order_by``.

    Runs as one hash aggregation with ``min_by``, which combines map-side, so
    a key holding a large share of the rows never lands whole in one task.
    The ordering must be unique per row for the choice to be deterministic.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    order_name = order_by if isinstance(order_by, str) else None
    values = [c for c in (cols or df.columns) if c not in keys and c != order_name]
    filtered = df
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    picked = filtered.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in values]), order).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])


def filter_members(df: DataFrame, col: str, members: Iterable[object] | None = None) -> DataFrame:
    """Categorical filter; ``None`` keeps every row."""
    if members is None:
        return df
    return df.where(F.col(col).isin(list(members)))


def normalize_header_column(df: DataFrame, header_col: str = "header", out_col: str = "normalized") -> DataFrame:
    """Add the normalized form of a column of header names (see ``normalize_name``)."""
    from marketlens.functions.text import normalize_name

    return df.withColumn(out_col, normalize_name(header_col))
