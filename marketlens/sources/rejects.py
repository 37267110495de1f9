"""Quarantine of raw fields that cannot be loaded into their declared type.

Timestamp text is checked against the accepted layouts; every non-blank,
invalid field becomes one reject row with the table, the record id, the
column and the raw text. The clean load keeps the row and sets the field to
NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import is_blank, is_valid_timestamp_text
from marketlens.operators.ranking import top_k

REJECT_REASON = "Invalid timestamp format or value"
REJECT_COLUMNS = ("starttime", "table_name", "record_id", "colname", "raw_field_value", "type", "err_reason")


def timestamp_rejects(
    tables: Mapping[str, tuple[DataFrame, str, tuple[str, ...]]],
    started_at: dt.datetime,
) -> DataFrame:
    """Reject rows for invalid timestamp text.

    ``tables`` maps a table name to (raw DataFrame, record-id column,
    timestamp columns). Each table is scanned once: its checked columns are
    turned into (column, text) pairs with ``explode`` and filtered, so
    repeated raw rows give repeated rejects.
    """
    parts = []
    for name, (df, id_col, cols) in tables.items():
        pairs = df.select(
            F.col(id_col).alias("record_id"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("colname"), F.col(c).alias("raw_field_value")) for c in cols])).alias("_f"),
        ).select("record_id", "_f.*")
        bad = pairs.where(~is_blank("raw_field_value") & ~is_valid_timestamp_text("raw_field_value"))
        parts.append(bad.select(
            F.lit(started_at).cast("timestamp_ntz").alias("starttime"), F.lit(name).alias("table_name"),
            "record_id", "colname", "raw_field_value", F.lit("timestamp").alias("type"),
            F.lit(REJECT_REASON).alias("err_reason"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_load_error(rejects: DataFrame) -> DataFrame:
    """The most recent reject; ties by table, column, record id and raw text."""
    return top_k(
        rejects,
        [F.col("starttime").desc(), F.col("table_name").asc(), F.col("colname").asc(),
         F.col("record_id").asc(), F.col("raw_field_value").asc()],
        1,
    )
