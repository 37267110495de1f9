"""Comma-separated raw inputs: header, quoted fields, missing-value tokens.

Columns bind by header name, not position: the header is read first and
the declared schema is laid over it in the file's column order. Every field
is read as text, the missing-value tokens become NULL, and the text is then
cast to the declared type, so one odd field never nulls its whole row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import normalize_header

# Field values read as missing, as the delivered files spell them.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null")


# Texts read as numbers when types are inferred.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"(?i)\A[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|nan|inf|infinity)\z"


def _as_text(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Every field as text, under the header's own column names."""
    options = dict(header="true", escape='"', quote='"', multiLine=str(multi_line).lower(), encoding="UTF-8")
    header = [h.lstrip("\ufeff") for h in spark.read.options(**options).csv(path).columns]
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h in header])
    return spark.read.options(**options).schema(schema).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    order_column: str | None = None,
) -> DataFrame:
    """Read CSV with a header under a declared schema, binding columns by name.

    ``multi_line`` keeps line breaks inside quoted fields; such files cannot
    be split, so each file is read by one task (many files read in
    parallel). A leading byte-order mark is dropped. Header names are
    normalized before matching; declared columns absent from the file come
    back as NULL and extra file columns are dropped. ``order_column`` adds a
    column of that name whose ascending order is the order of the lines, file
    by file.
    """
    raw = _as_text(spark, path, multi_line)
    delivered = {normalize_header(h): raw[f"`{h}`"] for h in raw.columns}
    tokens = list(missing_tokens)

    def field(f: T.StructField):
        if f.name not in delivered:
            return F.lit(None).cast(f.dataType).alias(f.name)
        c = delivered[f.name]
        c = F.when(c.isin(tokens), F.lit(None)).otherwise(c)
        return (c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name)

    # One task reads a block from start to end, so the ids of its lines ascend.
    line = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    order = [line.alias(order_column)] if order_column else []
    return raw.select(*[field(f) for f in schema.fields], *order)


def infer_types(
    spark: SparkSession, path: str, multi_line: bool = True, missing_tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Column types that fit every field of a CSV file: ``bigint``, ``double`` or ``string``.

    All rows are read. Missing fields fit any type; a column that has only
    those is ``string``. Dates and times stay ``string``. One row per column
    with its position, name, type, fields that aren't missing, and all rows.
    """
    raw = _as_text(spark, path, multi_line)

    def found(position: int, name: str):
        c = raw[f"`{name}`"]
        present = c.isNotNull() & ~c.isin(list(missing_tokens))
        whole = c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()
        data_type = F.when(F.every(F.when(present, whole)), "bigint").when(
            F.every(F.when(present, c.rlike(NUMBER))), "double"
        ).otherwise("string")
        return F.struct(
            F.lit(position).alias("position"), F.lit(name).alias("column_name"), data_type.alias("data_type"),
            F.count(F.when(present, 1)).alias("non_null_count"), F.count(F.lit(1)).alias("row_count"),
        )

    return raw.agg(F.array(*[found(i + 1, c) for i, c in enumerate(raw.columns)]).alias("_columns")).select(F.inline("_columns"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, quoting where needed and doubling inner quotes.

    Edge spaces are kept and NULL is written as an empty field.
    """
    (
        df.write.mode("errorifexists")
        .options(header="true", escape='"', quote='"', ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false", encoding="UTF-8")
        .csv(path)
    )
