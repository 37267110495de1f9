"""Header-less pipe-delimited staging text with a NULL token, loaded by position.

This is the interchange format of the stored tables: fields separated by
``|``, missing values written as the token ``NULL``, quotes doubled inside
quoted fields and no trimming of edge spaces. Loading binds columns by
position into the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "NULL"
_OPTIONS = dict(
    sep="|", quote='"', escape='"', nullValue=NULL_TOKEN, header="false",
    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", encoding="UTF-8",
    timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
)
# Empty text is written as a quoted empty field, so it stays apart from NULL;
# a quoted empty field reads back as empty text.
_WRITE_OPTIONS = dict(_OPTIONS, emptyValue='""')
_READ_OPTIONS = dict(_OPTIONS, emptyValue="", multiLine="true")


def write_delimited(df: DataFrame, path: str) -> None:
    """Export ``df`` as pipe-delimited text, one part file per task."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def load_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load pipe-delimited text by position into the declared types.

    Fields are read as text and cast; a value that does not fit its type
    becomes NULL here (see ``marketlens.sources.rejects`` for listing them).
    """
    as_text = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(schema))])
    raw = spark.read.options(**_READ_OPTIONS).schema(as_text).csv(path)
    return raw.select(
        *[
            (F.col(f"_c{i}") if isinstance(f.dataType, T.StringType) else F.col(f"_c{i}").try_cast(f.dataType)).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )


CORRUPT = "_corrupt_record"


def load_delimited_checked(
    spark: SparkSession, path: str, schema: T.StructType, table: str, started_at
) -> tuple[DataFrame, DataFrame]:
    """Load pipe-delimited text by position and list what does not fit.

    Returns ``(clean, rejects)``. A line with the wrong number of fields is
    one reject (``colname`` NULL, the whole line as ``raw_line``); a field
    whose text does not cast to its declared type is one reject with that
    column and value, and is NULL in the clean rows. The text is parsed
    once; both results derive from that scan.
    """
    fields = [T.StructField(f"_c{i}", T.StringType(), True) for i in range(len(schema))]
    as_text = T.StructType([*fields, T.StructField(CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.options(**_READ_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
        .schema(as_text).csv(path)
    )
    typed = [
        (F.col(f"_c{i}") if isinstance(f.dataType, T.StringType) else F.col(f"_c{i}").try_cast(f.dataType))
        for i, f in enumerate(schema.fields)
    ]
    shaped = raw.where(F.col(CORRUPT).isNull())
    clean = shaped.select(*[c.alias(f.name) for c, f in zip(typed, schema.fields)])
    start = F.lit(started_at).cast("timestamp_ntz")
    bad_fields = shaped.select(
        F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("colname"), F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_c{i}").alias("raw_field_value"),
                (F.col(f"_c{i}").isNotNull() & typed[i].isNull()).alias("bad"),
            )
            for i, f in enumerate(schema.fields)
        ])).alias("_f")
    ).select("_f.*").where("bad").select(
        start.alias("starttime"), F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("raw_line"),
        "colname", "raw_field_value", "type", F.lit("Invalid value for declared type").alias("err_reason"),
    )
    # Spark reads the corrupt-record column only beside a data column, hence the coalesce.
    bad_lines = raw.where(F.col(CORRUPT).isNotNull()).select(
        start.alias("starttime"), F.lit(table).alias("table_name"),
        F.coalesce(F.col(CORRUPT), F.col("_c0")).alias("raw_line"),
        F.lit(None).cast("string").alias("colname"), F.lit(None).cast("string").alias("raw_field_value"),
        F.lit(None).cast("string").alias("type"), F.lit("Wrong number of fields").alias("err_reason"),
    )
    return clean, bad_fields.unionByName(bad_lines)
