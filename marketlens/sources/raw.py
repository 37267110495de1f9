"""Reading the raw inputs of one run.

A run reads nine named inputs through a manifest that maps each input name
to a location. Locations are Parquet tables or comma-separated text (a file or
a folder of files).
When a plan needs "first row in file order", the reader adds an ordering
column built at the scan from the file path and the row's index in its file,
so the order survives any later shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import normalize_header
from marketlens.schemas import INPUT_NAMES, RAW_SCHEMAS
from marketlens.sources.csv import infer_types, read_csv

FILE_ORDER = "_file_order"

# Table names of the nine inputs inside a dataset folder.
DATASET_TABLES: dict[str, str] = {
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "payments": "raw_payments",
    "reviews": "raw_reviews",
    "customers": "raw_customers",
    "products": "raw_products",
    "sellers": "raw_sellers",
    "geolocation": "raw_geolocation",
    "category_translation": "category_translation",
}


class MissingInputError(FileNotFoundError):
    """Raised when an input named in the manifest cannot be found."""


def dataset_manifest(root: str, file_format: str = "parquet") -> dict[str, str]:
    """Manifest for a dataset folder holding one table per input, named ``<table>.<file_format>``."""
    base = root.rstrip("/")
    return {name: f"{base}/{DATASET_TABLES[name]}.{file_format}" for name in INPUT_NAMES}


def read_parquet(
    spark: SparkSession, path: str, with_file_order: bool = False, schema: T.StructType | None = None
) -> DataFrame:
    """Scan a Parquet table, under a declared schema when given.

    ``with_file_order`` adds ``_file_order``, whose ascending order is the
    stored row order, file by file: ``struct(file_path, row_index)``.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    if not with_file_order:
        return df
    row = F.col("_metadata.row_index")
    return df.withColumn(FILE_ORDER, F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the location exists, checked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class RawInputs:
    """The raw inputs of one run, read lazily by input name.

    Known inputs are read under their declared schemas, with header names
    normalized. ``check()`` verifies that every location exists before
    anything is read, so a run with a missing input fails before it writes
    anything.
    """

    def __init__(self, spark: SparkSession, manifest: Mapping[str, str], file_format: str = "parquet"):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"inputs are 'parquet' or 'csv', not {file_format!r}")
        self.spark = spark
        self.manifest = dict(manifest)
        self.file_format = file_format

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, file_format: str = "parquet") -> "RawInputs":
        return cls(spark, dataset_manifest(root, file_format), file_format)

    def check(self) -> "RawInputs":
        missing = [n for n in INPUT_NAMES if n not in self.manifest]
        missing += [n for n, p in self.manifest.items() if not path_exists(self.spark, p)]
        if missing:
            raise MissingInputError(f"missing raw inputs: {', '.join(sorted(set(missing)))}")
        return self

    def table(self, name: str, with_file_order: bool = False) -> DataFrame:
        if name not in self.manifest:
            raise MissingInputError(f"input {name!r} is not in the manifest")
        if self.file_format == "csv":
            order = FILE_ORDER if with_file_order else None
            return read_csv(self.spark, self.manifest[name], RAW_SCHEMAS[name], order_column=order)
        df = read_parquet(self.spark, self.manifest[name], with_file_order, RAW_SCHEMAS.get(name))
        return df.toDF(*[normalize_header(c) for c in df.columns])

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_NAMES:
            return self.table(name)
        raise AttributeError(name)


def load_dataset(spark: SparkSession, manifest: Mapping[str, str]) -> DataFrame:
    """Read every input of a manifest and count its rows, repeated rows included.

    Fails before reading when any input is missing. Returns ``input_name`` and
    ``row_count`` per input; the counts run as one job over a union of
    per-input counts.
    """
    inputs = RawInputs(spark, manifest).check()
    parts = [
        inputs.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("input_name"), "row_count")
        for name in INPUT_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inferred_schemas(inputs: RawInputs) -> DataFrame:
    """Column types inferred from the content of the comma-separated inputs, one row per table and column."""
    inputs.check()
    out = None
    for name, path in inputs.manifest.items():
        part = infer_types(inputs.spark, path).select(F.lit(DATASET_TABLES.get(name, name)).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Expected results as DuckDB SQL, for the manifest load over a dataset's tables, for the tests.
LOAD_DATASET_MANIFEST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS input_name, (SELECT count(*) FROM {table}) AS row_count"
    for name, table in DATASET_TABLES.items()
)
