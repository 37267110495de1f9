"""The whole load gives the same tables from comma-separated files as from Parquet ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import warehouse
from marketlens.schemas import RAW_SCHEMAS, STAR_TABLES
from marketlens.sources.csv import MISSING_TOKENS, infer_types, write_csv
from marketlens.sources.raw import DATASET_TABLES, FILE_ORDER, MissingInputError, RawInputs, dataset_manifest, read_parquet
from marketlens.sources.store import TableStore


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_csv_and_parquet_inputs_give_the_same_tables(spark, request, tmp_path, data):
    source = dataset_manifest(request.getfixturevalue(data))
    for name, schema in RAW_SCHEMAS.items():
        rows = read_parquet(spark, source[name], with_file_order=True).sort(FILE_ORDER).select(*schema.names)
        texts = [f.name for f in schema.fields if f.dataType.simpleString() == "string"]
        rows = rows.withColumns({c: F.when(~F.col(c).isin(list(MISSING_TOKENS)), F.col(c)) for c in texts})
        rows.write.parquet(f"{tmp_path}/parquet/{DATASET_TABLES[name]}.parquet")
        # Headers as people write them, in another order.
        headed = rows.select(*[F.col(c).alias(f" {c.upper().replace('_', ' ')} ") for c in reversed(schema.names)])
        write_csv(headed, f"{tmp_path}/csv/{DATASET_TABLES[name]}.csv")
    stores = {}
    for kind in ("parquet", "csv"):
        stores[kind] = TableStore(spark, f"{tmp_path}/store-{kind}")
        warehouse.run_star_schema(RawInputs.from_root(spark, f"{tmp_path}/{kind}", kind), stores[kind])
    for table in (*STAR_TABLES, warehouse.RFM_TABLE):
        a, b = (stores[kind].read(table) for kind in ("parquet", "csv"))
        assert a.schema == b.schema
        assert a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table


def test_a_missing_file_fails_the_load_before_it_writes(spark, tmp_path):
    write_csv(spark.createDataFrame([("a", "b")], RAW_SCHEMAS["category_translation"]), f"{tmp_path}/category_translation.csv")
    with pytest.raises(MissingInputError):
        jobs.star_schema_from_csv(spark, str(tmp_path))
    assert jobs.store_for(spark, str(tmp_path)).tables() == []


def test_inferred_types(spark, tmp_path):
    # Made-up fields for the test; the last row alone decides the column "late".
    lines = [
        "whole,big,real,late,none,day,odd name,hex",
        '1,9223372036854775807,1.5,1,,2018-01-01,"a,\n""b""",7',
        "NA,1,NaN,2,NULL,2018-01-02,,1d",
        "-3,9223372036854775808,-1e3,x,N/A,,c,0x1",
    ]
    path = tmp_path / "t.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    assert [tuple(r) for r in infer_types(spark, str(path)).collect()] == [
        (1, "whole", "bigint", 2, 3), (2, "big", "double", 3, 3), (3, "real", "double", 3, 3), (4, "late", "string", 3, 3),
        (5, "none", "string", 0, 3), (6, "day", "string", 2, 3), (7, "odd name", "string", 2, 3), (8, "hex", "string", 3, 3),
    ]


def test_starting_afresh_leaves_empty_tables_of_the_declared_types(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("dim_sellers", spark.range(3))  # a table with other columns
    queries = {t: getattr(jobs, t)(spark, sf001).schema for t in (*STAR_TABLES, warehouse.RFM_TABLE)}
    expected = [
        (t, i + 1, f.name, f.dataType.simpleString(), 0) for t, s in queries.items() for i, f in enumerate(s.fields)
    ]
    for _ in range(2):
        assert [tuple(r) for r in warehouse.create_star_schema(store).collect()] == expected
