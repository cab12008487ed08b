"""Declared-schema source reads."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldops.sources.warehouse import SchemaMismatch, load_sources, scan_source


def test_scan_returns_every_row_in_declared_order(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "tickets.parquet")
    df = scan_source(spark, "tickets", path)
    assert df.columns == ["numero_protocolo", "id_cliente_contrato", "adminversion", "primeiro_procedimento"]
    assert df.count() == spark.read.parquet(path).count()


def test_scan_rejects_missing_and_retyped_columns(spark, tmp_path):
    base = spark.createDataFrame([("P1", 1, 3, "x")], "numero_protocolo string, id_cliente_contrato bigint, adminversion int, primeiro_procedimento string")
    missing = str(tmp_path / "missing")
    base.drop("adminversion").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column adminversion"):
        scan_source(spark, "tickets", missing)
    retyped = str(tmp_path / "retyped")
    base.withColumn("adminversion", F.col("adminversion").cast("string")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="adminversion is string"):
        scan_source(spark, "tickets", retyped)


def test_all_sources_load_with_declared_types(spark, data_root):
    src = load_sources(spark, os.path.join(data_root, "odd"))
    assert dict(src.service_orders.dtypes)["data_abertura_os"] == "timestamp_ntz"
    assert dict(src.subscriber_plans.dtypes)["caixa"] == "double"


def test_wall_clock_timestamps_read_without_ntz_inference(spark, data_root, tmp_path):
    import shutil

    copy = tmp_path / "service_orders.parquet"
    shutil.copy(os.path.join(data_root, "sf0.001", "service_orders.parquet"), copy)
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")
    try:
        df = scan_source(spark, "service_orders", str(copy))
        assert dict(df.dtypes)["data_abertura_os"] == "timestamp_ntz"
        first = df.orderBy("so").first()
    finally:
        spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    again = scan_source(spark, "service_orders", os.path.join(data_root, "sf0.001", "service_orders.parquet"))
    assert again.orderBy("so").first() == first


@pytest.mark.parametrize("whole_first", [True, False])
def test_every_file_of_a_table_is_checked(spark, tmp_path, whole_first):
    """One file lacks a column; Spark itself would read it as NULL there."""
    path = tmp_path / "tickets"
    path.mkdir()
    whole = {"numero_protocolo": ["P1"], "id_cliente_contrato": [1], "adminversion": [3], "primeiro_procedimento": ["x"]}
    types = {"numero_protocolo": "string", "id_cliente_contrato": "int64", "adminversion": "int32", "primeiro_procedimento": "string"}

    def write(name, columns):
        pq.write_table(pa.table({c: pa.array(whole[c], types[c]) for c in columns}), path / name)

    write("part-0.parquet" if whole_first else "part-1.parquet", list(whole))
    assert scan_source(spark, "tickets", str(path)).count() == 1
    write("part-1.parquet" if whole_first else "part-0.parquet", [c for c in whole if c != "adminversion"])
    with pytest.raises(SchemaMismatch, match="missing column adminversion"):
        scan_source(spark, "tickets", str(path))
    write("part-1.parquet" if whole_first else "part-0.parquet", list(whole))
    assert scan_source(spark, "tickets", str(path)).count() == 2
