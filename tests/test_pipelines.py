import os

import pytest
from pyspark.sql import functions as F

from martline.plans import clean, pipelines
from martline.sources.store import TableStore
from martline.sources.tables import source_tables


def test_loads_write_committed_snapshots_and_reconcile(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    model, counts = pipelines.load_normalized_model(spark, clean.read_export(spark, folder), store)
    norm = {r["table_name"]: r["rows_written"] for r in counts.collect()}
    lines = clean.clean_extract(spark, folder).count()
    assert norm["order_lines"] + store.read("normalized_rejects").count() == lines
    star_counts = {r["table_name"]: r["rows_written"]
                   for r in pipelines.load_star_schema(spark, model.tables(), store).collect()}
    assert star_counts["fact_sales"] + star_counts["fact_rejects"] == norm["order_lines"]
    fact_sales = store.read("fact_sales").agg(F.sum("sales")).first()[0] or 0
    lines_sales = store.read("order_lines").agg(F.sum("sales")).first()[0] or 0
    rejected = store.read("fact_rejects").count()
    if rejected == 0:
        assert fact_sales == lines_sales
    # a rerun gives the same tables, and readers see only the newest run
    _, again = pipelines.load_normalized_model(spark, clean.read_export(spark, folder), store)
    assert {r["table_name"]: r["rows_written"] for r in again.collect()} == norm
    assert store.read("customers").count() == norm["customers"]


def test_star_load_writes_nothing_without_orders(spark, data_root, scratch_dir):
    src = source_tables(spark, os.path.join(data_root, "sf0.001"))
    src["orders"] = src["orders"].limit(0)
    store = TableStore(spark, os.path.join(scratch_dir, "empty"))
    with pytest.raises(RuntimeError):
        pipelines.load_star_schema(spark, src, store)
    assert store.commits() == []


def test_insert_ignore_keeps_stored_rows(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "ins"))
    run = "00000000000000000001-test"
    store.write("customers", spark.createDataFrame([("CUS1", "x")], "customer_id string, name string"), run)
    store.commit(run, ["customers"])
    batch = spark.createDataFrame([("CUS1", "y"), ("CUS2", "a")], "customer_id string, name string")
    assert pipelines.append_new_rows(store, "customers", batch, ["customer_id"]) == 1
    assert sorted(tuple(r) for r in store.read("customers").collect()) == [("CUS1", "x"), ("CUS2", "a")]


def test_create_tables_and_strict_append(spark, scratch_dir):
    from martline.schemas import CUSTOMERS, NORMALIZED, STAR
    store = TableStore(spark, os.path.join(scratch_dir, "strict"))
    pipelines.create_tables(spark, store, NORMALIZED + STAR)
    assert store.read("order_lines").count() == 0
    declared = [s for s in STAR if s.name == "fact_sales"][0].schema
    got = store.read("fact_sales").schema
    # Parquet reads every column back as nullable; names and types must match
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in declared]
    rows = spark.createDataFrame([("CUS1", "Ana", "Consumer")], CUSTOMERS.schema)
    assert pipelines.append_strict(store, CUSTOMERS, rows) == 1
    # a repeated key and a too long segment: nothing of the batch is committed
    bad = spark.createDataFrame([("CUS1", "Bo", "Consumer"), ("CUS2", "Cy", "S" * 30)], CUSTOMERS.schema)
    with pytest.raises(pipelines.ValidationError):
        pipelines.append_strict(store, CUSTOMERS, bad)
    assert [tuple(r) for r in store.read("customers").collect()] == [("CUS1", "Ana", "Consumer")]
