"""Creating the order-entry database and adding an export to it."""
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from martline.operators.quality import append_violations
from martline.plans import database
from martline.plans.clean import read_export
from martline.plans.pipelines import ValidationError, append_strict
from martline.schemas import NORMALIZED, ORDER_LINES
from martline.sources.store import TableStore
from martline.sources.tables import source_tables
from tests.compare import assert_same, duck_connection


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_create_refuses_an_existing_database(spark, folder, scratch_dir):
    source, store = source_tables(spark, folder), TableStore(spark, f"{scratch_dir}/db")
    used = source["order_lines"].join(source["products"], "product_id").filter("supplier_id IS NOT NULL").first()["supplier_id"]
    source["suppliers"] = source["suppliers"].withColumn(  # made up: a name too long for its column
        "supplier_name", F.when(F.col("supplier_id") == used, F.repeat(F.lit("x"), 151)).otherwise(F.col("supplier_name")))
    made = {r["table_name"]: r for r in database.create_database(source, store).collect()}
    assert made["suppliers"]["rows_rejected"] == 1 and made["products"]["rows_rejected"] > 0 and made["order_lines"]["rows_rejected"] > 0
    assert all(r["rows_written"] + r["rows_rejected"] == source[n].count() for n, r in made.items())
    assert sum(r["rows_rejected"] for r in made.values()) == store.read("rejected_rows").count()
    commits = store.commits()
    with pytest.raises(database.DatabaseExists):
        database.create_database(source_tables(spark, folder), store)
    assert store.commits() == commits

    declared = {(r["table_name"], r["column_name"]): r for r in store.read("declarations").collect()}
    assert declared["order_lines", "discount"]["default_value"] == "0" and declared["orders", "order_id"]["in_key"]
    line = store.read("order_lines").limit(1).drop("discount", "shipping_cost").withColumn("line_id", F.lit(10**9))
    append_strict(store, ORDER_LINES, line)
    added = store.read("order_lines").filter(f"line_id = {10**9}").first()
    assert (added["discount"], added["shipping_cost"]) == (0, 0)


def test_of_two_creates_at_once_one_fails(spark, folder, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/db")

    def create(_):
        try:
            return database.create_database(source_tables(spark, folder), store).count()
        except database.DatabaseExists:
            return None

    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(create, range(2)), key=str) == [8, None]
    assert len(store.commits()) == 1


def test_append_export(spark, folder, scratch_dir):
    store, source = TableStore(spark, f"{scratch_dir}/db"), source_tables(spark, folder)
    database.create_database(source, store)
    before = store.read_all()
    raw = read_export(spark, folder)
    assert_same(database.append_export(store, raw), duck_connection(folder), database.APPEND_EXPORT_TO_DATABASE_SQL)
    after = store.read_all()
    nothing = {name: df.limit(0) for name, df in before.items()}
    assert not append_violations(after, nothing, NORMALIZED).collect()
    for name, df in source.items():
        assert not df.exceptAll(after[name]).count()
    new = after["orders"].join(source["orders"], "order_id", "left_anti")
    # an order refers to the highest id of its place, whichever load brought it
    place = after["locations"].groupBy(*database.PLACE).agg(F.max("location_id").alias("top"))
    assert not new.join(after["locations"], "location_id").join(place, database.PLACE).filter("location_id != top").count()
    again = database.append_export(store, raw).collect()
    assert {r["rows_appended"] for r in again} == {0} and store.read("quarantine").count() == after["quarantine"].count() > 0


def test_a_fault_appends_nothing(spark, folder, scratch_dir):
    store, source = TableStore(spark, f"{scratch_dir}/db"), source_tables(spark, folder)
    database.create_database({n: df.limit(0) for n, df in source.items()}, store)
    commits = store.commits()
    # made up: an order line of a product that is in neither store nor batch
    faulty = source | {"order_lines": source["order_lines"].withColumn("product_id", F.lit("none"))}
    with pytest.raises(ValidationError, match="product_id has no parent"):
        database.append_batch(store, faulty)
    assert store.commits() == commits and store.read("orders").count() == 0
    lacking = source | {"order_lines": source["order_lines"].drop("discount")}
    assert database.append_batch(store, lacking).filter("rows_appended > 0").count() == 8
    assert store.read("order_lines").filter("discount != 0").count() == 0
    with pytest.raises(ValueError, match="profit"):
        database.append_batch(store, source | {"order_lines": source["order_lines"].drop("profit")})


def test_queries_against_sql(spark, data_root):
    for part in ("sf0.001", "sf0.01"):
        folder = f"{data_root}/{part}"
        assert_same(database.create_order_database(spark, folder), duck_connection(folder), database.CREATE_ORDER_DATABASE_SQL)
    assert_same(database.append_export_to_database(spark, folder), duck_connection(folder), database.APPEND_EXPORT_TO_DATABASE_SQL)
