"""The streams over deliveries of a small export, stopped on the way, against batch results."""
import os

import pytest
from pyspark.sql import functions as F

from martline.plans.clean import FILE_ORDER, clean_extract_unnumbered, read_export, rejected_rows, typed_lines
from martline.sources.export import EXPORT_COLUMNS
from martline.sources.store import TableStore
from martline.streaming import jobs
from tests.compare import rows_of


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def landing(spark, folder, tmp_path_factory):
    """One delivery for each quarter of arrival, oldest first."""
    path = str(tmp_path_factory.mktemp("landing"))
    raw = read_export(spark, folder)
    quarter = F.trunc("loaded_at", "quarter")
    for row in raw.select(quarter.alias("q")).distinct().orderBy("q").collect():
        raw.filter(quarter == F.lit(row["q"])).coalesce(1).write.mode("append").parquet(path)
    return path


def drained(spark, landing, work, handle, by_key=None):
    """The store of a stream that was stopped after two batches and started again."""
    store = TableStore(spark, f"{work}/store")
    assert not jobs.run_batches(spark, landing, f"{work}/checkpoint", store, handle, files_per_batch=4, max_batches=2,
                                by_key=by_key)
    assert jobs.run_batches(spark, landing, f"{work}/checkpoint", store, handle, files_per_batch=4, by_key=by_key)
    return store


def test_days_are_closed_once(spark, folder, landing, scratch_dir):
    store = drained(spark, landing, scratch_dir, jobs.daily_sales_batch)
    clean = clean_extract_unnumbered(spark, folder)
    late_by = F.datediff(F.to_date("loaded_at"), "order_date")
    want = clean.filter(late_by <= 30).groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    out = jobs.daily_sales_output(store)
    assert rows_of(out, ["order_date", "lines", "sales"]) == rows_of(want, ["order_date", "lines", "sales"])
    place = ["src_file", "src_line", "order_id", "order_date", "sales"]
    assert rows_of(store.read("late_lines"), place) == rows_of(clean.filter(late_by > 30), place)
    until = clean.agg(F.max(F.to_date("loaded_at"))).first()[0]
    closed = store.read("daily_sales")
    assert closed.count() == closed.select("order_date").distinct().count() > 0
    assert not closed.filter(F.date_add("order_date", 30) >= F.lit(until)).count()
    assert len(store.runs_of("open_days")) == 1 and store.read("open_days").count() < closed.count()


def test_quarantine_of_the_cleaning_stream(spark, folder, landing, scratch_dir):
    store = drained(spark, landing, scratch_dir, jobs.clean_batch)
    want = rejected_rows(typed_lines(read_export(spark, folder)))
    assert rows_of(store.read("quarantine"), want.columns) == rows_of(want, want.columns)


def test_customer_totals(spark, folder, landing, scratch_dir):
    store = drained(spark, landing, scratch_dir, jobs.customer_totals_batch, jobs.lines_by_customer)
    want = clean_extract_unnumbered(spark, folder).dropna(subset=["customer_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("sales"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    assert rows_of(jobs.customer_totals_output(store), want.columns) == rows_of(want, want.columns)
    out = jobs.customer_totals_output(store)
    assert out.count() == out.select("customer_id").distinct().count()


def test_repeated_deliveries_pass_once(spark, folder, landing, scratch_dir):
    # every delivery lands again after the last one, as a later file with later arrival times
    again = f"{scratch_dir}/landing"
    lines = read_export(spark, folder)
    lines.filter("loaded_at < '2013-01-01'").coalesce(1).write.mode("append").parquet(again)
    lines.filter("loaded_at >= '2013-01-01'").coalesce(1).write.mode("append").parquet(again)
    (lines.withColumn("loaded_at", F.expr("loaded_at + interval 10 years")).coalesce(1)
     .write.mode("append").parquet(again))
    store = TableStore(spark, f"{scratch_dir}/store")
    for most in (1, 1, None):
        jobs.run_batches(spark, again, f"{scratch_dir}/checkpoint", store, jobs.dedup_batch, max_batches=most,
                         by_key=jobs.copies_by_cells)
    want = (lines.groupBy(*EXPORT_COLUMNS).agg(F.min(F.struct(*FILE_ORDER)).alias("place"))
            .select(*EXPORT_COLUMNS, "place.*"))
    assert rows_of(jobs.unique_lines_output(store), want.columns) == rows_of(want, want.columns)


def test_orders_are_stored_once(spark, folder, landing, scratch_dir):
    store = drained(spark, landing, scratch_dir, jobs.orders_batch, jobs.lines_by_order)
    clean = typed_lines(read_export(spark, folder)).dropna(subset=["order_id", "order_date", "ship_date"])
    want = (clean.groupBy("order_id").agg(
        F.min(F.struct(*FILE_ORDER, *jobs.ORDER_FIELDS)).alias("header"),
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
        .select("order_id", *[f"header.{c}" for c in jobs.ORDER_FIELDS], "lines", "sales"))
    out = jobs.orders_output(store)
    assert rows_of(out, want.columns) == rows_of(want, want.columns)
    assert out.count() == out.select("order_id").distinct().count()


def test_daily_sales_need_few_columns(spark, landing, scratch_dir):
    seen, outputs = set(), []
    for columns in (None, jobs.SALES_COLUMNS):
        def handle(batch, store, run_id):
            seen.add(tuple(batch.columns))
            return jobs.daily_sales_batch(batch, store, run_id)
        store = TableStore(spark, f"{scratch_dir}/store-{len(outputs)}")
        assert jobs.run_batches(spark, landing, f"{scratch_dir}/checkpoint-{len(outputs)}", store, handle,
                                files_per_batch=10, columns=columns)
        outputs.append(rows_of(jobs.daily_sales_output(store), ["order_date", "lines", "sales", "final"]))
    assert jobs.SALES_COLUMNS in seen and outputs[0] == outputs[1]


def test_lines_are_copies_only_when_all_cells_are_equal(spark):
    # made-up cells: moved one column on, run together, and with the separator of the digest's lengths
    starts = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("1,2", ""), ("1", ",2"), ("a", None)]
    rows = [start + (None,) * (len(EXPORT_COLUMNS) - 2) for start in starts]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    digests = [bytes(r["_cells"]) for r in jobs.copies_by_cells(lines).collect()]
    assert len(set(digests)) == len(starts) - 1 and digests[0] == digests[-1]


def test_lines_seen_are_not_kept_whole_as_stream_state(spark, landing, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    assert jobs.run_batches(spark, landing, f"{scratch_dir}/checkpoint", store, jobs.dedup_batch, files_per_batch=10,
                            by_key=jobs.copies_by_cells)
    assert jobs.unique_lines_output(store).count() and not os.path.exists(f"{scratch_dir}/checkpoint/state")


def parsed_dates(groups):
    """How many times the plan rewrites a cell to a date."""
    return groups._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(")


def test_orders_parse_each_date_once(spark, folder):
    assert parsed_dates(jobs.lines_by_order(read_export(spark, folder))) == 2


def test_customer_totals_parse_each_date_once(spark, folder):
    assert parsed_dates(jobs.lines_by_customer(read_export(spark, folder))) == 2
