"""Structured Streaming jobs over a landing folder of export files.

Every job reads the landing folder with ``readStream`` and handles each
micro-batch in ``foreachBatch``. A batch writes its rows into the snapshot
store and then commits them under the batch id; a batch whose commit exists
is skipped when the stream replays it after a restart, and a half-written
batch is redone into a fresh run folder. Together with the stream's own
checkpoint this gives exactly-once results across stops and restarts.

Jobs that keep values by key (orders, customers) let the stream aggregate by key:
the engine keeps that state with the checkpoint, and a batch gets the keys it touched
with their values so far. What a batch costs then follows its own rows, not those that
came before. Lines already seen are remembered by a short key stored with each line.

Deliveries are assumed to land in file order (loaded_at, src_file), one or
more whole files per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.operators.keys import with_dense_index
from martline.plans.clean import (
    CLEAN_COLUMNS, FILE_ORDER, clean_rows, rejected_rows, typed_lines)
from martline.session import staged
from martline.sources.export import EXPORT_COLUMNS, EXPORT_SCHEMA, LANDED_COLUMNS
from martline.sources.store import TableStore, new_run_id


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of export lines, oldest files first."""
    return (spark.readStream.schema(EXPORT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


# State that a batch writes anew instead of adding to it.
REPLACED = frozenset({"open_days", "arrivals", "customer_totals"})


class StopRequested(RuntimeError):
    """Raised inside a batch to stop the stream before that batch is handled."""


def run_batches(spark: SparkSession, landing: str, checkpoint: str, store: TableStore,
                handle: Callable[[DataFrame, TableStore, str], list[str]],
                files_per_batch: int = 1, max_batches: int | None = None,
                by_key: Callable[[DataFrame], DataFrame] | None = None,
                columns: Sequence[str] | None = None) -> bool:
    """Drain the landing folder through ``handle``, committing each batch once.

    ``handle(batch, store, run_id)`` writes the batch's tables under ``run_id``
    and returns their names. ``by_key`` adds keys to the stream or aggregates it. A batch of an
    aggregated stream holds the groups that its lines touched, with their values since the stream
    began; ``handle`` must read it exactly once, as reading it updates that state. ``columns`` names the
    columns that ``handle`` uses: a batch cannot leave out columns once the stream has begun, so
    without them every use of a batch reads whole lines. With ``max_batches`` the stream stops, like a
    crash, when the next batch begins; that batch is not marked processed, so
    a restart picks it up. Returns True when the landing folder was drained.
    """
    done = store.finished_steps()
    handled = {"n": 0}

    def each(batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        if step in done:
            return
        if max_batches is not None and handled["n"] >= max_batches:
            raise StopRequested(step)
        run_id = new_run_id()
        tables = handle(batch, store, run_id)
        store.commit(run_id, tables, mode="append", step=step,
                     replaced=[t for t in tables if t in REPLACED or "/" in t])
        done.add(step)
        handled["n"] += 1

    stream = read_landing(spark, landing, files_per_batch)
    if columns is not None:
        stream = stream.select(*columns)
    if by_key is not None:
        stream = by_key(stream)
    query = (stream.writeStream.foreachBatch(each).outputMode("append" if by_key is None else "update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:
        if "StopRequested" in str(err):
            return False
        raise
    return True


def _rows_so_far(store: TableStore, names: list[str]) -> int:
    return sum(store.read(n).count() for n in names if store.has(n))


def _keyed_if_clean(lines: DataFrame, key: str) -> DataFrame:
    """Typed lines whose ``key`` is null where a date cannot be read.

    Such lines are left out after grouping: a filter before it would have every date parsed twice.
    """
    has_dates = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    return typed_lines(lines, keep_raw=()).withColumn(key, F.when(has_dates, F.col(key)))


# Cleaning ------------------------------------------------------------------------

def clean_batch(batch: DataFrame, store: TableStore, run_id: str) -> list[str]:
    """Clean one batch: numbered after every line stored before it."""
    offset = _rows_so_far(store, ["clean_lines", "quarantine"])
    numbered = with_dense_index(batch, list(FILE_ORDER), "seq", start=offset + 1,
                                transform=lambda d: typed_lines(d))
    store.write("clean_lines", clean_rows(numbered), run_id)
    store.write("quarantine", rejected_rows(numbered), run_id)
    return ["clean_lines", "quarantine"]


def clean_lines_output(store: TableStore) -> DataFrame:
    return store.read("clean_lines").select(*CLEAN_COLUMNS)


# Dropping repeated deliveries ----------------------------------------------------------

DEDUP_COLUMNS = ("src_file", "src_line", "loaded_at") + LANDED_COLUMNS


def copies_by_cells(lines: DataFrame) -> DataFrame:
    """Adds ``_cells``, a digest that lines share when all their cells are equal, null to null.

    The lengths of the cells stand before their text, so no two lists of cells give one text.
    """
    lengths = [F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in EXPORT_COLUMNS]
    text = F.concat_ws(",", *lengths, F.concat_ws("", *EXPORT_COLUMNS))
    return lines.withColumn("_cells", F.unhex(F.sha2(text, 256)))


def dedup_batch(lines: DataFrame, store: TableStore, run_id: str) -> list[str]:
    """Store the earliest line of each group of copies that no earlier batch held.

    Of the lines stored before, only the digests are read.
    """
    in_order = Window.partitionBy("_cells").orderBy(*FILE_ORDER)
    first = lines.withColumn("_copy", F.row_number().over(in_order)).filter("_copy = 1")
    stored = store.read_all()
    if "unique_lines" in stored:
        first = first.join(stored["unique_lines"].select("_cells"), "_cells", "left_anti")
    store.write("unique_lines", first.select(*DEDUP_COLUMNS, "_cells"), run_id)
    return ["unique_lines"]


def unique_lines_output(store: TableStore) -> DataFrame:
    return store.read("unique_lines").drop("_cells")


# Daily sales with a lateness bound -----------------------------------------------------

SALES_COLUMNS = ("src_file", "src_line", "loaded_at", "order_id", "order_date", "ship_date", "sales")


def daily_sales_batch(batch: DataFrame, store: TableStore, run_id: str,
                      max_days_late: int = 30) -> list[str]:
    """Add the clean rows landing at most ``max_days_late`` days after their order date to the
    days still open, set later rows aside, and close days.

    A day is closed once rows have landed so late that none after them can be accepted for it.
    It is then written to ``daily_sales`` and never read or written again, so a batch costs as
    much as its own rows and the open days, however long the stream has run.
    """
    stored = store.read_all()
    # every table below is made from these few columns, so the batch is read and cleaned once
    lines = staged(typed_lines(batch, keep_raw=()).select(*SALES_COLUMNS), "sales-lines")
    clean = lines.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    late_by = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    days = (clean.filter(late_by <= max_days_late).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")))
    arrived = lines.select(F.to_date("loaded_at").alias("arrived_until"))
    if "open_days" in stored:
        days = (days.unionByName(stored["open_days"]).groupBy("order_date")
                .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales")))
        arrived = arrived.unionByName(stored["arrivals"])
    until = arrived.agg(F.max("arrived_until").alias("arrived_until")).first()[0]
    closed = F.coalesce(F.date_add("order_date", max_days_late) < F.lit(until), F.lit(False))
    days = staged(days, "daily-sales")  # a few rows a day
    store.write("daily_sales", days.filter(closed), run_id)
    store.write("open_days", days.filter(~closed), run_id)
    store.write("arrivals", store.spark.createDataFrame([(until,)], "arrived_until date"), run_id)
    store.write("late_lines", clean.filter(late_by > max_days_late)
                .select("src_file", "src_line", "loaded_at", "order_id", "order_date", "sales"),
                run_id)
    return ["daily_sales", "open_days", "arrivals", "late_lines"]


def daily_sales_output(store: TableStore) -> DataFrame:
    """Per order date: lines and sales of accepted rows, and whether the day is closed."""
    return (store.read("daily_sales").withColumn("final", F.lit(True))
            .unionByName(store.read("open_days").withColumn("final", F.lit(False))))


# Running totals per customer -----------------------------------------------------------

def _with_batch_time(lines: DataFrame) -> DataFrame:
    """Adds the start time of the batch that a line came with, which a replay keeps."""
    return lines.withColumn("_batch", F.current_timestamp())


def _is_new() -> F.Column:
    """Whether all lines of a group came with the batch at hand."""
    return F.col("_first_batch") == F.col("_last_batch")


def lines_by_customer(lines: DataFrame) -> DataFrame:
    """Groups of two kinds: all lines of a customer, and those of each of the customer's orders.

    The first carry the totals, the second tell a new order from one seen before. Lines that
    count for no customer are in the groups without a customer.
    """
    clean = _keyed_if_clean(lines, "customer_id")
    order_id = F.when(F.col("customer_id").isNotNull(), F.col("order_id"))
    as_total = F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("order_id"))
    as_order = F.struct(F.lit(False).alias("is_total"), order_id.alias("order_id"))
    return (_with_batch_time(clean)
            .select("customer_id", "order_date", "sales", "_batch", F.inline(F.array(as_total, as_order)))
            .groupBy("customer_id", "is_total", "order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
                 F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch")))


def customer_totals_batch(groups: DataFrame, store: TableStore, run_id: str) -> list[str]:
    """Put the new totals of each customer in a batch in the place of the earlier ones.

    The table has one row per customer and is written anew; the lines and orders behind
    it are not read again.
    """
    new_order = ~F.col("is_total") & F.col("order_id").isNotNull() & _is_new()
    values = ["lines", "sales", "first_order_date", "last_order_date"]
    totals = groups.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(new_order).alias("orders"), *[F.max(F.when(F.col("is_total"), F.col(c))).alias(c) for c in values])
    stored = store.read_all()
    if "customer_totals" in stored:
        before = stored["customer_totals"]
        before = before.select("customer_id", *[F.col(c).alias(f"_{c}") for c in before.columns if c != "customer_id"])
        # a customer's line count is never null, so it tells whether the batch has the customer
        totals = totals.join(before, "customer_id", "full").select(
            "customer_id", (F.coalesce("orders", F.lit(0)) + F.coalesce("_orders", F.lit(0))).alias("orders"),
            *[F.when(F.col("lines").isNotNull(), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in values])
    store.write("customer_totals", totals.select(
        "customer_id", "lines", "orders", "sales", "first_order_date", "last_order_date"), run_id)
    return ["customer_totals"]


def customer_totals_output(store: TableStore) -> DataFrame:
    return store.read("customer_totals")


# Orders kept current -------------------------------------------------------------------

ORDER_FIELDS = ("customer_id", "order_date", "ship_date", "ship_mode", "order_priority")


def lines_by_order(lines: DataFrame) -> DataFrame:
    """Orders with the header of their earliest line, and the count and sales of all lines.

    Lines that count for no order are in the group without an order.
    """
    return (_keyed_if_clean(lines, "order_id").groupBy("order_id")
            .agg(F.min(F.struct(*FILE_ORDER, *ORDER_FIELDS)).alias("header"),
                 F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")))


def orders_batch(changed: DataFrame, store: TableStore, run_id: str) -> list[str]:
    """Put the orders that a batch changed in the place of their earlier rows.

    Orders are stored by the month of their date. A header never changes, so an order stays in
    its month, and only the months with a changed order are written anew.
    """
    changed = staged(changed.filter(F.col("order_id").isNotNull()), "changed-orders")
    orders = changed.select("order_id", *[F.col(f"header.{c}").alias(c) for c in ORDER_FIELDS], "lines", "sales",
                            F.date_format("header.order_date", "yyyy-MM").alias("month"))
    months = [row["month"] for row in orders.select("month").distinct().collect()]
    before = store.read_parts("orders", "month", months)
    if before is not None:
        orders = before.join(orders, "order_id", "left_anti").unionByName(orders)
    return store.write_parts("orders", "month", months, orders, run_id)


def orders_output(store: TableStore) -> DataFrame:
    return store.read_parts("orders", "month").drop("month")
