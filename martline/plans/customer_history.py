"""Keeping the customer history table current, one delivery after another.

Each delivery adds observations: the first line of every order not seen
before gives the customer's name and segment on the order date. Since
deliveries arrive in file order, an order's first line is in the first
delivery that holds the order, so an observation never changes later. A
delivery touches the customers it observes. For each of them the versions are
recomputed from the stored versions and the new observations: a late line can
start a version earlier, which moves the end of the version before it. Only
the touched customers are rewritten, as a new run of their full version set;
reading the table takes, per customer, the rows of the latest run that
touched it. A version keeps its key once assigned; new versions are numbered
after the largest stored key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.operators.history import scd2_versions
from martline.operators.keys import first_by_key, with_dense_index
from martline.plans.clean import FILE_ORDER, read_export, unnumbered_clean_rows
from martline.plans.deliveries import FILE, load_in_steps
from martline.session import shared_dir
from martline.sources.store import TableStore, new_run_id

VERSION_SCHEMA = ("version_key bigint, customer_id string, customer_name string, segment string, "
                  "valid_from date, valid_to date, is_current int, _run string")
ATTRS = ["customer_name", "segment"]


def current_versions(store: TableStore) -> DataFrame:
    """The history table as it stands: each customer's rows from its latest run."""
    if not store.has("customer_versions"):
        return store.spark.createDataFrame([], VERSION_SCHEMA)
    rows = store.read("customer_versions")
    latest = rows.groupBy("customer_id").agg(F.max("_run").alias("_run"))
    return rows.join(latest, ["customer_id", "_run"])


def merge_delivery(spark: SparkSession, raw_step: DataFrame, store: TableStore, run_id: str) -> None:
    clean = unnumbered_clean_rows(raw_step)
    firsts = first_by_key(clean.filter(F.col("order_id").isNotNull()), ["order_id"], FILE_ORDER,
                          ["customer_id", "customer_name", "segment", "order_date", *FILE])
    if store.has("seen_orders"):
        firsts = firsts.join(store.read("seen_orders"), "order_id", "left_anti")
    firsts = firsts.checkpoint(eager=True)
    observed = (firsts.filter(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()
                              & F.col("segment").isNotNull())
                .groupBy("customer_id", *ATTRS).agg(F.min("order_date").alias("valid_from")))
    stored = current_versions(store)
    touched = observed.select("customer_id").distinct()
    before = stored.join(touched, "customer_id", "left_semi")
    merged = (before.select("customer_id", *ATTRS, "valid_from", "version_key")
              .unionByName(observed.withColumn("version_key", F.lit(None).cast("long")))
              .groupBy("customer_id", *ATTRS)
              .agg(F.min("valid_from").alias("valid_from"), F.max("version_key").alias("version_key")))
    w = Window.partitionBy("customer_id").orderBy("valid_from", *ATTRS)
    nxt = F.lead("valid_from").over(w)
    merged = merged.select("customer_id", *ATTRS, "valid_from", "version_key",
                           F.date_sub(nxt, 1).alias("valid_to"),
                           F.when(nxt.isNull(), 1).otherwise(0).alias("is_current")).checkpoint(eager=True)
    top = (store.read("customer_versions").agg(F.max("version_key")).first()[0]
           if store.has("customer_versions") else None) or 0
    fresh = with_dense_index(merged.filter(F.col("version_key").isNull()).drop("version_key"),
                             ["customer_id", "valid_from", *ATTRS], "version_key", start=top + 1)
    rows = merged.filter(F.col("version_key").isNotNull()).unionByName(fresh)
    store.write("customer_versions", rows.select(
        "version_key", "customer_id", *ATTRS, "valid_from", "valid_to", "is_current",
        F.lit(run_id).alias("_run")), run_id)
    store.write("seen_orders", firsts, run_id)


def merge_deliveries(raw: DataFrame, store: TableStore, period: str = "year",
                     max_steps: int | None = None) -> bool:
    """Merge the deliveries not yet merged into ``store``; True when all are merged."""
    return load_in_steps(raw, store, ["customer_versions", "seen_orders"], merge_delivery, period, max_steps)


def versions_as_of(store: TableStore, delivery: str | None = None, before: str | None = None) -> DataFrame:
    """The history table as it stood once a delivery was merged.

    The delivery is named by its file, or is the last one that landed before a moment. Each
    order's first line is stored with the delivery that brought it, so the versions known then
    follow from the stored lines; their keys are those of the current table. Without such a
    delivery there are no rows.
    """
    landed = F.col("src_file") == delivery if delivery else F.col("loaded_at") < F.lit(before).cast("timestamp_ntz")
    last = store.read("deliveries").filter(landed).agg(F.max(F.struct(*FILE)).alias("_last")).dropna()
    seen = store.read("seen_orders").dropna(subset=["customer_id", *ATTRS])
    # one row: the delivery
    known = seen.join(F.broadcast(last), F.struct(*FILE) <= F.col("_last"))
    versions = scd2_versions(known, "customer_id", ATTRS, "order_date", None)
    keys = current_versions(store).select("version_key", "customer_id", *ATTRS)
    return versions.join(keys, ["customer_id", *ATTRS]).select(
        "version_key", "customer_id", *ATTRS, "valid_from", "valid_to", "is_current")


def _merged_store(spark: SparkSession, folder: str) -> TableStore:
    store = TableStore(spark, f"{shared_dir(spark)}/martline/customer_history/{new_run_id()}")
    merge_deliveries(read_export(spark, folder), store)
    return store


def customer_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The customer history merged from one year's deliveries after the other, in a new
    store below the shared folder."""
    return current_versions(_merged_store(spark, folder)).drop("_run")


def customer_history_as_of(spark: SparkSession, folder: str, delivery: str | None = None,
                           before: str = "2013-07-01 00:00:00") -> DataFrame:
    """The customer history as it stood after the last delivery before mid-2013, or after the
    one named, answered from a merged store."""
    return versions_as_of(_merged_store(spark, folder), delivery, before)
