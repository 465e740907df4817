import datetime as dt
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martline.plans import analytics, clean, pipelines, reports
from martline.sources.export import EXPORT_COLUMNS
from martline.sources.tables import read_table


def test_delivery_quantiles_within_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    days = defaultdict(list)
    for r in analytics.facts(spark, folder).select("ship_mode", "delivery_days").collect():
        days[r["ship_mode"]].append(r["delivery_days"])
    for r in analytics.approx_delivery_quantiles(spark, folder).collect():
        values = sorted(days[r["ship_mode"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = int((q - 0.01) * n), -(-int((q + 0.01) * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and ranks[0] <= max(hi, 1) and ranks[-1] >= max(lo, 1)


def test_width_and_measure_violations(spark):
    # made-up cleaned lines for the test: one too-long name, one overflowing sale
    numbered = spark.createDataFrame(
        [(1, "C" * 25, "Ana", dt.date(2014, 1, 1), dt.date(2014, 1, 2), 1.5, "1.5"),
         (2, "C2", "Bo", dt.date(2014, 1, 1), dt.date(2014, 1, 2), 1e11, "100000000000")],
        "seq long, customer_id string, customer_name string, order_date date, ship_date date, "
        "sales double, raw_sales string")
    for c in ("discount", "profit", "shipping_cost"):
        numbered = numbered.withColumn(c, F.lit(0.0)).withColumn(f"raw_{c}", F.lit("0"))
    for c in reports.TEXT_WIDTHS:
        if c not in numbered.columns:
            numbered = numbered.withColumn(c, F.lit("x"))
    got = sorted(tuple(r) for r in reports.width_violations(numbered).collect())
    assert got == [(1, "customer_id", "C" * 25, 25), (2, "sales", "100000000000", None)]


def test_collation_groups_case_accents_and_trailing_blanks(spark):
    # made-up places for the test
    locs = spark.createDataFrame(
        [(1, "Paris", "IDF", "France", None, "North", "EU"),
         (2, "paris ", "IDF", "France", "N/A", "North", "EU"),
         (3, "Páris", "IDF", "France", None, "North", "EU"),
         (4, " Paris", "IDF", "France", None, "North", "EU"),
         (5, "Lyon", "ARA", "France", None, "North", "EU"),
         (6, "Lyon", "ARA", "France", None, "North", "EU")],
        "location_id long, city string, state string, country string, postal_code string, "
        "region string, market string")
    got = {r["location_id"]: r["group_id"] for r in reports.collated_groups(locs).collect()}
    assert got == {1: 1, 2: 1, 3: 1}


def test_foreign_key_orphans_are_found(spark, data_root):
    from martline.sources.tables import source_tables
    src = source_tables(spark, os.path.join(data_root, "sf0.001"))
    victim = src["orders"].orderBy("order_id").first()
    src["orders"] = src["orders"].filter(F.col("order_id") != victim["order_id"])
    src["products"] = src["products"].withColumn(
        "supplier_id", F.when(F.col("supplier_id").isNotNull(), F.col("supplier_id") + 100000))
    got = reports.foreign_key_violations(src).collect()
    kinds = Counter(r["fk_column"] for r in got)
    lines = src["order_lines"].filter(F.col("order_id") == victim["order_id"]).count()
    assert kinds["db_order_lines.order_id"] == lines
    assert kinds["db_products.supplier_id"] == src["products"].filter(
        F.col("supplier_id").isNotNull()).count()


def test_audit_reconciles(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    m = {r["metric"]: r["value"] for r in pipelines.load_audit(spark, folder).collect()}
    assert m["rows_clean"] + clean.extract_rejects(spark, folder).count() == m["rows_read"]
    assert m["written_order_lines"] + m["lines_rejected"] == m["rows_clean"]
    cells = clean.invalid_date_count(spark, folder).agg(F.sum("invalid_cells")).first()[0]
    assert m["invalid_date_cells"] == cells


def test_header_map_of_stored_export(spark, data_root):
    rows = reports.extract_header_map(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == 24 and all(r["source_column"] == r["canonical_column"] for r in rows)
    assert all(r["default_value"] is None for r in rows)


def test_lines_that_differ_only_in_where_cells_end_are_no_copies(spark, scratch_dir):
    cells = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("-", "1:a"), ("-1:a", ""), ("x", None), ("x", None)]
    rows = [(f"f{i}.csv", i, *pair) for i, pair in enumerate(cells)]
    lines = spark.createDataFrame(rows, "src_file string, src_line bigint, city string, state string").select(
        "src_file", "src_line", F.lit("2014-01-01").cast("timestamp_ntz").alias("loaded_at"),
        *[F.col(c) if c in ("city", "state") else F.lit("1").alias(c) for c in EXPORT_COLUMNS])
    lines.write.parquet(f"{scratch_dir}/extract_lines.parquet")
    found = reports.duplicate_deliveries(spark, scratch_dir)
    assert [(r["copies"], r["files"]) for r in found.collect()] == [(2, 2)]
