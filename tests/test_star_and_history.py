import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martline.operators.history import point_in_time_key, scd2_versions
from martline.plans import normalized, star
from martline.sources.tables import source_tables
from tests.compare import assert_same, duck_connection

D = dt.date


def test_history_a_b_a_gives_two_versions(spark):
    obs = spark.createDataFrame(
        [("c1", "A", D(2020, 1, 1)), ("c1", "B", D(2020, 3, 1)), ("c1", "A", D(2020, 6, 1))],
        "cid string, name string, d date")
    v = {r["name"]: r for r in scd2_versions(obs, "cid", ["name"], "d", "k").collect()}
    assert v["A"]["valid_to"] == D(2020, 2, 29) and v["A"]["is_current"] == 0
    assert v["B"]["valid_to"] is None and v["B"]["is_current"] == 1
    probes = spark.createDataFrame([(1, "c1", D(2019, 12, 31)), (2, "c1", D(2020, 2, 29)),
                                    (3, "c1", D(2020, 3, 1)), (4, "zz", D(2020, 3, 1))],
                                   "p int, cid string, d date")
    got = {r["p"]: r["k"] for r in point_in_time_key(probes, scd2_versions(obs, "cid", ["name"], "d", "k"),
                                                     "cid", "d", "k").collect()}
    assert got == {1: None, 2: v["A"]["k"], 3: v["B"]["k"], 4: None}


def test_overlapping_versions_take_earliest_start(spark):
    versions = spark.createDataFrame(
        [(1, "c", D(2020, 1, 1), D(2020, 12, 31)), (2, "c", D(2020, 6, 1), None),
         (3, "c", D(2020, 3, 1), D(2020, 4, 1))],
        "k long, cid string, valid_from date, valid_to date")
    probes = spark.createDataFrame([(1, "c", D(2020, 3, 15)), (2, "c", D(2021, 1, 1)),
                                    (3, "c", D(2020, 7, 1))], "p int, cid string, d date")
    out = point_in_time_key(probes, versions, "cid", "d", "k").collect()
    assert len(out) == 3
    assert {r["p"]: r["k"] for r in out} == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_star_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck_connection(folder)
    for name in ("dim_date", "dim_product", "dim_customer", "dim_location", "dim_shipmode",
                 "fact_sales", "fact_rejects", "reject_summary", "first_reject_reasons"):
        assert_same(getattr(star, name)(spark, folder), con, getattr(star, name.upper() + "_SQL"))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_normalized_matches_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duck_connection(folder)
    for name in ("customers", "locations", "shippers", "suppliers", "categories", "products",
                 "orders", "order_lines"):
        assert_same(getattr(normalized, "norm_" + name)(spark, folder), con,
                    getattr(normalized, f"NORM_{name.upper()}_SQL"))
    assert_same(normalized.normalized_rejects(spark, folder), con, normalized.NORMALIZED_REJECTS_SQL)


def test_planted_lookup_faults_are_rejected_with_reasons(spark, data_root):
    src = source_tables(spark, os.path.join(data_root, "sf0.001"))
    line = src["order_lines"].orderBy("line_id").first()
    order = src["orders"].filter(F.col("order_id") == line["order_id"]).first()
    # remove that line's product and customer from the dimensions' sources
    src["products"] = src["products"].filter(F.col("product_id") != line["product_id"])
    src["customers"] = src["customers"].filter(F.col("customer_id") != order["customer_id"])
    dims = star.build_dimensions(spark, src)
    resolved = star.resolve_lines(src, dims)
    facts, rejects = star.facts_from(resolved), star.rejects_from(resolved)
    assert facts.count() + rejects.count() == src["order_lines"].count()
    reasons = {r["line_id"]: r["reason"] for r in rejects.collect()}
    assert reasons[line["line_id"]] == (f"ProductID={line['product_id']}, "
                                        f"CustomerID={order['customer_id']}")
    natural = star.reject_view(src)
    assert natural.exceptAll(rejects).count() == 0 and rejects.exceptAll(natural).count() == 0
    assert star.fact_view(src).count() == facts.count()
    summary = star.reject_counts(rejects).agg(F.sum("rejected_rows")).first()[0]
    assert summary == rejects.count()
    first = star.first_reasons(rejects).collect()
    assert [r["position"] for r in first] == list(range(1, len(first) + 1)) and len(first) <= 10


def test_no_orders_fails(spark, data_root):
    src = source_tables(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(star.NoOrdersError):
        star.calendar_bounds(src["orders"].limit(0))


def test_reversed_calendar_bounds_give_empty_calendar(spark):
    assert star.dim_date_between(spark, D(2020, 1, 2), D(2020, 1, 1)).count() == 0
    cal = {r["full_date"]: r for r in star.dim_date_between(spark, D(2014, 12, 28), D(2015, 1, 4)).collect()}
    assert cal[D(2014, 12, 29)]["week"] == 1 and cal[D(2014, 12, 29)]["year"] == 2014
    assert cal[D(2015, 1, 3)]["is_weekend"] == 1 and cal[D(2015, 1, 3)]["day_of_week"] == 6
    assert cal[D(2015, 1, 3)]["month_name"] == "January" and cal[D(2015, 1, 3)]["day_name"] == "Saturday"
