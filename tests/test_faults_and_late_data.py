"""Late deliveries, oversized cells, long chains, ties and planted faults."""
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from martline.operators.mining import connected_groups
from martline.plans import analytics, clean, pipelines
from martline.schemas import SPECS
from martline.sources.store import TableStore


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_groups_follow_a_chain_of_any_length(spark):
    ids = list(range(300))
    random.Random(2).shuffle(ids)
    rows = [(i, f"link{k}") for a, b, k in zip(ids, ids[1:], range(300)) for i in (a, b)] + [(900, None), (901, "alone")]
    got = {r["id"]: r["group_id"] for r in connected_groups(
        spark.createDataFrame(rows, "id long, link string"), "id", "link").collect()}
    assert got == {i: 0 for i in ids} | {900: 900, 901: 901}


@pytest.fixture(scope="module")
def raw(spark, data_root):
    """Four files of a small export: one place is first named in the last file, and two
    files land within one second."""
    template = clean.read_export(spark, os.path.join(data_root, "sf0.001")).filter(
        "order_id IS NOT NULL AND postal_code RLIKE '^[0-9]+$' AND order_date RLIKE '^[0-9]+/[0-9]+/[0-9]+$'").first().asDict()
    start = dt.datetime(2012, 3, 1, 1)

    def line(file, after, order, city, region="East", **cells):
        return template | {"src_file": file, "src_line": 1, "loaded_at": start + after, "order_id": order,
                           "order_date": "1/2/2012", "ship_date": "1/5/2012", "city": city, "region": region,
                           "customer_id": f"C{order}", "customer_name": "Ann Lee", "segment": "Business",
                           "sales": "10.5", "quantity": "2", "discount": "0.1", "profit": "1", "shipping_cost": "1"} | cells

    rows = [line("f", dt.timedelta(0), "A1", "Oslo"), line("g", dt.timedelta(milliseconds=500), "A2", "Bergen", region=None),
            line("h", dt.timedelta(days=400), "A3", "Bergen"), line("e", dt.timedelta(days=-3), "A4", "Oslo", postal_code="99999")]
    schema = clean.read_export(spark, os.path.join(data_root, "sf0.001")).schema
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)


def test_an_oversized_discount_is_rejected_not_fatal(spark, raw, scratch_dir):
    huge = raw.withColumn("discount", F.when(F.col("src_file") == "f", "950000000000000").otherwise(F.col("discount")))
    store = TableStore(spark, f"{scratch_dir}/huge")
    model, counts = pipelines.load_normalized_model(spark, huge, store)
    assert [r["reason"] for r in model.rejects.filter("order_id = 'A1'").collect()] == ["measure"]
    assert {r["table_name"]: r["rows_written"] for r in counts.collect()}["order_lines"] == 3


def test_reconciliation_shows_a_lost_fact(spark):
    lines = spark.createDataFrame([("a", 1, "5.00"), ("a", 2, "6.00"), ("b", 3, "1.00")], "order_id string, line_id int, sales string")
    lines = lines.withColumn("sales", F.col("sales").cast("decimal(12,2)"))
    rows = {r["order_id"]: r for r in analytics.reconciliation(
        lines, lines.filter("line_id = 1"), lines.filter("line_id = 3")).collect()}
    assert (rows["a"]["source_lines"], rows["a"]["fact_lines"], rows["a"]["rejected_lines"]) == (2, 1, 0)
    assert (rows["b"]["fact_lines"], rows["b"]["rejected_lines"]) == (0, 1)


def test_customer_scores_with_ties_and_orders_without_lines(spark):
    rng = random.Random(3)
    orders = [(f"o{i}", f"c{rng.randint(0, 24)}", dt.date(2014, 1, 1) + dt.timedelta(rng.randint(0, 9))) for i in range(80)]
    lines = [(o[0], rng.choice([1, 2, 5])) for o in orders if rng.random() < .7 for _ in range(2)]
    o = spark.createDataFrame(orders, "order_id string, customer_id string, order_date date")
    ln = spark.createDataFrame(lines, "order_id string, sales int").withColumn("sales", F.col("sales").cast("decimal(12,2)"))
    got = {r["customer_id"]: tuple(r)[1:] for r in analytics.score_customers(analytics.rfm_measures(o, ln)).collect()}
    latest, spent = max(d for *_, d in orders), {}
    for order, sales in lines:
        spent[order] = spent.get(order, 0) + sales
    per = {}
    for c in {c for _, c, _ in orders}:
        own = [(i, d) for i, who, d in orders if who == c]
        if any(i in spent for i, _ in own):
            per[c] = ((latest - max(d for _, d in own)).days, len(own), sum(spent.get(i, 0) for i, _ in own))
    score = lambda worse: 1 + 5 * sum(worse) // len(per)
    assert got == {c: (*v, score(o[0] > v[0] for o in per.values()), score(o[1] < v[1] for o in per.values()),
                       score(o[2] < v[2] for o in per.values())) for c, v in per.items()}


def test_strict_append_refuses_rows_without_a_parent(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/strict")
    pipelines.create_tables(spark, store, [SPECS["dim_shipmode"], SPECS["dim_product"]])
    fact = SPECS["fact_sales"]
    row = spark.range(1).select(*[F.lit(1).cast(c.dtype).alias(c.name) for c in fact.columns])
    with pytest.raises(pipelines.ValidationError, match="no parent"):
        pipelines.append_strict(store, fact, row)
    assert not store.has("fact_sales")
