import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martline.plans import models
from martline.sources.tables import source_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_customer_gets_one_of_four_used_segments(spark, folder):
    rows = models.customer_kmeans_segments(spark, folder).collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    buyers = source_tables(spark, folder)["orders"].join(
        source_tables(spark, folder)["order_lines"], "order_id", "left_semi").select("customer_id").distinct().count()
    assert len(rows) == buyers
    assert {r["segment"] for r in rows} == {0, 1, 2, 3}
    again = models.customer_kmeans_segments(spark, folder).collect()
    assert {(r["customer_id"], r["segment"]) for r in again} == {(r["customer_id"], r["segment"]) for r in rows}


def test_churn_is_likelier_for_those_who_did_not_return(spark, data_root, scratch_dir):
    """Score as of half a year before the end, then look who ordered afterwards.

    The largest tables: among the 150 active customers of the next smaller ones, chance
    moves the measure by about 0.05.
    """
    src = source_tables(spark, os.path.join(data_root, "sf0.1"))
    last = src["orders"].agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=180)
    known = os.path.join(scratch_dir, "known")
    for name, table in src.items():
        rows = table.filter(F.col("order_date") <= F.lit(cut)) if name == "orders" else table
        rows.write.parquet(f"{known}/db_{name}.parquet")
    scores = models.customer_churn_model(spark, known).collect()
    back = {r[0] for r in src["orders"].filter(F.col("order_date") > F.lit(cut)).select("customer_id").distinct().collect()}

    def auc(value):
        gone = [value(r) for r in scores if r["customer_id"] not in back]
        kept = [value(r) for r in scores if r["customer_id"] in back]
        assert gone and kept
        return sum((g > k) + (g == k) / 2 for g in gone for k in kept) / (len(gone) * len(kept))

    by_model = auc(lambda r: r["churn_probability"])
    print("AUC", by_model, "by recency alone", auc(lambda r: r["recency_days"]))
    assert by_model > 0.5 and by_model > auc(lambda r: r["recency_days"])
