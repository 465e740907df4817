import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from martline.plans import clean, models
from martline.sources.tables import source_tables

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, SCALE)


def test_delivery_days_beats_ship_mode_mean(spark, folder):
    lines = models._order_lines(source_tables(spark, folder)).withColumn(
        "target", F.greatest(F.datediff("ship_date", "order_date"), F.lit(0)))
    train = lines.filter(F.col("order_date") < F.lit(models.SPLIT))
    test = lines.filter(F.year("order_date") == 2014)
    base = test.join(train.groupBy("ship_mode").agg(F.avg("target").alias("b")), "ship_mode", "left")
    pred = models.delivery_days_model(spark, folder)
    assert pred.count() == test.count()
    r = base.join(pred, "line_id").agg(
        F.avg(F.abs(F.col("target") - F.coalesce("b", F.lit(0)))).alias("base"),
        F.avg(F.abs(F.col("target") - F.col("predicted_days"))).alias("model")).first()
    assert r["model"] <= r["base"] + 1e-9


def test_loss_classifier_auc_at_least_discount(spark, folder):
    src = source_tables(spark, folder)
    lines = models._order_lines(src).filter(F.year("order_date") == 2014).select(
        "line_id", (F.col("profit") < 0).cast("double").alias("label"),
        F.col("discount").cast("double").alias("d"))
    scored = models.loss_line_classifier(spark, folder).join(lines, "line_id")
    assert scored.filter((F.col("loss_probability") < 0) | (F.col("loss_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="loss_probability").evaluate(scored)
    base = BinaryClassificationEvaluator(rawPredictionCol="d").evaluate(scored)
    assert auc >= base - 1e-9


def test_demand_forecast_beats_last_quarter(spark, folder):
    src = source_tables(spark, folder)
    cats = src["products"].join(src["categories"], "category_id")
    q = (src["order_lines"].join(src["orders"], "order_id").join(cats, "product_id")
         .groupBy("category_name", "sub_category", F.trunc("order_date", "quarter").alias("q"))
         .agg(F.sum("quantity").alias("u")))
    keys = ["category_name", "sub_category"]
    act = q.filter(F.col("q") == F.lit(dt.date(2014, 10, 1))).select(*keys, F.col("u").alias("act"))
    naive = q.filter(F.col("q") == F.lit(dt.date(2014, 7, 1))).select(*keys, F.col("u").alias("nv"))
    f = (models.product_demand_forecast(spark, folder).join(act, keys, "left")
         .join(naive, keys, "left").fillna(0, ["act", "nv"]))
    r = f.agg(F.sum(F.abs(F.col("forecast_units") - F.col("act"))).alias("m"),
              F.sum(F.abs(F.col("nv") - F.col("act"))).alias("b")).first()
    assert r["m"] <= r["b"]


def test_sales_forecast_beats_seasonal_naive(spark, folder):
    c = clean.clean_extract(spark, folder).filter(F.col("market").isNotNull())
    mon = c.groupBy("market", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("s"))
    act = mon.filter(F.year("month") == 2014).select("market", "month", F.col("s").alias("act"))
    nv = mon.filter(F.year("month") == 2013).select("market", F.add_months("month", 12).alias("month"),
                                                    F.col("s").alias("nv"))
    fc = models.sales_forecast_by_market(spark, folder)
    markets_2013 = mon.filter(F.year("month") == 2013).select("market").distinct().count()
    assert fc.count() == 12 * markets_2013
    j = fc.join(act, ["market", "month"], "left").join(nv, ["market", "month"], "left").fillna(0.0)
    r = j.agg(F.sum(F.abs(F.col("forecast") - F.col("act"))).alias("m"),
              F.sum(F.abs(F.col("nv") - F.col("act"))).alias("b")).first()
    assert r["m"] <= r["b"]
