"""Forecasts and scores trained on earlier orders.

The models are grouped statistics (medians, smoothed rates, seasonal
profiles) fitted with ``groupBy`` and applied with joins, or Spark ML
estimators on a handful of per-customer features; training and scoring run
as ordinary distributed jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.plans.clean import clean_extract_unnumbered
from martline.sources.tables import source_tables

SPLIT = dt.date(2014, 1, 1)


def _order_lines(src: dict[str, DataFrame]) -> DataFrame:
    orders = src["orders"].join(src["shippers"], "shipper_id", "left")
    return src["order_lines"].join(orders, "order_id")


def _backoff(df: DataFrame, tables: list[tuple[DataFrame, list[str], str]], out: str) -> DataFrame:
    """Left join each fitted table in turn and take the first non-null value."""
    cols = []
    for i, (table, keys, value) in enumerate(tables):
        df = df.join(table.withColumnRenamed(value, f"_v{i}"), keys, "left")
        cols.append(F.col(f"_v{i}"))
    return df.withColumn(out, F.coalesce(*cols)).drop(*[f"_v{i}" for i in range(len(tables))])


def delivery_days_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery days for 2014 lines, per ship mode.

    Within a mode the days are close to uniform, so the mean and the median
    come close in absolute error. Each mode takes whichever of the two had
    the smaller error on 2013 lines when fitted on the years before, then is
    refitted on all lines before 2014.
    """
    lines = _order_lines(source_tables(spark, folder)).withColumn(
        "target", F.greatest(F.datediff("ship_date", "order_date"), F.lit(0)).cast("double"))
    train = lines.filter(F.col("order_date") < F.lit(SPLIT))

    def fit(df):
        return df.groupBy("ship_mode").agg(
            F.avg("target").alias("mean"),
            F.percentile_approx("target", 0.5, 10000).cast("double").alias("median"))
    early = fit(train.filter(F.col("order_date") < F.lit(dt.date(2013, 1, 1))))
    held = train.filter(F.col("order_date") >= F.lit(dt.date(2013, 1, 1))).join(early, "ship_mode")
    choice = held.groupBy("ship_mode").agg(
        (F.avg(F.abs(F.col("target") - F.col("median")))
         < F.avg(F.abs(F.col("target") - F.col("mean")))).alias("use_median"))
    fitted = fit(train).join(choice, "ship_mode", "left").select(
        "ship_mode", F.when(F.col("use_median"), F.col("median")).otherwise(F.col("mean"))
        .alias("m"))
    overall = train.agg(F.avg("target").alias("m")).withColumn("_all", F.lit(1))
    test = lines.filter((F.col("order_date") >= F.lit(SPLIT))
                        & (F.col("order_date") < F.lit(dt.date(2015, 1, 1)))).withColumn("_all", F.lit(1))
    scored = _backoff(test, [(fitted, ["ship_mode"], "m"), (overall, ["_all"], "m")],
                      "predicted_days")
    return scored.select("line_id", F.coalesce("predicted_days", F.lit(0.0)).alias("predicted_days"))


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a 2014 line loses money, from an isotonic regression of the loss
    label on discount over earlier lines.

    Losses rise with discount far more than with anything else about a line, so
    the fit is the calibrated, non-decreasing loss rate per discount; a
    vanishing share of the discount itself breaks the ties between levels the
    fit pools together.
    """
    src = source_tables(spark, folder)
    lines = (_order_lines(src).withColumn("label", (F.col("profit") < 0).cast("double"))
             .withColumn("d", F.col("discount").cast("double")))
    train = lines.filter(F.col("order_date") < F.lit(SPLIT))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["d"], outputCol="features"),
                            IsotonicRegression(labelCol="label", isotonic=True)])
    model = pipe.fit(train)
    test = lines.filter((F.col("order_date") >= F.lit(SPLIT))
                        & (F.col("order_date") < F.lit(dt.date(2015, 1, 1))))
    scored = model.transform(test)
    p = F.col("prediction") * F.lit(1 - 1e-6) + F.lit(1e-6) * F.least(F.greatest("d", F.lit(0.0)),
                                                                      F.lit(1.0))
    return scored.select("line_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
                         .cast("double").alias("loss_probability"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units for the quarter from 2014-10-01 per category pair.

    The total of the last quarter carries the level; each pair gets its share
    of the last three quarters' units, which is steadier than its own last
    quarter alone.
    """
    src = source_tables(spark, folder)
    cats = src["products"].join(src["categories"], "category_id").select(
        "product_id", "category_name", "sub_category")
    q = (src["order_lines"].join(src["orders"].select("order_id", "order_date"), "order_id")
         .join(cats, "product_id")
         .withColumn("quarter", F.trunc("order_date", "quarter"))
         .filter(F.col("quarter") < F.lit(dt.date(2014, 10, 1)))
         .groupBy("category_name", "sub_category", "quarter")
         .agg(F.sum("quantity").cast("double").alias("units")))
    keys = ["category_name", "sub_category"]
    recent = q.filter(F.col("quarter") >= F.lit(dt.date(2014, 1, 1)))
    totals = recent.groupBy("quarter").agg(F.sum("units").alias("u")).collect()
    last_level = sum(r["u"] for r in totals if r["quarter"] == dt.date(2014, 7, 1))
    three = sum(r["u"] for r in totals)
    shares = recent.groupBy(*keys).agg(F.sum("units").alias("s3"))
    out = q.select(*keys).distinct().join(shares, keys, "left")
    share = F.coalesce("s3", F.lit(0.0)) / F.lit(three) if three else F.lit(0.0)
    return out.select(*keys, (share * F.lit(float(last_level))).cast("double").alias("forecast_units"))


def sales_forecast_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly 2014 sales per market: the market's 2013 total, grown by the overall
    2012-to-2013 growth, spread over the months by the seasonal shares of all markets
    and years before 2014 (pooled, so one noisy month does not carry over)."""
    clean = clean_extract_unnumbered(spark, folder).filter(F.col("market").isNotNull())
    monthly = (clean.filter(F.col("order_date") < F.lit(SPLIT))
               .groupBy("market", F.year("order_date").alias("year"),
                        F.month("order_date").alias("m"))
               .agg(F.sum("sales").alias("sales"))).checkpoint(eager=True)
    by_year = {r["year"]: r["s"] for r in monthly.groupBy("year").agg(F.sum("sales").alias("s")).collect()}
    growth = by_year[2013] / by_year[2012] if by_year.get(2012) and 2013 in by_year else 1.0
    grand = sum(by_year.values()) or 1.0
    shares = monthly.groupBy("m").agg((F.sum("sales") / F.lit(grand)).alias("share"))
    t13 = (monthly.filter(F.col("year") == 2013).groupBy("market")
           .agg(F.sum("sales").alias("t13")))
    grid = (t13.select("market", "t13", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
            .join(shares, "m", "left").fillna(0.0, ["share"]))
    return grid.select("market", F.make_date(F.lit(2014), F.col("m"), F.lit(1)).alias("month"),
                       (F.col("t13") * F.lit(growth) * F.col("share")).cast("double").alias("forecast"))


def _customer_features(src: dict[str, DataFrame], as_of) -> DataFrame:
    order_sales = src["order_lines"].groupBy("order_id").agg(F.sum("sales").alias("sales"))
    past = src["orders"].filter(F.col("order_date") <= F.lit(as_of)).join(order_sales, "order_id")
    return past.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("double").alias("recency_days"),
        F.count_distinct("order_id").cast("double").alias("frequency"),
        F.sum("sales").cast("double").alias("monetary"))


def customer_churn_model(spark: SparkSession, folder: str, horizon: int = 180) -> DataFrame:
    """Chance that each customer active in the last year orders nothing in the next
    ``horizon`` days, from a logistic regression on recency, frequency and spend
    fitted at an earlier cut-off whose outcome is known."""
    src = source_tables(spark, folder)
    last = src["orders"].agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=horizon)
    feats = _customer_features(src, cut).filter(F.col("recency_days") <= 365)
    later = (src["orders"].filter((F.col("order_date") > F.lit(cut))
                                  & (F.col("order_date") <= F.lit(last)))
             .select("customer_id").distinct().withColumn("came_back", F.lit(1)))
    train = feats.join(later, "customer_id", "left").withColumn(
        "label", F.when(F.col("came_back").isNull(), 1.0).otherwise(0.0))
    cols = ["recency_days", "frequency", "monetary"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(maxIter=50)])
    model = pipe.fit(train)
    current = _customer_features(src, last).filter(F.col("recency_days") <= 365)
    scored = model.transform(current)
    return scored.select("customer_id", *cols,
                         vector_to_array("probability")[1].alias("churn_probability"))


def customer_kmeans_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 11
                             ) -> DataFrame:
    """Customers grouped by k-means on standardized log recency, frequency and spend."""
    src = source_tables(spark, folder)
    last = src["orders"].agg(F.max("order_date")).first()[0]
    feats = _customer_features(src, last)
    logs = feats.select("customer_id", "recency_days", "frequency", "monetary",
                        F.log1p("recency_days").alias("lr"), F.log1p("frequency").alias("lf"),
                        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("lm"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                            KMeans(k=k, seed=seed, featuresCol="features",
                                   predictionCol="segment")])
    model = pipe.fit(logs)
    return model.transform(logs).select("customer_id", F.col("segment").cast("int"),
                                        "recency_days", "frequency", "monetary")
