"""Analytics over the sales fact and the order-entry tables.

Fact analytics read :func:`martline.plans.star.fact_view`: the lines the
sales fact keeps, carrying their product, customer version, place and ship
mode attributes. Grouping by attributes needs no surrogate keys, so no
dimension is numbered unless a result shows its key. Year, quarter and month
come from the integer order date key (yyyymmdd).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.functions.calendar import calendar_columns
from martline.plans.clean import clean_extract
from martline.plans.normalized import NORMALIZED_BUILD_SQL, build_normalized
from martline.plans.star import STAR_BUILD_SQL as _STAR
from martline.plans.star import (
    dim_product_from, fact_view, reject_view)
from martline.session import staged, target_partitions
from martline.sources.tables import source_tables

MONEY = "decimal(22,2)"


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return fact_view(source_tables(spark, folder))


def _year(key: str = "order_date_key"):
    return (F.col(key) / 10000).cast("int")


def _month(key: str = "order_date_key"):
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def _quarter(key: str = "order_date_key"):
    return (((_month(key) - 1) / 3).cast("int") + 1).cast("int")


def _sum_money(c: str):
    return F.sum(c).cast(MONEY)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return (facts(spark, folder)
            .groupBy(_year().alias("year"), _month().alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
                 _sum_money("sales").alias("sales"), _sum_money("profit").alias("profit")))


def profit_margin_by_market_segment(spark: SparkSession, folder: str) -> DataFrame:
    out = (facts(spark, folder).groupBy("market", "segment")
           .agg(_sum_money("sales").alias("sales"), _sum_money("profit").alias("profit")))
    return out.withColumn("margin", _ratio(F.col("profit"), F.col("sales")))


def delivery_days_by_shipmode(spark: SparkSession, folder: str) -> DataFrame:
    return (facts(spark, folder).groupBy("ship_mode", "order_priority")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("delivery_days").cast("double").alias("avg_days"),
                 F.min("delivery_days").alias("min_days"), F.max("delivery_days").alias("max_days"),
                 F.count_if(F.col("delivery_days") == 0).alias("same_day_lines")))


def top_customers_by_market(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best customers per market by sales; the per-market limit runs partially
    before the shuffle, so no market's customers gather in one task."""
    per_customer = (facts(spark, folder).groupBy("market", "customer_id")
                    .agg(_sum_money("sales").alias("sales")))
    w = Window.partitionBy("market").orderBy(F.col("sales").desc(), F.col("customer_id"))
    return (per_customer.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n).select("market", "rank", "customer_id", "sales"))


def discount_band(c):
    return (F.when(c == 0, "none").when(c <= 0.2, "low").when(c <= 0.4, "mid").otherwise("high"))


def discount_band_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return (facts(spark, folder).groupBy(discount_band(F.col("discount")).alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum_money("sales").alias("sales"),
                 _sum_money("profit").alias("profit"),
                 F.count_if(F.col("profit") < 0).alias("loss_lines")))


def yoy_sales_growth_by_market(spark: SparkSession, folder: str) -> DataFrame:
    yearly = (facts(spark, folder).groupBy("market", _year().alias("year"))
              .agg(_sum_money("sales").alias("sales")))
    prior = yearly.select("market", (F.col("year") + 1).alias("year"),
                          F.col("sales").alias("prior_sales"))
    out = yearly.join(prior, ["market", "year"], "left")
    growth = F.when(F.col("prior_sales") != 0,
                    (F.col("sales") - F.col("prior_sales")).cast("double")
                    / F.col("prior_sales").cast("double"))
    return out.select("market", "year", "sales", "prior_sales", growth.alias("growth"))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per ordering weekday; the calendar attributes are computed from the date,
    exactly as the calendar table holds them."""
    cal = calendar_columns(F.col("order_date"))
    return (facts(spark, folder)
            .groupBy(cal["day_of_week"].alias("day_of_week"), cal["day_name"].alias("day_name"),
                     cal["is_weekend"].alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 _sum_money("sales").alias("sales")))


def product_rank_in_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    per_product = fact_view(src).groupBy("product_id").agg(_sum_money("sales").alias("sales"))
    keys = dim_product_from(src["products"], src["categories"], src["suppliers"])
    ranked = per_product.join(keys.select("product_key", "product_id", "category", "sub_category"),
                              "product_id")
    w = Window.partitionBy("category", "sub_category").orderBy(F.col("sales").desc())
    return ranked.select("product_key", "category", "sub_category", "product_id", "sales",
                         F.rank().over(w).cast("int").alias("rank"))


def supplier_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    per = (facts(spark, folder).groupBy("supplier_name")
           .agg(F.count_distinct("product_id").alias("products"),
                _sum_money("sales").alias("sales")))
    # one row per supplier name: the total is a window over that small aggregate
    total = F.sum("sales").over(Window.partitionBy())
    return per.select("supplier_name", "products", "sales", _ratio(F.col("sales"), total).alias("share"))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    rows = facts(spark, folder).withColumn("year", _year())
    out = rows.rollup("market", "category", "year").agg(
        F.count(F.lit(1)).alias("lines"), _sum_money("sales").alias("sales"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "market", "category", "year", "lines",
                      "sales")


def quarterly_sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    rows = facts(spark, folder).select("market", _year().alias("year"), _quarter().alias("quarter"),
                                       "sales")
    wide = rows.groupBy("market", "year").pivot("quarter", [1, 2, 3, 4]).agg(_sum_money("sales"))
    return wide.select("market", "year", *[F.col(str(q)).alias(f"q{q}_sales") for q in (1, 2, 3, 4)])


def customer_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and cumulative sales per customer. The window runs per customer over one row
    per ordering day, so a busy customer costs no more than its number of days."""
    daily = (facts(spark, folder).groupBy("customer_id", "order_date")
             .agg(_sum_money("sales").alias("day_sales")))
    w = (Window.partitionBy("customer_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("running_sales", F.sum("day_sales").over(w).cast(MONEY))


def reconciliation(lines: DataFrame, kept: DataFrame, rejected: DataFrame) -> DataFrame:
    """Source, fact and rejected lines of each order, each counted from its own table, so
    that a line lost or doubled on the way shows as a difference."""
    source = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("source_lines"), _sum_money("sales").alias("source_sales"))
    fact = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_lines"), _sum_money("sales").alias("fact_sales"))
    left_out = rejected.groupBy("order_id").agg(F.count(F.lit(1)).alias("rejected_lines"))
    return (source.join(fact, "order_id", "left").join(left_out, "order_id", "left")
            .select("order_id", "source_lines", "source_sales",
                    F.coalesce("fact_lines", F.lit(0)).cast("long").alias("fact_lines"),
                    F.coalesce("fact_sales", F.lit(0)).cast(MONEY).alias("fact_sales"),
                    F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines")))


def reconcile_fact_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    return reconciliation(src["order_lines"], fact_view(src), reject_view(src))


def approx_delivery_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile delivery days per ship mode from a quantile
    sketch; the rank error is at most 1/``accuracy`` of the mode's rows."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return (facts(spark, folder).groupBy("ship_mode").agg(q.alias("q"))
            .select("ship_mode", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


# Over the order-entry tables directly ---------------------------------------------------

def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    per = src["order_lines"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum_money("sales").alias("sales"),
        _sum_money("profit").alias("profit"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"))
    names = src["products"].select("product_id", "product_name")
    return (per.filter(F.col("profit") < 0).join(names, "product_id", "left")
            .select("product_id", "product_name", "lines", "sales", "profit", "avg_discount"))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    per_order = src["order_lines"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("value"))
    orders = (src["orders"].select("order_id").join(per_order, "order_id", "left")
              .select(F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("value", F.lit(0)).alias("value")))
    return orders.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"),
                                       F.avg(F.col("value").cast("double")).alias("avg_value"))


def worse_count(df: DataFrame, value: str, worse_first: bool) -> DataFrame:
    """Add ``_worse_<value>``: how many rows have a strictly worse value.

    Rows are counted per distinct value first, so a value that many rows share is one row
    in the sort. The running total is taken within range partitions and the totals of the
    partitions before are added.
    """
    order = F.col(value).desc() if worse_first else F.col(value).asc()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    parts = (counts.repartitionByRange(target_partitions(df.sparkSession), order)
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    offsets = parts.groupBy("_part").agg(F.sum("_n").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    worse = (parts.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
             .join(F.broadcast(offsets), "_part")
             .select(value, (F.col("_before") + F.col("_within")).alias(f"_worse_{value}")))
    return df.join(worse, value)


def rfm_measures(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer with at least one order line. Orders
    without lines count for recency and frequency too."""
    latest = orders.agg(F.max("order_date")).first()[0]
    order_sales = lines.groupBy("order_id").agg(F.sum("sales").alias("_sales"))
    return (orders.join(order_sales, "order_id", "left").groupBy("customer_id")
            .agg(F.datediff(F.lit(latest), F.max("order_date")).cast("int").alias("recency_days"),
                 F.count(F.lit(1)).alias("frequency"), F.sum("_sales").cast(MONEY).alias("monetary"))
            .filter(F.col("monetary").isNotNull()))


def score_customers(per: DataFrame) -> DataFrame:
    """Scores from 1 to 5 by the share of customers with a worse value."""
    scored = worse_count(worse_count(worse_count(per, "recency_days", True), "frequency", False),
                         "monetary", False)
    n = per.count()

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(n))).cast("int")
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_worse_recency_days").alias("r_score"),
                         score("_worse_frequency").alias("f_score"),
                         score("_worse_monetary").alias("m_score"))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    return score_customers(staged(rfm_measures(src["orders"], src["order_lines"]), "customer-measures"))


def repeat_purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive ordering days per customer; the window runs over one row
    per customer and day."""
    days = source_tables(spark, folder)["orders"].select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_days"), F.avg("gap").alias("avg_gap"),
                 F.min("gap").cast("int").alias("min_gap"), F.max("gap").cast("int").alias("max_gap"))
            .filter(F.col("order_days") >= 2))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    orders = source_tables(spark, folder)["orders"]
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    return (active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size"))


def category_mix_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each market's sales per category and sub-category, over the normalized
    tables built from the export."""
    model = build_normalized(clean_extract(spark, folder))
    rows = (model.order_lines.select("order_id", "product_id", "sales")
            .join(model.orders.select("order_id", "location_id"), "order_id")
            .join(model.locations.select("location_id", "market"), "location_id")
            .join(model.products.select("product_id", "category_id"), "product_id")
            .join(model.categories, "category_id"))
    per = rows.groupBy("market", "category_name", "sub_category").agg(
        _sum_money("sales").alias("sales"))
    # one row per (market, pair): the market total is a window over that small aggregate
    market_total = F.sum("sales").over(Window.partitionBy("market"))
    return per.withColumn("share", _ratio(F.col("sales"), market_total))


# Reference SQL (DuckDB dialect) ----------------------------------------------------


MONTHLY_SALES_BY_CATEGORY_SQL = _STAR + """
SELECT CAST(order_date_key / 10000 AS INTEGER) AS year,
  CAST(order_date_key // 100 % 100 AS INTEGER) AS month, p.category, count(*) AS lines,
  CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit) AS DECIMAL(22,2)) AS profit
FROM f_sales f JOIN d_product p USING (product_key) GROUP BY ALL
"""

DISCOUNT_BAND_PROFITABILITY_SQL = _STAR + """
SELECT CASE WHEN discount = 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
            WHEN discount <= 0.4 THEN 'mid' ELSE 'high' END AS band,
  count(*) AS lines, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit) AS DECIMAL(22,2)) AS profit, count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM f_sales GROUP BY ALL
"""

DELIVERY_DAYS_BY_SHIPMODE_SQL = _STAR + """
SELECT ship_mode, order_priority, count(*) AS lines, avg(delivery_days) AS avg_days,
  min(delivery_days) AS min_days, max(delivery_days) AS max_days,
  count(*) FILTER (WHERE delivery_days = 0) AS same_day_lines
FROM f_sales JOIN d_shipmode USING (ship_mode_key) GROUP BY ALL
"""

WEEKDAY_SALES_SQL = _STAR + """
SELECT d.day_of_week, d.day_name, d.is_weekend, count(*) AS lines,
  count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(22,2)) AS sales
FROM f_sales f JOIN d_date d ON d.date_key = f.order_date_key GROUP BY ALL
"""

TOP_CUSTOMERS_BY_MARKET_SQL = _STAR + """
SELECT market, CAST(rank AS INTEGER) AS rank, customer_id, sales FROM (
  SELECT market, customer_id, sales,
    row_number() OVER (PARTITION BY market ORDER BY sales DESC, customer_id COLLATE C) AS rank
  FROM (SELECT l.market, c.customer_id, CAST(sum(f.sales) AS DECIMAL(22,2)) AS sales
        FROM f_sales f JOIN d_location l USING (location_key) JOIN d_customer c USING (customer_key)
        GROUP BY ALL) t) r
WHERE rank <= 10
"""

LOSS_MAKING_PRODUCTS_SQL = """
SELECT l.product_id, p.product_name, count(*) AS lines, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit) AS DECIMAL(22,2)) AS profit, avg(CAST(discount AS DOUBLE)) AS avg_discount
FROM db_order_lines l LEFT JOIN db_products p USING (product_id)
GROUP BY l.product_id, p.product_name HAVING sum(profit) < 0
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT lines, count(*) AS orders, avg(value) AS avg_value FROM (
  SELECT o.order_id, count(l.line_id) AS lines, COALESCE(sum(l.sales), 0) AS value
  FROM db_orders o LEFT JOIN db_order_lines l USING (order_id) GROUP BY o.order_id) t
GROUP BY lines
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM db_orders),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
  count(*) AS customers, s.cohort_size
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY ALL
"""

REPEAT_PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM db_orders),
g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
        AS gap FROM d)
SELECT customer_id, count(*) AS order_days, avg(gap) AS avg_gap, CAST(min(gap) AS INTEGER) AS min_gap,
  CAST(max(gap) AS INTEGER) AS max_gap
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

_FACT_ATTRS = """
, fa AS (
  SELECT f.*, p.product_id, p.category, p.sub_category, p.supplier_name, c.customer_id,
    c.segment, l.market, CAST(order_date_key / 10000 AS INTEGER) AS year,
    CAST((order_date_key // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
    CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date
  FROM f_sales f JOIN d_product p USING (product_key) JOIN d_customer c USING (customer_key)
  JOIN d_location l USING (location_key))
"""

PROFIT_MARGIN_BY_MARKET_SEGMENT_SQL = _STAR + _FACT_ATTRS + """
SELECT market, segment, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
  CAST(sum(profit) AS DECIMAL(22,2)) AS profit,
  CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM fa GROUP BY ALL
"""

YOY_SALES_GROWTH_BY_MARKET_SQL = _STAR + _FACT_ATTRS + """
, y AS (SELECT market, year, CAST(sum(sales) AS DECIMAL(22,2)) AS sales FROM fa GROUP BY ALL)
SELECT a.market, a.year, a.sales, b.sales AS prior_sales,
  CASE WHEN b.sales <> 0 THEN CAST(a.sales - b.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON b.market = a.market AND b.year = a.year - 1
"""

SALES_ROLLUP_SQL = _STAR + _FACT_ATTRS + """
SELECT CAST(CASE grouping(market, category, year) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1
            ELSE 0 END AS INTEGER) AS level,
  market, category, year, count(*) AS lines, CAST(sum(sales) AS DECIMAL(22,2)) AS sales
FROM fa GROUP BY ROLLUP (market, category, year)
"""

QUARTERLY_SALES_PIVOT_SQL = _STAR + _FACT_ATTRS + """
SELECT market, year,
  CAST(sum(sales) FILTER (WHERE quarter = 1) AS DECIMAL(22,2)) AS q1_sales,
  CAST(sum(sales) FILTER (WHERE quarter = 2) AS DECIMAL(22,2)) AS q2_sales,
  CAST(sum(sales) FILTER (WHERE quarter = 3) AS DECIMAL(22,2)) AS q3_sales,
  CAST(sum(sales) FILTER (WHERE quarter = 4) AS DECIMAL(22,2)) AS q4_sales
FROM fa GROUP BY ALL
"""

SUPPLIER_SALES_SHARE_SQL = _STAR + _FACT_ATTRS + """
SELECT supplier_name, count(DISTINCT product_key) AS products,
  CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
  CAST(sum(sales) AS DOUBLE) / (SELECT CAST(sum(sales) AS DOUBLE) FROM fa) AS share
FROM fa GROUP BY ALL
"""

PRODUCT_RANK_IN_SUBCATEGORY_SQL = _STAR + _FACT_ATTRS + """
SELECT product_key, category, sub_category, product_id, sales,
  CAST(rank() OVER (PARTITION BY category, sub_category ORDER BY sales DESC) AS INTEGER) AS rank
FROM (SELECT product_key, category, sub_category, product_id,
        CAST(sum(sales) AS DECIMAL(22,2)) AS sales FROM fa GROUP BY ALL) t
"""

CUSTOMER_RUNNING_SALES_SQL = _STAR + _FACT_ATTRS + """
SELECT customer_id, order_date, day_sales,
  CAST(sum(day_sales) OVER (PARTITION BY customer_id ORDER BY order_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_sales
FROM (SELECT customer_id, order_date, CAST(sum(sales) AS DECIMAL(22,2)) AS day_sales
      FROM fa GROUP BY ALL) t
"""

RECONCILE_FACT_TO_LINES_SQL = _STAR + """
SELECT s.order_id, s.source_lines, s.source_sales, COALESCE(f.fact_lines, 0) AS fact_lines,
  CAST(COALESCE(f.fact_sales, 0) AS DECIMAL(22,2)) AS fact_sales,
  COALESCE(r.rejected_lines, 0) AS rejected_lines
FROM (SELECT order_id, count(*) AS source_lines, CAST(sum(sales) AS DECIMAL(22,2)) AS source_sales
      FROM db_order_lines GROUP BY order_id) s
LEFT JOIN (SELECT order_id, count(*) AS fact_lines, sum(sales) AS fact_sales
           FROM f_sales GROUP BY order_id) f USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS rejected_lines FROM f_rejects GROUP BY order_id) r
  USING (order_id)
"""

CATEGORY_MIX_BY_MARKET_SQL = NORMALIZED_BUILD_SQL + """
SELECT market, category_name, sub_category, sum(sales) AS sales,
  sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER (PARTITION BY market), 0)::DOUBLE AS share
FROM n_order_lines JOIN n_orders USING (order_id) JOIN n_locations USING (location_id)
JOIN n_products USING (product_id) JOIN n_categories USING (category_id)
GROUP BY market, category_name, sub_category
"""
