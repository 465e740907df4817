"""Planning and upkeep: shipping costs, what drives yearly sales, the order backlog, restated months, and the repair of
rows that the order-entry database stores twice."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martline.plans.clean import TYPED_LINES_SQL, read_export, typed_lines
from martline.plans.reports import NATURAL_KEYS
from martline.plans.star import STAR_BUILD_SQL, calendar_bounds, fact_view
from martline.session import shared_dir, staged
from martline.sources.export import EXPORT_COLUMNS
from martline.sources.store import TableStore, new_run_id
from martline.sources.tables import read_table, source_tables


def shipping_cost_by_ship_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping cost per line and per unit of the sales fact, by ship mode and market."""
    totals = fact_view(source_tables(spark, folder)).groupBy("ship_mode", "market").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("shipping_cost").cast("decimal(20,2)").alias("shipping_cost"))
    cost = F.col("shipping_cost").cast("double")
    return totals.withColumns({"cost_per_line": cost / F.col("lines"),
                               "cost_per_unit": F.when(F.col("units") != 0, cost / F.col("units"))})


def order_backlog(orders: DataFrame, shippers: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Orders placed, shipped and open per day from ``lo`` to ``hi`` and ship mode.

    An order opens on its order date and closes on its ship date. Both are counted per day
    first, so the running total reads one row per day and mode, however many orders wait.
    """
    known = orders.join(shippers.select("shipper_id", "ship_mode"), "shipper_id")
    waits = (F.col("ship_date") > F.col("order_date")).cast("int")
    moves = known.select("ship_mode", F.explode(F.array(
        F.struct(F.col("order_date").alias("full_date"), F.lit(1).alias("placed"), F.lit(0).alias("shipped"),
                 waits.alias("change")),
        F.struct(F.col("ship_date").alias("full_date"), F.lit(0).alias("placed"), F.lit(1).alias("shipped"),
                 (-waits).alias("change")))).alias("m")).select("ship_mode", "m.*")
    per_day = moves.groupBy("ship_mode", "full_date").agg(*[F.sum(c).alias(c) for c in ("placed", "shipped", "change")])
    last = F.lit(hi) if hi >= lo else F.lit(None).cast("date")
    days = known.select("ship_mode").distinct().withColumn("full_date", F.explode(F.sequence(F.lit(lo), last)))
    filled = days.join(per_day, ["ship_mode", "full_date"], "left").fillna(0)
    so_far = Window.partitionBy("ship_mode").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("full_date", "ship_mode", F.col("placed").alias("placed_orders"),
                         F.col("shipped").alias("shipped_orders"), F.sum("change").over(so_far).alias("open_orders"))


def daily_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The order backlog on each day of the calendar dimension."""
    src = source_tables(spark, folder)
    return order_backlog(src["orders"], src["shippers"], *calendar_bounds(src["orders"]))


def sales_restatements(raw: DataFrame) -> DataFrame:
    """Sales of each order month as known after each month of arrivals.

    A line delivered again counts once, when it first arrived. Lines are told apart by a
    digest of all their cells, so only narrow rows are shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256)  # null cells are left out, empty ones not
    lines = typed_lines(raw.withColumn("row_digest", digest), keep_raw=("row_digest",))
    first = (lines.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
             .groupBy("raw_row_digest", F.trunc("order_date", "month").alias("order_month"), "sales")
             .agg(F.min("loaded_at").alias("arrived")))
    by_month = (first.groupBy("order_month", F.trunc(F.to_date("arrived"), "month").alias("arrival_month"))
                .agg(F.count(F.lit(1)).alias("new_lines"), F.sum("sales").alias("new_sales")))
    so_far = Window.partitionBy("order_month").orderBy("arrival_month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.withColumn("known_sales", F.sum("new_sales").over(so_far))


def monthly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return sales_restatements(read_export(spark, folder))


def change_drivers(lines: DataFrame) -> DataFrame:
    """The change in yearly sales of each sub-category, split into volume, price and range.

    ``lines`` holds category_name, sub_category, product_id, order_date, sales and quantity.
    Each product's year counts once as the year itself and once as the year before the next,
    so one grouping sets the two side by side.
    """
    group = ("category_name", "sub_category")
    sold = staged(lines.groupBy(*group, "product_id", F.year("order_date").alias("year"))
                  .agg(F.sum("sales").alias("s"), F.sum("quantity").alias("u")), "product-years")
    first, last = sold.agg(F.min("year"), F.max("year")).first()
    no_sales, no_units = F.lit(0).cast(sold.schema["s"].dataType), F.lit(0).cast("long")
    sides = F.array(
        F.struct("year", "s", "u", no_sales.alias("s0"), no_units.alias("u0")),
        F.struct((F.col("year") + 1).alias("year"), no_sales.alias("s"), no_units.alias("u"),
                 F.col("s").alias("s0"), F.col("u").alias("u0")))
    years = (sold.select(*group, "product_id", F.inline(sides)).filter(F.col("year").between(F.lit(first) + 1, F.lit(last)))
             .groupBy(*group, "product_id", "year").agg(*[F.sum(c).alias(c) for c in ("s", "u", "s0", "u0")]))
    in_both = (F.col("u") > 0) & (F.col("u0") > 0)
    now, before = F.col("s").cast("double"), F.col("s0").cast("double")
    at_old_price = before * F.col("u") / F.col("u0")

    def effect(value: Column) -> Column:
        total = F.coalesce(F.sum(F.when(in_both, value)), F.lit(0.0))
        return F.when(F.abs(total) < 0.001, 0.0).otherwise(total)

    return years.groupBy(*group, "year").agg(
        F.sum("s0").cast("decimal(22,2)").alias("prior_sales"), F.sum("s").cast("decimal(22,2)").alias("sales"),
        effect(at_old_price - before).alias("volume_effect"), effect(now - at_old_price).alias("price_effect"),
        F.sum(F.when(in_both, no_sales).otherwise(F.col("s") - F.col("s0"))).cast("decimal(22,2)").alias("range_effect"))


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, price and range effects on each sub-category's yearly sales."""
    src = source_tables(spark, folder)
    products = src["products"].join(src["categories"], "category_id").select("product_id", "category_name", "sub_category")
    orders = src["orders"].select("order_id", "order_date")
    lines = src["order_lines"].select("order_id", "product_id", "sales", "quantity")
    return change_drivers(lines.join(orders, "order_id").join(products, "product_id"))


# Where the surrogate ids of the tables with repeats are referred to.
REFERRING = {"db_shippers": "db_orders", "db_locations": "db_orders", "db_suppliers": "db_products",
             "db_categories": "db_products"}


def repeated_rows(table: DataFrame, key: tuple[str, ...], id_col: str) -> DataFrame:
    """(removed_id, kept_id) of rows that repeat a natural key; the smallest id is kept."""
    groups = (table.groupBy(*[F.col(c).alias(f"_{c}") for c in key])
              .agg(F.min(id_col).alias("kept_id"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return (table.join(groups, same).filter(F.col(id_col) != F.col("kept_id"))
            .select(F.col(id_col).alias("removed_id"), "kept_id"))


def repair_duplicates(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables without repeats and with references to the rows kept, and what was removed."""
    fixed, removals = dict(tables), []
    for name, key, id_col in NATURAL_KEYS:
        removed = staged(repeated_rows(tables[name], key, id_col), "repeated-rows")
        gone = removed.select(F.col("removed_id").alias(id_col), "kept_id")
        fixed[name] = tables[name].join(gone, id_col, "left_anti")
        repointed = F.lit(0).cast("long")
        if child := REFERRING.get(name):
            uses = tables[child].groupBy(F.col(id_col).alias("removed_id")).agg(F.count(F.lit(1)).alias("_uses"))
            removed, repointed = removed.join(uses, "removed_id", "left"), F.coalesce("_uses", F.lit(0))
            fixed[child] = (fixed[child].join(gone, id_col, "left")
                            .withColumn(id_col, F.coalesce("kept_id", id_col)).select(*tables[child].columns))
        removals.append(removed.select(F.lit(name).alias("table_name"), "removed_id", "kept_id",
                                       repointed.alias("repointed")))
    return fixed, reduce(DataFrame.unionByName, removals)


def repair_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order-entry tables without the rows that reruns stored twice; list those rows."""
    names = [name for name, _, _ in NATURAL_KEYS] + ["db_orders", "db_products"]
    fixed, removed = repair_duplicates({n: read_table(spark, folder, n) for n in names})
    store, run_id = TableStore(spark, f"{shared_dir(spark)}/martline/repaired"), new_run_id()
    for name, table in fixed.items():
        store.write(name, table, run_id)
    store.commit(run_id, names)
    return removed


# Reference SQL (DuckDB dialect) ----------------------------------------------------

SHIPPING_COST_BY_SHIP_MODE_SQL = STAR_BUILD_SQL + """
SELECT ship_mode, market, count(*) AS lines, sum(quantity) AS units, sum(shipping_cost) AS shipping_cost,
  sum(shipping_cost)::DOUBLE / count(*) AS cost_per_line,
  sum(shipping_cost)::DOUBLE / nullif(sum(quantity), 0) AS cost_per_unit
FROM f_sales JOIN d_shipmode USING (ship_mode_key) JOIN d_location USING (location_key)
GROUP BY ship_mode, market
"""

DAILY_ORDER_BACKLOG_SQL = STAR_BUILD_SQL + """
, o AS (SELECT order_date, ship_date, ship_mode FROM db_orders JOIN db_shippers USING (shipper_id))
SELECT full_date, m.ship_mode, count(*) FILTER (order_date = full_date) AS placed_orders,
  count(*) FILTER (ship_date = full_date) AS shipped_orders,
  count(*) FILTER (order_date <= full_date AND ship_date > full_date) AS open_orders
FROM d_date, (SELECT DISTINCT ship_mode FROM o) m JOIN o ON o.ship_mode = m.ship_mode
GROUP BY full_date, m.ship_mode
"""

MONTHLY_SALES_RESTATEMENTS_SQL = f"""
WITH first_lines AS (
  SELECT * FROM extract_lines
  QUALIFY row_number() OVER (PARTITION BY {', '.join(EXPORT_COLUMNS)} ORDER BY loaded_at, src_file, src_line) = 1),
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, count(*) AS new_lines, sum(sales) AS new_sales
  FROM ({TYPED_LINES_SQL.replace('FROM extract_lines', 'FROM first_lines')}) t
  WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(new_sales) OVER (PARTITION BY order_month ORDER BY arrival_month) AS known_sales FROM months
"""

REPAIR_RERUN_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, t.id AS removed_id, t.kept_id,
  {f'(SELECT count(*) FROM {REFERRING[name]} c WHERE c.{id_col} = t.id)' if name in REFERRING else '0'} AS repointed
FROM (SELECT {id_col} AS id, min({id_col}) OVER (PARTITION BY {', '.join(key)}) AS kept_id FROM {name}) t
WHERE t.id <> t.kept_id""" for name, key, id_col in NATURAL_KEYS)

SALES_CHANGE_DRIVERS_SQL = """
WITH sold AS (SELECT category_name, sub_category, product_id, year(order_date) AS year, sum(sales) AS s, sum(quantity) AS u
  FROM db_order_lines JOIN db_orders USING (order_id) JOIN db_products USING (product_id) JOIN db_categories USING (category_id)
  GROUP BY ALL),
both_years AS (SELECT coalesce(n.category_name, p.category_name) AS category_name,
    coalesce(n.sub_category, p.sub_category) AS sub_category, coalesce(n.year, p.year + 1) AS year,
    coalesce(n.s, 0) AS s, coalesce(n.u, 0) AS u, coalesce(p.s, 0) AS s0, coalesce(p.u, 0) AS u0
  FROM sold n FULL JOIN sold p ON n.product_id = p.product_id AND n.year = p.year + 1
    AND n.category_name IS NOT DISTINCT FROM p.category_name AND n.sub_category IS NOT DISTINCT FROM p.sub_category),
effects AS (SELECT category_name, sub_category, year, sum(s0) AS prior_sales, sum(s) AS sales,
    coalesce(sum(s0::DOUBLE * u / u0 - s0::DOUBLE) FILTER (u > 0 AND u0 > 0), 0) AS v,
    coalesce(sum(s::DOUBLE - s0::DOUBLE * u / u0) FILTER (u > 0 AND u0 > 0), 0) AS p,
    coalesce(sum(s - s0) FILTER (NOT (u > 0 AND u0 > 0)), 0) AS range_effect
  FROM both_years GROUP BY ALL)
SELECT category_name, sub_category, year, prior_sales, sales, CASE WHEN abs(v) < 0.001 THEN 0 ELSE v END AS volume_effect,
  CASE WHEN abs(p) < 0.001 THEN 0 ELSE p END AS price_effect, range_effect
FROM effects WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
"""
