"""Stage two: the star schema built from the order-entry database.

The calendar and four dimensions are built first; the fact resolves its
surrogate keys against them. Keys that depend only on the order (customer
version, location, ship mode) are resolved once per order, before the much
larger line table joins in on the evenly spread order id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.calendar import calendar_columns, date_key, delivery_days
from martline.operators.history import point_in_time_key, scd2_versions
from martline.operators.keys import dense_index_each, key_map, lookup, with_dense_index
from martline.sources.tables import source_tables


class NoOrdersError(RuntimeError):
    """The source holds no orders, so there is no calendar to build."""


def calendar_bounds(orders: DataFrame) -> tuple[dt.date, dt.date]:
    """Earliest order date and latest ship date; raises when there are no orders."""
    row = orders.agg(F.min("order_date").alias("lo"), F.max("ship_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise NoOrdersError("no orders found; load the order-entry database first")
    return row["lo"], row["hi"]


def dim_date_between(spark: SparkSession, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per day from lo to hi inclusive, empty when hi is before lo."""
    days = max((hi - lo).days + 1, 0)
    day = F.date_add(F.lit(lo), F.col("id").cast("int"))
    return spark.range(days).select(*[c.alias(n) for n, c in calendar_columns(day).items()])


def product_rows(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with category, sub-category and supplier names; 'Unknown' without a supplier."""
    cats = categories.select("category_id", F.col("category_name").alias("category"), "sub_category")
    return (products.join(cats, "category_id", "inner")
            .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("product_id", "product_name", "sub_category", "category",
                    F.coalesce("supplier_name", F.lit("Unknown")).alias("supplier_name")))


def customer_rows(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Type 2 versions of each ordering customer, first seen on its earliest order."""
    first_seen = orders.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return scd2_versions(customers.join(first_seen, "customer_id", "inner"),
                         "customer_id", ["customer_name", "segment"], "order_date", None)


def place_rows(locations: DataFrame) -> DataFrame:
    """Distinct six-part places, used or not; a missing postal code reads 'N/A'."""
    return locations.select("city", "state", "country", "market", "region",
                            F.coalesce("postal_code", F.lit("N/A")).alias("postal_code")).distinct()


def ship_mode_rows(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """(ship mode, priority) pairs that occur in orders."""
    return (orders.select("shipper_id", "order_priority").distinct()
            .join(shippers, "shipper_id", "inner")
            .select("ship_mode", "order_priority").distinct())


# each keyed dimension: its key and the columns that order it and tell its rows apart
DIMENSION_KEYS = {
    "dim_product": ("product_key", ["category", "sub_category", "product_name", "product_id"]),
    "dim_customer": ("customer_key", ["customer_id", "valid_from", "customer_name", "segment"]),
    "dim_location": ("location_key", ["market", "country", "state", "city", "region", "postal_code"]),
    "dim_shipmode": ("ship_mode_key", ["ship_mode", "order_priority"]),
}


def dimension_rows(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of the four keyed dimensions, without their keys."""
    return {"dim_product": product_rows(src["products"], src["categories"], src["suppliers"]),
            "dim_customer": customer_rows(src["customers"], src["orders"]),
            "dim_location": place_rows(src["locations"]),
            "dim_shipmode": ship_mode_rows(src["orders"], src["shippers"])}


def keyed_dimensions(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions with their key first, each numbered from 1, all in one pass."""
    keyed = dense_index_each({name: (df, DIMENSION_KEYS[name][1]) for name, df in rows.items()}, "_key")
    return {name: keyed[name].select(F.col("_key").alias(DIMENSION_KEYS[name][0]), *df.columns)
            for name, df in rows.items()}


def _keyed(name: str, rows: DataFrame) -> DataFrame:
    key, order = DIMENSION_KEYS[name]
    return with_dense_index(rows, order, key, costly_input=name == "dim_customer").select(key, *rows.columns)


def dim_product_from(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    return _keyed("dim_product", product_rows(products, categories, suppliers))


@dataclass
class StarDimensions:
    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_location: DataFrame
    dim_shipmode: DataFrame
    calendar_lo: dt.date
    calendar_hi: dt.date


def build_dimensions(spark: SparkSession, src: dict[str, DataFrame]) -> StarDimensions:
    """The calendar and the four keyed dimensions; the four are numbered in one pass."""
    lo, hi = calendar_bounds(src["orders"])
    return StarDimensions(dim_date=dim_date_between(spark, lo, hi), **keyed_dimensions(dimension_rows(src)),
                          calendar_lo=lo, calendar_hi=hi)


def resolve_lines(src: dict[str, DataFrame], dims: StarDimensions) -> DataFrame:
    """Every order line with its looked-up keys (null on a miss) and derived columns."""
    places = src["locations"].select("location_id", "city", "state", "country", "market")
    orders = (src["orders"]
              .join(places, "location_id", "left")
              .join(src["shippers"], "shipper_id", "left"))
    orders = point_in_time_key(orders, dims.dim_customer, "customer_id", "order_date",
                               "customer_key")
    loc_keys = key_map(dims.dim_location, ["city", "state", "country", "market"],
                       "location_key", "max")
    orders = lookup(orders, loc_keys, ["city", "state", "country", "market"], "location_key")
    orders = lookup(orders, dims.dim_shipmode, ["ship_mode", "order_priority"], "ship_mode_key")
    orders = orders.select("order_id", "customer_id", "order_date", "ship_date", "city",
                           "country", "market", "ship_mode", "order_priority", "customer_key",
                           "location_key", "ship_mode_key")
    lines = lookup(src["order_lines"], dims.dim_product.select("product_id", "product_key"),
                   ["product_id"], "product_key")
    lo, hi = F.lit(dims.calendar_lo), F.lit(dims.calendar_hi)
    resolved = lines.join(orders, "order_id", "left")
    in_calendar = (F.col("order_date").between(lo, hi) & F.col("ship_date").between(lo, hi))
    return resolved.withColumns({
        "order_date_key": date_key(F.col("order_date")).cast("int"),
        "ship_date_key": date_key(F.col("ship_date")).cast("int"),
        "_in_calendar": F.coalesce(in_calendar, F.lit(False)),
    })


def _all_keys_present():
    ok = F.col("_in_calendar")
    for c in ("product_key", "customer_key", "location_key", "ship_mode_key"):
        ok = ok & F.col(c).isNotNull()
    return ok


def facts_from(resolved: DataFrame, resolved_is_stored: bool = False) -> DataFrame:
    """Lines with every key resolved, numbered by order date then line id.

    Unless ``resolved`` is already stored (checkpointed or written), it is
    checkpointed before numbering so its joins run once.
    """
    return fact_rows(with_dense_index(complete_lines(resolved), ["order_date", "line_id"], "sales_key",
                                      costly_input=not resolved_is_stored))


def complete_lines(resolved: DataFrame) -> DataFrame:
    """Lines with every key resolved."""
    return resolved.filter(_all_keys_present())


def fact_rows(keyed: DataFrame) -> DataFrame:
    """Resolved lines with a ``sales_key`` in the fact's columns."""
    return keyed.select(
        "sales_key", "order_id", "product_key", "customer_key", "location_key", "ship_mode_key",
        "order_date_key", "ship_date_key",
        F.col("sales").cast("decimal(12,2)").alias("sales"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast("decimal(6,4)").alias("discount"),
        F.col("profit").cast("decimal(12,2)").alias("profit"),
        F.col("shipping_cost").cast("decimal(10,2)").alias("shipping_cost"),
        delivery_days(F.col("order_date"), F.col("ship_date")).cast("int").alias("delivery_days"))


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def rejects_from(resolved: DataFrame) -> DataFrame:
    """Lines the fact leaves out, with the failed lookups named in a fixed order."""
    reason = F.concat_ws(
        ", ",
        F.when(F.col("product_key").isNull(), F.concat(F.lit("ProductID="), _text("product_id"))),
        F.when(F.col("customer_key").isNull(),
               F.concat(F.lit("CustomerID="), _text("customer_id"))),
        F.when(F.col("location_key").isNull(),
               F.concat(F.lit("Loc=("), _text("city"), F.lit(","), _text("country"), F.lit(","),
                        _text("market"), F.lit(")"))),
        F.when(F.col("ship_mode_key").isNull(),
               F.concat(F.lit("Ship=("), _text("ship_mode"), F.lit(","),
                        _text("order_priority"), F.lit(")"))),
        F.when(~F.col("_in_calendar"),
               F.concat(F.lit("Calendar=("), _text("order_date_key"), F.lit(","),
                        _text("ship_date_key"), F.lit(")"))))
    return (resolved.filter(~_all_keys_present())
            .select("line_id", "order_id", "order_date", reason.alias("reason")))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per distinct reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def first_reasons(rejects: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct reasons in (order date, line id) order, with their counts.

    Each reason is placed by its first occurrence; the top ``n`` by that
    position is the report, not the most frequent ones.
    """
    per_reason = rejects.groupBy("reason").agg(
        F.min(F.struct("order_date", "line_id")).alias("_first"),
        F.count(F.lit(1)).alias("rejected_rows"))
    top = per_reason.orderBy(F.col("_first").asc()).limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
                      "reason", "rejected_rows")


def resolve_natural(src: dict[str, DataFrame]) -> DataFrame:
    """Every order line with its natural attributes and whether each lookup of the
    sales fact would succeed, without numbering any dimension.

    The same lookups and checks as the fact: the product must have a category,
    a customer version must be valid on the order date (earliest start first),
    the place (city, state, country, market) and the (ship mode, priority)
    pair must exist, and both dates must lie in the calendar.
    """
    lo, hi = calendar_bounds(src["orders"])
    products = product_rows(src["products"], src["categories"], src["suppliers"])
    versions = customer_rows(src["customers"], src["orders"])
    places = (src["locations"].select("city", "state", "country", "market").distinct()
              .withColumn("_place_ok", F.lit(True)))
    pairs = ship_mode_rows(src["orders"], src["shippers"]).withColumn("_ship_ok", F.lit(True))
    orders = (src["orders"]
              .join(src["locations"].select("location_id", "city", "state", "country", "market"),
                    "location_id", "left")
              .join(src["shippers"], "shipper_id", "left"))
    orders = point_in_time_key(orders, versions, "customer_id", "order_date", "valid_from",
                               as_name="_version_from", carry=("customer_name", "segment"),
                               tie_break=["customer_name", "segment"])
    orders = (orders.join(places, ["city", "state", "country", "market"], "left")
              .join(pairs, ["ship_mode", "order_priority"], "left")
              .select("order_id", "customer_id", "segment", "order_date", "ship_date", "city",
                      "country", "market", "ship_mode", "order_priority", "_version_from",
                      "_place_ok", "_ship_ok"))
    lines = src["order_lines"].join(products, "product_id", "left")
    resolved = lines.join(orders, "order_id", "left")
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    return resolved.withColumns({
        "order_date_key": date_key(F.col("order_date")).cast("int"),
        "ship_date_key": date_key(F.col("ship_date")).cast("int"),
        "_product_ok": F.col("category").isNotNull(),
        "_customer_ok": F.col("_version_from").isNotNull(),
        "_place_ok": F.col("_place_ok").isNotNull(),
        "_ship_ok": F.col("_ship_ok").isNotNull(),
        "_in_calendar": F.coalesce(F.col("order_date").between(lo_c, hi_c)
                                   & F.col("ship_date").between(lo_c, hi_c), F.lit(False)),
    })


def _natural_ok():
    return (F.col("_product_ok") & F.col("_customer_ok") & F.col("_place_ok") & F.col("_ship_ok")
            & F.col("_in_calendar"))


def fact_view(src: dict[str, DataFrame]) -> DataFrame:
    """The lines the sales fact keeps, with natural attributes instead of surrogate keys.

    No dimension is numbered, so analytics that only group by attributes skip
    that work.
    """
    return resolve_natural(src).filter(_natural_ok()).select(
        "line_id", "order_id", "product_id", "product_name", "category", "sub_category",
        "supplier_name", "customer_id", "segment", "market", "ship_mode", "order_priority",
        "order_date", "order_date_key", "sales", "quantity",
        F.col("discount").cast("decimal(6,4)").alias("discount"), "profit", "shipping_cost",
        delivery_days(F.col("order_date"), F.col("ship_date")).cast("int").alias("delivery_days"))


def reject_view(src: dict[str, DataFrame]) -> DataFrame:
    """The lines the sales fact leaves out, with the failed lookups named in order;
    the same rows and reasons as the keyed fact load, without numbering dimensions."""
    resolved = resolve_natural(src)
    flagged = resolved.withColumns({
        "product_key": F.when(F.col("_product_ok"), F.lit(1)),
        "customer_key": F.when(F.col("_customer_ok"), F.lit(1)),
        "location_key": F.when(F.col("_place_ok"), F.lit(1)),
        "ship_mode_key": F.when(F.col("_ship_ok"), F.lit(1)),
    })
    return rejects_from(flagged)


# Jobs over a folder of stored tables ------------------------------------------------

def _dims(spark: SparkSession, folder: str):
    src = source_tables(spark, folder)
    return src, build_dimensions(spark, src)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    lo, hi = calendar_bounds(source_tables(spark, folder)["orders"])
    return dim_date_between(spark, lo, hi)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    return dim_product_from(src["products"], src["categories"], src["suppliers"])


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    return _keyed("dim_customer", customer_rows(src["customers"], src["orders"]))


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed("dim_location", place_rows(source_tables(spark, folder)["locations"]))


def dim_shipmode(spark: SparkSession, folder: str) -> DataFrame:
    src = source_tables(spark, folder)
    return _keyed("dim_shipmode", ship_mode_rows(src["orders"], src["shippers"]))


def resolved_lines(spark: SparkSession, folder: str) -> DataFrame:
    src, dims = _dims(spark, folder)
    return resolve_lines(src, dims)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts_from(resolved_lines(spark, folder))


def fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return reject_view(source_tables(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reject_counts(fact_rejects(spark, folder))


def first_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return first_reasons(fact_rejects(spark, folder))


# Reference SQL (DuckDB dialect) ----------------------------------------------------

STAR_BUILD_SQL = """
WITH bounds AS (SELECT min(order_date) AS lo, max(ship_date) AS hi FROM db_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds),
d_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
    CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day_of_month,
    CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
    CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM days),
d_product AS (
  SELECT row_number() OVER (ORDER BY c.category_name COLLATE C, c.sub_category COLLATE C,
      p.product_name COLLATE C, p.product_id COLLATE C) AS product_key,
    p.product_id, p.product_name, c.sub_category, c.category_name AS category,
    COALESCE(s.supplier_name, 'Unknown') AS supplier_name
  FROM db_products p JOIN db_categories c ON c.category_id = p.category_id
  LEFT JOIN db_suppliers s ON s.supplier_id = p.supplier_id),
versions AS (
  SELECT c.customer_id, c.customer_name, c.segment, min(o.order_date) AS valid_from
  FROM db_customers c JOIN db_orders o ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name, c.segment),
d_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id COLLATE C, valid_from,
      customer_name COLLATE C, segment COLLATE C) AS customer_key,
    customer_id, customer_name, segment, valid_from,
    CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
    CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_name COLLATE C,
               segment COLLATE C)),
d_location AS (
  SELECT row_number() OVER (ORDER BY market COLLATE C, country COLLATE C, state COLLATE C,
      city COLLATE C, region COLLATE C, postal_code COLLATE C) AS location_key,
    city, state, country, market, region, postal_code
  FROM (SELECT DISTINCT city, state, country, market, region,
          COALESCE(postal_code, 'N/A') AS postal_code FROM db_locations) d),
d_shipmode AS (
  SELECT row_number() OVER (ORDER BY ship_mode COLLATE C, order_priority COLLATE C)
      AS ship_mode_key, ship_mode, order_priority
  FROM (SELECT DISTINCT s.ship_mode, o.order_priority
        FROM db_orders o JOIN db_shippers s ON s.shipper_id = o.shipper_id) d),
src_lines AS (
  SELECT l.*, o.customer_id, o.order_date, o.ship_date, o.order_priority,
    loc.city, loc.state, loc.country, loc.market, s.ship_mode
  FROM db_order_lines l LEFT JOIN db_orders o ON o.order_id = l.order_id
  LEFT JOIN db_locations loc ON loc.location_id = o.location_id
  LEFT JOIN db_shippers s ON s.shipper_id = o.shipper_id),
resolved AS (
  SELECT l.*, p.product_key,
    (SELECT c.customer_key FROM d_customer c
     WHERE c.customer_id = l.customer_id AND l.order_date >= c.valid_from
       AND l.order_date <= COALESCE(c.valid_to, DATE '9999-12-31')
     ORDER BY c.valid_from, c.customer_key LIMIT 1) AS customer_key,
    (SELECT max(dl.location_key) FROM d_location dl
     WHERE dl.city = l.city AND dl.state = l.state AND dl.country = l.country
       AND dl.market = l.market) AS location_key,
    sm.ship_mode_key,
    CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
    CAST(strftime(l.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
    COALESCE(l.order_date BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds)
             AND l.ship_date BETWEEN (SELECT lo FROM bounds) AND (SELECT hi FROM bounds), false)
      AS in_calendar
  FROM src_lines l
  LEFT JOIN d_product p ON p.product_id = l.product_id
  LEFT JOIN d_shipmode sm ON sm.ship_mode = l.ship_mode AND sm.order_priority = l.order_priority),
f_sales AS (
  SELECT row_number() OVER (ORDER BY order_date, line_id) AS sales_key, order_id, product_key,
    customer_key, location_key, ship_mode_key, order_date_key, ship_date_key,
    sales, quantity, CAST(discount AS DECIMAL(6,4)) AS discount, profit, shipping_cost,
    CAST(greatest(ship_date - order_date, 0) AS INTEGER) AS delivery_days
  FROM resolved
  WHERE product_key IS NOT NULL AND customer_key IS NOT NULL AND location_key IS NOT NULL
    AND ship_mode_key IS NOT NULL AND in_calendar),
f_rejects AS (
  SELECT line_id, order_id, order_date,
    concat_ws(', ',
      CASE WHEN product_key IS NULL THEN 'ProductID=' || COALESCE(product_id, '') END,
      CASE WHEN customer_key IS NULL THEN 'CustomerID=' || COALESCE(customer_id, '') END,
      CASE WHEN location_key IS NULL THEN 'Loc=(' || COALESCE(city, '') || ','
           || COALESCE(country, '') || ',' || COALESCE(market, '') || ')' END,
      CASE WHEN ship_mode_key IS NULL THEN 'Ship=(' || COALESCE(ship_mode, '') || ','
           || COALESCE(order_priority, '') || ')' END,
      CASE WHEN NOT in_calendar THEN 'Calendar=(' || COALESCE(CAST(order_date_key AS VARCHAR), '')
           || ',' || COALESCE(CAST(ship_date_key AS VARCHAR), '') || ')' END) AS reason
  FROM resolved
  WHERE NOT (product_key IS NOT NULL AND customer_key IS NOT NULL AND location_key IS NOT NULL
             AND ship_mode_key IS NOT NULL AND in_calendar))
"""

DIM_DATE_SQL = STAR_BUILD_SQL + "SELECT * FROM d_date"
DIM_PRODUCT_SQL = STAR_BUILD_SQL + "SELECT * FROM d_product"
DIM_CUSTOMER_SQL = STAR_BUILD_SQL + "SELECT * FROM d_customer"
DIM_LOCATION_SQL = STAR_BUILD_SQL + "SELECT * FROM d_location"
DIM_SHIPMODE_SQL = STAR_BUILD_SQL + "SELECT * FROM d_shipmode"
FACT_SALES_SQL = STAR_BUILD_SQL + "SELECT * FROM f_sales"
FACT_REJECTS_SQL = STAR_BUILD_SQL + "SELECT * FROM f_rejects"
REJECT_SUMMARY_SQL = STAR_BUILD_SQL + (
    "SELECT reason, count(*) AS rejected_rows FROM f_rejects GROUP BY reason")
FIRST_REJECT_REASONS_SQL = STAR_BUILD_SQL + """
, placed AS (
  SELECT reason, min(order_date) AS d, arg_min(line_id, (order_date, line_id)) AS l,
    count(*) AS rejected_rows
  FROM f_rejects GROUP BY reason)
SELECT CAST(row_number() OVER (ORDER BY d, l) AS INTEGER) AS position, reason, rejected_rows
FROM placed ORDER BY d, l LIMIT 10
"""
