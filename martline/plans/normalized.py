"""Stage one: the eight normalized tables built from the cleaned extract.

Each builder takes the cleaned extract (with ``seq``) and returns one table.
"First row" always means the row with the smallest ``seq``; it is chosen
with a grouped ``min`` so hot keys aggregate map-side. Surrogate ids are
dense and follow a total order on the natural columns (binary string order),
so a rerun gives the same ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.rounding import round_discount, round_money
from martline.operators.keys import first_by_key, key_map, lookup, with_dense_index
from martline.plans.clean import (
    CLEAN_EXTRACT_SQL, FILE_ORDER, clean_extract, clean_extract_unnumbered)


def _fits(c: str, width: int) -> Column:
    return F.col(c).isNotNull() & (F.length(c) <= width)


def _first_order(clean: DataFrame) -> list[str]:
    """``seq`` when the extract is numbered, else the file-order columns (same first rows)."""
    return ["seq"] if "seq" in clean.columns else list(FILE_ORDER)


def customers(clean: DataFrame) -> DataFrame:
    """One row per customer id, named and segmented by its first row."""
    first = first_by_key(clean.filter(F.col("customer_id").isNotNull()),
                         ["customer_id"], _first_order(clean), ["customer_name", "segment"])
    return first.filter(_fits("customer_id", 20) & _fits("customer_name", 100)
                        & _fits("segment", 20))


LOCATION_COLUMNS = ("city", "state", "country", "postal_code", "region", "market")

# Each lookup table: its id, and its columns in the order that numbers the ids.
LOOKUP_TABLES = {
    "locations": ("location_id", ("country", "city", "state", "postal_code", "region", "market")),
    "shippers": ("shipper_id", ("ship_mode",)),
    "suppliers": ("supplier_id", ("supplier_name",)),
    "categories": ("category_id", ("category_name", "sub_category")),
}
_SLOTS = 6


def _lookup_entry(name: str, values: list, ok) -> F.Column:
    padded = values + [F.lit(None).cast("string")] * (_SLOTS - len(values))
    return F.when(ok, F.struct(F.lit(name).alias("table"),
                               *[v.alias(f"k{i}") for i, v in enumerate(padded)]))


def lookup_candidates(clean: DataFrame) -> DataFrame:
    """Distinct (table, k0..k5) tuples of the four lookup tables, in one pass.

    Every row yields its four candidate tuples, when they fit their columns;
    the columns of each table sit in its numbering order.
    """
    place_ok = (_fits("city", 100) & _fits("state", 100) & _fits("country", 100)
                & (F.col("postal_code").isNull() | (F.length("postal_code") <= 20))
                & _fits("region", 50) & _fits("market", 20))
    entries = F.array(
        _lookup_entry("locations", [F.col(c) for c in LOOKUP_TABLES["locations"][1]], place_ok),
        _lookup_entry("shippers", [F.col("ship_mode")], _fits("ship_mode", 30)),
        _lookup_entry("suppliers", [F.col("supplier_name")], _fits("supplier_name", 150)),
        _lookup_entry("categories", [F.col("category"), F.col("sub_category")],
                      _fits("category", 50) & _fits("sub_category", 50)))
    return (clean.select(F.explode(entries).alias("e")).filter(F.col("e").isNotNull())
            .select("e.*").distinct())


def candidate_rows(candidates: DataFrame, name: str) -> DataFrame:
    """One lookup table's candidate tuples under its own column names."""
    cols = LOOKUP_TABLES[name][1]
    return candidates.filter(F.col("table") == name).select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(cols)])


def lookup_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Locations, shippers, suppliers and categories from one pass over the extract.

    One ``distinct`` over the candidate tuples and one dense numbering,
    ordered by table and then by the table's own columns, serve all four, and
    each table's ids restart at 1. The cleaned extract is read once instead of
    once per table.
    """
    numbered = with_dense_index(lookup_candidates(clean),
                                ["table"] + [f"k{i}" for i in range(_SLOTS)], "_n",
                                costly_input=True)
    # one row per table: bounded
    firsts = numbered.groupBy("table").agg(F.min("_n").alias("_first"))
    numbered = numbered.join(F.broadcast(firsts), "table").withColumn(
        "_id", F.col("_n") - F.col("_first") + 1)
    out = {}
    for name, (id_col, cols) in LOOKUP_TABLES.items():
        rows = numbered.filter(F.col("table") == name)
        out[name] = rows.select(F.col("_id").alias(id_col),
                                *[F.col(f"k{i}").alias(c) for i, c in enumerate(cols)])
    out["locations"] = out["locations"].select("location_id", *LOCATION_COLUMNS)
    return out


def locations(clean: DataFrame) -> DataFrame:
    """Distinct six-part delivery places under dense ids."""
    return lookup_tables(clean)["locations"]


def shippers(clean: DataFrame) -> DataFrame:
    """Distinct ship modes under dense ids."""
    return lookup_tables(clean)["shippers"]


def suppliers(clean: DataFrame) -> DataFrame:
    """Distinct supplier names over all cleaned rows under dense ids."""
    return lookup_tables(clean)["suppliers"]


def categories(clean: DataFrame) -> DataFrame:
    """Distinct (category, sub-category) pairs under dense ids."""
    return lookup_tables(clean)["categories"]


def products(clean: DataFrame, categories_df: DataFrame, suppliers_df: DataFrame) -> DataFrame:
    """First row per product id; category id required, supplier id optional."""
    first = first_by_key(clean.filter(F.col("product_id").isNotNull()), ["product_id"],
                         _first_order(clean),
                         ["product_name", "category", "sub_category", "supplier_name"])
    cats = categories_df.select(F.col("category_name").alias("category"), "sub_category",
                                "category_id")
    resolved = lookup(first, cats, ["category", "sub_category"], "category_id")
    resolved = lookup(resolved, suppliers_df, ["supplier_name"], "supplier_id")
    return (resolved.filter(F.col("category_id").isNotNull() & (F.length("product_id") <= 20)
                            & _fits("product_name", 200))
            .select("product_id", "product_name", "category_id", "supplier_id"))


ORDER_HEADER = ("customer_id", "order_date", "ship_date", "order_priority", "city", "state",
                "country", "market", "ship_mode")


def orders(clean: DataFrame, customers_df: DataFrame, locations_df: DataFrame,
           shippers_df: DataFrame) -> DataFrame:
    """First row per order id with location and shipper resolved; unresolvable orders skipped.

    The location is looked up by city, state, country and market only; where
    several ids share them the highest id wins.
    """
    first = first_by_key(clean.filter(_fits("order_id", 25)), ["order_id"], _first_order(clean),
                         list(ORDER_HEADER))
    places = key_map(locations_df, ["city", "state", "country", "market"], "location_id", "max")
    resolved = lookup(first, places, ["city", "state", "country", "market"], "location_id")
    resolved = lookup(resolved, shippers_df, ["ship_mode"], "shipper_id")
    resolved = resolved.join(customers_df.select("customer_id"), "customer_id", "left_semi")
    return (resolved.filter(F.col("location_id").isNotNull() & F.col("shipper_id").isNotNull()
                            & _fits("order_priority", 15))
            .select("order_id", "customer_id", "location_id", "shipper_id", "order_date",
                    "ship_date", "order_priority"))


MEASURE_TYPES = {"sales": (12, 2), "discount": (5, 2), "profit": (12, 2), "shipping_cost": (10, 2)}


def flag_lines(clean: DataFrame, orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Cleaned rows with rounded measures and whether each can be stored as an order line."""
    has_order = orders_df.select("order_id", F.lit(True).alias("_has_order"))
    has_product = products_df.select("product_id", F.lit(True).alias("_has_product"))
    rows = (clean.select(*_first_order(clean), "order_id", "product_id", "quantity",
                         round_money(F.col("sales"), 12).alias("sales"),
                         round_discount(F.col("discount"), 5, 2).alias("discount"),
                         round_money(F.col("profit"), 12).alias("profit"),
                         round_money(F.col("shipping_cost"), 10).alias("shipping_cost"))
            .join(has_order, "order_id", "left")
            .join(has_product, "product_id", "left"))
    fits = F.lit(True)
    for m in MEASURE_TYPES:
        fits = fits & F.col(m).isNotNull()
    return rows.withColumns({
        "_order_ok": F.coalesce(F.col("_has_order"), F.lit(False)),
        "_product_ok": F.coalesce(F.col("_has_product"), F.lit(False)),
        "_measure_ok": fits})


def order_lines(flagged: DataFrame) -> DataFrame:
    """Every storable cleaned row, duplicates included, numbered in file order."""
    kept = flagged.filter(F.col("_order_ok") & F.col("_product_ok") & F.col("_measure_ok"))
    return (with_dense_index(kept, _first_order(kept), "line_id")
            .select("line_id", "order_id", "product_id", "sales", "quantity", "discount",
                    "profit", "shipping_cost"))


def line_rejects(flagged: DataFrame) -> DataFrame:
    """Cleaned rows that could not be stored as order lines, with the reasons."""
    reason = F.concat_ws(", ", F.when(~F.col("_order_ok"), F.lit("order")),
                         F.when(~F.col("_product_ok"), F.lit("product")),
                         F.when(~F.col("_measure_ok"), F.lit("measure")))
    return (flagged.filter(~(F.col("_order_ok") & F.col("_product_ok") & F.col("_measure_ok")))
            .select("seq", "order_id", "product_id", reason.alias("reason")))


@dataclass
class NormalizedModel:
    customers: DataFrame
    locations: DataFrame
    shippers: DataFrame
    suppliers: DataFrame
    categories: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The eight tables, parents before children."""
        return {"customers": self.customers, "locations": self.locations,
                "shippers": self.shippers, "suppliers": self.suppliers,
                "categories": self.categories, "products": self.products,
                "orders": self.orders, "order_lines": self.order_lines}


def build_normalized(clean: DataFrame,
                     stage: Callable[[str, DataFrame], DataFrame] | None = None) -> NormalizedModel:
    """All eight tables and the line rejects from one cleaned extract, parents first.

    ``stage(name, table)`` is called on each finished table before its children
    use it and returns the frame they should read; a load passes one that
    writes the table and reads it back, so no parent is computed twice. The
    cleaned rows are flagged once against the final orders and products, and
    that frame feeds both the order lines and the rejects.
    """
    keep = stage or (lambda name, df: df)
    cust = keep("customers", customers(clean))
    lookups = lookup_tables(clean)
    locs = keep("locations", lookups["locations"])
    ships = keep("shippers", lookups["shippers"])
    sups = keep("suppliers", lookups["suppliers"])
    cats = keep("categories", lookups["categories"])
    prods = keep("products", products(clean, cats, sups))
    ords = keep("orders", orders(clean, cust, locs, ships))
    flagged = flag_lines(clean, ords, prods).checkpoint(eager=True)
    lines = keep("order_lines", order_lines(flagged))
    return NormalizedModel(cust, locs, ships, sups, cats, prods, ords, lines, line_rejects(flagged))


# Jobs over a folder of stored tables ------------------------------------------------

def norm_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers(clean_extract_unnumbered(spark, folder))


def norm_locations(spark: SparkSession, folder: str) -> DataFrame:
    return locations(clean_extract_unnumbered(spark, folder))


def norm_shippers(spark: SparkSession, folder: str) -> DataFrame:
    return shippers(clean_extract_unnumbered(spark, folder))


def norm_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return suppliers(clean_extract_unnumbered(spark, folder))


def norm_categories(spark: SparkSession, folder: str) -> DataFrame:
    return categories(clean_extract_unnumbered(spark, folder))


def norm_products(spark: SparkSession, folder: str) -> DataFrame:
    # several branches read the cleaned lines: store them once (no sort needed)
    clean = clean_extract_unnumbered(spark, folder).checkpoint(eager=True)
    lookups = lookup_tables(clean)
    return products(clean, lookups["categories"], lookups["suppliers"])


def norm_orders(spark: SparkSession, folder: str) -> DataFrame:
    # several branches read the cleaned lines: store them once (no sort needed)
    clean = clean_extract_unnumbered(spark, folder).checkpoint(eager=True)
    lookups = lookup_tables(clean)
    return orders(clean, customers(clean), lookups["locations"], lookups["shippers"])


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_extract(spark, folder)
    lookups = lookup_tables(clean)
    prods = products(clean, lookups["categories"], lookups["suppliers"])
    ords = orders(clean, customers(clean), lookups["locations"], lookups["shippers"])
    return flag_lines(clean, ords, prods).checkpoint(eager=True)


def norm_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids follow file order, which needs no ``seq``: copies that tie on the
    file-order columns are interchangeable."""
    clean = clean_extract_unnumbered(spark, folder).checkpoint(eager=True)
    lookups = lookup_tables(clean)
    prods = products(clean, lookups["categories"], lookups["suppliers"])
    ords = orders(clean, customers(clean), lookups["locations"], lookups["shippers"])
    return order_lines(flag_lines(clean, ords, prods).checkpoint(eager=True))


def normalized_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return line_rejects(_flagged(spark, folder))


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_BUILD_SQL = f"""
clean AS ({CLEAN_EXTRACT_SQL}),
n_customers AS (
  SELECT customer_id, customer_name, segment FROM (
    SELECT customer_id, customer_name, segment,
      row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS rn
    FROM clean WHERE customer_id IS NOT NULL) f
  WHERE rn = 1 AND length(customer_id) <= 20 AND customer_name IS NOT NULL
    AND length(customer_name) <= 100 AND segment IS NOT NULL AND length(segment) <= 20),
n_locations AS (
  SELECT row_number() OVER (ORDER BY country COLLATE C, city COLLATE C, state COLLATE C,
      postal_code COLLATE C, region COLLATE C, market COLLATE C) AS location_id,
    city, state, country, postal_code, region, market
  FROM (SELECT DISTINCT city, state, country, postal_code, region, market FROM clean) d
  WHERE city IS NOT NULL AND length(city) <= 100 AND state IS NOT NULL AND length(state) <= 100
    AND country IS NOT NULL AND length(country) <= 100 AND length(postal_code) <= 20
    AND region IS NOT NULL AND length(region) <= 50 AND market IS NOT NULL
    AND length(market) <= 20),
n_shippers AS (
  SELECT row_number() OVER (ORDER BY ship_mode COLLATE C) AS shipper_id, ship_mode
  FROM (SELECT DISTINCT ship_mode FROM clean) d
  WHERE ship_mode IS NOT NULL AND length(ship_mode) <= 30),
n_suppliers AS (
  SELECT row_number() OVER (ORDER BY supplier_name COLLATE C) AS supplier_id, supplier_name
  FROM (SELECT DISTINCT supplier_name FROM clean) d
  WHERE supplier_name IS NOT NULL AND length(supplier_name) <= 150),
n_categories AS (
  SELECT row_number() OVER (ORDER BY category COLLATE C, sub_category COLLATE C) AS category_id,
    category AS category_name, sub_category
  FROM (SELECT DISTINCT category, sub_category FROM clean) d
  WHERE category IS NOT NULL AND length(category) <= 50 AND sub_category IS NOT NULL
    AND length(sub_category) <= 50),
first_products AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
                 FROM clean WHERE product_id IS NOT NULL) f WHERE rn = 1),
n_products AS (
  SELECT p.product_id, p.product_name, c.category_id, s.supplier_id
  FROM first_products p
  JOIN n_categories c ON c.category_name = p.category AND c.sub_category = p.sub_category
  LEFT JOIN n_suppliers s ON s.supplier_name = p.supplier_name
  WHERE length(p.product_id) <= 20 AND p.product_name IS NOT NULL
    AND length(p.product_name) <= 200),
first_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
                 FROM clean WHERE order_id IS NOT NULL AND length(order_id) <= 25) f
  WHERE rn = 1),
place_ids AS (
  SELECT city, state, country, market, max(location_id) AS location_id
  FROM n_locations GROUP BY city, state, country, market),
n_orders AS (
  SELECT o.order_id, o.customer_id, l.location_id, s.shipper_id, o.order_date, o.ship_date,
    o.order_priority
  FROM first_orders o
  JOIN place_ids l ON l.city = o.city AND l.state = o.state AND l.country = o.country
    AND l.market = o.market
  JOIN n_shippers s ON s.ship_mode = o.ship_mode
  WHERE o.customer_id IN (SELECT customer_id FROM n_customers)
    AND o.order_priority IS NOT NULL AND length(o.order_priority) <= 15),
rounded AS (
  SELECT seq, order_id, product_id, quantity,
    TRY_CAST(printf('%.2f', sales) AS DECIMAL(12,2)) AS sales,
    TRY_CAST(round(CAST(printf('%.4f', discount) AS DECIMAL(38,4)), 2) AS DECIMAL(5,2)) AS discount,
    TRY_CAST(printf('%.2f', profit) AS DECIMAL(12,2)) AS profit,
    TRY_CAST(printf('%.2f', shipping_cost) AS DECIMAL(10,2)) AS shipping_cost,
    order_id IN (SELECT order_id FROM n_orders) IS TRUE AS order_ok,
    product_id IN (SELECT product_id FROM n_products) IS TRUE AS product_ok
  FROM clean),
flagged AS (
  SELECT *, (sales IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL
             AND shipping_cost IS NOT NULL) AS measure_ok FROM rounded),
n_order_lines AS (
  SELECT row_number() OVER (ORDER BY seq) AS line_id, order_id, product_id, sales, quantity,
    discount, profit, shipping_cost
  FROM flagged WHERE order_ok AND product_ok AND measure_ok),
n_rejects AS (
  SELECT seq, order_id, product_id,
    concat_ws(', ', CASE WHEN NOT order_ok THEN 'order' END,
                    CASE WHEN NOT product_ok THEN 'product' END,
                    CASE WHEN NOT measure_ok THEN 'measure' END) AS reason
  FROM flagged WHERE NOT (order_ok AND product_ok AND measure_ok))
"""

NORMALIZED_BUILD_SQL = "WITH " + _BUILD_SQL

NORM_CUSTOMERS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_customers"
NORM_LOCATIONS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_locations"
NORM_SHIPPERS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_shippers"
NORM_SUPPLIERS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_suppliers"
NORM_CATEGORIES_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_categories"
NORM_PRODUCTS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_products"
NORM_ORDERS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_orders"
NORM_ORDER_LINES_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_order_lines"
NORMALIZED_REJECTS_SQL = NORMALIZED_BUILD_SQL + "SELECT * FROM n_rejects"
