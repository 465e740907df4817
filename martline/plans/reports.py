"""Reports on the export and checks of the order-entry database.

They find what the loads would otherwise absorb silently: unreadable or late
rows, repeated deliveries, lines of one order that disagree, values too wide
for their column, repeated natural keys and broken foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.rounding import round_discount, round_money
from martline.operators.history import point_in_time_key, scd2_versions
from martline.operators.keys import first_by_key
from martline.operators.quality import duplicate_keys, null_counts, orphans, too_wide
from martline.operators.text import fold_accents_case
from martline.plans.clean import CLEAN_EXTRACT_SQL as _CLEAN
from martline.plans.clean import TYPED_LINES_SQL as _TYPED
from martline.plans.clean import (
    CLEAN_COLUMNS, FILE_ORDER, clean_extract, clean_extract_unnumbered, numbered_lines, read_export,
    typed_lines)
from martline.sources.export import EXPORT_COLUMNS, check_required, header_map
from martline.sources.tables import read_table, source_tables, table_path
from martline.plans.star import calendar_bounds


# Export reports -------------------------------------------------------------------

def extract_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """How the export's columns map onto the 24 canonical names; raises when a required
    column is absent."""
    headers = spark.read.parquet(table_path(folder, "extract_lines")).columns
    mapping = header_map(headers)
    check_required(mapping)
    return spark.createDataFrame(
        mapping, "canonical_column string, source_column string, default_value string")


OPTIONAL_CLEAN_COLUMNS = ("postal_code", "supplier_name")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per cleaned column, flagging the columns stored as NOT NULL."""
    clean = clean_extract_unnumbered(spark, folder)
    columns = [c for c in CLEAN_COLUMNS if c not in ("seq", "row_id")]
    return (null_counts(clean, columns)
            .select("column_name",
                    (~F.col("column_name").isin(*OPTIONAL_CLEAN_COLUMNS)).alias("required"),
                    F.col("null_cells").cast("long")))


TEXT_WIDTHS = {
    "customer_id": 20, "customer_name": 100, "segment": 20, "city": 100, "state": 100,
    "country": 100, "postal_code": 20, "region": 50, "market": 20, "ship_mode": 30,
    "product_id": 20, "product_name": 200, "category": 50, "sub_category": 50,
    "supplier_name": 150, "order_id": 25, "order_priority": 15,
}
MEASURE_TYPES = {"sales": (12, 2), "discount": (5, 2), "profit": (12, 2), "shipping_cost": (10, 2)}


def width_violations(numbered: DataFrame) -> DataFrame:
    """Cleaned values that do not fit their declared width or decimal precision.

    Measures are rounded as the order line table stores them; a measure that
    does not fit is reported with its original cell text.
    """
    clean = numbered.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    text = too_wide(clean, "seq", TEXT_WIDTHS)
    entries = []
    for m, (precision, scale) in MEASURE_TYPES.items():
        stored = (round_discount(F.col(m), precision, scale) if m == "discount"
                  else round_money(F.col(m), precision))
        entries.append(F.when(stored.isNull(),
                              F.struct(F.lit(m).alias("column_name"),
                                       F.col(f"raw_{m}").alias("value"))))
    measures = (clean.select("seq", F.explode(F.array(*entries)).alias("e"))
                .filter(F.col("e").isNotNull())
                .select("seq", "e.column_name", "e.value", F.lit(None).cast("int").alias("length")))
    return text.unionByName(measures)


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    numbered = numbered_lines(read_export(spark, folder),
                              keep_raw=("sales", "discount", "profit", "shipping_cost"))
    return width_violations(numbered)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines landed more than once, loaded twice or re-sent in a later file.

    Lines are told apart by a SHA-256 of their cells, so that tasks do not hold whole lines.
    """
    # each cell after its length, so that different lines never join to the same text
    cells = F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in EXPORT_COLUMNS])
    ids = ["row_id", "order_id", "product_id"]
    raw = read_export(spark, folder).select(*ids, "src_file", "loaded_at", F.unhex(F.sha2(cells, 256)).alias("cells"))
    return (raw.groupBy("cells", *ids)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("src_file").alias("files"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("copies") > 1)
            .select("row_id", "order_id", "product_id", "copies", "files", "first_loaded_at",
                    "last_loaded_at"))


def _value_conflicts(clean: DataFrame, key: str, columns: dict) -> DataFrame:
    """Per key and named value: the count of distinct values (null is one) and the first
    one in file order."""
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), expr.alias("value"))
                      for name, expr in columns.items()])
    order = F.struct(*FILE_ORDER)
    stacked = clean.select(key, order.alias("_o"), F.explode(cells).alias("c")).select(
        key, "_o", "c.column_name", "c.value")
    per_value = stacked.groupBy(key, "column_name", "value").agg(F.min("_o").alias("first_seq"))
    return per_value.groupBy(key, "column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min(F.struct("first_seq", "value")).alias("first"))


ORDER_LEVEL_COLUMNS = ("customer_id", "order_date", "ship_date", "ship_mode", "city", "state",
                       "country", "market", "order_priority")


def conflicting_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines disagree on a field the load takes from the first line."""
    clean = clean_extract_unnumbered(spark, folder).filter(F.col("order_id").isNotNull())
    columns = {c: (F.date_format(c, "yyyy-MM-dd") if c.endswith("_date") else F.col(c))
               for c in ORDER_LEVEL_COLUMNS}
    out = _value_conflicts(clean, "order_id", columns)
    return (out.filter(F.col("distinct_values") >= 2)
            .select("order_id", "column_name", "distinct_values",
                    F.col("first.value").alias("first_value")))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids carrying more than one name or category pair."""
    clean = clean_extract_unnumbered(spark, folder).filter(F.col("product_id").isNotNull())
    columns = {"names": F.to_json(F.array(F.col("product_name"))),
               "categories": F.to_json(F.array(F.col("category"), F.col("sub_category")))}
    out = _value_conflicts(clean, "product_id", columns)
    wide = out.groupBy("product_id").pivot("column_name", ["names", "categories"]).agg(
        F.first("distinct_values"))
    first = first_by_key(clean, ["product_id"], list(FILE_ORDER), ["product_name"])
    return (wide.filter((F.col("names") > 1) | (F.col("categories") > 1))
            .join(first, "product_id")
            .select("product_id", F.col("names").cast("long"), F.col("categories").cast("long"),
                    F.col("product_name").alias("first_name")))


def late_rows(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Rows with a readable order date that landed more than ``days`` days after it."""
    typed = typed_lines(read_export(spark, folder), keep_raw=())
    delivery = F.to_date("loaded_at")
    late = F.datediff(delivery, F.col("order_date"))
    return (typed.filter(F.col("order_date").isNotNull() & (late > days))
            .select("src_file", "src_line", "order_id", "order_date",
                    delivery.alias("delivery_date"), late.cast("int").alias("days_late")))


def ship_before_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines that ship before they are ordered."""
    clean = clean_extract(spark, folder)
    return (clean.filter(F.col("ship_date") < F.col("order_date"))
            .select("seq", "order_id", "order_date", "ship_date",
                    F.datediff("order_date", "ship_date").cast("int").alias("days_early")))


# Customer history from the export ---------------------------------------------------

def versions_from_orders(clean: DataFrame) -> DataFrame:
    """Type 2 customer versions from the name and segment each order's first line carries.

    ``clean`` is the cleaned extract, numbered (``seq``) or not (file-order columns).
    """
    order = ["seq"] if "seq" in clean.columns else list(FILE_ORDER)
    firsts = first_by_key(clean.filter(F.col("order_id").isNotNull()), ["order_id"], order,
                          ["customer_id", "customer_name", "segment", "order_date"])
    observed = firsts.filter(F.col("customer_id").isNotNull()
                             & F.col("customer_name").isNotNull() & F.col("segment").isNotNull())
    return scd2_versions(observed, "customer_id", ["customer_name", "segment"], "order_date",
                         "version_key")


def customer_versions_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return versions_from_orders(clean_extract_unnumbered(spark, folder))


def lines_with_versions(clean: DataFrame, carry=()) -> DataFrame:
    versions = versions_from_orders(clean)
    return point_in_time_key(clean, versions, "customer_id", "order_date", "version_key",
                             carry=carry)


def point_in_time_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned line with the customer version valid on its order date."""
    clean = clean_extract(spark, folder)
    return lines_with_versions(clean).select("seq", "customer_id", "order_date", "version_key")


def sales_by_segment_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales by the segment the customer had when ordering."""
    clean = clean_extract_unnumbered(spark, folder)
    lines = lines_with_versions(clean, carry=("segment",)).drop(clean["segment"])
    return (lines.groupBy(F.year("order_date").alias("year"), "segment")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")))


# Checks of the order-entry database ---------------------------------------------------

NATURAL_KEYS = (
    ("db_shippers", ("ship_mode",), "shipper_id"),
    ("db_suppliers", ("supplier_name",), "supplier_id"),
    ("db_categories", ("category_name", "sub_category"), "category_id"),
    ("db_locations", ("city", "state", "country", "postal_code", "region", "market"),
     "location_id"),
    ("db_order_lines", ("order_id", "product_id", "sales", "quantity", "discount", "profit",
                        "shipping_cost"), "line_id"),
)


def check_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating a natural key that the database does not enforce."""
    parts = [duplicate_keys(read_table(spark, folder, t), key, id_col, t)
             for t, key, id_col in NATURAL_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id", "order_id"),
    ("orders", "location_id", "locations", "location_id", "order_id"),
    ("orders", "shipper_id", "shippers", "shipper_id", "order_id"),
    ("order_lines", "order_id", "orders", "order_id", "line_id"),
    ("order_lines", "product_id", "products", "product_id", "line_id"),
    ("products", "category_id", "categories", "category_id", "product_id"),
    ("products", "supplier_id", "suppliers", "supplier_id", "product_id"),
)


def foreign_key_violations(tables: dict[str, DataFrame], prefix: str = "db_") -> DataFrame:
    parts = [orphans(tables[child], fk, tables[parent], pk, key, f"{prefix}{child}.{fk}")
             for child, fk, parent, pk, key in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows of the source database whose foreign key matches no parent."""
    return foreign_key_violations(source_tables(spark, folder))


COLLATED_COLUMNS = ("city", "state", "country", "market", "region", "postal_code")


def collated_groups(locations: DataFrame) -> DataFrame:
    """Locations that a case- and accent-insensitive comparison merges though stored differently."""
    folded = locations.select(
        "location_id", *COLLATED_COLUMNS,
        *[fold_accents_case(F.coalesce(F.col(c), F.lit("N/A")) if c == "postal_code"
                            else F.col(c)).alias(f"_f_{c}") for c in COLLATED_COLUMNS])
    keys = [f"_f_{c}" for c in COLLATED_COLUMNS]
    groups = (folded.groupBy(*keys)
              .agg(F.count_distinct(F.struct(*COLLATED_COLUMNS)).alias("_tuples"),
                   F.min("location_id").alias("group_id"))
              .filter(F.col("_tuples") >= 2))
    cond = [folded[k].eqNullSafe(groups[k]) for k in keys]
    return folded.join(groups, cond).select(folded["location_id"], groups["group_id"])


def collated_locations(spark: SparkSession, folder: str) -> DataFrame:
    return collated_groups(read_table(spark, folder, "db_locations"))


def fact_dates_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order or ship date falls outside the calendar the star load builds."""
    src = source_tables(spark, folder)
    lo, hi = calendar_bounds(src["orders"])
    lines = src["order_lines"].join(src["orders"].select("order_id", "order_date", "ship_date"),
                                    "order_id")
    out_order = ~F.col("order_date").between(F.lit(lo), F.lit(hi))
    out_ship = ~F.col("ship_date").between(F.lit(lo), F.lit(hi))
    which = F.concat_ws(", ", F.when(out_order, F.lit("order")), F.when(out_ship, F.lit("ship")))
    return (lines.filter(out_order | out_ship)
            .select("line_id", "order_id", "order_date", "ship_date", which.alias("which")))


# Reference SQL (DuckDB dialect) ----------------------------------------------------


LATE_ROWS_SQL = f"""
SELECT src_file, src_line, order_id, order_date, CAST(loaded_at AS DATE) AS delivery_date,
  CAST(CAST(loaded_at AS DATE) - order_date AS INTEGER) AS days_late
FROM ({_TYPED}) t WHERE order_date IS NOT NULL AND CAST(loaded_at AS DATE) - order_date > 30
"""

SHIP_BEFORE_ORDER_LINES_SQL = f"""
SELECT seq, order_id, order_date, ship_date, CAST(order_date - ship_date AS INTEGER) AS days_early
FROM ({_CLEAN}) c WHERE ship_date < order_date
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT row_id, order_id, product_id, count(*) AS copies, count(DISTINCT src_file) AS files,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM extract_lines
GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
  city, state, country, postal_code, region, market, product_id, category, sub_category,
  product_name, sales, quantity, discount, profit, shipping_cost, order_priority
HAVING count(*) > 1
"""

FACT_DATES_OUTSIDE_CALENDAR_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(ship_date) AS hi FROM db_orders),
x AS (SELECT l.line_id, l.order_id, o.order_date, o.ship_date,
        o.order_date NOT BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b) AS bad_order,
        o.ship_date NOT BETWEEN (SELECT lo FROM b) AND (SELECT hi FROM b) AS bad_ship
      FROM db_order_lines l JOIN db_orders o USING (order_id))
SELECT line_id, order_id, order_date, ship_date,
  concat_ws(', ', CASE WHEN bad_order THEN 'order' END, CASE WHEN bad_ship THEN 'ship' END) AS which
FROM x WHERE bad_order OR bad_ship
"""

_NOT_NULL_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("seq", "row_id")]

CHECK_NOT_NULL_SQL = f"""
WITH clean AS ({_CLEAN}),
counts AS (SELECT {', '.join(f'count(*) - count({c}) AS {c}' for c in _NOT_NULL_COLUMNS)} FROM clean)
SELECT column_name, column_name NOT IN ('postal_code', 'supplier_name') AS required,
  CAST(null_cells AS BIGINT) AS null_cells
FROM (UNPIVOT counts ON {', '.join(_NOT_NULL_COLUMNS)} INTO NAME column_name VALUE null_cells) u
"""


def _conflict_sql(key: str, columns: dict[str, str]) -> str:
    parts = []
    for name, expr in columns.items():
        parts.append(f"""
  SELECT v.{key}, '{name}' AS column_name, count(*) AS distinct_values, f.first_value
  FROM (SELECT DISTINCT {key}, {expr} AS value FROM clean WHERE {key} IS NOT NULL) v
  JOIN (SELECT {key}, {expr} AS first_value FROM firsts) f USING ({key})
  GROUP BY v.{key}, f.first_value""")
    return " UNION ALL ".join(parts)


_ORDER_COLUMNS_SQL = {c: (f"strftime({c}, '%Y-%m-%d')" if c.endswith("_date") else c)
                      for c in ORDER_LEVEL_COLUMNS}

CONFLICTING_ORDER_HEADERS_SQL = f"""
WITH clean AS ({_CLEAN}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
                          FROM clean WHERE order_id IS NOT NULL) t WHERE rn = 1),
per AS ({_conflict_sql('order_id', _ORDER_COLUMNS_SQL)})
SELECT order_id, column_name, distinct_values, first_value FROM per WHERE distinct_values >= 2
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
WITH clean AS ({_CLEAN}),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS rn
                          FROM clean WHERE product_id IS NOT NULL) t WHERE rn = 1),
n AS (SELECT product_id, count(*) AS names FROM
        (SELECT DISTINCT product_id, product_name FROM clean WHERE product_id IS NOT NULL) d
      GROUP BY product_id),
c AS (SELECT product_id, count(*) AS categories FROM
        (SELECT DISTINCT product_id, category, sub_category FROM clean WHERE product_id IS NOT NULL) d
      GROUP BY product_id)
SELECT product_id, names, categories, f.product_name AS first_name
FROM n JOIN c USING (product_id) JOIN firsts f USING (product_id)
WHERE names > 1 OR categories > 1
"""


def _natural_key_sql(table: str, key: tuple[str, ...], id_col: str) -> str:
    text = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in key)
    return (f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS copies, "
            f"CAST(min({id_col}) AS BIGINT) AS first_id FROM {table} "
            f"GROUP BY {', '.join(key)} HAVING count(*) > 1")


CHECK_NATURAL_KEYS_SQL = " UNION ALL ".join(_natural_key_sql(t, k, i) for t, k, i in NATURAL_KEYS)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT 'db_{child}.{fk}' AS fk_column, CAST(c.{key} AS VARCHAR) AS child_key, "
    f"CAST(c.{fk} AS VARCHAR) AS fk_value FROM db_{child} c "
    f"WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT {pk} FROM db_{parent} WHERE {pk} IS NOT NULL)"
    for child, fk, parent, pk, key in FOREIGN_KEYS)

_VERSIONS_SQL = f"""
clean AS ({_CLEAN}),
firsts AS (SELECT * FROM (SELECT order_id, customer_id, customer_name, segment, order_date,
             row_number() OVER (PARTITION BY order_id ORDER BY seq) AS rn
           FROM clean WHERE order_id IS NOT NULL) t
           WHERE rn = 1 AND customer_id IS NOT NULL AND customer_name IS NOT NULL
             AND segment IS NOT NULL),
v AS (SELECT customer_id, customer_name, segment, min(order_date) AS valid_from
      FROM firsts GROUP BY ALL),
versions AS (
  SELECT row_number() OVER (ORDER BY customer_id COLLATE C, valid_from, customer_name COLLATE C,
      segment COLLATE C) AS version_key, customer_id, customer_name, segment, valid_from,
    CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to,
    CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
  FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, customer_name COLLATE C,
                      segment COLLATE C)),
pit AS (
  SELECT c.seq, c.customer_id, c.order_date, c.sales, (
    SELECT v.version_key FROM versions v
    WHERE v.customer_id = c.customer_id AND c.order_date >= v.valid_from
      AND c.order_date <= COALESCE(v.valid_to, DATE '9999-12-31')
    ORDER BY v.valid_from, v.version_key LIMIT 1) AS version_key
  FROM clean c)
"""

CUSTOMER_VERSIONS_FROM_ORDERS_SQL = "WITH " + _VERSIONS_SQL + "SELECT * FROM versions"

POINT_IN_TIME_CUSTOMER_KEYS_SQL = ("WITH " + _VERSIONS_SQL
                                   + "SELECT seq, customer_id, order_date, version_key FROM pit")

SALES_BY_SEGMENT_AS_OF_ORDER_SQL = "WITH " + _VERSIONS_SQL + """
SELECT CAST(year(p.order_date) AS INTEGER) AS year, v.segment, count(*) AS lines, sum(p.sales) AS sales
FROM pit p LEFT JOIN versions v USING (version_key) GROUP BY ALL
"""
