"""Getting back what a load lost or changed: rows dropped for a date, measures set to a default,
and the order-entry database as export files that the cleaning can load again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.cleaning import PLAIN_DECIMAL_REGEX, null_if_token
from martline.plans.clean import (
    FILE_ORDER, QUARANTINE_RAW, TYPED_LINES_SQL, UNNUMBERED_COLUMNS, numbered_lines, read_export,
    rejected_rows, typed_lines)
from martline.session import new_run_dir, shared_dir, staged
from martline.sources.export import EXPORT_COLUMNS
from martline.sources.store import TableStore, new_run_id
from martline.sources.tables import source_tables

MEASURES = ("sales", "quantity", "discount", "profit", "shipping_cost")

# Digits after the point of which one is not zero.
FRACTION_REGEX = r"\.\d*[1-9]"


def measure_problem(name: str, cell: Column) -> Column:
    """Why the cleaned value of a measure is not what the cell says; null when it is."""
    text = F.trim(cell)
    problem = (F.when(null_if_token(cell).isNull(), "missing")
               .when(~text.rlike(PLAIN_DECIMAL_REGEX), "unreadable"))
    return problem.when(text.rlike(FRACTION_REGEX), "truncated") if name == "quantity" else problem


def defaulted_cells(raw: DataFrame) -> DataFrame:
    """One row for each measure of a cleaned line that was replaced by a default or cut."""
    lines = numbered_lines(raw, keep_raw=MEASURES).filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("original_text"),
                      F.col(c).cast("double").alias("value_used"), measure_problem(c, F.col(f"raw_{c}")).alias("problem"))
             for c in MEASURES]
    return lines.select("seq", F.inline(F.array(*cells))).filter(F.col("problem").isNotNull())


def defaulted_measures(spark: SparkSession, folder: str) -> DataFrame:
    return defaulted_cells(read_export(spark, folder))


def with_dates_of_order(raw: DataFrame) -> DataFrame:
    """The lines with an unreadable date, with the dates that their order's first clean line gives.

    The cleaned dates stay in ``order_date`` and ``ship_date``; those with the gaps filled are in
    ``known_order_date`` and ``known_ship_date``.
    """
    lines = typed_lines(raw, keep_raw=QUARANTINE_RAW)
    is_clean = F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()
    first = (lines.filter(is_clean & F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.min(F.struct(*FILE_ORDER, "order_date", "ship_date")).alias("first_line")))
    dates = {f"known_{c}": F.coalesce(c, F.col(f"first_line.{c}")) for c in ("order_date", "ship_date")}
    return lines.filter(~is_clean).join(first, "order_id", "left").withColumns(dates).drop("first_line")


def recover_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store rejected rows whose dates their order tells for the next load, and the others as the
    new quarantine table; return all of them with the dates found."""
    rows = staged(with_dates_of_order(read_export(spark, folder)), "rejected-rows")
    recovered = F.col("known_order_date").isNotNull() & F.col("known_ship_date").isNotNull()
    dated = rows.withColumns({c: F.col(f"known_{c}") for c in ("order_date", "ship_date")})
    store, run_id = TableStore(spark, f"{shared_dir(spark)}/martline/quarantine"), new_run_id()
    store.write("recovered_lines", dated.filter(recovered).select(*UNNUMBERED_COLUMNS), run_id)
    store.write("quarantine", rejected_rows(rows.filter(~recovered)), run_id)
    store.commit(run_id, ["recovered_lines", "quarantine"])
    return dated.select("src_file", "src_line", "loaded_at", "order_id", "order_date", "ship_date",
                        recovered.alias("recovered"))


def export_cells(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The order lines as export rows of text cells, and the lines with a broken reference."""
    found = {name: F.lit(True).alias(f"has_{name}") for name in ("orders", "products", "categories", "customers",
                                                                "locations", "shippers")}
    orders = (tables["orders"].select("*", found["orders"])
              .join(tables["customers"].select("*", found["customers"]), "customer_id", "left")
              .join(tables["locations"].select("*", found["locations"]), "location_id", "left")
              .join(tables["shippers"].select("*", found["shippers"]), "shipper_id", "left"))
    products = (tables["products"].select("*", found["products"])
                .join(tables["categories"].select("*", found["categories"]), "category_id", "left"))
    lines = staged(tables["order_lines"].join(orders, "order_id", "left").join(products, "product_id", "left"), "export")
    whole = F.lit(True)
    for name in found:
        whole = whole & F.col(f"has_{name}").isNotNull()
    cells = {c: F.col(c) for c in EXPORT_COLUMNS if c not in ("row_id", "category")}
    cells |= {"row_id": F.col("line_id"), "category": F.col("category_name")}
    cells |= {c: F.date_format(c, "M/d/yyyy") for c in ("order_date", "ship_date")}
    cells |= {c: F.col(c).cast("decimal(20,2)") for c in MEASURES if c != "quantity"}
    return (lines.filter(whole).select(*[cells[c].cast("string").alias(c) for c in EXPORT_COLUMNS]),
            lines.filter(~whole).select(*tables["order_lines"].columns))


def write_export_csv(rows: DataFrame, path: str) -> None:
    """Write export rows as CSV files in UTF-8 with a header row.

    Every cell is quoted and keeps its outer blanks, so commas, quotes and line breaks come
    back when the files are read with ``read_export_csv(..., "UTF-8", multi_line=True)``.
    """
    (rows.write.option("header", True).option("encoding", "UTF-8").option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def database_to_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order-entry database as export files, and lines with broken references as a
    table beside them; return the exported rows."""
    rows, broken = export_cells(source_tables(spark, folder))
    path = new_run_dir(spark, "exported")
    write_export_csv(rows, f"{path}/files")
    broken.write.parquet(f"{path}/broken_lines")
    return rows


# Reference SQL (DuckDB dialect) ----------------------------------------------------

_RAW_MEASURES_SQL = TYPED_LINES_SQL.replace(
    "SELECT src_file,", f"SELECT {', '.join(f'{c} AS raw_{c}' for c in MEASURES)}, src_file,", 1)

DEFAULTED_MEASURES_SQL = f"WITH t AS ({_RAW_MEASURES_SQL}), cells AS (" + " UNION ALL ".join(
    f"""SELECT seq, '{c}' AS column_name, raw_{c} AS original_text, CAST({c} AS DOUBLE) AS value_used,
  TRY_CAST(trim(raw_{c}) AS DECIMAL(38, 10)) AS number
FROM t WHERE order_date IS NOT NULL AND ship_date IS NOT NULL""" for c in MEASURES) + """)
SELECT seq, column_name, original_text, value_used, CASE
  WHEN original_text IS NULL OR original_text IN ('N/A', 'NULL', '#N/A', 'null', 'NaN', 'n/a', 'None', '') THEN 'missing'
  WHEN NOT regexp_matches(trim(original_text), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN 'unreadable'
  WHEN column_name = 'quantity' AND number <> trunc(number) THEN 'truncated' END AS problem
FROM cells WHERE problem IS NOT NULL
"""

RECOVER_REJECTED_ROWS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
firsts AS (SELECT order_id, order_date AS o, ship_date AS s FROM t
  WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1)
SELECT src_file, src_line, loaded_at, t.order_id, coalesce(order_date, o) AS order_date,
  coalesce(ship_date, s) AS ship_date, coalesce(order_date, o) IS NOT NULL AND coalesce(ship_date, s) IS NOT NULL AS recovered
FROM t LEFT JOIN firsts ON t.order_id = firsts.order_id
WHERE order_date IS NULL OR ship_date IS NULL
"""

DATABASE_TO_EXPORT_SQL = """
SELECT line_id::VARCHAR AS row_id, order_id, strftime(order_date, '%-m/%-d/%Y') AS order_date,
  strftime(ship_date, '%-m/%-d/%Y') AS ship_date, ship_mode, customer_id, customer_name, segment, city, state, country,
  postal_code, region, market, product_id, category_name AS category, sub_category, product_name, sales::VARCHAR AS sales,
  quantity::VARCHAR AS quantity, discount::VARCHAR AS discount, profit::VARCHAR AS profit,
  shipping_cost::VARCHAR AS shipping_cost, order_priority
FROM db_order_lines JOIN db_orders USING (order_id) JOIN db_products USING (product_id) JOIN db_categories USING (category_id)
  JOIN db_customers USING (customer_id) JOIN db_locations USING (location_id) JOIN db_shippers USING (shipper_id)
"""
