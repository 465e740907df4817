"""Cleaning the export: typed, cleaned lines and the quarantine of unreadable dates.

Cleaning is a narrow projection (no shuffle) apart from ``seq``, which numbers
every landed line in file order (loaded_at, src_file, src_line) with the
distributed dense numbering in :mod:`martline.operators.keys`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.functions.cleaning import (
    first_word, null_if_token, parse_export_date, parse_plain_number, parse_quantity)
from martline.operators.keys import with_dense_index
from martline.session import shared_dir
from martline.sources.export import DELIVERY_COLUMNS, EXPORT_COLUMNS, read_export_table
from martline.sources.store import TableStore, new_run_id
from martline.sources.tables import table_path

FILE_ORDER = ("loaded_at", "src_file", "src_line")

CLEAN_COLUMNS = (
    "seq", "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "country", "postal_code", "region", "market",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity", "discount",
    "profit", "shipping_cost", "order_priority", "supplier_name")

_MEASURES = ("sales", "discount", "profit", "shipping_cost")


def typed_lines(raw: DataFrame, keep_raw=("order_id", "order_date", "ship_date")) -> DataFrame:
    """Every landed line with cleaned cells, without ``seq``.

    Keeps the delivery metadata and the raw text of the ``keep_raw`` cells
    (prefixed ``raw_``) so one frame can feed cleaned rows and reports on the
    original cells. Missing-value tokens are no dates or numbers, so those cells need no look-up of them.
    Cells that ``raw`` leaves out are left out here too.
    """
    present = [c for c in EXPORT_COLUMNS if c in raw.columns]
    cells = {c: null_if_token(F.col(c)) for c in present}
    out = {c: F.col(c) for c in DELIVERY_COLUMNS + (("seq",) if "seq" in raw.columns else ())}
    for c in keep_raw:
        out[f"raw_{c}"] = F.col(c)
    for c in present:
        if c in ("order_date", "ship_date"):
            out[c] = parse_export_date(F.col(c))
        elif c == "postal_code":
            out[c] = F.coalesce(cells[c], F.lit("N/A"))
        elif c in _MEASURES:
            out[c] = parse_plain_number(F.col(c), 0.0)
        elif c == "quantity":
            out[c] = parse_quantity(F.col(c))
        else:
            out[c] = cells[c]
    if "product_name" in cells:
        out["supplier_name"] = first_word(cells["product_name"])
    return raw.select(*[col.alias(name) for name, col in out.items()])


QUARANTINE_RAW = ("order_id", "order_date", "ship_date")


def numbered_lines(raw: DataFrame, keep_raw=QUARANTINE_RAW) -> DataFrame:
    """Typed lines with ``seq``, numbering all landed lines from 1 in file order.

    The raw lines are numbered first, so the range sampling reads only the
    three order columns, and the cleaning then runs once, spread over all the
    range partitions.
    """
    return with_dense_index(raw, list(FILE_ORDER), "seq",
                            transform=lambda ordered: typed_lines(ordered, keep_raw))


def clean_rows(numbered: DataFrame) -> DataFrame:
    """Lines whose two dates are valid, in the cleaned extract's columns."""
    return (numbered.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
            .select(*CLEAN_COLUMNS))


def rejected_rows(numbered: DataFrame) -> DataFrame:
    """Lines dropped for an unreadable order or ship date, with the raw text and the reason."""
    bad_order = F.col("order_date").isNull()
    bad_ship = F.col("ship_date").isNull()
    reason = F.concat_ws(", ", F.when(bad_order, F.lit("order_date")),
                         F.when(bad_ship, F.lit("ship_date")))
    return (numbered.filter(bad_order | bad_ship)
            .select("src_file", "src_line", "loaded_at",
                    F.col("raw_order_id").alias("order_id"),
                    F.col("raw_order_date").alias("order_date"),
                    F.col("raw_ship_date").alias("ship_date"),
                    reason.alias("reason")))


def invalid_date_cells(typed: DataFrame) -> DataFrame:
    """Per delivery file: rows, invalid date cells (a row with two counts twice), rows dropped."""
    bad_order = F.col("order_date").isNull().cast("long")
    bad_ship = F.col("ship_date").isNull().cast("long")
    return typed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(bad_order + bad_ship).alias("invalid_cells"),
        F.sum(F.greatest(bad_order, bad_ship)).alias("rows_dropped"))


UNNUMBERED_COLUMNS = FILE_ORDER + tuple(c for c in CLEAN_COLUMNS if c != "seq")


def unnumbered_clean_rows(raw: DataFrame) -> DataFrame:
    """Cleaned lines without ``seq``, keeping the file-order columns instead.

    For jobs that only need "first row" semantics or no order at all, this
    avoids the global sort behind ``seq``: rows that tie on (loaded_at,
    src_file, src_line) are copies, so that order picks the same first rows.
    """
    typed = typed_lines(raw, keep_raw=())
    return (typed.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
            .select(*UNNUMBERED_COLUMNS))


def clean_export(raw: DataFrame) -> DataFrame:
    """The cleaned extract of a conformed export frame."""
    return clean_rows(numbered_lines(raw))


# Jobs over a folder of stored tables ------------------------------------------------

def read_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_export_table(spark, table_path(folder, "extract_lines"))


def clean_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, cleaned extract that both loads start from."""
    return clean_export(read_export(spark, folder))


def clean_extract_unnumbered(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned extract with file-order columns in place of ``seq``."""
    return unnumbered_clean_rows(read_export(spark, folder))


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Store the export lines that the cleaning drops because a date cannot be read as the new
    quarantine table, and return them."""
    store, run_id = TableStore(spark, f"{shared_dir(spark)}/martline/quarantine"), new_run_id()
    path = store.write("quarantine", rejected_rows(typed_lines(read_export(spark, folder))), run_id)
    store.commit(run_id, ["quarantine"])
    return spark.read.parquet(path)


def invalid_date_count(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable date cells and dropped rows per delivery file."""
    return invalid_date_cells(typed_lines(read_export(spark, folder)))


# Reference SQL (DuckDB dialect) stating what the cleaning returns -------------------
# Tables are views under their own names. Used by the tests as an independent check.

_NULLS_SQL = ", ".join(f"'{t}'" for t in ("N/A", "NULL", "#N/A", "null", "NaN", "n/a", "None", ""))
_DATE_RE_SQL = (r"^(?:(\d{1,2})/(\d{1,2})/(\d{4})|(\d{1,2})-(\d{1,2})-(\d{4})|(\d{4})-(\d{1,2})-(\d{1,2}))"
                r"(?: \d{1,2}:\d{2}(?::\d{2})?)?$")
_NUM_RE_SQL = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"
# Unicode white space, as Java's (?U)\s matches it.
_WORD_RE_SQL = (r"[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                r"\x{202F}\x{205F}\x{3000}]+")


def _cell_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULLS_SQL}) THEN NULL ELSE {c} END"


def _date_sql(c: str) -> str:
    t = f"trim({_cell_sql(c)})"
    d = (f"TRY_CAST(regexp_replace({t}, '{_DATE_RE_SQL}', '\\3\\6\\7-\\1\\4\\8-\\2\\5\\9') AS DATE)")
    return (f"CASE WHEN regexp_matches({t}, '{_DATE_RE_SQL}') AND year({d}) >= 1 "
            f"THEN {d} END")


def _num_sql(c: str, default: str) -> str:
    t = f"trim({_cell_sql(c)})"
    return f"CASE WHEN regexp_matches({t}, '{_NUM_RE_SQL}') THEN CAST({t} AS DOUBLE) ELSE {default} END"


TYPED_LINES_SQL = f"""
SELECT src_file, src_line, loaded_at,
  row_number() OVER (ORDER BY loaded_at, src_file, src_line) AS seq,
  order_id AS raw_order_id, order_date AS raw_order_date, ship_date AS raw_ship_date,
  {_cell_sql('row_id')} AS row_id, {_cell_sql('order_id')} AS order_id,
  {_date_sql('order_date')} AS order_date, {_date_sql('ship_date')} AS ship_date,
  {_cell_sql('ship_mode')} AS ship_mode, {_cell_sql('customer_id')} AS customer_id,
  {_cell_sql('customer_name')} AS customer_name, {_cell_sql('segment')} AS segment,
  {_cell_sql('city')} AS city, {_cell_sql('state')} AS state, {_cell_sql('country')} AS country,
  COALESCE({_cell_sql('postal_code')}, 'N/A') AS postal_code,
  {_cell_sql('region')} AS region, {_cell_sql('market')} AS market,
  {_cell_sql('product_id')} AS product_id, {_cell_sql('category')} AS category,
  {_cell_sql('sub_category')} AS sub_category, {_cell_sql('product_name')} AS product_name,
  {_num_sql('sales', '0.0')} AS sales,
  COALESCE(TRY_CAST(trunc({_num_sql('quantity', 'NULL')}) AS INTEGER), 1) AS quantity,
  {_num_sql('discount', '0.0')} AS discount, {_num_sql('profit', '0.0')} AS profit,
  {_num_sql('shipping_cost', '0.0')} AS shipping_cost,
  {_cell_sql('order_priority')} AS order_priority,
  NULLIF(regexp_extract({_cell_sql('product_name')}, '{_WORD_RE_SQL}'), '') AS supplier_name
FROM extract_lines
"""

CLEAN_EXTRACT_SQL = f"""
SELECT {', '.join(CLEAN_COLUMNS)} FROM ({TYPED_LINES_SQL}) t
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
"""

EXTRACT_REJECTS_SQL = f"""
SELECT src_file, src_line, loaded_at, raw_order_id AS order_id, raw_order_date AS order_date,
  raw_ship_date AS ship_date,
  concat_ws(', ', CASE WHEN order_date IS NULL THEN 'order_date' END,
                  CASE WHEN ship_date IS NULL THEN 'ship_date' END) AS reason
FROM ({TYPED_LINES_SQL}) t
WHERE order_date IS NULL OR ship_date IS NULL
"""

INVALID_DATE_COUNT_SQL = f"""
SELECT src_file, count(*) AS rows,
  CAST(sum(CAST(order_date IS NULL AS BIGINT) + CAST(ship_date IS NULL AS BIGINT)) AS BIGINT) AS invalid_cells,
  CAST(sum(CAST(order_date IS NULL OR ship_date IS NULL AS BIGINT)) AS BIGINT) AS rows_dropped
FROM ({TYPED_LINES_SQL}) t GROUP BY src_file
"""
