"""The flat order-line export: canonical columns, header conforming, readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 24 canonical export columns, in export order.
EXPORT_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "country", "postal_code", "region",
    "market", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "discount", "profit", "shipping_cost", "order_priority",
)

# The export cells in the order the landed table stores them (market before region).
LANDED_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "city", "state", "country", "postal_code", "market", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity", "discount",
    "profit", "shipping_cost", "order_priority",
)

# Delivery metadata carried by every landed line.
DELIVERY_COLUMNS = ("src_file", "src_line", "loaded_at")

# Known header variants, after normalizing: the first present one is used.
HEADER_VARIANTS = {
    "sub_category": ("sub_category", "subcategory"),
    "shipping_cost": ("shipping_cost", "freight", "shipping"),
}

# Default cell for a canonical column the export lacks.
TEXT_DEFAULT_COLUMNS = ("postal_code", "region", "market")

# Columns without which the load cannot work: ids, dates and the product name.
REQUIRED_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "ship_date",
                    "product_name")

EXPORT_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), False),
     T.StructField("src_line", T.LongType(), False),
     T.StructField("loaded_at", T.TimestampNTZType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])


def normalize_header(name: str) -> str:
    """Trim, lower-case, and turn each blank or hyphen into '_'."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def default_for(column: str) -> str:
    return "N/A" if column in TEXT_DEFAULT_COLUMNS else "0"


def header_map(headers: list[str]) -> list[tuple[str, str | None, str | None]]:
    """(canonical, matched normalized header or None, default or None) per canonical column."""
    present = [normalize_header(h) for h in headers]
    rows = []
    for canonical in EXPORT_COLUMNS:
        variants = HEADER_VARIANTS.get(canonical, (canonical,))
        match = next((v for v in variants if v in present), None)
        rows.append((canonical, match, None if match else default_for(canonical)))
    return rows


class MissingColumnsError(ValueError):
    """The export lacks a column the load cannot do without."""


def check_required(mapping) -> None:
    missing = [c for c, src, _ in mapping if src is None and c in REQUIRED_COLUMNS]
    if missing:
        raise MissingColumnsError(f"export lacks required columns: {', '.join(missing)}")


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename export columns to the canonical names and add absent ones as text defaults.

    Raises when an id, date or product name column is absent. Columns that are
    neither canonical nor delivery metadata are dropped.
    """
    normalized = {normalize_header(c): c for c in df.columns}
    mapping = header_map(list(df.columns))
    check_required(mapping)
    cols = [F.col(f"`{c}`") for c in DELIVERY_COLUMNS if c in df.columns]
    for canonical, src, default in mapping:
        if src is None:
            cols.append(F.lit(default).cast("string").alias(canonical))
        else:
            cols.append(F.col(f"`{normalized[src]}`").cast("string").alias(canonical))
    return df.select(*cols)


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed export lines stored as a Parquet table, every cell read as text."""
    df = spark.read.parquet(path)
    return conform_columns(df)


def read_export_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                    multi_line: bool = False) -> DataFrame:
    """Export CSV files (Latin-1, with a header) as landed lines.

    Every cell is read as text. ``src_file`` is the file name and ``loaded_at``
    the file's modification time. ``src_line`` is the line's position in its
    file. Quoted line breaks need ``multi_line``, which keeps a file in one task.
    """
    raw = (spark.read.option("header", True).option("encoding", encoding)
           .option("escape", '"').option("multiLine", multi_line)
           .option("inferSchema", False).csv(path))
    raw = raw.select(
        "*",
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("src_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    # Position inside each file: number rows in (file, block, position) order, then
    # subtract the number of the file's first row (one row per file, bounded).
    from martline.operators.keys import with_dense_index
    numbered = with_dense_index(raw, ["src_file", "_block", "_pos"], "_global")
    firsts = numbered.groupBy("src_file").agg(F.min("_global").alias("_first"))
    numbered = (numbered.join(firsts, "src_file")
                .withColumn("src_line", F.col("_global") - F.col("_first") + 1)
                .drop("_block", "_pos", "_global", "_first"))
    return conform_columns(numbered)
