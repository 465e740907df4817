"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the order-entry database snapshot the star load reads.
SOURCE_TABLES = ("db_customers", "db_products", "db_orders", "db_order_lines", "db_locations",
                 "db_shippers", "db_suppliers", "db_categories")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table ``name`` in ``folder``, read as Parquet."""
    return spark.read.parquet(table_path(folder, name))


def source_tables(spark: SparkSession, folder: str, prefix: str = "db_") -> dict[str, DataFrame]:
    """The eight order-entry tables, keyed by their names without ``prefix``."""
    return {name[len("db_"):]: read_table(spark, folder, prefix + name[len("db_"):])
            for name in SOURCE_TABLES}
