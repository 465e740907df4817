"""Moving tables to and from a relational database over JDBC.

Writes go in batches per task (``batchsize`` rows per round trip); reads are
split into ranges of a numeric column so each task fetches one slice. The
database and its driver are the caller's; nothing here opens a connection
until a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 2000, mode: str = "append", writers: int | None = None) -> None:
    """Insert ``df`` into ``table``, ``batch_size`` rows per statement batch.

    ``writers`` caps the concurrent connections by coalescing the partitions.
    """
    out = df.coalesce(writers) if writers else df
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**properties).mode(mode).save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               split_column: str, partitions: int) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``split_column``.

    The bounds come from one MIN/MAX query pushed to the database; rows outside
    them still land in the first or last range, so nothing is dropped.
    """
    bounds = (spark.read.format("jdbc").option("url", url).options(**properties)
              .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                .options(**properties).load())
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", split_column).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", partitions)
            .options(**properties).load())


def round_trip_counts(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                      split_columns: dict[str, str], partitions: int = 8) -> dict[str, int]:
    """Write each table, read it back in ranges, and return the rows read per table."""
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for name, df in tables.items():
        write_table(df, url, name, properties, mode="overwrite")
        back = read_table(spark, url, name, properties, split_columns[name], partitions)
        counts[name] = back.agg(F.count(F.lit(1))).first()[0]
    return counts
