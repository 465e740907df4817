"""Loading export files step by step, each file exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.session import shared_dir, staged
from martline.sources.store import TableStore, new_run_id

FILE = ["loaded_at", "src_file"]


def load_in_steps(raw: DataFrame, store: TableStore, tables: Sequence[str],
                  load: Callable[[SparkSession, DataFrame, TableStore, str], None],
                  period: str = "year", max_steps: int | None = None, replaced: Sequence[str] = ()) -> bool:
    """Call ``load`` with the lines of the files not loaded yet; True when all are loaded.

    A step takes the files that landed within one ``period`` (year, month, day), oldest
    first. Each finished file is recorded by name in the run that holds its rows, so a file
    that lands late is taken by the next call, wherever its time falls. A step's rows add to
    the ``tables``, except for those named in ``replaced``.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    files = raw.select(*FILE).distinct()
    if store.has("deliveries"):
        files = files.join(store.read("deliveries"), FILE, "left_anti")
    # stored, so that its size is known and a short list is joined without sorting the lines by file
    files = staged(files.withColumn("period", F.date_trunc(period, "loaded_at")), "new-files")
    # one row per period of the calendar, not per file
    periods = files.groupBy("period").agg(F.min("loaded_at"), F.max("loaded_at")).orderBy("period").collect()
    for done, (start, first, last) in enumerate(periods):
        if done == max_steps:
            return False
        run_id, chosen = new_run_id(), files.filter(F.col("period") == F.lit(start)).select(*FILE)
        lines = raw.filter(F.col("loaded_at").between(F.lit(first), F.lit(last)))
        load(spark, lines.join(chosen, FILE, "left_semi"), store, run_id)
        store.write("deliveries", chosen, run_id)
        store.commit(run_id, [*tables, "deliveries"], mode="append", step=f"{period} {start}",
                     replaced=replaced)
    return True
