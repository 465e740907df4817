"""A folder of Parquet tables written as committed snapshots.

Each load run writes its tables below ``<root>/<table>/run=<id>`` and then a
one-row commit record below ``<root>/_commits``. Readers take, per table, the
newest committed run, so a run becomes visible only when all its tables are
written, a failed run leaves the previous one in place, and nothing is ever
deleted or overwritten. Appending runs (incremental loads) are read together
with the runs they add to.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "run_id string, mode string, step string, tables array<string>, committed_at timestamp, replaced array<string>"


def new_run_id() -> str:
    """Sortable by start time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def adds(commit, name: str) -> bool:
    """Whether a commit adds to a table, rather than replacing it."""
    return commit["mode"] == "append" and name not in (commit["replaced"] or ())


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str, run_id: str) -> str:
        """Where a run has a table, or a part of one named ``table/column=value``."""
        table, _, part = name.partition("/")
        return f"{self.root}/{table}/run={run_id}" + (f"/{part}" if part else "")

    def write(self, name: str, df: DataFrame, run_id: str) -> str:
        path = self.table_dir(name, run_id)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, run_id: str, tables: list[str], mode: str = "replace", step: str = "",
               replaced: Collection[str] = ()) -> None:
        """Make a run visible. ``mode`` 'replace' hides earlier runs of its tables;
        'append' adds to them, except for those in ``replaced``. ``step`` names the unit of
        work the run finished."""
        row = [(run_id, mode, step, tables, None, list(replaced))]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA)
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_commits/run={run_id}"))

    def commits(self) -> list:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r["run_id"])

    def read_all(self) -> dict[str, DataFrame]:
        """Every stored table as of now, from one look at the commits."""
        runs: dict[str, list[str]] = {}
        for c in self.commits():
            for name in c["tables"]:
                runs[name] = [*(runs.get(name, []) if adds(c, name) else []), c["run_id"]]
        return {name: self.spark.read.parquet(*[self.table_dir(name, r) for r in of]) for name, of in runs.items()}

    def runs_of(self, name: str) -> list[str]:
        """Committed runs that make up a table: the last replacing run and appends after it."""
        runs: list[str] = []
        for c in self.commits():
            if name in c["tables"]:
                runs = runs + [c["run_id"]] if adds(c, name) else [c["run_id"]]
        return runs

    def finished_steps(self) -> set[str]:
        return {c["step"] for c in self.commits() if c["step"]}

    def has(self, name: str) -> bool:
        return bool(self.runs_of(name))

    def read(self, name: str) -> DataFrame:
        runs = self.runs_of(name)
        if not runs:
            raise KeyError(f"no committed run of table {name} in {self.root}")
        return self.spark.read.parquet(*[self.table_dir(name, r) for r in runs])

    def write_parts(self, name: str, by: str, values: list[str], df: DataFrame, run_id: str) -> list[str]:
        """Write ``df`` in one part for each of the ``values`` of its text column ``by``.

        Returns the names to commit. Committed as replaced, each part hides the one before
        it, and parts of other values stay as they are.
        """
        df.repartition(by, F.pmod(F.hash(*[c for c in df.columns if c != by]), F.lit(16))).write.partitionBy(by).mode(
            "errorifexists").parquet(self.table_dir(name, run_id))
        return [f"{name}/{by}={value}" for value in values]

    def read_parts(self, name: str, by: str, values: list[str] | None = None) -> DataFrame | None:
        """The current parts of a table, all or those of ``values``; None if there are none."""
        run_of = {part: c["run_id"] for c in self.commits() for part in c["tables"] if part.startswith(f"{name}/{by}=")}
        wanted = run_of if values is None else {f"{name}/{by}={value}" for value in values} & run_of.keys()
        found = None
        for run_id in sorted({run_of[part] for part in wanted}):
            parts = [self.table_dir(part, run_id) for part in sorted(wanted) if run_of[part] == run_id]
            rows = self.spark.read.option("basePath", self.table_dir(name, run_id)).parquet(*parts)
            rows = rows.withColumn(by, F.col(by).cast("string"))
            found = rows if found is None else found.unionByName(rows)
        return found
