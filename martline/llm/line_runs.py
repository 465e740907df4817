"""Removes lines that many documents share, by an index of line hashes in levelled sorted runs.

Documents enter in batches, those with the largest ids first. A run is a table of hashes in
hash buckets, each sorted, so a batch merges with it without moving it. A line that no run
holds is new: its largest document becomes its holder. A known line only adds to the count.
The batch then becomes a run of its own. Two runs of one level are merged into one of the
next, so a batch meets one run a level at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.rows import packed_rows, unpacked
from martline.session import new_run_dir, target_partitions

BLANKS = " \t\n\v\f\r"
BATCHES = 4
COMMON_SHARE = 5000  # a line with more than one in so many entries is common: there are no more than this of them


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks, A-Z lower-cased; None for short ones."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_chars else None


def merge_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Both runs as one; each is in buckets of sorted keys, so neither is moved."""
    return old.alias("old").join(new.alias("new"), "key", "full").select(
        "key", (F.coalesce("old.docs", F.lit(0)) + F.coalesce("new.docs", F.lit(0))).alias("docs"),
        F.coalesce("old.holder", "new.holder").alias("holder"))


class LineRuns:
    """Runs of (key, docs, holder), each a table in buckets of sorted keys.

    Each key stands once in a run; ``holder`` is null where an older run has the key.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder, self.buckets = new_run_dir(spark, "line-runs"), target_partitions(spark)
        self.levels: list[list[str]] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *error) -> None:
        """Take the runs out of the catalog; their files stay in the shared folder."""
        for name in self._names():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (key, docs, holder), each key once."""
        for name in self._names():
            known = self.spark.table(name).select("key", F.lit(True).alias("known"))
            keys = keys.join(known, "key", "left").select(
                "key", "docs", F.when(F.col("known").isNull(), F.col("holder")).alias("holder"))
        self._store(keys, 0)

    def merged(self) -> DataFrame:
        """All runs as one."""
        return reduce(merge_runs, [self.spark.table(name) for name in self._names()])

    def _store(self, keys: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = keys.write.bucketBy(self.buckets, "key").sortBy("key")
        writer.option("path", f"{self.folder}/{name}").saveAsTable(name)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == 2:
            pair, self.levels[level] = self.levels[level], []
            self._store(merge_runs(*[self.spark.table(name) for name in pair]), level + 1)
            for name in pair:
                self.spark.sql(f"DROP TABLE {name}")


def without_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                         min_docs: int = 5, batches: int = BATCHES, as_name: str = "lines") -> DataFrame:
    """Drop lines of ``min_chars`` or more that ``min_docs`` documents hold, except in the last one.

    Lines compare without outer blanks and with A-Z lower-cased. The last document is that
    with the largest id (a number); in it all copies of the line stay. Each row is a document
    of its own: of rows that share an id any one counts as the last, and rows without an id
    come before all others. Null texts stay null and, like empty ones, count as one empty
    line. ``as_name`` is a struct of n_lines and n_dropped; a column of that name is replaced.
    Other columns stay. An empty table gives an empty one; texts of any length are taken whole.
    """
    spark = docs.sparkSession
    rows = packed_rows(docs, "line-texts", id=F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))))
    text = F.col("doc").getField(text_col)
    parts = [i / batches for i in range(1, batches)]
    edges = rows.agg(F.percentile_approx("id", parts, 1000)).first()[0] or []
    older = [(F.col("id") <= edge).cast("int") for edge in edges]

    def keys_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [{line_key(line, min_chars) for line in text.split("\n")} - {None} for text in frame["text"]]
            counts = [len(keys) for keys in found]
            yield pd.DataFrame({"key": [key for keys in found for key in keys], "id": frame["id"].repeat(counts).array,
                                "row": frame["row"].repeat(counts).array, "batch": frame["batch"].repeat(counts).array})

    folder = f"{new_run_dir(spark, 'lines')}/data"
    (rows.filter(F.char_length(text) >= min_chars)
     .select("row", "id", text.alias("text"), reduce(lambda a, b: a + b, older, F.lit(0)).alias("batch"))
     .mapInPandas(keys_of, "key binary, id long, row long, batch int")
     .write.partitionBy("batch").parquet(folder))
    lines = spark.read.schema("key binary, id long, row long, batch int").parquet(folder)

    with LineRuns(spark) as runs:
        for batch in range(batches):
            runs.add(lines.filter(F.col("batch") == batch).groupBy("key").agg(
                F.count(F.lit(1)).alias("docs"), F.max(F.struct("id", "row")).alias("holder")))
        counted = runs.merged()
        total = counted.agg(F.sum("docs")).first()[0] or 0
        shared = counted.filter(F.col("docs") >= min_docs).select("key", "docs", F.col("holder.row").alias("last"))
        common = F.col("docs") * COMMON_SHARE > total
        # common lines, of which there are few, are joined where they lie; no other key is hot
        found = lines.select("key", "row").join(F.broadcast(shared.filter(common).select("key", "last")), "key", "left")
        drop = (found.filter("last IS NOT NULL").unionByName(
                    found.filter("last IS NULL").drop("last").join(shared.filter(~common).select("key", "last"), "key"))
                .filter("row != last").groupBy("row").agg(F.collect_list("key").alias("drop")))
        out_dir = f"{new_run_dir(spark, 'common-lines')}/data"
        drop.write.parquet(out_dir)
    drop = spark.read.schema("row long, drop array<binary>").parquet(out_dir)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            if drop is None:
                out.append((text, text.count("\n") + 1 if text else 1, 0))
                continue
            lines, drop = text.split("\n"), set(drop)
            kept = [line for line in lines if line_key(line, min_chars) not in drop]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # by merging at every size: the lists grow with the table, so no machine is sure to hold them
    done = rows.join(drop.hint("merge"), "row", "left").withColumn("cut", cut(text, "drop"))
    counts = F.struct("cut.n_lines", "cut.n_dropped")
    return unpacked(done, [c for c in docs.columns if c != as_name], **{text_col: F.col("cut.text"), as_name: counts})
