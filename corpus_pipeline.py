"""Turns a table of crawled documents into a training mix.

The stages run in order, each over all that the one before kept: texts of poor quality go,
then near-copies, passages that occur again, and documents that hold benchmark items; the
rest is mixed by source. Each stage's result is written to the shared folder and read back,
so a run that stops can go on from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import decontamination, mixing, passages, quality_model, simhash
from martline.llm.queries import QUALITY_LIMIT
from martline.llm.rows import free_name
from martline.llm.words import WORD_PATTERN
from martline.session import staged
from martline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the quality labels scores below the limit."""
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"))
    quality = free_name(docs, "_quality")
    scored = quality_model.with_quality(docs, model, quality)
    return scored.filter(F.col(quality) >= QUALITY_LIMIT).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-copies, that with the smallest id."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur again; documents of which no word is left go."""
    found = free_name(docs, "_passages")
    cut = passages.without_repeated_passages(docs, as_name=found)
    kept = cut.filter((F.col(found).getField("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, folder, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their weights."""
    return mixing.mixed_documents(docs, F.regexp_count("text", F.lit(WORD_PATTERN)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("simhash near-dedup", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
