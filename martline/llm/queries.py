"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm import (
    chats, compression_bands, decontamination, licences, line_runs, mixing, passages, ppm, quality_model,
    simhash, token_alignment, warc, whitening)
from martline.llm.words import WORD_PATTERN
from martline.session import new_run_dir
from martline.sources.tables import read_table

QUALITY_LIMIT = 0.7


def _crc_remainder(id_col: str, parts: int) -> Column:
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def compression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the compression bands, with what was counted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return compression_bands.with_compression_bands(docs).select("doc_id", "rules.*")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    model, limit = licences.fit_licence_model(licences.training_notices(spark))
    return licences.licence_notices(read_table(spark, folder, "documents"), model, limit)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document its fingerprint links to."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages as WARC files and list what the archives hold."""
    path = f"{new_run_dir(spark, 'page-archive')}/warc"
    warc.write_warc(read_table(spark, folder, "pages"), path)
    last = warc.read_warc(spark, path).filter("last")
    return last.select(
        warc.page_id_of(F.col("record_id")).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", warc.page_id_of(F.col("refers_to")).cast("long").alias("refers_to"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of half as many words again as there are."""
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), size)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.without_repeated_passages(docs).select("doc_id", "passages.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that stand in documents."""
    return decontamination.contained_items(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never sees a quarter of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = _crc_remainder("doc_id", 4) == 2
    model = quality_model.fit_quality(docs, labels.filter(~held_out))
    scored = quality_model.with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document by byte contexts and by word counts, both learned
    from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _crc_remainder("doc_id", 10) == 0
    model = ppm.fit_text_model(docs.filter(~held_out))
    return ppm.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that no longer log repeats, rendered as text."""
    return chats.rendered_conversations(read_table(spark, folder, "conversations"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return line_runs.without_common_lines(docs).select("doc_id", "lines.*", kept.alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    docs = token_alignment.with_token_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    groups = F.col("alignment.groups")
    docs = docs.select(
        "doc_id", F.struct("alignment.pairs", "alignment.times").alias("alignment"), "alignment.n_a", "alignment.n_b",
        F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256)).alias("groups_sha256"))
    return token_alignment.with_link_counts(docs).select(
        "doc_id", "n_a", "n_b", F.col("link_counts.n_links").alias("n_groups"), "link_counts.*", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the leading components of all different ones."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    explained = F.lit((model.values / model.trace).tolist() if len(model.values) else [0.0])
    return (whitening.with_whitening(vectors, model)
            .select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))
