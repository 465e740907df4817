"""Mixing sources to target weights by capped water-filling and seeded repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.rows import packed_rows, unpacked
from martline.session import shared_dir

# Hash slices per source for running totals: a window reads one slice of one source.
SLICES = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target``: shares of ``total`` by weight, none above ``max_epochs`` times the size.

    ``sources`` has (source, source_size, weight). Sources over their cap are clamped and
    the excess goes to the others by weight, until no source is above. Only two sums of a
    round reach the driver, and every round but the last clamps at least one more source.
    If all are clamped, the targets add up to less than ``total``.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        used, free, count = sources.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.sum(full.cast("long"))).first()
        if count == clamped or not free:
            break
        clamped, level = count, (total - (used or 0.0)) / free
    return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))


def mix_sources(docs: DataFrame, size_of, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                max_epochs: float = 2.0, seed: int = 42, id_col: str = "doc_id",
                source_col: str = "source", draw_by: Column | None = None) -> DataFrame:
    """How often each document enters a mix of ``share`` times all sizes.

    ``size_of`` is a column with a document's size. Sources in code point order, null
    last, weigh ``weights`` in turn. A source's target over its size gives whole
    repetitions of all its documents and a fractional one: documents in seeded hash order
    up to the remainder, the one on the edge included if half of it fits. The words taken
    therefore miss the target by half a document at most.

    Returns one row per input row: id, size, source, source_size, target, repeats, taken.
    ``draw_by`` is what the hash is taken of, the id unless given. Documents of size zero take nothing. Repeated rows count each time; which of them is
    taken does not matter. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.coalesce(size_of, F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.col(id_col) if draw_by is None else draw_by, F.lit(seed)).alias("draw"))
    sized = sized.withColumns({"slice": F.pmod(F.shiftright("draw", 40), F.lit(SLICES))}).checkpoint()

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    by_size = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    # one row per source, a list that does not grow with the documents
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    by_size = by_size.withColumn("weight", weight).checkpoint()
    total = by_size.agg(F.sum("source_size")).first()[0] or 0
    filled = water_fill(by_size, share * total, max_epochs)

    same_source = F.col("source").eqNullSafe(F.col("s"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # a target that is a whole multiple of the size must not lose one to rounding
    whole = F.floor(epochs + 1e-9)
    plan = filled.select(F.col("source").alias("s"), "source_size", "target", whole.alias("whole"),
                         (F.col("target") - whole * F.col("source_size")).alias("rest"))
    before = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select(F.col("source").alias("s2"), F.col("slice").alias("slice2"),
                            F.coalesce(before, F.lit(0)).alias("offset"))
    within = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("draw", "id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (sized.withColumn("within", within)
              .join(offsets, F.col("source").eqNullSafe(F.col("s2")) & (F.col("slice") == F.col("slice2")))
              .join(plan, same_source))
    edge = F.col("offset") + F.col("within") + F.col("size") / 2
    repeats = (F.col("whole") + (edge <= F.col("rest")).cast("long"))
    return placed.select(F.col("id").alias(id_col), "size", "source", "source_size", "target",
                         F.when(F.col("size") > 0, repeats).otherwise(0).cast("long").alias("repeats")
                         ).withColumn("taken", F.col("size") * F.col("repeats"))


def mixed_documents(docs: DataFrame, size_of: Column, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each row as often as ``mix_sources`` finds, numbered from 1 in ``repetition``.

    Rows are told apart by a number of their own, so those that share an id, or have none, are
    taken one by one. Other columns stay; a column called ``repetition`` is replaced.
    """
    rows = packed_rows(docs, "mixed-texts", size=size_of, source=F.col(source_col), id=F.col(id_col))
    mix = mix_sources(rows.select("row", "size", "source", "id"), F.col("size"), id_col="row", draw_by=F.col("id"), **options)
    times = mix.filter("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repetition"))
    return unpacked(rows.join(times, "row"), [c for c in docs.columns if c != "repetition"], repetition=F.col("repetition"))
