"""Chat logs: drops snapshots that a longer log of the same conversation begins with, then renders.

Services log a conversation anew after every turn, so most logs are prefixes of longer
ones. Each turn gets the hash of all turns up to it, a running sum of hashes of position
and content. A log whose last hash is an inner hash of another log is a prefix of that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.operators.keys import with_dense_index

# Turns per slice: running sums and rendered parts never span more rows of one conversation.
SLICE_TURNS = 1000


def prefix_hashes(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, turn, role, text, slice, at, prefix): each turn's place and the hash up to it.

    The hash is a pair of exact sums over two seeds. Sums are built per slice of a thousand turns
    and the slices' totals added, so that a conversation with a large share of all rows does not
    pass through one task, whatever its turn numbers are. Turns order by number, then role and
    text; null numbers come first.
    """
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text")).filter("conv IS NOT NULL")
    ordered = with_dense_index(rows, ["conv", "turn", "role", "text"], "number")
    firsts = ordered.groupBy("conv").agg(F.min("number").alias("first"))
    placed = (ordered.join(firsts, "conv").withColumn("at", F.col("number") - F.col("first") + 1)
              .withColumn("slice", F.floor((F.col("at") - 1) / SLICE_TURNS)).drop("number", "first"))

    def mark(seed: int) -> Column:
        content = [F.lit(seed), F.col("at"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
        return F.xxhash64(*content).cast("decimal(20,0)")

    running = Window.partitionBy("conv", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({"a": F.sum(mark(1)).over(running), "b": F.sum(mark(2)).over(running)})
    totals = summed.groupBy("conv", "slice").agg(F.max_by("a", "at").alias("a"),
                                                 F.max_by("b", "at").alias("b"))
    zero = F.lit(0).cast("decimal(38,0)")
    carried = totals.select("conv", "slice", *[F.coalesce(F.sum(c).over(earlier), zero).alias(f"{c}0") for c in "ab"])
    return summed.join(carried, ["conv", "slice"]).select(
        "conv", "turn", "role", "text", "slice", "at",
        F.struct((F.col("a") + F.col("a0")).alias("a"), (F.col("b") + F.col("b0")).alias("b")).alias("prefix"))


def maximal_conversations(turns: DataFrame, **columns) -> DataFrame:
    """The turns of conversations that no other one begins with, as ``prefix_hashes`` gives them.

    Of equal conversations the smallest id stays. Rows are compared by hash and length.
    """
    hashed = prefix_hashes(turns, **columns).checkpoint()
    ends = hashed.groupBy("conv").agg(F.max_by("prefix", "at").alias("prefix"), F.max("at").alias("length"))
    distinct = ends.groupBy("prefix", "length").agg(F.min("conv").alias("conv"))
    last = ends.select("conv", F.col("length").alias("end"))
    inner = (hashed.select("conv", "prefix", "at").join(last, "conv").filter(F.col("at") < F.col("end"))
             .select("prefix", F.col("at").alias("length")).distinct())
    kept = distinct.join(inner, ["prefix", "length"], "left_anti").select("conv")
    return hashed.join(kept, "conv", "left_semi")


def rendered_conversations(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>",
                           **columns) -> DataFrame:
    """Maximal conversations as text: conv_id, part, n_turns, text.

    A turn is ``start``, the role, a line feed, the text, ``end`` and a line feed. Null roles
    read "user" and null texts are empty. A blank breaks up marks that stand in a text or role,
    so that no turn can forge another. A conversation has one part per thousand turns, in order:
    joined, they are its text, and no row grows without bound. Rows without a conversation
    id are left out.
    """
    def clean(column: str, default: str) -> Column:
        value = F.coalesce(column, F.lit(default))
        for mark in (start, end):  # cutting a mark out could join the ends of another
            value = F.replace(value, F.lit(mark), F.lit(mark[0] + " " + mark[1:]))
        return value

    turn = F.concat(F.lit(start), clean("role", "user"), F.lit("\n"), clean("text", ""), F.lit(end + "\n"))
    parts = (maximal_conversations(turns, **columns).groupBy("conv", "slice")
             .agg(F.array_sort(F.collect_list(F.struct("at", turn.alias("turn")))).alias("turns")))
    number = F.row_number().over(Window.partitionBy("conv").orderBy("slice")) - 1
    return parts.select(F.col("conv").alias(columns.get("id_col", "conv_id")), number.alias("part"),
                        F.size("turns").alias("n_turns"), F.concat_ws("", F.col("turns.turn")).alias("text"))


# Compares every two conversations turn by turn: those that no other one begins with.
MAXIMAL_CONVERSATIONS_SQL = """
WITH c AS (SELECT conv_id, list({'r': role, 't': text} ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS turns
           FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id)
SELECT conv_id, len(turns) AS n_turns FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o WHERE o.conv_id <> c.conv_id AND o.turns[1:len(c.turns)] = c.turns
    AND (len(o.turns) > len(c.turns) OR o.conv_id < c.conv_id))
"""
