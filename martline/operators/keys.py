"""Keys: dense surrogate numbering, first row per key, key maps and lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.session import staged

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_dense_index(df: DataFrame, order_by: Sequence[ColumnLike], name: str,
                     start: int = 1, partitions: int | None = None,
                     transform: Callable[[DataFrame], DataFrame] | None = None,
                     costly_input: bool = False) -> DataFrame:
    """Add ``name`` numbering rows start, start+1, ... in ascending ``order_by``.

    A global ``row_number()`` window would pull every row into one task. Here
    the rows are range-partitioned and sorted in parallel and each row is
    tagged with its partition and its position inside it. That tagged frame is
    stored in the shared folder, so the partition counts and the rows read the same frozen
    layout even if an executor is lost, and later readers load only the columns they use. The running
    totals of the counts (one row per partition, a bounded broadcast) are the
    offsets added to each position. Rows that tie on ``order_by`` get
    consecutive numbers in an unspecified order, so ``order_by`` should be a
    total order or ties should be interchangeable.

    ``transform``, a row-wise projection, runs after the sort and before the
    frame is stored: the range sampling then reads only the order columns, and the
    projection's work is done once, spread over all range partitions.

    The range sampling evaluates the input once more before the shuffle; for
    an input that is costly to compute (joins, aggregates) ``costly_input``
    stores it first, so both passes read the stored rows.
    """
    order = _cols(order_by)
    if costly_input:
        df = staged(df, "index-input")
    # without a given count, adaptive execution merges small ranges, so a small table makes few files
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranges.sortWithinPartitions(*order)
    if transform is not None:
        ordered = transform(ordered)
    tagged = staged(ordered.withColumn("_ix_part", F.spark_partition_id())
                    .withColumn("_ix_pos", F.monotonically_increasing_id()
                                - F.shiftleft(F.spark_partition_id().cast("long"), 33)), "index")
    sizes = tagged.groupBy("_ix_part").agg(F.count(F.lit(1)).alias("_ix_n"))
    offsets = sizes.select(
        "_ix_part",
        F.coalesce(F.sum("_ix_n").over(
            Window.orderBy("_ix_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_ix_off"))
    return (tagged.join(F.broadcast(offsets), "_ix_part")
            .withColumn(name, (F.col("_ix_off") + F.col("_ix_pos") + F.lit(start)).cast("long"))
            .drop("_ix_part", "_ix_pos", "_ix_off"))


def first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """One row per key with ``values`` taken from the key's first row in ``order_by``.

    A grouped ``min`` over a struct aggregates partially before the shuffle, so
    a key holding a large share of the rows does not land whole in one task.
    Ties on ``order_by`` are broken by the values themselves.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in values])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values]))


def key_map(df: DataFrame, lookup_cols: Sequence[str], key_col: str,
            keep: str = "max") -> DataFrame:
    """Reduce a table to one surrogate key per lookup tuple.

    When a lookup tuple occurs under several keys the highest (``keep='max'``)
    or lowest key wins, so a lookup never fans a row out.
    """
    agg = F.max(key_col) if keep == "max" else F.min(key_col)
    return df.groupBy(*lookup_cols).agg(agg.alias(key_col))


def lookup(df: DataFrame, keys: DataFrame, on: Sequence[str], key_col: str,
           as_name: str | None = None) -> DataFrame:
    """Left join a key map on exact equality of ``on``; a miss leaves the key null.

    A null in any lookup column is a miss. The join strategy is left to
    adaptive execution, which broadcasts the key map only when its measured
    size is under the broadcast threshold and otherwise shuffles, splitting
    skewed keys.
    """
    renamed = {c: f"_lk_{c}" for c in on}
    right = keys.select(*[F.col(c).alias(renamed[c]) for c in on],
                        F.col(key_col).alias(as_name or key_col))
    cond = [df[c] == right[renamed[c]] for c in on]
    return df.join(right, cond, "left").drop(*renamed.values())


def dense_index_each(frames: dict[str, tuple[DataFrame, Sequence[str]]], name: str
                     ) -> dict[str, DataFrame]:
    """Number several small tables at once, each from 1 in the order of its own columns.

    ``frames`` maps a table name to (table, order columns). The order columns
    must identify a row within their table. Their values are cast to text
    (dates as yyyy-MM-dd, which sorts as the dates do) and unioned with the
    table name first, so one numbering pass serves all tables; each row's
    number minus its table's first number is its key.
    """
    width = max(len(cols) for _, cols in frames.values())
    parts = []
    for table, (df, cols) in frames.items():
        texts = [F.col(c).cast("string") for c in cols]
        texts += [F.lit(None).cast("string")] * (width - len(cols))
        parts.append(df.select(F.lit(table).alias("_tbl"),
                               *[t.alias(f"_k{i}") for i, t in enumerate(texts)]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    numbered = with_dense_index(union, ["_tbl"] + [f"_k{i}" for i in range(width)], "_n",
                                costly_input=True)
    # one row per table: bounded
    firsts = numbered.groupBy("_tbl").agg(F.min("_n").alias("_first"))
    numbered = numbered.join(F.broadcast(firsts), "_tbl").withColumn(
        name, F.col("_n") - F.col("_first") + 1)
    out = {}
    for table, (df, cols) in frames.items():
        keys = numbered.filter(F.col("_tbl") == table).select(
            name, *[F.col(f"_k{i}").alias(f"_j{i}") for i in range(len(cols))])
        cond = [F.col(c).cast("string").eqNullSafe(F.col(f"_j{i}")) for i, c in enumerate(cols)]
        out[table] = df.join(keys, cond).drop(*[f"_j{i}" for i in range(len(cols))])
    return out
