"""Finds short test items inside long documents by size-partitioned MinHash containment.

Similarity of whole texts cannot find an item of thirty words in a document of thousands,
so the search is for containment: the share of the item's shingles that the document has.
Items are partitioned by size. An item's signature is its rarest shingles among all
items, the smallest hashes first, one more than an item of that size class may miss. A document that holds enough
of an item therefore holds a part of its signature, and no such document is overlooked, while
a phrase that many items share brings no candidates.
Candidates are confirmed by comparing the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.rows import free_name
from martline.session import numbered, staged


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")


def word_shingles(texts: DataFrame, id_col: str, text_col: str, widths: list[int]) -> DataFrame:
    """(id, hash, shingle) for each run of as many words as one of ``widths``, repeats included."""
    words = texts.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    at = (words.filter(F.size("words") >= min(widths))
          .select("id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - min(widths))).alias("at")))
    runs = []
    for width in widths:
        parts = [F.get("words", F.col("at") + i) for i in range(width)]
        run = F.struct(F.xxhash64(*parts).alias("hash"), F.concat_ws(" ", *parts).alias("shingle"))
        runs.append(F.when(F.col("at") + width <= F.size("words"), run))
    if len(runs) == 1:
        return at.select("id", runs[0].alias("run")).select("id", "run.*")
    return at.select("id", F.explode(F.array_compact(F.array(*runs))).alias("run")).select("id", "run.*")


def item_shingles(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, hash, shingle), each once. An item of fewer than ``width`` words is one shingle."""
    words = items.dropna(subset=[id_col]).select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    short = words.filter(F.size("words").between(1, width - 1)).select(
        "id", *[F.get("words", F.lit(i)).alias(f"w{i}") for i in range(width - 1)])
    parts = [f"w{i}" for i in range(width - 1)]  # a null changes neither hash nor text
    return (word_shingles(items.dropna(subset=[id_col]), id_col, text_col, [width])
            .unionByName(short.select("id", F.xxhash64(*parts).alias("hash"), F.concat_ws(" ", *parts).alias("shingle"))).distinct())


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", width: int = 5,
                    min_containment: float = 0.8) -> DataFrame:
    """Documents that hold at least ``min_containment`` of an item's distinct shingles.

    Returns one row per pair: id, item, n_shingles of the item, n_found, containment.
    Letters compare without case. Items of fewer than ``width`` words must be held whole;
    items without words are never found; null texts hold nothing; null ids are left out.
    Repeated documents give one row. Texts of any length are searched whole, and an empty
    table of documents or items gives an empty result.
    """
    of_items = item_shingles(items, item_col, item_text_col, width)
    shared = of_items.groupBy("hash", "shingle").agg(F.count(F.lit(1)).alias("in_items"))
    by_item = Window.partitionBy("id")
    ranked = of_items.join(shared, ["hash", "shingle"]).withColumns({
        "n": F.count(F.lit(1)).over(by_item),
        "rank": F.row_number().over(by_item.orderBy("in_items", "hash", "shingle"))})
    # the largest item of a class of sizes 2^k to 2^(k+1)-1 decides how many may be missing
    largest = F.pow(F.lit(2.0), F.floor(F.log2("n")) + 1) - 1
    may_miss = F.floor(largest * F.lit(1 - min_containment) + 1e-9)
    # small: stored once, so that both searches read it
    ranked = ranked.withColumn("signature", F.col("rank") <= may_miss + 1)
    ranked = staged(ranked.select(F.col("id").alias("item"), "hash", "shingle", "n", "signature"), "item-shingles")
    lengths = ranked.select(F.size(F.split("shingle", " ")).alias("words")).distinct().collect()  # no more than ``width``
    widths = sorted(r["words"] for r in lengths) or [width]

    known = docs.dropna(subset=[id_col])
    signature = ranked.filter("signature").select("item", "hash")
    # stored with a known size: if small, it is sent to the texts instead of dealing them out
    candidates = staged(word_shingles(known, id_col, text_col, widths).select("id", "hash")
                        .join(signature, "hash").select("id", "item").distinct(), "item-candidates")
    # from here on only the items that a document may hold are compared with it
    wanted = candidates.join(ranked.select("item", "hash", "shingle", "n"), "item")
    held = (word_shingles(known.join(candidates.select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi"),
                          id_col, text_col, widths)
            .join(wanted, ["id", "hash", "shingle"]).select("id", "item", "n", "shingle").distinct()
            .groupBy("id", "item", "n").agg(F.count(F.lit(1)).alias("n_found")))
    return (held.filter(F.col("n_found") >= F.lit(min_containment) * F.col("n") - 1e-9)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("n").alias("n_shingles"),
                    "n_found", (F.col("n_found") / F.col("n")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no item, all columns kept.

    Each row is judged by its own text, whether or not it has an id of its own.
    """
    row = free_name(docs, "_row")
    rows = numbered(docs, "numbered-documents", row)
    found = staged(contained_items(rows, items, row, **options).select(row).distinct(), "item-holders")
    return rows.join(found, row, "left_anti").select(*docs.columns)


# All pairs, by definition: which documents hold 0.8 of an item's distinct runs of five words,
# or the whole of an item of fewer words.
CONTAINED_ITEMS_SQL = r"""
WITH w AS (
  SELECT 'd' AS kind, doc_id AS id, list_filter(string_split_regex(lower(text), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS ws
  FROM documents WHERE doc_id IS NOT NULL
  UNION ALL
  SELECT 'i', item_id, list_filter(string_split_regex(lower(text), '[\x20\x09-\x0D]+'), lambda x: x <> '')
  FROM benchmark WHERE item_id IS NOT NULL),
widths AS (SELECT DISTINCT least(len(ws), 5) AS width FROM w WHERE kind = 'i' AND len(ws) > 0),
s AS (
  SELECT DISTINCT kind, id, unnest(list_transform(range(1, len(ws) - width + 2), lambda i: array_to_string(ws[i:i + width - 1], ' '))) AS shingle
  FROM w, widths WHERE len(ws) >= width AND (kind = 'd' OR width = least(len(ws), 5))),
n AS (SELECT id, count(*) AS n_shingles FROM s WHERE kind = 'i' GROUP BY id)
SELECT d.id AS doc_id, i.id AS item_id, n_shingles, count(*) AS n_found, count(*) / n_shingles AS containment
FROM s d JOIN s i USING (shingle) JOIN n ON n.id = i.id
WHERE d.kind = 'd' AND i.kind = 'i'
GROUP BY d.id, i.id, n_shingles HAVING count(*) >= 0.8 * n_shingles - 1e-9
"""
