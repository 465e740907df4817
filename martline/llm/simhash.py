"""Near-duplicates by SimHash: fingerprints that differ in few bits, found by a trie self-join.

A fingerprint has a bit set where over half of the text's shingle hashes have it. Two
fingerprints within the bit budget agree on at least two of ``blocks`` bit blocks when the
budget leaves two blocks free of differences, so every such pair meets in the group of some
block pair. Within a group the sorted fingerprints are a binary trie: pairs of nodes are
walked down together, carrying the bits that differ so far, and dropped beyond the budget.
Links join into groups with one row per fingerprint; no pair of documents is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.components import connected_components
from martline.llm.rows import free_name
from martline.session import numbered, shared_dir, staged

BITS = 64
SEED = 42
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash over the XXH64 of each word shingle of the text, A-Z lower-cased.

    Fewer words than a shingle form one shingle; no words give fingerprint zero.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - width] + 1)).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())])
    ones = np.zeros(BITS, np.int64)
    bits = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    for i in range(0, len(bits), 1 << 14):  # a slice at a time bounds the memory of long texts
        ones += np.unpackbits(bits[i:i + (1 << 14)], axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def block_masks(blocks: int) -> list[int]:
    """Masks of the bits that each pair of blocks covers."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(single, 2)]


def _links(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray,
           budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of keys within ``budget`` bits, group by group [start, end).

    Node pairs whose keys all carry one label are already linked and dropped whole, so a
    dense cluster costs no more than its surface.
    """
    n = len(keys)
    change = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    same_until = np.append(change, n)[np.searchsorted(change, np.arange(n), side="right")]
    halves: dict[int, np.ndarray] = {}

    def split(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """Where the sorted keys of each node turn from 0 to 1 at ``bit``."""
        if bit not in halves:  # set bits counted from the left
            halves[bit] = np.concatenate(
                ([0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)))).astype(np.int64)
        return hi - (halves[bit][hi] - halves[bit][lo])

    todo = [(BITS - 1, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    while todo:
        bit, a, a_end, b, b_end, differ = todo.pop()
        live = (a < a_end) & (b < b_end) & (differ <= budget)
        a, a_end, b, b_end, differ = (x[live] for x in (a, a_end, b, b_end, differ))
        apart = (same_until[a] < a_end) | (same_until[b] < b_end) | (labels[a] != labels[b])
        a, a_end, b, b_end, differ = (x[apart] for x in (a, a_end, b, b_end, differ))
        leaf = (a_end - a == 1) & (b_end - b == 1)
        if leaf.any():
            x, y = a[leaf], b[leaf]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
            yield x[near], y[near]
            a, a_end, b, b_end, differ = (v[~leaf] for v in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        if len(a) > PAIRS_AT_ONCE:  # depth first in slices: the frontier stays bounded
            for i in range(0, len(a), PAIRS_AT_ONCE):
                s = slice(i, i + PAIRS_AT_ONCE)
                todo.append((bit, a[s], a_end[s], b[s], b_end[s], differ[s]))
            continue
        a_mid, b_mid = split(a, a_end, bit), split(b, b_end, bit)
        two = a != b  # a node with itself has its mixed pair once
        cat = np.concatenate
        todo.append((bit - 1, cat((a, a_mid, a, a_mid[two])), cat((a_mid, a_end, a_mid, a_end[two])),
                     cat((b, b_mid, b_mid, b[two])), cat((b_mid, b_end, b_end, b_mid[two])),
                     cat((differ, differ, differ + 1, differ[two] + 1))))


def _join_labels(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Give linked keys the smallest label they reach, by hooking and pointer jumping."""
    while True:
        a, b = labels[x], labels[y]
        apart = a != b
        if not apart.any():
            return labels
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_self_join(keys: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """For keys sorted by (group, key): the index of the first key each one is linked with.

    The budget rises bit by bit: close pairs are joined first and then walked as one.
    """
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    ends = np.append(starts[1:], len(keys))
    more = ends - starts > 1
    starts, ends = starts[more], ends[more]
    labels = np.arange(len(keys))
    for budget in range(1, max_bits + 1):
        for x, y in _links(keys, starts, ends, labels.copy(), budget):
            labels = _join_labels(labels, x, y)
    return labels


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Groups of distinct ``fingerprint`` values (long) linked at ``max_bits`` or fewer bits.

    Returns (fingerprint, group_fingerprint) for fingerprints linked with another; a
    fingerprint alone has no row.
    """
    masks = block_masks(max_bits + 2)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in batches if len(p)]
        if not parts:
            return
        table = pd.concat(parts, ignore_index=True)
        which = table["mask"].to_numpy()
        keys = table["fingerprint"].to_numpy().view(np.uint64)
        shared = keys & np.array(masks, np.uint64)[which]
        order = np.lexsort((keys, shared, which))
        keys, shared, which = keys[order], shared[order], which[order]
        groups = np.cumsum(np.append(True, (shared[1:] != shared[:-1]) | (which[1:] != which[:-1])))
        first = trie_self_join(keys, groups, max_bits)
        linked = first != np.arange(len(keys))
        yield pd.DataFrame({"a": keys[linked].view(np.int64), "b": keys[first[linked]].view(np.int64)})

    by_mask = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("shared")) for i, m in enumerate(masks)])
    links = (fingerprints.select("fingerprint", F.explode(by_mask).alias("m"))
             .select("fingerprint", "m.mask", "m.shared")
             .repartition("mask", "shared").select("fingerprint", "mask")
             .mapInPandas(join, "a long, b long").distinct())
    return connected_components(links, "a", "b").select(
        F.col("node").alias("fingerprint"), F.col("component").alias("group_fingerprint"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (long) and component_id.

    component_id is the smallest id among documents reachable over links. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows give repeated rows.
    A null id names no component; a group of such documents alone has component_id null.
    Other columns are left out, so their names cannot clash.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fingerprint"))
    marked = marked.checkpoint()  # narrow rows; texts are read and hashed once
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    grouped = (first.join(near_fingerprints(first.select("fingerprint"), max_bits), "fingerprint", "left")
               .select("fingerprint", "first_id",
                       F.coalesce("group_fingerprint", "fingerprint").alias("group_fingerprint"))
               .checkpoint())
    smallest = grouped.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    of = grouped.join(smallest, "group_fingerprint").select("fingerprint", "component_id")
    return marked.join(of, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of each group of near-copies, all columns kept.

    It is the one with the smallest id; of rows that share the id any one, and one without
    an id only if no row of the group has any.
    """
    row, named = free_name(docs, "_row"), free_name(docs, "_order")
    rows = numbered(docs, "numbered-texts", row)
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = simhash_groups(rows.withColumn(named, order), named, **options)
    number = F.col(named).getField("row")
    drop = staged(groups.filter(number != F.col("component_id.row")).select(number.alias(row)), "near-copies")
    return rows.join(drop, row, "left_anti").select(*docs.columns)
