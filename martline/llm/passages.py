"""Removes passages that occur more than once anywhere in a corpus, byte by byte.

Every window of ``length`` bytes that also starts elsewhere is covered. Sorting all
suffixes of a corpus costs many times its size, so windows are compared through anchors:
a window's anchor is the 32-byte string in it with the smallest hash, so equal windows have
equal anchors at the same place. Neighbouring windows with one anchor form a run. An anchor
found once clears its whole run at once; runs that are equal as a whole are covered at
once; only runs that share an anchor but differ, at the edges of repeated passages, are
compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.llm.rows import free_name
from martline.session import staged

LENGTH = 200
ANCHOR = 32
SLICE_BYTES = 1 << 18  # positions within a slice take the low bits of an anchor's rank
PLACE = np.uint64((1 << 22) - 1)
GROUP_RUNS = 50_000  # runs of one anchor that meet in a task; larger groups are split
RUNS = "key long, start long, windows int, anchor long, content long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def string_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the ``ANCHOR`` and the ``length`` bytes from each place.

    Each is put together from two of half its length, or two that overlap.
    """
    padded = np.append(data, np.zeros(8, np.uint8)).tobytes()
    hashes, width = _mix(np.ndarray((len(data),), np.uint64, padded, 0, (1,))), 8
    factor, anchors = np.uint64(0xD6E8FEB86659FD93), None
    while width < length:
        if width == ANCHOR:
            anchors = hashes
        step = min(width, length - width)
        hashes = _mix(hashes[:max(0, len(hashes) - step)] + hashes[step:] * factor)
        width += step
    count = max(0, len(data) - length + 1)
    return anchors, hashes[:count]


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text number, offset, bytes) in slices. Long texts are cut so that each window is in one piece."""
    out, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, SLICE_BYTES):
            part = text[at:at + SLICE_BYTES + length - 1]
            if size + len(part) > 2 * SLICE_BYTES:
                yield out
                out, size = [], 0
            out.append((i, at, part))
            size += len(part)
    if out:
        yield out


def find_runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first window, number of windows, anchor and content hash of each run."""
    for pieces in _pieces(texts, length):
        data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        anchors, windows = string_hashes(data, length)
        rank = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
        span, width = length - ANCHOR + 1, 1
        while 2 * width <= span:  # running minimum over the anchors of a window
            rank, width = np.minimum(rank[:-width], rank[width:]), 2 * width
        rest = span - width
        rank = np.minimum(rank[:len(windows)], rank[rest:rest + len(windows)])
        sizes = np.array([len(p[2]) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), sizes)[:len(windows)]
        first = np.cumsum(sizes) - sizes
        inside = np.arange(len(windows)) + length <= (first + sizes)[piece]
        starts = np.flatnonzero(np.concatenate(([True], (rank[1:] != rank[:-1]) | (piece[1:] != piece[:-1])
                                                | (inside[1:] != inside[:-1]))))
        ends = np.append(starts[1:], len(windows))
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        content = _mix(windows[starts] ^ _mix(windows[ends - 1] + (ends - starts).astype(np.uint64)))
        of = piece[starts]
        offset = np.array([p[1] for p in pieces])[of] + starts - first[of]
        yield (np.array([p[0] for p in pieces])[of], offset, ends - starts,
               anchors[(rank[starts] & PLACE).astype(np.int64)].view(np.int64), content.view(np.int64))


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def repeated_spans(docs: DataFrame, key: Column, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, spans): byte ranges [start, end) of texts covered by repeated windows.

    ``key`` names a row and its text. Ranges may overlap; texts without any have no row.
    """
    texts = docs.select(key.alias("key"), F.col(text_col).cast("binary").alias("data")).filter(
        F.octet_length("data") >= length)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for of, start, windows, anchor, content in find_runs(batch["data"].tolist(), length):
                yield pd.DataFrame({"key": keys[of], "start": start, "windows": windows,
                                    "anchor": anchor, "content": content})

    runs = staged(texts.mapInPandas(scan, RUNS), "text-runs")  # read twice; texts are hashed once
    contents = staged(runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n_equal")), "run-contents")
    shared = contents.join(contents.groupBy("anchor").agg(F.sum("n_equal").alias("n"), F.count(F.lit(1)).alias("kinds"))
                           .filter("n > 1"), "anchor")
    found = staged(runs.join(shared, ["anchor", "content"]), "repeated-runs")
    equal = found.filter("n_equal > 1").select("key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # one example of each differing run, cut from its text; a text's runs are bounded by its length
    examples = (found.filter("kinds > 1").groupBy("anchor", "content", "n_equal", "n").agg(
                    F.min(F.struct("key", "start", "windows")).alias("at"))
                .groupBy("at.key").agg(F.collect_list(F.struct("anchor", "content", "n_equal", "n", "at.start", "at.windows")).alias("runs")))
    cut = (texts.join(examples, "key").select("data", F.explode("runs").alias("run"))
           .select("run.anchor", "run.content", "run.n_equal", F.ceil(F.col("run.n") / GROUP_RUNS).alias("parts"),
                   F.expr(f"substring(data, cast(run.start + 1 as int), run.windows + {length - 1})").alias("data")))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Windows of runs that occur once which another run has too. Split groups also give
        each window of a part once, to be compared with the other parts."""
        hashes, sizes, rows = [], [], []
        for batch in batches:
            for data in batch["data"]:
                hashes.append(string_hashes(np.frombuffer(data, np.uint8), length)[1])
            rows.append(batch.drop(columns="data"))
        if not rows or not hashes:
            return
        table, sizes, windows = pd.concat(rows), np.array([len(h) for h in hashes]), np.concatenate(hashes)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        twice = np.zeros(len(windows), bool)
        twice[order] = np.append(same, False) | np.append(False, same)
        of = np.repeat(np.arange(len(sizes)), sizes)
        once = table["n_equal"].to_numpy()[of] == 1
        unsolved, twice = once & ~twice, once & twice
        at = np.arange(len(windows)) - (np.cumsum(sizes) - sizes)[of]
        edge = at == 0
        # ranges of one run: a flagged window at a run's start opens a new range
        opens = np.flatnonzero(twice & (edge | ~np.append(False, twice[:-1])))
        closes = np.flatnonzero(twice & (np.append(edge[1:], True) | ~np.append(twice[1:], False)))
        anchor, content = table["anchor"].to_numpy(), table["content"].to_numpy()
        yield pd.DataFrame({"anchor": anchor[of[opens]], "content": content[of[opens]],
                            "first": at[opens], "last": at[closes], "window": None, "unsolved": False})
        part = order[np.append(True, ~same)]
        part = part[table["parts"].to_numpy()[of[part]] > 1]
        yield pd.DataFrame({"anchor": anchor[of[part]], "content": content[of[part]], "first": at[part], "last": at[part],
                            "window": windows[part].view(np.int64), "unsolved": unsolved[part]})

    compared = staged(cut.repartition("anchor", F.pmod("content", "parts"))
                      .mapInPandas(match, "anchor long, content long, first int, last int, window long, unsolved boolean"), "compared-runs")
    # once for each part of a group at most, so no key is hot
    left = compared.filter("window IS NOT NULL")
    again = left.groupBy("window").count().filter("count > 1").select("window")
    pairs = compared.filter("window IS NULL").unionByName(left.filter("unsolved").join(again, "window", "left_semi"))
    differing = found.filter("n_equal = 1").select("key", "start", "anchor", "content").join(pairs, ["anchor", "content"]).select(
        "key", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return equal.unionByName(differing).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_spans(text: str | None, spans: list | None) -> tuple[bytes, int, int]:
    """The bytes outside of all spans, how many were removed and in how many runs."""
    data = (text or "").encode()
    kept, removed, runs, end = [], 0, 0, 0
    for start, stop in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
            removed += stop - start
        else:
            removed += max(0, stop - end)
        end = max(end, stop)
    return b"".join([*kept, data[end:]]), removed, runs


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              length: int = LENGTH, as_name: str = "passages") -> DataFrame:
    """Cut out all bytes in strings of ``length`` bytes that occur again anywhere.

    The text column keeps the rest; where a cut splits a character, the character goes too.
    ``as_name`` is a struct of n_bytes, n_removed, n_spans and the kept bytes' kept_sha256.
    All other columns stay. Repeated rows are documents of their own and so cover each
    other; null texts stay null and count as empty.
    """
    key, whole = F.xxhash64(F.col(id_col), F.col(text_col)), F.coalesce(F.col(text_col), F.lit(""))
    row, found, done = (free_name(docs, name) for name in ("_key", "_spans", "_cut"))
    spans = repeated_spans(docs, key, text_col, length).withColumnsRenamed({"key": row, "spans": found})

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            if found is None:
                rows.append((None,) * 5)
                continue
            kept, removed, runs = remove_spans(text, found)
            rows.append((kept.decode(errors="ignore"), len(kept) + removed, removed, runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # a text without spans stays as it is, so only the others are sent to Python
    has_spans = F.col(found).isNotNull()
    as_is = {"text": F.col(text_col), "n_bytes": F.octet_length(whole).cast("long"), "n_removed": F.lit(0).cast("long"),
             "n_spans": F.lit(0).cast("long"), "kept_sha256": F.sha2(whole.cast("binary"), 256)}
    parts = {name: F.when(has_spans, F.col(done).getField(name)).otherwise(value).alias(name) for name, value in as_is.items()}
    columns = [c for c in docs.columns if c != as_name]
    return (docs.withColumn(row, key).join(spans, row, "left")
            .withColumn(done, cut(F.when(has_spans, F.col(text_col)), F.col(found)))
            .select(*[parts["text"].alias(c) if c == text_col else F.col(c) for c in columns],
                    F.struct(*[parts[c] for c in as_is if c != "text"]).alias(as_name)))
