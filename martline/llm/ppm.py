"""Scores texts by prediction by partial matching over bytes, beside a word-count baseline.

The model is a trie of byte contexts with the counts of what follows them. A byte is coded
in the longest context seen in training; if it never followed there, an escape is paid
(as likely as the counts of rare followers suggest) and the next shorter context is
tried, without the symbols the longer one would have coded. Training counts come from all
training texts. The model sent to the tasks has a bounded size: it holds the frequent words and byte
strings, and those too rare for it are looked up by a join in tables that hold all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martline.llm.words import word_keys
from martline.session import shared_dir, staged

MAX_ORDER = 5  # bytes of context
MAX_NODES = 1 << 20  # strings of one length in the model sent to the tasks
MAX_WORDS = 1 << 20  # word counts in the model
EDGE = 255  # never in UTF-8: stands before a text and codes its end
SLICE_BYTES = 1 << 18
END_OF_TEXT = 1  # key of the end token
SMOOTHING = 0.1


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of texts of about a quarter of a megabyte; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield texts[start:]


def grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and text end: it and the ``order`` bytes before it, the latest lowest.

    Also returns where each text starts among them.
    """
    pad = bytes([EDGE]) * order
    data = np.frombuffer(b"".join(pad + t + b"\xff" for t in texts), np.uint8)
    codes = np.zeros(len(data), np.uint64)
    for back in range(order + 1):
        codes[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    own = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * order, sizes)
    return codes[own], starts


def counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(codes)
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[starts], np.diff(starts, append=len(codes))


class Index:
    """Positions of distinct keys, looked up in bulk by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(63 - int(len(keys)).bit_length())
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.keys = keys
        left, step = np.arange(len(keys), dtype=np.int32), 0
        while len(left):
            at = self._slot(keys[left], step)
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]  # of several keys for a slot one wins
            left, step = left[self.slots[at] != left], step + 1
        self.steps = step

    def _slot(self, keys: np.ndarray, step: int) -> np.ndarray:
        home = (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        return ((home + np.uint64(step)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        left = np.arange(len(keys))
        for step in range(self.steps):
            at = self.slots[self._slot(keys[left], step)]
            hit = (at >= 0) & (self.keys[at] == keys[left])
            found[left[hit]] = at[hit]
            left = left[(at >= 0) & ~hit]
            if not len(left):
                break
        return found


def _tagged(codes: np.ndarray, length: int) -> np.ndarray:
    """Strings of ``length`` bytes as keys that differ from those of other lengths."""
    return (codes & np.uint64((1 << 8 * length) - 1)) | np.uint64((length + 1) << 56)


@dataclass
class Level:
    """Strings of one length, sorted, with their counts, those of all strings that share
    all but the last byte, and the discount: the share of a count that goes to escapes."""
    codes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    discount: float


class ByteModel:
    """The context trie: what each node costs as a symbol, and as a context to escape from.

    A symbol costs its discounted share of its context; an escape gets what is left. The
    next shorter context then codes without the symbols of the longer one, so the cost of
    the escape includes the share those symbols have there.
    """

    def __init__(self, levels: list[Level]):
        """``levels``: strings of 1, 2, ... bytes."""
        self.order = len(levels) - 1
        contexts, steps, symbols, logs = [], [], [], []
        for k, level in enumerate(levels):
            codes, shares = level.codes, (level.counts - level.discount) / level.totals
            if not len(codes):
                continue
            context = codes >> np.uint64(8)
            starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
            if k and len(shorter):
                suffix = codes & np.uint64((1 << 8 * k) - 1)
                at = np.minimum(np.searchsorted(shorter, suffix), len(shorter) - 1)
                excluded = np.where(shorter[at] == suffix, shorter_shares[at], 0.0)
            else:
                excluded = np.full(len(codes), 1 / 256)
            escape, remaining = (np.maximum(1 - np.add.reduceat(x, starts), 1e-9) for x in (shares, excluded))
            contexts.append(_tagged(context[starts], k))
            steps.append(np.log10(escape) - np.log10(remaining))
            symbols.append(_tagged(codes, k + 1))
            logs.append(np.log10(shares))
            shorter, shorter_shares = codes, shares
        join = lambda parts, kind: np.concatenate(parts or [[]]).astype(kind)
        self.contexts, self.steps = Index(join(contexts, np.uint64)), join([*steps, [0.0]], np.float32)
        self.symbols, self.logs = Index(join(symbols, np.uint64)), join(logs, np.float32)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text, its end included."""
        codes, starts = grams(texts, self.order)
        return np.add.reduceat(self.costs(codes), starts)

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after those before it."""
        score, left = np.zeros(len(codes)), np.arange(len(codes))
        for k in range(self.order, -1, -1):
            symbol = self.symbols.find(_tagged(codes[left], k + 1))
            coded = symbol >= 0
            score[left[coded]] += self.logs[symbol[coded]]
            left = left[~coded]
            # a context never seen costs nothing: its index is -1, where the step is zero
            score[left] += self.steps[self.contexts.find(_tagged(codes[left] >> np.uint64(8), k))]
        score[left] -= np.log10(256.0)  # bytes that no training text has
        return score


@dataclass
class LongStrings:
    """Lengths of which there are too many strings for ``ByteModel``, which has the shorter ones.

    ``codes`` and ``logs`` are the most frequent strings of the greatest length and what
    their last byte costs. ``tables`` has for each length, the greatest first, the share
    of every string in its context (key, share) and the cost to escape from every context
    (key, step).
    """
    codes: np.ndarray
    logs: np.ndarray
    tables: list[tuple[int, DataFrame, DataFrame]]

    def costs(self, strings: DataFrame, shorter: ByteModel) -> DataFrame:
        """(string, cost) for distinct strings of the greatest length, seen in training or not."""
        @F.pandas_udf("double")
        def short_cost(keys: pd.Series) -> pd.Series:
            return pd.Series(shorter.costs(keys.to_numpy().view(np.uint64)))

        cost, passed = F.lit(None).cast("double"), F.lit(0.0)
        for length, shares, steps in self.tables:
            share, step = f"share{length}", f"step{length}"
            suffix = F.col("string").bitwiseAND((1 << 8 * length) - 1)
            strings = (strings.withColumns({"suffix": suffix, "context": F.shiftright(suffix, 8)})
                       .join(shares.select(F.col("key").alias("suffix"), F.col("share").alias(share)), "suffix", "left")
                       .join(steps.select(F.col("key").alias("context"), F.col("step").alias(step)), "context", "left")
                       .drop("suffix", "context"))
            cost = F.coalesce(cost, passed + F.log10(share))
            passed = passed + F.coalesce(step, F.lit(0.0))
        return strings.select("string", F.coalesce(cost, passed + short_cost("string")).alias("cost"))


def escape_steps(shares: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """(key, step): what it costs to escape from each context of strings of ``length`` bytes.

    ``shorter`` has the shares of the strings without their first byte. No key is hot: at
    most 256 strings have such a string or a context in common.
    """
    left = lambda share: F.log10(F.greatest(1 - F.sum(share), F.lit(1e-9)))
    return (shares.withColumn("suffix", F.col("key").bitwiseAND((1 << 8 * (length - 1)) - 1))
            .join(shorter.select(F.col("key").alias("suffix"), F.col("share").alias("excluded")), "suffix")
            .groupBy(F.shiftright("key", 8).alias("key")).agg((left("share") - left("excluded")).alias("step")))


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words and the end of each text in turn, and where each text starts."""
    keys, sizes = word_keys(texts)
    return np.insert(keys, np.cumsum(sizes), END_OF_TEXT), np.cumsum(sizes + 1) - sizes - 1


def _lowered(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode().lower() for t in texts]


class Tally:
    """Counts of keys, added up whenever as many have come in as are held."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = self.new = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(counted(keys))
        self.new += len(self.parts[-1][0])
        if self.new > 2 * self.held + 500_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts = [(keys[starts], np.add.reduceat(n, starts))]
        self.held, self.new = len(starts), 0
        return self.parts[0]


def gather_counts(docs: DataFrame, text_col: str = "text", order: int = MAX_ORDER) -> DataFrame:
    """(kind, key, n) over all texts: words (kind 0) and strings of ``order`` + 1 bytes (kind 1)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def emit() -> Iterator[pd.DataFrame]:
            for kind, tally in enumerate(tallies):
                if tally.parts:
                    keys, n = tally.merge()
                    yield pd.DataFrame({"kind": kind, "key": keys.view(np.int64), "n": n})

        tallies = Tally(), Tally()
        for batch in batches:
            for texts in slices(_lowered(batch["text"])):
                tallies[0].add(tokens_of(texts)[0])
                tallies[1].add(grams(texts, order)[0])
                if max(t.held for t in tallies) > MAX_NODES:  # bounds the memory of a task
                    yield from emit()
                    tallies = Tally(), Tally()
        yield from emit()

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``n``, whole groups of equal counts, ``limit`` at most.

    The least count to keep comes from a histogram in steps of a few percent.
    """
    step = F.floor(F.log2("n") * 16)
    kept, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > limit:
            break
        least = row["step"]
    return counts.filter(step >= least) if least is not None else counts.limit(0)


def _arrays(df: DataFrame) -> list[np.ndarray]:
    """The columns of a bounded table, sorted by the first."""
    table = df.toArrow()
    columns = [c.to_numpy() for c in table.columns]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


@dataclass
class TextModel:
    """``words`` has every training word's count; the frequent ones are at hand as well.
    ``long_strings`` is None if ``byte_model`` has the strings of all lengths."""
    byte_model: ByteModel
    long_strings: LongStrings | None
    words: DataFrame
    frequent: list[np.ndarray]
    tokens: int
    distinct: int


def fit_text_model(docs: DataFrame, text_col: str = "text", order: int = MAX_ORDER) -> TextModel:
    """Count all of ``docs`` and gather what is frequent in a bounded model.

    At most ``MAX_WORDS`` words and ``MAX_NODES`` strings of each length come to the driver;
    lengths with more strings stay in tables, whole.
    A string shorter than the longest counts once for each byte that was seen before it, since
    it codes only where longer contexts fail.
    """
    shared_dir(docs.sparkSession)
    counts = gather_counts(docs, text_col, order).checkpoint()
    words = counts.filter("kind = 0").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    levels, long_shares, strings = [], [], counts.filter("kind = 1").select("key", "n")
    for length in range(order + 1, 0, -1):
        size, once, twice = strings.agg(
            F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
        # a context has 256 followers at most
        total = F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))
        discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
        strings = strings.withColumn("total", total)
        shares = strings.select("key", "n", ((F.col("n") - discount) / F.col("total")).alias("share"))
        if size > MAX_NODES and length > 1:  # there are 256 single bytes at most
            strings = shares = staged(shares, "byte-strings")
            long_shares.append((length, shares))
        else:
            if len(long_shares) == order + 1 - length:
                longest_short = shares
            level = _arrays(strings)
            levels.append(Level(level[0].astype(np.uint64), level[1], level[2], discount))
        strings = strings.groupBy(F.col("key").bitwiseAND((1 << 8 * (length - 1)) - 1).alias("key")).agg(
            F.count(F.lit(1)).alias("n"))
    long_strings = None
    if long_shares:
        shorter = [shares for _, shares in long_shares[1:]] + [longest_short]
        tables = [(length, shares, staged(escape_steps(shares, rest, length), "byte-contexts"))
                  for (length, shares), rest in zip(long_shares, shorter)]
        codes, _, share = _arrays(most_frequent(long_shares[0][1], MAX_NODES))
        long_strings = LongStrings(codes.view(np.uint64), np.log10(share), tables)
    return TextModel(ByteModel(levels[::-1]), long_strings, words, _arrays(most_frequent(words, MAX_WORDS)), tokens, distinct)


def score_texts(docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text, A-Z lower-cased. ``base_score``
    sums the smoothed log10 shares of its words and its end. Frequent words are looked up in
    the task; only the rare ones are joined, and no rare word can be a hot key. The same
    holds for byte strings if there are too many for the task. Null texts
    are empty and score their end. Repeated rows and null ids keep their rows.
    """
    shared_dir(docs.sparkSession)
    (keys, n), byte_model, order = model.frequent, model.byte_model, model.byte_model.order
    codes = None
    if model.long_strings:
        codes, costs = model.long_strings.codes, np.append(model.long_strings.logs, 0.0)
        order = model.long_strings.tables[0][0] - 1
    logs = np.append(np.log10(n + SMOOTHING), 0.0)  # the last for tokens not found, at -1

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(keys.view(np.uint64))
        strings = None if codes is None else Index(codes)
        for batch in batches:
            done = 0
            for texts in slices(_lowered(batch["text"])):
                tokens, starts = tokens_of(texts)
                at = index.find(tokens)
                rare = at < 0
                rare_ends = np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))
                if strings is None:
                    score, rare_strings = byte_model.code_lengths(texts), None
                else:
                    found, firsts = grams(texts, order)
                    place = strings.find(found)
                    score = np.add.reduceat(costs[place], firsts)
                    ends = np.cumsum(np.add.reduceat(place < 0, firsts, dtype=np.int64))
                    rare_strings = np.split(found[place < 0].view(np.int64), ends[:-1])
                yield pd.DataFrame({
                    "id": batch["id"].to_numpy()[done:done + len(texts)],
                    "n_tokens": np.diff(starts, append=len(tokens)),
                    "n_frequent": np.add.reduceat(~rare, starts, dtype=np.int64),
                    "logs": np.add.reduceat(logs[at], starts),
                    "score": score,
                    "rare": np.split(tokens[rare].view(np.int64), rare_ends[:-1]),
                    "rare_strings": rare_strings})
                done += len(texts)

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    scored = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .mapInPandas(score, f"id {id_type}, n_tokens long, n_frequent long, logs double, score double, "
                            "rare array<long>, rare_strings array<long>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("key")).join(model.words, "key", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")))
    if model.long_strings:
        strings = scored.select("row", F.explode("rare_strings").alias("string"))
        costs_of = model.long_strings.costs(strings.select("string").distinct(), byte_model)
        string_logs = strings.join(costs_of, "string").groupBy("row").agg(F.sum("cost").alias("string_logs"))
        scored = scored.join(string_logs, "row", "left").withColumn(
            "score", F.col("score") + F.coalesce("string_logs", F.lit(0.0)))
    share: Column = F.log10(F.lit(model.tokens + SMOOTHING * (model.distinct + 1)))
    return scored.drop("rare", "rare_strings").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score")
