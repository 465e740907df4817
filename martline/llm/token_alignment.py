"""Aligns the tokens of two tokenizers: a byte-level BPE and a sentencepiece model.

Both report where in the text a token stands, by characters. Places where tokens of both end
are coarse cuts; between them, tokens that split a character (bytes of a byte-level token, or
pieces like <0xE2>) have no place of their own, so the tokens' decoded bytes refine the cuts.
Neither tokenizer joins a word with what stands before its blank or line feed, so texts are cut
there and each word is aligned once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martline.llm.rows import packed_rows, unpacked
from martline.session import staged

# a blank between words is left out; a line feed between words stays with the second
WORD_START = re.compile(r" (?=[\w!-~])(?<=[\w!-~] )|(?=\n[\w!-~])(?:(?<=[\w!-~])|\A)")
LINE_START = re.compile(r"\n[\w!-~]")
REMEMBERED = 500_000  # words
TEXTS_AT_ONCE = 256
COMMON_SHARE = 200_000  # a common pair has more than one in so many links: there are no more than this of them


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def shared_ends(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """How many tokens of each side end at or before each place where both sides end."""
    b_at = {end: i for i, end in enumerate(b_ends, 1)}
    return [(i, b_at[end]) for i, end in enumerate(a_ends, 1) if end in b_at]


def refined_ends(a_spans: list, b_spans: list, a_bytes: list[bytes], b_bytes: list[bytes]) -> list[tuple[int, int]]:
    """As ``shared_ends``, for a text with characters of several bytes, some of them split."""
    # a token is whole if the next one starts where it ends and it is not only a part of a character
    a_whole = {end: i for i, ((start, end), (after, _)) in enumerate(zip(a_spans, [*a_spans[1:], (a_spans[-1][1], 0)]), 1)
               if start < end == after}
    b_whole = {end + 1: i for i, (start, end) in enumerate(b_spans, 1) if start < end}
    out, i, j = [], 0, 0
    for next_i, next_j in sorted((a_whole[end], b_whole[end]) for end in a_whole.keys() & b_whole.keys()):
        inner = shared_ends(*[list(accumulate(map(len, part))) for part in (a_bytes[i:next_i], b_bytes[j:next_j])])
        out += [(i + x, j + y) for x, y in inner]
        i, j = next_i, next_j
    return out


class Aligner:
    """Aligns texts word by word and remembers the first ``REMEMBERED`` words it meets."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a, self.b = Tokenizer.from_file(byte_bpe), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.by_words = not any(re.search("[^▁]▁|\n", name) for name in names)
        self.blank = {"ids": [self.b.piece_to_id("▁")], "offsets": [(0, 0)]}
        self.known: dict[str, int] = {}  # number of a word, by which the lists below hold it
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of each side and links
        self.pairs = np.zeros(0, np.int64)  # linked ids of one word after the other

    def _align(self, word: str, a_ids: list, a_spans: list, b_ids: list, b_spans: list) -> tuple[list[str] | None, list[int]]:
        """The groups, None where the tokens do not spell the word, and the linked id pairs."""
        a_bytes, b_bytes = list(map(self.a_bytes.__getitem__, a_ids)), list(map(self.b_bytes.__getitem__, b_ids))
        spelled = b"".join(a_bytes)
        if spelled != b"".join(b_bytes) or spelled != (" " + word).encode():
            return None, []
        if len(spelled) == len(word) + 1:  # one byte a character; places count from the added blank
            ends = shared_ends([end for _, end in a_spans], [end + 1 for _, end in b_spans])
        else:
            ends = refined_ends(a_spans, b_spans, a_bytes, b_bytes)
        groups, linked, i, j = [], [], 0, 0
        for k, m in ends:
            a, b = a_ids[k - 1], b_ids[m - 1]
            groups.append(f"{a}|{b}" if k - i == m - j == 1 else
                          f"{','.join(map(str, a_ids[i:k]))}|{','.join(map(str, b_ids[j:m]))}")
            linked.append(a << 32 | b)
            i, j = k, m
        return groups, linked

    def _learn(self, words: list[str]) -> None:
        """Align words not known yet, in place of any that were forgotten."""
        n = len(self.known)
        self.groups, self.sizes = self.groups[:n], self.sizes[:n]
        pairs, sizes = [], []
        for word, a, b in zip(words, self.a.encode_batch([" " + word for word in words], add_special_tokens=False),
                              self.b.encode(words, return_type="offset_mapping", num_threads=1)):
            a_ids, b = a.ids, b if word else self.blank
            groups, linked = self._align(word, a_ids, a.offsets, b["ids"], b["offsets"])
            # the blank added before a line feed is a token by itself on both sides, and not in the text
            added = int(self.by_words and LINE_START.match(word) is not None)
            self.known[word] = len(self.groups)
            self.groups.append(None if groups is None else ";".join(groups[added:]))
            sizes.append((len(a_ids) - added, len(b["ids"]) - added, len(linked[added:])))
            pairs += linked[added:]
        self.pairs = np.concatenate((self.pairs[:self.sizes[:, 2].sum()], np.array(pairs, np.int64)))
        self.sizes = np.concatenate((self.sizes, np.array(sizes, np.int64).reshape(-1, 3)))

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Of each text: tokens of each side, groups, and the different pairs with how often each is linked."""
        split = [(WORD_START.split(text) if self.by_words else [text]) if text else [] for text in texts]
        while len(self.known) > REMEMBERED:
            self.known.popitem()
        if new := {word for words in split for word in words if word not in self.known}:
            self._learn(list(new))
        first = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        for words in split:
            at = list(map(self.known.__getitem__, words))
            groups = list(map(self.groups.__getitem__, at))
            if not at or None in groups:
                yield 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            at = np.array(at)
            sizes = self.sizes[at]
            n = sizes[:, 2]
            places = np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield *sizes[:, :2].sum(axis=0).tolist(), ";".join(groups), *np.unique(self.pairs[places], return_counts=True)


@lru_cache(1)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(byte_bpe, pieces)


def with_token_groups(docs: DataFrame, byte_bpe: str | None = None, pieces: str | None = None,
                      text_col: str = "text", as_name: str = "alignment") -> DataFrame:
    """Add the struct ``as_name``: n_a, n_b, groups, pairs and times.

    ``groups`` lists the token ids between places where both tokenizers end a token, as
    ``a1,a2|b1;a3|b2,b3``. A group's last tokens are linked; ``pairs`` has the different
    linked pairs (a << 32 | b) and ``times`` how often each occurs. The byte-level tokenizer
    reads a blank before the text, as the other adds one. Texts that are null or empty, or
    that their tokens do not spell, have no tokens. Texts of any length are taken whole. The
    files must exist on every machine; they default to those in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", ".")
    files = byte_bpe or f"{folder}/byte_bpe_50k.json", pieces or f"{folder}/piece_bpe_32k.model"

    columns = [c for c in docs.columns if c != as_name]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = zip(*aligner(*files).texts(part.column(text_col).to_pylist()))
                struct = pa.StructArray.from_arrays([pa.array(list(values), kind) for values, kind in zip(found, kinds)], names)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], struct], [*columns, as_name])

    names, numbers = ["n_a", "n_b", "groups", "pairs", "times"], pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.string(), numbers, numbers]
    struct_type = "struct<n_a:bigint,n_b:bigint,groups:string,pairs:array<bigint>,times:array<bigint>>"
    schema = docs.select(*columns, F.lit(None).cast(struct_type).alias(as_name)).schema
    return docs.select(*columns).mapInArrow(align, schema)


def with_link_counts(aligned: DataFrame, alignment: str = "alignment", as_name: str = "link_counts") -> DataFrame:
    """Add the struct ``as_name``: n_links, n_best and count_sum, from a column with pairs and times.

    A pair's count is how often the whole table links it. count_sum adds it up over a row's
    links; n_best counts the links whose pair is the most frequent one of its second token,
    ties included. Rows without links have zeros.
    """
    rows = packed_rows(aligned, "aligned-texts")
    pairs, times = (F.col("doc").getField(alignment).getField(c) for c in ("pairs", "times"))
    links = rows.select("row", F.explode(F.arrays_zip(pairs.alias("pair"), times.alias("times"))).alias("link")).select("row", "link.*")
    counts = staged(links.groupBy("pair").agg(F.sum("times").alias("n")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))  # a row a token of the vocabulary
    counts = counts.join(F.broadcast(highest), second == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") * COMMON_SHARE > total
    # common pairs are looked up where the links lie; the others are many, but none of them is hot
    near = links.join(F.broadcast(counts.filter(common)), "pair", "left")
    far = near.filter("n IS NULL").select("pair", "row", "times").join(counts.filter(~common), "pair")
    sums = [part.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                    F.sum(F.col("n") * F.col("times")).alias("count_sum"))
            for part in (near.filter("n IS NOT NULL"), far)]
    names = ("n_links", "n_best", "count_sum")
    per_row = sums[0].unionByName(sums[1]).groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
    found = rows.join(per_row, "row", "left")
    return unpacked(found, [c for c in aligned.columns if c != as_name],
                    **{as_name: F.struct(*[F.coalesce(c, F.lit(0)).alias(c) for c in names])})
