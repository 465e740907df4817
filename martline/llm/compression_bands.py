"""Quality rules by compression: repetitive and incompressible texts leave a band of ratios.

Prose compresses to a fairly narrow share of its size, which falls with length because a
longer text gives the compressor more to refer back to. Text below the band repeats
itself; text above it is encoded or random. The ratio of the whole text finds documents
that repeat throughout, the ratios of fixed chunks find a bad part of a long document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.words import words_of

SYMBOLS = "#*$%&|<>"

FEATURE_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, ratio double, lowest_chunk_ratio double, highest_chunk_ratio double,
    base_failed boolean, kept boolean"""


@dataclass(frozen=True)
class Bands:
    """Limits of compressed size over size.

    ``whole`` lists (bytes from which the limits hold, lowest, highest). Very short texts
    have no upper limit: the frame the compressor adds outweighs them. A chunk is compared
    with the limits when it holds at least half of ``chunk_bytes``.
    """
    whole: tuple[tuple[int, float, float], ...] = (
        (0, 0.40, float("inf")), (128, 0.38, 1.00), (512, 0.33, 0.80), (2048, 0.30, 0.72),
        (8192, 0.25, 0.70), (32768, 0.20, 0.70))
    chunk_bytes: int = 2048
    chunk: tuple[float, float] = (0.28, 0.74)
    level: int = 3


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*[words[i:] for i in range(width)]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def ratios(data: bytes, bands: Bands, compress: Callable[[bytes], bytes]
           ) -> tuple[float, float, float]:
    """Compressed share of the whole text, and of its most and least compressible chunks."""
    if not data:
        return 1.0, 1.0, 1.0
    size = bands.chunk_bytes
    whole = len(compress(data)) / len(data)
    if len(data) <= size:
        return whole, whole, whole
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    each = [len(compress(p)) / len(p) for p in parts if 2 * len(p) >= size]
    return whole, min(each), max(each)


def within_bands(n_bytes: int, whole: float, lowest: float, highest: float, bands: Bands) -> bool:
    _, low, high = bands.whole[bisect_right([b[0] for b in bands.whole], n_bytes) - 1]
    if not low <= whole <= high:
        return False
    return n_bytes <= bands.chunk_bytes or bands.chunk[0] <= lowest and highest <= bands.chunk[1]


def with_compression_bands(docs: DataFrame, bands: Bands = Bands(), text_col: str = "text",
                           as_name: str = "rules", min_words: int = 50,
                           max_repeated_percent: int = 50) -> DataFrame:
    """Add the struct ``as_name`` with the counts, the ratios and the verdict of each text.

    All other columns pass through, whatever their names; a column named ``as_name`` is
    replaced. Null and empty texts count no words and so fail the base rules. Each text is
    judged alone and whole, so repeated rows get equal results.
    """
    @F.pandas_udf(FEATURE_SCHEMA)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=bands.level, write_content_size=False).compress
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                words, data = words_of(text), text.encode()
                n, repeated = len(words), repeated_window_words(words)
                whole, lowest, highest = ratios(data, bands, compress)
                failed = n < min_words or 100 * repeated > max_repeated_percent * n
                rows.append((n, len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
                             duplicate_lines(text), repeated, whole, lowest, highest, failed,
                             not failed and within_bands(len(data), whole, lowest, highest, bands)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FEATURE_SCHEMA.split(",")])

    return docs.withColumn(as_name, judge(F.col(text_col)))
