"""Splitting texts into words: maximal runs of anything but space and \\t to \\r."""

from __future__ import annotations

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
# A fixed random number for each byte, and a factor for each place in the text.
BYTE_MARKS = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C17


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for null. ``bytes.split`` splits at exactly
    the six ASCII blanks, unlike ``str.split``, which also splits at Unicode ones."""
    return text.encode().split() if text else []


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key for each word of all texts in order, and the number of words of each text.

    Equal words have equal keys. A key is a polynomial of the word's bytes, taken from
    running sums over the joined texts, so no word is cut out.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    blank = IS_BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank)).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), FACTOR, np.uint64)
    inverse = np.full(len(data), pow(FACTOR, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_MARKS[data] * np.cumprod(powers))))
    keys = (sums[ends] - sums[starts]) * np.cumprod(inverse)[starts]
    keys ^= keys >> np.uint64(29)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return keys, np.diff(np.searchsorted(starts, bounds))
