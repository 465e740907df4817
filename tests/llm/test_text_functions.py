"""Per-text functions against plain definitions."""
import hashlib
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from martline.llm import compression_bands as bands
from martline.llm import passages, ppm, simhash
from martline.llm.quality_model import Model, features
from martline.llm.words import word_keys, words_of

TEXTS = st.text(alphabet="abAB é\t\n #", max_size=60)


@given(st.lists(TEXTS, max_size=6))
def test_word_keys_tell_words_apart(texts):
    keys, sizes = word_keys([t.encode() for t in texts])
    words = [w for t in texts for w in words_of(t)]
    assert sizes.tolist() == [len(words_of(t)) for t in texts]
    assert len(keys) == len(words) and len(set(zip(keys.tolist(), words))) == len(set(words)) == len(set(keys.tolist()))


@given(TEXTS)
def test_repeated_window_words(text):
    words = words_of(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert bands.repeated_window_words(words) == len(covered)


@given(TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    words = [w.decode() for w in text.encode().lower().split()]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want


@pytest.mark.parametrize("spread", [2, 6, 64])
def test_trie_join_finds_every_close_pair(spread):
    """Dense clusters and scattered keys, against all pairs."""
    rng = random.Random(spread)
    centres = [rng.getrandbits(64) for _ in range(12)]
    keys = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, min(spread, 9))))
            for c in centres for _ in range(40)}
    keys = np.array(sorted(keys), np.uint64)
    first = simhash.trie_self_join(keys, np.zeros(len(keys), np.int64), 4)
    want = np.arange(len(keys))
    for _ in keys:  # smallest label over links until stable
        new = np.array([want[np.bitwise_count(keys ^ k) <= 4].min() for k in keys])
        if (new == want).all():
            break
        want = new
    assert (first == want).all()


def test_every_close_pair_shares_a_block_pair():
    masks = simhash.block_masks(6)
    rng = random.Random(1)
    for _ in range(2000):
        differ = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not differ & m for m in masks)


def test_compression_bands_reject_repetition_and_noise():
    rng = random.Random(5)
    syllables = ["ba", "re", "ti", "mon", "sel", "du", "kra", "vi", "no", "pe"]
    prose = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(900))
    noise = "".join(chr(rng.randint(33, 126)) for _ in range(6000))
    import zstandard
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress

    def kept(text):
        data = text.encode()
        return bands.within_bands(len(data), *bands.ratios(data, bands.Bands(), compress), bands.Bands())

    assert kept(prose) and not kept("one two three " * 300) and not kept(noise)
    assert not kept(prose + " again and again" * 400)  # one bad part of a long text


@settings(deadline=None, max_examples=15)
@given(st.lists(st.binary(max_size=30).map(lambda b: bytes(x % 200 for x in b)), max_size=5), st.integers(0, 3))
def test_byte_model_is_a_probability(texts, order):
    """Over all next bytes the probabilities of a context add up to at most one."""
    levels, strings = [], None
    for length in range(order + 1, 0, -1):
        if strings is None:
            parts = [c for t in texts for c in ppm.grams([t], order)[0].tolist()]
            strings = {c: parts.count(c) for c in parts}
        else:
            short = [c & ((1 << 8 * length) - 1) for c in strings]
            strings = {c: short.count(c) for c in short}
        codes = np.array(sorted(strings), np.uint64)
        counts = np.array([strings[int(c)] for c in codes], np.int64)
        totals = np.array([sum(n for s, n in strings.items() if s >> 8 == int(c) >> 8) for c in codes], np.int64)
        levels.append(ppm.Level(codes, counts, totals, 0.5))
    model = ppm.ByteModel(levels[::-1])
    for before in [b"", b"a", *texts[:2]]:  # texts of one length are distinct events
        logs = model.code_lengths([before + bytes([x]) for x in range(255)])
        assert np.isfinite(logs).all() and (10.0 ** logs).sum() <= 1 + 1e-6


def test_remove_spans_counts_maximal_runs():
    text = "abcdefghij"
    spans = [{"start": 2, "end": 4}, {"start": 3, "end": 6}, {"start": 6, "end": 7}, {"start": 9, "end": 10}]
    assert passages.remove_spans(text, spans) == (b"abhi", 6, 2)
    assert passages.remove_spans(None, None) == (b"", 0, 0)
    assert passages.remove_spans("abc", [{"start": 0, "end": 3}]) == (b"", 3, 1)


def test_long_texts_are_scanned_in_pieces():
    """A text longer than a slice gives each window once, with the hashes of a short one."""
    rng = np.random.default_rng(3)
    data = rng.integers(97, 123, 2 * passages.SLICE_BYTES + 777, np.uint8).tobytes()
    runs = [np.concatenate(c) for c in zip(*passages.find_runs([b"x" * 10, data], 200))]
    at = np.argsort(runs[1])
    assert (runs[0] == 1).all() and runs[1][at][0] == 0
    assert (np.cumsum(runs[2][at])[:-1] == runs[1][at][1:]).all() and runs[2].sum() == len(data) - 199


def test_quality_features_and_empty_model():
    at, value = features("The the the END!!", 1 << 10)
    assert len(np.unique(at)) == len(at) and abs(float(value @ value) - 1) < 1e-5
    assert Model(np.zeros(1025, np.float32)).score(None) == 0.5
    assert hashlib.sha256(b"").hexdigest() == hashlib.sha256(passages.remove_spans("", None)[0]).hexdigest()
