"""Shared lines, token alignment and whitening against brute force on small tables built here,
odd rows included."""
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from martline.llm import line_runs, token_alignment, whitening

DOCS = "doc_id long, text string, lines string, row int, doc string"


def line(seed):
    return "".join(random.Random(seed).choices("abcdefgh ", k=45)).strip().ljust(42, "x")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: lines shared by one to twelve rows, with other blanks and capitals; repeated
    rows, rows without an id, null and empty texts, and one very long text."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        own = [line(1000 + i), "short", ""]
        shared = [line(k) for k in range(12) if rng.random() < (k + 1) / 30]
        shared = [rng.choice((s, s.upper(), f"  {s}\t\r")) for s in shared]
        lines = own + shared + shared[:1]
        rng.shuffle(lines)
        rows.append((i * 3, "\n".join(lines)))
    rows += [(500, None), (501, ""), (None, line(3) + "\n" + line(900)), (None, line(3)), (9, "\n".join([line(11)] * 3)),
             (600, line(11)), (600, line(11)), (700, "\n".join(line(k) for k in range(4000, 9000)))]
    return [(i, t, "x", 7, "y") for i, t in rows]


def test_common_lines_against_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    out = line_runs.without_common_lines(docs, as_name="found")
    assert out.columns == [*docs.columns, "found"]

    def key(text):
        text = text.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text) if len(text) >= 40 else None

    holders = defaultdict(Counter)
    for i, t, *_ in texts:
        for k in {key(x) for x in (t or "").split("\n")} - {None}:
            holders[k][-1 if i is None else i] += 1
    total = Counter()
    for i, t, *_ in texts:
        for x in (t or "").split("\n"):
            k = key(x)
            total[k] += k is not None and holders[k].total() >= 5 and max(holders[k]) != (-1 if i is None else i)
    got = out.collect()
    assert len(got) == len(texts)
    for row in got:
        i, found = row["doc_id"], row["found"]
        source = [t for j, t, *_ in texts if j == i]
        assert (row["lines"], row["row"], row["doc"]) == ("x", 7, "y")
        if len(source) == 1:
            lines = (source[0] or "").split("\n")
            kept = [x for x in lines if not (key(x) and holders[key(x)].total() >= 5 and max(holders[key(x)]) != i)]
            assert (found["n_lines"], found["n_dropped"]) == (len(lines), len(lines) - len(kept))
            assert row["text"] == (None if source[0] is None else "\n".join(kept))
    # of two rows with the largest id one keeps the line
    assert sorted(r["found"]["n_dropped"] for r in got if r["doc_id"] == 600) == [0, 1]
    assert not spark.sql("SHOW TABLES").filter("tableName LIKE 'line_run_%'").count()
    replaced = line_runs.without_common_lines(docs.limit(3))
    assert replaced.columns == ["doc_id", "text", "row", "doc", "lines"] and replaced.first()["lines"]["n_lines"] > 0
    assert line_runs.without_common_lines(spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def whole_text(aligner, text):
    """Groups and links of a text that both tokenizers read in one go, by byte offsets alone."""
    if not text:
        return 0, 0, "", Counter()
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, "", Counter()
    a_ends, b_ends = (np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes))
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links[a[k - 1], b[m - 1]] += 1
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


def odd_texts():
    """Made-up texts: blanks of all kinds, split characters, special tokens as text, contractions."""
    rng = random.Random(6)
    parts = ["a", "b", " ", "  ", "\n", "'s", "é", "漢", "▁", "𒀀", "!", "1", "\t", "\x85", "　", "the", "́", "_", "\x00"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(300)] + [
        "<|endoftext|> <s> </s>", "\none\ntwo.\n's three\n", "\n\none\n\ntwo", "one\nzwölf\n漢", "\n", "it's we'll don't", "ﬁ ① é", " ", "word " * 30_000, "", None, "same words", "same words"]


def test_alignment_by_words_equals_whole_texts(tokenizer_files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 40)  # so that words are forgotten on the way
    aligner = token_alignment.Aligner(*tokenizer_files)
    texts = [t for t in odd_texts() if len(t or "") < 1000]
    for at in range(0, len(texts), 50):
        for text, (a, b, groups, pairs, times) in zip(texts[at:at + 50], aligner.texts(texts[at:at + 50])):
            links = Counter({(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), times.tolist())})
            assert (a, b, groups, links) == whole_text(aligner, text), text


def test_link_counts_against_brute_force(spark, tokenizer_files, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON_SHARE", 50)  # so that both joins have pairs
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], DOCS).repartition(3)
    out = token_alignment.with_link_counts(token_alignment.with_token_groups(docs, *tokenizer_files))
    assert out.columns == [*docs.columns, "alignment", "link_counts"]
    rows = {r["doc_id"]: r for r in out.collect()}
    links = {i: dict(zip(r["alignment"]["pairs"], r["alignment"]["times"])) for i, r in rows.items()}
    counts, best = Counter(), Counter()
    for found in links.values():
        counts.update(found)
    for pair, n in counts.items():
        best[pair & 0xFFFFFFFF] = max(best[pair & 0xFFFFFFFF], n)
    for i, found in links.items():
        want = (sum(found.values()), sum(n for p, n in found.items() if counts[p] == best[p & 0xFFFFFFFF]),
                sum(n * counts[p] for p, n in found.items()))
        assert tuple(rows[i]["link_counts"]) == want
    assert len(rows) == len(texts) and tuple(rows[len(texts) - 3]["link_counts"]) == (0, 0, 0)
    empty = token_alignment.with_token_groups(spark.createDataFrame([], DOCS), *tokenizer_files)
    assert token_alignment.with_link_counts(empty).count() == 0


VECTORS = "vec_id long, embedding array<float>, whitening string, x int"


def test_whitening_against_plain_eigenvectors(spark):
    rng = np.random.default_rng(2)
    base = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) + 3).astype(np.float32).tolist()
    rows = [(i, v, "a", 1) for i, v in enumerate(base + base[:40])]  # repeated vectors count once
    rows += [(900, None, "a", 1), (901, [], "a", 1), (902, [1.0] * 19 + [None], "a", 1), (903, [1.0] * 19 + [math.inf], "a", 1),
             (904, [1.0] * 19 + [math.nan], "a", 1), (905, [1.0, 2.0], "a", 1), (None, base[0], None, None)]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    model = whitening.fit_whitening(table)
    out = whitening.with_whitening(table, model)
    assert out.columns == ["vec_id", "embedding", "whitening", "x"]
    x = np.floor(64 * np.array(base, np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert model.n == len(fit) and np.allclose(model.values, values, rtol=1e-10) and model.identity_error < 1e-9
    got = {r["vec_id"]: r["whitening"] for r in out.collect()}
    assert set(got) == {*range(340), None}
    want = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    sign = np.sign((want * [got[i]["whitened"] for i in range(300)]).sum(axis=0))
    assert np.allclose([got[i]["whitened"] for i in range(300)], want * sign, atol=1e-8)
    assert [got[i]["deviation"] for i in range(300)] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 70])
def test_components_of_close_equal_and_missing_eigenvalues(size):
    rng = np.random.default_rng(size)
    spread = rng.standard_normal((3 * size, size))
    one = np.repeat(spread[:, :1], size, axis=1)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    near = turn * (1 + 1e-9 * np.arange(size)) @ turn.T
    for matrix in (spread.T @ spread, one.T @ one, np.eye(size), (near + near.T) / 2, np.diag([3.0] + [1.0] * (size - 1))):
        values, vectors = whitening.leading_components(matrix, 16)
        want = np.linalg.eigvalsh(matrix)[::-1][:16]
        want = want[want > 1e-10 * want.sum()]
        assert np.allclose(values, want, rtol=1e-10)
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-10)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-8 * np.trace(matrix)


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], "a", 1)] * 2, [(1, None, "a", 1)]):
        table = spark.createDataFrame(rows, VECTORS)
        model = whitening.fit_whitening(table)
        assert len(model.values) == 0
        assert [tuple(r["whitening"]) for r in whitening.with_whitening(table, model).collect()] == [(0, [])] * (len(rows) == 2) * 2
