"""The whole pipeline over small made-up tables with odd rows and clashing column names."""
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars int, _row int, _spans string, _quality int, _times int, repetition string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture()
def folder(spark, scratch_dir):
    def write(rows):
        docs = spark.createDataFrame([(i, t, s, len(t or ""), 1, "a", 2, 3, "b") for i, t, s in rows], SCHEMA)
        docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
        spark.createDataFrame([(1, prose(9000, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
        # too few labels to tell good from bad, but all good ones: no text is rejected
        spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
        return scratch_dir
    return write


def test_pipeline_with_shared_and_missing_ids(spark, folder):
    passage = prose(9001, 60)
    rows = [(i, prose(i), "a") for i in range(60)] + [(None, prose(100 + i), "b") for i in range(40)]
    rows += [(7, prose(200 + i), "c") for i in range(40)]  # one id for all
    rows += [(300, prose(5), "a"), (5, prose(5), "a")]  # copies, one of them stored twice
    rows += [(301, f"{prose(301)} {prose(9000, 30)} {prose(302)}", "a"), (302, None, "b"), (303, "", None)]
    rows += [(304, f"{prose(304)} {passage}", "b"), (305, f"{prose(305)} {passage}", "b")]
    out = corpus_pipeline.run(spark, folder(rows))
    assert out.columns == [c for c in SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ") if c != "repetition"] + ["repetition"]
    got = out.collect()
    assert {r["_row"] for r in got} == {1} and {(r["_spans"], r["_quality"], r["_times"]) for r in got} == {("a", 2, 3)}
    texts = Counter(r["text"] for r in got)
    assert not any(prose(9000, 30) in t or passage in t for t in texts)
    assert max(texts.values()) <= 2
    words = Counter()
    for r in got:
        words[r["source"]] += len(r["text"].split())
    sizes = Counter({"a": 60 * 80, "b": 42 * 80, "c": 40 * 80})
    total = 1.5 * sizes.total()
    want = {"a": 2 * sizes["a"], "b": (total - 2 * sizes["a"]) * 2 / 3, "c": (total - 2 * sizes["a"]) / 3}
    for source, target in want.items():
        assert abs(words[source] - target) <= 80, (source, words[source], target)


def test_pipeline_of_an_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
