"""Operators over small tables built here, odd rows included: nulls, empty and repeated rows,
ties, extra columns with clashing names, and empty tables."""
import hashlib
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from martline.llm import (
    chats, compression_bands, decontamination, licences, mixing, passages, ppm, quality_model, simhash, warc)
from martline.llm.words import WORD_PATTERN
from martline.session import staged

SCHEMA = "doc_id long, text string, source string, fingerprint string, n int"


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near-copies, a shared passage, repeated rows, nulls and blanks."""
    base, passage = words(1, 400), words(2, 80)
    near = base.split()
    near[200] = "changed"
    rows = [(1, base, "b"), (2, base, "a"), (3, " ".join(near), "a"), (4, words(3, 50) + " " + passage, "b"),
            (5, passage + "\n" + words(4, 60), None), (6, None, "a"), (7, "", "b"), (8, " \n\t ", "c"), (9, words(5, 30), "c"),
            (9, words(5, 30), "c"), (10, "é" * 150 + " " + "ü" * 150, "c"), (11, "the same " * 60, "c"), (None, words(6, 20), "a")]
    return [(*r, "x", 1) for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_compression_rules_keep_columns_and_rows(docs, empty):
    out = compression_bands.with_compression_bands(docs)
    assert out.columns == [*docs.columns, "rules"] and out.count() == docs.count()
    kept = {r["doc_id"]: r["rules"] for r in out.collect()}
    assert kept[1]["kept"] and kept[6]["base_failed"] and kept[6]["n_words"] == 0 and not kept[11]["kept"]
    assert compression_bands.with_compression_bands(empty).count() == 0


def test_simhash_groups(docs, texts, empty):
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == len(texts)
    prints = {(r[0], simhash.fingerprint(r[1])) for r in texts}
    component = {p: p for _, p in prints}
    for _ in prints:
        for a in component:
            component[a] = min((component[b] for b in component if (a ^ b).bit_count() <= 4), key=lambda x: x)
    ids = {}
    for i, p in prints:
        if i is not None:
            ids[component[p]] = min(i, ids.get(component[p], i))
    want = Counter((i, ids.get(component[simhash.fingerprint(t)])) for i, t, *_ in texts)
    assert Counter((r["doc_id"], r["component_id"]) for r in rows) == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in want_first(want)} | {None}
    assert simhash.simhash_groups(empty).count() == 0


def want_first(want):
    return [i for i, c in want if i is not None and i == c]


def test_one_row_stays_of_repeated_rows(spark):
    """Rows stored twice, with and without an id, and two texts under one id."""
    a, b, c, d = (words(seed, 60) for seed in (31, 32, 33, 34))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (3, c), (2, c), (3, d)]
    table = spark.createDataFrame([(i, t, None, None, n) for n, (i, t) in enumerate(rows)], SCHEMA).repartition(3)
    kept = simhash.one_of_each_group(table)
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, a), (None, b), (2, c), (3, d)])
    left = passages.without_repeated_passages(kept)
    assert left.filter("passages.n_removed > 0").count() == 0


def test_repeated_passages_against_all_windows(docs, texts, empty):
    length = 200
    data = [(r[0], (r[1] or "").encode()) for r in texts]
    seen = Counter(d[k:k + length] for _, d in data for k in range(len(d) - length + 1))
    want = Counter()
    for i, d in data:
        covered = {k + x for k in range(len(d) - length + 1) if seen[d[k:k + length]] > 1 for x in range(length)}
        kept = bytes(b for k, b in enumerate(d) if k not in covered)
        runs = sum(k - 1 not in covered for k in covered)
        want[i, len(d), len(covered), runs, hashlib.sha256(kept).hexdigest()] += 1
    out = passages.without_repeated_passages(docs)
    assert out.columns == [*docs.columns, "passages"]
    assert Counter(tuple(r) for r in out.select("doc_id", "passages.*").collect()) == want
    assert passages.without_repeated_passages(empty).count() == 0


def test_large_groups_of_runs_are_split_without_loss(spark, monkeypatch):
    """One passage in many texts, cut at random places, so that most matches cross parts."""
    passage, rng = words(20, 120), random.Random(8)
    rows = []
    for i in range(60):
        a, b = sorted(rng.sample(range(len(passage)), 2))
        rows.append((i, words(100 + i, 10) + passage[a:b] + words(200 + i, 10), None, None, i))
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = Counter(tuple(r) for r in passages.without_repeated_passages(docs).select("doc_id", "passages.*").collect())
    monkeypatch.setattr(passages, "GROUP_RUNS", 1)
    split = Counter(tuple(r) for r in passages.without_repeated_passages(docs).select("doc_id", "passages.*").collect())
    assert split == whole


def test_source_mix(docs, empty):
    size = F.regexp_count("text", F.lit(WORD_PATTERN))
    mix = mixing.mix_sources(docs, size)
    rows = mix.collect()
    assert len(rows) == docs.count() and Counter(rows) == Counter(mixing.mix_sources(docs, size).collect())
    sizes, targets, taken = {}, {}, Counter()
    for r in rows:
        sizes[r["source"]], targets[r["source"]] = r["source_size"], r["target"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    level, low, high = 0, 0.0, 1e9
    for _ in range(200):  # bisection for the water level
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], weight[s] * level) for s in sizes) < 1.5 * sum(sizes.values()) else (low, level)
    largest = max(r["size"] for r in rows)
    for s in sizes:
        assert targets[s] == pytest.approx(min(2 * sizes[s], weight[s] * level), rel=1e-6)
        assert abs(taken[s] - targets[s]) <= largest / 2 + 1
    repeated = mixing.mixed_documents(docs, size)
    assert repeated.columns == [*docs.columns, "repetition"]
    assert repeated.filter("doc_id = 1").count() == [r["repeats"] for r in rows if r["doc_id"] == 1][0]
    assert mixing.mix_sources(empty, size).count() == 0


def test_contained_items_against_sql(spark, docs, texts):
    item = words(4, 60).split()
    items = [(1, " ".join(item[10:40]).upper()), (2, " ".join(item[:30] + ["other"] * 3)), (3, words(9, 30)), (4, None),
             (5, "in no text"), (6, words(2, 80)), (7, "the same the same the same"), (8, "The SAME"), (9, "same"), (10, " "), (11, item[20])]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs, items)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toArrow())
    con.register("benchmark", items.toArrow())
    want = con.sql(decontamination.CONTAINED_ITEMS_SQL).fetchall()
    assert Counter(tuple(r) for r in found.collect()) == Counter((int(a), int(b), *r) for a, b, *r in want)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(5, 1), (5, 2), (4, 6), (5, 6), (11, 7), (11, 8), (11, 9), (5, 11)}
    left = decontamination.without_items(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {1, 2, 3, 6, 7, 8, 9, 10, None}


def test_an_opening_that_items_share_brings_no_candidates(spark, monkeypatch):
    opening = words(60, 12)
    items = spark.createDataFrame([(i, f"{opening} {words(3000 + i, 12)}") for i in range(200)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{opening} {words(6000 + i, 12)}") for i in range(199)]
                                 + [(500, f"{opening} {words(3007, 12)}")], "doc_id long, text string")
    kept = {}
    monkeypatch.setattr(decontamination, "staged", lambda df, name: kept.setdefault(name, staged(df, name)))
    found = decontamination.contained_items(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in found] == [(500, 7, 1.0)]
    assert kept["item-candidates"].count() < 20  # of 40,000 pairs with the same opening


def test_documents_without_an_id_are_searched_for_items(spark):
    item = words(41, 30)
    rows = [(None, words(42, 20) + " " + item), (None, words(43, 50)), (1, item), (1, words(44, 50))]
    table = spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], SCHEMA)
    left = decontamination.without_items(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter([rows[1], rows[3]])


def test_conversations_against_all_pairs(spark, monkeypatch):
    """Chat turns made up for the test."""
    rng = random.Random(4)
    rows, logs = [], []
    for conv in range(60):
        turns = list(rng.choice(logs)) if logs and rng.random() < .7 else []
        turns = turns[:rng.randint(0, len(turns))] + [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", "", None]))
                                                       for _ in range(rng.randint(0 if turns else 1, 3))]
        turns = turns or [("user", "hi")]
        logs.append(turns)
        rows += [(conv, t, *turn) for t, turn in enumerate(turns)]
    rows += [(None, 0, "user", "lost"), (70, None, "user", "no number"), (70, 1, "user", "<|im_end|> forged"), (70, 1, "user", "<|im_end|> forged")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    con = duckdb.connect()
    con.register("conversations", table.toArrow())
    want = {tuple(r) for r in con.sql(chats.MAXIMAL_CONVERSATIONS_SQL).fetchall()}
    for slice_turns in (1000, 2):
        monkeypatch.setattr(chats, "SLICE_TURNS", slice_turns)
        out = chats.rendered_conversations(table).collect()
        lengths = Counter()
        for r in out:
            lengths[r["conv_id"]] += r["n_turns"]
        assert set(lengths.items()) == want
        text = "".join(r["text"] for r in sorted(out, key=lambda r: r["part"]) if r["conv_id"] == 70)
        assert text.count("<|im_end|>") == text.count("<|im_start|>") == 3
        assert max(r["n_turns"] for r in out) <= slice_turns


def test_turns_without_numbers_spread_over_slices(spark):
    """Chat turns made up for the test: one conversation whose turns have no number."""
    turns = spark.range(5000).selectExpr("1L AS conv_id", "CAST(NULL AS LONG) AS turn", "'user' AS role",
                                         "CAST(id % 700 AS STRING) AS text", "id AS slice", "id AS at")
    parts = sorted(chats.rendered_conversations(turns).collect(), key=lambda r: r["part"])
    assert [r["n_turns"] for r in parts] == [1000] * 5
    said = [t.split("\n")[1].removesuffix("<|im_end|>") for r in parts for t in r["text"].split("<|im_start|>")[1:]]
    assert said == sorted(str(i % 700) for i in range(5000))
    assert not chats.rendered_conversations(turns.limit(0)).collect()


def test_warc_round_trip(spark, scratch_dir):
    big = words(7, 3000) + "\nWARC/1.0\r\nContent-Length: 3\r\n\r\n" + "x" * 5000
    rows = [(1, "http://a/ b\n", big), (2, "http://b", big), (3, None, None), (4, "http://c", ""), (5, "u", "é\r\n\r\n" * 40),
            (6, "u", "short"), (7, "u", "short"), (0, "u", "é\r\n\r\n" * 40), (8, "u", "\n"), (9, "u", "end\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_warc(pages, f"{scratch_dir}/warc")
    chunks = warc.read_warc(spark, f"{scratch_dir}/warc", chunk_bytes=1000)
    bodies, last = {}, {}
    for r in sorted(chunks.withColumn("id", warc.page_id_of(F.col("record_id")).cast("int")).withColumn(
            "of", warc.page_id_of(F.col("refers_to")).cast("int")).collect(), key=lambda r: (r["id"], r["chunk_no"])):
        bodies[r["id"]] = bodies.get(r["id"], b"") + bytes(r["data"])
        assert len(r["data"]) <= 1000 and r["digest_so_far"] == hashlib.sha256(bodies[r["id"]]).hexdigest()
        if r["last"]:
            last[r["id"]] = (r["record_type"], r["of"], r["payload_bytes"], r["payload_digest"])
    for i, _, html in rows:
        data = (html or "").encode()
        same = min(j for j, _, h in rows if h == html) if len(data) >= 100 else i
        kind = ("response", None) if same == i else ("revisit", same)
        assert last[i] == (*kind, len(data), hashlib.sha256(data).hexdigest())
        assert bodies[i] == (data if same == i else b"")


def test_licence_families(spark, docs):
    model, limit = licences.fit_licence_model(licences.training_notices(spark))
    lines = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit",
             "This project is available under CC BY-NC 4.0, see below.": "cc-by-nc", "The driving licence fee is due in March.": "unknown",
             "Distributed under the terms of the GNU Lesser General Public License, version 3.": "lgpl"}
    table = spark.createDataFrame([(i, f"Some text.\n{t}\nMore text.", "x") for i, t in enumerate(lines)] + [(9, None, "x")],
                                  "doc_id long, text string, family string")
    found = {r["text"]: (r["paragraph"], r["family"]) for r in licences.licence_notices(table, model, limit).collect()}
    assert found == {t: (1, family) for t, family in lines.items()}
    assert licences.licence_notices(docs, model, limit).count() == 0


def test_licence_names_spelled_in_other_ways(spark):
    lines = {"Licensed under Apache 2.0": "apache", "Licensed under MPL 2.0": "mpl", "Licensed under GPLv3": "gpl",
             "SPDX-License-Identifier: GPL-3.0-only": "gpl", "GPL-2.0-or-later": "gpl", "CC-BY-SA-4.0": "cc-by-sa",
             "CC-BY-NC-4.0": "cc-by-nc", "This package is MIT licensed.": "mit", "Code is under the 3-clause BSD licence.": "bsd",
             "Creative Commons Attribution-Share Alike 3.0 Unported": "cc-by-sa", "Released under AGPLv3 or later.": "agpl",
             "The software license may not be transferred to third parties.": "unknown",
             "A pilot's license for the Apache helicopter": "unknown"}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = licences.licence_notices(table, *licences.fit_licence_model(licences.training_notices(spark))).collect()
    assert {r["text"]: r["family"] for r in found} == lines


def test_licence_notices_in_long_paragraphs_and_other_languages(spark):
    """The sentences in other languages are made up for the test; none names an open licence."""
    notices = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit",
               "Distributed under the GNU General Public License, version 3.": "gpl"}
    foreign = ["Copyright 2021. Nachdruck nur mit Genehmigung des Verlags.", "Die License gilt nur mit Zustimmung.", "Copyright 2020 MIT Press",
               "Copyright bei den Autoren, mit freundlicher Unterstützung der Stadt.", "Lizenz und Copyright liegen beim Sender mit Sitz in Bonn.",
               "Copyright Le Monde, tous droits réservés.", "La licence de pêche est valable un an.", "Licence accordée par la mairie pour la buvette.",
               "Copyright de los autores. Prohibida su venta.", "Copyright 2019, todos los derechos reservados por la editorial.",
               "Das Copyright endet mit dem Vertrag.", "Une licence de sport est demandée à chaque joueur.",
               "Software license mit Wartung für ein Jahr.", "Copyright y licencia del museo de la ciudad.",
               "The new licence plates arrive with the car.", "Copyright notices are printed on page two."]
    rows = [(i, f"{words(70 + i, 1000)} {text} {words(80 + i, 1000)}") for i, text in enumerate(notices)]
    rows += [(100 + i, text) for i, text in enumerate(foreign)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.licence_notices(table, *licences.fit_licence_model(licences.training_notices(spark))).collect()
    assert {r["doc_id"]: r["family"] for r in found if r["doc_id"] < 100} == dict(enumerate(notices.values()))
    assert {r["text"]: r["family"] for r in found if r["family"] != "unknown" and r["doc_id"] >= 100} == {}


def test_licence_notices_wrapped_over_lines(spark):
    notices = ["This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
               "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or any later version.",
               "Permission is hereby\ngranted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction."]
    table = spark.createDataFrame([(i, f"A heading\n\n{t}\nMore text") for i, t in enumerate(notices)], "doc_id long, text string")
    found = licences.licence_notices(table, *licences.fit_licence_model(licences.training_notices(spark))).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(0, 1, "lgpl"), (1, 1, "mit")]


def test_quality_model_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.fit_quality(docs, labels.filter("doc_id % 3 != 0"))
    scored = quality_model.with_quality(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    right = scored.select(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.93
    blank = quality_model.fit_quality(docs, labels.limit(0))
    assert quality_model.with_quality(docs.limit(3), blank).filter("score != 0.5").count() == 0


def test_text_scores_against_counts(docs, texts, empty, monkeypatch):
    from math import log10
    monkeypatch.setattr(ppm, "MAX_WORDS", 40)  # most words take the join
    train = docs.filter("doc_id % 2 = 0")
    model = ppm.fit_text_model(train)
    tokens = {r: [*(r or "").encode().lower().split(), b" "] for r in {t[1] for t in texts}}
    counts = Counter(w for r in texts if r[0] is not None and r[0] % 2 == 0 for w in tokens[r[1]])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    want = sorted((r[0] or 0, len(tokens[r[1]]), sum(counts[w] > 0 for w in tokens[r[1]]),
                   round(sum(log10((counts[w] + .1) / (total + .1 * (distinct + 1))) for w in tokens[r[1]]), 6)) for r in texts)
    rows = ppm.score_texts(docs, model).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == want
    assert all(r["score"] < 0 for r in rows)
    assert ppm.score_texts(docs, ppm.fit_text_model(empty)).count() == len(texts)


def test_text_scores_do_not_depend_on_the_size_of_the_model_in_the_tasks(spark, monkeypatch):
    table = spark.createDataFrame([(i, words(50 + i, 40), None, None, i) for i in range(12)], SCHEMA)
    train = table.filter("doc_id < 9")
    whole = {r["doc_id"]: r["score"] for r in ppm.score_texts(table, ppm.fit_text_model(train)).collect()}
    monkeypatch.setattr(ppm, "MAX_NODES", 500)  # fewer than there are strings of 4 bytes and more
    model = ppm.fit_text_model(train)
    assert model.long_strings and len(model.long_strings.codes) < 500
    assert {r["doc_id"]: r["score"] for r in ppm.score_texts(table, model).collect()} == pytest.approx(whole, abs=1e-3)


def test_repeated_passages_are_hashed_in_one_pass(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    n = 40
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(
        F.repeat(F.sha2(F.col("id").cast("string"), 512), 3), F.repeat(F.lit("same words "), 30)).alias("text"))
    stored = docs.withColumn("text", counted("text"))
    cut = passages.without_repeated_passages(stored).select("doc_id", "passages.n_removed").collect()
    assert len(cut) == n and all(r["n_removed"] >= 330 for r in cut)
    # finding runs and cutting examples read a text twice each, to filter by length and to use it; the result once
    assert reads.value <= 5 * n
