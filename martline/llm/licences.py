"""Finds licence notices and tells their family with a trained paragraph classifier.

The classifier is a logistic regression over hashed words and word pairs, fitted on notices
put together from licence names and the usual phrases around them. Paragraphs below a
probability calibrated on held-out foreign notices are "unknown", as are those that lack the
wording of every template of the family they resemble.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Names by which notices call the licences of each family; they are the templates as well.
FAMILY_NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL", "GNU AGPL"],
    "apache": ["Apache License", "Apache 2", "Apache Software License"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD"],
    "cc-by": ["Creative Commons Attribution", "CC BY"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "gpl": ["GNU General Public License", "GPL", "GNU GPL"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "GNU LGPL"],
    "mit": ["MIT License", "MIT"],
    "mpl": ["Mozilla Public License", "MPL"],
    "public-domain": ["CC0", "the Unlicense", "released into the public domain"],
}
# Sentences of the licences and their headers, most of which do not name the licence.
FAMILY_TEXTS = {
    "agpl": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
}
TEXT_PHRASES = ["{}", "{}.", "Copyright the authors. {}", "{}, either version 2 or any later version", "All rights reserved. {}",
                "This file is part of the project. {}", "{} and so on", "Copyright (c) 2020. {}."]
# Terms that are no open licence, for the unknown class.
OTHER_NAMES = ["a commercial license", "the terms of sale", "the end user license agreement", "our house rules",
               "a driving licence", "the vendor's proprietary license", "a fishing licence", "the site license",
               "copyright of the authors", "the terms of use", "a television licence", "the publisher's license"]
PHRASES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
           "This work is licensed under {}", "Distributed under the terms of the {}", "Available under {}",
           "This file is subject to the {}", "See the {} for details", "You may use this software under the {}",
           "Copyright the authors. {}", "{}", "All content is published under {} unless noted",
           "Permission is granted to copy and distribute this document under the {}", "SPDX-License-Identifier: {}"]
ENDINGS = ["", ", version 2.0", ", version 3", " 4.0", " or any later version", "v3", "-3.0-only", "-2.0-or-later"]
# A paragraph that names none of these is no notice; each template holds one.
GAP = r"[\s*#/]+"  # a line may end within a name, also in a comment of source code
NOTICE_PATTERN = (r"(?i)licen[cs]e|copyright|creative commons|public domain|spdx|\bCC[ -]BY|\bCC0|"
                  r"\b[AL]?GPL|\bMPL|\bBSD\b|apache[ -]2|hereby granted|redistributions? (?:and use|in binary|of source)|"
                  r"free software|general public").replace("[ -]", "[-\\s*#/]+").replace(" ", GAP)
# Paragraphs end at blank lines and at lines that end a sentence; other lines are wrapped.
PARAGRAPH_END = r"(?<=[.!?:])[ \t\r]*\n(?:[ \t\r*#/]*\n)*|\n(?:[ \t\r*#/]*\n)+"
# In long paragraphs each mention is judged with this many words before and after it.
AROUND = (20, 30)
NOTICE_WINDOW = rf"(?i)(?:\S+\s+){{0,{AROUND[0]}}}\S*(?:{NOTICE_PATTERN.removeprefix('(?i)')})\S*(?:\s+\S+){{0,{AROUND[1]}}}"
# Names that mean other things too: they count in capitals and beside a word that makes them a licence.
SHORT_NAMES = {"mit": "MIT", "bsd": "BSD"}
CALLED = (r"(?i:licen[cs]ed?|under|identifier|terms of)\W+(?i:the\W+|an?\W+)?(?:\w+-clause\W+)?{0}\b(?!\W+Press)|"
          r"\b{0}\b(?:-\d-Clause|\W+(?i:style\W+)?(?i:licen[cs]e))")
LINE_WRAP = r"\r?\n[ \t*#/]*"


def _words(text: Column) -> Column:
    """Lower-case words, spelled one way: hyphens and versions are split off."""
    text = F.regexp_replace(F.lower(text), r"\blicen[cs]ed?\b", "license")
    text = F.regexp_replace(text, r"\b(non|share)[ -](commercial|alike)", "$1$2")
    text = F.regexp_replace(text, r"([a-z])v?([0-9])", "$1 $2")  # GPLv3, CC0
    return F.array_remove(F.split(text, r"[^a-z0-9]+"), "")


def _grams(words: Column) -> Column:
    """Words and pairs of neighbours."""
    rest = F.size(words) - 1
    pairs = F.zip_with(F.slice(words, 1, F.greatest(rest, F.lit(0))), F.slice(words, 2, F.greatest(rest, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def training_notices(spark: SparkSession) -> DataFrame:
    """(text, family) for every name in every phrase and ending, and for the licence texts."""
    named = [(name, family) for family, names in FAMILY_NAMES.items() for name in names]
    named += [(name, UNKNOWN) for name in OTHER_NAMES]
    rows = [(phrase.format(name + ending) + ".", family)
            for name, family in named for phrase in PHRASES for ending in ENDINGS]
    rows += [(phrase.format(text), family)
             for family, texts in FAMILY_TEXTS.items() for text in texts for phrase in TEXT_PHRASES]
    return spark.createDataFrame(rows, "text string, family string").coalesce(1)


def classify(notices: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``guess``, the likeliest family, and its ``probability``."""
    families = F.array(*[F.lit(x) for x in model.stages[0].labels])
    scored = model.stages[2].transform(model.stages[1].transform(
        notices.withColumn("words", _words(F.col("text"))).withColumn("grams", _grams(F.col("words")))))
    return scored.withColumns({
        "guess": F.get(families, F.col("prediction").cast("int")),
        "chance": F.array_max(vector_to_array("probability")),
    }).drop("rawPrediction", "probability", "prediction", "features", "grams").withColumnRenamed("chance", "probability")


def fit_licence_model(notices: DataFrame, max_false_share: float = 0.01) -> tuple[PipelineModel, float]:
    """The classifier and the probability from which its answer counts.

    A fifth of the notices is held out. The limit is the one that at most
    ``max_false_share`` of the held-out unknown notices pass, and one half at least.
    """
    rows = notices.withColumn("grams", _grams(_words(F.col("text"))))
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(numFeatures=1 << 12, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(maxIter=30, regParam=0.001, elasticNetParam=0.5, family="multinomial"),
    ]).fit(rows.filter(~held))
    foreign = notices.filter(held & (F.col("family") == UNKNOWN))
    passed = classify(foreign, model).select(F.when(F.col("guess") == UNKNOWN, 0.0).otherwise(F.col("probability")).alias("p"))
    limit = passed.agg(F.percentile("p", F.lit(1 - max_false_share))).first()[0] or 0.0
    return model, max(0.5, limit)


def licence_notices(docs: DataFrame, model: PipelineModel, min_probability: float, id_col: str = "doc_id",
                    text_col: str = "text", min_overlap: float = 0.75) -> DataFrame:
    """One row per paragraph that speaks of a licence or copyright, its wrapped lines joined. A
    paragraph of many words has a row for each mention instead, with the words around it.

    Returns id, paragraph (its number from 0), text, family, probability, overlap. A family
    is confirmed if the paragraph has at least ``min_overlap`` of the words of one of its
    templates; otherwise, or below ``min_probability``, it is "unknown". Null and empty
    texts have no notices; repeated documents give repeated rows.
    """
    lines = (docs.filter(F.col(text_col).rlike(NOTICE_PATTERN))  # most texts end here
             .select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, PARAGRAPH_END)).alias("paragraph", "text"))
             .withColumn("text", F.regexp_replace("text", LINE_WRAP, " "))
             .filter(F.col("text").rlike(NOTICE_PATTERN)))
    long = F.regexp_count("text", F.lit(r"\S+")) > sum(AROUND)
    windows = F.when(long, F.regexp_extract_all("text", F.lit(NOTICE_WINDOW), F.lit(0))).otherwise(F.array("text"))
    lines = lines.select("id", "paragraph", F.explode(windows).alias("text"))
    scored = classify(lines, model)
    overlaps = []
    for family, names in FAMILY_NAMES.items():
        shares = [F.lit(0.0)]
        for text in [*names, *FAMILY_TEXTS.get(family, [])]:
            template = F.array_distinct(_words(F.lit(text)))
            share = F.size(F.array_intersect("words", template)) / F.size(template)
            if family in SHORT_NAMES and text in names:
                share = F.when(F.col("text").rlike(CALLED.format(SHORT_NAMES[family])), share).otherwise(0.0)
            shares.append(share)
        overlaps.append(F.when(F.col("guess") == family, F.greatest(*shares)))
    overlap = F.coalesce(*overlaps, F.lit(0.0))
    sure = (F.col("probability") >= min_probability) & (F.col("overlap") >= min_overlap)
    return scored.withColumn("overlap", overlap).select(
        F.col("id").alias(id_col), "paragraph", "text", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"),
        "probability", "overlap")
