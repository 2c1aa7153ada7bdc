"""Licences of files: texts and headers compared with known ones, and inheritance from the nearest directory above.

All work is done by DataFrame functions inside the JVM.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.materialize import broadcast_if_small, checkpointed

# Wordings by which common licences are stated, as (SPDX identifier, text).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: Parts of a text without any of these words are not compared.
NOTICE_WORDS = (
    r"(?i)\b(?:licen[cs]ed?|redistribution|permission\W+is\W+hereby|permission\W+to\W+use|public\W+domain|creative\W+commons|cc[ -](?:by|0))\b"
)
SENTENCE_END = r"(?<=[.!?])\s+(?=[A-Z])"
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--|\"\"\"|\.\.)"
TAG = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$"
MIN_COSINE = 0.75
#: Long texts share their common words by chance, so more than LONG_WORDS words must agree better.
LONG_WORDS = 60
MIN_LONG_COSINE = 0.9


def _known_texts() -> list[tuple[str, str]]:
    """Notices and full licence texts, as (SPDX identifier, text)."""
    folder = resources.files("termweave.llm") / "license_texts"
    full = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    # nearly all of the Affero licence is the text of GPL-3.0 under its own name
    full["AGPL-3.0"] = re.sub(r"(?i)(GNU) (General Public License)", r"\1 Affero \2", full["GPL-3.0"])
    return NOTICES + sorted(full.items())


def _parts(text: Column) -> Column:
    """What may state a licence in a text: all of it, its comments, paragraphs, sentences and lines, without comment marks."""
    marked = F.regexp_replace(text, COMMENT_MARK, "\u0001")
    comments = F.split(F.regexp_replace(marked, "(?m)^(\u0001[^\n]*)\n(?=\u0001)", "$1 "), "\n")
    plain = F.translate(marked, "\u0001", " ")
    paragraphs = F.split(plain, r"\n\s*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END)))
    every = F.concat(F.array(plain), comments, paragraphs, sentences, F.split(plain, rf"\n|{SENTENCE_END}"))
    return F.array_distinct(F.filter(every, lambda part: part.rlike(NOTICE_WORDS)))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _stated(files: DataFrame) -> DataFrame:
    """The licence stated in each file: path, license, cosine."""
    spark = files.sparkSession
    texts = F.array(*(F.struct(F.lit(i).alias("known"), F.lit(name).alias("license"), F.lit(t).alias("text")) for i, (name, t) in enumerate(_known_texts())))
    known = spark.range(1).select(F.inline(texts))
    known = checkpointed(known.select("known", "license", F.explode(_words("text")).alias("word")).groupBy("known", "license", "word").count())
    # most files state nothing and are passed over by one scan
    found = files.where(F.col("text").rlike(NOTICE_WORDS)).select("path", F.explode(_parts(F.col("text"))).alias("part"))
    found = found.withColumn("key", F.xxhash64("part"))
    # equal parts of many files are compared once
    parts = found.groupBy("key").agg(F.first("part").alias("part"))
    counts = checkpointed(parts.select("key", F.explode(_words("part")).alias("word")).groupBy("key", "word").count())

    n_files = files.count()
    wanted = checkpointed(counts.select("word").union(known.select("word")).distinct())
    spread = files.select(F.explode(F.array_distinct(_words("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("files"))
    idf = F.log((1 + F.lit(n_files)) / (1 + F.coalesce("files", F.lit(0)))) + 1
    rarity = broadcast_if_small(checkpointed(wanted.join(spread, "word", "left").select("word", idf.alias("idf"))))

    def weighted(rows: DataFrame) -> DataFrame:
        return rows.join(rarity, "word").withColumn("weight", F.col("count") * F.col("idf"))

    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    vectors = weighted(known)
    vectors = vectors.join(vectors.groupBy("known").agg(norm.alias("norm")), "known")
    vectors = checkpointed(vectors.select("known", "license", "word", (F.col("weight") / F.col("norm")).alias("share")))
    weights = weighted(counts)
    norms = weights.groupBy("key").agg(norm.alias("norm"), F.sum("count").alias("n_words"))
    common = weights.join(F.broadcast(vectors), "word").groupBy("key", "known", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scores = common.join(norms, "key").withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 6))
    enough = F.when(F.col("n_words") > LONG_WORDS, MIN_LONG_COSINE).otherwise(MIN_COSINE)
    best = scores.where(F.col("cosine") >= enough).groupBy("key").agg(F.max(F.struct("n_words", "cosine", "license")).alias("best"))
    stated = found.select("path", "key").join(broadcast_if_small(checkpointed(best)), "key").select("path", "best")

    tag = F.regexp_extract("text", TAG, 1)
    sure = F.struct(F.lit(2**62).alias("n_words"), F.lit(1.0).alias("cosine"), tag.alias("license"))
    tagged = files.where(tag != "").select("path", sure.alias("best"))
    # the longest part that agrees with a known text says most
    stated = stated.unionByName(tagged).groupBy("path").agg(F.max("best").alias("best"))
    return stated.select("path", "best.license", "best.cosine")


def find_licenses(files: DataFrame) -> DataFrame:
    """Add license, cosine and stated_in to files given by ``path`` and ``text``.

    A file has the licence that its SPDX tag names, or else that of the known licence text or notice which
    the file, or a comment, paragraph, sentence or line of it, agrees with by the cosine of TF-IDF vectors;
    the longest such part counts.  Document frequencies come from all files.
    Otherwise it inherits that of the nearest directory above it, its own included, that holds a
    licence file (LICENSE, COPYING or NOTICE) with a known licence; several in one directory, as
    of a project under a choice of licences, are all given, sorted and joined by commas, each with its first path
    in ``stated_in``.  ``stated_in`` is the path the licence comes from, and ``cosine`` is null if it is inherited.  Files
    without either, with a null path, or with neither text nor licence above get nulls.  Columns with
    the new names are replaced.
    """
    files = files.drop("license", "cosine", "stated_in")
    stated = checkpointed(_stated(files))
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licence_files = stated.where(F.col("path").rlike(LICENCE_FILE)).groupBy(directory.alias("above"), "license").agg(F.min("path").alias("path"))
    # no more entries than there are known licences
    all_of = F.array_sort(F.collect_list(F.struct("license", "path")))
    above = licence_files.groupBy("above").agg(all_of.alias("all")).select(
        "above", F.struct(F.array_join("all.license", ", ").alias("license"), F.array_join("all.path", ", ").alias("path")).alias("from")
    )
    # every directory once, with itself and all directories above it
    directories = files.where("path is not null").select(directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    levels = directories.select("directory", F.explode(F.array_distinct(chain)).alias("above"))
    nearest = levels.join(above, "above").groupBy("directory").agg(F.max_by("from", F.length("above")).alias("from"))
    own = stated.select(F.struct("path", "license", "cosine").alias("own"))
    files, nearest = files.alias("files"), nearest.alias("nearest")
    rows = files.join(own.alias("stated"), F.col("files.path") == F.col("stated.own.path"), "left")
    rows = rows.join(nearest, F.regexp_replace("files.path", "/?[^/]*$", "") == F.col("nearest.directory"), "left")
    return rows.select(
        "files.*",
        F.coalesce("stated.own.license", "nearest.from.license").alias("license"),
        F.col("stated.own.cosine").alias("cosine"),
        F.coalesce("stated.own.path", "nearest.from.path").alias("stated_in"),
    )
