"""Licences of files: notices inside them, and licence files in the directories above them.

A window as long as a template moves over the words near a possible notice, whatever line they are on, and is compared with the
template by the cosine of their TF-IDF vectors, so that words around a notice do not hide it.  A file without a notice of its own takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize

_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)

#: Usual notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software under the terms of the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0. Creative Commons Attribution-ShareAlike 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated this work to the public domain under CC0 1.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
]
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES} | {"BSD-2-Clause"})]

#: Words near one of these are compared.
_HINT = r"(?i)licen[cs]e|permission\W+(is|to)\b|redistribution\W+and\W+use|public\W+domain|spdx|creative\W+commons|\bcc\W?(by|0)"
_WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def _vectors() -> tuple[dict[str, float], list[tuple[int, str, int, dict[str, float]]]]:
    """The idf of each word of the templates, and (template, license, number of words, normalized TF-IDF vector)."""
    texts = [re.findall(_WORD, text.lower()) for _, text in TEMPLATES]
    holding = Counter(word for words in texts for word in set(words))
    idf = {word: math.log((len(texts) + 1) / (n + 0.5)) for word, n in holding.items()}
    rows = []
    for i, words in enumerate(texts):
        vector = {word: n * idf[word] for word, n in Counter(words).items()}
        norm = math.hypot(*vector.values())
        rows.append((i, TEMPLATES[i][0], len(words), {word: x / norm for word, x in vector.items()}))
    return idf, rows


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def _notices(files: DataFrame, similarity: float) -> DataFrame:
    """Files with notices: (doc_id, path, chars, best)."""
    idf, rows = _vectors()
    templates = files.sparkSession.createDataFrame(rows, "template int, license string, n int, vector map<string,double>")
    known, unknown = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair)), F.lit(math.log(2.0 * len(rows) + 2))

    # Parts overlap by the longest template, so that each window lies within one.
    longest = max(n for _, _, n, _ in rows)
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    hinted = files.where(F.col("text").rlike(_HINT)).select("doc_id", "path", F.length("text").alias("chars"), words.alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - longest - 1, F.lit(0)), F.lit(longest))
    cut = F.transform(starts, lambda i: F.struct(i.alias("part"), F.slice("all", i + 1, 2 * longest).alias("words")))
    parts = hinted.select("doc_id", "path", "chars", F.explode(cut).alias("p")).select("doc_id", "path", "chars", "p.*")
    parts = parts.where(F.array_join("words", " ").rlike(_HINT)).withColumn("idf", F.transform("words", lambda w: F.coalesce(known[w], unknown)))
    parts = materialize(parts, "notices")

    # No window is more similar than the part of the template's vector whose words are there at all.
    present = F.map_values(F.map_filter("vector", lambda word, _: F.array_contains("words", word)))
    pairs = parts.join(F.broadcast(templates), _total(F.transform(present, lambda x: x * x)) >= similarity * similarity - 1e-9)
    gains = pairs.withColumn("gain", F.zip_with("words", "idf", lambda word, x: x * F.coalesce(F.col("vector")[word], F.lit(0.0)))).drop("vector")
    windows = gains.select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("n") + 1, F.lit(1)))).alias("at"))

    def window(column: str) -> Column:
        return F.slice(column, F.col("at"), F.col("n"))

    # Repeated words only lengthen a window's vector, so they are counted last.
    product = _total(window("gain"))
    likely = windows.where(product >= similarity * F.sqrt(_total(F.transform(window("idf"), lambda x: x * x))) - 1e-9)
    squares = F.zip_with(window("words"), window("idf"), lambda word, x: x * x * F.size(F.filter(window("words"), lambda other: other == word)))
    scored = likely.select("doc_id", "path", "chars", "part", "template", "license", "at", F.size(window("words")).alias("n"), (product / F.sqrt(_total(squares))).alias("similarity"))
    best = F.min(F.struct((-F.round("similarity", 6)).alias("s"), "license", "at", "n")).alias("w")
    found = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "path", "chars", "part", "template").agg(best)
    return found.groupBy("doc_id", "path", "chars").agg(F.min(F.struct("w.s", "w.license")).alias("best"))


def scan_licenses(files: DataFrame, similarity: float = 0.7) -> DataFrame:
    """Find the licence of every row of ``files`` (doc_id, path, text).

    Returns doc_id, path, license, similarity, origin and inherited_from.  ``origin`` is "notice" for a
    notice in the text, "inherited" for the licence of a directory above (``inherited_from``), or null with no licence.
    Only files called LICENSE, LICENCE, COPYING or NOTICE pass their licence on.  If several fit,
    the most similar wins, then the first identifier.  Null and empty texts and null paths have no notice;
    files with a null path inherit nothing.  Null and repeated ids are kept, other columns ignored.
    """
    notices = _notices(files, similarity)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    is_license_file = F.col("path").rlike(r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$")
    by_directory = notices.where("path IS NOT NULL").where(is_license_file).groupBy(directory.alias("directory")).agg(F.min("best").alias("theirs"))

    # Directories, not files, look for the nearest licence above them.
    above = F.transform(
        F.sequence(F.lit(0), F.size(F.split("directory", "/"))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.array_join(F.slice(F.split("directory", "/"), F.lit(1), n), "/")),
    )
    directories = files.where("path IS NOT NULL").select(directory.alias("directory")).distinct()
    nearest = (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("up"))
        .join(by_directory.withColumnRenamed("directory", "up"), "up")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("up").alias("depth"), "up", "theirs")).alias("near"))
    )
    own = notices.select(F.col("doc_id").alias("d"), F.col("path").alias("p"), F.col("chars").alias("c"), "best")
    rows = files.select("doc_id", "path", F.length("text").alias("chars"), directory.alias("directory"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("path").eqNullSafe(F.col("p")) & (F.col("chars") == F.col("c"))
    found = rows.join(own, same, "left").join(nearest, "directory", "left")
    inherits = F.col("best").isNull() & F.col("near").isNotNull()
    return found.select(
        "doc_id", "path",
        F.coalesce("best.license", "near.theirs.license").alias("license"),
        (-F.coalesce("best.s", "near.theirs.s")).alias("similarity"),
        F.when(F.col("best").isNotNull(), "notice").when(inherits, "inherited").alias("origin"),
        F.when(inherits, F.col("near.up")).alias("inherited_from"),
    )
