"""Find the licence of every file, its own or that of the nearest directory above it.

Each line of a file is compared with short notices of well-known licences by the cosine of
their TF-IDF vectors, with document frequencies counted over all lines of all files. A file
that has no notice of its own takes the licence of a licence file in its directory or, failing
that, in the nearest directory above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from augur.llm.frames import map_batches, pick, stored
from augur.llm.hashing import ALPHANUMERIC, blocks, buffers, word_hashes

#: Usual notices, by SPDX identifier; "Proprietary" stands for reserved rights.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("Proprietary", "All rights reserved"),
]
LEAST_COSINE = 0.7
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|copyright)([^/]*)$"


def _lines(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of known word (-1: another), line and row of each word, and byte bounds of the lines.

    Lines are numbered through the column.
    """
    data, offsets = buffers(texts)
    bounds = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
    known, starts, rows, at = [], [], [], 0
    for block in blocks(texts, ALPHANUMERIC):
        hashes = block.hashes()
        place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        known.append(np.where(words[place] == hashes, place, -1))
        starts.append(block.starts + at)
        rows.append(block.rows)
        at += len(block.data)
    known, starts, rows = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (known, starts, rows))
    return known, np.searchsorted(bounds, starts, side="right") - 1, rows, bounds


def find_notices(files: DataFrame, path: str = "path", text: str = "text", notices=None,
                 least: float = LEAST_COSINE) -> DataFrame:
    """The best match of each file's lines with the notices.

    Returns per input row ``path``, ``licence`` (null below ``least``), ``cosine`` of the best
    line (0 without words) and ``notice``, that line where it is a match.
    """
    notices = notices or NOTICES
    files = pick(files, path=path, text=text)
    hashes, bounds = word_hashes(pa.array([n for _, n in notices]), ALPHANUMERIC)
    words = np.unique(hashes)

    def to_frequencies(batches):
        for batch in batches:
            known, lines, _, _ = _lines(batch["text"], words)
            pairs = np.unique((lines * len(words) + known)[known >= 0]) % len(words)
            counts = np.append(np.bincount(pairs, minlength=len(words)), len(np.unique(lines)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words) + 1)), pa.array(counts)], ["word", "n"])

    seen = dict(map_batches(files, to_frequencies, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    total = seen.get(len(words), 0)
    # Words that no notice has weigh like the rarest ones.
    weights = np.log((total + 2) / (np.array([seen.get(i, 0) for i in range(len(words))]) + 1))
    rarest = np.log(total + 2)
    table = np.zeros((len(words), len(notices)))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        np.add.at(table[:, i], np.searchsorted(words, hashes[a:b]), 1)
    table *= weights[:, None]
    table /= np.linalg.norm(table, axis=0)
    names = [n for n, _ in notices]

    def to_matches(batches):
        for batch in batches:
            n = len(batch)
            known, lines, rows, bounds = _lines(batch["text"], words)
            used, first = np.unique(lines, return_index=True)
            line = np.searchsorted(used, lines)
            pairs, times = np.unique((line * len(words) + known)[known >= 0], return_counts=True)
            place, word = pairs // len(words), pairs % len(words)
            value = times * weights[word]
            square = (np.bincount(place, value ** 2, len(used))
                      + np.bincount(line[known < 0], minlength=len(used)) * rarest ** 2)
            cosine = np.stack([np.bincount(place, value * table[word, i], len(used)) for i in range(len(names))], 1)
            cosine /= np.sqrt(np.maximum(square, 1e-12))[:, None]
            best = cosine.max(1) if len(used) else np.zeros(0)
            row = rows[first]
            order = np.lexsort((-np.arange(len(used)), best, row))
            last = order[np.flatnonzero(np.append(row[order][1:] != row[order][:-1], True))] if len(used) else order
            score, licence, notice = np.zeros(n), [None] * n, [None] * n
            score[row[last]] = np.minimum(best[last], 1)
            data, _ = buffers(batch["text"])
            for i in last[best[last] >= least].tolist():
                licence[row[i]] = names[int(cosine[i].argmax())]
                a, b = bounds[used[i]], bounds[used[i] + 1]
                notice[row[i]] = data[a:b].tobytes().decode().strip()
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(licence, pa.string()), pa.array(score),
                                              pa.array(notice, pa.string())], ["path", "licence", "cosine", "notice"])

    return map_batches(files, to_matches, "path string, licence string, cosine double, notice string")


def file_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Licence of every file.

    Returns per input row ``path``, ``licence``, ``cosine``, ``notice`` and ``inherited_from``: the path of
    the licence file that a licence comes from, null for a file's own. Of several licence
    files in a directory the best match counts, then the first path. Files without text have no
    notice and inherit; a null path inherits nothing. Repeated rows stay. Other columns are ignored.
    """
    own = stored(find_notices(files, path, text), "notices")
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    own = own.withColumn("folder", parent)
    given = (own.where(F.col("licence").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
             .groupBy("folder").agg(F.min_by(F.struct("licence", "path"), F.struct(-F.col("cosine"), "path")).alias("g"))
             .select(F.col("folder").alias("above"), "g"))
    # Directories are few next to files, so the joins along paths run over them.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    nearest = (own.where("licence is null and folder is not null").select("folder").distinct()
               .select("folder", F.explode(above).alias("s")).select("folder", "s.*").join(given, "above")
               .groupBy("folder").agg(F.max_by("g", "depth").alias("g")))
    missing = F.col("licence").isNull()
    return own.join(nearest, "folder", "left").select(
        F.col("path").alias(path), F.when(missing, F.col("g.licence")).otherwise(F.col("licence")).alias("licence"),
        "cosine", "notice", F.when(missing, F.col("g.path")).alias("inherited_from"))

