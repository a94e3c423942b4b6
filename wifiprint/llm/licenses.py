"""Search of documents for known licence texts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.tables import read_table, saved

#: Notices that name a licence, and the openings of licence texts.
LICENSES = {
    "MIT notice": "Released under the MIT License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": "Unless required by applicable law or agreed to in writing, software distributed under the License "
    "is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "All rights reserved": "All rights reserved.",
    "MIT name": "MIT License",
    "MIT tag": "SPDX-License-Identifier: MIT",
    "Apache-2.0 tag": "SPDX-License-Identifier: Apache-2.0",
    "BSD-2-Clause tag": "SPDX-License-Identifier: BSD-2-Clause",
    "BSD-3-Clause tag": "SPDX-License-Identifier: BSD-3-Clause",
    "GPL-2.0 tag": "SPDX-License-Identifier: GPL-2.0",
    "GPL-3.0 tag": "SPDX-License-Identifier: GPL-3.0",
    "MPL-2.0 tag": "SPDX-License-Identifier: MPL-2.0",
    "CC-BY-4.0 tag": "SPDX-License-Identifier: CC-BY-4.0",
    "CC-BY-NC-4.0 tag": "SPDX-License-Identifier: CC-BY-NC-4.0",
    "CC-BY-SA-4.0 tag": "SPDX-License-Identifier: CC-BY-SA-4.0",
}

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Share of a licence's shingles that must stand in one place of a document.
CONTAINMENT = 0.8

#: Shingles in a text window, and how far apart windows start. A licence of at least 23 shingles
#: holds a whole window wherever it stands; shorter ones are looked up by single shingles.
_WINDOW, _STEP = 16, 8
#: There are two bands of one MinHash each: the smallest and the largest hash of a window.
#: Template windows (of 32 bytes) that are broadcast, at most. Beyond, the join shuffles.
_MOST_BROADCAST = 200_000
#: Hashes of template windows that documents are filtered by beforehand, at most.
_MOST_LISTED = 2_000


def _bound(value: Column, body: object) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Words without case and punctuation; the first and last may be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _shingles(words: Column) -> Column:
    """A hash of the five words that start at each word; at the end, of those that are left."""
    return _bound(
        words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, SHINGLE_WORDS))))
    )


def _runs(words: Column, size: int) -> Column:
    """A hash of the ``size`` words, fewer than a shingle has, that start at each word. Their number
    is hashed too, so that no shingle at the end of a text equals it."""
    return F.transform(words, lambda x, i: F.xxhash64(F.lit(size), x, *(F.get(words, i + k) for k in range(1, size))))


def _window_keys(shingles: Column, pick: Callable[[Column], Column], best: Callable[..., Column]) -> Column:
    """The MinHash of each window of a document, from those of its halves."""
    starts = F.sequence(F.lit(1), F.size(shingles), F.lit(_STEP))
    halves = F.transform(starts, lambda i: pick(F.slice(shingles, i, _STEP)))
    return _bound(halves, lambda h: F.transform(h, lambda x, i: best(x, F.get(h, i + 1))))


def _keys(shingles: Column) -> Column:
    """All shingles of a document, then the MinHashes of its windows, band after band."""
    return F.concat(
        shingles, _window_keys(shingles, F.array_min, F.least), _window_keys(shingles, F.array_max, F.greatest)
    )


def _template_windows(templates: DataFrame) -> DataFrame:
    """The MinHashes of all windows of each template, or its single shingles if it is short. One of
    fewer words than a shingle has the hash of them all, and their number as ``run``."""
    words = F.array_remove(_words(F.col("text")), "")
    run = F.xxhash64(F.size(words), *(F.get(words, F.lit(k)) for k in range(SHINGLE_WORDS - 1)))
    runs = templates.where(F.size(words).between(1, SHINGLE_WORDS - 1)).select(
        "license", F.array(run).alias("wanted"), F.lit(1).alias("length"), F.size(words).alias("run"), run.alias("key")
    )
    whole = F.size(words) - (SHINGLE_WORDS - 1)
    rows = templates.where(whole > 0).select("license", F.slice(_shingles(words), F.lit(1), whole).alias("s"))
    rows = saved(rows.select("license", "s", F.array_distinct("s").alias("wanted"), F.size("s").alias("length")), "license_shingles")
    start = F.explode(F.sequence(F.lit(1), F.col("length") - (_WINDOW - 1)))
    window = F.slice("s", F.col("start"), _WINDOW)
    short = rows.where(F.col("length") < _WINDOW + _STEP - 1).withColumn("keys", F.col("s"))
    long = rows.where(F.col("length") >= _WINDOW + _STEP - 1).withColumn("start", start)
    long = long.withColumn("keys", F.array(F.array_min(window), F.array_max(window))).drop("start")
    windows = short.unionByName(long).select("license", "wanted", "length", F.lit(0).alias("run"), F.explode("keys").alias("key"))
    return windows.unionByName(runs).distinct()


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Licence texts in documents: ``doc_id``, ``license``, ``containment`` and ``first_word`` (from 0).

    ``templates`` holds ``license`` names and their ``text``. A licence is found where at least 0.8 of
    its distinct runs of five words stand together, within its own length to either side. Each
    document is cut into overlapping windows of 16 such runs; their MinHash bands
    retrieve templates, of which all windows are indexed, so an unchanged licence is always
    retrieved. All runs of words then decide. Short notices are retrieved by single runs. Templates
    of fewer than five words are found where all their words stand in a row.

    One row is returned per document and licence, for the best place, the first among equals.
    Case, punctuation and line breaks do not matter. A null text has no words, a null ``doc_id`` is
    kept, and repeated rows give one result. Other columns are ignored.
    """
    index = saved(_template_windows(templates), "license_windows")
    size = index.count()
    sizes = sorted(r["run"] for r in index.where("run > 0").select("run").distinct().collect())
    runs = lambda words: F.concat(F.array().cast("array<long>"), *(_runs(words, n) for n in sizes))
    if size <= _MOST_BROADCAST:
        index = F.broadcast(index)
    if size <= _MOST_LISTED:
        # Spares nearly all documents the join below, which finds the same without this.
        listed = F.array(*(F.lit(r["key"]) for r in index.select("key").distinct().collect())).cast("array<long>")
        keys = _bound(_words(F.col("text")), lambda words: F.concat(_bound(_shingles(words), _keys), runs(words)))
        docs = docs.where(F.arrays_overlap(keys, listed))
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    rows = words.select(
        "doc_id",
        _shingles(F.col("words")).alias("s"),
        (F.get("words", F.lit(0)) == "").cast("int").alias("skip"),
        runs(F.col("words")).alias("runs"),
    )
    windows = rows.select("doc_id", "s", "skip", F.posexplode_outer(F.concat(_keys(F.col("s")), "runs")).alias("entry", "key"))
    in_band, band = F.col("entry") - F.size("s"), F.ceil(F.size("s") / _STEP).cast("int")
    at = (
        F.when(in_band < 0, F.col("entry"))
        .when(in_band < 2 * band, F.pmod(in_band, band) * _STEP)
        .otherwise(F.pmod(in_band - 2 * band, F.size("s")))
    )
    found = windows.join(index, "key").withColumn("at", at)
    place = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    near = F.slice("s", place + 1, F.col("at") - place + F.col("length") + _WINDOW)
    share = F.size(F.array_intersect("wanted", near)) / F.size("wanted")
    start = place + F.array_position(F.transform(near, lambda x: F.array_contains("wanted", x)), True) - 1
    whole = F.col("run") > 0
    share, start = F.when(whole, F.lit(1.0)).otherwise(share), F.when(whole, F.col("at")).otherwise(start)
    return (
        found.select("doc_id", "license", share.alias("containment"), (start - F.col("skip")).cast("long").alias("first_word"))
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word"))
    )


def license_table(spark: SparkSession, licenses: Mapping[str, str] = LICENSES) -> DataFrame:
    return spark.createDataFrame(list(licenses.items()), "license string, text string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices and texts that documents hold, and where."""
    return find_licenses(read_table(spark, folder, "documents"), license_table(spark))
