"""License notices in documents, found by MinHash bands over overlapping windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.text import folded_words, let, shingles
from orderlake.operators.snapshots import stage_table

GNU = (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Lesser General", "2.1"),
       ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"))
#: License identifiers and names by which notices refer to them, after "under the" or "terms of the".
NAMES = (
    ("MIT", "MIT License"), ("MIT", "MIT Licence"), ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    *((f"{short}-{version}", f"{gnu}{short}{form}{version.removesuffix('.0')}") for short, _, version in GNU
      for gnu in ("", "GNU ") for form in (" version ", " v", " ", "v")),
)
TAGS = ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-2.0", "BSL-1.0", "GPL-2.0", "GPL-3.0",
        "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "Unlicense", "Zlib")
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
#: Passages of license texts and file headers.  Where licenses share most of their text, the
#: passage is one that only its own license has.
PASSAGES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19"),
    *((f"{short}-{version}", f"terms of the GNU {long} Public License as published by the Free Software Foundation, either "
                             f"version {version.removesuffix('.0')} of the License, or")
      for short, long, version in GNU),
)
#: License identifiers and the wordings by which a text says that it is under them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *((license, f"{before} the {name}") for license, name in NAMES for before in ("under", "terms of")),
    # of eight words at most, so that the version must agree too
    *((f"{short}-{version}", f"{'the ' * (version != '2.1')}GNU {long} Public License{form}{version.removesuffix('.0')}")
      for short, long, version in GNU for form in (" version ", " v", " ")),
    *((tag, f"SPDX-License-Identifier: {tag}") for tag in TAGS),
    *((f"CC-{short}-{version}", notice) for short, name in CREATIVE_COMMONS
      for version, region in (("4.0", "International"), ("3.0", "Unported"))
      for notice in (f"Creative Commons {name} {version} {region}", f"under CC {short} {version}",
                     f"under a CC {short} {version}", f"under the CC {short} {version}",
                     f"SPDX-License-Identifier: CC-{short}-{version}")),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *PASSAGES,
)
SHINGLE = 5
#: One-row bands.  A window is twice as long as the notice, so a whole notice shares at least a
#: sixth of their shingles with it and meets it in some band with a probability of 1 - (5/6)^64,
#: over 0.99999.
BANDS = 64
#: Notices are reference data; this many are compared by value within one expression.
MOST_TEMPLATES = 10_000


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as (license, notice)."""
    return spark.createDataFrame(list(NOTICES), "license STRING, notice STRING")


def _bands(own: Column) -> Column:
    """The least value of the shingles under each of ``BANDS`` hash functions."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(own, lambda one: F.xxhash64(one, band))).alias("least")))


def find_licenses(docs: DataFrame, templates: DataFrame, min_containment: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text_hash, license, word, containment): the license notices each document holds.

    ``templates`` has columns license and notice.  Words are compared in lower case without
    punctuation.  Each text is cut into overlapping windows twice as long as a notice, a notice
    length apart, so every notice lies whole in a window.  Windows and notices that agree in a
    MinHash band are compared exactly: at least ``min_containment`` of the notice's five-word
    shingles must be in the window.  ``word`` is where the best such window begins; there is
    one row per document text and license.  A notice of fewer than five words must be found word
    for word, and ``word`` is its place.

    Two notices can only agree in a band through a shingle they share, so texts and windows
    without any shingle of a notice are passed over before they are hashed.  NULL and empty
    texts and notices match nothing.
    """
    notice = folded_words(F.col("notice"))
    own = F.coalesce(*[F.when(F.size(notice) == length, shingles(notice, length)) for length in range(1, SHINGLE)],
                     shingles(notice, SHINGLE))
    rows = templates.select("license", own.alias("own"), F.size(notice).alias("length")).where(
        F.col("length") > 0).distinct().limit(MOST_TEMPLATES + 1).collect()
    if len(rows) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} license notices")
    short, rows = [row for row in rows if row["length"] < SHINGLE], [row for row in rows if row["length"] >= SHINGLE]
    spark = docs.sparkSession
    lengths = sorted({row["length"] for row in rows})

    def wanted(some: list) -> Column:
        return F.array(*[F.lit(one) for one in sorted({one for row in some for one in row["own"]})]).cast("array<bigint>")

    signed = spark.createDataFrame([(number, *row) for number, row in enumerate(rows)],
                                   "template INT, license STRING, own ARRAY<BIGINT>, length INT")
    # at most MOST_TEMPLATES times BANDS short rows, so windows meet them without a shuffle
    known_bands = F.broadcast(signed.select("template", "length", F.explode(_bands(F.col("own"))).alias("band")))

    text = F.col(text_column)
    none = F.array().cast("array<struct<license:string,word:int>>")

    def phrases(length: int) -> Column:
        """The short notices of this length that the text holds, with their places."""
        some = [row for row in short if row["length"] == length]
        return let(shingles(folded_words(text), length), lambda runs: F.when(
            F.arrays_overlap(runs, wanted(some)), F.filter(F.array(*[F.struct(
                F.lit(row["license"]).alias("license"),
                (F.array_position(runs, F.lit(row["own"][0]).cast("bigint")) - 1).cast("int").alias("word")) for row in some]),
                lambda one: one["word"] >= 0)).otherwise(none))

    holding = stage_table(
        docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"),
                    shingles(folded_words(text), SHINGLE).alias("all"),
                    F.concat(none, *map(phrases, sorted({row["length"] for row in short}))).alias("phrases"))
        .where(F.arrays_overlap("all", wanted(rows)) | (F.size("phrases") > 0)), "license-texts")
    phrased = holding.select("id", "text_hash", F.explode("phrases").alias("one")).select(
        "id", "text_hash", "one.license", "one.word", F.lit(1.0).alias("containment"))

    def windows(length: int) -> Column:
        own = wanted([row for row in rows if row["length"] == length])
        return F.filter(F.transform(F.sequence(F.lit(0), F.size("all") - 1, F.lit(length)), lambda start: F.struct(
            F.lit(length).alias("length"), start.alias("word"),
            F.slice("all", start + 1, 2 * length - SHINGLE + 1).alias("inside"))),
            lambda window: F.arrays_overlap(window["inside"], own))

    cut = holding.select("id", "text_hash", F.explode(F.concat(
        F.array().cast("array<struct<length:int,word:int,inside:array<bigint>>>"), *map(windows, lengths))).alias("window"))
    banded = cut.select("id", "text_hash", "window.*", F.explode(_bands(F.col("window.inside"))).alias("band"))
    retrieved = (banded.join(known_bands, ["length", "band"])
                 .select("id", "text_hash", "template", "word", "inside").distinct()
                 .join(signed.select("template", "license", "own"), "template"))
    share = let(F.array_distinct("own"), lambda own: F.size(F.array_intersect(own, F.col("inside"))) / F.size(own))
    return (retrieved.withColumn("containment", share).where(F.col("containment") >= min_containment)
            .select("id", "text_hash", "license", "word", "containment").union(phrased)
            .groupBy(F.col("id").alias(id_column), "text_hash", "license")
            .agg(F.max(F.struct("containment", (-F.col("word")).alias("back"))).alias("best"))
            .select(id_column, "text_hash", "license", (-F.col("best.back")).alias("word"), "best.containment"))
