"""License scan: find license notices in documents, with built-in functions only.

Texts are compared by shingles of five words.  Every window of eight shingles
has two MinHash values, and one equal value (a band of one row) makes a template
a candidate.  One-line notices, too short for windows, are retrieved by any one
of their shingles.

Retrieval misses no edited notice that holds four fifths of a template's
shingles: a change inside a text takes at least four of them, so a stretch of at
least eight is left.  That is a whole window, and equal windows agree in every band.

Licenses of one family share most of their words.  Where a document could pass
for two of them, the shingles that only one of the two has decide.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import store

SHINGLE = 5
WINDOW = 8
#: One band for each of these numbers, which turn one hash into several by exclusive or.
#: None is 0, so that windows never meet single shingles.
MASKS = [0x14057B7EF767814F, 0x5851F42D4C957F2D]


def full_texts() -> list[tuple[str, str]]:
    """License ids and the terms of the licenses, from the files in ``notices``."""
    files = sorted(resources.files(__package__).joinpath("notices").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def gnu_headers(license_id: str, name: str, version: str) -> list[tuple[str, str]]:
    """What files under a GNU license say at their top: whole, and its core in both usual forms."""
    core = f"GNU {name} Public License as published by the Free Software Foundation"
    return [
        (license_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the {core}, either version {version} of the License, or (at your option) any later version."),
        (license_id, f"{core}, either version {version} of the License"),
        (license_id, f"{core}, version {version} of the License"),
    ]


def creative_commons(license_id: str, name: str) -> list[tuple[str, str]]:
    """The usual notice, and the sentence that opens the license itself."""
    return [
        (license_id, f"This work is licensed under a Creative Commons {name} 4.0 International License"),
        (license_id, f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License (\"Public License\")"),
    ]


#: License ids and notices that name or state them.
NOTICES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    *creative_commons("CC-BY-4.0", "Attribution"),
    *creative_commons("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    *creative_commons("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
    *creative_commons("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    *creative_commons("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    *creative_commons("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    *gnu_headers("AGPL-3.0", "Affero General", "3"),
    *gnu_headers("GPL-1.0", "General", "1"),
    *gnu_headers("GPL-2.0", "General", "2"),
    *gnu_headers("GPL-3.0", "General", "3"),
    *gnu_headers("LGPL-2.0", "Library General", "2"),
    *gnu_headers("LGPL-2.1", "Lesser General", "2.1"),
    *gnu_headers("LGPL-3.0", "Lesser General", "3"),
    ("MIT", "Distributed under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *full_texts(),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``license_id, text``."""
    rows = [F.struct(F.lit(i).alias("license_id"), F.lit(t).alias("text")) for i, t in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def shingles(df: DataFrame) -> DataFrame:
    """``df`` with ``text`` replaced by ``shingles``: hashes of five words in a row."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    last = F.size("_words") - SHINGLE
    hashed = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]),
    )
    return df.withColumn("_words", words).withColumn("shingles", hashed).drop("text", "_words")


def with_window_keys(df: DataFrame) -> DataFrame:
    """``df`` plus ``windows``: the distinct band keys of all windows of ``shingles``."""
    bands = {f"_band{i}": mask for i, mask in enumerate(MASKS)}

    def changed(mask: int) -> Column:
        return F.transform("shingles", lambda h: h.bitwiseXOR(F.lit(mask)))

    def lesser(band: str, reach: int) -> Column:
        return F.zip_with(band, F.slice(band, reach + 1, F.size(band)), lambda a, b: F.least(a, b))

    df = df.withColumns({b: changed(mask) for b, mask in bands.items()})
    reach = 1
    while reach < WINDOW:  # the least of twice as many shingles each time
        df = df.withColumns({b: lesser(b, reach) for b in bands})
        reach *= 2
    whole = F.greatest(F.size("shingles") - WINDOW + 1, F.lit(0))
    keys = F.array_distinct(F.concat(*[F.slice(b, 1, whole) for b in bands]))
    return df.withColumn("windows", keys).drop(*bands)


def fits_better(other: Column, match: Column) -> Column:
    """Whether a document that seems to hold two licenses holds ``other`` in place of ``match``.

    Only what one template has and the other lacks counts.  A document that
    states both licenses holds most of either's own shingles and keeps both.
    """

    def own(a: Column, b: Column) -> tuple[Column, Column]:
        wanted = F.size(F.array_except(a["wanted"], b["wanted"]))
        return wanted, wanted - F.size(F.array_except(a["held"], b["wanted"]))

    (wanted, lacking), (other_wanted, other_lacking) = own(match, other), own(other, match)
    return (
        (other["license_id"] != match["license_id"])
        & (2 * lacking > wanted)
        & ((2 * other_lacking <= other_wanted) | (other_lacking < lacking))
    )


def find_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8, most_broadcast: int = 2_000_000
) -> DataFrame:
    """``doc_id, license_id, containment`` for the licenses found in ``docs``.

    ``templates`` holds ``license_id`` and ``text``; several may share an id.
    ``containment`` is the largest share of a template's shingles that a document
    holds, ``threshold`` or more.  Templates of fewer than five words and null
    texts match nothing.  The templates' keys go to every task if there are up
    to ``most_broadcast``; beyond that, both sides are shuffled.
    """
    known = store(
        with_window_keys(shingles(templates.select("license_id", "text"))).withColumn(
            "template", F.monotonically_increasing_id()
        ),
        "license-templates",
    )
    template_keys = F.when(F.size("shingles") <= WINDOW, F.col("shingles")).otherwise(F.col("windows"))
    keys = store(known.select("template", F.explode(template_keys).alias("key")).distinct(), "license-keys")
    if keys.count() <= most_broadcast:
        keys = F.broadcast(keys)
    texts = docs.select("doc_id", "text")
    asked = with_window_keys(shingles(texts)).select("doc_id", F.explode(F.concat("shingles", "windows")).alias("key"))
    retrieved = store(
        asked.join(keys, "key").groupBy("doc_id").agg(F.collect_set("template").alias("templates")),
        "license-candidates",
    )
    wanted = known.select("template", "license_id", F.array_distinct("shingles").alias("wanted"))
    matches = (
        shingles(texts.join(retrieved, "doc_id"))
        .select("doc_id", "shingles", F.explode("templates").alias("template"))
        .join(wanted, "template")
        .select("doc_id", "license_id", "wanted", F.array_intersect("wanted", "shingles").alias("held"))
        .withColumn("containment", F.size("held") / F.size("wanted"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license_id", "containment", "wanted", "held")).alias("found"))
    )
    stated = F.filter("found", lambda match: ~F.exists("found", lambda other: fits_better(other, match)))
    return (
        matches.select("doc_id", F.explode(stated).alias("match"))
        .groupBy("doc_id", "match.license_id")
        .agg(F.max("match.containment").alias("containment"))
    )
