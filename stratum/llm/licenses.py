"""Find licence notices: exact phrases, and text blocks that contain a notice template.

The second part is an exact set-similarity join.  A text is cut into overlapping
blocks twice as long as a template, whatever its line breaks.  A block matches if it
holds at least :data:`CONTAINMENT` of the template's distinct words.  Words are
ordered by their frequency over all blocks, rarest first, so only a template's few
rarest words have to be looked up; the words' places in that order rule out most
pairs before the sets are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import stored, table

# Label of each phrase.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Usual wording of licence notices, with the label of the licence.
NOTICES = [
    ("agpl", "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("agpl", "work is licensed under the GNU Affero General Public License"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("lgpl", "work is licensed under the GNU Lesser General Public License"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
]
# Licences whose notices are those of the GPL but for this word (or their label).  They are
# equally long, so they meet in the same blocks; a block with the word is not labelled gpl.
VARIANTS = {"agpl": "affero", "lgpl": "lesser"}
CONTAINMENT = 0.9

# Words are runs of ASCII letters, digits and non-ASCII characters.
_IN = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_WORD = rf"[{_IN}]+"
_GAP = rf"[^{_IN}]+"
# (?i) ignores the case of ASCII letters only.
_PHRASE = rf"(?i)(?<![{_IN}])(?:{'|'.join(_GAP.join(p.split()) for p in PHRASES)})(?![{_IN}])"


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD))


def _phrase_label(found: Column) -> Column:
    out = F.lit(None).cast("string")
    for phrase, label in PHRASES.items():
        out = F.when(found.rlike(f"(?i)^{phrase.split()[0]}"), label).otherwise(out)
    return out


def notice_templates() -> list[tuple[int, str, list[str], int, int]]:
    """Number, label, distinct words, least overlap and length in words of each notice."""
    out = []
    for number, (label, text) in enumerate(NOTICES):
        found = re.findall("[0-9a-z]+", text.lower())
        tokens = sorted(set(found))
        out.append((number, label, tokens, math.ceil(CONTAINMENT * len(tokens) - 1e-9), len(found)))
    return out


def telling_words(length: int | None = None) -> list[str]:
    """Words of which every match holds one: more of each notice (of a length) than a match may lack."""
    return sorted(
        {
            word
            for _, _, tokens, least, n in notice_templates()
            if length in (None, n)
            for word in sorted(tokens, key=len, reverse=True)[: len(tokens) - least + 1]
        }
    )


def notice_blocks(words: Column) -> Column:
    """Blocks ``length, tokens`` of a text's lower-case words that may match a notice of that length.

    Blocks are two lengths long and start one length apart, so each notice lies in one as a whole.
    """

    def of_length(length: int) -> Column:
        alike = [t for t in notice_templates() if t[4] == length]
        vocabulary = F.array(*map(F.lit, sorted({w for t in alike for w in t[2]})))
        telling = F.array(*map(F.lit, telling_words(length)))
        least = min(t[3] for t in alike)
        starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(length))
        tokens = F.transform(starts, lambda at: F.array_intersect(F.slice(words, at, F.lit(2 * length)), vocabulary))
        enough = F.filter(tokens, lambda t: (F.size(t) >= least) & F.arrays_overlap(t, telling))
        return F.transform(enough, lambda t: F.struct(F.lit(length).alias("length"), t.alias("tokens")))

    return F.concat(*map(of_length, sorted({t[4] for t in notice_templates()})))


def matching_notices(blocks: DataFrame) -> DataFrame:
    """``_row, label, score`` of every pair of block and notice template that meets the threshold.

    ``blocks`` has ``_row`` (whose block it is), ``_block`` (its number in the row), ``length``
    (of the templates it is for) and ``tokens``, the distinct words it shares with any of them.
    """
    spark = blocks.sparkSession
    templates = F.broadcast(  # one row per notice in NOTICES
        spark.createDataFrame(notice_templates(), "notice int, label string, words array<string>, least int, length int")
    )
    # The global order: rarest word first, then alphabetical.
    counts = blocks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    ranked = templates.withColumn("token", F.explode("words")).join(counts, "token", "left")
    place = F.row_number().over(Window.partitionBy("notice").orderBy(F.coalesce("n", F.lit(0)), "token"))
    ordered = ranked.withColumn("place", place)
    prefix = ordered.filter(F.col("place") <= F.size("words") - F.col("least") + 1)
    pairs = (
        blocks.withColumn("token", F.explode("tokens"))
        .join(F.broadcast(prefix.drop("n")), ["token", "length"])  # at most one row per word of NOTICES
        # From this word on, template and block must still be long enough to reach the overlap:
        # words in rarer places are either shared already or missing.
        .groupBy("_row", "_block", "notice")
        .agg(
            F.first("label").alias("label"),
            F.first("least").alias("least"),
            F.first("words").alias("words"),
            F.first("tokens").alias("tokens"),
            F.min("place").alias("place"),
        )
        .filter(F.least(F.size("words") - F.col("place") + 1, F.size("tokens")) >= F.col("least"))
    )
    overlap = F.size(F.array_intersect("tokens", "words"))
    score = (overlap / F.size("words")).alias("score")
    variant = F.col("label").isin(*VARIANTS)
    named = F.lit(False)
    for label, word in VARIANTS.items():
        named = named | ((F.col("label") == label) & F.arrays_overlap("tokens", F.array(F.lit(word), F.lit(label))))
    family = F.when(variant, "gpl").otherwise(F.col("label")).alias("family")
    return (
        pairs.filter((overlap >= F.col("least")) & (~variant | named))
        .select("_row", "_block", family, F.struct(variant.alias("variant"), score, "label").alias("match"))
        .groupBy("_row", "_block", "family")
        .agg(F.max("match").alias("match"))
        .select("_row", "match.label", "match.score")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns ``doc_id``; ``n_words``; ``n_base``, all places of :data:`PHRASES`;
    ``first_word`` and ``last_word``, their smallest and largest start (null if none);
    ``base_labels``; ``labels``, with those of matching notices too (both distinct,
    sorted, comma-joined); ``score``: 1 with a phrase, else the best containment of a
    notice, else 0.

    Null texts are empty: no words, no labels.  Repeated rows give repeated rows; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    may_match = text.rlike(rf"(?i)(?<![{_IN}])(?:{'|'.join(telling_words())})(?![{_IN}])")
    scanned = stored(
        docs.select(
            "doc_id",
            _count(text).cast("long").alias("n_words"),
            F.when(text.rlike(_PHRASE), F.regexp_extract_all(text, F.lit(_PHRASE), F.lit(0))).alias("found"),
            F.when(text.rlike(_PHRASE), F.split(text, _PHRASE)).alias("around"),
            F.when(may_match, F.split(F.lower(text), _GAP)).alias("words"),
        ).select(
            F.monotonically_increasing_id().alias("_row"),
            "doc_id",
            "n_words",
            "found",
            _count(F.element_at("around", 1)).cast("long").alias("first_word"),
            (F.col("n_words") - _count(F.element_at("around", -1)) - _count(F.element_at("found", -1)))
            .cast("long")
            .alias("last_word"),
            F.when(F.col("words").isNotNull(), notice_blocks(F.col("words"))).alias("blocks"),
        )
    )
    blocks = scanned.select("_row", F.posexplode("blocks").alias("_block", "block")).select("_row", "_block", "block.*")
    notices = (
        matching_notices(blocks)
        .groupBy("_row")
        .agg(F.collect_set("label").alias("more"), F.max("score").alias("best"))
    )
    base = F.array_distinct(F.transform(F.coalesce("found", F.array().cast("array<string>")), _phrase_label))
    labels = F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))
    return scanned.join(notices, "_row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("found").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def licenses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, tables_dir, "documents"))
