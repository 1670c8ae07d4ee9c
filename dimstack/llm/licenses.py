"""License notices in running text, found by voting on diagonals.

Every pair of neighbouring words of every text is hashed and joined to the
places where the same pair stands in a license template.  A match at text
position ``i`` and template position ``p`` votes for the diagonal ``i - p``: a
notice that stands in the text unchanged puts all its votes on one diagonal.
Inserted or missing words shift the rest of it a little, so votes of
neighbouring diagonals are added up, less the pairs that such an edit breaks,
and a span counts when enough of the template is found in it.  Words that tell
licenses apart must be the same in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstack.llm.tables import ascii_lower, key_filter, mark_possible, row_key, stored, text_digest

#: Phrases that name a license family wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices, headers and grants, and the license that they state.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "creative commons attribution 4 0 international license": "cc-by-4.0",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "creative commons attribution sharealike license 4 0": "cc-by-sa-4.0",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier gpl 2 0": "gpl-2.0",
    "spdx license identifier gpl 3 0": "gpl-3.0",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier agpl": "agpl",
    "spdx license identifier bsd": "bsd",
    "spdx license identifier mpl 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 2 of the license or at your option any later version": "gpl-2.0",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2.0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Part of a notice's word pairs that must be found, less for those of at least so
#: many pairs, and how many words may be inserted or missing between two parts of it.
COVERAGE, LONG, LONG_COVERAGE, SHIFT = 0.9, 20, 0.75, 3
#: Words that tell one license or version from another.
TELLING = (
    r"^([0-9]+|nc|sa|nd|non|noncommercial|commercial|share|sharealike|noderivs|noderivatives|no|"
    r"lesser|library|affero|gnu|apache|mit|mozilla|cc|creative|gpl|lgpl|agpl|bsd|mpl)$"
)


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every pair of neighbouring words of every template."""
    rows = [
        (text, label, text in PHRASES, len(text.split()) - 1, place, *pair)
        for text, label in [*PHRASES.items(), *NOTICES.items()]
        for place, pair in enumerate(zip(text.split(), text.split()[1:]))
    ]
    schema = "template string, label string, phrase boolean, pairs int, place int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("first", "second"))


def telling_words(words: Column) -> Column:
    return F.filter(words, lambda word: word.rlike(TELLING))


def text_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def license_spans(docs: DataFrame) -> DataFrame:
    """Places of phrases and notices in ``docs`` (``row_key``, ``text``), once
    for rows that share a key: ``row_key``, ``label``, ``phrase`` (true
    for :data:`PHRASES`), ``start`` and ``end`` (words, from 0, end included),
    ``coverage`` (found part of the template)."""
    # Explode the pairs themselves, so that no row carries the words of its text.
    # The outer form keeps Spark from testing the list's size first, which would
    # split every text twice.
    pairs = F.transform(F.array(text_words(F.col("text"))), lambda words: F.transform(
        words, lambda word, i: F.struct(i.alias("i"), word.alias("word"), F.get(words, i + 1).alias("next"))))[0]
    pairs = docs.select("row_key", F.inline_outer(pairs)).withColumn("hash", F.xxhash64("word", "next"))
    known = F.broadcast(template_pairs(docs.sparkSession))  # a few hundred rows, whatever the corpus
    same = (pairs["hash"] == known["hash"]) & (pairs["word"] == known["first"]) & (pairs["next"] == known["second"])
    place = F.struct("row_key", "template", (F.col("i") - F.col("place")).alias("diagonal"))
    votes = (
        pairs.join(known, same)
        .groupBy(place.alias("at"), "label", "phrase", "pairs")
        # One bit for each place of a template, which all have fewer than 64: repeated rows vote once.
        .agg(F.expr("bit_count(bit_or(shiftleft(1L, place)))").alias("votes"), F.min("i").alias("start"), (F.max("i") + 1).alias("end"))
        .select("at.*", "label", "phrase", "pairs", "votes", "start", "end")
    )
    votes = stored(votes.where("NOT phrase OR votes = pairs"), "license-votes")

    along = Window.partitionBy("row_key", "template").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True)).cast("int")
    enough = F.when(F.col("pairs") >= LONG, LONG_COVERAGE).otherwise(COVERAGE) * F.col("pairs")
    notices = (
        votes.where("NOT phrase")
        .withColumn("opens", opens)
        .withColumn("band", F.sum("opens").over(along))
        .groupBy("row_key", "template", "label", "phrase", "pairs", "band")
        .agg(
            F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"),
            (F.count("*") - 1 + F.greatest(F.lit(0), F.min_by("diagonal", "start") - F.max_by("diagonal", "end"))).alias("broken"),
        )
        .where((F.col("votes") + F.col("broken") >= enough) & (2 * F.col("votes") >= F.col("pairs")))
        .where(F.col("end") - F.col("start") <= F.col("pairs") + F.greatest(F.lit(SHIFT), F.floor(F.col("pairs") * (1 - LONG_COVERAGE))))
    )
    notices = stored(notices, "license-notices")
    # The words that tell licenses apart are read from the texts with a notice.
    found = mark_possible(docs, "row_key", key_filter(notices, "row_key")).where("possible").dropDuplicates(["row_key"])
    found = found.select("row_key", text_words(F.col("text")).alias("words")).join(notices, "row_key")
    span = F.slice("words", F.col("start") + 1, (F.col("end") - F.col("start") + 1).cast("int"))
    notices = found.where(telling_words(span) == telling_words(F.split("template", " ")))
    columns = ["row_key", "label", "phrase", "start", "end", F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("coverage")]
    return votes.where("phrase").select(*columns).unionByName(notices.select(*columns))


def license_scan(docs: DataFrame) -> DataFrame:
    """Licenses that each text names or grants.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a null
    text counts as empty.  Returns one row per row, also where a ``doc_id`` is
    null or repeated:
    ``doc_id``, ``n_words``, ``n_base`` (places of :data:`PHRASES`),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels`` (those of notices too; sorted,
    comma-joined, empty if none), ``score`` (best coverage of a template, 0 if
    none counts).  An empty table gives no rows."""
    docs = docs.select("doc_id", row_key(text_digest()).alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    base = F.col("phrase")
    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = license_spans(docs).groupBy("row_key").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    sizes = docs.select("doc_id", "row_key", F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD)).cast("long").alias("n_words"))
    return sizes.join(found, "row_key", "left").drop("row_key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
