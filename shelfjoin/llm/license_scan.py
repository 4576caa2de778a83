"""Find license notices in whole texts: fixed phrases, and blocks that nearly hold a template.

A text block is a sentence, which may be wrapped over several lines; a line without
words ends it too.  It matches a template when it has at least
THRESHOLD of the template's distinct words.  This is an exact set-similarity join:
words are ordered by their frequency over all documents, rarest first; a matching
block must share one of the few first words of the template, so blocks are joined
with templates on those alone, and filters on length and position drop what cannot
reach the threshold before the sets are compared.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, split_words

# Everything but ASCII letters, ASCII digits and non-ASCII characters separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BLOCK_END = rf"\n[{SEPARATORS}]*\n|(?<=[.!?;])\s+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version": "apache",
    "this work is licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by": "cc",
    "this work is licensed under a creative commons attribution license": "cc",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "proprietary",
}
THRESHOLD = 0.9


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _strings(values) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _places(words: Column, phrase: str, label: str) -> Column:
    """All (label, start) where the words of one phrase stand one after another."""
    parts = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == parts[0]
        for k, part in enumerate(parts[1:], 1):
            here = here & (F.get(words, i + k) == part)
        return F.when(here, F.struct(F.lit(label).alias("label"), i.cast("long").alias("start")))

    return F.filter(F.transform(words, start), lambda place: place.isNotNull())


def word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` with its rarest word first, by the number of documents that hold a word.

    Only one count per vocabulary word reaches the driver.
    """
    words = split_words(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS)
    counts = {r.word: r.n for r in docs.select(F.explode(F.array_intersect(words, _strings(vocabulary))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """License labels of every document, one row each.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the
    fixed phrases stand; ``labels`` adds those of matching templates; ``score`` is
    1 with a phrase, else the highest share of a template found, or 0.  NULL and
    empty texts have no words and no labels.  Repeated rows each give a row; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    sets = {t: sorted(set(t.split())) for t in templates}
    order = word_order(docs, sorted({w for words in sets.values() for w in words}))
    rank = {w: i for i, w in enumerate(order)}
    prefixes = []
    for template, words in sets.items():
        need = math.ceil(threshold * len(words) - 1e-9)
        for at, word in enumerate(sorted(words, key=rank.get)[:len(words) - need + 1]):
            prefixes.append((word, at, words, need, templates[template]))
    first_words = sorted({p[0] for p in prefixes}, key=rank.get)
    of_interest = _strings(sorted({*first_words, *(p.split()[-1] for p in phrases)}))

    text = F.coalesce("text", F.lit(""))
    # Sentences that hold a template's first word, as template words, rarest first.
    blocks = F.filter(F.transform(F.split(text, BLOCK_END), lambda block: F.array_intersect(
        _strings(order), split_words(_lower(block), SEPARATORS))), lambda b: F.arrays_overlap(b, _strings(first_words)))
    scanned = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        let(split_words(F.lower(text), SEPARATORS), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.when(F.arrays_overlap(words, of_interest), F.struct(
                let(split_words(_lower(text), SEPARATORS), lambda w: F.concat(
                    *[_places(w, phrase, label) for phrase, label in phrases.items()])).alias("places"),
                blocks.alias("blocks"))).alias("found"))).alias("s"),
    ).select("doc_id", "row", "s.n_words", F.coalesce("s.found.places", F.array().cast(
        "array<struct<label:string,start:bigint>>")).alias("places"), F.col("s.found.blocks").alias("blocks"))

    index = docs.sparkSession.createDataFrame(
        prefixes, "word string, at int, template array<string>, need int, label string")
    words = (scanned.withColumn("block", F.explode_outer("blocks"))
             .select("*", F.posexplode_outer("block").alias("place", "word")).join(F.broadcast(index), "word", "left"))
    # What a pair can share before and after its common word bounds what it shares in all.
    most = F.least("at", "place") + F.least(F.size("template") - F.col("at"), F.size("block") - F.col("place"))
    shared = F.when((F.size("block") >= F.col("need")) & (most >= F.col("need")),
                    F.size(F.array_intersect("block", "template")))
    matches = (words.withColumn("shared", shared).withColumn("hit", F.col("shared") >= F.col("need"))
               .groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", "n_words", "places")],
                                   F.collect_set(F.when(F.col("hit"), F.col("label"))).alias("found"),
                                   F.max(F.when(F.col("hit"), F.col("shared") / F.size("template"))).alias("share")))
    starts, base = F.col("places.start"), F.array_sort(F.array_distinct("places.label"))
    return matches.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "found")), ",")
        .alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
