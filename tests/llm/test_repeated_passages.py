"""Cutting repeated passages equals looking up every stretch of words."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from shelfjoin.llm import queries
from shelfjoin.llm.repeated_passages import WINDOW, remove_repeats
from shelfjoin.sources.tables import table


def cut_slowly(docs: list) -> list:
    """The rows of ``remove_repeats`` for (id, text), from a dictionary of all stretches."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    first: dict = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            stretch = tuple(words[k:k + WINDOW])
            first[stretch] = min(first.get(stretch, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            if first[tuple(words[k:k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def check(spark, docs: list) -> None:
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("seeds", F.lit("x"))
    assert sorted(map(tuple, remove_repeats(frame).collect()), key=str) == sorted(cut_slowly(docs), key=str)


def test_passages_shared_in_every_way(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") for _ in range(n))
    passage, long = words(40), words(3000)
    cut = passage.split()
    docs = [passage, f"{words(5)} {passage}\n{words(9)}", " ".join(cut[:13]), " ".join(cut[:12]), " ".join(cut[3:17] + cut[20:34]),
            f"{words(3)} {' '.join(cut[10:23])} {words(3)}", passage.upper(), passage.replace(" ", "\t\n "), f"{passage} {passage}",
            long, long + " end", "start " + long, None, "", "  ", "one", "same " * 30, "same " * 14, "été " * 13 + passage]
    rows = [(i, t) for i, t in enumerate(docs)]
    rows += [(2, docs[2]), (1, docs[1]), (4, passage), (None, passage), (None, None), (-5, " ".join(cut[25:]))]
    check(spark, rows)


def test_few_words_repeat_everywhere(spark):
    rng = random.Random(5)
    check(spark, [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))) for i in range(150)])


def test_delivered_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = [tuple(r) for r in table(spark, root, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.documents_without_repeats(spark, root).collect())) == sorted(cut_slowly(docs))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
