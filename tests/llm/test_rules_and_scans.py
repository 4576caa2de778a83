"""Quality ledger, license scan and URL verdicts against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from shelfjoin.llm import license_scan, quality_rules
from shelfjoin.llm.url_filter import judge_urls

WORD = re.compile("[^\x20\x09-\x0d]+")


def measured(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    made = [None, "", " \n\t ", "word", "a " * 8, "a " * 9, "été #1 " * 40, "x\x0by\x0cz\n\n\nx", "one " * 5000]
    for _ in range(300):
        made.append("".join(rng.choices(["a ", "b ", "c\n", "d\n", "\n", "#", "!", "É", "long "], k=rng.randint(0, 60))))
    return made


def test_ledger_equals_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, failed string")
    for row in quality_rules.rule_ledger(docs).collect():
        n = n_words, _, _, _, repeated = measured(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == n, texts[row.doc_id]
        base = n_words < 20 or 100 * repeated > 30 * n_words
        assert bool(row.failed & quality_rules.rule_mask(quality_rules.BASE)) == base


def test_ablations_count_what_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (2,), (3,), (4,)], "failed long")
    got = {(r.policy, r.rule): (r.n_failed, r.n_only_this) for r in quality_rules.ablations(ledger).collect()}
    assert got["base", "few_words"] == (3, 2) and got["base", "repeated_words"] == (2, 1)
    assert got["v1", "symbols"] == (1, 1) and got["v1", "long_words"] == (0, 0)


def test_phrases_and_templates(spark):
    rows = [(1, "Under the MIT-License and the mit license."), (2, None), (3, ""), (4, "mit licenses, the Kapache"),
            (5, "GNU General\nPublic License; apache license"), (6, "Text. All rights reserved."),
            (7, "rights are reserved for all"), (8, "Licensed under CC BY-NC 4.0."), (8, "x"), (9, "été " * 9000)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, labels string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
                 for r in license_scan.scan_licenses(docs).collect())
    assert sorted(got, key=str) == sorted([
        (1, 8, 2, 2, 6, "mit", "mit"), (2, 0, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""),
        (4, 4, 0, None, None, "", ""), (5, 6, 2, 1, 4, "apache,gpl", "apache,gpl"),
        (6, 4, 0, None, None, "", "proprietary"), (7, 5, 0, None, None, "", "proprietary"),
        (8, 7, 0, None, None, "", "cc"), (8, 1, 0, None, None, "", ""), (9, 9000, 0, None, None, "", "")], key=str)


def test_notices_wrapped_over_lines(spark):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated",
             "/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided",
             "# This Source Code Form\r\n# is subject to the terms\r\n# of the Mozilla\r\n# Public License, v. 2.0.",
             "All rights\n\nreserved", "# All rights\n#\n# reserved", "All rights.\nReserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert got == {0: "mit", 1: "bsd", 2: "mpl", 3: "", 4: "", 5: ""}


def test_block_join_equals_comparing_every_template(spark):
    rng = random.Random(4)
    vocabulary = sorted({w for t in license_scan.TEMPLATES for w in t.split()})
    texts = {}
    for i in range(200):
        words = rng.choice(list(license_scan.TEMPLATES)).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[i] = " ".join(words + rng.choices(vocabulary, k=rng.randint(0, 4)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in license_scan.scan_licenses(docs, phrases={"no such words": "none"}).collect():
        words = set(texts[row.doc_id].split())
        found = {label for t, label in license_scan.TEMPLATES.items()
                 if len(words & set(t.split())) >= license_scan.THRESHOLD * len(set(t.split()))}
        assert row.labels == ",".join(sorted(found))


def test_url_verdicts(spark):
    cases = [("https://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://example.net/de", "example.net", "/de", "net/", "block"), ("http://x.net", "x.net", "", None, "allow"),
             ("http://casino.example.org/de/", "casino.example.org", "/de/", None, "block"),
             ("http://free-hosting.org/a", "free-hosting.org", "/a", None, "allow"),
             ("http://free.bets.org/a", "free.bets.org", "/a", None, "block"),
             ("http://freebets.org/a", "freebets.org", "/a", None, "allow"),
             ("http://spam.org/fr/#q", "spam.org", "/fr/", "org/fr/", "allow"), (None, "", "", None, "allow"),
             ("no scheme", "", "", None, "allow"), ("http://notexample.com/de/x", "notexample.com", "/de/x", None, "allow"),
             ("http://example.com/de/x", "example.com", "/de/x", "example.com/de/", "block")]
    pages = spark.createDataFrame([(i, c[0], "y") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.rule_ledger(docs).count() == license_scan.scan_licenses(docs).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
