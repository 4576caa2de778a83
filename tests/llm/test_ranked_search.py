"""Ranked search equals scoring every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfjoin.llm import queries, ranked_search
from shelfjoin.sources.tables import table


def terms_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(ranked_search.TERM, lower)


def score_all(docs: list, items: list, k: int = 50) -> list:
    """(item, rank, document, score) by trying every document; ``docs`` and ``items`` are (id, text)."""
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    counted = [(i, c) for i, c in counted if c]
    wanted: dict = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms_of(text))
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in terms}
        scored = []
        for i, c in counted:
            length = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 20 * length)) for t in terms if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)]
    return out


def by_text(rows) -> list:
    return sorted(map(tuple, rows), key=str)


def test_all_benchmark_items_equal_scoring_everything(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs, items = ([tuple(r) for r in table(spark, root, name).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert by_text(queries.best_documents(spark, root).collect()) == by_text(score_all(docs, items))


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    texts = ["Red fox", "red FOX fox", "red fox", None, "", "  ...", "Été été", "ÉTÉ", "fox " * 3000, "red fox", "a-b_c 9"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(2, "red fox"), (None, "red fox"), (None, None)]
    items = [(1, "the red fox"), (2, None), (3, ""), (4, "été"), (5, "B c 9!"), (1, "c"), (None, "fox"), (6, "absent")]
    monkeypatch.setattr(ranked_search, "BLOCK", 2)
    table_of = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string").withColumn("rank", F.lit("x"))
    for k in (1, 3, 50):
        got = ranked_search.rank_documents(table_of(docs, "doc_id"), table_of(items, "item_id"), k)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert by_text(got.collect()) == by_text(score_all(docs, items, k))
    nothing = table_of(docs, "doc_id").limit(0)
    assert ranked_search.rank_documents(nothing, table_of(items, "item_id")).count() == 0
    assert ranked_search.rank_documents(table_of(docs, "doc_id"), table_of(items, "item_id").limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_index_finds_the_best_and_opens_few(seed):
    rng = np.random.default_rng(seed)
    n_docs, n_terms = 5000, 12
    holds = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1)) ** 3
    term, doc = np.nonzero(holds)
    impact = (rng.pareto(2, len(term)) * 100).astype(np.int64) + 1
    scores = np.zeros(n_docs, np.int64)
    np.add.at(scores, doc, impact)
    found, got = ranked_search.Index(n_docs, term, doc, impact).search(np.arange(n_terms), 10)
    least = np.sort(scores)[-10]
    assert sorted(found) == np.flatnonzero(scores >= least).tolist() and (scores[found] == got).all()
