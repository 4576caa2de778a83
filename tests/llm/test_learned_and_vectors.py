"""Quality network on held-out texts, vector links against brute force, and the pipeline."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfjoin.llm import cap_neardup, quality_classifier, queries
from shelfjoin.llm.queries import tokenizer_file
from shelfjoin.sources.tables import table


def test_network_separates_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, root).collect() if r.held_out and labels.get(r.doc_id) is not None]
    right = [r.predicted == labels[r.doc_id] for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) >= 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, "x" * 200_000), (None, "text")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 0), (3, 1), (5, None), (9, 1)], "doc_id long, quality int")
    net = quality_classifier.fit(docs, labels)
    assert quality_classifier.score(docs, net).count() == 5
    assert quality_classifier.keep_good(docs, net, 0.0).count() == 5
    assert quality_classifier.fit(docs, labels.limit(0)) is None
    assert {r.score for r in quality_classifier.score(docs, None).collect()} == {1.0}
    assert quality_classifier.score(docs.limit(0), net).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    made = []
    for _ in range(60):
        center = rng.standard_normal(32)
        made += [(center + rng.standard_normal(32) * rng.choice([0.02, 0.15])).tolist() for _ in range(rng.integers(1, 9))]
    made += [made[3], made[3], [2 * x for x in made[5]], [0.0] * 32, None, [], [math.nan] * 32, [math.inf] + [1.0] * 31,
             [None] + [1.0] * 31, [1.0] * 5, [1e300] * 5]
    ids = random.Random(1).sample(range(9999), len(made))
    frame = spark.createDataFrame([(i, v, "u") for i, v in zip(ids, made)],
                                  "vec_id long, embedding array<double>, unit string")
    got = {r.vec_id: r for r in cap_neardup.link_vectors(frame).collect()}

    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        v = np.array(v) / max(map(abs, v))
        return v / np.linalg.norm(v)

    units = [unit(v) for v in made]
    links = {(a, b) for a in range(len(made)) for b in range(len(made)) if a != b and units[a] is not None
             and units[b] is not None and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.9}
    assert len(got) == len(made)
    found = sum(r.n_links for r in got.values())
    assert found <= len(links) and found >= 0.97 * len(links)
    for a, b in links:
        if units[a] @ units[b] > 0.97:
            assert got[ids[a]].component_id == got[ids[b]].component_id
    for i, u in zip(ids, units):
        assert u is not None or (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert cap_neardup.link_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 32, 64])
@pytest.mark.parametrize("n_vectors", [1000, 50_000, 1_000_000])
def test_pairs_at_the_least_cosine_share_a_filter_in_tables_of_any_size(size, n_vectors):
    rng = np.random.default_rng(3)
    one, other = rng.standard_normal((2, 200, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= one * (one * other).sum(axis=1, keepdims=True)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    filters = cap_neardup.Filters(size, n_vectors)
    passed = zip(filters.passed(one), filters.passed(0.9 * one + math.sqrt(0.19) * other))
    assert sum(len(np.intersect1d(a, b)) > 0 for a, b in passed) >= 0.95 * len(one)


def test_pipeline_stages_hand_on_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    pieces = corpus_pipeline.pack_sequences(spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == before


def test_pipeline_drops_copies_that_share_just_over_80_percent(spark):
    words = [f"w{i}" for i in range(55)]
    edited = [*words[:25], "other", *words[26:]]  # shares 46 of 56 shingles
    docs = spark.createDataFrame([(4, " ".join(edited)), (2, " ".join(words)), (3, "w1 w2 w3")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {2, 3}


def test_pipeline_keeps_one_row_of_a_group_whatever_the_ids(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(5, one), (5, one), (7, one), (None, two), (None, two), (5, three), (8, three), (2, three), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(5, one), (None, two), (2, three), (None, None)], key=str)


def test_packed_sequences_decode_to_the_kept_documents(spark, data_root):
    docs = table(spark, os.path.join(data_root, "sf0.001"), "documents").limit(60)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    stream = np.frombuffer(b"".join(p.ids for p in pieces), "<u4")
    assert [p.sequence_id * 2048 + p.offset for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
    texts = np.split(stream, np.flatnonzero(stream == 1) + 1)[:-1]  # id 1 closes each document
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = [tokenizer.decode(ids[:-1].tolist(), skip_special_tokens=False) for ids in texts]
    assert sorted(got) == sorted(r.text or "" for r in docs.collect())


def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    good = table(spark, root, "documents").join(table(spark, root, "labels").where("quality = 1"), "doc_id").first()
    rows = [(1, good.text, 7), (1, good.text, 7), (None, good.text, 8), (2, None, 9), (3, "", 9), (None, None, None), (4, good.text * 40, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, root)
    assert kept.columns == docs.columns and kept.where(f"length(text) = {len(good.text)}").collect() == [(1, good.text, 7)]
    for frame in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            out = stage(spark, frame, root)
            assert out.count() <= frame.count() or name == "packing"
