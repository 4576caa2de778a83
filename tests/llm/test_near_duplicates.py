"""MinHash near-duplicates and connected components against brute force."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from shelfjoin.llm import bitmaps
from shelfjoin.llm.components import component_ids
from shelfjoin.llm.minhash import _compare, near_duplicates, shingle_sets
from shelfjoin.llm.texts import byte_view


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, links) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_texts() -> dict[int, str | None]:
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  \n", "One two", "one TWO", "one two three", "x " * 30, "x " * 31, "É é", "é é"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):  # edited copies, some just beyond the limit
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 55))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    return dict(zip(ids, texts))


def test_shingle_hashes_tell_sets_apart():
    texts = ["ab", "a b", "b a", "", "a b c d e f", "A B C D E F", "a b c d e f f", "ab", None, "c"]
    hashes, offsets = shingle_sets(*byte_view(pa.array(texts)))
    found = [tuple(hashes[lo:hi]) for lo, hi in zip(offsets[:-1], offsets[1:])]
    for i, a in enumerate(texts):
        assert len(found[i]) == len(shingles(a))
        for j, b in enumerate(texts):
            assert (found[i] == found[j]) == (shingles(a) == shingles(b))


def test_components_and_sizes_equal_brute_force(spark):
    texts = made_texts()
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(texts, links)
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id long, text string, center string")
    got = near_duplicates(docs.repartition(5)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (5, "a b c")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3, True), (3, 3, True), (5, 3, False), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_reach_their_smallest_node(spark):
    rng = random.Random(1)
    names = rng.sample(range(5000), 700)
    links = [*zip(names[:400], names[1:400]), *((names[450], n) for n in names[451:]), (7001, 7001)]
    found = component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    expected = components({n for pair in links[:-1] for n in pair}, links[:-1])
    assert {r.node: r.component for r in found} == expected
    assert len(found) == len(expected)


def test_pairs_are_compared_from_their_whole_texts(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = {1: " ".join(words), 2: " ".join(words[2:]), 3: "one two", 4: "", 5: " ".join(words * 3)}
    pairs = [(a, b) for a in texts for b in texts]
    got = _compare(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    sets = {i: shingles(t) for i, t in texts.items()}
    assert sorted(map(tuple, got.collect())) == sorted((a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b])) for a, b in pairs)


def test_rows_are_chosen_by_number(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 70000, 1 << 33, (1 << 33) + 5]
    rows = spark.createDataFrame([(n, f"span {n}") for n in numbers for _ in range(2)] + [(None, "none")], "n long, span string")
    listed = spark.createDataFrame([(n,) for n in [*numbers[::2], 9, None]], "m long")
    found = bitmaps.where_listed(rows, F.col("n"), listed)
    assert found.columns == ["n", "span"] and sorted(r.n for r in found.collect()) == sorted(numbers[::2] * 2)
    assert bitmaps.where_listed(rows, F.col("n"), listed.where("false")).count() == 0


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, "seven")], "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
        last_join = next(line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
        assert "rightHint=(strategy=broadcast)" in last_join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
