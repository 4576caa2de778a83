"""The similarity join equals the brute-force join."""

from __future__ import annotations

import random
from fractions import Fraction


from shelfjoin.functions import text as T
from shelfjoin.operators.simjoin import BLOCK, _signatures, _texts, similar_row_pairs, similar_text_pairs


def _brute(spark, left, right, threshold=T.DEFAULT_THRESHOLD):
    a = spark.createDataFrame([(x,) for x in left], "a string").distinct()
    b = spark.createDataFrame([(x,) for x in right], "b string").distinct()
    return {(r.a, r.b) for r in a.join(b, T.similar("a", "b", threshold)).collect()}


def _fast(spark, left, right, threshold=T.DEFAULT_THRESHOLD, bounded=False):
    a = spark.createDataFrame([(x,) for x in left], "t string")
    b = spark.createDataFrame([(x,) for x in right], "t string")
    got = similar_text_pairs(a, b, "t", "t", threshold, bounded_vocabulary=bounded)
    return {(r.left_text, r.right_text) for r in got.collect()}


def _variants(rng, n):
    words = ["salt", "roads", "night", "ferry", "glass", "orchard", "winter", "maps", "tin", "lanterns", "a"]
    out = []
    for _ in range(n):
        w = " ".join(rng.choice(words) for _ in range(rng.randint(1, 4)))
        if rng.random() < 0.5:
            w = w + rng.choice(["s", "", "!", " the"])
        if rng.random() < 0.3 and len(w) > 3:
            i = rng.randrange(len(w) - 1)
            w = w[:i] + w[i + 1] + w[i] + w[i + 2:]
        out.append(w)
    return out + [None, "", "!!!"]


def test_matches_brute_force_raw_text(spark):
    rng = random.Random(7)
    left, right = _variants(rng, 120), _variants(rng, 120)
    for threshold in (Fraction(9, 10), Fraction(1, 2)):
        assert _fast(spark, left, right, threshold) == _brute(spark, left, right, threshold)


def test_matches_brute_force_clean_keys(spark):
    rng = random.Random(11)
    left = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 12))) for _ in range(150)]
    right = [x + rng.choice(["", "a", "s"]) for x in left[:100]] + ["packmyboxwithfivedozenliquorjugss"]
    left.append("packmyboxwithfivedozenliquorjugs")
    assert _fast(spark, left, right, bounded=True) == _brute(spark, left, right)


def test_row_pairs_keep_every_row(spark):
    a = spark.createDataFrame([(1, "night ferry"), (2, "night ferry"), (3, None)], "id long, t string")
    b = spark.createDataFrame([(10, "Night Ferry"), (11, "nightferry")], "id long, t string")
    b2 = b.withColumnRenamed("id", "id2")
    got = similar_row_pairs(a, b2, "id", "id2", "t", "t")
    assert sorted((r.id, r.id2) for r in got.collect()) == [(1, 10), (2, 10)]


def test_plan_has_no_nested_loop(spark):
    a = spark.createDataFrame([("abc",)], "t string")
    plan = similar_text_pairs(a, a, "t", "t")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_texts_that_merely_share_a_word_hardly_meet(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    texts = spark.createDataFrame([(f"{word()} Xylophonist {word()}",) for _ in range(300)], "t string")
    parts = _signatures(_texts(texts, "t"), T.trigrams("text"), T.DEFAULT_THRESHOLD).select("tid", "apart", "part")
    met = parts.join(parts.withColumnRenamed("tid", "other"), ["apart", "part"]).where("tid < other")
    assert met.count() < 300


def test_rows_of_a_very_frequent_text_all_pair(spark):
    a = spark.range(3).selectExpr("id", "'night ferry' AS t")
    b = spark.range(2 * BLOCK + 7).selectExpr("id AS id2", "'Night Ferry' AS t")
    got = similar_row_pairs(a, b, "id", "id2", "t", "t")
    assert got.count() == got.distinct().count() == 3 * (2 * BLOCK + 7)


def test_texts_and_rows_are_never_gathered_on_the_driver(spark):
    a = spark.createDataFrame([(i, f"Night Ferry {i % 9}") for i in range(40)], "id long, t string")
    got = similar_row_pairs(a, a.withColumnRenamed("id", "id2"), "id", "id2", "t", "t")
    assert len(got.collect()) >= 40
    assert "BroadcastHashJoin" not in got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
