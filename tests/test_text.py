"""Scalar expressions: keys, trigram similarity, containment, masks and Soundex."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfjoin.functions import text as T


def _one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_trigram_golden_cases(spark):
    cases = [
        ("cat", "cat", 4, 4, True),
        ("word", "two words", 4, 11, False),
        ("Stone, Ada", "Ada Stone", 10, 10, True),
        ("stoneada", "adastone", 4, 14, False),
        ("ab cd ef", "ab cd ef a", 9, 10, False),  # exactly 0.9 is not above 0.9
        ("packmyboxwithfivedozenliquorjugs", "packmyboxwithfivedozenliquorjugss", 32, 35, True),
    ]
    rows = _one(spark, [(a, b) for a, b, *_ in cases], "a string, b string",
                T.shared_count(T.trigrams("a"), T.trigrams("b")).alias("shared"),
                T.similarity("a", "b").alias("sim"), T.similar("a", "b").alias("above"))
    for (a, b, shared, union, above), r in zip(cases, rows):
        assert r.shared == shared, (a, b)
        assert abs(r.sim - shared / union) < 1e-12
        assert r.above is above


def test_similarity_nulls_and_empty(spark):
    rows = _one(spark, [(None, "x"), ("", "x"), ("!!", "x")], "a string, b string",
                T.similarity("a", "b").alias("s"), T.similar("a", "b").alias("ok"))
    assert rows[0].s is None and rows[0].ok is False
    assert rows[1].s == 0.0 and rows[2].s == 0.0


def test_keys(spark):
    rows = _one(spark, [("  The Glass Orchard. ",), ("Évora & Co",), ("!!!",), (None,)], "t string",
                T.alnum_key("t").alias("a"), T.lower_trim_key("t").alias("l"), T.no_punct_key("t").alias("p"))
    assert rows[0].a == "theglassorchard" and rows[0].l == "the glass orchard." and rows[0].p == "the glass orchard"
    assert rows[1].a == "voraco" and rows[1].l == "évora & co" and rows[1].p == "évora  co"
    assert rows[2].a == "" and rows[2].p == ""
    assert rows[3].a is None and rows[3].l is None


def test_strip_matches_python(spark):
    # Made-up text with tabs, no-break and ideographic spaces around it.
    raw = "\t  x y 　\r"
    assert _one(spark, [(raw,)], "s string", T.strip("s").alias("s"))[0].s == raw.strip()


def test_ilike_contains_wildcards(spark):
    rows = _one(spark, [("['Ada Stone']", "ADA STONE"), ("['Ada Stone']", "A_a%one"), ("['Ada Stone']", None),
                        (None, "x"), ("['Ada Stone']", ""), ("abc", "a\\bc"), ("xA\\b", "a\\B"), ("a\\\\nb", "\\\\n")],
                "h string, n string", T.ilike_contains("h", "n").alias("c"))
    assert [r.c for r in rows] == [True, True, False, False, True, False, True, True]


def test_numeric_ratings_and_dates(spark):
    vals = ["0", "10", "7.5", "9.0", " 7", "8 ", "n/a", "NaN", "-1", "10/10", "５", "", None, "7.", ".5"]
    rows = _one(spark, [(v,) for v in vals], "v string", T.is_numeric_rating("v").alias("n"),
                T.rating_value("v").alias("x"))
    assert [r.n for r in rows] == [True, True, True, True] + [False] * 11
    assert [r.x for r in rows[:4]] == [0.0, 10.0, 7.5, 9.0]
    dates = ["1999", "1999-05", "2004-15-40", "1987*", "198?", "1999-05-01T00:00", " 1999", None]
    rows = _one(spark, [(d,) for d in dates], "d string", T.valid_partial_date("d").alias("v"),
                T.digit_mask("d").alias("m"), T.shape_mask("d").alias("s"))
    assert [r.v for r in rows] == ["1999", "1999-05", "2004-15-40", "", "", "", "", ""]
    assert rows[3].m == "xxxx*" and rows[7].m is None
    assert rows[5].s == "nnnn-nn-nnann:nn"


def test_soundex(spark):
    rows = _one(spark, [("Ashcraft",), ("Tymczak",), ("12 Rob-ert",), ("",), ("Éa",), (None,)], "s string",
                T.soundex_code("s").alias("c"))
    assert [r.c for r in rows] == ["A261", "T522", "R163", "", "A000", None]
    rows = _one(spark, [("A261", "A261"), ("R163", "R150"), ("", "A000"), (None, "A000")], "a string, b string",
                T.soundex_difference("a", "b").alias("d"))
    assert [r.d for r in rows] == [4, 2, 0, None]


def test_semicolon_list_and_first_year(spark):
    rows = _one(spark, [(" ['A',  'B'] ", "x", "in 1987*"), (None, "1650", "abc")], "a string, b string, c string",
                T.semicolon_list("a").alias("l"), T.first_year(F.col("b"), F.col("c")).alias("y"))
    assert rows[0].l == "['A'; 'B']" and rows[0].y == "1987"
    assert rows[1].l == "" and rows[1].y == ""


def _soundex_by_rules(x: str) -> str:
    letters = [c for c in x if c.isascii() and c.isalpha()]
    if not letters:
        return ""
    digits = {**dict.fromkeys("bfpv", "1"), **dict.fromkeys("cgjkqsxz", "2"), **dict.fromkeys("dt", "3"),
              "l": "4", **dict.fromkeys("mn", "5"), "r": "6"}
    out, last = letters[0].upper(), digits.get(letters[0].lower(), "")
    for c in letters[1:]:
        c = c.lower()
        if c in "hw":
            continue
        d = digits.get(c)
        if d is None:
            last = ""
            continue
        if d != last:
            out += d
        last = d
        if len(out) == 4:
            break
    return (out + "000")[:4]


def test_soundex_matches_rules_on_delivered_authors(spark, data_root):
    import os
    for name in ("sf0.01", "odd"):
        l1 = spark.read.parquet(os.path.join(data_root, name, "l1_books.parquet")).select(F.col("authors").alias("a"))
        l2 = spark.read.parquet(os.path.join(data_root, name, "l2_books.parquet")).select(F.col("book_author").alias("a"))
        names = l1.unionByName(l2).where(F.col("a").isNotNull()).distinct()
        for r in names.select("a", T.soundex_code("a").alias("c")).collect():
            assert r.c == _soundex_by_rules(r.a), r.a


def test_clean_key_needs_the_pattern_only_beyond_ascii(spark):
    texts = [chr(c) + "aB9" for c in range(0x250)] + [None, "", "\u212a\U0001f600x", "".join(map(chr, range(128)))]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(~T.alnum_key("t").eqNullSafe(F.lower(F.regexp_replace("t", "[^a-zA-Z0-9]", "")))).count() == 0
    ascii_only = df.where("octet_length(t) = length(t)").select(F.lower(F.translate("t", T.ASCII_OTHERS, "")).alias("k"), T.alnum_key("t").alias("key"))
    assert ascii_only.where("not k <=> key").count() == 0
