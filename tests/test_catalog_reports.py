"""ISBN spellings, category lists, books with common readers, and a later delivery merged into the listed books."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from shelfjoin.operators import catalog as cat
from shelfjoin.operators import editions, readers, trends, updates


def test_isbn_spellings_name_one_edition(spark):
    texts = {"0-306-40615-2": "9780306406157", "306406152": "9780306406157", "978 0306406157": "9780306406157", "9780306406158": None,
             "080442957x": "9780804429573", "80442957X": "9780804429573", "0804429579": None, "9770306406150": None, "": None, None: None,
             "X306406152": None, "٠306406152": None, "979-10-90636-07-1": "9791090636071"}
    rows = spark.createDataFrame([(t,) for t in texts], "isbn string").select("isbn", editions.isbn13("isbn").alias("found")).collect()
    assert {r.isbn: r.found for r in rows} == texts


def test_list_items(spark):
    texts = {"['Art']": ["Art"], """ [ 'Sea' ,"Art's",'Sea'] """: ["Sea", "Art's"], r"['a\'b', 'c\\']": ["a'b", "c\\"], "['a, b']": ["a, b"],
             "[]": None, "": None, None: None, "Art": None, "['a' 'b']": None, "['a',]": None, "['a'": None, "[']": None, "['a']x": None, "['']": [""]}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", trends.list_items("t").alias("items")).collect()
    assert {r.t: r["items"] for r in rows} == texts


def test_trends_of_an_empty_catalog_are_one_total(spark):
    empty = spark.createDataFrame([], "categories string, publisheddate string, avg_rating double")
    assert [tuple(r) for r in trends.catalog_trends(empty).collect()] == [("total", None, None, 0, 0, None)]


@pytest.mark.parametrize("block", [3, 1000])
def test_shared_readers_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(readers, "BLOCK", block)
    dice = random.Random(5)
    books = defaultdict(set)
    for user in range(40):  # the first users read most books
        for book in dice.sample(range(60), max(1, 60 // (user + 1))):
            books[f"b{book}"].add(user)
    reads = spark.createDataFrame([(b, u) for b, users in books.items() for u in users], "isbn string, user_id long")
    expected = {(a, b): len(books[a] & books[b]) for a in books for b in books if a < b and len(books[a] & books[b]) > 1}
    assert {(r.a, r.b): r.shared for r in readers.shared_readers(reads).collect()} == expected



def test_readers_of_many_books_do_not_bring_all_pairs_together(spark, monkeypatch):
    monkeypatch.setattr(readers, "GROUPS", 2)
    monkeypatch.setattr(readers, "BLOCK", 1000)
    reads = spark.range(400).selectExpr("format_string('b%03d', id) isbn", "explode(array('u', 'v')) user_id")
    pairs, _ = readers._overlaps(reads, best=3)
    assert pairs.count() <= 400 * 3 * 2  # all pairs would be 79,800
    found = {(r.isbn, r["rank"]): r.similar_isbn for r in readers.similar_books(reads, best=3).collect()}
    assert len(found) == 1200 and [found["b001", n] for n in (1, 2, 3)] == ["b000", "b002", "b003"]

def test_a_later_delivery_fills_gaps_and_adds_books(spark):
    fields = "title string, description string, authors string, publisher string, publisheddate string, categories string"
    books = spark.createDataFrame([
        (1, "Salt!", None, "Ada", " ", "1999", "C"), (2, "Full", "d", "Ada", "p", "1", "c"), (3, None, None, "Ada", None, None, None),
        (4, "salt", "mine", "ADA", "P", "", None), (5, "Alone", None, "Li", None, None, None)], "id long, " + fields)
    late = spark.createDataFrame([
        ("b", 2, "Salt", "later", "Ada", "Late", None, None), ("a", 10, "salt", "", "ada", "Fern", None, "K"), ("a", 9, "SALT", "first", "ada", None, None, None),
        ("a", 3, "New", None, "Li", " ", None, "n"), ("a", 4, "new", "text", "li", None, "2001", "other"),
        ("a", 5, "No author", None, None, None, None, None), ("a", 6, "No author", None, None, None, None, None)], "file string, line_no long, " + fields)
    got = sorted((tuple(r) for r in updates.merge_delivery(books, late).collect()), key=lambda r: (r[0] or 9, r[2] or 0))
    assert got == [
        (1, None, None, "filled", "Salt!", "first", "Ada", "Fern", "1999", "C"), (2, None, None, "kept", "Full", "d", "Ada", "p", "1", "c"),
        (3, None, None, "kept", None, None, "Ada", None, None, None), (4, None, None, "filled", "salt", "mine", "ADA", "P", "", "K"),
        (5, None, None, "kept", "Alone", None, "Li", None, None, None), (None, "a", 3, "new", "New", "text", "Li", " ", "2001", "n"),
        (None, "a", 5, "new", "No author", None, None, None, None, None), (None, "a", 6, "new", "No author", None, None, None, None, None)]
    nothing = updates.merge_delivery(books, late.where("false"))
    assert {r.status for r in nothing.collect()} == {"kept"} and nothing.count() == 5


def test_digests_tell_catalog_rows_apart_as_their_texts_do(spark):
    texts = list(itertools.product([None, "", "a", "long " * 50], repeat=3))
    l1 = spark.createDataFrame([(i, t, a, d, None, None, None) for i, (t, a, d) in enumerate(texts + texts[:9])],
                               "id long, title string, authors string, description string, publisher string, publisheddate string, categories string")
    l2 = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id long, isbn string, book_title string, book_author string")
    rows = spark.createDataFrame([("matched", i, i % 7, None) for i in range(len(texts) + 9)] + [("l1_only", i, None, None) for i in range(len(texts) + 9)]
                                 + [("l2_only", None, i, None) for i in range(len(texts))] + [("rating_only", None, None, "x")],
                                 "origin string, l1_id long, l2_id long, isbn string")

    def groups(*books):
        found = defaultdict(set)
        for r in cat.attach_books(rows, *books, keep=("l1_id", "l2_id")).collect():
            found[tuple(r)[2:]].add((r.l1_id, r.l2_id))
        return found

    short = groups(*cat.book_digests(l1, l2))
    assert sorted(map(sorted, short.values()), key=str) == sorted(map(sorted, groups(l1, l2).values()), key=str)
    assert max(len(text or b"") for row in short for text in row[2:]) == 16
