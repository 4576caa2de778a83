"""End-to-end linkage and catalog assembly on a small hand-made case."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfjoin.functions.text import alnum_key, plain_contains, similar
from shelfjoin.operators import catalog as cat
from shelfjoin.operators import linkage as lk
from shelfjoin.operators import ratings as rt

L1_SCHEMA = ("id long, correct boolean, title string, description string, authors string, publisher string, "
             "publisheddate string, categories string")


def _tables(spark):
    # Made-up books, authors and ratings for the test.
    l1 = spark.createDataFrame([
        (1, True, "The Glass Orchard", "d1", "['Ada Stone']", "P", "1999", "['F']"),
        (2, True, "Pack My Box With Five Dozen Liquor Jugs", "d2", "['J. R. Vale']", "P", "2001", "['F']"),
        (3, True, "Winter Maps", "d3", "['Ben Okoro']", "P", "1975", "['F']"),
        (4, True, "Salt Roads", "d4", None, "P", "1980", "['F']"),
        (5, True, "Night Ferry", "d5", "['Li Wen', 'Mo Hart']", "P", "1990", "['F']"),
    ], L1_SCHEMA)
    l2 = spark.createDataFrame([
        (1, "000000001X", "the glass orchard", "ADA STONE"),
        (2, "200000002", "The Glass Orchard.", "Ada Stone"),
        (3, "300000003", "Pack My Box With Five Dozen Liquor Jugss", "J R Vale"),
        (4, "400000004", "Winter Maps", "Cy Marsh"),
        (5, "500000005", "NIGHT FERRY!", "mo hart"),
        (6, "600000006", "Night Ferry", "Wen, Li"),
        (7, "700000007", "Tin Lanterns", "Oz Pike"),
    ], "id long, isbn string, book_title string, book_author string")
    ratings = spark.createDataFrame([
        ("u1", "000000001X", "0"), ("u2", "000000001X", "9"), ("u3", "300000003", "7"),
        ("u4", "400000004", "10"), ("u5", "600000006", None), ("u6", "999999999", "5"),
    ], "user_id string, isbn string, book_rating string")
    return l1, l2, ratings


def test_ledger_stages(spark):
    l1, l2, _ = _tables(spark)
    ledger = lk.link_catalogs(l1, l2).ledger
    rows = {(r.stage, r.l1_id, r.l2_id, r.authors_match) for r in ledger.collect()}
    assert rows == {
        ("exact", 1, 1, True), ("exact", 1, 2, True), ("exact", 5, 5, True),
        ("fuzzy", 2, 3, True), ("fuzzy", 3, 4, None),
        ("l1_only", 4, None, None), ("l2_only", None, 6, None), ("l2_only", None, 7, None),
    }
    sims = {(r.l1_id, r.l2_id): r.sim for r in ledger.where("stage = 'fuzzy'").collect()}
    assert abs(sims[(2, 3)] - 32 / 35) < 1e-12 and sims[(3, 4)] == 1.0


def test_catalog_branches(spark):
    l1, l2, ratings = _tables(spark)
    ledger = lk.link_catalogs(l1, l2).ledger
    averages = rt.rating_averages(ratings)
    catalog = cat.build_catalog(ledger, l1, l2, averages)
    got = sorted((r.origin, r.isbn, r.title, r.avg_rating) for r in catalog.collect())
    assert got == sorted([
        ("matched", "000000001X", "the glass orchard", 4.5),
        ("matched", "200000002", "The Glass Orchard.", None),
        ("matched", "300000003", "Pack My Box With Five Dozen Liquor Jugss", 7.0),
        ("matched", "500000005", "NIGHT FERRY!", None),
        ("l1_only", None, "Salt Roads", None),
        ("l2_only", "600000006", "Night Ferry", None),
        ("l2_only", "700000007", "Tin Lanterns", None),
        ("rating_only", "999999999", None, 5.0),
    ])
    matched = catalog.where("origin = 'matched' AND isbn = '300000003'").first()
    assert matched.authors == "['J. R. Vale']" and matched.description == "d2"
    with_rejected = cat.build_catalog(ledger, l1, l2, averages, keep_rejected=True)
    extra = sorted((r.origin, r.isbn, r.title, r.avg_rating)
                   for r in with_rejected.subtract(catalog).collect())
    assert with_rejected.count() == 10
    assert extra == [("l1_only", None, "Winter Maps", None), ("l2_only", "400000004", "Winter Maps", 10.0)]


def test_correlated_average_equals_join(spark):
    l1, l2, ratings = _tables(spark)
    ledger = lk.link_catalogs(l1, l2).ledger
    isbns = l2.select(F.col("id").alias("l2_id"), F.col("isbn").alias("l2_isbn"))
    pairs = ledger.where("authors_match").join(isbns, "l2_id")
    joined = rt.attach_ratings(pairs, rt.rating_averages(ratings)).select("l1_id", "l2_id", "avg_rating")
    correlated = rt.attach_ratings_correlated(pairs, ratings)
    assert sorted(joined.collect()) == sorted(correlated.collect())
    assert joined.count() == pairs.count()


def test_best_candidates_and_pick(spark):
    l1, l2, _ = _tables(spark)
    best = lk.pick_best(lk.best_candidates(l1, l2))
    got = {(r.l2_id, r.l1_id) for r in best.collect()}
    # Raw titles must be over 0.9 similar and the author contained.
    assert (1, 1) in got and (5, 5) in got and (4, 3) not in got


def test_count_key_matches(spark):
    l1, l2, _ = _tables(spark)
    assert lk.count_key_matches(l1, l2).first().pairs == 5


def test_exact_pairs_equal_plain_join(spark):
    authors = ["Ada Lovelace", "ada", "LOVELACE, Ada", "A%", "da_Lo", "_", "", None, "100% Ada", "a\\b", "Li", "ΑΣ", "Ada\nLi", "%%%", "zzz"]
    l1 = spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate((t, a) for t in ["One", "!", None] for a in authors)],
                               "id long, title string, authors string")
    l2 = l1.selectExpr("id + 1000 AS id", "title AS book_title", "authors AS book_author")
    plain = lk.join_on_key(l1, l2, lk.alnum_key).join(l1.selectExpr("id AS l1_id", "authors"), "l1_id").join(
        l2.selectExpr("id AS l2_id", "book_author"), "l2_id").where(lk.ilike_contains("authors", "book_author"))
    expected = sorted((r.l1_id, r.l2_id) for r in plain.collect())
    assert sorted((r.l1_id, r.l2_id) for r in lk.exact_pairs(l1, l2).collect()) == expected and len(expected) > 60


def test_only_crowded_titles_meet_on_trigrams(spark, monkeypatch):
    # Made-up books: one title that very many share, one that a few do, one without letters.
    names = ["Ada Stone", "Li Wen", "Li", "A%e", "Bo Day", ""]
    books = [(t, a) for t, copies in (("Crowded", 20), ("Quiet", 2), ("!", 1)) for _ in range(copies) for a in names]
    l1 = spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate(books)], "id long, title string, authors string")
    l2 = spark.createDataFrame([(i, t, a) for i, (t, a) in enumerate(books[::3])], "id long, book_title string, book_author string")
    crowded, seen = lk._crowded_pairs, []

    def watch(*sides):
        seen.extend(sides)
        return crowded(*sides)

    monkeypatch.setattr(lk, "_crowded_pairs", watch)
    got = sorted((r.l1_id, r.l2_id) for r in lk.exact_pairs(l1, l2).collect())
    plain = l1.join(l2, alnum_key("title") == alnum_key("book_title")).where(lk.ilike_contains("authors", "book_author"))
    assert got == sorted((r[0], r[1]) for r in plain.select(l1["id"], l2["id"]).collect())
    assert [{r.k for r in side.select("k").collect()} for side in seen] == [{"crowded"}, {"crowded"}]


def test_ids_of_pairs_are_never_gathered_on_the_driver(spark, scratch_dir):
    # Many pairs that take hardly any room as a file.
    spark.range(200_000).selectExpr("id % 10 AS l1_id").write.parquet(f"{scratch_dir}/pairs")
    left = lk.unmatched_rows(spark.range(12).toDF("id"), spark.read.parquet(f"{scratch_dir}/pairs"))
    assert sorted(r.id for r in left.collect()) == [10, 11]
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()


def test_author_agreement_equals_the_whole_comparison(spark):
    texts = [None, "", "Ann Lee", "['Ann Lee']", "Mary Wollstonecraft Godwin", "Mary Wollstonecraft Godwinn",
             "Wilhelmina Featherstonehaugh-Abernathy Carruthers", "Wilhelmina Featherstonehaugh-Abernathy Carruther"]
    a = spark.createDataFrame([(t,) for t in texts], "authors string")
    pairs = a.crossJoin(a.withColumnRenamed("authors", "book_author"))
    key = lambda c: alnum_key(F.col(c))
    whole = plain_contains(key("authors"), key("book_author")) | similar(key("authors"), key("book_author"))
    rows = lk.confirm_authors(pairs).withColumn("whole", F.when(whole, True)).collect()
    assert all(r.authors_match == r.whole for r in rows)
    assert any(r.authors_match and r.book_author.endswith("Carruthers") and r.authors.endswith("Carruther") for r in rows)


def test_author_trigrams_are_not_taken_again_per_pair(spark):
    l1 = spark.createDataFrame([(1, "Night Ferry", "Ann Lee")], "id long, title string, authors string")
    l2 = spark.createDataFrame([(7, "Night Ferry", "Bo Day")], "id long, book_title string, book_author string")
    assert set(lk.author_key("l1") + lk.author_key("l2")) <= set(lk.fuzzy_pairs(l1, l2).columns)
