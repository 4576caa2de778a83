"""Rating and catalog jobs: averages, the unified catalog, its export and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import rating_value, strip
from ..operators import catalog as cat
from ..operators import frames
from ..operators import linkage as lk
from ..operators import profile as prof
from ..operators import ratings as rt
from ..operators import editions, readers, trends, updates, works
from ..session import LONG_TEXTS, run_dir, stable_dir, write_table
from ..sources import files
from ..sources.tables import l1_books, l2_books, l2_ratings
from .delivery import L1_FIELDS, delivered_lines, repair_lines

RATING_ISBN = "9798600412330"


def rating_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric rating per distinct ISBN text, written as the averages table."""
    avg = rt.rating_averages(l2_ratings(spark, root))
    return write_table(avg, f"{run_dir(spark, 'rating_averages')}/averages")


def save_stage(spark: SparkSession, root: str) -> DataFrame:
    """Per-ISBN averages saved as a stage table that every rerun replaces."""
    path = stable_dir(spark, "stages", root) + "/l2_ratings_avg"
    return files.save_stage(rt.rating_averages(l2_ratings(spark, root)), path, "overwrite")


def numeric_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows whose value is an unsigned integer or decimal."""
    return rt.numeric_ratings(l2_ratings(spark, root))


def rating_domain(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rating values labelled numeric or non-numeric."""
    return rt.rating_domain(l2_ratings(spark, root))


def rating_for_isbn(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric rating of one ISBN."""
    return rt.rating_for_isbn(l2_ratings(spark, root), RATING_ISBN)


def lookup_isbn(spark: SparkSession, root: str) -> DataFrame:
    """Ratings rows of one ISBN, matched as exact text."""
    return frames.lookup(l2_ratings(spark, root), "isbn", RATING_ISBN)


def isbn_variants(spark: SparkSession, root: str) -> DataFrame:
    """Rated ISBN texts lost to exact matching because of hyphens, spaces or a lower-case x."""
    return rt.isbn_variants(l2_books(spark, root), l2_ratings(spark, root))


def book_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean of numeric ratings per L2 listing, unrated listings kept."""
    return rt.book_rating_stats(l2_books(spark, root), l2_ratings(spark, root))


def _ledger_with_isbn(spark: SparkSession, root: str, job: str) -> DataFrame:
    ledger = lk.link_catalogs(l1_books(spark, root), l2_books(spark, root),
                              out_dir=run_dir(spark, job)).ledger
    isbns = l2_books(spark, root).select(F.col("id").alias("_l2"), F.col("isbn").alias("l2_isbn"))
    return ledger.join(isbns, ledger["l2_id"] == isbns["_l2"], "left").drop("_l2")


def attach_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row with the average rating of its L2 ISBN."""
    ledger = _ledger_with_isbn(spark, root, "attach_ratings")
    avg = rt.rating_averages(l2_ratings(spark, root))
    return rt.attach_ratings(ledger, avg).select("l1_id", "l2_id", "stage", "avg_rating")


def attach_ratings_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed pairs with their ISBN's average computed by a correlated subquery."""
    ledger = _ledger_with_isbn(spark, root, "attach_ratings_subquery")
    confirmed = ledger.where(F.col("authors_match") == F.lit(True))
    return rt.attach_ratings_correlated(confirmed, l2_ratings(spark, root))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated ISBNs equal to no L2 ISBN, with their averages."""
    avg = rt.rating_averages(l2_ratings(spark, root))
    return rt.orphan_ratings(avg, l2_books(spark, root).select("isbn"))


def rating_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed pairs before a ratings join, with a ratings row, and after a left join."""
    ledger = _ledger_with_isbn(spark, root, "rating_coverage")
    confirmed = ledger.where(F.col("authors_match") == F.lit(True))
    avg = rt.rating_averages(l2_ratings(spark, root)).select(
        F.col("isbn").alias("_isbn"), F.lit(True).alias("_rated"))
    joined = confirmed.join(avg, confirmed["l2_isbn"] == avg["_isbn"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("confirmed"),
        F.count("_rated").alias("with_rating"),
        F.count(F.lit(1)).alias("after_left_join"))


def integrate(l1: DataFrame, l2: DataFrame, ratings: DataFrame, out: str, keep_rejected: bool = False) -> DataFrame:
    """Link, average and assemble; writes the ledger, averages and catalog tables under ``out``.

    The catalog is written with serial ids 1..n that follow the branch order matched,
    l1_only, l2_only, rating_only.  Only book ids are numbered; texts are attached after.
    """
    ledger = lk.link_catalogs(l1, l2, out_dir=out).ledger
    averages = write_table(rt.rating_averages(ratings), f"{out}/averages")
    rows = cat.catalog_rows(ledger, l2.select("isbn"), averages, keep_rejected)
    numbered = frames.with_grouped_serial_id(rows, cat.origin_rank(), "id")
    return write_table(cat.attach_books(numbered, l1, l2, averages), f"{out}/catalog", **LONG_TEXTS)


def build(spark: SparkSession, root: str, job: str, keep_rejected: bool = False) -> DataFrame:
    """The catalog of the books and ratings under ``root``, numbered."""
    return integrate(l1_books(spark, root), l2_books(spark, root), l2_ratings(spark, root), run_dir(spark, job), keep_rejected)


def integrate_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """The unified catalog of matched, one-sided and rating-only books."""
    return build(spark, root, "integrate_catalogs").select(*cat.CATALOG_COLUMNS)


def catalog_with_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The unified catalog plus books whose only links are rejected fuzzy pairs."""
    return build(spark, root, "catalog_with_rejected", keep_rejected=True).select(*cat.CATALOG_COLUMNS)


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    """The 100 catalog rows with the highest average rating."""
    catalog = build(spark, root, "top_rated")
    return (catalog.where(F.col("avg_rating").isNotNull())
            .select("isbn", "origin", "title", "authors", "avg_rating")
            .orderBy(F.col("avg_rating").desc(), F.col("isbn").asc_nulls_first(),
                     F.col("origin").asc_nulls_first(), F.col("title").asc_nulls_first(),
                     F.col("authors").asc_nulls_first())
            .limit(100))


def top_rated_shared_books(spark: SparkSession, root: str) -> DataFrame:
    """Exact pairs with their L2 ISBN's average rating, best 100 first."""
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    pairs = lk.exact_pairs(l1, l2)
    avg = rt.rating_averages(l2_ratings(spark, root)).where(F.col("avg_rating").isNotNull())
    rows = (pairs.join(l1.select(F.col("id").alias("l1_id"), "authors"), "l1_id")
            .join(l2.select(F.col("id").alias("l2_id"), "isbn", F.col("book_title").alias("title")), "l2_id")
            .join(avg, "isbn"))
    return (rows.select("l1_id", "l2_id", "isbn", "title", "authors", "avg_rating")
            .orderBy(F.col("avg_rating").desc(), "l2_id", "l1_id").limit(100))


def completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of catalog rows with a value in every column; '' counts as missing."""
    catalog = build(spark, root, "completeness").select(*cat.CATALOG_COLUMNS)
    return prof.completeness(catalog, empty_is_missing=True)


def export_catalog_halves(spark: SparkSession, root: str) -> DataFrame:
    """Number the catalog, split it into halves by id and write each half as CSV."""
    out = run_dir(spark, "export_catalog_halves")
    catalog = build(spark, root, "export_catalog_halves")
    halves = files.split_halves(catalog, "id", dense=True)
    files.write_halves_csv(halves, out)
    return halves.select("id", "half", *cat.CATALOG_COLUMNS)


def profile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Recombine the two exported halves and profile every column but id."""
    out = run_dir(spark, "profile_catalog")
    catalog = build(spark, root, "profile_catalog")
    files.write_halves_csv(files.split_halves(catalog, "id", dense=True), out)
    schema = "id bigint, " + ", ".join(
        f"{c} {'double' if c == 'avg_rating' else 'string'}" for c in cat.CATALOG_COLUMNS)
    parts = [files.read_csv(spark, f"{out}/half={h}", schema) for h in (1, 2)]
    stacked = frames.concat_parts(*parts)
    return prof.profile_columns(stacked, exclude=["id"], numeric=["avg_rating"], with_numeric_stats=True)


def project_to(spark: SparkSession, root: str) -> DataFrame:
    """The listings of both catalogs in the unified catalog's columns."""
    return cat.list_books(l1_books(spark, root), l2_books(spark, root))


def merge_works(spark: SparkSession, root: str) -> DataFrame:
    """One record per work: all listings that confirmed links connect, directly or through others."""
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    ledger = lk.link_catalogs(l1, l2, out_dir=run_dir(spark, "merge_works")).ledger
    return works.merge_works(ledger.where("authors_match"), cat.list_books(l1, l2), l2_ratings(spark, root))


def profile_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles, zeros and histogram of the single ratings and of the catalog's averages."""
    ratings = l2_ratings(spark, root).select(rating_value("book_rating").alias("book_rating"))
    return prof.profile_numbers(ratings, "book_rating").unionAll(
        prof.profile_numbers(build(spark, root, "profile_ratings"), "avg_rating"))


def compare_deliveries(l1: DataFrame, l2: DataFrame, l2_before: DataFrame, ratings: DataFrame, out: str) -> DataFrame:
    """Catalog rows whose number of copies changes when L2 grows from ``l2_before`` to ``l2``.

    Both catalogs are compared as book ids and digests of the texts; the texts are fetched for
    the changed rows alone.  Averages only tell which ISBNs were rated.
    """
    found = lk.match_catalogs(l1, l2, out)
    averages = write_table(rt.rating_averages(ratings), f"{out}/averages")
    after = lk.assemble_ledger(found.exact, found.fuzzy, l1, l2)
    before = lk.relink_without(found, l1, l2_before)
    rows = cat.catalog_rows(after, l2.select("isbn"), averages).withColumns({"before": F.lit(0), "after": F.lit(1)}).unionByName(
        cat.catalog_rows(before, l2_before.select("isbn"), averages).withColumns({"before": F.lit(1), "after": F.lit(0)}))
    rows = write_table(rows, f"{out}/rows")

    copies = cat.attach_books(rows, *cat.book_digests(l1, l2), keep=("l1_id", "l2_id")).groupBy("origin", "isbn", "title", "authors").agg(
        F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"), F.min(F.struct("l1_id", "l2_id")).alias("made_of"))
    changed = write_table(copies.where("copies_before != copies_after").select("origin", "made_of.*", "isbn", "copies_before", "copies_after"),
                          f"{out}/changed")
    texts = [c for c in cat.CATALOG_COLUMNS if c != "avg_rating"]
    return cat.attach_books(changed, l1, l2).select(*texts, "copies_before", "copies_after")


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that the second half of the L2 list, as a new delivery, adds, removes or repeats."""
    l2 = l2_books(spark, root)
    out = run_dir(spark, "catalog_changes")
    halves = write_table(files.split_halves(l2, "id"), f"{out}/l2_halves")
    return compare_deliveries(l1_books(spark, root), l2, halves.where("half = 1").drop("half"), l2_ratings(spark, root), out)


def parsed_books(repaired: DataFrame) -> DataFrame:
    """The rows of ``repaired`` that some strategy parsed, with the field text NaN as NULL."""
    return repaired.where("parsed_by != 'none'").withColumns({c: F.when(strip(c) != "NaN", F.col(c)) for c in L1_FIELDS})


def catalog_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The unified catalog with the books of both L1 deliveries, repaired from their raw lines.

    Lines that no strategy can parse are set aside in ``unparsed`` beside the catalog.
    """
    out = run_dir(spark, "catalog_from_files")
    repaired = write_table(repair_lines(delivered_lines(spark, root)), f"{out}/repaired", **LONG_TEXTS)
    repaired.where("parsed_by = 'none'").select("source", "file", "line_no").write.parquet(f"{out}/unparsed")
    books = frames.with_serial_id(parsed_books(repaired).select(*L1_FIELDS), "id")
    books = write_table(books, f"{out}/l1_books", **LONG_TEXTS)
    return integrate(books, l2_books(spark, root), l2_ratings(spark, root), out).select(*cat.CATALOG_COLUMNS)


def merge_late_delivery(spark: SparkSession, root: str) -> DataFrame:
    """L1 updated by its later delivery: gaps filled, new books added; written as the ``l1_books`` table of the run."""
    late = delivered_lines(spark, root).where("source = 'l1_late_lines'")
    out = run_dir(spark, "merge_late_delivery")
    repaired = write_table(repair_lines(late), f"{out}/repaired")
    return write_table(updates.merge_delivery(l1_books(spark, root), parsed_books(repaired)), f"{out}/l1_books")


def ratings_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Listings and ratings per edition, however its ISBN is spelled.

    Rows of both tables whose ISBN names no edition are set aside under ``no_edition``.
    """
    out = run_dir(spark, "ratings_by_edition")
    books, ratings = l2_books(spark, root), l2_ratings(spark, root)
    for name, rows in {"l2_books": books, "l2_ratings": ratings}.items():
        rows.where(editions.isbn13("isbn").isNull()).write.parquet(f"{out}/no_edition/{name}")
    return editions.ratings_by_edition(books, ratings)


def similar_books(spark: SparkSession, root: str) -> DataFrame:
    """For every rated book, the ten books whose readers overlap most with its own."""
    return readers.similar_books(l2_ratings(spark, root))


def catalog_trends(spark: SparkSession, root: str) -> DataFrame:
    """Books and average ratings of the unified catalog by category and decade, with subtotals and a total."""
    return trends.catalog_trends(build(spark, root, "catalog_trends"))
