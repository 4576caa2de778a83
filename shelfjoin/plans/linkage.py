"""Linkage jobs: each reads the catalogs under ``root`` and returns one report.

Every job takes ``(spark, root)`` where ``root`` holds ``l1_books.parquet``,
``l2_books.parquet`` and ``l2_ratings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import linkage as lk
from ..operators.simjoin import similar_row_pairs
from ..session import materialize, run_dir, write_table
from ..sources.tables import l1_books, l2_books

SAMPLE_SIZE = 1000


def link(spark: SparkSession, root: str, job: str = "linkage") -> lk.Linkage:
    """Run the linkage stages over the catalogs, writing their tables under a fresh folder."""
    return lk.link_catalogs(l1_books(spark, root), l2_books(spark, root), out_dir=run_dir(spark, job))


def match(spark: SparkSession, root: str, job: str) -> lk.Matches:
    """The pair-finding stages alone, for reports that need no leftovers."""
    return lk.match_catalogs(l1_books(spark, root), l2_books(spark, root), out_dir=run_dir(spark, job))


def _sides(l1: DataFrame, l2: DataFrame, l1_cols, l2_cols) -> DataFrame:
    a = l1.select(F.lit("l1").alias("side"), *l1_cols)
    b = l2.select(F.lit("l2").alias("side"), *l2_cols)
    return a.unionByName(b)


def prepare_side(spark: SparkSession, root: str) -> DataFrame:
    """Clean title key and an initial ``matched = false`` for every book of both catalogs."""
    l1 = lk.prepare_side(l1_books(spark, root), "title")
    l2 = lk.prepare_side(l2_books(spark, root), "book_title")
    cols = ["id", "title_clean", "matched"]
    return _sides(l1, l2, cols, cols)


def title_keys(spark: SparkSession, root: str) -> DataFrame:
    """The alnum, lower-trim and no-punctuation keys of every title of both catalogs."""
    l1 = lk.title_keys(l1_books(spark, root), "title")
    l2 = lk.title_keys(l2_books(spark, root), "book_title")
    cols = ["id", "alnum_key", "lower_trim_key", "no_punct_key"]
    return _sides(l1, l2, cols, cols)


def join_raw_title(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with exactly equal raw titles."""
    return lk.join_on_key(l1_books(spark, root), l2_books(spark, root), lambda c: c)


def join_lower_title(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with equal lowercased, outer-trimmed titles."""
    return lk.join_on_key(l1_books(spark, root), l2_books(spark, root), T.lower_trim_key)


def join_no_punct_title(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with equal titles once lowercased, trimmed and stripped of ASCII punctuation."""
    return lk.join_on_key(l1_books(spark, root), l2_books(spark, root), T.no_punct_key)


def count_key_matches(spark: SparkSession, root: str) -> DataFrame:
    """Number of pairs with equal clean title keys."""
    return lk.count_key_matches(l1_books(spark, root), l2_books(spark, root))


def exact_match(spark: SparkSession, root: str) -> DataFrame:
    """Stage one pairs: equal clean titles and contained author."""
    return lk.exact_pairs(l1_books(spark, root), l2_books(spark, root))


def best_exact_match(spark: SparkSession, root: str) -> DataFrame:
    """Per L2 book its lowest-id exact L1 partner; the 50 with the most similar raw titles."""
    return lk.best_exact_match(l1_books(spark, root), l2_books(spark, root), k=50)


def mark_matched(spark: SparkSession, root: str) -> DataFrame:
    """Matched flags of both catalogs after stage one."""
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    exact = write_table(lk.exact_pairs(l1, l2), f"{run_dir(spark, 'mark_matched')}/exact_pairs")
    return _sides(lk.flag_matched(l1.select("id"), exact.select("l1_id")),
                  lk.flag_matched(l2.select("id"), exact.select("l2_id")), ["id", "matched"], ["id", "matched"])


def fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Stage two pairs: open books with clean titles more than 0.9 similar."""
    return match(spark, root, "fuzzy_match").fuzzy.select("l1_id", "l2_id", "sim")


def build_match_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The match ledger: exact, fuzzy (with author confirmation) and one-sided rows."""
    return link(spark, root, "match_ledger").ledger.select(
        "stage", "l1_id", "l2_id", "sim", "authors_match")


def inherit_confirmation(spark: SparkSession, root: str) -> DataFrame:
    """Pairs confirmed because their L1 book was matched in stage one."""
    run = link(spark, root, "inherit_confirmation")
    return lk.inherit_confirmation(run.ledger, run.l1_flags).select(
        "l1_id", "l2_id", "stage", "authors_match")


def confirm_authors(spark: SparkSession, root: str) -> DataFrame:
    """Stage three on fuzzy pairs: clean author keys and the confirmation flag."""
    return match(spark, root, "confirm_authors").fuzzy.select(
        "l1_id", "l2_id", "l1_author_clean", "l2_author_clean", "authors_match")


def confirm_authors_reverse(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy pairs confirmed when the L2 author contains the L1 authors text."""
    fuzzy = match(spark, root, "confirm_authors_reverse").fuzzy
    return lk.confirm_authors_reverse(fuzzy).select("l1_id", "l2_id", "authors_match")


def unmatched_l1(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: L1 books in no pair, as one-sided ledger rows."""
    run = link(spark, root, "unmatched_l1")
    pairs = run.ledger.where(F.col("stage").isin("exact", "fuzzy")).select("l1_id")
    return lk.unmatched_rows(l1_books(spark, root), pairs).select(
        F.col("id").alias("l1_id"), F.lit(None).cast("boolean").alias("l1_correct"),
        "title", "description", "authors", "publisher", "publisheddate", "categories")


def unmatched_l2(spark: SparkSession, root: str) -> DataFrame:
    """Stage four: L2 books in no pair, as one-sided ledger rows."""
    run = link(spark, root, "unmatched_l2")
    pairs = run.ledger.where(F.col("stage").isin("exact", "fuzzy")).select("l2_id")
    return lk.unmatched_rows(l2_books(spark, root), pairs).select(
        F.col("id").alias("l2_id"), "isbn", "book_title", "book_author")


def _open_sides(spark: SparkSession, root: str):
    """Both catalogs without the rows that are in an exact pair."""
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    exact = materialize(lk.exact_pairs(l1, l2))
    return (lk.unmatched_rows(l1, exact.select("l1_id")),
            lk.unmatched_rows(l2, exact.select("l2_id")))


def best_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Per open L2 book, its most similar open L1 book by raw title with contained author."""
    l1_open, l2_open = _open_sides(spark, root)
    return lk.pick_best(lk.best_candidates(l1_open, l2_open)).select("l2_id", "l1_id", "sim")


def sample_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Weakest fuzzy matches among the first 1,000 books of each side by clean title."""
    def head(df: DataFrame, title: str) -> DataFrame:
        keyed = df.select("id", title, T.alnum_key(title).alias("key"))
        return keyed.orderBy(F.col("key").asc_nulls_last(), "id").limit(SAMPLE_SIZE)

    a = head(l1_books(spark, root), "title")
    b = head(l2_books(spark, root), "book_title")
    pairs = similar_row_pairs(
        a.select(F.col("id").alias("l1_id"), "title", F.col("key").alias("l1_key")),
        b.select(F.col("id").alias("l2_id"), F.col("key").alias("l2_key"), F.col("key").alias("l2_text")),
        "l1_id", "l2_id", "title", "l2_text", left_carry=("l1_key",), right_carry=("l2_key",))
    scored = pairs.select("l1_id", "l2_id", "l1_key", "l2_key",
                          T.similarity("l1_key", "l2_key").alias("sim"))
    return scored.orderBy("sim", "l1_id", "l2_id").limit(100)


def fuzzy_title_author_match(spark: SparkSession, root: str) -> DataFrame:
    """All pairs with similar clean titles, split by whether their clean authors agree."""
    # Trigrams are taken per book: a title that many books share makes very many pairs.
    a = lk.with_author_key(l1_books(spark, root), "l1").select(
        F.col("id").alias("l1_id"), T.alnum_key("title").alias("k"), T.trigrams("title").alias("l1_title"),
        T.trigrams("authors").alias("l1_author"), *lk.author_key("l1"))
    b = lk.with_author_key(l2_books(spark, root), "l2").select(
        F.col("id").alias("l2_id"), T.alnum_key("book_title").alias("k"), T.trigrams("book_title").alias("l2_title"),
        T.trigrams("book_author").alias("l2_author"), *lk.author_key("l2"))
    pairs = similar_row_pairs(a, b, "l1_id", "l2_id", "k", "k", bounded_vocabulary=True,
                              left_carry=("l1_title", "l1_author", *lk.author_key("l1")),
                              right_carry=("l2_title", "l2_author", *lk.author_key("l2")))
    return pairs.select(
        "l1_id", "l2_id",
        F.when(lk.authors_agree(), F.lit("agree")).otherwise(F.lit("disagree")).alias("form"),
        T.jaccard(F.col("l1_title"), F.col("l2_title")).alias("title_sim"),
        T.jaccard(F.col("l1_author"), F.col("l2_author")).alias("author_sim"))


def _fuzzy_with_raw_authors(spark: SparkSession, root: str, job: str) -> DataFrame:
    return link(spark, root, job).fuzzy


def author_soundex(spark: SparkSession, root: str) -> DataFrame:
    """Soundex codes of both author texts of each fuzzy pair and their agreement."""
    fz = _fuzzy_with_raw_authors(spark, root, "author_soundex")
    out = fz.select("l1_id", "l2_id", T.soundex_code("authors").alias("l1_code"),
                    T.soundex_code("book_author").alias("l2_code"))
    return out.withColumn("difference", T.soundex_difference("l1_code", "l2_code"))


def author_rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """On undecided fuzzy pairs: raw authors contained, similar, similar but not contained."""
    fz = _fuzzy_with_raw_authors(spark, root, "author_rule_overlap")
    contained = T.ilike_contains("authors", "book_author")
    similar = T.similar("authors", "book_author")
    return fz.agg(
        F.count_if(contained).alias("contained"),
        F.count_if(similar).alias("similar"),
        F.count_if(similar & ~contained).alias("similar_not_contained"))


def author_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """First 100 fuzzy pairs whose raw authors are over 0.9 similar yet not contained."""
    fz = _fuzzy_with_raw_authors(spark, root, "author_disagreements")
    hits = fz.where(T.similar("authors", "book_author") & ~T.ilike_contains("authors", "book_author"))
    return (hits.select("l1_id", "l2_id", "authors", "book_author",
                        T.similarity("authors", "book_author").alias("sim"))
            .orderBy("l1_id", "l2_id").limit(100))


def match_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Ledger pairs, pairs whose L1 book matched in stage one, undecided and confirmed pairs."""
    run = link(spark, root, "match_funnel")
    matched = run.l1_flags.where("matched").select(F.col("id").alias("_mid")).distinct()
    pairs = run.ledger.where(F.col("stage").isin("exact", "fuzzy"))
    joined = pairs.join(matched, pairs["l1_id"] == matched["_mid"], "left")
    return joined.agg(
        F.count(F.lit(1)).alias("ledger_pairs"),
        F.count("_mid").alias("l1_matched_pairs"),
        F.count_if(F.col("stage") == "fuzzy").alias("undecided"),
        F.count_if(F.col("authors_match") == F.lit(True)).alias("confirmed"))


def longest_isbn(spark: SparkSession, root: str) -> DataFrame:
    """The ledger row with the longest L2 ISBN text."""
    run = link(spark, root, "longest_isbn")
    isbns = l2_books(spark, root).select(F.col("id").alias("_l2"), F.col("isbn").alias("l2_isbn"))
    rows = run.ledger.join(isbns, run.ledger["l2_id"] == isbns["_l2"], "left").select(
        "l1_id", "l2_id", "l2_isbn", F.length("l2_isbn").alias("isbn_length"))
    return rows.orderBy(F.col("isbn_length").desc_nulls_last(), F.col("l2_id").asc_nulls_last(),
                        F.col("l1_id").asc_nulls_last()).limit(1)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key violations: repeated book ids and ledger ids that point to no book."""
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    ledger = link(spark, root, "check_keys").ledger

    def duplicates(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(F.lit(name).alias("check"), "id", "n"))

    def missing(id_col: str, books: DataFrame, name: str) -> DataFrame:
        refs = ledger.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("n"))
        return refs.join(books.select("id"), "id", "left_anti").select(F.lit(name).alias("check"), "id", "n")

    return (duplicates(l1, "l1_duplicate").unionByName(duplicates(l2, "l2_duplicate"))
            .unionByName(missing("l1_id", l1, "l1_missing"))
            .unionByName(missing("l2_id", l2, "l2_missing")))
