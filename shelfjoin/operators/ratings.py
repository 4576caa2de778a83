"""Rating aggregates of the second catalog.

A rating counts when its text is ASCII digits, optionally a point and
digits; zeros count, NULL and junk (``' 7'``, ``'n/a'``, ``'-1'``) do not.
ISBNs are compared as delivered text, never normalised.  Every aggregate
reduces ratings per ISBN before any join, so a hot ISBN holding a large
share of all ratings is combined map-side and never lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_numeric_rating, rating_value


def numeric_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose value is an unsigned integer or decimal, unchanged."""
    return ratings.where(is_numeric_rating("book_rating"))


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per ISBN text: number and sum of numeric ratings (both may be 0 / NULL)."""
    v = rating_value("book_rating")
    return ratings.groupBy("isbn").agg(
        F.count(v).alias("n_ratings"), F.sum(v).alias("sum_rating"))


def rating_averages(ratings: DataFrame) -> DataFrame:
    """Mean numeric rating per distinct ISBN text; NULL when it has none."""
    return ratings.groupBy("isbn").agg(F.avg(rating_value("book_rating")).alias("avg_rating"))


def rating_for_isbn(ratings: DataFrame, isbn: str) -> DataFrame:
    """Mean numeric rating of one ISBN; always exactly one row."""
    return ratings.where(F.col("isbn") == F.lit(isbn)).agg(
        F.avg(rating_value("book_rating")).alias("avg_rating"))


def rating_domain(ratings: DataFrame) -> DataFrame:
    """Distinct rating texts labelled numeric or non-numeric, NULL included once."""
    label = F.when(is_numeric_rating("book_rating"), F.lit("numeric")).otherwise(F.lit("non-numeric"))
    return (ratings.select("book_rating").distinct()
            .withColumn("type", label)
            .orderBy("type", F.col("book_rating").asc_nulls_first()))


def book_rating_stats(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count and mean of numeric ratings per (isbn, book_title, book_author) listing.

    Ratings are summed per ISBN first; every listing then adds its ISBN's
    count, so repeated listings multiply the count as a row-level join would.
    """
    sums = rating_sums(ratings).where(F.col("n_ratings") > 0)
    joined = books.join(sums, "isbn", "left")
    return joined.groupBy("isbn", "book_title", "book_author").agg(
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("count_rating"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"),
    )


def attach_ratings(ledger: DataFrame, averages: DataFrame, isbn_col: str = "l2_isbn") -> DataFrame:
    """Add ``avg_rating`` by ISBN to every row; unrated rows stay with NULL."""
    avg = averages.select(F.col("isbn").alias("_avg_isbn"), "avg_rating")
    return (ledger.join(avg, ledger[isbn_col] == avg["_avg_isbn"], "left").drop("_avg_isbn"))


def attach_ratings_correlated(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The same average through a correlated scalar subquery, decorrelated by Catalyst."""
    spark = pairs.sparkSession
    return spark.sql(
        """
        SELECT p.l1_id, p.l2_id,
               (SELECT avg(CASE WHEN r.book_rating RLIKE '^[0-9]+(\\\\.[0-9]+)?\\\\z'
                                THEN try_cast(r.book_rating AS DOUBLE) END)
                  FROM {ratings} r WHERE r.isbn = p.l2_isbn) AS avg_rating
          FROM {pairs} p
        """,
        pairs=pairs, ratings=ratings,
    )


def orphan_ratings(averages: DataFrame, isbns: DataFrame) -> DataFrame:
    """Rated ISBNs equal to none of ``isbns`` (one column), with their averages."""
    known = isbns.select(F.col(isbns.columns[0]).alias("isbn")).where(
        F.col("isbn").isNotNull()).distinct()
    return averages.join(known, "isbn", "left_anti")


def isbn_key(c) -> "F.Column":
    """An ISBN reduced to its digits and check character: hyphens and spaces dropped, ``x`` uppercased."""
    return F.translate(c, "x- ", "X")


def isbn_variants(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated ISBN texts that equal no listed ISBN but match one once normalised.

    Ratings are counted per ISBN text first, so the join runs on distinct
    texts.  Returns ``(rating_isbn, listed_isbn, n_ratings)``.
    """
    rated = ratings.groupBy(F.col("isbn").alias("rating_isbn")).agg(F.count(F.lit(1)).alias("n_ratings"))
    listed = books.select(F.col("isbn").alias("listed_isbn")).where(F.col("listed_isbn").isNotNull()).distinct()
    unlisted = rated.join(listed, rated["rating_isbn"] == listed["listed_isbn"], "left_anti")
    keyed_listed = listed.withColumn("k", isbn_key("listed_isbn")).where(F.col("k") != "")
    return (unlisted.withColumn("k", isbn_key("rating_isbn")).join(keyed_listed, "k")
            .select("rating_isbn", "listed_isbn", "n_ratings"))
