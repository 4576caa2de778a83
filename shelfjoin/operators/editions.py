"""Editions: listings and ratings that spell one ISBN in different ways, brought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import PY_WHITESPACE, col
from .ratings import rating_sums


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, not at each place where ``use`` has it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _weighted(digits: Column, weights: list[int]) -> Column:
    """Sum of the digits of a text times ``weights``, one for each."""
    digit = lambda number, place: F.call_function("div", number, F.lit(10 ** place)) % 10
    return _once(digits.try_cast("bigint"), lambda number: sum(
        (digit(number, place) * w for place, w in enumerate(reversed(weights))), F.lit(0)))


def _check_digit(twelve: Column) -> Column:
    """The last digit of the 13-digit ISBN that starts with these twelve."""
    return ((10 - _weighted(twelve, [1, 3] * 6) % 10) % 10).cast("string")


def isbn13(isbn: Column | str) -> Column:
    """The 13-digit ISBN that a text names, or NULL if its form or check digit is wrong.

    Hyphens, white space and case don't matter.  Ten-character ISBNs, also those that lost
    a leading 0, are rewritten with the prefix 978.
    """
    def resolve(text: Column) -> Column:
        ten = F.when(F.length(text) == 9, F.concat(F.lit("0"), text)).otherwise(text)
        first = lambda c, n: F.substr(c, F.lit(1), F.lit(n))
        last = F.when(ten.endswith("X"), 10).otherwise(F.right(ten, F.lit(1)).try_cast("int"))
        twelve = F.concat(F.lit("978"), first(ten, 9))
        return (F.when(text.rlike(r"^97[89][0-9]{10}\z") & (F.right(text, F.lit(1)) == _check_digit(first(text, 12))), text)
                .when(ten.rlike(r"^[0-9]{9}[0-9X]\z") & ((_weighted(first(ten, 9), list(range(10, 1, -1))) + last) % 11 == 0),
                      F.concat(twelve, _check_digit(twelve))))

    return _once(F.translate(col(isbn), "x-" + PY_WHITESPACE, "X"), resolve)


def ratings_by_edition(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Listings, numeric ratings and their mean per edition that either table names.

    Rows whose ISBN names no edition are left out.  The title is that of the listing with
    the lowest id that has one.  Ratings are summed per ISBN text first, so that a text's
    check digit is worked out once and a much-rated book is no heavier than others.
    """
    listed = books.withColumn("isbn13", isbn13("isbn")).where("isbn13 IS NOT NULL").groupBy("isbn13").agg(
        F.min_by("book_title", F.when(F.col("book_title").isNotNull(), F.col("id"))).alias("title"),
        F.count(F.lit(1)).alias("n_listings"))
    rated = rating_sums(ratings).withColumn("isbn13", isbn13("isbn")).where("isbn13 IS NOT NULL").groupBy("isbn13").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return listed.join(rated, "isbn13", "full").select(
        "isbn13", "title", count("n_listings"), count("n_ratings"), F.try_divide("sum_rating", "n_ratings").alias("avg_rating"))
