"""Counts and averages of the unified catalog by category and decade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, col, is_partial_date
from ..session import materialize

# A quoted item in which a backslash makes the next character literal.
ITEM = r"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""


def list_items(text: Column | str) -> Column:
    """The distinct items of a list text like ``['Art', "Sea"]``; NULL for an empty list or any other text."""
    text = col(text)
    between = F.split(text, ITEM)
    is_gap = lambda mark: lambda gap: gap.rlike(rf"^{WS_CLASS}*{mark}{WS_CLASS}*\z")
    whole = (F.size(between) > 1) & is_gap(r"\[")(F.get(between, F.lit(0))) & is_gap(r"\]")(F.element_at(between, -1))
    inner = F.slice(between, F.lit(2), F.greatest(F.size(between) - 2, F.lit(0)))
    items = F.transform(F.regexp_extract_all(text, F.lit(ITEM), F.lit(0)),
                        lambda item: F.regexp_replace(F.substr(item, F.lit(2), F.length(item) - 2), r"(?s)\\(.)", "$1"))
    return F.when(whole & F.forall(inner, is_gap(",")), F.array_distinct(items))


def catalog_trends(catalog: DataFrame) -> DataFrame:
    """Books, rated books and their mean rating per category and decade, each alone, and in total.

    A book with several categories counts in each, but once per decade and in the total.
    Books are first summed per categories text and decade, so lists are read once each.
    """
    decade = F.when(is_partial_date("publisheddate"), F.floor(F.substr("publisheddate", F.lit(1), F.lit(4)).cast("int") / 10) * 10)
    books = materialize(catalog.groupBy("categories", decade.cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n_books"), F.count("avg_rating").alias("n_rated"), F.sum("avg_rating").alias("sum_rating")))
    by_category = books.withColumn("category", F.explode(F.coalesce(list_items("categories"), F.array(F.lit(None).cast("string")))))

    def level(name: str, rows: DataFrame, *keys: str) -> DataFrame:
        sums = rows.groupBy(*keys).agg(F.coalesce(F.sum("n_books"), F.lit(0)).alias("n_books"),
                                       F.coalesce(F.sum("n_rated"), F.lit(0)).alias("n_rated"), F.sum("sum_rating").alias("sum_rating"))
        key = lambda c, kind: (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c)
        return sums.select(F.lit(name).alias("level"), key("category", "string"), key("decade", "int"), "n_books", "n_rated",
                           F.try_divide("sum_rating", "n_rated").alias("avg_rating"))

    return (level("category_decade", by_category, "category", "decade").unionAll(level("category", by_category, "category"))
            .unionAll(level("decade", books, "decade")).unionAll(level("total", books)))
