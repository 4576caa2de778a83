"""A later delivery applied to the books already listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import alnum_key, strip

GAPS = ["description", "publisher", "publisheddate", "categories"]
FIELDS = ["title", "description", "authors", "publisher", "publisheddate", "categories"]
KEYS = ["title_key", "authors_key"]


def _blank(column: str):
    return F.coalesce(strip(column) == "", F.lit(True))


def _keyed(df: DataFrame) -> DataFrame:
    """``df`` with the keys that tell books apart; both are NULL where title or authors lack one."""
    title, authors = alnum_key("title"), alnum_key("authors")
    has = (title != "") & (authors != "")
    return df.withColumns({"title_key": F.when(has, title), "authors_key": F.when(has, authors)})


def merge_delivery(books: DataFrame, late: DataFrame) -> DataFrame:
    """``books`` with their gaps filled from the records of ``late``, and the books that only ``late`` has.

    Books are the same when title and authors agree in their ASCII letters and digits.  A
    gap is a NULL or blank field of ``GAPS``; it takes the first value that a record of the
    book has, by file and line.  ``status`` tells 'filled', 'kept' and 'new' rows apart.
    New books have no id, but the file and line of their first record; a record without
    title or authors is a book of its own.  Only rows with a gap and both keys are joined.
    """
    place = F.struct("file", "line_no")
    late, books = _keyed(late), _keyed(books)
    first_value = lambda c: F.min_by(c, F.when(~_blank(c), place)).alias(f"late_{c}")
    merged = late.where("title_key IS NOT NULL").groupBy(*KEYS).agg(
        *map(first_value, GAPS), F.min_by(F.struct("file", "line_no", *FIELDS), place).alias("first"))

    gap = F.col("title_key").isNotNull() & F.greatest(*map(_blank, GAPS))
    fills = {c: _blank(c) & F.col(f"late_{c}").isNotNull() for c in GAPS}
    filled = lambda c: F.when(fills[c], F.col(f"late_{c}")).otherwise(F.col(c)).alias(c) if c in fills else F.col(c)
    no_place = [F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("line_no")]
    with_gaps = books.where(gap).join(merged.drop("first"), KEYS, "left").select(
        "id", *no_place, F.when(F.greatest(*fills.values()), "filled").otherwise("kept").alias("status"), *map(filled, FIELDS))
    others = books.where(~gap).select("id", *no_place, F.lit("kept").alias("status"), *FIELDS)

    new = [F.lit(None).cast("bigint").alias("id"), "file", "line_no", F.lit("new").alias("status")]
    unlisted = merged.join(books.select(*KEYS), KEYS, "left_anti").select("first.*", *[f"late_{c}" for c in GAPS])
    return (with_gaps.unionAll(others).unionAll(unlisted.select(*new, *map(filled, FIELDS)))
            .unionAll(late.where("title_key IS NULL").select(*new, *FIELDS)))
