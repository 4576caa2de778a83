"""Assembly of the unified catalog from the match ledger and rating averages.

Four branches, each a projection of a join on ids or ISBN text:

* matched: confirmed pairs; ISBN and title from L2, authors and the other
  fields from L1;
* l1_only: L1 books in no pair, with their own fields and no ISBN;
* l2_only: L2 books in no pair: ISBN, title, author;
* rating_only: rated ISBNs equal to no L2 ISBN (every L2 book is in the ledger).

``avg_rating`` is the ISBN's average whenever the row has an ISBN.  Books
whose only links are rejected fuzzy pairs appear nowhere unless
``keep_rejected`` asks for them as one-sided rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import project_to
from .ratings import orphan_ratings

CATALOG_SCHEMA = {c: "string" for c in ["origin", "isbn", "title", "authors", "description", "publisher",
                                        "publisheddate", "categories"]} | {"avg_rating": "double"}
CATALOG_COLUMNS = list(CATALOG_SCHEMA)
ORIGINS = ["matched", "l1_only", "l2_only", "rating_only"]
L2_NAMES = {"title": "book_title", "authors": "book_author"}  # catalog columns that L2 calls otherwise
_L1_FIELDS = ["description", "publisher", "publisheddate", "categories"]
_ROW = {"origin": "string", "l1_id": "bigint", "l2_id": "bigint", "isbn": "string"}


def catalog_rows(ledger: DataFrame, isbns: DataFrame, averages: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """What each catalog row is made of: ``(origin, l1_id, l2_id, isbn)``, ``isbn`` for rating-only rows alone."""
    parts = [ledger.where("authors_match").withColumn("origin", F.lit("matched")),
             ledger.where(F.col("stage").isin("l1_only", "l2_only")).withColumn("origin", F.col("stage")),
             orphan_ratings(averages, isbns).withColumn("origin", F.lit("rating_only"))]
    if keep_rejected:
        parts += [rejected_only(ledger, f"{side}_id").withColumn("origin", F.lit(f"{side}_only")) for side in ("l1", "l2")]
    out = project_to(parts[0], _ROW)
    for part in parts[1:]:
        out = out.unionAll(project_to(part, _ROW))
    return out


def book_digests(l1: DataFrame, l2: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both lists of books with 16 bytes in place of their texts, for :func:`attach_books`.

    Catalog rows made of them are equal just when those with the texts are.  L1's ``authors``
    stands for its further fields too, as every row takes these together; they are NULL.
    """
    def digest(*columns: str) -> Column:
        each = [F.coalesce(F.sha2(F.col(c), 256), F.lit("-")) for c in columns]  # NULL differs from ''
        return F.unhex(F.substring(F.sha2(F.concat(*each), 256), 1, 32))

    return (l1.select("id", digest("title").alias("title"), digest("authors", *_L1_FIELDS).alias("authors"),
                      *[F.lit(None).cast("string").alias(c) for c in _L1_FIELDS]),
            l2.select("id", "isbn", *[digest(c).alias(c) for c in L2_NAMES.values()]))


def attach_books(rows: DataFrame, l1: DataFrame, l2: DataFrame, averages: DataFrame | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` of :func:`catalog_rows`, which may have more columns, with the catalog's columns.

    Rows lacking a part would all meet on its NULL key, so a hash of the whole row spreads
    them.  The long texts of L1 come last and move once.  Without ``averages`` there is no
    ``avg_rating``; ``keep`` names book ids that stay in the result.
    """
    more = [c for c in rows.columns if c not in _ROW]

    def attach(df: DataFrame, part: DataFrame, key: str) -> DataFrame:
        spread = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*df.columns))
        return df.withColumn("_spread", spread).join(
            part.withColumn("_spread", F.xxhash64(key)), ["_spread", key], "left").drop("_spread")

    listed = l2.select(F.col("id").alias("l2_id"), F.col("isbn").alias("l2_isbn"), "book_title", "book_author")
    rated = attach(rows, listed, "l2_id").withColumn("isbn", F.coalesce("l2_isbn", "isbn")).drop("l2_isbn")
    if averages is not None:
        rated = attach(rated, averages, "isbn")
    books = l1.select(F.col("id").alias("l1_id"), "title", "authors", *_L1_FIELDS)
    full = attach(rated, books, "l1_id")
    return full.select(*more, *keep, "origin", "isbn", F.when(F.col("l2_id").isNotNull(), F.col("book_title")).otherwise(F.col("title")).alias("title"),
                       F.when(F.col("l1_id").isNotNull(), F.col("authors")).otherwise(F.col("book_author")).alias("authors"),
                       *_L1_FIELDS, *(["avg_rating"] if averages is not None else []))


def build_catalog(ledger: DataFrame, l1: DataFrame, l2: DataFrame, averages: DataFrame,
                  keep_rejected: bool = False) -> DataFrame:
    """The unified catalog with an ``origin`` column naming its branch."""
    return attach_books(catalog_rows(ledger, l2.select("isbn"), averages, keep_rejected), l1, l2, averages)


def list_books(l1: DataFrame, l2: DataFrame) -> DataFrame:
    """The listings of both catalogs in the catalog's columns, with ``source`` and ``id``; what a side lacks is NULL."""
    texts = ["isbn", "title", "description", "authors", "publisher", "publisheddate", "categories"]
    schema = {"source": "string", "id": "bigint"} | {c: CATALOG_SCHEMA[c] for c in [*texts, "avg_rating"]}
    return project_to(l1.withColumn("source", F.lit("l1")), schema).unionAll(
        project_to(l2.withColumn("source", F.lit("l2")), schema, L2_NAMES))


def rejected_only(ledger: DataFrame, id_col: str) -> DataFrame:
    """Ids whose every ledger row is a fuzzy pair left unconfirmed."""
    rows = ledger.where(F.col(id_col).isNotNull())
    per_id = rows.groupBy(id_col).agg(
        F.count_if(~((F.col("stage") == "fuzzy") & F.col("authors_match").isNull())).alias("other"))
    return per_id.where(F.col("other") == 0).select(id_col)


def origin_rank(c: Column | str = "origin") -> Column:
    """Branch order matched, l1_only, l2_only, rating_only as 0..3."""
    c = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(o) for o in ORIGINS]), c)
