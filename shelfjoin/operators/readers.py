"""Books whose readers overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .frames import with_serial_id

GROUPS = 16      # that books are dealt to; each two groups are compared in a place of their own
BLOCK = 1 << 22  # meetings of two books that are counted at once
_LOW = (1 << 32) - 1


def _shared(left: pa.ListArray, right: pa.ListArray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Values of ``left`` and ``right`` that stand together in two or more rows, and in how many.

    All rows of one left value are counted together, about ``block`` meetings at a time.
    """
    size, start = (np.asarray(x) for x in (right.value_lengths(), right.offsets[:-1]))
    start = start - start[:1]
    names, others = np.unique(right.flatten().to_numpy(), return_inverse=True)
    books, a = np.unique(left.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(left)), np.asarray(left.value_lengths()))
    order = np.argsort(a, kind="stable")
    a, row = a[order], row[order]
    stops = np.flatnonzero(np.append(a[1:] != a[:-1], True)) + 1
    met_by = np.cumsum(size[row])[stops - 1]
    done = 0
    while done < len(stops):
        upto = max(done + 1, np.searchsorted(met_by, (met_by[done - 1] if done else 0) + block, "right"))
        now = slice(stops[done - 1] if done else 0, stops[upto - 1])
        n = size[row[now]]
        at = np.arange(n.sum()) + np.repeat(start[row[now]] - (np.cumsum(n) - n), n)
        met = np.repeat(a[now] << 32, n) | others[at]
        met.sort()
        first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
        count = np.diff(np.append(first, len(met)))
        met = met[first[count > 1]]
        yield books[met >> 32], names[met & _LOW], count[count > 1]
        done = upto


def _best(pairs: np.ndarray, best: int | None) -> np.ndarray:
    """The ``best`` most similar others of every book, or all."""
    if best is None or not len(pairs):
        return pairs
    pairs = pairs[np.lexsort((pairs["other"], -pairs["similarity"], pairs["book"]))]
    first = np.flatnonzero(np.append(True, pairs["book"][1:] != pairs["book"][:-1]))
    return pairs[np.arange(len(pairs)) - np.repeat(first, np.diff(np.append(first, len(pairs)))) < best]


def _overlaps(reads: DataFrame, best: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(book, other, shared, similarity)`` for books with two or more common readers, and the books' ``(book, isbn)``.

    Books are numbered in the order of their ISBN texts and dealt to groups.  What moves is
    a reader's list of books per group, once for each group that it meets, and never a pair
    of books: readers of very many books have too many of them.  The place where two groups
    meet sees all common readers of their books, so it counts them and keeps the ``best``.
    """
    books = materialize(with_serial_id(reads.groupBy("isbn").agg(F.count(F.lit(1)).alias("n")), "book", order=[F.col("isbn")]))
    value = F.call_function("shiftleft", F.col("book"), F.lit(32)).bitwiseOR(F.col("n"))
    lists = (reads.join(books, "isbn").select("user_id", F.pmod("book", F.lit(GROUPS)).cast("int").alias("group"), value.alias("value"))
             .repartition("user_id").groupBy("user_id", "group").agg(F.collect_list("value").alias("books"))
             .groupBy("user_id").agg(F.collect_list(F.struct("group", "books")).alias("lists")))
    met = (lists.select("lists", F.explode("lists").alias("l"))
           .select("l", F.explode(F.filter("lists", lambda r: r["group"] >= F.col("l.group"))).alias("r"))
           .select(F.col("l.group").alias("i"), F.col("r.group").alias("j"), F.col("l.books").alias("left"), F.col("r.books").alias("right"))
           .where("i < j or size(left) > 1"))
    block, kind = BLOCK, np.dtype([("book", "i8"), ("other", "i8"), ("shared", "i8"), ("similarity", "f8")])

    def compare(table: pa.Table) -> pa.Table:
        left, right = (table[c].combine_chunks() for c in ("left", "right"))
        within = table["i"][0] == table["j"][0]
        found, back = [], []
        for a, b, shared in _shared(left, right, block):
            pairs = np.empty(len(a), kind)
            pairs["book"], pairs["other"], pairs["shared"] = a >> 32, b >> 32, shared
            pairs["similarity"] = shared / ((a & _LOW) + (b & _LOW) - shared)
            if within:
                pairs = pairs[a != b]
            else:  # the same pairs, seen from the other book
                turned = pairs.copy()
                turned["book"], turned["other"] = pairs["other"], pairs["book"]
                back.append(turned)
                if best and sum(map(len, back[1:])) > max(block, len(back[0])):
                    back = [_best(np.concatenate(back), best)]
            found.append(_best(pairs, best))
        out = np.concatenate([*found, _best(np.concatenate([np.empty(0, kind), *back]), best)])
        return pa.table({c: np.ascontiguousarray(out[c]) for c in kind.names})

    places = GROUPS * (GROUPS + 1) // 2
    pairs = met.repartition(places, "i", "j").groupBy("i", "j").applyInArrow(compare, "book long, other long, shared long, similarity double")
    return pairs, books.select("book", "isbn")


def shared_readers(reads: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``shared``) for all books ``a < b`` with two or more common readers.

    ``reads`` holds distinct (``isbn``, ``user_id``).
    """
    pairs, books = _overlaps(reads)
    a, b = (books.select(F.col("book").alias(number), F.col("isbn").alias(name)) for number, name in (("book", "a"), ("other", "b")))
    return pairs.where("book < other").join(a, "book").join(b, "other").select("a", "b", "shared")


def similar_books(ratings: DataFrame, best: int = 10) -> DataFrame:
    """For every rated book, the ``best`` others by common readers over all readers of the two.

    Whoever has a row for a book is its reader, whatever the rating.  Pairs need two common
    readers; ties go to the lower ISBN text.
    """
    reads = materialize(ratings.select("isbn", "user_id").where("isbn IS NOT NULL AND user_id IS NOT NULL").distinct())
    pairs, books = _overlaps(reads, best)
    order = Window.partitionBy("book").orderBy(F.desc("similarity"), "other")
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
    return (ranked.join(books, "book").join(books.select(F.col("book").alias("other"), F.col("isbn").alias("similar_isbn")), "other")
            .select("isbn", "rank", "similar_isbn", "shared", "similarity"))
