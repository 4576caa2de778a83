"""Works: the listings that confirmed links connect, merged into one record each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ratings import rating_sums


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``group``): the smallest node that every node of ``links`` ``(a, b)`` reaches.

    Every node points to its smallest neighbour if that is smaller; following the
    pointers to their ends gives trees.  Each tree becomes one node, and the links left
    between trees are treated alike, until there are none.  A round at least halves the
    nodes that still have links, so chains of any length take few.
    """
    edges = materialize(links.select("a", "b").where("a != b").distinct())
    found = links.select(F.col("a").alias("node")).unionAll(links.select("b")).distinct().withColumn("group", F.col("node"))
    while edges.take(1):
        both = edges.unionAll(edges.select("b", "a"))
        up = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top"))
                         .withColumn("top", F.least("node", "top")))
        while True:  # each pass doubles the way that a pointer covers
            above = up.select(F.col("node").alias("top"), F.col("top").alias("higher"))
            further = materialize(up.join(above, "top").select("node", F.col("higher").alias("top"), (F.col("higher") != F.col("top")).alias("moved")))
            up = further.select("node", "top")
            if not further.where("moved").take(1):
                break
        step = lambda df, column: df.join(up.withColumnRenamed("node", column), column, "left").withColumn(
            column, F.coalesce("top", column)).drop("top")
        found = materialize(step(found, "group"))
        edges = materialize(step(step(edges, "a"), "b").select("a", "b").where("a != b").distinct())
    return found.select("node", "group")


def merge_works(links: DataFrame, listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """One record per work from ``listings`` (``source``, ``id`` and catalog columns) and ``links`` (``l1_id``, ``l2_id``).

    Each text comes from the listing with the lowest id that has one, by the catalog that
    knows it best: ISBN and title from L2, the rest from L1.  A listing without links is a
    work of its own.  The average is over the ratings of all the work's ISBNs.
    """
    # L1 ids become even nodes and L2 ids odd ones.
    groups = connected(links.select((F.col("l1_id") * 2).alias("a"), (F.col("l2_id") * 2 + 1).alias("b")))
    node = F.col("id") * 2 + (F.col("source") == "l2").cast("int")
    rows = listings.withColumn("node", node).join(groups, "node", "left").withColumn("work", F.coalesce("group", "node"))

    def first(column: str, *sources: str):
        has = F.col(column).isNotNull() & (F.col(column) != "")
        return F.coalesce(*[F.min_by(column, F.when(has & (F.col("source") == s), F.col("id"))) for s in sources]).alias(column)

    def of(source: str, value):
        return F.when(F.col("source") == source, value)

    isbns = rows.where("isbn is not null").select("work", "isbn").distinct()
    rated = isbns.join(rating_sums(ratings), "isbn", "left").groupBy("work").agg(
        F.count(F.lit(1)).alias("n_isbns"), F.try_divide(F.sum("sum_rating"), F.sum("n_ratings")).alias("avg_rating"))
    merged = rows.groupBy("work").agg(
        F.min(of("l1", F.col("id"))).alias("l1_id"), F.min(of("l2", F.col("id"))).alias("l2_id"),
        F.count(of("l1", 1)).alias("n_l1"), F.count(of("l2", 1)).alias("n_l2"),
        first("isbn", "l2"), first("title", "l2", "l1"), first("description", "l1"), first("authors", "l1", "l2"),
        first("publisher", "l1"), first("publisheddate", "l1"), first("categories", "l1"))
    return merged.join(rated, "work", "left").select(
        "l1_id", "l2_id", "n_l1", "n_l2", F.coalesce("n_isbns", F.lit(0)).cast("bigint").alias("n_isbns"), "isbn", "title",
        "description", "authors", "publisher", "publisheddate", "categories", "avg_rating")
