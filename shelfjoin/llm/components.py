"""Connected components of a link table, by repeated distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table


def component_ids(links: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node that each linked node reaches.

    ``links`` has columns ``a`` and ``b``.  Every round ties each node to the
    smallest of its neighbours, first for the larger neighbours, then for the
    smaller ones, until no link changes; each component is a star by then.  A round
    costs two joins on one minimum per node, so a node with very many links is a
    skewed join that Spark splits, never a group in one task.  Each round is written
    to the shared folder, so a lost executor costs no earlier one.
    """
    folder = run_dir(links.sparkSession, "components")
    edges = write_table(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        turn += 1
        edges = write_table(_small_star(_large_star(edges)), f"{folder}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    centers = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centers)


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node next to it, or to the node itself."""
    smallest = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    return edges.join(smallest, "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    tied = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()
