"""Readers for the four source tables of the catalog integration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

L1_COLUMNS = ["id", "correct", "title", "description", "authors", "publisher",
              "publisheddate", "categories"]
L1_TEXT_COLUMNS = L1_COLUMNS[2:]
L2_COLUMNS = ["id", "isbn", "book_title", "book_author"]
RATING_COLUMNS = ["user_id", "isbn", "book_rating"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def l1_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw physical lines of the L1 delivery files: file, line_no, line."""
    return table(spark, root, "l1_lines").select("file", "line_no", "line")


def l1_books(spark: SparkSession, root: str) -> DataFrame:
    """The first catalog, one row per loaded record, keyed by ``id``."""
    return table(spark, root, "l1_books").select(*L1_COLUMNS)


def l2_books(spark: SparkSession, root: str) -> DataFrame:
    """The second catalog, keyed by ``id`` and listing an ISBN."""
    return table(spark, root, "l2_books").select(*L2_COLUMNS)


def l2_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered rating of the second catalog."""
    return table(spark, root, "l2_ratings").select(*RATING_COLUMNS)


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``(file_path, file_size, file_modification_time)`` of every file of a table that has rows."""
    return table(spark, root, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()


def files_key(spark: SparkSession, root: str, *names: str) -> str:
    """A text that changes when the files of any of these tables do: their names, sizes or times."""
    keys = []
    for name in names:
        found = table_files(spark, root, name)
        file = F.xxhash64(F.struct(*found.columns)).cast("decimal(20,0)")
        keys.append(found.agg(F.count(F.lit(1)), F.sum(file)).first())
    return "/".join(f"{name}:{n}:{digest}" for name, (n, digest) in zip(names, keys))
