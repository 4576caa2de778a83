"""Data-quality jobs over the first catalog and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import frames
from ..operators import profile as prof
from ..session import run_dir
from ..sources import files
from ..sources.tables import L1_TEXT_COLUMNS, l1_books, l2_books, l2_ratings

LOOKUP_TITLE = "The Quiet Lantern Almanac"


def frame_info(spark: SparkSession, root: str) -> DataFrame:
    """Row count, and per column its type and non-null count."""
    return prof.frame_info(l1_books(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing and distinct counts and text length range per column but id."""
    return prof.profile_columns(l1_books(spark, root), exclude=["id"]).select(
        "column_name", "missing", "distinct_values", "min_length", "max_length")


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct count and median text length per text column."""
    return prof.approx_profile_columns(l1_books(spark, root), L1_TEXT_COLUMNS)


def profile_values(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent values of each text column."""
    return prof.profile_values(l1_books(spark, root), L1_TEXT_COLUMNS, k=10)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows and missing cells of the table without its id."""
    return prof.profile_table(l1_books(spark, root), exclude=["id"])


def missingness_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of missing values between each pair of columns."""
    return prof.missingness_correlation(l1_books(spark, root), exclude=["id"])


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles occurring more than once, most frequent first."""
    return prof.duplicate_titles(l1_books(spark, root), "title")


def distinct_formats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct digit masks of published dates."""
    return prof.distinct_formats(l1_books(spark, root), "publisheddate")


def format_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published dates counted by shape mask."""
    return prof.format_counts(l1_books(spark, root), "publisheddate")


def valid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Published dates kept when partial-date shaped, else blanked."""
    return l1_books(spark, root).select("id", T.valid_partial_date("publisheddate").alias("publisheddate_valid"))


def fix_swapped(spark: SparkSession, root: str) -> DataFrame:
    """Date and categories swapped where categories holds a date and the date is missing."""
    from ..operators.repair import fix_swapped as swap
    return swap(l1_books(spark, root)).select("id", "publisheddate", "categories")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no NULL in any column."""
    return frames.drop_incomplete(l1_books(spark, root))


def row_slice(spark: SparkSession, root: str) -> DataFrame:
    """Rows 101 to 150 in id order."""
    return frames.row_slice(l1_books(spark, root), [F.col("id")], 101, 150)


def lookup_title(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose title equals a given text exactly."""
    return frames.lookup(l1_books(spark, root), "title", LOOKUP_TITLE)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings row with a dense surrogate id from 1."""
    return frames.with_serial_id(l2_ratings(spark, root), "id")


def split_halves(spark: SparkSession, root: str) -> DataFrame:
    """The L2 book list split by id order into halves, each written to its own folder."""
    halves = files.split_halves(l2_books(spark, root), "id")
    files.write_halves_parquet(halves, run_dir(spark, "split_halves"))
    return halves.select("id", "half")


def concat_parts(spark: SparkSession, root: str) -> DataFrame:
    """The two written halves of the L2 book list stacked back by column name."""
    out = run_dir(spark, "concat_parts")
    files.write_halves_parquet(files.split_halves(l2_books(spark, root), "id"), out)
    parts = [spark.read.parquet(f"{out}/half={h}") for h in (1, 2)]
    return frames.concat_parts(*parts).select("id", "isbn", "book_title", "book_author")


def write_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The L2 book list written as CSV with a header and read back."""
    out = run_dir(spark, "write_csv_roundtrip") + "/l2_books"
    files.write_csv(l2_books(spark, root), out)
    return files.read_csv(spark, out, "id bigint, isbn string, book_title string, book_author string")
