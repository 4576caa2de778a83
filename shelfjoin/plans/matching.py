"""Batched best-match jobs: next batch, one increment, full resumable runs and their progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import batch as bt
from ..operators import linkage as lk
from ..session import materialize, stable_dir
from ..sources.tables import files_key, l1_books, l2_books

TITLE_BATCH_SIZE = 5000
BATCH_SIZE = 1000


def _open_sides(spark: SparkSession, root: str):
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    exact = materialize(lk.exact_pairs(l1, l2))
    return lk.unmatched_rows(l1, exact.select("l1_id")), lk.unmatched_rows(l2, exact.select("l2_id"))


def next_batch(spark: SparkSession, root: str) -> DataFrame:
    """The next 1,000 L2 books without an exact match, in title order."""
    _, l2_open = _open_sides(spark, root)
    return bt.next_batch(l2_open, BATCH_SIZE)


def _first_batch(spark: SparkSession, root: str):
    l1_open, l2_open = _open_sides(spark, root)
    batch = materialize(bt.next_batch(l2_open, BATCH_SIZE).select("id"))
    rows = l2_open.join(batch, "id")
    matches = lk.pick_best(lk.best_candidates(l1_open, rows))
    return l1_open, rows, matches


def unmatched_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """First-batch rows whose title is not among the titles of the batch's matched rows."""
    _, rows, matches = _first_batch(spark, root)
    matched_titles = rows.join(matches.select(F.col("l2_id").alias("id")), "id").select("book_title").distinct()
    return rows.join(matched_titles, "book_title", "left_anti").select(
        F.col("id").alias("l2_id"), "isbn", "book_title", F.lit(None).cast("double").alias("sim"))


def _log(spark: SparkSession, root: str, job: str, batch_size: int) -> bt.RunLog:
    """The run's log in a folder fixed by the input files: a rerun resumes it, and new files start anew."""
    return bt.RunLog(spark, stable_dir(spark, job, root, batch_size, files_key(spark, root, "l1_books", "l2_books")))


def _ids(df: DataFrame, side: str, column: str) -> DataFrame:
    return df.select(F.lit(side).alias("side"), F.col(column).alias("id")).distinct()


def _match_by_id(spark: SparkSession, root: str, until: int | None = None) -> bt.RunLog:
    """Run the batches over books without an exact match; each match closes its two books.

    Candidates are only looked for in the batches ``until`` which the run goes.
    """
    log = _log(spark, root, "run_matching", BATCH_SIZE)
    l1, l2 = l1_books(spark, root), l2_books(spark, root)

    def prepare() -> bt.Matcher:
        exact = log.once("exact_pairs", lambda: lk.exact_pairs(l1, l2))
        l1_open, l2_open = lk.unmatched_rows(l1, exact.select("l1_id")), lk.unmatched_rows(l2, exact.select("l2_id"))
        visited = log.once("visited", lambda: bt.number_batches(l2_open, BATCH_SIZE))

        def find() -> DataFrame:
            now, rows = visited, l2_open
            if until is not None:
                now = visited.where(F.col("batch") <= until)
                rows = l2_open.join(now.select(F.col("l2_id").alias("id")), "id", "left_semi")
            return lk.best_candidates(l1_open, rows).join(now, "l2_id").withColumn("closes", F.col("l1_id"))

        name = "candidates" if until is None else f"candidates_until_{until}"
        return bt.Matcher(visited, log.once(name, find), ledger=lambda picks, _: picks,
                          closed=lambda picks, _: _ids(picks, "l1", "l1_id").unionAll(_ids(picks, "l2", "l2_id")))

    bt.run_batches(log, prepare, until)
    return log


def match_batch(spark: SparkSession, root: str) -> DataFrame:
    """One increment: the first batch's best matches, appended to the run's ledger and closed by id."""
    return _match_by_id(spark, root, until=1).table("ledger").where("batch = 1").select("l2_id", "l1_id", "sim")


def run_matching(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's matches from the run's ledger; the log keeps closed ids and a status row per batch."""
    return _match_by_id(spark, root).table("ledger").select("batch", "l2_id", "l1_id", "sim")


def match_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows processed and matched, running totals and the completed flag."""
    return bt.progress(_match_by_id(spark, root).status())


def match_by_title(log: bt.RunLog, l1: DataFrame, l2: DataFrame, batch_size: int) -> DataFrame:
    """Run batches over all L2 books where a batch closes its titles in both catalogs.

    Returns ``(batch, l2_id, l1_id, sim)``: a row per match, and one without a match per
    unmatched book whose title no matched book of its batch has.
    """
    def prepare() -> bt.Matcher:
        def find() -> DataFrame:
            open_books = l2.join(visited.select(F.col("l2_id").alias("id")), "id", "left_semi")
            titles = l1.select(F.col("id").alias("l1_id"), F.col("title").alias("closes"))
            return lk.best_candidates(l1, open_books).join(visited.select("l2_id", "batch"), "l2_id").join(titles, "l1_id")

        def record(picks: DataFrame, rows: DataFrame) -> DataFrame:
            matched = rows.join(picks.select("l2_id"), "l2_id").select("batch", "book_title").distinct()
            left = rows.join(matched, ["batch", "book_title"], "left_anti").select(
                "batch", "l2_id", *(F.lit(None).cast(t).alias(c) for c, t in (("l1_id", "bigint"), ("sim", "double"), ("closes", "string"))))
            return picks.unionByName(left)

        def close(picks: DataFrame, rows: DataFrame) -> DataFrame:
            titled = l1.join(picks.select(F.col("closes").alias("title")).distinct(), "title", "left_semi")
            same = l2.join(rows.select("book_title").distinct(), "book_title", "left_semi")
            untitled = rows.where("book_title is null")
            return _ids(titled, "l1", "id").unionAll(_ids(same, "l2", "id")).unionAll(_ids(untitled, "l2", "l2_id"))

        visited = log.once("visited", lambda: bt.number_title_batches(l2, batch_size))
        return bt.Matcher(visited, log.once("candidates", find), ledger=record, closed=close)

    bt.run_batches(log, prepare)
    return log.table("ledger").select("batch", "l2_id", "l1_id", "sim")


def run_title_matching(spark: SparkSession, root: str) -> DataFrame:
    """Matches and unmatched titles of the older matcher, which closes both catalogs by title."""
    return match_by_title(_log(spark, root, "run_title_matching", TITLE_BATCH_SIZE),
                          l1_books(spark, root), l2_books(spark, root), TITLE_BATCH_SIZE)
