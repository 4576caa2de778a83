"""Batched best-match: L2 books visited in title order, each given its best L1 book still open.

A batch gives each of its L2 books the most similar L1 candidate that no earlier batch
has closed; books of one batch may share an L1 book.  A match closes the L1 book, or
every L1 book with its title.  Rather than one Spark job per batch, the same result is
reached by a fixed point over many batches at once:

    pick(r) = best candidate x of r with claim(x) >= batch(r)
    claim(x) = lowest batch of any row whose pick closes x

Iterating from "every L1 book free" settles at least one more batch per round (the first
is right from the start, and a batch only depends on the claims of earlier ones), and
the only fixed point is the sequential result, so it stops as soon as no pick changes.

A run is kept in a :class:`RunLog`, which takes its batches in a few commits: a stopped
run goes on after the last one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, write_table
from .frames import with_serial_id

COMMITS = 4  # of a whole run, whatever its size


def title_order() -> list[Column]:
    return [F.col("book_title").asc_nulls_last(), F.col("id")]


def next_batch(l2_open: DataFrame, batch_size: int) -> DataFrame:
    """The first ``batch_size`` open L2 rows by ``(book_title, id)``, NULL titles last."""
    return l2_open.select("id", "book_title").orderBy(*title_order()).limit(batch_size)


def number_batches(l2_open: DataFrame, batch_size: int) -> DataFrame:
    """``(l2_id, batch)`` for every open L2 row, batches cut in title order."""
    pos = with_serial_id(l2_open.select("id", "book_title"), "_pos", order=title_order())
    return pos.select(F.col("id").alias("l2_id"),
                      (F.floor((F.col("_pos") - 1) / batch_size) + 1).cast("bigint").alias("batch"))


def number_title_batches(l2: DataFrame, batch_size: int) -> DataFrame:
    """``(batch, l2_id, book_title)`` where a batch also closes all other rows with its titles.

    A batch is the first ``batch_size`` open rows in title order, so the next one starts
    behind the last title of this one; rows without a title close one by one.  Rows that
    others close are in no batch.  From every row that could start a batch, the start of
    the next one is looked up, then of the second, fourth and so on by joining the table
    with itself, which leads from the first row to all starts in few joins.
    """
    rows = with_serial_id(l2.select("id", "book_title"), "pos", order=title_order())
    titles = rows.where("book_title is not null").groupBy("book_title").agg(F.min("pos").alias("start"), F.max("pos").alias("stop"))
    rows = materialize(rows.join(titles, "book_title", "left").select(
        F.col("id").alias("l2_id"), "book_title", "pos", F.coalesce("start", "pos").alias("start"), F.coalesce("stop", "pos").alias("stop")))
    n_rows = rows.agg(F.coalesce(F.max("pos"), F.lit(0))).first()[0]

    # The last row of a batch stands batch_size - 1 behind its start.
    after = rows.select((F.col("pos") - batch_size + 1).alias("start"), (F.col("stop") + 1).alias("next")).where(F.col("next") <= n_rows)
    leaps = [materialize(rows.where("pos = start").select("start").join(after, "start"))]
    while batch_size << len(leaps) < n_rows:
        again = leaps[-1].select(F.col("start").alias("next"), F.col("next").alias("further"))
        leaps.append(materialize(leaps[-1].join(again, "next").select("start", F.col("further").alias("next"))))
    starts = rows.where("pos = 1").select("start")
    for leap in reversed(leaps):
        starts = materialize(starts.unionAll(starts.join(leap, "start").select("next")))

    numbered = with_serial_id(starts, "batch", order=[F.col("start")]).withColumnRenamed("start", "first")
    part = F.floor((F.col("first") - 1) / batch_size)
    numbered = numbered.withColumn("part", F.explode(F.array(part, part + 1)))  # a batch lies in two stretches at most
    return (rows.withColumn("part", F.floor((F.col("pos") - 1) / batch_size)).join(numbered, "part")
            .where((F.col("pos") >= F.col("first")) & (F.col("pos") < F.col("first") + batch_size))
            .select("batch", "l2_id", "book_title"))


def settle_picks(candidates: DataFrame) -> DataFrame:
    """The batched assignment over ``candidates`` ``(batch, l2_id, l1_id, sim, closes)``, same columns.

    ``closes`` is what a match closes to later batches: the L1 id, or its title.
    """
    picks = materialize(_pick(candidates))
    while True:
        claims = picks.groupBy("closes").agg(F.min("batch").alias("claim"))
        allowed = candidates.join(claims, "closes", "left").where("claim is null or claim >= batch")
        following = materialize(_pick(allowed.select(candidates.columns)))
        changed = (picks.select("l2_id", F.col("l1_id").alias("old")).join(following.select("l2_id", "l1_id"), "l2_id", "full")
                   .where("not old <=> l1_id").take(1))
        picks = following
        if not changed:
            return picks


def _pick(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("sim")).alias("unlike"), "l1_id", "closes", "batch")).alias("b")
    return candidates.groupBy("l2_id").agg(best).select(
        "b.batch", "l2_id", "b.l1_id", (-F.col("b.unlike")).alias("sim"), "b.closes")


class RunLog:
    """The lasting tables of one run under ``folder``: a ledger, closed rows, and a log of finished batches.

    Every table is written to a folder of its own and counts once Spark has finished it.
    A commit writes its ledger rows and closed rows first and its log entry last, which
    names them, so a stop at any point neither loses nor repeats a batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def finished(self, name: str) -> list[str]:
        """Folders of the finished tables called ``name``."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(f.getPath().getParent().toString() for f in files or [])

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table called ``name``, built and written unless an earlier run has finished it."""
        found = self.finished(name)
        return self.spark.read.parquet(found[0]) if found else write_table(build(), f"{self.folder}/{name}/{uuid.uuid4().hex}")

    def commit(self, ledger: DataFrame, closed: DataFrame, status: DataFrame) -> None:
        """Append finished batches: their ledger rows, what they close, and their ``status`` rows."""
        part = uuid.uuid4().hex
        ledger.write.parquet(f"{self.folder}/ledger/{part}")
        closed.write.parquet(f"{self.folder}/closed/{part}")
        status.withColumn("part", F.lit(part)).coalesce(1).write.parquet(f"{self.folder}/log/{part}")

    def status(self) -> DataFrame | None:
        """``(batch, processed, matched)`` of all committed batches, if any."""
        found = self.finished("log")
        return self.spark.read.parquet(*found).select("batch", "processed", "matched") if found else None

    def table(self, name: str) -> DataFrame:
        """All committed rows of ``ledger`` or ``closed``."""
        return self.spark.read.parquet(*[f"{self.folder}/{name}/{path.rsplit('/', 1)[1]}" for path in self.finished("log")])


@dataclass
class Matcher:
    """What a batched run works on, and what it records of a batch."""

    visited: DataFrame      # batch, l2_id, and more for the two functions
    candidates: DataFrame   # batch, l2_id, l1_id, sim, closes
    ledger: Callable[[DataFrame, DataFrame], DataFrame]  # rows from the picks and the visited rows of some batches
    closed: Callable[[DataFrame, DataFrame], DataFrame]  # side, id: rows that they close


def run_batches(log: RunLog, prepare: Callable[[], Matcher], until: int | None = None) -> None:
    """Commit all batches that ``log`` doesn't have yet, or those up to number ``until``."""
    sizes = log.once("sizes", lambda: prepare().visited.groupBy("batch").agg(F.count(F.lit(1)).alias("processed")))
    n_batches = sizes.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    end = n_batches if until is None else min(until, n_batches)
    status = log.status()
    start = 1 + (status.agg(F.max("batch")).first()[0] if status else 0)
    step = -(-n_batches // COMMITS)
    while start <= end:
        matcher = prepare()
        stop = min(end, start + step - 1)
        now = F.col("batch").between(start, stop)
        candidates = matcher.candidates.where(now)
        if start > 1:
            candidates = candidates.join(log.table("ledger").select("closes").where("closes is not null").distinct(), "closes", "left_anti")
        picks, visited = settle_picks(candidates.select("batch", "l2_id", "l1_id", "sim", "closes")), matcher.visited.where(now)
        matched = picks.groupBy("batch").agg(F.count(F.lit(1)).alias("matched"))
        log.commit(matcher.ledger(picks, visited), matcher.closed(picks, visited),
                   sizes.where(now).join(matched, "batch", "left").fillna(0, ["matched"]))
        start = stop + 1


def progress(status: DataFrame) -> DataFrame:
    """Per batch: rows visited, rows matched, running totals and a completed flag.

    The running sums run over ``status``, which has one row per batch.
    """
    run = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    last = Window.orderBy(F.col("batch").desc())
    return status.select(
        "batch", F.col("processed").cast("bigint").alias("processed"), F.col("matched").cast("bigint").alias("matched"),
        F.sum("processed").over(run).cast("bigint").alias("total_processed"),
        F.sum("matched").over(run).cast("bigint").alias("total_matched"),
        (F.sum("processed").over(run) - F.sum("matched").over(run)).cast("bigint").alias("total_unmatched"),
        (F.row_number().over(last) == 1).alias("completed"))
