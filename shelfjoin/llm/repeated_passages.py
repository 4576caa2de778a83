"""Remove passages that an earlier document has already, by seeds that are extended.

Of every stretch of WINDOW words the SEED-word anchor with the smallest hash is chosen
(winnowing), so two documents that share the stretch share its anchor too.  Documents
meet on anchors that more than one of them has.  From such an anchor the match is
extended both ways, over all stretches that chose it, each of which is looked up with
the first document that has it: a passage of a million documents needs no pairs.
Stretches found earlier join up to the longest repeats and are cut out.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .texts import byte_view, mix, slices, spans

WINDOW, SEED = 13, 5
_SLICE = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
_BASE, _WORD_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _window_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair, the same wherever the values stand."""
    def powers(of: int) -> np.ndarray:
        out = np.full(len(values) + 1, of, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    sums = np.append(np.uint64(0), np.cumsum(values * powers(base)[:-1], dtype=np.uint64))
    return (sums[ends] - sums[starts]) * powers(pow(int(base), -1, 1 << 64))[starts]


class Words:
    """The words of some texts: where they start and end, and each text's first one."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = byte_view(texts)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[offsets] = True  # words that touch across two texts are cut there
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def digests(self, keep: np.ndarray | None = None) -> list[str]:
        """SHA-256 of every text's words, or of those to ``keep``, joined by one space."""
        starts, sizes, first = self.starts, self.ends - self.starts + 1, self.first
        if keep is not None:
            starts, sizes, first = starts[keep], sizes[keep], np.append(0, np.cumsum(keep))[first]
        ends = np.append(0, np.cumsum(sizes))
        joined = np.append(self.data, np.uint8(0))[spans(starts, sizes)]
        joined[ends[1:] - 1] = 0x20
        joined, bounds = memoryview(joined), ends[first].tolist()
        return [hashlib.sha256(joined[lo:max(lo, hi - 1)]).hexdigest() for lo, hi in zip(bounds, bounds[1:])]

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every stretch of WINDOW words: its text, first word, hash, and the place of its anchor; and all anchors' hashes."""
        hashes = mix(_window_sums(_LETTERS[self.data], self.starts, self.ends, _BASE) + (self.ends - self.starts).astype(np.uint64))
        counts = np.maximum(np.diff(self.first) - WINDOW + 1, 0)
        at = spans(self.first[:-1], counts)
        if not len(at):
            none = np.zeros(0, np.int64)
            return none, none, none, none, none
        places = np.arange(len(hashes) - SEED + 1)
        anchors = mix(_window_sums(hashes, places, places + SEED, _WORD_BASE))
        chosen = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW - SEED + 1)[at].argmin(axis=1) + at
        found = mix(_window_sums(hashes, at, at + WINDOW, _WORD_BASE) ^ _BASE)
        return np.repeat(np.arange(len(counts)), counts), at, found.view(np.int64), chosen, anchors.view(np.int64)


def _sketch(docs: DataFrame) -> DataFrame:
    """Per row the number of words, their digest, and the distinct anchors."""

    def run(batches):
        for batch in slices(batches, size=_SLICE):
            words = Words(batch["text"])
            text, _, _, chosen, anchors = words.windows()
            new = np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)]
            bounds = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["version"], pa.array(np.diff(words.first)), pa.array(words.digests()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(anchors[chosen[new]]))],
                ["doc_id", "version", "n_words", "digest", "seeds"])

    found = docs.mapInArrow(run, "doc_id long, version long, n_words long, digest string, seeds array<long>")
    return found.withColumns({"seeds": F.array_distinct("seeds"), "row": F.monotonically_increasing_id()})


def _extend(texts: DataFrame) -> DataFrame:
    """All stretches around the shared ``seeds`` of each text: (``row``, ``doc_id``, ``at``, ``seed``, ``stretch``)."""

    def run(batches):
        for batch in slices(batches, size=_SLICE):
            words = Words(batch["text"])
            text, at, found, chosen, anchors = words.windows()
            # An anchor that one document shares is shared by every document that has it.
            shared = np.isin(anchors[chosen], batch["seeds"].flatten().to_numpy())
            text = text[shared]
            yield pa.RecordBatch.from_arrays([
                *(batch[c].take(pa.array(text)) for c in ("row", "doc_id")),
                pa.array((at[shared] - words.first[text]).astype(np.int32)), pa.array(anchors[chosen[shared]]),
                pa.array(found[shared])], ["row", "doc_id", "at", "seed", "stretch"])

    return texts.mapInArrow(run, "row long, doc_id long, at int, seed long, stretch long")


def _cut(texts: DataFrame) -> DataFrame:
    """Words removed and the digest of the rest, given the first words (``starts``) of all repeated stretches."""

    def run(batches):
        for batch in slices(batches, size=_SLICE):
            words = Words(batch["text"])
            n = batch["starts"].value_lengths().to_numpy()
            at = batch["starts"].flatten().to_numpy() + np.repeat(words.first[:-1], n)
            steps = np.bincount(at, minlength=len(words.starts) + 1) - np.bincount(at + WINDOW, minlength=len(words.starts) + 1)
            keep = np.cumsum(steps)[:-1] == 0
            removed = np.diff(np.append(0, np.cumsum(~keep))[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(removed), pa.array(words.digests(keep))],
                ["doc_id", "digest", "n_removed", "kept_sha256"])

    return texts.mapInArrow(run, "doc_id long, digest string, n_removed long, kept_sha256 string")


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Within this, the shuffle files of every table written are deleted once it is there, not some time later."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``n_words``, ``n_removed`` and ``kept_sha256``, a digest of the words left, joined by one space.

    A word goes if it lies in a stretch of WINDOW words that also stands in a document
    with a smaller ``doc_id``, as all texts were at first.  Rows with the same id don't
    count as earlier for each other; those without an id lose nothing and are no
    one's earlier document.  NULL, empty and short texts have no stretches; very long
    ones are read whole.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder, key = run_dir(spark, "repeats"), ["doc_id", "version"]
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "version", F.xxhash64("text"))  # tells texts with the same id apart
    with _shuffles_freed(spark):
        sketches = write_table(_sketch(docs), f"{folder}/sketches")
        # Of rows with the same words only the first one is compared; later documents go as a whole.
        firsts = write_table(sketches.where(f"n_words >= {WINDOW} and doc_id is not null").groupBy("digest").agg(
            F.min(F.struct("doc_id", "row")).alias("first")).select("digest", "first.*"), f"{folder}/firsts")

        seeds = sketches.join(firsts.select("row"), "row", "left_semi").select("row", F.explode("seeds").alias("seed"))
        shared = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
        # What is looked up is written first: Spark can then split the rows of a very frequent key in the join.
        shared = write_table(shared, f"{folder}/shared")
        wanted = seeds.join(shared, "seed").groupBy("row").agg(F.collect_list("seed").alias("seeds"))
        wanted = write_table(wanted.join(sketches.select("row", *key, "digest"), "row"), f"{folder}/seeds")

        stretches = write_table(_extend(docs.join(wanted.drop("digest"), key)), f"{folder}/stretches")
        earliest = stretches.groupBy("seed", "stretch").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        earliest = write_table(earliest.where("earliest < latest").drop("latest"), f"{folder}/earliest")
        repeated = (stretches.join(earliest, ["seed", "stretch"])
                    .where("earliest < doc_id").groupBy("row").agg(F.collect_set("at").alias("starts")))
        starts = write_table(repeated.join(wanted.select("row", *key, "digest"), "row"), f"{folder}/starts")
        cut = write_table(_cut(docs.join(starts, key)).dropDuplicates(["doc_id", "digest"]), f"{folder}/cut")

    copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    nothing = hashlib.sha256(b"").hexdigest()
    return (sketches.join(firsts.select("digest", F.col("doc_id").alias("first")), "digest", "left")
            .join(cut, ["doc_id", "digest"], "left").select(
                "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                F.when(copy, F.lit(nothing)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256")))
