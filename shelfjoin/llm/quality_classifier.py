"""Fit the byte-level quality network on labelled documents and score whole texts with it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality_cnn import QualityNet, train
from .texts import byte_view, slices

SAMPLE = 3000  # labelled documents that the network is fitted on, at most
SAMPLE_BYTES = 50_000  # longest text in that sample
GOOD = 0.7  # score from which a document counts as good


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityNet | None:
    """Fit a network on up to ``sample`` labelled documents that aren't held out.

    The sample is the same for the same rows: the lowest id hashes, without texts of
    more than SAMPLE_BYTES, so it has a fixed size at most.  Rows without a
    quality label don't count.  Without any labelled document there is no network.
    """
    chosen = (labels.select(F.col("doc_id").alias("__id"), F.col("quality").alias("__quality"))
              .where(F.col("__quality").isNotNull() & F.col("__id").isNotNull() & ~is_held_out(F.col("__id")))
              .orderBy(F.xxhash64("__id"), "__id", "__quality").limit(sample))
    rows = (docs.select("doc_id", "text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES).join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
            .select("doc_id", "text", "__quality").limit(2 * sample).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.text or "", r["__quality"]))
    return train(*byte_view(pa.array([r.text for r in rows], pa.string())),
                 np.array([r["__quality"] for r in rows], np.float32))


def score(docs: DataFrame, net: QualityNet | None) -> DataFrame:
    """(``doc_id``, ``score``) of every document: the probability that its quality is good.

    NULL and empty texts are scored as texts without bytes.  Repeated rows each give a
    row; only the text decides.  Without a network every score is 1: nothing speaks
    against a document.
    """
    if net is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(1.0).alias("score"))

    def run(batches):
        for batch in slices(batches, size=2 << 20):
            found = net.scores(*byte_view(batch["text"])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: QualityNet | None, threshold: float = GOOD) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``threshold``."""
    if net is None:
        return docs

    def run(batches):
        for batch in slices(batches, size=2 << 20):
            good = net.scores(*byte_view(batch["text"].cast(pa.string()))) >= threshold
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
