"""Pack documents into fixed-length training sequences by concatenating and cutting.

All documents form one long stream of token ids, cut every ``length`` ids.  Two
passes place every document in the stream without moving it: the first encodes
and notes each document's position inside its partition, the second adds the
total of all partitions before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .encoding import encode_texts, vocabulary_size
from .texts import slices

_ENCODED = "doc_id long, ids binary, n_tokens long, part long, before long"
_PIECES = ("doc_id long, start long, length long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")
LENGTH = 2048


def place(frame: DataFrame, tokens: str = "n_tokens") -> DataFrame:
    """Add ``position``: ids of all rows in earlier partitions plus ``before``.

    Only one total per partition is summed up and broadcast.
    """
    totals = frame.groupBy("part").agg(F.sum(tokens).alias("__total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    return (frame.join(F.broadcast(offsets), "part")
            .withColumn("position", F.col("__offset") + F.col("before")).drop("__offset"))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, kind: np.dtype) -> DataFrame:
    """Each document's ids as integers of type ``kind``, with its place in its partition."""

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, size=2 << 20):
            ids, offsets = encode_texts(batch["text"], tokenizer, end_id)
            counts = np.diff(offsets)
            stored = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                None, pa.py_buffer(offsets.astype(np.int64) * kind.itemsize), pa.py_buffer(ids.astype(kind))])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], stored.cast(pa.binary()), pa.array(counts), pa.array(np.full(len(counts), part)),
                 pa.array(before + offsets[:-1])], ["doc_id", "ids", "n_tokens", "part", "before"])
            before += int(offsets[-1])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, _ENCODED)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Cut the stream of all documents into sequences of ``length`` ids; one row per piece.

    Every document ends with ``end_id``, so a NULL or empty text is one id.  A
    piece is the part of a document (``start``, ``length``) that lies at
    ``offset`` of sequence ``sequence_id``; ``ids`` are its ids as little-endian
    unsigned 32-bit integers.  Only the last sequence can be short.  Rows with
    equal ids or texts are packed each on their own; other columns are ignored.
    An empty table gives no pieces.
    """
    spark = docs.sparkSession
    kind = np.dtype("<u2" if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else "<u4")
    encoded = write_table(encode_documents(docs, tokenizer, end_id, kind), run_dir(spark, "pack"))

    def cut(batches):
        for batch in slices(batches, "ids", 4 << 20):
            n, position = batch["n_tokens"].to_numpy(), batch["position"].to_numpy()
            first = position // length
            pieces = (position + n - 1) // length - first + 1
            row = np.repeat(np.arange(len(n)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            start = np.maximum(sequence * length, position[row])
            size = np.minimum((sequence + 1) * length, position[row] + n[row]) - start
            joined = np.frombuffer(b"".join(batch["ids"].to_pylist()), kind).astype("<u4")
            ids = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)), pa.py_buffer(joined)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (
                    start - position[row], size, n[row], sequence, start - sequence * length)), ids],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return place(encoded).select("doc_id", "ids", "n_tokens", "position").mapInArrow(cut, _PIECES)
