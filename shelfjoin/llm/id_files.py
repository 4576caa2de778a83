"""Token-id files: patched frame-of-reference blocks, written and read by Spark.

A file holds segments, one per row: the ids of some consecutive documents cut
into blocks of 512.  A block stores its smallest id, the differences to it in as
many bits as most of them need, and the high bits of the few larger ones as
exceptions.  ``block_starts`` gives each block's first byte in ``packed``, so a
reader can open any block alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import encode_texts
from .packing import place
from .texts import slices

BLOCK, LANES = 512, 8
COMMON = 0.9  # share of a block's differences that must fit its width
_SEGMENT = ("part long, before long, n_tokens long, doc_ids array<long>, doc_tokens array<int>, base binary, "
            "width binary, block_starts array<long>, packed binary, patch_at binary, patch_high binary")
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def encode_blocks(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of unsigned 32-bit ``ids``; the last block is filled up with its last id."""
    blocks = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).astype(np.uint32).reshape(-1, BLOCK)
    base = blocks.min(axis=1) if len(blocks) else np.zeros(0, np.uint32)
    delta = (blocks - base[:, None]).astype(np.uint64)
    common = np.partition(delta, int(COMMON * (BLOCK - 1)), axis=1)[:, int(COMMON * (BLOCK - 1))]
    width = np.searchsorted(1 << np.arange(33, dtype=np.uint64), common, side="right").astype(np.uint8)
    high = delta >> width[:, None].astype(np.uint64)
    patch_at = np.flatnonzero(high)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * BLOCK // 8)])
    packed = np.zeros(starts[-1] // 8, np.uint64)
    for w in map(int, np.unique(width[width > 0])):
        mine = np.flatnonzero(width == w)
        low = (delta[mine] & np.uint64((1 << w) - 1)).reshape(len(mine), 64, LANES)
        words = np.zeros((len(mine), w, LANES), np.uint64)  # 64 values of w bits fill w words
        for i in range(64):
            word, shift = divmod(i * w, 64)
            words[:, word] |= low[:, i] << np.uint64(shift)
            if shift + w > 64:
                words[:, word + 1] |= low[:, i] >> np.uint64(64 - shift)
        packed[(starts[mine, None] // 8 + np.arange(w * LANES)).ravel()] = words.ravel()
    return {"base": base.astype("<u4"), "width": width, "block_starts": starts[:-1], "packed": packed.astype("<u8"),
            "patch_at": patch_at.astype("<u4"), "patch_high": high.ravel()[patch_at].astype("<u4")}


def decode_blocks(coded: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The first ``n`` ids of :func:`encode_blocks`."""
    base, width, starts = coded["base"], coded["width"], coded["block_starts"]
    delta = np.zeros((len(base), BLOCK), np.uint64)
    for w in map(int, np.unique(width[width > 0])):
        mine = np.flatnonzero(width == w)
        words = coded["packed"][starts[mine, None] // 8 + np.arange(w * LANES)].reshape(len(mine), w, LANES)
        low = np.empty((len(mine), 64, LANES), np.uint64)
        for i in range(64):
            word, shift = divmod(i * w, 64)
            low[:, i] = words[:, word] >> np.uint64(shift)
            if shift + w > 64:
                low[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
        delta[mine] = (low & np.uint64((1 << w) - 1)).reshape(len(mine), BLOCK)
    at = coded["patch_at"]
    delta.ravel()[at] |= coded["patch_high"].astype(np.uint64) << width[at // BLOCK].astype(np.uint64)
    return (delta + base[:, None]).astype("<u4").ravel()[:n]


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all documents, in ascending ``doc_id`` order, to a new folder ``path``.

    Every document ends with ``end_id``; a NULL or empty text is that id alone.
    A NULL ``doc_id`` comes first, repeated ones stay as separate documents, and
    other columns are ignored.  Texts are dealt by ranges of ``doc_id``, so the
    order needs no single task.  Spark commits whole files, so a lost executor
    leaves no partial ones.
    """

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, size=4 << 20):
            ids, offsets = encode_texts(batch["text"], tokenizer, end_id)
            coded = encode_blocks(ids)
            row = {"part": part, "before": before, "n_tokens": len(ids), "doc_ids": batch["doc_id"].to_pylist(),
                   "doc_tokens": np.diff(offsets)} | {
                       k: v if k == "block_starts" else v.tobytes() for k, v in coded.items()}
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
            before += len(ids)

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _SEGMENT).write.parquet(path))


_ARROW = pa.schema([
    ("part", pa.int64()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int32())), ("base", pa.binary()), ("width", pa.binary()),
    ("block_starts", pa.list_(pa.int64())), ("packed", pa.binary()), ("patch_at", pa.binary()),
    ("patch_high", pa.binary())])
_STORED = {"base": "<u4", "width": "u1", "packed": "<u8", "patch_at": "<u4", "patch_high": "<u4"}


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: its ids (little-endian unsigned 32-bit) and where they start.

    ``start`` counts the ids of all documents before it in the whole folder.
    """

    def decode(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pydict() for i in range(batch.num_rows)):
                coded = {k: np.frombuffer(row[k][0], kind) for k, kind in _STORED.items()}
                ids = decode_blocks(coded | {"block_starts": np.array(row["block_starts"][0], np.int64)},
                                    row["n_tokens"][0])
                counts = np.array(row["doc_tokens"][0], np.int64)
                ends = np.concatenate([[0], np.cumsum(counts)])
                stored = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][0], pa.int64()), pa.array(row["position"][0] + ends[:-1]),
                     pa.array(counts), stored], ["doc_id", "start", "n_tokens", "ids"])

    return place(spark.read.parquet(path)).mapInArrow(decode, _DOCUMENT)
