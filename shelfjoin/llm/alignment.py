"""Align the tokens of two tokenizers over the same texts.

Both cut the same bytes, so their tokens fall into groups between the offsets where both
end one.  Most groups hold one token on each side, and there the two lists of end
offsets agree along a diagonal: token i of one ends where token i + shift of the other
does.  Comparing ever longer stretches at the current shift jumps such runs.  Where the
ends part, the next common one is looked for token by token, which gives the new shift.

Tokens whose bytes overlap are linked.  How many documents link a pair of ids tells how
well the ids correspond.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.frames import with_serial_id
from ..session import run_dir, write_table
from .encoding import byte_lengths, byte_level_memo
from .texts import ChunkMemo, byte_view, slices, space_chunks, spans

BLOCK = 1_000_000  # pair counts broadcast at once: some 40 MB

_DOCS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "pairs array<long>, times array<int>")


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all values that both hold; both rise and end with the same value."""
    runs, i, j, n = [], 0, 0, len(a)
    while i < n:
        start, other, step = i, j, 1
        while i < n and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, step * 2
        while step > 1:  # the run ends within the last stretch
            step //= 2
            if i < n and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        if i >= n:
            runs.append((start, other, n - start))
            break
        runs.append((start, other, i - start))
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
    starts, others, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    return spans(starts, lengths), spans(others, lengths)


class PieceTokens:
    """Ids and bytes of a SentencePiece model that puts a space before every text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.get_piece_size()
        spelled = [b"" if self.model.is_control(i) or self.model.is_unknown(i)
                   else bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                   else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
        self.sizes, self.spelled = np.array([len(s) for s in spelled]), pa.array(spelled, pa.large_binary())
        self.space = self.model.piece_to_id("▁")
        self.memo = ChunkMemo(self._encode)

    def _encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The model's own space stands for a chunk's first one; a line end doesn't join it and leaves it alone.
        found = self.model.encode([(c[1:] if c[:1] == b" " else c).decode() for c in chunks], num_threads=1)
        return _flat([[self.space] if c == b" " else ids if c[:1] == b" " else ids[1:] for c, ids in zip(chunks, found)])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in lists])
    return np.fromiter((i for x in lists for i in x), np.uint32, lengths.sum()), lengths


@lru_cache(maxsize=2)
def _pieces(path: str) -> PieceTokens:
    return PieceTokens(path)


@lru_cache(maxsize=2)
def _written(size_a: int, size_b: int) -> pa.Array:
    """Each id of both tokenizers as it is written inside a group and at its end."""
    return pa.array([f"{i}{mark}" for size, end in ((size_a, "|"), (size_b, ";")) for i in range(size) for mark in (",", end)],
                    pa.large_string())


def _keep(ids: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The ids of the marked texts only."""
    return ids[np.repeat(texts, np.diff(bounds))]


def align_batch(batch: pa.RecordBatch, bytes_file: str, pieces_file: str) -> pa.RecordBatch:
    """The rows of :func:`align_tokens` for some documents, with their distinct links in place of corpus-wide counts."""
    sizes, b = byte_lengths(bytes_file), _pieces(pieces_file)
    texts = batch["text"].fill_null("")
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
    data, offsets = byte_view(texts)
    chunks = space_chunks(data, offsets)
    ids_a, bounds_a = byte_level_memo(bytes_file, specials_are_text=True).gather_chunks(*chunks)
    ids_b, bounds_b = b.memo.gather_chunks(*chunks)
    # Texts that the pieces don't spell out byte by byte have no tokens.
    ends = np.append(0, np.cumsum(b.sizes[ids_b]))[bounds_b]
    _, _, spelled = b.spelled.take(pa.array(ids_b)).buffers()
    original, spelled = memoryview(data), memoryview(spelled or b"").cast("B")
    same = np.array([original[i:j] == spelled[k:l] for i, j, k, l in
                     zip(offsets.tolist(), offsets[1:].tolist(), ends.tolist(), ends[1:].tolist())], bool)
    ids_a, ids_b = _keep(ids_a, bounds_a, same).astype(np.int64), _keep(ids_b, bounds_b, same).astype(np.int64)
    n_a, n_b = np.diff(bounds_a) * same, np.diff(bounds_b) * same
    text_a, text_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))

    ends_a, ends_b = np.cumsum(sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    last_a, last_b = common_ends(ends_a.tolist(), ends_b.tolist())
    groups = np.searchsorted(last_a, text_a)  # a text's end is always a common one

    # Each stretch between two neighbouring ends, of either side, is the overlap of one pair of tokens.
    every = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    every = every[np.append(every[1:] != every[:-1], True)] if len(every) else every
    pairs = ids_a[np.searchsorted(ends_a, every)] * len(b.sizes) + ids_b[np.searchsorted(ends_b, every)]
    links = np.searchsorted(every, np.append(0, ends_a)[text_a], side="right")
    kinds, kind = np.unique(pairs, return_inverse=True)
    owner = np.repeat(np.arange(len(same)), np.diff(links))
    found, times = np.unique(owner * max(len(kinds), 1) + kind, return_counts=True)
    bounds = np.searchsorted(found, np.arange(len(same) + 1) * max(len(kinds), 1)).astype(np.int32)

    return pa.RecordBatch.from_arrays([
        batch["doc_id"], *map(pa.array, (n_a, n_b, np.diff(groups), np.diff(links))),
        pa.array(_digests(ids_a, ids_b, last_a, last_b, text_a, text_b, len(sizes),
                          _written(len(sizes), len(b.sizes)))),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(kinds[found % max(len(kinds), 1)])),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(times.astype(np.int32)))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _digests(ids_a, ids_b, last_a, last_b, text_a, text_b, size_a: int, written: pa.Array) -> list[str]:
    """SHA-256 of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for texts without tokens."""
    ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    ends_a[last_a], ends_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.append(0, last_b + 1)[group_a]] = 2 * ids_a + ends_a
    order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = 2 * (size_a + ids_b) + ends_b
    _, offsets, text = written.take(pa.array(order)).buffers()
    bounds = np.frombuffer(offsets, np.int64)[text_a + text_b].tolist() if len(order) else [0] * len(text_a)
    text = memoryview(text or b"")
    return [hashlib.sha256(text[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(bounds, bounds[1:])]


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Per document how its tokens by two tokenizers align, and how usual its links are.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups with ``n_links`` pairs of
    overlapping tokens.  A pair of ids counts the documents that link it: ``count_sum``
    adds up these counts over the links, ``n_best`` tells for how many no other partner
    of the first id has a higher one.  ``groups_sha256`` is a digest of all groups.
    NULL and empty texts, and those that the second tokenizer changes, have no tokens.
    Repeated rows each count as a document; very long texts are aligned whole; other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "alignment")

    def align(batches):
        for batch in slices(batches, size=2 << 20):
            yield align_batch(batch, bytes_file, pieces_file)

    aligned = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _DOCS)
    aligned = write_table(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")

    n_pieces = len(_pieces(pieces_file).sizes)
    counts = write_table(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")),
                         f"{folder}/counts")
    first_id = F.floor(F.col("pair") / n_pieces)
    best = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("most"))
    ranked = counts.withColumn("a", first_id).join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    ranked = write_table(with_serial_id(ranked, "number"), f"{folder}/ranked")

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times")
    sums = aligned.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for start in range(0, ranked.count(), BLOCK):
        block = ranked.where(F.col("number").between(start + 1, start + BLOCK)).drop("number")
        sums = sums.unionAll(links.join(F.broadcast(block), F.col("pairs") == F.col("pair")).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)), F.sum(F.col("times") * F.col("n"))))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
