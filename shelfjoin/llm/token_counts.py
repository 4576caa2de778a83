"""Token counts of whole texts by byte-pair merging, without producing any ids."""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import ChunkMemo, byte_view, slices

_COUNTS = "doc_id long, n_bytes long, n_tokens long"


def merged_count(text: str, ranks: dict[str, float]) -> int:
    """Number of tokens of ``text`` after all merges, lowest rank first, leftmost first on ties.

    Symbols form a linked list; a heap holds the adjacent pairs whose joined text
    has a rank.  A character without a rank that stays alone costs one token for
    each of its UTF-8 bytes.
    """
    n = len(text)
    symbols = list(text)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := text[i:i + 2]) in ranks]
    heapify(heap)
    count = n
    while heap:
        _, i, joined = heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or symbols[i] + symbols[j] != joined:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = joined, None
        count -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := joined + symbols[k]) in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := symbols[h] + joined) in ranks:
            heappush(heap, (ranks[pair], h, pair))
    if not text.isascii() or not text.isprintable():
        count += sum(len(s.encode()) - 1 for s in symbols if s and len(s) == 1 and s not in ranks)
    return count


def piece_ranks(model: str) -> dict[str, float]:
    """Merge rank of every ordinary piece of a SentencePiece BPE model."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    return {pieces.id_to_piece(i): -pieces.get_score(i) for i in range(pieces.get_piece_size())
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}


@lru_cache(maxsize=2)
def _memo(model: str) -> ChunkMemo:
    ranks = piece_ranks(model)

    def compute(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        counts = [merged_count(c.decode().replace(" ", "▁"), ranks) for c in chunks]
        return np.array(counts), np.ones(len(chunks), np.int64)

    return ChunkMemo(compute)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``model`` is a SentencePiece BPE model with byte fallback, identity
    normalisation and a leading space.  NULL and empty texts have no tokens.
    Repeated rows each give a row; other columns are ignored.
    """

    def count(batches):
        memo = _memo(model)
        for batch in slices(batches):
            sizes = pc.binary_length(batch["text"].fill_null("")).cast(pa.int64())
            # The leading space that the model gives every text that isn't empty.
            texts = pc.if_else(pc.equal(sizes, 0), "", pc.binary_join_element_wise(" ", batch["text"].fill_null(""), ""))
            tokens, offsets = memo.gather(*byte_view(texts))
            ends = np.concatenate([[0], np.cumsum(tokens, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(np.diff(ends[offsets]))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, _COUNTS)
            .withColumn("over_limit", F.col("n_tokens") > limit))
