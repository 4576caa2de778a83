"""Token ids of whole texts from a ``tokenizers`` JSON file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .texts import ChunkMemo, byte_view


_JOINED = 100  # chunks encoded as one string, which saves the library's cost per string


def _stands_alone(chunk: bytes) -> bool:
    """Whether text before or after the chunk may change its ids when joined."""
    return chunk[0] not in b" \n" or not (0x20 < chunk[-1] < 0x7F or chunk[-2:-1] == b"\xc3")


@lru_cache(maxsize=2)
def byte_lengths(path: str) -> np.ndarray:
    """Length in bytes of every id of a byte-level BPE file."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token)  # one character per byte
    return sizes


@lru_cache(maxsize=2)
def byte_level_memo(path: str, specials_are_text: bool = False) -> ChunkMemo:
    """Ids of chunks by a byte-level BPE file; special tokens' strings give their ids unless they are text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = specials_are_text
    n_bytes = byte_lengths(path)

    def encode(strings: list[bytes]) -> np.ndarray:
        found = tokenizer.encode_batch_fast([s.decode() for s in strings], add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.uint32) for e in found])

    def compute(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        alone = np.array([_stands_alone(c) for c in chunks])
        order = np.argsort(alone, kind="stable")
        joined = [chunks[i] for i in order[:len(chunks) - alone.sum()]]
        ids = encode([b"".join(joined[i:i + _JOINED]) for i in range(0, len(joined), _JOINED)]
                     + [chunks[i] for i in order[len(joined):]])
        # Ids follow ``order``; bring each chunk's share back to its own place.
        ends = np.cumsum([len(chunks[i]) for i in order])
        bounds = np.concatenate([[0], np.searchsorted(np.cumsum(n_bytes[ids]), ends, side="right")])
        place = np.argsort(order)
        lengths = np.diff(bounds)[place]
        shift = bounds[:-1][place] - (np.cumsum(lengths) - lengths)
        return ids[np.arange(len(ids)) + np.repeat(shift, lengths)], lengths

    return ChunkMemo(compute)


def vocabulary_size(path: str) -> int:
    """Number of ids of a tokenizer file, added tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)


def encode_texts(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, each text closed by ``end_id``, and their n + 1 offsets.

    The tokenizer must be byte-level BPE with the usual white-space split, which
    makes the ids of a text those of its chunks; NULL is an empty text.
    """
    ids, offsets = byte_level_memo(path).gather(*byte_view(texts))
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
