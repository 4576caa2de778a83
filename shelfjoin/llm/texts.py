"""Arrow helpers for operators that read whole texts as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text at most.

    Memory then depends on the longest single text, not on the batch.  What Arrow holds
    of earlier batches is given back.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
        pa.default_memory_pool().release_unused()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the n + 1 offsets of the rows; NULL is empty."""
    flat = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length - 1`` of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def space_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of white space; return the chunks and where each text's begin.

    Tokenizers here never join text across such a cut, so a chunk has the same
    tokens wherever it stands.  There is no cut after a character that might be
    Unicode white space itself (lead byte C2, or E1 to E3 of a three-byte one):
    the run would belong together.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        here = (data == 0x20) | (data == 0x0A)
        cut[1:-1] = here[1:] & ~_SPACE[data[:-1]]
        cut[2:-1] &= data[:-2] != 0xC2
        cut[3:-1] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
    cut[offsets] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                   [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return chunks.dictionary_encode(), np.searchsorted(starts, offsets)


_ENTRY_BYTES = 200  # of a chunk in a memo beside its text: the objects and their places in the dictionary


class ChunkMemo:
    """Integer lists of chunks, computed once per worker for each distinct chunk.

    ``compute`` gets new chunks and returns all their integers in one array and
    the length of each chunk's share.  The memo starts afresh when it takes more than
    about ``limit`` bytes of memory.
    """

    def __init__(self, compute: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 100 << 20):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.held = 0
        self.starts = np.zeros(1, np.int64)
        self.values = np.zeros(0, np.uint32)

    def lookup(self, chunks: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """First position and length in ``values`` of each chunk."""
        if self.held > self.limit:
            self._clear()
        distinct = chunks.dictionary.to_pylist()
        slots = np.array([self.slots.get(c, -1) for c in distinct], np.int64)
        if len(unknown := np.flatnonzero(slots < 0)):
            new = [distinct[i] for i in unknown]
            values, lengths = self.compute(new)
            slots[unknown] = np.arange(len(self.slots), len(self.slots) + len(new))
            self.slots.update(zip(new, slots[unknown].tolist()))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.values = np.concatenate([self.values, values.astype(np.uint32)])
            self.held += sum(map(len, new)) + _ENTRY_BYTES * len(new) + 4 * len(values)
        slots = slots[chunks.indices.to_numpy(zero_copy_only=False)]
        return self.starts[slots], self.starts[slots + 1] - self.starts[slots]

    def gather(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The integers of every text in order, and the n + 1 offsets of the texts in them."""
        return self.gather_chunks(*space_chunks(data, offsets))

    def gather_chunks(self, chunks: pa.DictionaryArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`gather`, for texts that :func:`space_chunks` has split."""
        starts, lengths = self.lookup(chunks)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[spans(starts, lengths)], ends[first]
