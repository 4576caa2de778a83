"""Sample distinct SentencePiece segmentations of whole texts, and decode them.

Gumbel top-k without replacement: every segmentation of a text has a log-probability
plus Gumbel noise, and the k largest sums are k distinct samples in order.  They are
found best first.  A region is the set of segmentations that follow a sampled path up
to some chunk and leave it there; its largest sum has a known distribution, so noise is
drawn for regions and only the best one is opened.  Inside a chunk the path walks the
lattice of pieces, led by the exact mass of all ways to the end.

The lattices of all distinct chunks of a batch are built together, and all its texts
walk them together, one piece a step.
"""

from __future__ import annotations

import math
import random
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import byte_view, mix, slices, space_chunks, spans

SHARPNESS = 2.0  # weight of the piece of rank r is (r + 2) ** -SHARPNESS: BPE models hold ranks, not probabilities
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NOISE = 1 << 40  # a step that no walk reaches: the noise of regions
_SCHEMA = "doc_id long, sample int, log_prob double, log_inclusion double, ids binary, restored boolean"


def _uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """A number between 0 and 1 for every key, another one at each step."""
    return ((mix(keys + np.uint64(step * int(_STEP) % (1 << 64))) >> np.uint64(11)) + 0.5) * 2.0 ** -53


class Vocabulary:
    """Ids and log-weights of a SentencePiece model's pieces, with a trie over their bytes."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=model)
        plain = [i for i in range(pieces.get_piece_size())
                 if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.weights = np.zeros(pieces.get_piece_size())
        for rank, i in enumerate(sorted(plain, key=lambda i: -pieces.get_score(i))):
            self.weights[i] = -SHARPNESS * math.log(rank + 2)
        self.bytes = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.weights[self.bytes] = -SHARPNESS * math.log(len(plain) + 2)
        spelled = [b" \xe2\x81\x87 " if pieces.is_unknown(i) else b"" if pieces.is_control(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
        for byte, i in enumerate(self.bytes):
            spelled[i] = bytes([byte])
        self.spelled = pa.array(spelled, pa.large_binary())
        ends, moves = {}, {}
        for i in plain:
            state = 0
            for byte in pieces.id_to_piece(i).replace("▁", " ").encode():
                state = moves.setdefault(state << 8 | byte, len(moves) + 1)
            ends[state] = i
        self.moves = np.zeros(len(moves) + 1 << 8, np.int32)  # by state and byte; 0: no piece goes on like that
        self.moves[list(moves)] = list(moves.values())
        self.piece = np.array([ends.get(state, -1) for state in range(len(moves) + 1)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The UTF-8 text of every list of ids, without the leading space that the model gives it."""
        _, offsets, data = self.spelled.take(pa.array(ids, pa.int32())).buffers()
        data = np.frombuffer(data or b"", np.uint8)
        ends = np.frombuffer(offsets, np.int64)[bounds] if len(ids) else np.zeros(len(bounds), np.int64)
        first = ends[:-1][np.diff(ends) > 0]
        spaces = first[data[first] == 0x20]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(ends - np.searchsorted(spaces, ends)), pa.py_buffer(np.delete(data, spaces))])

    def arcs(self, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece in ``data`` that stops by the ``end`` of its start, longest first.

        A character that is no piece itself is left byte by byte.
        """
        whole = np.zeros(len(data), bool)
        width = 1 + (data >= 0xC0).astype(int) + (data >= 0xE0) + (data >= 0xF0)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        state, size, found = np.zeros(len(at), int), 0, []
        while len(at):
            state = self.moves[state << 8 | data[at + size]]
            known = state > 0
            at, state, size = at[known], state[known], size + 1
            hit = self.piece[state] >= 0
            found.append((at[hit], np.full(hit.sum(), size), self.piece[state[hit]]))
            whole[at[hit & (width[at] == size)]] = True
            more = at + size < end[at]
            at, state = at[more], state[more]
        single = np.flatnonzero(~whole)
        found.append((single, np.ones(len(single), int), self.bytes[data[single]]))
        return tuple(np.concatenate(c) for c in zip(*reversed(found)))


class Lattices:
    """The lattices of many chunks: a node for each byte, an arc for each piece.

    Nodes are numbered by their distance to the chunk's end, so the mass of all ways to
    the end is known for every arc's target before it is needed.
    """

    def __init__(self, chunks: pa.Array, vocabulary: Vocabulary):
        data, offsets = byte_view(chunks.cast(pa.large_string()))
        end = np.repeat(offsets[1:], np.diff(offsets))
        distance = end - np.arange(len(data))
        # Sixteen bits, which all but very long chunks need, are sorted much faster.
        short = np.uint16 if distance.max(initial=0) < 1 << 16 else np.int64
        order = np.argsort(distance.astype(short), kind="stable")
        self.n = len(data)
        number = np.empty(self.n + 1, int)
        number[order] = np.arange(self.n)
        self.roots = number[offsets[:-1]]
        at, size, ids = vocabulary.arcs(data, end)
        target = np.where(at + size < end[at], number[at + size], self.n)
        longest = size.max(initial=0)
        by_node = np.argsort(number[at] * (longest + 1) + longest - size)
        node, self.target, self.ids = number[at][by_node], target[by_node], ids[by_node]
        self.first = np.searchsorted(node, np.arange(self.n + 1))
        weights, mass = vocabulary.weights[self.ids], np.zeros(self.n + 1)
        levels = np.append(0, np.cumsum(np.bincount(distance)[1:])) if self.n else [0]
        for lo, hi in zip(levels[:-1], levels[1:]):
            a, b = self.first[lo], self.first[hi]
            ways, starts = weights[a:b] + mass[self.target[a:b]], self.first[lo:hi] - a
            top = np.maximum.reduceat(ways, starts)
            mass[lo:hi] = top + np.log(np.add.reduceat(np.exp(ways - top[node[a:b] - lo]), starts))
        self.logs = weights + mass[self.target] - mass[node]
        sums = np.append(0, np.cumsum(np.exp(self.logs)))
        self.shares = sums[1:] - sums[self.first[node]]  # of an arc and those before it at its node
        self.shares[self.first[1:] - 1] = 1

    def walk(self, chunks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation of each chunk, drawn by its probability: their logs, sizes, and all ids."""
        at, node, step, steps = np.arange(len(chunks)), self.roots[chunks], 0, []
        logs, sizes = np.zeros(len(chunks)), np.zeros(len(chunks), int)
        while len(at):
            arc, chance = self.first[node], _uniform(keys[at], step)
            later = np.flatnonzero(self.shares[arc] < chance)
            while len(later):  # few: the longest piece comes first and mostly has the largest share
                arc[later] += 1
                later = later[self.shares[arc[later]] < chance[later]]
            logs[at] += self.logs[arc]
            sizes[at] += 1
            steps.append((at, self.ids[arc]))
            node, step = self.target[arc], step + 1
            at, node = at[node < self.n], node[node < self.n]
        begins, ids = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int32)
        for step, (at, found) in enumerate(steps):
            ids[begins[at] + step] = found
        return logs, sizes, ids

    def walk_elsewhere(self, chunk: int, tabu: dict[tuple[int, ...], float], rng: random.Random) -> tuple[float, tuple[int, ...]]:
        """As :meth:`walk` for one chunk, but never a segmentation in ``tabu``, which holds their probabilities."""
        node, log, path = self.roots[chunk], 0.0, ()
        while node < self.n:
            arcs = slice(self.first[node], self.first[node + 1])
            ids, logs = self.ids[arcs].tolist(), self.logs[arcs].tolist()
            all_ = [math.exp(log + x) for x in logs]
            left = [x - sum(p for t, p in tabu.items() if t[:len(path) + 1] == (*path, i)) for i, x in zip(ids, all_)]
            # What rounding leaves of an arc whose segmentations are all tabu doesn't count.
            least = min(1e-12, max(x / y if y else 0 for x, y in zip(left, all_)))
            chosen = rng.choices(range(len(ids)), [max(x, 1e-300) if x >= least * y else 0 for x, y in zip(left, all_)])[0]
            node, log, path = self.target[arcs][chosen], log + logs[chosen], (*path, ids[chosen])
        return log, path


class _Search:
    """The samples of one text so far, and the regions that hold all its other segmentations."""

    def __init__(self, best: float):
        self.best, self.at, self.tabu = best, 0, {}
        self.path = np.zeros((3, 0))  # of each chunk: log-probability, and where its ids begin and end
        self.regions, self.samples = [], []

    def add(self, rest: np.ndarray, drawn: np.ndarray, ids: np.ndarray) -> None:
        """Take the path that goes on with ``rest`` as a sample, and choose the region to open next."""
        at, path = self.at, np.concatenate([self.path[:, :self.at], rest], axis=1)
        logs = path[0]
        self.samples.append((float(logs.sum()), path[1:].astype(int)))
        # What is left at a chunk: its other segmentations, behind the path up to there.
        left = -np.expm1(np.minimum(logs[at:], 0))
        if len(left):
            self.tabu = {**self.tabu, **self._taken(path, at, ids)}
            left[0] = 1 - sum(self.tabu.values())
        open_ = left > 1e-12  # less is rounding: no other segmentation
        place = (np.cumsum(logs) - logs)[at:] + np.log(np.where(open_, left, 1))
        sums = np.where(open_, place - np.log(np.exp(np.minimum(place - self.best, 700)) + drawn), -np.inf)
        self.regions.append((sums, path, at, self.tabu))
        sums, self.path, first, tabu = max(self.regions, key=lambda r: r[0].max(initial=-np.inf))
        self.best = float(sums.max(initial=-np.inf))
        if self.best > -np.inf:
            step = int(sums.argmax())
            sums[step] = -np.inf
            self.at = first + step
            self.tabu = tabu if step == 0 else self._taken(self.path, self.at, ids)

    @staticmethod
    def _taken(path: np.ndarray, at: int, ids: np.ndarray) -> dict[tuple[int, ...], float]:
        log, begin, end = path[:, at]
        return {tuple(ids[int(begin):int(end)].tolist()): math.exp(log)}


def sample_texts(texts: pa.Array, keys: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple[float, float, np.ndarray]]]:
    """Up to ``k`` distinct segmentations of each text: (log-probability, inclusion score, ids), best sum first.

    All chance comes from the texts' ``keys``.  The inclusion score is the log of a
    segmentation's chance to be among the samples, given the sum of the first one left
    out; it is 0 when none is left out.
    """
    texts = texts.fill_null("")
    # The leading space that the model gives every text that isn't empty.
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
    chunks, first = space_chunks(*byte_view(texts))
    lattices, kinds = Lattices(chunks.dictionary, vocabulary), chunks.indices.to_numpy(zero_copy_only=False)
    keys = mix(keys.astype(np.uint64) * _STEP + np.uint64(1))
    searches = [_Search(best) for best in -np.log(-np.log(_uniform(keys, 0)))]
    going, ids = np.arange(len(searches)), np.zeros(0, np.int32)
    for turn in range(k):
        begins = first[going] + np.array([searches[i].at for i in going], int)
        lengths = first[going + 1] - begins
        rest = spans(begins, lengths)
        chance = mix(np.repeat(keys[going], lengths) + (rest - np.repeat(first[going], lengths)).astype(np.uint64) * _STEP
                     + np.uint64(turn + 1))
        logs, sizes, more = lattices.walk(kinds[rest], chance)
        ends = len(ids) + np.cumsum(sizes)
        path, drawn = np.stack([logs, ends - sizes, ends]), -np.log(_uniform(chance, _NOISE))
        cuts = np.append(0, np.cumsum(lengths))
        end, others = len(ids) + len(more), []
        for i, lo in zip(going, cuts):
            if searches[i].tabu:
                log, other = lattices.walk_elsewhere(kinds[rest[lo]], searches[i].tabu, random.Random(int(chance[lo])))
                path[:, lo] = log, end, end + len(other)
                others += other
                end += len(other)
        ids = np.concatenate([ids, more, np.array(others, np.int32)])
        for i, lo, hi in zip(going, cuts, cuts[1:]):
            searches[i].add(path[:, lo:hi], drawn[lo:hi], ids)
        going = np.array([i for i in going if searches[i].best > -np.inf], int)
    return [[(log, _log_inclusion(log - s.best), ids[spans(where[0], where[1] - where[0])]) for log, where in s.samples]
            for s in searches]


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), which is x itself for all but short texts."""
    return x if x < -30 else math.log(-math.expm1(-math.exp(min(x, 700))))


@lru_cache(maxsize=2)
def _vocabulary(model: str) -> Vocabulary:
    return Vocabulary(model)


def sample_segmentations(docs: DataFrame, model: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``k`` distinct sampled segmentations of every document, fewer if it has fewer.

    Noise depends on ``seed`` and ``doc_id`` alone, so equal rows get equal samples and
    a repeated task repeats its output.  NULL and empty texts have one, without pieces;
    very long ones are sampled whole.  ``ids`` are little-endian 32-bit integers.
    ``restored`` tells whether the ids decode to the very same text.
    Other columns are ignored.
    """

    def run(batches):
        vocabulary = _vocabulary(model)
        start = mix(np.array([seed], np.int64).view(np.uint64))
        for batch in slices(batches, size=2 << 20):
            keys = batch["doc_id"].fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64) ^ start
            found = sample_texts(batch["text"], keys, k, vocabulary)
            counts = [len(samples) for samples in found]
            rows = [sample for samples in found for sample in samples]
            bounds = np.append(0, np.cumsum([len(r[2]) for r in rows])).astype(np.int32)
            ids, owner = np.concatenate([r[2] for r in rows]), pa.array(np.repeat(np.arange(len(found)), counts))
            texts = batch["text"].fill_null("").cast(pa.large_string()).cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(owner),
                pa.array(spans(np.zeros(len(found), int), np.array(counts)).astype(np.int32)),
                pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.float64()),
                pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<i4"))]),
                pc.equal(vocabulary.decode(ids, bounds), texts.take(owner))],
                ["doc_id", "sample", "log_prob", "log_inclusion", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _SCHEMA)


def decode(segmentations: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for."""
    @F.pandas_udf("string")
    def text_of(ids):
        bounds = np.append(0, np.cumsum(ids.map(len)) // 4).astype(int)
        flat = np.frombuffer(b"".join(ids), "<i4")
        texts = _vocabulary(model).decode(flat, bounds).to_pylist()
        return pd.Series([text.decode(errors="replace") for text in texts])

    return segmentations.withColumn("text", text_of("ids"))
