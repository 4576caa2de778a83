"""Rank documents for search items, opening only those that can still matter.

A slice of documents is indexed by posting lists: for each term the documents that hold
it, in order, with the term's impact on their scores.  A sparse table over each list
tells the largest impact within any stretch of documents at once.  The sum of these
over an item's terms bounds every score in the stretch.  The search takes the
stretches with the best bounds, scores the document of the largest impact in each, and
splits the stretch there.  It ends when no bound reaches the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.frames import with_serial_id
from ..session import run_dir, write_table
from .texts import byte_view, slices, spans

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 1000  # items searched in one pass over the documents: what every task holds of them
SLICE_POSTINGS = 2_000_000  # in one index
_WIDTH = 128  # stretches opened at once
_NO_ID = np.iinfo(np.int64).max

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def item_terms(items: DataFrame) -> DataFrame:
    """(``item_id``, ``terms``): the distinct terms of every item; rows of one id count as one item."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(TERM), F.lit(0))
    return items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(found))).alias("terms"))


def find_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of every text, and its terms in ``vocabulary``: text, term and times."""
    data, offsets = byte_view(texts)
    inside = _LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # terms that touch across two texts
    at = np.flatnonzero(begins)
    ends = np.append((np.cumsum(inside) - 1)[at], inside.sum()).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    n_terms = np.diff(np.searchsorted(at, offsets))
    term = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(n_terms)), n_terms)[term >= 0]
    pairs, times = np.unique(text * len(vocabulary) + term[term >= 0], return_counts=True)
    return n_terms, pairs // len(vocabulary), pairs % len(vocabulary), times


class Index:
    """Posting lists of ``n_docs`` documents with sparse tables of their largest impacts."""

    def __init__(self, n_docs: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.n_docs = n_docs
        keys = term * n_docs + doc
        order = np.argsort(keys, kind="stable")
        # One more posting, which no search finds, saves checks for the end of the last list.
        self.keys, self.impact = np.append(keys[order], -1), np.append(impact[order], 0)
        longest = int(np.bincount(term).max(initial=1))
        self.levels = [np.arange(len(self.keys), dtype=np.int32)]  # place of the largest of 1, 2, 4 ... postings
        while 2 << (len(self.levels) - 1) <= longest:
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            best, later = last.copy(), last[half:]
            better = self.impact[later] > self.impact[last[:-half]]
            best[:-half][better] = later[better]
            self.levels.append(best)
        self.levels = np.stack(self.levels)

    def bounds(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of posting ranges, one per term: the sum of their largest impacts, and where the largest of all is."""
        size = hi - lo
        level = np.frexp(np.maximum(size, 1))[1] - 1
        one, two = self.levels[level, np.where(size > 0, lo, 0)], self.levels[level, np.where(size > 0, hi - (1 << level), 0)]
        best = np.where(self.impact[one] >= self.impact[two], one, two)
        impact = np.where(size > 0, self.impact[best], 0)
        return impact.sum(axis=1), best[np.arange(len(best)), impact.argmax(axis=1)]

    def search(self, terms: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best that score ``least`` or more, with all that equal the last."""
        lists = terms * self.n_docs
        lo, hi = (np.searchsorted(self.keys[:-1], lists + n)[None] for n in (0, self.n_docs))
        found = (hi > lo)[0]
        lists, lo, hi = lists[found], lo[:, found], hi[:, found]
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(lists):
            return docs, scores
        bound, top = self.bounds(lo, hi)
        while len(bound):
            order = np.argsort(-bound)
            first, rest = order[:_WIDTH], order[_WIDTH:]
            doc = self.keys[top[first]] % self.n_docs
            wanted = lists + doc[:, None]
            place = np.searchsorted(self.keys[:-1], wanted)
            holds = self.keys[place] == wanted
            docs = np.append(docs, doc)
            scores = np.append(scores, np.where(holds, self.impact[place], 0).sum(axis=1))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            docs, scores = docs[scores >= least], scores[scores >= least]
            halves = np.concatenate([lo[first], place + holds]), np.concatenate([place, hi[first]])
            more, where = self.bounds(*halves)
            lo, hi = (np.concatenate([old[rest], new]) for old, new in zip((lo, hi), halves))
            bound, top = np.append(bound[rest], more), np.append(top[rest], where)
            open_ = bound >= least
            lo, hi, bound, top = lo[open_], hi[open_], bound[open_], top[open_]
        return docs, scores


def _search_block(docs: DataFrame, items: list, k: int, folder: str) -> DataFrame:
    """(``item``, ``doc_id``, ``score``): the ``k`` best of every task for each of ``items``."""
    terms = sorted({t for item in items for t in item["terms"]})
    number = {t: i for i, t in enumerate(terms)}
    wanted = [np.array([number[t] for t in item["terms"]], np.int64) for item in items]
    vocabulary = [t.encode() for t in terms]

    def count(batches):
        known = pa.array(vocabulary, pa.large_binary())
        for batch in slices(batches):
            n_terms, text, term, times = find_terms(batch["text"], known)
            ends = pa.array(np.searchsorted(text, np.arange(len(n_terms) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_terms), *(pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                                                       for x in (term, times))], ["doc_id", "n_terms", "terms", "times"])

    counted = write_table(docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>"), folder)
    counted = counted.where("n_terms > 0")
    n_docs, total = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holding = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # one row per term of the items
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))],
                      np.int64)

    def rank(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            ends = np.append(0, np.cumsum(pc.list_value_length(batch["terms"]).to_numpy()))
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_POSTINGS, side="right")) - 1)
                part, n = batch.slice(at, stop - at), np.diff(ends[at:stop + 1])
                at = stop
                term, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                length = 50 + 50 * part["n_terms"].to_numpy() * n_docs // total
                doc = np.repeat(np.arange(len(n)), n)
                index = Index(len(n), term, doc, weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc])))
                ids = part["doc_id"].fill_null(_NO_ID).to_numpy()
                for i, (old_ids, old) in enumerate(best):
                    found, scores = index.search(wanted[i], k, int(old[-1]) if len(old) == k else 1)
                    all_ids, scores = np.append(old_ids, ids[found]), np.append(old, scores)
                    order = np.lexsort((all_ids, -scores))[:k]
                    best[i] = all_ids[order], scores[order]
        ids, scores = (np.concatenate([b[c] for b in best]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])),
            pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    return counted.mapInArrow(rank, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A document's score sums, over the item's distinct terms, the term's weight in the
    whole collection times its saturated frequency in the document, all in whole numbers.
    Only scores above 0 count; equal ones go by ``doc_id``, documents without an id last.
    Items with the same id are one item with the terms of all; repeated documents rank each
    on their own.  NULL and empty texts on either side match nothing, and very long ones
    are read whole.  Other columns are ignored.  Items are searched in blocks of BLOCK.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ranked_search")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = write_table(with_serial_id(item_terms(items).where(F.size("terms") > 0), "number"), f"{folder}/items")
    last = items.agg(F.max("number")).first()[0] or 0
    parts = [spark.createDataFrame([], items.select("item_id").schema.add("doc_id", "long").add("score", "long"))]
    for start in range(0, last, BLOCK):
        block = items.where(F.col("number").between(start + 1, start + BLOCK)).orderBy("number")
        found = _search_block(docs, block.collect(), k, f"{folder}/terms={start}")
        parts.append(found.join(F.broadcast(block), F.col("number") == F.col("item") + start + 1)
                     .select("item_id", "doc_id", "score"))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
