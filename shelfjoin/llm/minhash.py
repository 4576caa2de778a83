"""Near-duplicate documents by one-permutation hashing over word shingles.

A document is the set of its five-word shingles.  One hash of each shingle names both
its bin and its rank; each bin keeps its smallest hash, and empty bins borrow from
bins chosen by a hash shared by all documents (optimal densification).  Documents
that agree on all bins of a band meet in a bucket.  There each one is compared with
the bucket's center only, so a bucket of n documents gives n - 1 candidates.  All
links are confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .bitmaps import where_listed
from .components import component_ids
from .texts import byte_view, mix, slices

SHINGLE, BANDS, ROWS = 5, 24, 6
BINS = BANDS * ROWS
SIMILARITY = 85  # percent of the union that two linked sets share

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text in one array, and the texts' n + 1 offsets.

    A text of fewer than SHINGLE words has one shingle of all its words, one without
    words has none.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    start = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    # Words that touch across two texts are cut where the second text begins.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    # A word's hash is a difference of running sums, brought to position 0 by the inverse power.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    words = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    n_words = np.diff(first)
    size = np.minimum(n_words, SHINGLE)
    counts = np.where(n_words > 0, n_words - size + 1, 0)
    at = np.arange(counts.sum()) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    size = np.repeat(size, counts)
    hashes = size.astype(np.uint64)
    for k in range(SHINGLE):
        more = size > k
        hashes[more] = mix(hashes[more] * _BASE + words[at[more] + k])
    owner = np.repeat(np.arange(len(counts)), counts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        hashes[lo:hi].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(counts)))])


def band_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key per band for every non-empty set of :func:`shingle_sets`."""
    filled = np.flatnonzero(np.diff(offsets))
    owner = np.repeat(np.arange(len(filled)), np.diff(offsets)[filled])
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    cell = owner * BINS + bins.astype(np.int64)
    lowest = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else []
    table, known = np.zeros(len(filled) * BINS, np.uint64), np.zeros(len(filled) * BINS, bool)
    table[cell[lowest]], known[cell[lowest]] = hashes[lowest], True
    empty, attempt = np.flatnonzero(~known), 0
    row, column = empty // BINS * BINS, empty % BINS
    while len(empty):  # every set has a filled bin, and each attempt tries another one
        attempt += 1
        source = row + (mix(column.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = known[source]
        table[empty[found]] = table[source[found]]
        empty, row, column = empty[~found], row[~found], column[~found]
    rows = table.reshape(len(filled), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * _BASE + rows[:, :, k])
    return keys


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def sketch(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a digest of the set, and its band keys."""

    def run(batches):
        for batch in slices(batches, size=2 << 20):
            hashes, offsets = shingle_sets(*byte_view(batch["text"]))
            sizes = np.diff(offsets)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
            mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ _BASE), dtype=np.uint64)])
            keys = band_keys(hashes, offsets)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(sizes), *[pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64))
                                                    for s in (sums, mixed)],
                _lists(keys.ravel(), np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]))],
                ["doc_id", "n_shingles", "digest", "digest2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``shingles``) with the full set of every document."""

    def run(batches):
        for batch in slices(batches, size=2 << 20):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(*shingle_sets(*byte_view(batch["text"])))],
                                             ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, shingles array<long>")


def _enough(shared: Column, a: Column, b: Column, similarity: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` are linked when they share ``shared`` shingles."""
    return 100 * shared >= similarity * (a + b - shared)


def _shared(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``a`` has in common with the set of ``b`` in its place, both from :func:`shingle_sets`."""
    row = np.concatenate([np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) for _, offsets in (a, b)])
    hashes = np.concatenate([a[0], b[0]])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    twice = (row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])
    return np.bincount(row[1:][twice], minlength=len(a[1]) - 1)


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the number of shingles they share and both set sizes.

    The texts are brought together and their full sets made there: a set of hashes takes
    several times the room of its text and can't be compressed.
    """

    def run(batches):
        for batch in slices(slices(batches, "text_a", 1 << 20), "text_b", 1 << 20):
            a, b = (shingle_sets(*byte_view(batch[f"text_{c}"])) for c in "ab")
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], *map(pa.array, (_shared(a, b), np.diff(a[1]), np.diff(b[1])))],
                ["a", "b", "shared", "size_a", "size_b"])

    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, shared long, size_a long, size_b long")


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets share ``similarity`` percent of their union;
    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept`` marks
    the document with that id.  Copies (equal sets) count as one document in the
    search.  Texts without words, and NULL ones, have no links.  A document without
    an id stands alone, with a NULL component, and is kept.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "minhash")
    sketches = write_table(sketch(docs), f"{folder}/sketches")
    copies = ["n_shingles", "digest", "digest2"]
    with_id = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = write_table(with_id.groupBy(*copies).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")),
                          f"{folder}/classes")
    buckets = classes.select("rep", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.join(buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")
    shared = write_table(shared, f"{folder}/buckets")
    # The document that agrees with most others over all bands is the likely origin of its group.  As the
    # center of all its buckets it links most of the group at once.
    company = shared.groupBy("rep").agg(F.sum("n").alias("company"))
    shared = shared.join(company, "rep")
    first = F.min(F.struct((-F.col("company")).alias("company"), "rep")).alias("first")
    centers = shared.groupBy("band").agg(first).select("band", F.col("first.rep").alias("center"))
    members = write_table(shared.join(centers, "band").where("rep != center").select("band", "rep", "center", "n_shingles"),
                          f"{folder}/members")

    stars = members.select(F.col("center").alias("a"), F.col("rep").alias("b")).distinct()
    wanted = members.select(F.col("rep").alias("doc_id")).union(members.select("center")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Told by a hash of the id, so a few others come along; only the wanted ones are looked up.
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(4 * sketches.count() + 1).cast("long"))
    texts = write_table(where_listed(texts, hashed, wanted.select(hashed.alias("hashed"))), f"{folder}/texts")
    compared = write_table(_compare(stars, texts), f"{folder}/stars")
    linked = _enough(F.col("shared"), F.col("size_a"), F.col("size_b"), similarity)

    groups = write_table(component_ids(compared.where(linked).select("a", "b"))
                         .select(F.col("node").alias("rep"), F.col("component").alias("group")), f"{folder}/groups")

    # The centers' links may miss one between two other members.  So members that aren't in their center's
    # group by now are compared with the other groups in the bucket, but for pairs that can't share enough:
    # a shingle that no other of these documents has is shared with none of them.
    of_center = groups.select(F.col("rep").alias("center"), F.col("group").alias("center_group"))
    checked = members.join(groups, "rep", "left").join(of_center, "center", "left").select(
        "band", "rep", "n_shingles", F.coalesce("group", "rep").alias("group"),
        F.coalesce(F.col("group") == F.col("center_group"), F.lit(False)).alias("linked"))
    checked = write_table(checked, f"{folder}/checked")
    unsettled = checked.join(checked.where("not linked").select("band").distinct(), "band", "left_semi")
    candidates = _sets(texts.join(unsettled.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    own = (candidates.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("rep")).where("n = 1")
           .groupBy("rep").agg(F.count(F.lit(1)).alias("own")))
    able = (unsettled.join(own, "rep", "left").withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
            .where(_enough(F.col("common"), F.col("common"), F.col("n_shingles"), similarity)))
    able = write_table(able.join(classes.select("rep", "bands"), "rep")
                       .select("band", "bands", "rep", "group", "linked", "n_shingles", "common"), f"{folder}/able")
    left, right = (able.select("band", F.col("bands").alias(f"bands_{c}"), F.col("rep").alias(c), F.col("linked").alias(f"linked_{c}"), F.col("group").alias(f"group_{c}"),
                               F.col("n_shingles").alias(f"n_{c}"), F.col("common").alias(f"common_{c}")) for c in "ab")
    most = F.least("common_a", "common_b")
    rest = (left.where("not linked_a").join(right, "band")
            .where((F.col("group_a") != F.col("group_b")) & (F.col("linked_b") | (F.col("a") < F.col("b")))
                   & _enough(most, F.col("n_a"), F.col("n_b"), similarity)
                   # A pair that shares several bands is taken in the smallest one only.
                   & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")))
            .select("a", "b"))
    links = (_compare(rest, texts).where(linked).select("a", "b")
             .union(groups.select(F.col("rep").alias("a"), F.col("group").alias("b"))))

    found = component_ids(links).select(F.col("node").alias("rep"), F.col("component"))
    labels = classes.drop("bands").join(found, "rep", "left").select(
        *copies, F.coalesce("component", "rep").alias("component"))
    out = sketches.drop("bands").join(labels, copies, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
