"""Exact trigram-similarity join by equal parts of trigram sets.

A similarity predicate in a join condition plans as a nested loop over all
pairs.  This module instead finds every pair of texts whose trigram Jaccard
index is strictly above a threshold with equi-joins only:

1. Each side is reduced to its distinct texts with a non-empty trigram set.
2. The sizes of two sets bound how many trigrams may be in only one of them,
   say ``d``.  Trigrams are dealt to ``d + 1`` parts by their hash, so in a
   match at least one part is the same on both sides.  Texts meet on a hash
   of a whole part.  A part has trigrams from all over a text, so texts that
   merely share a word, however usual, don't meet.
3. If that part is empty on both sides, they meet on one of their first
   trigrams in hash order, of which a match always shares one.
4. Parity bits of the trigrams' hashes differ in at most ``d`` places.  That
   drops nearly all other pairs before they are moved.
5. What is left is deduplicated and verified exactly.

The result is the exact join (no sampling, no cap on partners); only the
amount of work changes.  Texts and rows are looked up by merge joins: what grows
with the tables is never gathered on the driver, however small it is when compressed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import DEFAULT_THRESHOLD, above, jaccard, may_be_above, parity_bits, trigrams, word_trigrams

BLOCK = 500  # rows with one text that meet the rows of a similar text in one group


def _texts(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct texts with a hash to join on; texts that share a hash are told apart when verified."""
    texts = df.select(F.col(text_col).alias("text")).where("text IS NOT NULL AND text != ''").distinct()
    return texts.withColumn("tid", F.xxhash64("text"))


def _most_apart(smaller: Column, threshold: Fraction) -> Column:
    """How many trigrams may be in only one of two matching sets, by the size of the smaller set."""
    num, den = threshold.numerator, threshold.denominator
    return F.floor((smaller * (den - num) - 1) / num).cast("int")


def _signatures(texts: DataFrame, grams: Column, threshold: Fraction) -> DataFrame:
    """``(tid, n, bits, apart, part)``: the parts of every text for each bound that a partner may set."""
    num, den = threshold.numerator, threshold.denominator
    xor = lambda hashes: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda all_, h: all_.bitwiseXOR(h))
    hashed = (texts.select("tid", F.array_sort(F.transform(grams, lambda g: F.xxhash64(g))).alias("hashes"))
              .withColumn("n", F.size("hashes"))
              .withColumn("sure", F.floor(F.col("n") * num / den).cast("int")))  # a match shares more than that
    # Everything that the join tests comes out of an outer explode: tests for NULL or empty
    # arrays then stay behind it, and trigrams are computed once.  NULL parts join nothing.
    bounds = F.when(F.col("n") > 0, F.sequence(_most_apart(F.col("sure") + 1, threshold), _most_apart(F.col("n"), threshold)))
    levels = hashed.select("*", parity_bits(F.col("hashes")).alias("bits"), F.explode_outer(bounds).alias("apart"))

    def part(i: Column) -> Column:
        members = F.filter("hashes", lambda h: F.pmod(h, F.col("apart") + 1) == i)
        return F.when(F.size(members) > 0, F.xxhash64("apart", i, xor(members)))

    parts = levels.withColumn("parts", F.transform(F.sequence(F.lit(0), F.col("apart")), part))
    firsts = F.transform(F.slice("hashes", F.lit(1), F.col("n") - F.col("sure")), lambda h: F.xxhash64("apart", F.lit(-1), h))
    keys = F.when(F.exists("parts", lambda p: p.isNull()), F.concat(F.array_compact("parts"), firsts)).otherwise(F.col("parts"))
    found = F.transform(keys, lambda key: F.struct(key.alias("part"), "apart", "n", "bits"))
    return parts.select("tid", F.explode_outer(found).alias("found")).select("tid", "found.*")


def similar_text_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    threshold: Fraction = DEFAULT_THRESHOLD,
    bounded_vocabulary: bool = False,
) -> DataFrame:
    """All distinct text pairs whose trigram similarity is strictly above ``threshold``.

    Returns ``(left_text, right_text, sim)``.  ``bounded_vocabulary`` says
    both columns hold only ASCII letters and digits (clean keys): then every
    text is one word and needn't be split.
    """
    lt, rt = _texts(left, left_col), _texts(right, right_col)
    grams = word_trigrams(F.lower("text")) if bounded_vocabulary else trigrams("text")

    def side(texts: DataFrame, name: str) -> DataFrame:
        found = _signatures(texts, grams, threshold)
        return found.select("part", "apart", *[F.col(c).alias(name + c) for c in ("tid", "n", "bits")])

    near = ((F.col("apart") == _most_apart(F.least("ln", "rn"), threshold))
            & may_be_above(*map(F.col, ("ln", "lbits", "rn", "rbits")), threshold))
    candidates = (side(lt, "l").join(side(rt, "r").hint("merge"), ["part", "apart"]).where(near)
                  .select("ltid", "rtid").distinct())

    return (
        candidates
        .join(lt.select(F.col("tid").alias("ltid"), F.col("text").alias("left_text")).hint("merge"), "ltid")
        .join(rt.select(F.col("tid").alias("rtid"), F.col("text").alias("right_text")).hint("merge"), "rtid")
        .select("left_text", "right_text", trigrams("left_text").alias("lg"), trigrams("right_text").alias("rg"))
        .where(above(F.col("lg"), F.col("rg"), threshold))
        .select("left_text", "right_text", jaccard(F.col("lg"), F.col("rg")).alias("sim"))
    )


def similar_row_pairs(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    left_col: str,
    right_col: str,
    threshold: Fraction = DEFAULT_THRESHOLD,
    bounded_vocabulary: bool = False,
    left_carry: tuple[str, ...] = (),
    right_carry: tuple[str, ...] = (),
) -> DataFrame:
    """Row pairs ``(left_id, right_id, sim, *carry)`` whose texts are more than ``threshold`` similar.

    Distinct texts are matched once, then joined back to every row that
    carries them, so repeated titles cost one comparison.  ``*_carry``
    columns of each row come along, so the pair needs no second lookup.
    The right rows of a text that very many have are dealt to blocks, each
    of which meets the left rows in a group of its own.
    """
    pairs = similar_text_pairs(left, right, left_col, right_col, threshold, bounded_vocabulary)
    frequent = right.groupBy(F.col(right_col).alias("right_text")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    frequent = F.broadcast(frequent.select("right_text", F.ceil(F.col("n") / BLOCK).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    lrows = left.select(F.col(left_id).alias("_lid"), F.col(left_col).alias("left_text"), *left_carry)
    rrows = right.select(F.col(right_id).alias("_rid"), F.col(right_col).alias("right_text"), *right_carry)
    rrows = rrows.join(frequent, "right_text", "left").withColumn("_block", F.pmod(F.xxhash64("_rid"), blocks).cast("int"))
    return (
        pairs.join(lrows.hint("merge"), "left_text").join(frequent, "right_text", "left")
        .withColumn("_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .join(rrows.drop("_blocks").hint("merge"), ["right_text", "_block"])
        .select(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id), "sim",
                *left_carry, *right_carry)
    )
