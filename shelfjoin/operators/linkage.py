"""Record linkage between the two catalogs.

L1 has no ISBN, so books are linked by title and author in four stages:

1. exact: equal clean title keys and the L1 authors text contains the L2
   author (case-insensitive, ``%``/``_`` as wildcards);
2. fuzzy: among books left unmatched by stage one, clean title keys more
   than 0.9 trigram-similar (authors ignored);
3. confirm: a fuzzy pair is confirmed when the clean L1 author key
   contains the clean L2 author key or the two are more than 0.9 similar;
4. leftovers: every book in no pair becomes a one-sided ledger row.

Matching is many-to-many and never deduplicated.  Joins run on narrow
``(id, key)`` projections; wide payload columns are attached last.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    DEFAULT_THRESHOLD,
    alnum_key,
    ilike_contains,
    jaccard,
    like_contains_trimmed,
    lower_trim_key,
    may_be_above,
    no_punct_key,
    parity_bits,
    plain_contains,
    similar,
    trigrams,
)
from ..session import materialize, write_table
from .frames import project_to
from .simjoin import similar_row_pairs

LEDGER_COLUMNS = ["stage", "l1_id", "l2_id", "sim", "authors_match",
                  "l1_author_clean", "l2_author_clean"]


def prepare_side(df: DataFrame, title_col: str) -> DataFrame:
    """Add ``title_clean`` (the clean title key) and ``matched = false``."""
    return df.withColumns({"title_clean": alnum_key(title_col), "matched": F.lit(False)})


def title_keys(df: DataFrame, title_col: str) -> DataFrame:
    """The three join keys of a title: alnum, lower-trim and no-punctuation."""
    return df.withColumns({
        "alnum_key": alnum_key(title_col),
        "lower_trim_key": lower_trim_key(title_col),
        "no_punct_key": no_punct_key(title_col),
    })


def _l1_keys(l1: DataFrame) -> DataFrame:
    return l1.select(F.col("id").alias("l1_id"), alnum_key("title").alias("k"), "title", "authors")


def _l2_keys(l2: DataFrame) -> DataFrame:
    return l2.select(F.col("id").alias("l2_id"), alnum_key("book_title").alias("k"),
                     "book_title", "book_author")


def join_on_key(l1: DataFrame, l2: DataFrame, key_fn) -> DataFrame:
    """L1-L2 row pairs whose derived title keys are equal (NULL keys never join)."""
    a = l1.select(F.col("id").alias("l1_id"), key_fn(F.col("title")).alias("k"))
    b = l2.select(F.col("id").alias("l2_id"), key_fn(F.col("book_title")).alias("k"))
    return a.join(b, "k").select("l1_id", "l2_id")


def count_key_matches(l1: DataFrame, l2: DataFrame) -> DataFrame:
    """Number of L1-L2 row pairs with equal clean title keys.

    Each side is first reduced to a count per key, so the join is one row
    per key instead of one per pair, however skewed the keys are.
    """
    a = l1.groupBy(alnum_key("title").alias("k")).agg(F.count(F.lit(1)).alias("na"))
    b = l2.groupBy(alnum_key("book_title").alias("k")).agg(F.count(F.lit(1)).alias("nb"))
    return (a.join(b, "k").agg(F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0))
                              .cast("bigint").alias("pairs")))


CROWD = 50   # L1 rows of one title that an L2 row of that title meets directly
SPREAD = 16  # groups that the L1 rows of a crowded title are dealt to for authors without a trigram


def _char_grams(text: F.Column) -> F.Column:
    """Distinct three-character substrings of the lowercased text that hold no wildcard."""
    runs = F.filter(F.split(F.lower(text), "[%_]"), lambda run: F.length(run) >= 3)
    return F.array_distinct(F.flatten(F.transform(runs, lambda run: F.transform(
        F.sequence(F.lit(1), F.length(run) - 2), lambda i: F.substr(run, i, F.lit(3))))))


def exact_pairs(l1: DataFrame, l2: DataFrame) -> DataFrame:
    """Stage one: equal clean title keys (empty keys too) and contained author.

    Returns ``(l1_id, l2_id, sim = 1.0)``; many-to-many.  Books meet on their title key and
    the containment test follows, so most of them move once.  Only titles with more than
    ``CROWD`` L1 rows take the way of :func:`_crowded_pairs`, which doesn't bring all of
    their rows together.
    """
    books = _l1_keys(l1).where("authors IS NOT NULL").select("l1_id", "k", "authors")
    listed = _l2_keys(l2).where("book_author IS NOT NULL").select("l2_id", "k", "book_author")
    titles = (books.groupBy("k").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
              .join(listed.select("k").distinct().hint("merge"), "k", "left_semi"))
    few, many = ([side.join(titles.where(which).select("k").hint("merge"), "k") for side in (books, listed)]
                 for which in ("not crowded", "crowded"))
    met = few[0].join(few[1].distinct().hint("merge"), "k").select("l1_id", "l2_id", "authors", "book_author")
    return (met.unionAll(_crowded_pairs(*many)).where(ilike_contains("authors", "book_author"))
            .select("l1_id", "l2_id", F.lit(1.0).alias("sim")))


def _crowded_pairs(books: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of one title (``k``) whose authors may contain each other: ``(l1_id, l2_id, authors, book_author)``.

    A text that contains an author has all of the author's trigrams, so books meet on
    their title key and the author's rarest trigram.  Authors too short for a trigram meet
    all L1 rows of their title, in ``SPREAD`` groups.
    """
    grams = books.select("l1_id", "k", "authors", F.explode(F.array_append(_char_grams(F.col("authors")), F.lit(""))).alias("g"))
    counts = grams.where("g != ''").groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    rarest = (listed.select("l2_id", "k", "book_author", F.explode_outer(_char_grams(F.col("book_author"))).alias("g"))
              .join(counts, "g", "left").groupBy("l2_id", "k", "book_author")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), F.coalesce("g", F.lit("")).alias("g"))).alias("r")))
    part = lambda for_short: F.when(F.col("g") == "", for_short)
    left = grams.withColumn("part", F.coalesce(part(F.pmod(F.xxhash64("l1_id"), F.lit(SPREAD))), F.lit(0)))
    right = rarest.select("l2_id", "k", "book_author", F.col("r.g").alias("g")).withColumn("part", F.explode(
        F.coalesce(part(F.sequence(F.lit(0), F.lit(SPREAD - 1))), F.array(F.lit(0)))))
    return left.join(right.hint("merge"), ["k", "g", "part"]).select("l1_id", "l2_id", "authors", "book_author")


def flag_matched(side: DataFrame, matched_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Set ``matched`` on rows whose id occurs in ``matched_ids`` (one column of ids).

    The ids are deduplicated first, so rows never multiply, and merged, never broadcast.
    """
    hits = matched_ids.select(F.col(matched_ids.columns[0]).alias("_hit_id")).distinct()
    return (
        side.drop("matched")
        .join(hits.hint("merge"), side[id_col] == hits["_hit_id"], "left")
        .withColumn("matched", F.col("_hit_id").isNotNull())
        .drop("_hit_id")
    )


def unmatched_rows(side: DataFrame, used_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows of ``side`` whose id is not among ``used_ids`` (NULL ids in it are ignored).

    A table of pairs takes little room as a file and may hold very many rows, so Spark
    would take it for small and gather it on the driver; a merge join never does.
    """
    used = used_ids.select(F.col(used_ids.columns[0]).alias("_used")).where(F.col("_used").isNotNull()).distinct()
    return side.join(used.hint("merge"), side[id_col] == used["_used"], "left_anti")


def fuzzy_pairs(l1_open: DataFrame, l2_open: DataFrame,
                threshold: Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Stage two: pairs of open rows whose clean title keys are more than ``threshold`` similar.

    Returns ``(l1_id, l2_id, sim, authors, book_author)`` and the author keys; authors
    are not tested here, only carried for stage three.
    """
    a = with_author_key(_l1_keys(l1_open), "l1")
    b = with_author_key(_l2_keys(l2_open), "l2")
    return similar_row_pairs(a, b, "l1_id", "l2_id", "k", "k", threshold, bounded_vocabulary=True,
                             left_carry=("authors", *author_key("l1")), right_carry=("book_author", *author_key("l2")))


def author_key(side: str) -> list[str]:
    """Columns of :func:`with_author_key`: the clean author, and size and parity bits of its trigram set."""
    return [f"{side}_author_clean", f"{side}_author_n", f"{side}_author_bits"]


def with_author_key(books: DataFrame, side: str) -> DataFrame:
    """Add what is compared of an author, so that it is worked out per book and not per pair."""
    key, n, bits = author_key(side)
    hashes = F.transform(trigrams(key), lambda g: F.xxhash64(g))
    return (books.withColumn(key, alnum_key("authors" if side == "l1" else "book_author"))
            .withColumns({n: F.size(hashes), bits: parity_bits(hashes)}))


def authors_agree(threshold: Fraction = DEFAULT_THRESHOLD) -> F.Column:
    """The clean L1 author contains that of L2, or they are more than ``threshold`` similar."""
    (a, *a_set), (b, *b_set) = author_key("l1"), author_key("l2")
    near = may_be_above(*map(F.col, a_set + b_set), threshold)
    return plain_contains(a, b) | F.when(near, similar(a, b, threshold)).otherwise(False)


def confirm_authors(pairs: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Stage three: clean author keys and ``authors_match`` for pairs carrying ``authors`` and ``book_author``.

    Confirmed when the L1 key contains the L2 key (an empty one counts) or
    the keys are more than ``threshold`` similar; otherwise NULL, never false.
    """
    for side in ("l1", "l2"):
        if author_key(side)[0] not in pairs.columns:
            pairs = with_author_key(pairs, side)
    out = pairs.withColumn("authors_match", F.when(authors_agree(threshold), F.lit(True)))
    return out.drop(*author_key("l1")[1:], *author_key("l2")[1:])


def confirm_authors_reverse(pairs: DataFrame) -> DataFrame:
    """Confirm when the trimmed, lowercased L2 author contains the L1 authors text."""
    return pairs.withColumn(
        "authors_match", F.when(like_contains_trimmed("book_author", "authors"), F.lit(True)))


@dataclass
class Matches:
    """Tables of the stages that find pairs."""

    l1_flags: DataFrame   # l1 rows with title_clean and matched after stage one
    l2_flags: DataFrame
    exact: DataFrame      # l1_id, l2_id, sim
    fuzzy: DataFrame      # l1_id, l2_id, sim, authors, book_author, author keys, authors_match


@dataclass
class Linkage(Matches):
    """Tables of one whole linkage run."""

    ledger: DataFrame     # LEDGER_COLUMNS


def _keeper(out_dir: str | None):
    """Writes a table under ``out_dir``, or checkpoints it if there is none."""
    return lambda df, name: write_table(df, f"{out_dir}/{name}") if out_dir else materialize(df)


def match_catalogs(l1: DataFrame, l2: DataFrame, out_dir: str | None = None,
                   threshold: Fraction = DEFAULT_THRESHOLD) -> Matches:
    """Run stages one to three: exact pairs, fuzzy pairs of the rest, and their confirmation."""
    keep = _keeper(out_dir)
    exact = keep(exact_pairs(l1, l2), "exact_pairs")
    l1_flags = keep(flag_matched(prepare_side(l1.select("id", "title", "authors"), "title"),
                                 exact.select("l1_id")), "l1_flagged")
    l2_flags = keep(flag_matched(prepare_side(l2.select("id", "isbn", "book_title", "book_author"), "book_title"),
                                 exact.select("l2_id")), "l2_flagged")
    open_pairs = fuzzy_pairs(l1_flags.where("not matched"), l2_flags.where("not matched"), threshold)
    return Matches(l1_flags, l2_flags, exact, keep(confirm_authors(open_pairs, threshold), "fuzzy_pairs"))


def link_catalogs(l1: DataFrame, l2: DataFrame, out_dir: str | None = None,
                  threshold: Fraction = DEFAULT_THRESHOLD) -> Linkage:
    """Run the four linkage stages and assemble the match ledger.

    With ``out_dir`` the flagged catalogs and the ledger are written there
    as Parquet tables; otherwise they are checkpointed.  Either way the
    ledger is materialised once, because every report reads it again.
    """
    found = match_catalogs(l1, l2, out_dir, threshold)
    return Linkage(**vars(found), ledger=_keeper(out_dir)(assemble_ledger(found.exact, found.fuzzy, l1, l2), "ledger"))


def assemble_ledger(exact: DataFrame, fuzzy: DataFrame, l1: DataFrame, l2: DataFrame) -> DataFrame:
    """The ledger of exact and fuzzy pairs, and of every book that is in none."""
    schema = {c: t for c, t in zip(LEDGER_COLUMNS, ["string", "bigint", "bigint", "double", "boolean", "string", "string"])}
    pairs = project_to(exact.withColumns({"stage": F.lit("exact"), "authors_match": F.lit(True)}), schema).unionAll(
        project_to(fuzzy.withColumn("stage", F.lit("fuzzy")), schema))
    l1_only, l2_only = (
        project_to(unmatched_rows(side.select("id"), pairs.select(f"{name}_id")).withColumn("stage", F.lit(f"{name}_only")),
                   schema, {f"{name}_id": "id"}) for name, side in (("l1", l1), ("l2", l2)))
    return pairs.unionAll(l1_only).unionAll(l2_only)


def relink_without(found: Matches, l1: DataFrame, l2_before: DataFrame) -> DataFrame:
    """The ledger as it was when L2 held only ``l2_before``, from the pairs ``found`` with all of L2.

    Pairs of the books that were there stay as they are.  Only L1 books whose exact
    partners all came later were open to fuzzy matches before, so only these are linked.
    """
    kept = l2_before.select(F.col("id").alias("l2_id"))
    exact, fuzzy = (pairs.join(kept, "l2_id", "left_semi") for pairs in (found.exact, found.fuzzy))
    reopened = unmatched_rows(l1.join(found.exact.select(F.col("l1_id").alias("id")), "id", "left_semi"), exact.select("l1_id"))
    more = confirm_authors(fuzzy_pairs(reopened, unmatched_rows(l2_before, exact.select("l2_id"))))
    return assemble_ledger(exact, fuzzy.unionByName(more), l1, l2_before)


def inherit_confirmation(ledger: DataFrame, l1_flags: DataFrame) -> DataFrame:
    """``authors_match`` true on pair rows whose L1 book was matched in stage one, else NULL."""
    matched = l1_flags.where("matched").select(F.col("id").alias("_mid")).distinct()
    pairs = ledger.where(F.col("stage").isin("exact", "fuzzy"))
    return (pairs.drop("authors_match")
            .join(matched, pairs["l1_id"] == matched["_mid"], "left")
            .withColumn("authors_match", F.when(F.col("_mid").isNotNull(), F.lit(True)))
            .drop("_mid"))


def best_candidates(l1_open: DataFrame, l2_open: DataFrame,
                    threshold: Fraction = DEFAULT_THRESHOLD) -> DataFrame:
    """Every (L2, L1) candidate: raw titles more than ``threshold`` similar and contained author.

    Returns ``(l2_id, l1_id, sim)``.
    """
    a = l1_open.select(F.col("id").alias("l1_id"), "title", "authors")
    b = l2_open.select(F.col("id").alias("l2_id"), "book_title", "book_author")
    pairs = similar_row_pairs(a, b, "l1_id", "l2_id", "title", "book_title", threshold,
                              left_carry=("authors",), right_carry=("book_author",))
    return pairs.where(ilike_contains("authors", "book_author")).select("l2_id", "l1_id", "sim")


def pick_best(candidates: DataFrame, by: str = "l2_id", other: str = "l1_id") -> DataFrame:
    """Per ``by`` id, the candidate with the highest sim, then the lowest ``other`` id.

    An aggregate rather than a window: it combines map-side, so an id with
    many candidates never gathers them all in one task.
    """
    best = candidates.groupBy(by).agg(
        F.min(F.struct((-F.col("sim")).alias("neg"), F.col(other).alias("o"))).alias("b"))
    return best.select(by, F.col("b.o").alias(other), (-F.col("b.neg")).alias("sim"))


def best_exact_match(l1: DataFrame, l2: DataFrame, k: int = 50) -> DataFrame:
    """Per L2 book, the lowest-id L1 book with an equal clean title and contained author.

    Reports the ``k`` picks with the most similar raw titles, ties by lower ``l2_id``.
    """
    pairs = exact_pairs(l1.select("id", "title", "authors"),
                        l2.select("id", "book_title", "book_author"))
    picks = pairs.groupBy("l2_id").agg(F.min("l1_id").alias("l1_id"))
    scored = (picks.join(l1.select(F.col("id").alias("l1_id"), "title"), "l1_id")
              .join(l2.select(F.col("id").alias("l2_id"), "book_title"), "l2_id")
              .select("l2_id", "l1_id", jaccard(trigrams("title"), trigrams("book_title")).alias("sim")))
    return scored.orderBy(F.col("sim").desc(), F.col("l2_id")).limit(k)

