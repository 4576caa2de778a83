"""Quality rules over whole texts, kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and
one bit per failed rule, so that any policy (a set of rules) and any ablation (a
policy without one of them) is a bitwise test on the ledger and never reads a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, split_words

WINDOW = 8  # words of a repeated passage
_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# Rule -> condition on the measurements under which a document fails; its place here is its bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "exclamations": "100 * n_exclamations > 50 * n_words",
    "upper_case": "100 * n_upper > 60 * word_chars",
    "duplicate_lines": "n_lines >= 4 and 100 * n_dup_lines > 60 * n_lines",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_words")
# Policies by version; a new version is added, an old one never changes.
POLICIES = {"base": BASE, "v1": tuple(RULES)}


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _paired(after: Callable[[Column, int], Column], half: int) -> Callable[[Column], Column]:
    return lambda hashes: F.zip_with(hashes, after(hashes, half), lambda a, b: F.xxhash64(a, b))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of WINDOW words found twice or more."""
    # Hashes of 2, 4 and 8 words, each from two of the former; the last ones run over the end and go.
    after = lambda hashes, n: F.slice(hashes, n + 1, F.greatest(F.size(hashes) - n, F.lit(0)))
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for half in (1, 2, 4):
        windows = let(windows, _paired(after, half))
    windows = let(windows, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))

    def covered(places: Column) -> Column:
        # Each repeated window adds the words that the one before it doesn't cover.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, p: F.struct(
            (a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n"), (p + WINDOW).alias("end")), lambda a: a["n"])

    def places(found: Column) -> Column:
        same = lambda x, i: (F.get(found, i - 1)["hash"] == x["hash"]) | (F.get(found, i + 1)["hash"] == x["hash"])
        return F.array_sort(F.transform(F.filter(found, lambda x, i: F.coalesce(same(x, i), F.lit(False))),
                                        lambda x: x["at"]))

    sorted_windows = lambda h: F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), let(
        sorted_windows(h), lambda found: covered(places(found)))).otherwise(0))


def measure(text: Column) -> Column:
    """All measurements of one text as a struct; a NULL text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    # One pass over the text keeps all characters that count; the rest reads only those.
    marks = F.regexp_replace(text, f"[^{_SYMBOLS}!A-Z]+", "")
    kept = lambda found, characters: F.length(F.regexp_replace(found, f"[^{characters}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    by_word = let(split_words(text, _SPACE), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.coalesce(_repeated_words(words), F.lit(0)).cast("long").alias("n_repeat_words")))
    by_line = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    by_mark = let(marks, lambda found: F.struct(
        kept(found, _SYMBOLS).alias("n_symbols"), kept(found, "!").alias("n_exclamations"),
        kept(found, "A-Z").alias("n_upper")))
    return F.struct(by_word.alias("words"), by_line.alias("lines"), by_mark.alias("marks"))


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations",
                "n_upper")


def _with_ledger(docs: DataFrame) -> DataFrame:
    """Columns ``row`` (all of ``docs``), the measurements, and ``failed``."""
    flat = (docs.select(F.struct("*").alias("row"), measure(F.col("text")).alias("m"))
            .select("row", "m.words.*", "m.lines.*", "m.marks.*"))
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return flat.withColumn("failed", failed.cast("long"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits (``failed``) of every document, one row each.

    NULL and empty texts have no words and fail ``few_words``.  Repeated rows each
    give a row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_ledger(docs.select("doc_id", "text")).select("row.doc_id", *MEASUREMENTS, "failed")


def keep_passing(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents, with all their columns, that meet a policy."""
    return _with_ledger(docs).where(passes(F.col("failed"), policy)).select("row.*")


def passes(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits meets a policy of :data:`POLICIES`."""
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that fail no other rule of the policy.

    The second count is what the policy would keep without that rule.  The ledger
    is reduced to one count per combination of bits first.
    """
    combinations = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    cases = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(rule_mask(rules)).alias("mask"),
                               F.lit(rule_mask([r])).alias("bit")) for p, rules in policies.items() for r in rules])
    bits = combinations.select("failed", "n", F.inline(cases))
    of_policy = F.col("failed").bitwiseAND(F.col("mask"))
    return bits.groupBy("policy", "rule").agg(
        F.sum(F.when(of_policy.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(of_policy == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"))
