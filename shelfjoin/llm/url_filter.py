"""Judge URLs by host rules first, then by a weighted vocabulary of terms."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One strict term blocks a URL; soft terms block it only together.
STRICT_TERMS = ("casino", "porn", "xxx", "adult", "spam", "viagra", "gambling", "escort", "jackpot", "malware")
SOFT_TERMS = ("free", "bet", "bets", "win", "winner", "cheap", "pills", "ads", "track", "bonus", "deal", "deals",
              "loan", "loans", "click", "offer", "offers", "poker", "slots", "sale", "prize", "pharmacy", "farm")
SOFT_LIMIT = 2  # distinct soft terms that block together

# A host with all its subdomains, a path prefix, and the verdict; the longest fitting rule wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, int], ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term, weight in terms:
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def term_weight(text: str, terms: Mapping[str, int]) -> int:
    """Summed weight of the distinct ``terms`` that stand in ``text`` as whole words.

    A word ends where no ASCII letter or digit follows; ``text`` is lower case.
    """
    word, found = set(string.ascii_lowercase + string.digits), {}
    for last, (term, weight) in _automaton(tuple(sorted(terms.items()))).iter(text):
        first = last - len(term) + 1
        if (first == 0 or text[first - 1] not in word) and (last + 1 == len(text) or text[last + 1] not in word):
            found[term] = weight
    return sum(found.values())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page's URL.

    Without a rule the vocabulary decides over the whole URL: one strict term, or
    ``soft_limit`` distinct soft ones, block it.  NULL, empty and odd URLs have an
    empty host and path and are allowed unless terms stand in them.  Repeated rows
    each give a row; other columns are ignored.
    """
    terms = {t: 1 for t in soft} | {t: soft_limit for t in strict}

    @F.pandas_udf("int")
    def weight(urls: pd.Series) -> pd.Series:
        return urls.fillna("").str.lower().map(lambda u: term_weight(u, terms)).astype("int32")

    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), weight(F.col("url")).alias("term_weight"))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("term_weight") >= soft_limit, "block").otherwise("allow")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.concat(F.lit("."), "host").endswith(f".{rule_host}")) & F.col("path").startswith(rule_path))
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "term_weight")
