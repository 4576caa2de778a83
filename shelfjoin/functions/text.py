"""Column expressions for text keys, trigram similarity and value shapes.

All of these are built from Spark's native functions, so they stay inside
whole-stage code generation (higher-order functions excepted) and run on the
executors next to the data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space, in code point order.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WS_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
# The 32 ASCII punctuation characters, as a Java regex character class.
ASCII_PUNCT_CLASS = "[!-/:-@\\[-`{-~]"
# Every ASCII character that is not a letter or digit.
ASCII_OTHERS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# Similarity threshold used throughout the linkage: strictly above 9/10.
DEFAULT_THRESHOLD = Fraction(9, 10)

NUMERIC_TEXT = r"^[0-9]+(\.[0-9]+)?\z"
PARTIAL_DATE = r"^[0-9]{4}(-[0-9]{2}){0,2}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space as Python's ``str.strip()`` does."""
    return F.trim(col(c), F.lit(PY_WHITESPACE))


def alnum_key(c: Column | str) -> Column:
    """Keep only ASCII letters and digits, then lowercase.

    Spaces, punctuation and accented letters all vanish, so
    ``'The Glass Orchard.'`` and ``'the glass orchard'`` share the key
    ``'theglassorchard'``.  NULL stays NULL; text with no ASCII letter or
    digit gives ``''``.  Only texts with characters beyond ASCII need the slow pattern.
    """
    rest = F.translate(col(c), ASCII_OTHERS, "")
    return F.lower(F.when(F.octet_length(rest) == F.length(rest), rest).otherwise(F.regexp_replace(rest, "[^a-zA-Z0-9]", "")))


def lower_trim_key(c: Column | str) -> Column:
    """Full lowercase, then outer white space removed."""
    return strip(F.lower(col(c)))


def no_punct_key(c: Column | str) -> Column:
    """``lower_trim_key`` with the 32 ASCII punctuation marks deleted; not trimmed again."""
    return F.regexp_replace(lower_trim_key(c), ASCII_PUNCT_CLASS, "")


def _windows(word: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(word) + 1),
        lambda i: F.substr(F.concat(F.lit("  "), word, F.lit(" ")), i, F.lit(3)),
    )


def word_trigrams(word: Column | str) -> Column:
    """:func:`trigrams` of a text known to be one lowercase word."""
    return F.array_distinct(_windows(col(word)))


def trigrams(c: Column | str) -> Column:
    """The set of word trigrams of a text, as a distinct string array.

    The text is lowercased and split into words at every character that is
    not a letter or digit; each word is padded with two spaces in front and
    one behind, and every three-character window is taken.  ``'cat'`` gives
    ``'  c'``, ``' ca'``, ``'cat'``, ``'at '``.  NULL gives NULL.
    """
    words = F.regexp_extract_all(F.lower(col(c)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.array_distinct(F.flatten(F.transform(words, _windows)))


def shared_count(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two trigram arrays; 0 if either is empty, NULL if either is NULL."""
    inter = shared_count(a, b)
    union = F.size(a) + F.size(b) - inter
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
        .otherwise(inter / union)
    )


def above(a: Column, b: Column, threshold: Fraction = DEFAULT_THRESHOLD) -> Column:
    """True when the Jaccard index of two trigram arrays is strictly above ``threshold``.

    Compared in integers (``den * shared > num * union``), so a pair at
    exactly 9/10 is not above 0.9.  NULL or empty arrays give false.
    """
    inter = shared_count(a, b)
    union = F.size(a) + F.size(b) - inter
    ok = (F.size(a) > 0) & (F.size(b) > 0) & (
        F.lit(threshold.denominator) * inter > F.lit(threshold.numerator) * union
    )
    return F.coalesce(ok, F.lit(False))


def parity_bits(hashes: Column) -> Column:
    """64 bits of a set of hashes, each telling whether an odd number of them falls on it."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    bit = lambda h: F.call_function("shiftleft", one, F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int"))
    return F.aggregate(hashes, none, lambda bits, h: bits.bitwiseXOR(bit(h)))


def may_be_above(n_a: Column, bits_a: Column, n_b: Column, bits_b: Column, threshold: Fraction = DEFAULT_THRESHOLD) -> Column:
    """False only if two sets of these sizes and parity bits can't be :func:`above` the threshold."""
    num, den = threshold.numerator, threshold.denominator
    least_shared = F.floor((n_a + n_b) * num / (num + den)) + 1
    return F.bit_count(bits_a.bitwiseXOR(bits_b)) <= n_a + n_b - 2 * least_shared


def similarity(a: Column | str, b: Column | str) -> Column:
    """Trigram similarity of two texts, in [0, 1]."""
    return jaccard(trigrams(a), trigrams(b))


def similar(a: Column | str, b: Column | str, threshold: Fraction = DEFAULT_THRESHOLD) -> Column:
    """True when two texts are strictly more than ``threshold`` similar."""
    return above(trigrams(a), trigrams(b), threshold)


def _literal_backslashes(pattern: Column) -> Column:
    """A LIKE pattern in which every backslash matches itself."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def ilike_contains(hay: Column | str, needle: Column | str) -> Column:
    """Case-insensitive containment with ``%`` and ``_`` in the needle acting as wildcards.

    This is ``hay ILIKE '%' || needle || '%'`` without an escape character: a
    backslash stands for itself.  NULL on either side gives false.
    """
    pattern = F.concat(F.lit("%"), _literal_backslashes(col(needle)), F.lit("%"))
    return F.coalesce(F.ilike(col(hay), pattern), F.lit(False))


def like_contains_trimmed(hay: Column | str, needle: Column | str) -> Column:
    """``lower(trim(hay)) LIKE '%' || lower(trim(needle)) || '%'``; NULL gives false."""
    h = F.lower(F.trim(col(hay)))
    n = _literal_backslashes(F.lower(F.trim(col(needle))))
    return F.coalesce(F.like(h, F.concat(F.lit("%"), n, F.lit("%"))), F.lit(False))


def plain_contains(hay: Column | str, needle: Column | str) -> Column:
    """Literal containment; an empty needle is contained in any non-null text."""
    return F.coalesce(F.instr(col(hay), col(needle)) > 0, F.lit(False))


def is_numeric_rating(c: Column | str) -> Column:
    """Whole text is ASCII digits, optionally a point and more digits."""
    return F.coalesce(col(c).rlike(NUMERIC_TEXT), F.lit(False))


def rating_value(c: Column | str) -> Column:
    """The rating as a double when it is numeric text, else NULL."""
    return F.when(is_numeric_rating(c), col(c).try_cast("double"))


def is_partial_date(c: Column | str) -> Column:
    """``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` in ASCII digits; no calendar check."""
    return F.coalesce(col(c).rlike(PARTIAL_DATE), F.lit(False))


def valid_partial_date(c: Column | str) -> Column:
    """The value when it is a partial date, else ``''`` (NULL included)."""
    return F.when(is_partial_date(c), col(c)).otherwise(F.lit(""))


def digit_mask(c: Column | str) -> Column:
    """Every digit 0-9 becomes ``x``; NULL stays NULL."""
    return F.translate(col(c), "0123456789", "xxxxxxxxxx")


def shape_mask(c: Column | str) -> Column:
    """ASCII letters become ``a``, then decimal digits of any script become ``n``."""
    return F.regexp_replace(F.regexp_replace(col(c), "[A-Za-z]", "a"), r"\p{Nd}", "n")


def soundex_code(c: Column | str) -> Column:
    """American Soundex of a name, over its ASCII letters only.

    Characters that are not ASCII letters are skipped, so the code starts
    at the first ASCII letter; H and W do not separate equal codes, vowels
    and Y do.  A text without ASCII letters gives ``''``; NULL stays NULL.
    """
    letters = F.regexp_replace(col(c), "[^A-Za-z]", "")
    return F.when(letters == "", F.lit("")).otherwise(F.soundex(letters))


def soundex_difference(a: Column | str, b: Column | str) -> Column:
    """Number of positions 1 to 4 where two Soundex codes agree (0 to 4)."""
    ca, cb = col(a), col(b)
    same = [
        F.when(
            (F.length(ca) >= i) & (F.substr(ca, F.lit(i), F.lit(1)) == F.substr(cb, F.lit(i), F.lit(1))),
            1,
        ).otherwise(0)
        for i in range(1, 5)
    ]
    total = same[0] + same[1] + same[2] + same[3]
    return F.when(ca.isNull() | cb.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))


def semicolon_list(c: Column | str) -> Column:
    """Strip, then turn each comma and the white space after it into ``'; '``; NULL gives ``''``."""
    return F.coalesce(F.regexp_replace(strip(c), r",\s*", "; "), F.lit(""))


def first_year(*cells: Column) -> Column:
    """First run of four digits starting 18, 19 or 20 in any cell, left to right; else ``''``."""
    found = [
        F.nullif(F.regexp_extract(F.coalesce(c, F.lit("")), r"((?:18|19|20)[0-9]{2})", 1), F.lit(""))
        for c in cells
    ]
    return F.coalesce(*found, F.lit(""))
