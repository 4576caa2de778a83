"""Parsers that turn a dirty L1 line into the six record fields.

One scanner cuts a line into typed spans: bracketed lists, quoted texts and plain
texts, each up to the comma that ends it, so commas inside lists and quotes don't
count.  One assignment gives spans to fields: lists are authors and categories, what
precedes the authors is title and description, what lies between the lists is
publisher and date.  The jobs differ in what they ask of the result:

* :func:`extract_fields`   - whatever can be found, missing fields NULL;
* :func:`parse_bracketed`  - missing fields and odd dates blank;
* :func:`parse_loose`      - all six fields in place, any date, else six NULLs;
* :func:`parse_quoted`     - all six fields in place and a checked date, else six NULLs;
* :func:`parse_hybrid`     - the first of plain CSV, shape realignment and the checked spans that works;
* :func:`rebuild_by_content` - six forced-width cells reassigned by what they look like.

Every line is parsed on the executors in one narrow stage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import PARTIAL_DATE, WS_CLASS, first_year, strip
from . import records as rec

FIELDS = rec.FIELDS
MISSING = ["", "NaN"]

# A span after its comma.  A quote or bracket only counts when it closes before a comma or the end.
_END = f"(?={WS_CLASS}*(?:,|\\z))"
_SPAN = (f"(?s),{WS_CLASS}*("
         f'"[^"]*+(?:""[^"]*+)*+"{_END}'
         f"|'[^']*+(?:''[^']*+)*+'{_END}"
         f"|\\[[^\\]]*+\\]{_END}"
         "|[^,]*+)")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _unquote(span: Column) -> Column:
    """A span without outer white space and quotes; a doubled quote inside stands for one."""
    span = strip(span)
    out = span
    for quote in ('"', "'"):
        quoted = (F.length(span) >= 2) & span.startswith(quote) & span.endswith(quote)
        inner = F.substring(span, F.lit(2), F.length(span) - 2)
        out = F.when(quoted, F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(out)
    return out


def spans(line: Column) -> Column:
    """The typed spans of a line, unquoted, in order."""
    found = F.regexp_extract_all(F.concat(F.lit(","), strip(line)), F.lit(_SPAN), F.lit(1))
    return F.transform(found, _unquote)


def _is_list(text: Column) -> Column:
    return F.coalesce(strip(text).rlike("(?s)^\\[.*\\]\\z"), F.lit(False))


def assign(found: Column) -> Column:
    """Spans to fields: a struct of the six fields and ``whole``, true when each had its place.

    With one list only, it is authors when two spans or more follow it, else categories.
    """
    def by_lists(places: Column) -> Column:
        n, many = F.size(found), F.size(places) >= 2
        single = F.get(places, 0)
        leads = F.coalesce(n - single > 2, F.lit(False))
        a = F.when(many | leads, single)
        c = F.when(many, F.element_at(places, -1)).when(~leads, single)
        before = F.slice(found, 1, F.coalesce(a, c, n))
        between = F.when(a.isNotNull(), F.slice(found, a + 2, F.greatest(F.coalesce(c, n) - a - 1, F.lit(0))))
        head = lambda items: F.array_join(F.slice(items, 1, F.greatest(F.size(items) - 1, F.lit(0))), ", ")
        return F.struct(
            F.get(before, 0).alias("title"),
            F.when(F.size(before) > 1, F.array_join(F.slice(before, 2, F.size(before)), ", ")).alias("description"),
            F.get(found, a).alias("authors"), F.when(F.size(between) > 1, head(between)).alias("publisher"),
            F.when(F.size(between) > 0, F.element_at(between, -1)).alias("publisheddate"),
            F.get(found, c).alias("categories"),
            F.coalesce(many & (F.size(before) >= 2) & (F.size(between) >= 2), F.lit(False)).alias("whole"))

    places = F.filter(F.transform(found, lambda x, i: F.when(_is_list(x), i)), lambda i: i.isNotNull())
    return _let(places, by_lists)


def _parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with the struct ``_f`` of :func:`assign`."""
    return lines.withColumn("_f", _let(spans(F.col(line_col)), assign))


def extract_fields(lines: DataFrame) -> DataFrame:
    """Every field that a line shows; lists come without their brackets, missing fields are NULL."""
    bare = lambda name: F.regexp_replace(f"_f.{name}", "^\\[|\\]\\z", "").alias(name)
    return _parsed(lines).select("file", "line_no", "_f.title", "_f.description", bare("authors"), bare("categories"),
                                 "_f.publisher", "_f.publisheddate")


def parse_bracketed(lines: DataFrame) -> DataFrame:
    """Fields of every line but blank ones and headers; missing fields and dates of another form are blank."""
    line = strip("line")
    body = _parsed(lines.where((line != "") & ~line.startswith("Title")))
    text = {f: F.coalesce(F.col(f"_f.{f}"), F.lit("")) for f in FIELDS}
    text["publisheddate"] = F.when(text["publisheddate"].rlike(PARTIAL_DATE), text["publisheddate"]).otherwise("")
    return body.select("file", "line_no", *[text[f].alias(f) for f in FIELDS])


def parse_loose(lines: DataFrame) -> DataFrame:
    """Fields of lines that hold all six in place, whatever the date says; else six NULLs."""
    body = _parsed(lines.where(F.col("line_no") != 1))
    return body.select("file", "line_no", *[F.when(F.col("_f.whole"), F.col(f"_f.{f}")).alias(f) for f in FIELDS])


def _checked(fields: Column) -> Column:
    """Whether all six fields are in place and the date is a partial date or missing."""
    date = fields["publisheddate"]
    return fields["whole"] & F.coalesce(date.rlike(PARTIAL_DATE) | date.isin(MISSING), F.lit(False))


def parse_quoted(lines: DataFrame) -> DataFrame:
    """Fields of lines that hold all six in place with a checked date; else six NULLs.

    An empty title or description is NULL, quoted or not.
    """
    body = _parsed(lines.where(F.col("line_no") != 1))
    fields = {f: F.when(_checked(F.col("_f")), F.col(f"_f.{f}")) for f in FIELDS}
    fields |= {f: F.nullif(fields[f], F.lit("")) for f in ("title", "description")}
    return body.select("file", "line_no", *[fields[f].alias(f) for f in FIELDS])


def _datish(c: Column) -> Column:
    s = strip(c)
    return s.rlike(PARTIAL_DATE) | s.isin("NaN", "")


def parse_hybrid(lines: DataFrame, line_col: str = "line", whole_lists: bool = False) -> DataFrame:
    """First strategy that works: plain CSV with a date-like fifth cell, realignment, checked spans.

    Lines that none can parse give six NULLs; ``parsed_by`` names the strategy.  The first
    two split a list that stands without quotes at its commas.  ``whole_lists`` is for
    lines that may hold such lists: plain CSV then needs authors and categories to be
    lists or missing, and checked spans go before realignment.
    """
    text = F.regexp_replace(line_col, "\r\\z", "")
    staged = lines.withColumns({"_plain": rec.cells(text), "_plain_closed": rec.closes_outside(text)})
    plain_ok = F.col("_plain_closed") & (F.size("_plain") == 6) & _datish(F.get(F.col("_plain"), 4))
    aligned = rec.realign(_parsed(staged, line_col), line_col)
    quoted = {f: F.col(f"_f.{f}") for f in FIELDS}
    quoted_ok = _checked(F.col("_f"))
    realign_ok = F.col("ok")
    if whole_lists:
        plain_ok &= F.forall(F.array(F.get("_plain", 2), F.get("_plain", 5)), lambda c: _is_list(c) | strip(c).isin(MISSING))
        realign_ok &= ~quoted_ok
    by = (F.when(plain_ok, F.lit("csv")).when(realign_ok, F.lit("realign"))
          .when(quoted_ok, F.lit("spans")))
    fields = {
        f: F.when(plain_ok, F.get(F.col("_plain"), i)).when(realign_ok, F.col(f)).when(quoted_ok, quoted[f])
        for i, f in enumerate(FIELDS)
    }
    keep = [c for c in lines.columns if c not in FIELDS]
    return aligned.select(*keep, *[v.alias(k) for k, v in fields.items()], by.alias("parsed_by"))


# What a cell earns as a field, by how it looks; a look that isn't listed for a field can't be it.
LOOKS = {
    "title": {"phrase": 3.0, "prose": 1.0, "firm": 1.0},
    "description": {"phrase": 2.0, "prose": 4.0, "firm": 0.5},
    "authors": {"names": 4.0, "list": 2.5},
    "publisher": {"phrase": 2.0, "firm": 4.0},
    "publisheddate": {"date": 4.0, "near_date": 3.0},
    "categories": {"names": 2.0, "list": 4.0},
}
AT_HOME, NEXT_DOOR = 1.5, 0.5  # earned beside, in the field's own place and in one next to it
PROSE_WORDS = 9  # from which a text reads as prose rather than as a title or a name
_FIRM = "(?i)\\p{L}\\s+(press|books?|ltd|inc|publish\\w*|verlag|editions?|editorial|house|university|co)\\b"


def look(cell: Column) -> Column:
    """What a stripped cell looks like: one of the words in LOOKS, or NULL for an empty one."""
    names = "^\\[\\s*(['\"])\\p{Lu}[\\p{L}.'-]*(?: \\p{L}[\\p{L}.'-]*)+\\1"  # the first item has two words like a person's name
    words = F.regexp_count(cell, F.lit("\\S+"))
    return (F.when(cell.isin(MISSING), F.lit(None))
            .when(_is_list(cell), F.when(cell.rlike(names), "names").otherwise("list"))
            .when(cell.rlike(PARTIAL_DATE), "date")
            .when((F.length(cell) <= 24) & (first_year(cell) != "") & ~cell.rlike("\\p{L}{3}"), "near_date")
            .when(words >= PROSE_WORDS, "prose").when(cell.rlike(_FIRM), "firm").otherwise("phrase"))


def best_places(scores: pd.Series) -> pd.Series:
    """For each field the place of its cell, -1 for none, so that the scores add up to the most.

    ``scores`` holds a row of cells for each field; 0 means that a cell can't be it.
    Fields are taken one by one, keeping the best total for every set of cells in use.
    """
    n = len(FIELDS)
    table = np.stack(scores.to_numpy()).reshape(-1, n, n) if len(scores) else np.zeros((0, n, n))
    total = np.full((len(table), 1 << n), -np.inf)
    total[:, 0], chosen = 0, []
    for field in range(n):
        new, how = total.copy(), np.full(total.shape, -1)
        for cell in range(n):
            free = np.array([used for used in range(1 << n) if not used >> cell & 1])
            gain = np.where(table[:, field, cell] > 0, table[:, field, cell], -np.inf)
            better = total[:, free] + gain[:, None] > new[:, free | 1 << cell]
            row, column = np.nonzero(better)
            new[row, free[column] | 1 << cell] = total[row, free[column]] + gain[row]
            how[row, free[column] | 1 << cell] = cell
        total = new
        chosen.append(how)
    used, places, rows = total.argmax(axis=1), np.full((len(table), n), -1), np.arange(len(table))
    for field in reversed(range(n)):
        places[:, field] = cell = chosen[field][rows, used]
        used = np.where(cell >= 0, used & ~(1 << np.maximum(cell, 0)), used)
    return pd.Series(list(places.astype(np.int32)))


def rebuild_by_content(cells6: DataFrame) -> DataFrame:
    """Reassign six forced-width cells to fields by what they look like.

    Every cell earns points for every field it could be, by its look and its place, and
    the assignment with the highest sum is taken; a field that no cell fits is NULL.  A
    last cell that holds surplus ones counts as the list that ends it, and the year in
    it dates the record if no other cell does.
    """
    raw = [F.coalesce(strip(f"{f}_raw"), F.lit("")) for f in FIELDS]
    surplus = F.regexp_extract(raw[-1], "(?s),\\s*(\\[[^\\[\\]]*\\])\\z", 1)
    staged = cells6.select("file", "line_no", F.array(*raw[:-1], F.when(surplus != "", surplus).otherwise(raw[-1])).alias("cells"),
                           F.when(surplus != "", first_year(raw[-1])).alias("spare_year"))
    staged = staged.withColumn("looks", F.transform("cells", look))

    def earned(field: str, place: int, cell: int) -> Column:
        seen, home = F.get("looks", cell), {0: AT_HOME, 1: NEXT_DOOR}.get(abs(place - cell), 0.0)
        worth = F.lit(0.0)
        for name, points in LOOKS[field].items():
            worth = F.when(seen == name, points + home).otherwise(worth)
        return worth

    scores = F.array(*[earned(field, place, cell) for place, field in enumerate(FIELDS) for cell in range(len(FIELDS))])
    placed = staged.withColumn("places", F.pandas_udf(best_places, "array<int>")(scores))
    found = {f: F.get("cells", F.nullif(F.get("places", i), F.lit(-1))) for i, f in enumerate(FIELDS)}
    date = found["publisheddate"]
    found["publisheddate"] = F.nullif(F.coalesce(F.when(date.rlike(PARTIAL_DATE), date), F.nullif(first_year(date), F.lit("")),
                                                   "spare_year"), F.lit(""))
    return placed.select("file", "line_no", *[v.alias(f) for f, v in found.items()])
