"""Line-level validation and repair of the L1 delivery files.

Input is a table of physical lines ``(file, line_no, line)``.  Every job is
a narrow projection of that table (no shuffle), so it runs as one stage
over however many files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, strip

# The strict six-field record grammar, as a Java regex.  Quoted text is
# unrolled and possessive, so long fields never recurse per character or quote.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_LIST = '(?:"\\[.*?\\]"|\\[.*?\\]|)'
_SEP = f",{WS_CLASS}*"
RECORD_GRAMMAR = (
    "(?s)^"
    f"(?:{_QUOTED}|[^,]+)"          # title: quoted, or non-empty without commas
    f"{_SEP}(?:{_QUOTED}|[^,]*)"     # description: quoted, or without commas, may be empty
    f"{_SEP}{_LIST}"                 # authors: [...] optionally in quotes, or empty
    f"{_SEP}[^,]*"                   # publisher: no commas, quotes allowed
    f"{_SEP}(?:\\p{{Nd}}{{4}}(?:-\\p{{Nd}}{{2}}){{0,2}}|)"  # date: YYYY[-MM[-DD]] or empty
    f"{_SEP}{_LIST}"                 # categories: as authors
    f"{WS_CLASS}*\\z"
)


def strip_lines(lines: DataFrame) -> DataFrame:
    """Lines with outer white space removed."""
    return lines.withColumn("line", strip("line"))


def flag_lines(lines: DataFrame) -> DataFrame:
    """``correct`` per stripped line: does it fit the strict six-field grammar?"""
    stripped = strip("line")
    return lines.select("file", "line_no", stripped.rlike(RECORD_GRAMMAR).alias("correct"),
                        stripped.alias("line"))


def reviewed_lines(lines: DataFrame) -> DataFrame:
    """Each stripped line prefixed with ``1,`` when it fits the grammar, else ``0,``."""
    flagged = flag_lines(lines)
    prefix = F.when(F.col("correct"), F.lit("1,")).otherwise(F.lit("0,"))
    return flagged.select("file", "line_no", F.concat(prefix, "line").alias("reviewed_line"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """``rejected`` when the stripped line ends in two digits (a date in the last column)."""
    stripped = strip("line")
    return lines.select("file", "line_no", stripped.alias("line"),
                        stripped.rlike("\\p{Nd}\\p{Nd}\\z").alias("rejected"))


def quote_titles(lines: DataFrame) -> DataFrame:
    """Quote an unquoted title holding commas, judged by the text before the first ``,[``."""
    line = strip("line")
    head = F.substring_index(line, ",[", 1)
    commas = F.length(head) - F.length(F.replace(head, F.lit(","), F.lit("")))
    fix = (~line.startswith('"')) & (F.instr(line, ",[") > 0) & (commas >= 2)
    fixed = F.concat(F.lit('"'), strip(head), F.lit('"'), F.substr(line, F.length(head) + 1))
    return lines.select("file", "line_no", F.when(fix, fixed).otherwise(line).alias("line"))


def padded(c: str) -> Column:
    """The stripped line, with a comma behind a short date that ends it."""
    line = strip(c)
    return F.when(line.rlike("/\\p{Nd}{2}\\z"), F.concat(line, F.lit(","))).otherwise(line)


def pad_trailing_date(lines: DataFrame) -> DataFrame:
    """Append a comma to stripped lines ending in ``/`` and two digits."""
    return lines.select("file", "line_no", padded("line").alias("line"))


def mirror_lines(lines: DataFrame) -> DataFrame:
    """Reverse each stripped line's characters and swap ``[`` with ``]``."""
    return lines.select("file", "line_no", F.translate(F.reverse(strip("line")), "[]", "][").alias("line"))


def read_lines(lines: DataFrame, skip_header: bool = True, skip_blank: bool = True) -> DataFrame:
    """Stripped lines in file order, without each file's header line and blank lines."""
    out = strip_lines(lines)
    if skip_header:
        out = out.where(F.col("line_no") != 1)
    if skip_blank:
        out = out.where(F.col("line") != "")
    return out.select("file", "line_no", "line")
