"""CSV records over a table of physical lines.

A quoted cell may hold a newline, so one CSV record can span lines.  Which
lines continue a record depends on the quote state at the end of the
previous line, a sequential scan.  It is computed in parallel:

1. Each line's effect on the quote state is a function of two states,
   found with two anchored regexes (entering outside or inside quotes).
2. Lines are cut into blocks of ``BLOCK`` consecutive line numbers; the
   state entering each line is composed within its block by window
   functions, and each block is summarised as one function.
3. Block functions are composed per file over the small block table, giving
   each block's entry state, which is joined back to its lines.

No file is ever gathered into one task, however large.  Lines that start
and end outside quotes (almost all) are records on their own; only the
rest are grouped into multi-line records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import PARTIAL_DATE, strip

BLOCK = 4096

# Cell grammar: a quoted cell runs to its closing quote ("" is a quote) and
# keeps any text after it up to the comma; other cells never start with a
# quote.  Possessive quantifiers keep long quoted text from backtracking.
_QBODY = '[^"]*+(?:""[^"]*+)*+'
_CELL = f'(?:"{_QBODY}"[^,]*|[^",][^,]*|)'
_ENDS_OUT_FROM_OUT = f"(?s)^(?:{_CELL},)*+{_CELL}\\z"
_ENDS_OUT_FROM_IN = f'(?s)^{_QBODY}"[^,]*(?:,{_CELL})*+\\z'
# One cell after its comma, a final unclosed quoted cell included.
_CELL_FIND = f'(?s),("{_QBODY}(?:"[^,]*)?|[^",][^,]*|)'


def closes_outside(text: Column) -> Column:
    """True when a line read from outside quotes also ends outside them."""
    return text.rlike(_ENDS_OUT_FROM_OUT)


def _line_effect(lines: DataFrame) -> DataFrame:
    """Add f0/f1: quote state after the line when entering outside (0) or inside (1) quotes."""
    text = F.regexp_replace("line", "\r\\z", "")
    return lines.withColumns({
        "text": text,
        "f0": F.when(text.rlike(_ENDS_OUT_FROM_OUT), 0).otherwise(1),
        "f1": F.when(text.rlike(_ENDS_OUT_FROM_IN), 0).otherwise(1),
        "block": F.floor((F.col("line_no") - 1) / BLOCK),
    })


def _compose_before(df: DataFrame, part: list[str], order: str, f0: str, f1: str,
                    prefix: str) -> DataFrame:
    """Add ``<prefix>0`` / ``<prefix>1``: the state entering each row when entering ``part`` in state 0 / 1.

    Each row is a function of the two states: a constant (f0 = f1), a flip
    or the identity.  The state entering a row is the last constant before
    it (or the entry state), flipped once per flip after that constant.
    """
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    is_flip = ((F.col(f0) == 1) & (F.col(f1) == 0)).cast("int")
    df = df.withColumn("_fb", F.coalesce(F.sum(is_flip).over(w), F.lit(0)))
    const = F.when(F.col(f0) == F.col(f1), F.struct(F.col(f0).alias("v"), F.col("_fb").alias("fb")))
    df = df.withColumn("_lc", F.last(const, ignorenulls=True).over(w))
    parity = ((F.col("_fb") - F.coalesce(F.col("_lc.fb"), F.lit(0))) % 2).cast("int")
    return df.withColumns({
        f"{prefix}{e}": F.when(F.col("_lc").isNull(), F.lit(e)).otherwise(F.col("_lc.v")).bitwiseXOR(parity)
        for e in (0, 1)
    }).drop("_fb", "_lc")


def line_states(effects: DataFrame) -> DataFrame:
    """Rows of :func:`_line_effect` with ``state_in`` / ``state_out`` (1 = inside a quoted cell) and ``rec_start``.

    ``rec_start`` is the line number where the line's CSV record begins.
    """
    # Within-block composition for both possible block entry states.
    eff = _compose_before(effects, ["file", "block"], "line_no", "f0", "f1", "in")
    eff = eff.withColumns({
        "out0": F.when(F.col("in0") == 0, F.col("f0")).otherwise(F.col("f1")),
        "out1": F.when(F.col("in1") == 0, F.col("f0")).otherwise(F.col("f1")),
    })
    # Each block as one function: the state after its last line.
    last = Window.partitionBy("file", "block").orderBy(F.col("line_no").desc())
    blocks = (eff.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
              .select("file", "block", F.col("out0").alias("b0"), F.col("out1").alias("b1")))
    blocks = _compose_before(blocks, ["file"], "block", "b0", "b1", "entry")
    blocks = blocks.select("file", "block", F.col("entry0").alias("entry"))
    out = eff.join(blocks, ["file", "block"])
    out = out.withColumns({
        "state_in": F.when(F.col("entry") == 0, F.col("in0")).otherwise(F.col("in1")),
    }).withColumn("state_out", F.when(F.col("state_in") == 0, F.col("f0")).otherwise(F.col("f1")))
    # Record start: the last line at or before this one that begins outside quotes.
    upto = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_local_start", F.max(F.when(F.col("state_in") == 0, F.col("line_no"))).over(upto))
    starts = out.groupBy("file", "block").agg(F.max(F.when(F.col("state_in") == 0, F.col("line_no"))).alias("_bmax"))
    prior = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_prior_start", F.max("_bmax").over(prior)).drop("_bmax")
    out = out.join(starts, ["file", "block"]).withColumn(
        "rec_start", F.coalesce(F.col("_local_start"), F.col("_prior_start"), F.lit(1).cast("bigint")))
    return out.drop("_local_start", "_prior_start", "in0", "in1", "out0", "out1", "entry")


def records(lines: DataFrame) -> DataFrame:
    """CSV records ``(file, line_no, record, closed)`` from physical lines.

    ``line_no`` is the record's first line; a line's trailing carriage
    return is dropped and lines of one record are joined by newlines.
    ``closed`` is false when the record ends inside an unclosed quote.
    """
    st = line_states(_line_effect(lines))
    single = (st.where((F.col("state_in") == 0) & (F.col("state_out") == 0))
              .select("file", "line_no", F.col("text").alias("record"), F.lit(True).alias("closed")))
    multi = (st.where((F.col("state_in") == 1) | (F.col("state_out") == 1))
             .groupBy("file", "rec_start")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text", "state_out"))).alias("parts"))
             .select("file", F.col("rec_start").alias("line_no"),
                     F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
                     (F.element_at("parts", -1)["state_out"] == 0).alias("closed")))
    return single.unionByName(multi)


def raw_cells(record: Column) -> Column:
    """The cells of one record as written (quotes still on); ``''`` gives no cells."""
    return F.when(record == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL_FIND), F.lit(1)))


def decode_cell(cell: Column) -> Column:
    """Cell value: quotes removed and ``""`` turned into ``"`` for quoted cells."""
    body = F.regexp_extract(cell, f'(?s)^"({_QBODY})', 1)
    tail = F.regexp_extract(cell, f'(?s)^"{_QBODY}"(.*)\\z', 1)
    return F.when(cell.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(cell)


def cells(record: Column) -> Column:
    """Decoded cells of one record."""
    return F.transform(raw_cells(record), decode_cell)


def cells_with_nulls(record: Column) -> Column:
    """Decoded cells where an unquoted empty cell is NULL and a quoted one ``''``."""
    return F.transform(raw_cells(record), lambda c: F.when(c == "", F.lit(None)).otherwise(decode_cell(c)))


FIELDS = ["title", "description", "authors", "publisher", "publisheddate", "categories"]


def fit_width_merge(recs: DataFrame, n: int = 6) -> DataFrame:
    """Six cells per record: short records padded with ``''``, surplus joined into the last."""
    c = cells(F.col("record"))
    size = F.size(c)
    out = [F.coalesce(F.get(c, i), F.lit("")).alias(f"{FIELDS[i]}_raw") for i in range(n - 1)]
    last = F.when(size > n, F.array_join(F.slice(c, n, size), ",")).otherwise(F.coalesce(F.get(c, n - 1), F.lit("")))
    return recs.select("file", "line_no", *out, last.alias(f"{FIELDS[n - 1]}_raw"))


def fit_width_truncate(recs: DataFrame, n: int = 6) -> DataFrame:
    """First six cells per record, missing ones NULL, surplus dropped; headers skipped."""
    c = cells(F.col("record"))
    body = recs.where(F.col("line_no") != 1)
    return body.select("file", "line_no", *[F.get(c, i).alias(FIELDS[i]) for i in range(n)])


def columns_by_name(recs: DataFrame) -> DataFrame:
    """The cells of all files under the names in their headers, whatever order each file has them in.

    A file's header is its first record that isn't blank.  Names are matched without regard
    to case; a column that a file lacks is NULL there, surplus cells are dropped.  A name
    that a header repeats gets its position added, an empty one becomes ``column_<position>``.
    """
    recs = recs.where("record != ''")
    found = recs.groupBy("file").agg(F.min("line_no").alias("header_line"), F.min_by("record", "line_no").alias("header"))
    headers = found.select("file", "header_line", cells(F.col("header")).alias("written"))

    def unique(name: Column, i: Column) -> Column:
        again = F.exists(F.slice("written", F.lit(1), i), lambda earlier: F.lower(earlier) == F.lower(name))
        return F.when((name == "") | again, F.concat_ws("_", F.when(name == "", "column").otherwise(name), i + 1)).otherwise(name)

    headers = headers.select("file", "header_line", F.transform("written", unique).alias("names"))
    # One row per column of the result, in the order of the first file that has it.
    named = headers.select("file", F.posexplode("names").alias("pos", "name")).groupBy(F.lower("name").alias("key")).agg(
        F.min(F.struct("file", "pos", "name")).alias("first")).orderBy("first").select("key", "first.name").collect()
    keys = F.transform("names", F.lower)
    rows = recs.join(headers, "file").where("line_no != header_line").select(keys.alias("keys"), cells_with_nulls(F.col("record")).alias("cells"))
    return rows.select(*[F.get("cells", F.array_position("keys", c.key).cast("int") - 1).alias(c.name) for c in named])


def _separators(text: Column) -> tuple[Column, Column]:
    """Commas of a line that end a cell, when it is entered outside and inside a quoted cell."""
    count = lambda rest: F.size(F.regexp_extract_all(rest, F.lit(_CELL_FIND), F.lit(1)))
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    quoted, after = F.contains(text, F.lit('"')), F.regexp_extract(text, f'(?s)^{_QBODY}"[^,]*(.*)\\z', 1)
    return (F.when(quoted, count(F.concat(F.lit(","), text)) - 1).otherwise(commas),
            F.when(quoted, count(after)).otherwise(0))


def record_widths(lines: DataFrame) -> DataFrame:
    """``(file, line_no, width)``: the cells of every CSV record, a blank line having none.

    Cells are counted per line and added up, so no record is put together: a quote that
    never closes makes the rest of its file one record, however long.
    """
    effects = _line_effect(lines)
    outside, inside = _separators(F.col("text"))
    effects = effects.select("file", "line_no", "block", "f0", "f1", outside.alias("outside"), inside.alias("inside"),
                             (F.col("text") == "").alias("blank"))
    ends = F.when(F.col("state_in") == 0, F.col("outside")).otherwise(F.col("inside"))
    return line_states(effects).groupBy("file", F.col("rec_start").alias("line_no")).agg(
        (F.sum(ends) + F.when(F.bool_and("blank") & (F.count(F.lit(1)) == 1), 0).otherwise(1)).alias("width"))


def width_histogram(widths: DataFrame) -> DataFrame:
    """Records of :func:`record_widths` per number of cells."""
    return widths.groupBy(F.col("width").alias("n_cells")).agg(F.count(F.lit(1)).alias("records"))


def width_summary(widths: DataFrame, n: int = 6) -> DataFrame:
    """Records of :func:`record_widths` with exactly, fewer than and more than ``n`` cells."""
    size = F.col("width")
    return widths.agg(F.count_if(size == n).alias("exact"), F.count_if(size < n).alias("fewer"),
                      F.count_if(size > n).alias("more"))


def refused_records(lines: DataFrame, width: int) -> DataFrame:
    """Records behind each file's first one that don't have ``width`` cells; a blank line counts as one cell."""
    found = record_widths(lines).where("line_no != 1").withColumn("width", F.greatest("width", F.lit(1)).cast("bigint"))
    return found.where(F.col("width") != width)


def load_by_position(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Records behind each file's first one, their cells mapped by position onto ``columns``."""
    c = cells_with_nulls(F.col("record"))
    return recs.where("line_no != 1").select(*[F.get(c, i).alias(name) for i, name in enumerate(columns)])


def _listish(c: Column) -> Column:
    s = strip(c)
    return s.rlike("(?s)^\\[.*\\]\\z") | s.isin("NaN", "")


def _datish(c: Column) -> Column:
    s = strip(c)
    return s.rlike(PARTIAL_DATE) | s.isin("NaN", "")


def realign_cells(lines: DataFrame) -> DataFrame:
    """Realign each line's cells by their shape: authors, date and categories located, the rest rejoined.

    Each non-blank line after the header is read as one CSV record.  Title
    is cell 0, authors the first list-like cell after it, the date the first
    date-like cell after authors; the cells between are description and
    publisher.  Categories join everything after the date through the last
    list-like cell, else the next cell.  ``ok`` is false when authors or
    date is missing or a quote never closes.
    """
    body = lines.where((F.col("line_no") != 1) & (strip("line") != ""))
    return realign(body, "line").select("file", "line_no", "ok", *FIELDS)


def realign(df: DataFrame, line_col: str) -> DataFrame:
    """``df`` plus ``ok`` and the six realigned fields of ``line_col`` read as one CSV record."""
    text = F.regexp_replace(line_col, "\r\\z", "")
    body = df
    # Stage the cell array and its shape flags as columns so the lambdas
    # below look them up instead of re-splitting the line per cell.
    staged = body.select("*", text.rlike(_ENDS_OUT_FROM_OUT).alias("_closed"),
                         cells(text).alias("_cs"))
    staged = staged.select("*", F.transform("_cs", _listish).alias("_list"),
                           F.transform("_cs", _datish).alias("_date"),
                           F.size("_cs").alias("_n"))
    idx = F.when(F.col("_n") > 1, F.sequence(F.lit(1), F.col("_n") - 1)).otherwise(
        F.array().cast("array<int>"))
    staged = staged.withColumn("_a", F.get(F.filter(idx, lambda i: F.get(F.col("_list"), i)), 0))
    staged = staged.withColumn("_d", F.get(F.filter(
        idx, lambda i: (i > F.col("_a")) & F.get(F.col("_date"), i)), 0))
    staged = staged.withColumn("_l", F.array_max(F.filter(
        idx, lambda i: (i > F.col("_d")) & F.get(F.col("_list"), i))))
    cs, a, d, last_list = F.col("_cs"), F.col("_a"), F.col("_d"), F.col("_l")
    ok = F.col("_closed") & a.isNotNull() & d.isNotNull()

    def joined(start0: Column, stop0: Column) -> Column:
        # Cells start0..stop0-1 (0-based), comma-joined and stripped; NULL if empty.
        part = F.slice(cs, start0 + 1, F.greatest(stop0 - start0, F.lit(0)))
        return F.nullif(strip(F.array_join(part, ",")), F.lit(""))

    categories = F.when(last_list.isNotNull(), joined(d + 1, last_list + 1)).otherwise(
        F.nullif(strip(F.get(cs, d + 1)), F.lit("")))
    fields = {
        "title": F.get(cs, 0),
        "description": joined(F.lit(1), a),
        "authors": F.get(cs, a),
        "publisher": joined(a + 1, d),
        "publisheddate": F.get(cs, d),
        "categories": categories,
    }
    return staged.select(*df.columns, ok.alias("ok"),
                         *[F.when(ok, v).alias(k) for k, v in fields.items()])
