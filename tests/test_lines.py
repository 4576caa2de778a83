"""Raw-line validation, CSV records and the parsers over hand-made dirty lines."""

from __future__ import annotations

import csv
import io
import itertools
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfjoin.operators import lines as ln
from shelfjoin.operators import parsers
from shelfjoin.operators import records as rec
from shelfjoin.plans import delivery

HEADER = "Title,description,authors,publisher,publishedDate,categories"
# Made-up catalog lines, each showing one kind of damage.
GOLDEN = {
    "a": "Salt Roads,A tale,['Ada Stone'],Fern Press,1999-05-01,['Fiction']",
    "b": '"Maps, Old","He said ""go""","[\'Li Wen\', \'Mo Hart\']",,2001,',
    "c": "Tin Lanterns,dark,cold,['Oz Pike'],Fern,Ltd,1987,['Poetry']",
    "d": 'Night Ferry,A tale,[\'Li Wen\'],"Fern, Ltd",1990,[\'Travel\']',
    "e": "Winter Maps,A tale,['Ben Okoro'],Fern Press,,1975",
    "f": "Low Tide,A tale,['Ada Stone'],Fern Press,12/05/99",
    "g": "Red Sky,,['Ada Stone'],Fern,Ltd,1980,['Art']",
    "h": "just some words",
    "i": "Big Year,A tale,['Oz Pike'],Fern Press,2020-13-45,",
}


def _lines(spark, texts, file="f_0000.csv"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no long, line string")


def test_flag_golden_lines(spark):
    df = _lines(spark, list(GOLDEN.values()))
    got = [r.correct for r in ln.flag_lines(df).orderBy("line_no").collect()]
    assert got == [True, True, False, False, False, False, False, False, True]


def test_quarantine_and_pad(spark):
    df = _lines(spark, list(GOLDEN.values()) + ["  ", "x,y,12  "])
    rejected = [r.rejected for r in ln.quarantine_lines(df).orderBy("line_no").collect()]
    assert rejected == [False, False, False, False, True, True, False, False, False, False, True]
    padded = {r.line_no: r.line for r in ln.pad_trailing_date(df).collect()}
    assert padded[6].endswith("12/05/99,") and padded[1] == GOLDEN["a"]


def test_mirror_is_an_involution(spark):
    df = _lines(spark, [" ab[c]d ", "Éa [x]"])
    twice = ln.mirror_lines(ln.mirror_lines(df))
    assert [r.line for r in twice.orderBy("line_no").collect()] == ["ab[c]d", "Éa [x]"]
    assert ln.mirror_lines(df).orderBy("line_no").first().line == "d[c]ba"


def test_quote_titles(spark):
    df = _lines(spark, ["A, B, C,desc,['x'],P,1999,['y']", '"Q, R",d,[\'x\']', "A,B,['x']"])
    got = [r.line for r in ln.quote_titles(df).orderBy("line_no").collect()]
    assert got[0] == "\"A, B, C,desc\",['x'],P,1999,['y']"
    assert got[1:] == ['"Q, R",d,[\'x\']', "A,B,['x']"]


def _python_records(texts):
    rows = list(csv.reader(io.StringIO("\n".join(texts) + "\n", newline="")))
    return rows


def test_records_agree_with_python_csv(spark):
    long_desc = "word " * 4000
    texts = [HEADER, *GOLDEN.values(), "", "   ", 'T,"spans a\nline",[\'A\'],P,1999,[\'C\']'.split("\n")[0],
             "line\",[\'A\'],P,1999,[\'C\']", f'Long,"{long_desc}",[],P,2000,[]', 'Ti"tle,d,[],p,,[]',
             "Title of a book,x,[],p,,[]", "ends in cr,x,[],p,,[]\r"]
    df = _lines(spark, texts)
    recs = rec.records(df)
    got = [list(r.c) for r in recs.select("line_no", rec.cells(F.col("record")).alias("c")).orderBy("line_no").collect()]
    cleaned = [t[:-1] if t.endswith("\r") else t for t in texts]
    assert got == _python_records(cleaned)


def test_records_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(rec, "BLOCK", 2)
    texts = [HEADER, 'a,"open', "still inside", "more", 'closed",x', "b,c", 'd,"e', 'f"']
    df = _lines(spark, texts)
    got = [list(r.c) for r in rec.records(df).select("line_no", rec.cells(F.col("record")).alias("c"))
           .orderBy("line_no").collect()]
    assert got == _python_records(texts)


def test_width_histogram_and_fit(spark):
    df = _lines(spark, [HEADER, *GOLDEN.values(), ""])
    recs = rec.records(df)
    counted = rec.record_widths(df)
    widths = {r.n_cells: r.records for r in rec.width_histogram(counted).collect()}
    assert widths == {6: 6, 8: 1, 7: 1, 5: 1, 1: 1, 0: 1}
    s = rec.width_summary(counted).first()
    assert (s.exact, s.fewer, s.more) == (6, 3, 2)
    merged = {r.line_no: r for r in rec.fit_width_merge(recs).collect()}
    assert merged[4].categories_raw == "Ltd,1987,['Poetry']" and merged[7].categories_raw == ""
    cut = {r.line_no: r for r in rec.fit_width_truncate(recs).collect()}
    assert 1 not in cut and cut[7].categories is None and cut[4].categories == "Ltd"


def test_widths_equal_python_csv(spark, data_root, monkeypatch):
    monkeypatch.setattr(rec, "BLOCK", 3)
    for name in ("sf0.001", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, name, "l1_lines.parquet"))
        texts: dict = {}
        for r in lines.orderBy("file", "line_no").collect():
            texts.setdefault(r.file, []).append(r.line.removesuffix("\r"))
        expected = sorted((file, len(row)) for file, rows in texts.items() for row in _python_records(rows))
        assert sorted((r.file, r.width) for r in rec.record_widths(lines).collect()) == expected


def test_load_takes_all_records_or_reports_every_refused_one(spark, scratch_dir):
    good = _lines(spark, [HEADER, GOLDEN["a"], GOLDEN["b"], 'Tin,"two', 'lines",[],,,""'])
    assert delivery.load_lines(good, rec.FIELDS, f"{scratch_dir}/good").collect() == []
    rows = {r.title: r for r in spark.read.parquet(f"{scratch_dir}/good").collect()}
    assert rows["Maps, Old"].publisher is None and rows["Maps, Old"].description == 'He said "go"'
    assert rows["Tin"].description == "two\nlines" and rows["Tin"].categories == "" and len(rows) == 3

    # Made-up damage: a blank line, surplus cells, and a quote that runs to the end of its file, past the header of none other.
    bad = _lines(spark, [HEADER, GOLDEN["a"], "", GOLDEN["c"], 'a,"never', *["closed,,,,,,"] * 50], "bad")
    late = _lines(spark, [HEADER, GOLDEN["a"], 'a,b,c,d,e,"six', "cells"], "late")
    refused = delivery.load_lines(good.union(bad).union(late), rec.FIELDS, f"{scratch_dir}/bad")
    assert sorted(map(tuple, refused.collect())) == [("bad", 3, 1), ("bad", 4, 8), ("bad", 5, 2)]
    assert not os.path.exists(f"{scratch_dir}/bad")


def test_realign_golden_lines(spark):
    df = _lines(spark, [HEADER, *GOLDEN.values()])
    got = {r.line_no: r for r in rec.realign_cells(df).collect()}
    c, g, h = got[4], got[8], got[9]
    assert c.ok and c.description == "dark,cold" and c.publisher == "Fern,Ltd" and c.publisheddate == "1987"
    assert g.ok and g.description is None and g.authors == "" and g.publisher == "['Ada Stone'],Fern,Ltd"
    assert h.ok is False and h.title is None


def test_hybrid_and_swap(spark):
    from shelfjoin.operators.repair import fix_swapped
    df = _lines(spark, [GOLDEN["a"], GOLDEN["e"], GOLDEN["h"]])
    got = {r.line_no: r for r in fix_swapped(parsers.parse_hybrid(df)).collect()}
    assert got[1].parsed_by == "csv" and got[1].publisheddate == "1999-05-01"
    assert got[2].publisheddate == "1975" and got[2].categories == ""
    assert got[3].parsed_by is None and got[3].title is None


def test_grammar_agrees_with_python_re_on_delivered_lines(spark, data_root):
    import re

    quoted = r'"[^"]*(?:""[^"]*)*"'
    lst = r'(?:"\[.*?\]"|\[.*?\]|)'
    sep = r",\s*"
    grammar = re.compile(
        rf"(?:{quoted}|[^,]+){sep}(?:{quoted}|[^,]*){sep}{lst}{sep}[^,]*{sep}"
        rf"(?:\d{{4}}(?:-\d{{2}}){{0,2}}|){sep}{lst}\s*\Z", re.DOTALL)
    for name in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_root, name, "l1_lines.parquet"))
        got = {(r.file, r.line_no): r.correct for r in ln.flag_lines(lines).collect()}
        for r in lines.collect():
            assert got[(r.file, r.line_no)] == bool(grammar.match(r.line.strip())), r.line[:120]


def test_rebuild_by_content(spark):
    salt = ("Salt Roads", "A tale", "['Ada Stone']", "Fern Press", "1999", "['Fiction']")
    long = "A long tale of salt and the old roads across the sea"
    cases = {  # each made-up line with its fields once rebuilt
        "Salt Roads,A tale,['Ada Stone'],Fern Press,1999,['Fiction']": salt,
        "Salt Roads,A tale,['Ada Stone'],Fern Press,,1999": (*salt[:5], None),
        "Salt Roads,['Ada Stone'],Fern Press,1999,['Fiction'],A tale": salt,
        "Salt Roads,A tale,['Fiction'],Fern Press,1999,['Ada Stone']": salt,
        f"{long},Salt Roads,['Ada Stone'],Fern Press,1999*,['Fiction']": ("Salt Roads", long, *salt[2:]),
        "Salt Roads,A tale,['Ada Stone'],1999-05,Fern Press,['Fiction']": (*salt[:4], "1999-05", salt[5]),
        "Salt Roads,A tale,['Ada Stone'],Fern,Ltd,1999,['Fiction']": (*salt[:3], "Fern", "1999", "['Fiction']"),
        "Salt Roads,,,,,": ("Salt Roads", *[None] * 5),
        "NaN,,['Ada Stone'],,NaN,": (None, None, "['Ada Stone']", None, None, None),
        "": (None,) * 6,
    }
    df = _lines(spark, [HEADER, *cases])
    cells6 = rec.fit_width_merge(rec.records(df)).where(F.col("line_no") != 1)
    got = {r.line_no: tuple(r[f] for f in rec.FIELDS) for r in parsers.rebuild_by_content(cells6).collect()}
    assert got == {i: fields for i, fields in enumerate(cases.values(), 2)}


def test_assignment_has_the_highest_total():
    rng = np.random.default_rng(1)
    tables = np.where(rng.random((40, 6, 6)) < 0.5, 0, rng.integers(1, 9, (40, 6, 6))).astype(float)
    places = parsers.best_places(pd.Series([t.ravel() for t in tables]))
    for table, got in zip(tables, places):
        best = max(sum(table[f, c] for f, c in enumerate(order)) for order in itertools.permutations(range(6)))
        taken = [c for c in got if c >= 0]
        assert len(set(taken)) == len(taken) and sum(table[f, c] for f, c in enumerate(got) if c >= 0) == best


def test_cells_equal_python_csv_with_empty_and_very_many_cells(spark):
    # Made-up records with empty cells at either end, and lines far longer than any delivered one.
    texts = [",a,b", ",", ",,", "a,", '"",x', ',"q,""r""",', "a" + "," * 20_000, '"' + '""' * 20_000 + '",z']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.c for r in df.select("i", rec.cells(F.col("t")).alias("c")).collect()}
    assert got == {i: next(csv.reader([t])) for i, t in enumerate(texts)}
    assert ln.flag_lines(_lines(spark, texts)).count() == len(texts)
    assert df.where(rec.closes_outside(F.col("t"))).count() == len(texts)


def test_span_parsers_on_dirty_lines(spark):
    lines = [HEADER,
             "Salt Roads,\"A tale, long\",['Ada Stone', 'Li Wen'],Fern, Ltd,1999-05,['Fiction']",
             "'It''s late',,['Oz Pike'],Fern,1987*,['Maps', 'Sea']",
             "Tin,dark,['Ada Stone'],Fern,NaN,['Fiction']",
             "no lists, here",
             "Tin,dark,cold,Fern,1987,['Oz Pike']",
             "Tin,dark,['Oz Pike'],Fern,1987,",
             "'Tis,dark,['Oz Pike'],Fern,1987,['Sea']",
             ""]
    df = _lines(spark, lines)
    fields = lambda frame: {r.line_no: tuple(r[f] for f in rec.FIELDS) for r in frame.collect()}
    first = ("Salt Roads", "A tale, long", "['Ada Stone', 'Li Wen']", "Fern, Ltd", "1999-05", "['Fiction']")
    odd_date = ("It's late", "", "['Oz Pike']", "Fern", "1987*", "['Maps', 'Sea']")
    missing = ("Tin", "dark", "['Ada Stone']", "Fern", "NaN", "['Fiction']")
    apostrophe = ("'Tis", "dark", "['Oz Pike']", "Fern", "1987", "['Sea']")
    none = (None,) * 6
    assert fields(parsers.parse_loose(df)) == {
        2: first, 3: odd_date, 4: missing, 5: none, 6: none, 7: none, 8: apostrophe, 9: none}
    assert fields(parsers.parse_quoted(df)) == {
        2: first, 3: none, 4: missing, 5: none, 6: none, 7: none, 8: apostrophe, 9: none}
    bracketed = fields(parsers.parse_bracketed(df))
    assert bracketed[3][4] == "" and bracketed[5] == ("no lists", "here", "", "", "", "") and 9 not in bracketed
    assert bracketed[6] == ("Tin", "dark, cold, Fern, 1987", "", "", "", "['Oz Pike']")
    assert fields(parsers.extract_fields(df))[4][2] == "'Ada Stone'"


def test_files_with_differing_headers_load_by_name(spark):
    from shelfjoin.sources import files
    texts = {"a": ["Title,year,,v.1,title", "Salt,1999,x,2,again", "NaN,2001"], "b": ["", "pages,YEAR,title", '7,2003,"Sea, far",surplus', "8,n/a,"]}
    lines = spark.createDataFrame([(f, i, t) for f, ts in texts.items() for i, t in enumerate(ts, 1)], "file string, line_no long, line string")
    got = files.infer_types(files.without_na(rec.columns_by_name(rec.records(lines))))
    assert got.dtypes == [("Title", "string"), ("year", "bigint"), ("column_3", "string"), ("v.1", "bigint"), ("title_5", "string"), ("pages", "bigint")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("Salt", 1999, "x", 2, "again", None), (None, 2001, None, None, None, None),
        ("Sea, far", 2003, None, None, None, 7), (None, None, None, None, None, 8)], key=str)
