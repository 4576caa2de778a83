"""Works merged over long chains, exact quantiles, and the catalog built from raw delivery files."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
import pytest

from shelfjoin.operators import profile, works
from shelfjoin.plans import catalog, delivery, reference_sql


def test_chains_and_large_groups_connect(spark):
    chain = [(i, i + 1) for i in range(1000, 1400)]
    random.Random(2).shuffle(chain)
    star = [(7, i) for i in range(2000, 5000)]
    links = chain + star + [(50, 60), (70, 60), (60, 50), (9, 9)]
    got = {r.node: r.group for r in works.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 1000 for i in range(1000, 1401)} | {i: 7 for i in range(2000, 5000)} | {7: 7, 50: 50, 60: 50, 70: 50, 9: 9}
    assert got == expected


def test_a_work_takes_each_text_from_its_first_listing_that_has_it(spark):
    columns = "source string, id long, isbn string, title string, description string, authors string, publisher string, publisheddate string, categories string"
    listings = spark.createDataFrame([
        ("l1", 1, None, "One", None, "", "P1", None, None), ("l1", 2, None, "Two", "late", "A2", "P2", "", "C"),
        ("l2", 1, None, "", None, "B1", None, None, None), ("l2", 5, "x", "Five", None, None, None, None, None),
        ("l2", 6, "x", "Six", None, None, None, None, None), ("l1", 9, None, None, None, None, None, None, None)], columns)
    links = spark.createDataFrame([(1, 1), (2, 1), (2, 5), (2, 6)], "l1_id long, l2_id long")
    ratings = spark.createDataFrame([("u", "x", "4"), ("v", "x", "7"), ("v", "x", "junk"), ("w", "y", "1")], "user_id string, isbn string, book_rating string")
    got = {r.l1_id: tuple(r) for r in works.merge_works(links, listings, ratings).collect()}
    assert got == {1: (1, 1, 2, 3, 1, "x", "Five", "late", "A2", "P1", None, "C", 5.5), 9: (9, None, 1, 0, 0, *[None] * 8)}


@pytest.mark.parametrize("values", [[], [None, None], [3.0], [0.0, 0.0, 0.5, 10.0, None], [5.0] * 900 + [1.25, 7.75]])
def test_quantiles_equal_numpy(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    got = {r.statistic: r.value for r in profile.profile_numbers(frame, "x").collect()}
    known = [v for v in values if v is not None]
    assert (got.pop("values"), got.pop("zeros")) == (len(known), known.count(0.0))
    for name, q in profile.QUANTILES.items():
        assert got.pop(name) == (pytest.approx(np.quantile(known, q)) if known else None)
    assert got == {f"bin {k}": sum(int(v) == k for v in known) for k in map(int, known)}


def test_catalog_from_both_deliveries(spark, data_root, scratch_dir, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(catalog, "run_dir", lambda *_: scratch_dir)
    got = catalog.catalog_from_files(spark, root)
    lines = delivery.delivered_lines(spark, root).where("line_no != 1").collect()
    # A line with white space alone is blank too.
    assert sum(r.line.strip() != "" for r in lines) == spark.read.parquet(f"{scratch_dir}/repaired").count()
    unparsed, books = (spark.read.parquet(f"{scratch_dir}/{name}").count() for name in ("unparsed", "l1_books"))
    assert unparsed + books == spark.read.parquet(f"{scratch_dir}/repaired").count() and 0 < unparsed < 0.1 * books
    con = duckdb.connect()
    con.execute(f"CREATE VIEW l1_books AS SELECT * FROM '{scratch_dir}/l1_books/*.parquet'")
    for name in ("l2_books", "l2_ratings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    rounded = lambda rows: sorted((str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows))
    assert rounded(got.collect()) == rounded(con.execute(reference_sql.UNIFIED_CATALOG).fetchall())


def test_lists_without_quotes_stay_whole(spark):
    # Made-up lines of an exporter that quotes descriptions with apostrophes and leaves lists bare.
    lines = spark.createDataFrame([(i, t) for i, t in enumerate([
        "Title", "Salt,'A tale, long',['Ada Stone', 'Li Wen'],Fern Press,1999,['Sea', 'Art']", "Salt,dark,['Ada Stone', 'Li Wen'],,1999",
        "Salt,dark,['Ada Stone'],Fern,12/05/99", "just words"], 1)], "line_no long, line string")
    got = {r.line_no: tuple(r) for r in delivery.repair_lines(lines).select("line_no", *delivery.L1_FIELDS, "parsed_by").collect()}
    assert got[2] == (2, "Salt", "A tale, long", "['Ada Stone', 'Li Wen']", "Fern Press", "1999", "['Sea', 'Art']", "spans")
    assert "'Li Wen'" not in (got[3][4] or "") and got[5][-1] == "none" and 1 not in got
