"""Row numbering, halves, CSV and text round trips, profiles."""

from __future__ import annotations

import math
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from shelfjoin import session
from shelfjoin.operators import frames
from shelfjoin.operators import profile as prof
from shelfjoin.sources import files


def test_serial_ids_are_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", F.col("id") % 13)
    out = frames.with_serial_id(df.drop("id"), "rid")
    assert sorted(r.rid for r in out.collect()) == list(range(1, 1001))
    ordered = frames.with_serial_id(df, "pos", order=[F.col("k"), F.col("id")]).collect()
    by_pos = [r.id for r in sorted(ordered, key=lambda r: r.pos)]
    assert by_pos == [r.id for r in sorted(df.collect(), key=lambda r: (r.k, r.id))]


def test_split_halves_and_concat(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 12)], "id long, t string")
    halves = files.split_halves(df, "id")
    got = sorted((r.id, r.half) for r in halves.collect())
    assert got == [(i, 1 if i <= 5 else 2) for i in range(1, 12)]
    out = os.path.join(scratch_dir, "halves")
    files.write_halves_parquet(halves, out)
    parts = [spark.read.parquet(os.path.join(out, f"half={h}")) for h in (1, 2)]
    assert sorted(frames.concat_parts(*parts).collect()) == sorted(df.collect())


def test_csv_round_trip(spark, scratch_dir):
    # Made-up values with outer spaces, commas, quotes, newlines and accents.
    rows = [(1, " 0451X ", 'A "quoted", title', "Évora, Ana "), (2, None, "", "line\nbreak"), (3, "x", "&amp;", None)]
    df = spark.createDataFrame(rows, "id long, isbn string, book_title string, book_author string")
    path = os.path.join(scratch_dir, "books")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, "id long, isbn string, book_title string, book_author string")
    expect = [(1, " 0451X ", 'A "quoted", title', "Évora, Ana "), (2, None, None, "line\nbreak"), (3, "x", "&amp;", None)]
    assert sorted(tuple(r) for r in back.collect()) == expect


def test_write_lines_round_trip(spark, scratch_dir):
    lines = spark.createDataFrame([("a.csv", i, f"line {i}") for i in range(1, 3001)] +
                                  [("b.csv", 1, ""), ("b.csv", 2, "x")], "file string, line_no long, line string")
    out = os.path.join(scratch_dir, "lines")
    files.write_lines(lines.repartition(7), out, partitions=4)
    assert len([f for f in os.listdir(os.path.join(out, "file=a.csv")) if f.startswith("part-")]) > 1
    back = files.read_numbered_lines(spark, out, per_folder=True)
    name = F.regexp_extract("file_path", "file=([^/]+)$", 1)
    got = sorted((r.f, r.line_no, r.line) for r in back.select(name.alias("f"), "line_no", "line").collect())
    assert got == sorted((r.file, r.line_no, r.line) for r in lines.collect())


def test_profiles_match_pandas(spark):
    rows = [(1, True, "a", None), (2, True, "bb", "x"), (3, False, "bb", None), (4, None, None, "yy"), (5, True, "a", None)]
    df = spark.createDataFrame(rows, "id long, flag boolean, t string, u string")
    pdf = pd.DataFrame(rows, columns=["id", "flag", "t", "u"])
    got = {r.column_name: r for r in prof.profile_columns(df, exclude=["id"]).collect()}
    for c in ["flag", "t", "u"]:
        assert got[c].missing == pdf[c].isna().sum()
        assert got[c].distinct_values == pdf[c].dropna().nunique()
    assert got["t"].min_length == 1 and got["t"].max_length == 2 and got["flag"].min_length is None
    table = prof.profile_table(df, exclude=["id"]).first()
    assert (table.rows, table.duplicate_rows, table.missing_cells) == (5, 1, 5)
    corr = {(r.column_a, r.column_b): r.corr for r in prof.missingness_correlation(df, exclude=["id"]).collect()}
    ind = pdf[["flag", "t", "u"]].isna().astype(float)
    for (a, b), v in corr.items():
        assert math.isclose(v, ind[a].corr(ind[b]), abs_tol=1e-9)
    info = prof.frame_info(df).collect()
    assert [(r.column_name, r.data_type, r.non_null) for r in info] == [
        ("id", "bigint", 5), ("flag", "boolean", 4), ("t", "string", 4), ("u", "string", 2)]
    top = prof.profile_values(df, ["t"], k=1).first()
    assert (top.value, top.n) == ("a", 2)


def test_completeness_counts_empty_as_missing(spark):
    df = spark.createDataFrame([("a", 1.0), ("", 2.0), ("b", None)], "s string, x double")
    r = prof.completeness(df, empty_is_missing=True).first()
    assert (r.rows, r.complete_rows) == (3, 1) and math.isclose(r.complete_pct, 100 / 3)
    empty = prof.completeness(df.where("false")).first()
    assert empty.rows == 0 and empty.complete_pct is None


def test_grouped_serial_ids_follow_groups(spark):
    df = spark.range(0, 500, numPartitions=6).withColumn("g", (F.col("id") * 7) % 4)
    out = frames.with_grouped_serial_id(df, F.col("g"), "rid").collect()
    assert sorted(r.rid for r in out) == list(range(1, 501))
    by_id = sorted(out, key=lambda r: r.rid)
    assert [r.g for r in by_id] == sorted(r.g for r in by_id)


def test_approx_profile_within_stated_error(spark, data_root):
    l1 = spark.read.parquet(os.path.join(data_root, "sf0.01", "l1_books.parquet"))
    cols = ["title", "description", "authors", "publisher", "publisheddate", "categories"]
    got = {r.column_name: r for r in prof.approx_profile_columns(l1, cols).collect()}
    pdf = l1.select(*cols).toPandas()
    for c in cols:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c].approx_distinct - exact) <= 0.05 * exact
        lengths = sorted(pdf[c].dropna().str.len())
        if lengths:
            n = len(lengths)
            mid = (n - 1) / 2
            ranks = [i for i, v in enumerate(lengths) if v == got[c].approx_median_length]
            assert ranks and min(abs(i - mid) for i in ranks) <= 0.01 * n + 1


def test_assigned_ids_cover_every_rating(spark, data_root):
    ratings = spark.read.parquet(os.path.join(data_root, "odd", "l2_ratings.parquet"))
    ids = [r.id for r in frames.with_serial_id(ratings, "id").select("id").collect()]
    assert sorted(ids) == list(range(1, ratings.count() + 1))


def test_export_halves_follow_branch_order(spark, data_root):
    from shelfjoin.plans import catalog as jobs

    root = os.path.join(data_root, "sf0.001")
    rows = sorted(jobs.export_catalog_halves(spark, root).collect(), key=lambda r: r.id)
    n = len(rows)
    assert [r.id for r in rows] == list(range(1, n + 1))
    rank = {"matched": 0, "l1_only": 1, "l2_only": 2, "rating_only": 3}
    assert [rank[r.origin] for r in rows] == sorted(rank[r.origin] for r in rows)
    assert all(r.half == (1 if r.id <= n // 2 else 2) for r in rows)
    unified = jobs.integrate_catalogs(spark, root)
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted((tuple(r)[2:] for r in rows), key=key) == sorted((tuple(r) for r in unified.collect()), key=key)


def test_stage_table_is_replaced_on_rerun(spark, scratch_dir):
    df = spark.createDataFrame([("A", 1.0), ("B", None)], "isbn string, avg_rating double")
    path = os.path.join(scratch_dir, "stage")
    files.save_stage(df, path, "overwrite")
    again = files.save_stage(df, path, "overwrite")
    assert sorted(again.collect(), key=lambda r: r.isbn) == sorted(df.collect(), key=lambda r: r.isbn)
    extended = files.save_stage(df, path, "append")
    assert extended.count() == 4


def test_long_texts_take_less_room_in_tables(spark, scratch_dir):
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)]
    df = spark.createDataFrame([(i, " ".join(dice.choices(words, k=60))) for i in range(3000)], "id long, description string").coalesce(1)
    tables = [session.write_table(df, f"{scratch_dir}/plain"), session.write_table(df, f"{scratch_dir}/long", **session.LONG_TEXTS)]
    assert sorted(tables[0].collect()) == sorted(tables[1].collect()) == sorted(df.collect())
    plain, long = (t.select("_metadata.file_size").first()[0] for t in tables)
    assert long < 0.8 * plain
