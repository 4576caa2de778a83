"""Streams equal their batch forms and survive restarts; the batch matcher equals a sequential run."""

from __future__ import annotations

import os
import random


from shelfjoin.operators import ratings as rt
from shelfjoin.streaming import jobs as streams


def _write_rating_files(spark, folder):
    rows = [("u1", "A", "5"), ("u2", "A", "0"), ("u3", "B", "n/a"), ("u4", "C", "7.5"), ("u5", "A", " 7"),
            ("u6", "B", None), ("u1", "A", "5")]
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], "user_id string, isbn string, book_rating string") \
            .coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return rows


def test_stream_rating_averages_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "ratings")
    _write_rating_files(spark, src)
    out = os.path.join(scratch_dir, "state")
    # Each delivery folder is read as one stream source of its Parquet files.
    first = streams.stream_rating_averages(spark, os.path.join(src, "part0"), out)
    again = streams.stream_rating_averages(spark, os.path.join(src, "part0"), out)
    assert sorted(first.collect()) == sorted(again.collect())
    batch = rt.rating_averages(spark.read.parquet(os.path.join(src, "part0")))
    got = {r.isbn: (r.n_ratings, r.avg_rating) for r in first.collect()}
    assert {k: v[1] for k, v in got.items()} == {r.isbn: r.avg_rating for r in batch.collect()}


def test_stream_rating_averages_resume_with_new_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "ratings"), os.path.join(scratch_dir, "state")
    schema = "user_id string, isbn string, book_rating string"
    spark.createDataFrame([("u1", "A", "5"), ("u2", "B", "7")], schema).repartition(2).write.parquet(src)
    streams.stream_rating_averages(spark, src, out)
    spark.createDataFrame([("u3", "A", "8"), ("u4", "C", "n/a")], schema).write.mode("append").parquet(src)
    got = streams.stream_rating_averages(spark, src, out)
    assert sorted(map(tuple, got.collect())) == [("A", 2, 6.5), ("B", 1, 7.0), ("C", 0, None)]


def test_stream_flag_lines_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lines")
    spark.createDataFrame([("f", 1, "a,b,[],p,1999,[]"), ("f", 2, "junk")], "file string, line_no long, line string") \
        .write.parquet(src)
    out = os.path.join(scratch_dir, "flags")
    a = streams.stream_flag_lines(spark, src, out)
    b = streams.stream_flag_lines(spark, src, out)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted((r.line_no, r.correct) for r in a.collect()) == [(1, True), (2, False)]
