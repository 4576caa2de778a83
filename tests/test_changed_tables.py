"""The batched matcher and the streams notice when their tables change."""

from __future__ import annotations

import os
import shutil

from shelfjoin.plans import delivery, matching


def test_a_new_book_is_matched_on_the_next_run(spark, data_root, scratch_dir):
    for name in ("l1_books", "l2_books"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), f"{scratch_dir}/{name}.parquet")
    before = matching.run_matching(spark, scratch_dir).collect()
    books = spark.read.parquet(f"{scratch_dir}/l2_books.parquet")
    # An invented listing: a matched book again, under a new id, sold once its first listing is gone.
    gone, top = before[0].l2_id, books.agg({"id": "max"}).first()[0]
    changed = books.selectExpr(f"if(id = {gone}, {top + 1}, id) id", "isbn", "book_title", "book_author").toPandas()
    changed.to_parquet(f"{scratch_dir}/l2_books.parquet")
    after = {r.l2_id for r in matching.run_matching(spark, scratch_dir).collect()}
    assert top + 1 in after and gone not in after


def test_streams_resume_with_new_files_and_restart_with_replaced_ones(spark, scratch_dir):
    def deliver(name: str, rows: list, schema: str, mode: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{scratch_dir}/{name}.parquet")

    lines = lambda *texts: [("f", i, t) for i, t in texts]
    steps = [("append", [(1, "a")], "5"), ("append", [(2, "b")], "7"), ("overwrite", [(3, "c")], "1")]
    expected = [({1}, 5.0), ({1, 2}, 6.0), ({3}, 1.0), ({3}, 1.0)]
    for step, (numbers, average) in zip([*steps, None], expected):
        if step:
            mode, texts, rating = step
            deliver("l1_lines", lines(*texts), "file string, line_no long, line string", mode)
            deliver("l2_ratings", [("u", "x", rating)], "user_id string, isbn string, book_rating string", mode)
        flagged = [r.line_no for r in delivery.stream_flag_lines(spark, scratch_dir).collect()]
        assert set(flagged) == numbers and len(flagged) == len(numbers)
        assert [r.avg_rating for r in delivery.stream_rating_averages(spark, scratch_dir).collect()] == [average]
