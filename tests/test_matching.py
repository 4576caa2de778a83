"""Batched matching equals a plain loop over the batches, and a stopped run goes on where it stopped."""

from __future__ import annotations

import os
import random

import pytest

from shelfjoin.operators import batch as bt
from shelfjoin.operators import linkage as lk
from shelfjoin.plans import matching
from shelfjoin.session import run_dir
from shelfjoin.sources.tables import l1_books, l2_books


def match_in_turn(candidates, batch_of: dict) -> dict:
    """l2_id -> (l1_id, sim), one batch after the other; ``candidates`` are (l2_id, l1_id, sim)."""
    used, picks = set(), {}
    for batch in sorted(set(batch_of.values())):
        taken = set()
        for row in (r for r in batch_of if batch_of[r] == batch):
            options = [(-s, l1) for l2, l1, s in candidates if l2 == row and l1 not in used]
            if options:
                unlike, l1 = min(options)
                picks[row] = (l1, -unlike)
                taken.add(l1)
        used |= taken
    return picks


def match_titles_in_turn(candidates, l1: list, l2: list, batch_size: int) -> list:
    """(batch, l2_id, l1_id, sim) of the matcher that closes titles; books are (id, title)."""
    options: dict = {}
    for l2_id, l1_id, sim in candidates:
        options.setdefault(l2_id, []).append((-sim, l1_id))
    title_of, open1, out, batch = dict(l1), {i for i, _ in l1}, [], 0
    left = sorted(l2, key=lambda r: (r[1] is None, r[1] or "", r[0]))
    while left:
        batch += 1
        rows = left[:batch_size]
        picks = {i: min(found) for i, _ in rows if (found := [o for o in options.get(i, []) if o[1] in open1])}
        titles = {t for i, t in rows if i in picks}
        out += [(batch, i, l1_id, -unlike) for i, (unlike, l1_id) in picks.items()]
        out += [(batch, i, None, None) for i, t in rows if i not in picks and (t is None or t not in titles)]
        closed = {title_of[l1_id] for _, l1_id in picks.values()}
        open1 = {i for i in open1 if title_of[i] not in closed}
        seen = {t for _, t in rows}
        left = [r for r in left[batch_size:] if r[1] is None or r[1] not in seen]
    return out


def in_order(rows) -> list:
    return sorted(map(tuple, rows), key=str)


def test_picks_equal_a_plain_loop(spark):
    rng = random.Random(3)
    found = {(l2, rng.randint(1, 12)): rng.choice([0.91, 0.95, 1.0]) for l2 in range(1, 60) for _ in range(3)}
    batch_of = {l2: (l2 - 1) // 7 + 1 for l2 in range(1, 60)}
    frame = spark.createDataFrame([(batch_of[a], a, b, s, b) for (a, b), s in found.items()],
                                  "batch long, l2_id long, l1_id long, sim double, closes long")
    got = {r.l2_id: (r.l1_id, r.sim) for r in bt.settle_picks(frame).collect()}
    assert got == match_in_turn([(a, b, s) for (a, b), s in found.items()], batch_of)


@pytest.mark.parametrize("size", [2, 5, 40])
def test_title_batches_start_behind_the_last_title(spark, size):
    rng = random.Random(size)
    books = [(i, rng.choice(["a", "b", "b", "b", "c", "d", "e", None])) for i in range(1, 38)]
    got = bt.number_title_batches(spark.createDataFrame(books, "id long, book_title string"), size)
    expected = match_titles_in_turn([], [], books, size)
    assert in_order(r[:2] for r in got.collect()) == in_order((batch, i) for batch, i, _, _ in expected)
    assert bt.number_title_batches(spark.createDataFrame([], "id long, book_title string"), size).count() == 0


@pytest.fixture(scope="module")
def books(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    l1, l2 = l1_books(spark, root), l2_books(spark, root)
    return l1, l2, [tuple(r) for r in lk.best_candidates(l1, l2).collect()]


def test_title_matching_of_delivered_books(spark, books):
    l1, l2, candidates = books
    sides = [[tuple(r) for r in side.collect()] for side in (l1.select("id", "title"), l2.select("id", "book_title"))]
    log = bt.RunLog(spark, run_dir(spark, "titles"))
    got = matching.match_by_title(log, l1, l2, 90)
    assert in_order(got.collect()) == in_order(match_titles_in_turn(candidates, *sides, 90))
    closed = {tuple(r) for r in log.table("closed").collect()}
    assert {i for side, i in closed if side == "l2"} == {i for i, _ in sides[1]}
    matched = {r.l1_id for r in got.collect()}
    titles = {t for i, t in sides[0] if i in matched}
    assert {i for side, i in closed if side == "l1"} == {i for i, t in sides[0] if t in titles}


class Stopped(Exception):
    """Raised by the test in the place of a lost driver."""


@pytest.mark.parametrize("stop_at", ["settle_picks", "ledger", "closed", "log"])
def test_stopped_run_resumes_without_loss_or_repetition(spark, data_root, monkeypatch, scratch_dir, stop_at):
    monkeypatch.setattr(matching, "BATCH_SIZE", 60)
    monkeypatch.setattr(matching, "stable_dir", lambda *_: scratch_dir)
    root, settled = os.path.join(data_root, "sf0.001"), []
    real_settle, real_commit = bt.settle_picks, bt.RunLog.commit

    def settle(candidates):
        settled.append(1)
        if stop_at == "settle_picks" and len(settled) == 3:
            raise Stopped
        return real_settle(candidates)

    def commit(log, ledger, closed, status):
        if len(settled) == 3 and stop_at != "settle_picks":  # stop after some of the commit's tables are written
            part = f"{log.folder}/{{}}/stopped"
            ledger.write.parquet(part.format("ledger"))
            if stop_at != "ledger":
                closed.write.parquet(part.format("closed"))
            if stop_at == "log":
                os.makedirs(part.format("log"))
            raise Stopped
        real_commit(log, ledger, closed, status)

    monkeypatch.setattr(bt, "settle_picks", settle)
    monkeypatch.setattr(bt.RunLog, "commit", commit)
    with pytest.raises(Stopped):
        matching.run_matching(spark, root)
    assert bt.RunLog(spark, scratch_dir).status().count() == 2
    got = matching.run_matching(spark, root)
    l1_open, l2_open = matching._open_sides(spark, root)
    order = sorted(l2_open.select("id", "book_title").collect(), key=lambda r: (r.book_title is None, r.book_title or "", r.id))
    batch_of = {r.id: i // 60 + 1 for i, r in enumerate(order)}
    expected = match_in_turn([tuple(r) for r in lk.best_candidates(l1_open, l2_open).collect()], batch_of)
    assert in_order(got.collect()) == in_order((batch_of[i], i, *pick) for i, pick in expected.items())
    progress = matching.match_progress(spark, root).orderBy("batch").collect()
    assert [p.batch for p in progress] == list(range(1, max(batch_of.values()) + 1))
    assert (progress[-1].total_processed, progress[-1].total_matched, progress[-1].completed) == (len(batch_of), len(expected), True)
    assert len(settled) == 5  # four commits, one of them tried twice; the progress report reads the log alone


def test_one_increment_looks_for_candidates_of_its_batch_alone(spark, data_root, monkeypatch, scratch_dir):
    monkeypatch.setattr(matching, "BATCH_SIZE", 60)
    monkeypatch.setattr(matching, "stable_dir", lambda *_: scratch_dir)
    root = os.path.join(data_root, "sf0.001")
    first = in_order(matching.match_batch(spark, root).collect())
    log = bt.RunLog(spark, scratch_dir)
    found = [spark.read.parquet(path) for path in log.finished("candidates*")]
    assert [{r.batch for r in df.collect()} for df in found] == [{1}]
    assert first == in_order(matching.run_matching(spark, root).where("batch = 1").select("l2_id", "l1_id", "sim").collect())
