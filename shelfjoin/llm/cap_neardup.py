"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction on the sphere; a vector passes it when its projection exceeds
a threshold.  Directions are structured: vectors are turned at random, and a filter is
one random code from each of two halves of the coordinates, so the filters that a
vector passes are listed from the scores of a few codes per half, never by trying all
directions.  Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .components import component_ids

COSINE = 0.9
SHARED = 40  # filters that two vectors right at the least cosine share on average
PER_FILTER = 1  # unlike vectors that pass a filter on average
LEAST_WIDTH = 32  # shorter vectors are filled up with zeros: codes of few coordinates are too much alike


def share_passed(width: int, threshold: float, angle: float = 0.0) -> float:
    """Chance that two unit vectors at an angle of ``2 * angle`` both pass a random filter.

    Seen in the vectors' plane, a random direction of ``width`` coordinates has an even
    bearing, and a length over r with chance (1 - r^2)^(width / 2 - 1).
    """
    widest, steps = math.acos(threshold), 2000
    if widest <= angle:
        return 0.0
    bearing = angle + (np.arange(steps) + 0.5) * (widest - angle) / steps
    longer = (1 - (threshold / np.cos(bearing)) ** 2) ** (width / 2 - 1)
    return float(longer.mean()) * (widest - angle) / math.pi


def plan_filters(n_vectors: int, width: int, cosine: float = COSINE) -> tuple[int, float]:
    """Codes per half and the threshold for vectors of ``width`` coordinates.

    With more vectors each filter is passed by a smaller part of the sphere, so it
    holds about as many vectors at every size.  There are as many filters as it takes
    for two vectors at ``cosine`` to share SHARED of them, so the chance to miss a pair
    doesn't depend on the size either.
    """
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        more = share_passed(width, middle) > PER_FILTER / max(1024, n_vectors)
        low, high = (middle, high) if more else (low, middle)
    return math.ceil(math.sqrt(SHARED / share_passed(width, low, math.acos(min(cosine, 1.0)) / 2))), low


class Filters:
    """All filters for vectors of ``size`` coordinates in a table of ``n_vectors``."""

    def __init__(self, size: int, n_vectors: int, cosine: float = COSINE, seed: int = 5):
        width = max(LEAST_WIDTH, size + size % 2)
        self.n_codes, self.threshold = plan_filters(n_vectors, width, cosine)
        rng = np.random.default_rng(seed)
        turn = np.linalg.qr(rng.standard_normal((width, width)))[0][:size]
        self.halves = []
        for part in np.split(turn, 2, axis=1):
            codes = rng.standard_normal((width // 2, self.n_codes))
            self.halves.append((part, codes / np.linalg.norm(codes, axis=0)))

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """Numbers of the filters that each row of ``units`` passes."""
        least = self.threshold * math.sqrt(2)  # a filter's direction, made of two unit codes, has this length
        out, step = [], max(1, (1 << 20) // self.n_codes)
        for at in range(0, len(units), step):
            for one, two in zip(*(units[at:at + step] @ part @ codes for part, codes in self.halves)):
                # Other codes can't reach the threshold even with the best partner.
                i, j = np.flatnonzero(one + two.max() >= least), np.flatnonzero(two + one.max() >= least)
                row, column = np.nonzero(one[i][:, None] + two[j] >= least)
                out.append(i[row] * self.n_codes + j[column])
        return out


def _unit(column: pd.Series | pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows with a usable vector and those vectors at length 1, in double precision."""
    rows, out = [], []
    for i, values in enumerate(column):
        if values is None or len(values) == 0:
            continue
        vector = np.array(values, np.float64)  # a missing component becomes NaN
        largest = np.abs(vector).max()
        if np.isfinite(largest) and largest > 0:
            vector = vector / largest  # keeps squares of extreme values finite
            rows.append(i)
            out.append(vector / math.sqrt(vector @ vector))
    return np.array(rows, np.int64), out


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``cosine`` are linked, whatever their other
    columns say.  Equal vectors count as one in the search and are all linked to each
    other.  Vectors that are NULL, empty or zero, or hold a missing or non-finite
    component, have no links; neither have vectors of different lengths to each
    other.  ``component_id`` is the smallest ``vec_id`` reachable.  A vector without
    an id stands alone and is kept.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "caps")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))

    def normalize(batches):
        for batch in batches:
            rows, units = _unit(batch["embedding"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])

    usable = vectors.where("vec_id is not null").mapInArrow(normalize, "vec_id long, unit array<double>")
    usable = write_table(usable.withColumn("same", F.sha2(F.to_json("unit"), 256)), f"{folder}/units")
    classes = write_table(usable.groupBy("same").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.min_by("unit", "vec_id").alias("unit")),
        f"{folder}/classes")
    n_classes = classes.count()

    def list_filters(batches):
        filters: dict[int, Filters] = {}
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            units = batch["unit"].to_pylist()
            for i, unit in enumerate(units):
                by_size.setdefault(len(unit), []).append(i)
            for size, rows in by_size.items():
                if size not in filters:
                    filters[size] = Filters(size, n_classes, cosine)
                found = filters[size].passed(np.array([units[i] for i in rows]))
                reps = batch["rep"].take(pa.array(np.repeat(rows, [len(x) for x in found])))
                yield pa.RecordBatch.from_arrays([reps, pa.array(np.concatenate(found))], ["rep", "filter"])

    passed = classes.select("rep", "unit").mapInArrow(list_filters, "rep long, filter long")
    passed = write_table(passed, f"{folder}/filters")
    pairs = (passed.select("filter", F.col("rep").alias("a")).join(passed.select("filter", F.col("rep").alias("b")), "filter")
             .where("a < b").select("a", "b").distinct())

    @F.pandas_udf("double")
    def cosine_of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([float(x @ y) if len(x) == len(y) else 0.0 for x, y in zip(a, b)])

    side = lambda c: classes.select(F.col("rep").alias(c), F.col("unit").alias(f"unit_{c}"), F.col("copies").alias(f"n_{c}"))
    links = write_table(pairs.join(side("a"), "a").join(side("b"), "b")
                        .where(cosine_of("unit_a", "unit_b") >= cosine).select("a", "b", "n_a", "n_b"), f"{folder}/links")
    others = (links.select(F.col("a").alias("rep"), F.col("n_b").alias("n"))
              .unionAll(links.select(F.col("b").alias("rep"), F.col("n_a").alias("n")))
              .groupBy("rep").agg(F.sum("n").alias("others")))
    found = component_ids(links).select(F.col("node").alias("rep"), "component")
    labels = (classes.select("rep", "same", "copies").join(others, "rep", "left").join(found, "rep", "left")
              .select("same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    linked = usable.select("vec_id", "same").join(labels, "same").select("vec_id", "n_links", "component_id")
    return _with_unlinked(vectors.select("vec_id"), linked)


def _with_unlinked(ids: DataFrame, linked: DataFrame) -> DataFrame:
    """Every vector once per row, those outside ``linked`` alone in their component."""
    return (ids.join(linked.dropDuplicates(["vec_id"]), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
