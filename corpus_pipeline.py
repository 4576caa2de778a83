"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, sf_dir)``, works on everything that the one before it
kept, and returns a DataFrame; between stages the rows are written as Parquet and read
again.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfjoin.llm import minhash, packing, quality_classifier, quality_rules
from shelfjoin.llm.bitmaps import where_listed
from shelfjoin.llm.queries import tokenizer_file
from shelfjoin.session import run_dir, write_table
from shelfjoin.sources.tables import table


SIMILARITY = 80  # percent of shared shingles from which one copy is enough to train on


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labels of ``sf_dir``, finds good."""
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, table(spark, sf_dir, "labels")))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current policy of quality rules."""
    return quality_rules.keep_passing(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, or any without ids.

    Rows are told apart by a key of their own, so repeated and missing ids don't matter.
    """
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    # Written, so that every later read sees the same keys.
    keyed = write_table(docs.withColumn(row, F.monotonically_increasing_id()), run_dir(spark, "keyed"))
    found = minhash.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), SIMILARITY)
    groups = found.select(F.col("doc_id").alias(row), "component_id").join(keyed.select(row, "doc_id"), row)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))).alias("best")
    kept = groups.groupBy("component_id").agg(best).select(F.col("best.row").alias(row))
    return where_listed(keyed, F.col(row), kept).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences of 2048 token ids, with the ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the packed pieces."""
    folder = run_dir(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
