"""One job per corpus operator over the tables of a data folder.

Each job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and returns a
narrow table of results keyed by the integer ids of the rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import table
from . import (
    alignment,
    cap_neardup,
    id_files,
    license_scan,
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_passages,
    segmentation,
    url_filter,
)
from .token_counts import count_tokens


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to block-coded files and digest what is read back."""
    path = run_dir(spark, "token_ids")
    id_files.write_ids(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 token ids."""
    return packing_digest(packing.pack(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))


def packing_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether they exceed 4096."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current rule policy for every document."""
    ledger = quality_rules.rule_ledger(table(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes(F.col("failed"), "base")).alias("base_failed"),
                         quality_rules.passes(F.col("failed"), "v1").alias("kept"), "failed")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return cap_neardup.link_vectors(table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document at 85 percent shared shingles."""
    return minhash.near_duplicates(table(spark, root, "documents"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block verdict for every page's URL."""
    return url_filter.judge_urls(table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a network fitted on the labels that aren't held out."""
    docs = table(spark, root, "documents")
    net = quality_classifier.fit(docs, table(spark, root, "labels"))
    held_out = F.coalesce(quality_classifier.is_held_out(F.col("doc_id")), F.lit(False))
    return quality_classifier.score(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_classifier.GOOD).cast("int").alias("predicted"))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct sampled segmentations of every document: a checksum of their ids, and whether these give the text back."""
    found = segmentation.sample_segmentations(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "sample", (F.octet_length("ids") / 4).cast("int").alias("n_tokens"), "log_prob",
                        "log_inclusion", F.crc32("ids").alias("ids_crc32"), "restored")


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find passages that leaked into the corpus."""
    return ranked_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document."""
    return alignment.align_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words left of every document once passages that an earlier one has are cut out."""
    return repeated_passages.remove_repeats(table(spark, root, "documents"))
