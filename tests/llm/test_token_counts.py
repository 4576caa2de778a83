"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from shelfjoin.llm.token_counts import count_tokens

PARTS = [" ", "  ", "\n", "\t", " ", "　", "▁", "a", "the", "and", "é", "’", "<s>", "</s>", "<0x0A>", "1999",
         "。", "語", "!", "\r", "\x00", "😀", "͸", "²."]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library(spark, model_path):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 16))) for _ in range(4000)]
    texts += [None, "", " " * 5000, "ab" * 5000, "Many words here. " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=model_path)
    got = {r.doc_id: r for r in count_tokens(docs.selectExpr("*", "'x' n_tokens"), model_path).collect()}
    for i, text in enumerate(texts):
        tokens = len(library.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes) == (tokens, len((text or "").encode())), repr(text)[:80]
        assert got[i].over_limit == (tokens > 4096)


def test_empty_table(spark, model_path):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model_path).count() == 0
