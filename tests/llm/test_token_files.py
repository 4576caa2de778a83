"""Packing and token-id files against the tokenizers library, row by row."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shelfjoin.llm import id_files, packing

TEXTS = ["", None, "a", "The quick brown fox. " * 400, "  two  spaces \n\n", "été <|endoftext|> x", "same", "same",
         "　 wide  space  ", "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 11, t, 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def expected(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {i * 7 % 11: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_files_read_back_in_id_order(spark, docs, expected, tokenizer_path, scratch_dir):
    id_files.write_ids(docs, f"{scratch_dir}/ids", tokenizer_path)
    got = sorted(id_files.read_ids(spark, f"{scratch_dir}/ids").collect())
    start = 0
    for row, (doc_id, ids) in zip(got, sorted(expected.items()), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens


def test_block_codec_round_trip():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(0), np.array([7]), rng.integers(0, 50257, 5000), rng.integers(0, 2**32, 1025),
                np.where(rng.random(4000) < 0.02, 2**32 - 1, rng.integers(0, 9, 4000)), np.full(700, 2**32 - 1)):
        ids = ids.astype(np.uint32)
        assert (id_files.decode_blocks(id_files.encode_blocks(ids), len(ids)) == ids).all()


def test_pieces_tile_sequences_and_documents(docs, expected, tokenizer_path):
    pieces = packing.pack(docs, tokenizer_path, length=64).collect()
    by_doc, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(by_doc.setdefault(p.doc_id, []))
        by_doc[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        assert len(p.ids) == 4 * p.length and p.doc_tokens == len(expected[p.doc_id]) + 1
    assert by_doc == {k: [*v, 1] for k, v in expected.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[s] == 64 for s in range(len(filled) - 1))


def test_empty_tables(spark, docs, tokenizer_path, scratch_dir):
    assert packing.pack(docs.limit(0), tokenizer_path).count() == 0
    id_files.write_ids(docs.limit(0), f"{scratch_dir}/none", tokenizer_path)
    assert id_files.read_ids(spark, f"{scratch_dir}/none").count() == 0
