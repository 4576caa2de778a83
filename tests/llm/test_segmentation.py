"""Sampled segmentations: distinct, decodable, and drawn by their probability."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfjoin.llm import queries
from shelfjoin.llm.segmentation import Vocabulary, decode, sample_segmentations, sample_texts


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_samples_are_distinct_and_decode_to_the_text(spark):
    texts = ["", None, "a", "The quick brown fox", "  two  spaces\n", "été 語 😀\x00", "word " * 500, "x" * 900]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, sample string")
    rows = decode(sample_segmentations(docs, model_path(), k=3), model_path()).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") and r.log_inclusion <= 0 for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)
    assert sample_segmentations(docs.limit(0), model_path()).count() == 0


def ways(text: str, pieces: dict[str, int], single: dict[int, int]) -> list[tuple[int, ...]]:
    """Every way to cut ``text`` into pieces, tried one after the other; a character that is no piece goes byte by byte."""
    if not text:
        return [()]
    out = [(pieces[text[:n]], *rest) for n in range(1, len(text) + 1) if text[:n] in pieces
           for rest in ways(text[n:], pieces, single)]
    if text[0] not in pieces:
        out += [(*(single[b] for b in text[0].encode()), *rest) for rest in ways(text[1:], pieces, single)]
    return out


def test_samples_are_all_segmentations_of_a_short_text():
    model = SentencePieceProcessor(model_file=model_path())
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = {model.id_to_piece(i): i for i in plain}
    single = {b: model.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
    ranks = {i: r for r, i in enumerate(sorted(plain, key=lambda i: -model.get_score(i)))}
    weight = lambda ids: math.prod((ranks.get(i, len(plain)) + 2.0) ** -2 for i in ids)
    for text in ["in it", "the an", "é\x01o"]:
        expected = {ids: weight(ids) for ids in ways("▁" + text.replace(" ", "▁"), pieces, single)}
        total = sum(expected.values())
        found = sample_texts(pa.array([text]), np.array([3]), len(expected) + 5, Vocabulary(model_path()))[0]
        got = {tuple(ids.tolist()): math.exp(log) for log, _, ids in found}
        likely = {ids for ids, w in expected.items() if w / total > 1e-9}
        assert len(got) == len(found) and likely <= set(got) <= set(expected)
        assert all(math.isclose(got[ids], expected[ids] / total, rel_tol=1e-6) for ids in likely)


def test_every_document_is_decoded_again(spark, data_root):
    rows = queries.sampled_segmentations(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r.restored for r in rows)


def test_decoding_equals_the_model():
    pieces, vocabulary = SentencePieceProcessor(model_file=model_path()), Vocabulary(model_path())
    lists = [pieces.encode(t) for t in ["", "a", "  two  spaces\n", "été 語 😀\x00", "▁ x", "The quick brown fox"]]
    bounds = np.append(0, np.cumsum([len(x) for x in lists])).astype(int)
    got = vocabulary.decode(np.array(sum(lists, []), np.int32), bounds).to_pylist()
    assert [text.decode() for text in got] == [pieces.decode(x) for x in lists]


def test_order_of_samples_follows_sampling_without_replacement():
    vocabulary = Vocabulary(model_path())
    probability = {tuple(ids): math.exp(log)
                   for log, _, ids in sample_texts(pa.array(["in it"]), np.array([6]), 400, vocabulary)[0]}
    assert abs(sum(probability.values()) - 1) < 1e-6
    runs = 4000
    drawn = [[tuple(s[2]) for s in samples]
             for samples in sample_texts(pa.array(["in it"] * runs), np.arange(runs), 2, vocabulary)]
    first, pairs = Counter(d[0] for d in drawn), Counter(map(tuple, drawn))
    for ids, p in probability.items():
        assert abs(first[ids] / runs - p) < 0.04
    for (a, b), n in pairs.most_common(5):
        assert abs(n / runs - probability[a] * probability[b] / (1 - probability[a])) < 0.04
