"""Token alignment equals comparing the byte range of every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfjoin.llm import alignment, queries
from shelfjoin.llm.queries import tokenizer_file
from shelfjoin.sources.tables import table


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def align_slowly(docs: list) -> list:
    """The rows of ``align_tokens`` for (id, text), by the libraries' own tokens of whole texts."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), byte_alphabet()
    rows, counts = [], Counter()
    for i, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in first.id_to_token(x)) for x in a]
        spelled_b = [bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x)
                     else second.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            rows.append((i, 0, 0, 0, [], ""))
            continue
        at_a, at_b = ranges(spelled_a), ranges(spelled_b)
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(x) for x, (s, e) in zip(ids, at) if start <= s and e <= end)
                                   for ids, at in ((a, at_a), (b, at_b))))
            start = end
        rows.append((i, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        counts.update(set(links))
    most: dict = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(i, na, nb, ng, len(links), sum(counts[l] == most[l[0]] for l in links), sum(counts[l] for l in links), digest)
            for i, na, nb, ng, links, digest in rows]


def test_odd_texts_equal_slow_alignment(spark, monkeypatch):
    texts = [None, "", " ", "  ", "\n", "\n\n  x \n", "a", "The quick brown fox", "a ", "été 語 😀\x00", "a▁b", "<|endoftext|> <s>",
             "x" * 700, "  b　\n c", "The quick brown fox", "unbelievable internationalization", "word " * 80]
    docs = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "a fox")]
    monkeypatch.setattr(alignment, "BLOCK", 50)  # several blocks of pair counts
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("pairs", F.lit(1))
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    got = [tuple(r) for r in alignment.align_tokens(frame, *files).collect()]
    assert sorted(got, key=str) == sorted(align_slowly(docs), key=str)
    assert alignment.align_tokens(frame.limit(0), *files).count() == 0


def test_delivered_documents_equal_slow_alignment(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    short = table(spark, root, "documents").where("length(text) < 1500")
    short.write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.aligned_tokens(spark, scratch_dir).collect()
    assert sorted(map(tuple, got)) == sorted(align_slowly([tuple(r) for r in short.select("doc_id", "text").collect()]))


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_common_ends(a, b):
    a, b = sorted(a | {61}), sorted(b | {61})
    i, j = alignment.common_ends(a, b)
    assert [a[x] for x in i] == [b[x] for x in j] == sorted(set(a) & set(b))
