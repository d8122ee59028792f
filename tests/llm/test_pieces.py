"""Encoding and decoding by pieces against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece

from linkfuse.llm import pieces, queries

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [
    "the", "The", "é", "版本", "\n", "\n\n", " ", "  ", "\t", "\r\n", "▁", "▁▁a", "</s>", "<s>", "<0x0A>", " ", "　", "𝔘𝔫", "ﬁ",
    "x" * 300, "don't", "3.14", "\x00", "==", "internationalization", " " * 17, " " * 33, "²", "_id", "a.b",
]


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(5)
    mixed = ["".join(rng.choice(PARTS) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 12))) for _ in range(n)]
    return [None, "", " ", "\n", "▁", " a", "a ", "x" * 100_000, "long words here " * 30_000, *mixed, *mixed[:20]]


@pytest.mark.parametrize("cache_size", [500_000, 10])
def test_ids_and_texts_equal_the_library(spark, monkeypatch, cache_size):
    monkeypatch.setattr(pieces, "CACHE_SIZE", cache_size)
    monkeypatch.setattr(pieces, "_models", {})
    texts = made_up_texts(600)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = pieces.encode(docs, "doc_id", "text", MODEL)
    found = {r["id"]: list(r["ids"]) for r in encoded.collect()}
    expected = {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert found == expected
    decoded = {r["id"]: r["ids"] for r in pieces.decode(encoded, "ids", MODEL).collect()}
    assert decoded == {i: library.decode(ids) for i, ids in expected.items()}
    assert pieces.decode(pieces.encode(docs.limit(0), "doc_id", "text", MODEL), "ids", MODEL).count() == 0


def test_any_ids_decode_like_the_library(spark):
    rng = random.Random(6)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, [rng.randrange(rng.choice([3, 259, 32_000])) for _ in range(6)]) for i in range(500)] + [(500, None), (501, [])]
    decoded = pieces.decode(spark.createDataFrame(rows, "id long, ids array<int>"), "ids", MODEL).collect()
    assert {r["id"]: r["ids"] for r in decoded} == {i: library.decode(ids or []) for i, ids in rows}


def test_document_digests(spark, tmp_path):
    texts = made_up_texts(50)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        expected.add((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    found = queries.encoded_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {tuple(r) for r in found.collect()} == expected
