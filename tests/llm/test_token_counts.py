"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from linkfuse.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("table_size,cache_size", [(1 << 16, 300_000), (5, 20), (0, 1)])
def test_counts_equal_the_library(spark, monkeypatch, table_size, cache_size):
    monkeypatch.setattr(token_counts, "TABLE_SIZE", table_size)
    monkeypatch.setattr(token_counts, "CACHE_SIZE", cache_size)
    rng = random.Random(5)
    parts = [
        "the", "The", "é", "版本", "\n", "\n\n", " ", "  ", "    ", "\t", "\r\n", "▁", "▁▁a", "</s>", "<s>", "<0x0A>",
        " ", "　", "𝔘𝔫", "ﬁ", "x" * 300, "don't", "3.14", "\x00", "é", "​", "==", "internationalization",
    ]
    texts = [None, "", " ", "\n", "▁", " a", "a ", "long words here " * 30_000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 30))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (3, "\n", "x")], "doc_id long, text string, n_tokens string")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for row in token_counts.count_tokens(docs, "doc_id", "text", MODEL).collect():
        text = "a b" if row["id"] is None else texts[row["id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(model.encode(text))), repr(text[:200])
    assert token_counts.count_tokens(docs.limit(0), "doc_id", "text", MODEL).count() == 0
    assert token_counts.Lengths(open(MODEL, "rb").read()).splits
